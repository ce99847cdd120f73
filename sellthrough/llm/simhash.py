"""Near-duplicate documents by SimHash, with an exact tiled comparison of fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import numbered, slices, staged
from sellthrough.operators.components import connected_components

HASH_SEED = 42
# Fingerprints that one side of a comparison holds at most, apart from chance.
TILE = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long)`` for each row of ``docs(doc_id, text)``.

    A text is lower-cased (A-Z) and cut into words at ASCII white space.  A bit is set if it is set
    in over half of the 64-bit hashes of its shingles.  Texts without words, and nulls, have
    fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        compute, "doc_id long, fingerprint long")


def _forest(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``distance`` bits: each value with the smallest of its group."""
    values = np.unique(np.concatenate([left, right]))
    a, b = np.searchsorted(values, left), np.searchsorted(values, right)
    rows, cols = [], []
    for first in range(0, len(left), 256):
        apart = np.bitwise_count((left[first:first + 256, None] ^ right[None, :]).view(np.uint64))
        i, j = np.nonzero(apart <= distance)
        rows.append(a[i + first])
        cols.append(b[j])
    i, j = np.concatenate(rows), np.concatenate(cols)
    group = np.arange(len(values))
    while True:
        new = group.copy()
        np.minimum.at(new, i, group[j])
        np.minimum.at(new, j, group[i])
        new = new[new]
        if (new == group).all():
            break
        group = new
    moved = np.flatnonzero(group != np.arange(len(values)))
    return values[moved], values[group[moved]]


def close_fingerprints(values: DataFrame, distance: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Two values that differ in at most ``distance`` bits agree in at least one of ``distance + 1``
    blocks of their bits.  So values are compared in tiles that share the leading bits of one
    block; every pair in a tile is compared exactly.  A tile above ``tile`` values is divided by
    bit count (and by hash where one bit count alone is too many), and only parts whose bit counts
    differ by ``distance`` or less are compared.  A comparison returns each value's link to the
    smallest of its group, never all pairs.
    """
    blocks = distance + 1
    width = 64 // blocks
    lead = min(width, max(0, math.ceil(math.log2(max(1, values.count()) / tile)) + 1))
    keys = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - width * (k + 1)), 64 - lead) if lead else F.lit(0).cast("long")
            for k in range(blocks)]
    rows = values.select(
        "fingerprint", F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*[k * 2**width + key for k, key in enumerate(keys)])).alias("tile"),
    )
    # Parts of each tile: one for all its values, or one or more for each bit count.
    sizes = rows.groupBy("tile", "ones").agg(F.count("*").alias("n"))
    sizes = staged(sizes, "tile-sizes")
    whole = sizes.groupBy("tile").agg(F.sum("n").alias("total"))
    parts = (
        sizes.join(whole, "tile")
        .withColumn("shares", F.when(F.col("total") <= tile, 1).otherwise(F.ceil(F.col("n") / tile)).cast("int"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumn("part", F.when(F.col("total") <= tile, -1).otherwise(F.col("ones") * 2**24 + F.col("share")))
    )
    parts = staged(parts.select("tile", "ones", "shares", "share", "part"), "tile-parts")
    some = parts.select("tile", "part", F.when(F.col("part") >= 0, F.col("ones")).alias("ones")).distinct()
    pairs = some.alias("p").join(some.alias("q"), "tile").where(
        "p.part <= q.part and (p.part < 0 or q.ones - p.ones <= %d)" % distance
    ).select("tile", F.col("p.part").alias("p"), F.col("q.part").alias("q"))
    roles = staged(pairs.withColumn("role", F.explode(F.array(F.struct(F.col("p").alias("part"), F.lit(0).alias("side")),
                                                              F.struct(F.col("q").alias("part"), F.lit(1).alias("side")))))
                   .where("p < q or role.side = 0").select("tile", "p", "q", "role.*"), "tile-pairs")

    placed = rows.join(parts, ["tile", "ones"]).where(F.pmod(F.xxhash64("fingerprint"), "shares") == F.col("share"))
    compared = placed.select("tile", "part", "fingerprint").join(roles, ["tile", "part"])

    def compare(table: pa.Table) -> pa.Table:
        value, side = table["fingerprint"].to_numpy(), table["side"].to_numpy()
        left = value[side == 0]
        a, b = _forest(left, value[side == 1] if side.any() else left, distance)
        return pa.table({"a": a, "b": b})

    return compared.groupBy("tile", "p", "q").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long, component_id)`` for each row of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null texts and texts without
    words share fingerprint 0 and are linked like any other.  Null ids never become a
    ``component_id`` unless the whole component has none.  Other columns are ignored; an empty
    table gives no rows.
    """
    marked = staged(fingerprints(docs, shingle), "fingerprints")
    values = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-values")
    roots = connected_components(close_fingerprints(values.select("fingerprint"), distance))
    grouped = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    grouped = staged(grouped, "fingerprint-groups")
    smallest = staged(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "group-ids")
    named = staged(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-ids")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Rows that repeat both id and text count as one document.
    """
    groups = near_duplicates(docs, shingle, distance)
    kept = staged(groups.where("doc_id <=> component_id").select("doc_id").distinct(), "kept-ids")
    left = numbered(docs).join(kept.withColumnRenamed("doc_id", "_kept"), F.col("doc_id").eqNullSafe(F.col("_kept"))).drop("_kept")
    return (
        left.withColumn("_text", F.xxhash64("text"))
        .selectExpr("*", "row_number() over (partition by doc_id, _text order by doc_id) as _copy")
        .where("_copy = 1").drop("_text", "_copy").toDF(*docs.columns)
    )
