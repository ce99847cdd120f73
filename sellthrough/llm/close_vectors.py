"""Near-duplicate vectors by passes over random sort orders.

Each pass gives every vector a code of concatenated random hashes and orders all vectors by it.
Close vectors tend to have equal hashes, so most of them come to stand near each other.  The order
is cut into blocks, and the vectors of a block are compared exactly.  Vectors with one code can fill
many blocks (a large group of near copies); then all pairs of those blocks are compared too, each
in a task of its own.  Every vector knows its places in all passes, so a pair that meets again in a
later pass is not counted again, and no pair ever leaves the task that found it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import staged
from sellthrough.llm.vectors import matrix
from sellthrough.operators.components import connected_components

PASSES = 12
BLOCK = 1024
# A hash is the one of these random directions, or their opposites, that a vector is closest to.
DIRECTIONS = 32
HASHES = 5
# Single precision settles all cosines but those this close to the limit.
MARGIN = 1e-4


def _hashes(x: np.ndarray, number: int) -> np.ndarray:
    """The hashes of each row of ``x`` in one pass."""
    directions = np.random.default_rng(number).normal(size=(x.shape[1], HASHES * DIRECTIONS)).astype(np.float32)
    along = (x.astype(np.float32) @ directions).reshape(len(x), HASHES, DIRECTIONS)
    best = np.abs(along).argmax(axis=2)
    positive = np.take_along_axis(along, best[:, :, None], axis=2)[:, :, 0] > 0
    return best * 2 + positive


def _classes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, class)`` of each row, null if unusable, and ``(class, first, copies, embedding)`` of equal vectors."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, usable = matrix(batch.column("embedding"))
            names = [hashlib.blake2b(np.trim_zeros(v + 0.0, "b").tobytes(), digest_size=16).digest() if ok else None
                     for v, ok in zip(x, usable & x.any(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.binary())], [*batch.schema.names, "class"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        name, f"vec_id long, embedding {kind}, class binary")
    classes = named.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    return named.select("vec_id", "class"), staged(classes, "vector-classes")


def _places(classes: DataFrame, passes: int, block: int) -> DataFrame:
    """``(class, places)``: in each pass the block and run of a class, and the blocks its run fills."""
    n = max(1, classes.count())
    # So many hashes make a run that ordinary vectors have far fewer than a block of each.
    run_hashes = min(HASHES, max(1, math.ceil(math.log(max(1, 8 * n / block), 2 * DIRECTIONS))))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (2 * DIRECTIONS) ** np.arange(HASHES - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            x, _ = matrix(batch.column("embedding"))
            for number in range(passes):
                code = _hashes(x, number) @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), number, np.int32)), pa.array(code), batch.column("class")],
                    ["pass", "code", "class"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = np.arange(seen, seen + len(batch))
            seen += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(at), part, np.int32)), pa.array(at)],
                                             [*batch.schema.names, "part", "at"])

    order = ["pass", "code", "class"]
    coded = classes.select("class", "embedding").mapInArrow(codes, "pass int, code long, class binary")
    ordered = staged(coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        number, "pass int, code long, class binary, part int, at long"), "vector-order")
    # One row for each partition: how many rows come before it.
    before = ordered.groupBy("part").agg(F.count("*").alias("n")).selectExpr(
        "part", "sum(n) over (order by part rows between unbounded preceding and current row) - n as before")
    run = F.floor(F.col("code") / (2 * DIRECTIONS) ** (HASHES - run_hashes)).cast("int")
    placed = ordered.join(before, "part").select(
        "class", "pass", run.alias("run"), F.floor((F.col("at") + F.col("before") - F.col("pass") * n) / block).cast("int").alias("block"))
    placed = staged(placed, "vector-blocks")
    runs = placed.groupBy("pass", "run").agg(F.min("block").alias("from"), F.max("block").alias("to"))
    return placed.join(runs, ["pass", "run"]).groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct("pass", "block", "run", "from", "to"))).alias("places"))


def _smallest_linked(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the links ``i - j`` lead to."""
    group = np.arange(n)
    while True:
        new = group.copy()
        np.minimum.at(new, i, group[j])
        np.minimum.at(new, j, group[i])
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _compare(least: float):
    """The links that one comparison of blocks finds first: their number for each class, and a class they lead to."""

    def compare(table: pa.Table) -> pa.Table:
        x, _ = matrix(table["embedding"])
        x /= np.linalg.norm(x, axis=1)[:, None]
        number, side = table["pass"][0].as_py(), table["side"].to_numpy()
        n_passes = len(table["blocks"][0])
        blocks = table["blocks"].combine_chunks().flatten().to_numpy().reshape(-1, n_passes)
        runs = table["runs"].combine_chunks().flatten().to_numpy().reshape(-1, n_passes)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = table["low"][0].as_py() == table["high"][0].as_py()
        right = left if alone else right
        short = x.astype(np.float32)
        near = short[left] @ short[right].T >= least - MARGIN
        i, j = np.nonzero(np.triu(near, 1) if alone else near)
        i, j = left[i], right[j]
        fresh = np.ones(len(i), bool) if alone else runs[i, number] == runs[j, number]
        for earlier in range(number):
            fresh &= (blocks[i, earlier] != blocks[j, earlier]) & (runs[i, earlier] != runs[j, earlier])
        i, j = i[fresh], j[fresh]
        parts = [slice(at, at + 100_000) for at in range(0, len(i), 100_000)]
        enough = [np.einsum("ij,ij->i", x[i[part]], x[j[part]]) >= least for part in parts]
        close = np.concatenate([np.zeros(0, bool), *enough])
        i, j = i[close], j[close]
        copies = table["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        linked = np.flatnonzero(links)
        names = table["class"].combine_chunks()
        return pa.table({"class": names.take(pa.array(linked)), "links": links[linked].astype(np.int64),
                         "other": names.take(pa.array(_smallest_linked(i, j, len(x))[linked]))})

    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, passes: int = PASSES, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is at least ``least``; ``n_links``
    counts the others that a vector is linked with, and ``component_id`` is the smallest ``vec_id``
    that links lead to.  Null, empty and zero vectors, and those with a component that is null or not
    finite, have no links.  Shorter vectors count as ending in zeros.  Rows that repeat an id are
    vectors of their own.  Other columns are ignored; an empty table gives no rows.

    No pair below the limit is ever linked.  A close pair is missed if it never shares a block or a
    run, which more ``passes`` and larger ``block`` make less likely.
    """
    named, classes = _classes(vectors)
    spots = _places(classes, passes, block)
    known = classes.select("class", "copies", "embedding").join(spots, "class").select(
        "class", "copies", "embedding", "places", F.col("places.block").alias("blocks"), F.col("places.run").alias("runs"))
    here = known.withColumn("place", F.explode("places")).drop("places")
    # A block meets itself, and every other block that the same run fills.
    meetings = F.expr("""concat(array(struct(place.block as low, place.block as high, 0 as side)),
        transform(filter(sequence(place.from, place.to), b -> b > place.block), b -> struct(place.block as low, b as high, 0 as side)),
        transform(filter(sequence(place.from, place.to), b -> b < place.block), b -> struct(b as low, place.block as high, 1 as side)))""")
    met = here.select("class", "copies", "embedding", "blocks", "runs", F.col("place.pass").alias("pass"),
                      F.explode(meetings).alias("meeting")).select("*", "meeting.*").drop("meeting")
    found = staged(met.groupBy("pass", "low", "high").applyInArrow(_compare(least), "class binary, links long, other binary"), "vector-links")
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    grouped = staged(
        classes.select("class", "first", "copies").join(links, "class", "left")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .select("class", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("root", "class").alias("root")), "vector-groups")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    result = staged(grouped.join(smallest, "root").select("class", "n_links", "component_id"), "vector-components")
    return named.join(result, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
