"""Similarity digests of texts from their statistically improbable byte windows.

Every window of ``WINDOW`` bytes has an entropy.  Windows whose entropy is rare in the corpus and
that stay the rarest of their surroundings are the features of a text; short texts use all their short windows.  They are put into a chain
of Bloom filters in text order, so digests have a size in proportion to the text, and the likeness of two digests is the
overlap of their bits beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import mix, slices

WINDOW = 64
LEAST_VOTES = 16
# Texts of fewer characters have too few windows that stand out; all their windows of SHORT_WINDOW bytes are features.
SHORT_TEXT, SHORT_WINDOW = 256, 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
CLASSES = 1000

_UNIT = 1 << 16
_COUNT = np.arange(1, WINDOW + 1)
# c * log2(c) for a byte value that occurs c times in a window, in whole units.
_WEIGHT = np.append(0, np.round(_COUNT * np.log2(_COUNT) * _UNIT)).astype(np.int64)


def _entropy_classes(x: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``x``, from 0 (one byte value) to ``CLASSES`` (all differ)."""
    before, after = np.zeros(len(x), np.uint8), np.zeros(len(x), np.uint8)
    for d in range(1, WINDOW):
        same = (x[d:] == x[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    # The next window loses the first byte and gains one behind the last.
    change = np.diff(_WEIGHT)
    steps = change[before[WINDOW:]] - change[after[:-WINDOW]]
    first = _WEIGHT[np.bincount(x[:WINDOW])].sum()
    total = np.append(first, first + np.cumsum(steps))
    return (CLASSES - total * CLASSES // _WEIGHT[WINDOW]).astype(np.int64)


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each with a gap behind it; their starts; where whole windows start."""
    gap = bytes(WINDOW)
    x = np.frombuffer(b"".join([p for t in texts for p in (t, gap)]), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(np.append(0, sizes[:-1] + WINDOW))
    edge = np.zeros(len(x) + 1, np.int8)
    whole = sizes >= WINDOW
    np.add.at(edge, starts[whole], 1)
    np.add.at(edge, (starts + sizes - WINDOW + 1)[whole], -1)
    return x, starts, np.cumsum(edge[:len(x) - WINDOW + 1]) > 0


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """For each entropy class its rank by frequency over all windows of all texts, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES + 1, np.int64)
        for batch in slices(batches):
            x, _, whole = _padded([(t or "").encode() for t in batch.column("text").to_pylist()])
            total += np.bincount(_entropy_classes(x)[whole], minlength=CLASSES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES + 1)), pa.array(total)], ["class", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "class long, n long")
    total = np.zeros(CLASSES + 1, np.int64)
    for row in found.groupBy("class").agg(F.sum("n").alias("n")).collect():
        total[row["class"]] = row["n"]
    ranks = np.empty(CLASSES + 1, np.int64)
    ranks[np.argsort(total, kind="stable")] = np.arange(CLASSES + 1)
    return ranks


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """For each text its chain of Bloom filters, one row of bytes for each.

    Features of a text below ``SHORT_TEXT`` characters are all its short windows, so such texts are
    alike only among themselves.  A text without any feature, such as one shorter than a short window, has itself as
    its only feature.  The empty text has one empty filter.
    """
    x, starts, whole = _padded(texts)
    starts_character = np.append(0, np.cumsum((x & 0xC0) != 0x80))
    sizes = np.array([len(t) for t in texts])
    short = starts_character[starts + sizes] - starts_character[starts] < SHORT_TEXT
    key = np.full(len(whole) + WINDOW, CLASSES + 1, np.int64)
    key[:len(whole)][whole] = ranks[_entropy_classes(x)[whole]]
    key = key << 32 | np.arange(len(key))
    low, size = key, 1
    while size < WINDOW:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    votes = np.bincount(low[:len(whole)][whole] & (1 << 32) - 1, minlength=1)
    at = np.flatnonzero(votes >= LEAST_VOTES)
    parts = np.lib.stride_tricks.sliding_window_view(x, WINDOW)[at].copy().view("<u8")
    feature = np.zeros(len(at), np.uint64)
    for column in parts.T:
        feature = mix(feature, column)
    owner = np.searchsorted(starts, at, "right") - 1
    feature, owner = feature[~short[owner]], owner[~short[owner]]
    many = np.where(short, np.maximum(sizes - SHORT_WINDOW + 1, 0), 0)
    row = np.repeat(np.arange(len(texts)), many)
    at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + starts[row]
    parts = np.lib.stride_tricks.sliding_window_view(x, SHORT_WINDOW)[at].copy().view("<u8").ravel()
    feature, owner = np.append(feature, mix(parts, np.uint64(SHORT_WINDOW))), np.append(owner, row)
    for row in np.setdiff1d(np.arange(len(texts)), owner).tolist():
        if texts[row]:
            whole_text = np.frombuffer(texts[row] + bytes(-len(texts[row]) % 8), "<u8")
            value = np.array([len(texts[row])], np.uint64)
            for k in range(len(whole_text)):
                value = mix(value, whole_text[k:k + 1])
            feature, owner = np.append(feature, value), np.append(owner, row)
    order = np.argsort(owner, kind="stable")
    feature, owner = feature[order], owner[order]
    counts = np.bincount(owner, minlength=len(texts))
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    chain = np.maximum(1, -(-counts // FILTER_FEATURES))
    first = np.cumsum(chain) - chain
    bits = np.zeros((chain.sum(), FILTER_BITS), bool)
    row = first[owner] + number // FILTER_FEATURES
    for k in range(5):
        bits[row, feature >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)] = True
    return np.split(np.packbits(bits, axis=1), first[1:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (no more common bits than by chance) to 1: each filter of the shorter chain at its best match."""
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (a, b))
    if not ones_a.any() or not ones_b.any():
        return float(not ones_a.any() and not ones_b.any())
    best = []
    for f, n in zip(a, ones_a):
        common = np.bitwise_count(f & b).sum(axis=1, dtype=np.int64)
        chance, most = n * ones_b / FILTER_BITS, np.minimum(n, ones_b)
        best.append(np.max((common - chance) / np.maximum(most - chance, 1e-9)))
    return float(np.clip(np.mean(best), 0, 1))


def written(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, ahead`` so that each row's successor by descending ``doc_id`` is the next row.

    Each partition is in order.  Behind each range of ids stands a copy, marked ``ahead``, of the
    document that follows it; the first document follows the last.  Rows that repeat an id are in
    the order of their texts' hashes; null ids come last.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key")
    rows = docs.select(key, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(key.cast("double").alias("at"))
    cuts = sorted(set(ids.approxQuantile("at", [k / parts for k in range(1, parts)], 0.2 / parts))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="range")
    rows = ranges.transform(rows.withColumn("at", F.col("key").cast("double"))).withColumn("range", F.col("range").cast("int"))
    # The first id of each range, of which there are no more than partitions.
    firsts = sorted((r["range"], r["first"]) for r in rows.groupBy("range").agg(F.max("key").alias("first")).collect())
    behind = {first: firsts[(k + 1) % len(firsts)][0] for k, (_, first) in enumerate(firsts)}
    place = F.array(F.struct(F.col("range"), F.lit(False).alias("ahead")))
    if behind:
        follows = F.create_map(*[F.lit(v) for pair in behind.items() for v in pair])[F.col("key")]
        place = F.when(follows.isNotNull(), F.array(F.struct(F.col("range"), F.lit(False).alias("ahead")),
                                                    F.struct(follows.alias("range"), F.lit(True).alias("ahead")))).otherwise(place)
    return (
        rows.select("key", "doc_id", "text", F.explode(place).alias("place")).select("key", "doc_id", "text", "place.*")
        .repartitionById(len(cuts) + 1, F.col("range"))
        .sortWithinPartitions("range", "ahead", F.desc("key"), F.xxhash64("text"))
        .select("doc_id", "text", "ahead")
    )


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How alike the digest of each text is to that of an edited copy and of the next document.

    The edited copy has the second half of its characters (rounded down) replaced by as many from
    the start of the next document by descending ``doc_id``.  Returns ``doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited, near_next`` for each row of
    ``docs(doc_id, text)``; null texts are empty.
    """
    ranks = entropy_ranks(docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches):
            held += zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ahead")))
            texts = [t or "" for _, t, _ in held]
            own = [k for k in range(len(held) - 1) if not held[k][2]]
            edited = [texts[k][:len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][:len(texts[k]) // 2] for k in own]
            plain = digests([t.encode() for t in texts], ranks)
            changed = digests([t.encode() for t in edited], ranks) if own else []
            yield pa.RecordBatch.from_arrays([
                pa.array([held[k][0] for k in own], pa.int64()), pa.array([len(texts[k]) for k in own], pa.int64()),
                pa.array(edited, pa.string()), pa.array([written(plain[k]) for k in own], pa.string()),
                pa.array([written(d) for d in changed], pa.string()),
                pa.array([likeness(plain[k], d) for k, d in zip(own, changed)], pa.float64()),
                pa.array([likeness(plain[k], plain[k + 1]) for k in own], pa.float64()),
            ], ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            held = held[-1:]

    return with_next(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
