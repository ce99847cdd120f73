"""Packing of tokenised documents into training sequences of a fixed length.

The packing is planned from the histogram of piece lengths alone, which has at most one row for
each length up to the capacity, so the driver never sees the pieces.  A configuration linear
program (how often to use each set of lengths that fits a sequence) is solved approximately by
multiplicative weights; its solution is rounded down, and what is left is packed largest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import SMALL_SLICE_BYTES, slices, staged
from sellthrough.llm.tokens import encoder

ROUNDS = 150
LEARNING_RATE = 4.0


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` for ``docs(doc_id, text)``.

    A document is its ids and then ``end_id``.  Only documents above ``capacity`` ids are cut,
    into full pieces and a last one that may be shorter.  Null and empty texts have one piece, the
    end id.  ``token_ids`` are little-endian unsigned 32-bit integers; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(tokenizer, False).encode, np.uint32(end_id).tobytes(), 4 * capacity
        for batch in slices(batches, most=SMALL_SLICE_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids += end
                rows += [(doc_id, k, k * capacity, ids[at:at + step]) for k, at in enumerate(range(0, len(ids), step))]
            doc_ids, pieces, starts, data = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                pa.array([len(x) // 4 for x in data], pa.int64()), pa.array(data, pa.binary()),
            ], ["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, token_ids binary")


def best_pattern(value: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths, and how many of each, with the highest total value that fit ``capacity``.

    ``value[n]`` is the value of one piece of length ``n``; the knapsack is solved exactly.
    """
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        gains = value[1:space + 1] + best[space - 1::-1]
        n = int(gains.argmax())
        best[space], pick[space] = gains[n], n + 1
    pattern: dict[int, int] = {}
    space = capacity
    while space > 0:
        n = int(pick[space])
        if value[n] > 0:
            pattern[n] = pattern.get(n, 0) + 1
        space -= n
    return pattern


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often each is used; together they hold exactly the pieces of ``histogram``."""
    left = np.zeros(capacity + 1, np.int64)
    for n, count in histogram.items():
        left[n] = count
    plan: list[tuple[dict[int, int], int]] = []

    def use(pattern: dict[int, int], times: int) -> None:
        if times > 0:
            plan.append((pattern, times))
            for n, k in pattern.items():
                left[n] -= k * times

    demand, covered = left.astype(float), np.zeros(capacity + 1)
    weights: dict[tuple, float] = {}
    for _ in range(rounds if left.any() else 0):
        # A length's value falls as the share of its pieces that already has a place grows.
        value = np.where(demand > 0, np.exp(-LEARNING_RATE * covered) / np.maximum(demand, 1), 0) * np.arange(capacity + 1)
        pattern = best_pattern(value, capacity)
        times = min(demand[n] / k for n, k in pattern.items())
        key = tuple(sorted(pattern.items()))
        weights[key] = weights.get(key, 0) + times
        for n, k in pattern.items():
            covered[n] += times * k / demand[n]
    scale = max(1.0, covered.max())
    for key, times in sorted(weights.items(), key=lambda x: -x[1]):
        use(dict(key), min(int(times / scale), *(int(left[n]) // k for n, k in key)))
    # Each pass uses up at least one length, so there are at most ``capacity`` of them.
    while left.any():
        lengths = np.flatnonzero(left)
        pattern, space = {}, capacity
        while (at := int(np.searchsorted(lengths, space, "right")) - 1) >= 0:
            n = int(lengths[at])
            k = min(space // n, int(left[n]) - pattern.get(n, 0))
            if k == 0:
                lengths = np.delete(lengths, at)
                continue
            pattern[n] = pattern.get(n, 0) + k
            space -= n * k
            lengths = lengths[:at]
        use(pattern, min(int(left[n]) // k for n, k in pattern.items()))
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For each length and slot of a pattern: the rank of its first piece, first sequence, offset."""
    slots, taken, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for n, k in sorted(pattern.items(), reverse=True):
            for _ in range(k):
                slots.append((n, taken.get(n, 0), sequence, offset))
                taken[n] = taken.get(n, 0) + times
                offset += n
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity``.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row and any other columns.  Pieces of
    a sequence follow each other without gaps from offset 0.  Pieces of equal length are
    interchangeable.  An empty table gives no rows.  Columns that already have one of the added names
    are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_part", "_rank", "_before")
    schema = pieces.schema

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.repeat(first, counts) + seen[lengths[order]]
            seen[values] += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(ranks)],
                                             [*batch.schema.names, "_part", "_rank"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    ranked = staged(pieces.mapInArrow(rank, f"{fields}, _part int, _rank long"), "pieces")
    counts = staged(ranked.groupBy("_part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_sequences(histogram, capacity))
    before = counts.selectExpr(
        "_part", "length",
        "sum(n) over (partition by length order by _part rows between unbounded preceding and current row) - n as _before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table["length"] << 44 | table["rank"]
        for batch in batches:
            ranks = batch.column("_rank").to_numpy(zero_copy_only=False)
            slot = np.searchsorted(keys, batch.column("length").to_numpy(zero_copy_only=False) << 44 | ranks, "right") - 1
            kept = [batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(table["sequence"][slot] + ranks - table["rank"][slot]), pa.array(table["offset"][slot])],
                [*schema.names, "sequence_id", "offset"])

    return (
        ranked.join(before, ["_part", "length"])
        .select(*schema.names, (F.col("_rank") + F.col("_before")).alias("_rank"))
        .mapInArrow(place, f"{fields}, sequence_id long, offset long")
    )
