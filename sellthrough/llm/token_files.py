"""Token-id files: documents in ascending id order, as patched frame-of-reference blocks.

A file is a Parquet table that Spark commits, so a lost executor leaves no
half-written output.  Each row is one segment with the columns

* ``part``, ``first_id``: the write partition (ascending in document order), and the number of ids
  that precede the segment in it;
* ``doc_ids``, ``lengths``: the documents of the segment in order, and how many ids each has;
* ``payload``: the ids of all its documents, in blocks of ``BLOCK`` ids (the last may be shorter).

The payload holds, little-endian: the number of ids (uint32), the number of blocks (uint32), the
byte offset of each block (uint32 each), then the blocks.  A block holds its minimum (uint32), the bit
width (uint8), the number of exceptions (uint16), the exceptions' positions (uint16 each) and their
remaining high bits (uint32 each), then the low bits of all differences to the minimum, packed.  The
width is the bit length at one of ``PERCENTILES`` of the block's differences: the one that makes
the block smallest.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.llm.arrays import slices
from sellthrough.llm.tokens import encoder

BLOCK = 1024
PERCENTILES = (50, 75, 90, 95, 99, 100)
SEGMENT_IDS = 500_000
_HEAD = struct.Struct("<IBH")
SEGMENT_SCHEMA = "part int, first_id long, doc_ids array<long>, lengths array<long>, payload binary"


def _bit_length(v: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(v.astype(np.float64) + 1)).astype(np.int64)


def pack(ids: np.ndarray) -> bytes:
    """The payload for ``ids`` (uint32)."""
    blocks = []
    whole = len(ids) // BLOCK * BLOCK
    groups = [g for g in (ids[:whole].reshape(-1, BLOCK), ids[whole:].reshape(1, -1)) if g.size]
    for group in groups:
        low = group.min(axis=1)
        rest = group - low[:, None]
        ranked = np.sort(rest, axis=1)
        at = [(len(rest[0]) - 1) * p // 100 for p in PERCENTILES]
        widths = _bit_length(ranked[:, at])
        over = np.stack([(rest >> w[:, None].astype(np.uint32) > 0).sum(axis=1) if (w < 32).all()
                         else (rest.astype(np.uint64) >> w[:, None].astype(np.uint64) > 0).sum(axis=1)
                         for w in widths.T], axis=1)
        best = np.argmin(widths * len(rest[0]) + over * 48, axis=1)
        chosen = widths[np.arange(len(rest)), best]
        made: list[bytes] = [b""] * len(rest)
        for w in np.unique(chosen).tolist():
            rows = np.flatnonzero(chosen == w)
            some = rest[rows]
            high = (some.astype(np.uint64) >> np.uint64(w)).astype("<u4")
            bits = np.unpackbits(some.astype(">u4").view(np.uint8).reshape(len(rows), -1, 4), axis=2)
            packed = np.packbits(bits[:, :, 32 - w:].reshape(len(rows), -1), axis=1)
            for k, row in enumerate(rows.tolist()):
                odd = np.flatnonzero(high[k])
                made[row] = b"".join((_HEAD.pack(int(low[row]), w, len(odd)), odd.astype("<u2").tobytes(),
                                      high[k][odd].tobytes(), packed[k].tobytes()))
        blocks += made
    starts = 8 + 4 * len(blocks) + np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join((struct.pack("<II", len(ids), len(blocks)), starts.astype("<u4").tobytes(), *blocks))


def unpack_block(payload: bytes, number: int) -> np.ndarray:
    """The ids of one block, found through the index of block starts."""
    n, blocks = struct.unpack_from("<II", payload)
    size = min(BLOCK, n - number * BLOCK)
    (at,) = struct.unpack_from("<I", payload, 8 + 4 * number)
    low, w, odd = _HEAD.unpack_from(payload, at)
    at += _HEAD.size
    where = np.frombuffer(payload, "<u2", odd, at)
    high = np.frombuffer(payload, "<u4", odd, at + 2 * odd)
    packed = np.frombuffer(payload, np.uint8, (size * w + 7) // 8, at + 6 * odd)
    bits = np.zeros((size, 32), np.uint8)
    bits[:, 32 - w:] = np.unpackbits(packed, count=size * w).reshape(size, w)
    found = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    if odd:
        found[where] |= (high.astype(np.uint64) << np.uint64(w)).astype(np.uint32)
    return found + np.uint32(low)


def unpack(payload: bytes) -> np.ndarray:
    """All ids of a payload."""
    _, blocks = struct.unpack_from("<II", payload)
    return np.concatenate([unpack_block(payload, k) for k in range(blocks)] or [np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write ``docs(doc_id, text)`` as token ids, each document followed by ``end_id``.

    Null texts are empty documents.  Rows that repeat a ``doc_id`` are
    documents of their own, side by side; null ids come first.  Other
    columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), 0, []
        encode = encoder(tokenizer, True).encode
        end = np.uint32(end_id).tobytes()
        doc_ids: list = []
        size = 0

        def close() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in held]
            row = [[part], [before], [doc_ids], [lengths], [pack(np.frombuffer(b"".join(held), "<u4"))]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              ["part", "first_id", "doc_ids", "lengths", "payload"])

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                held.append(ids + end)
                doc_ids.append(doc_id)
                size += len(held[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    before, held, doc_ids, size = before + size, [], [], 0
        if held:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(F.col("doc_id"), F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the ids of all documents before; ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first_id"]), pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], ["part", "doc_id", "start", "n_tokens", "token_ids"])

    # One row for each write partition: their ids in total, added up in order.
    ends = files.groupBy("part").agg(F.max(F.col("first_id") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    bases = ends.selectExpr("part", "sum(n) over (order by part rows between unbounded preceding and current row) - n as base")
    return (
        files.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, token_ids binary")
        .join(F.broadcast(bases), "part")
        .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "token_ids")
    )
