"""Stupid-backoff scores of documents under a bigram model of their own corpus.

Words and bigrams are 64-bit hashes, and all of them are counted, however rare.  Each block of
documents sends every word and bigram it has once, with its count in the block, to the partition of the
hash.  There the counts of all blocks are summed, and each block gets the sums of what it sent.  So a
frequent bigram costs a partition one entry for each block, not one for each occurrence, and no
task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import mix, slices, span_hashes, text_bytes, words

BACKOFF = 0.4
# A bigram seen less often backs off to its word.
LEAST_COUNT = 2
BLOCK_BYTES = 4_000_000
# Counted like words: the starts of documents, and all words.
_START, _ALL = np.uint64(0), np.uint64(1)


def _sums(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each key, the sum of ``n`` over all places that have it."""
    if not len(keys):
        return n
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    found = np.empty(len(keys), np.int64)
    found[order] = np.repeat(np.add.reduceat(n[order], first), np.diff(np.append(first, len(keys))))
    return found


def _pack(values: np.ndarray, base: int = 0) -> bytes:
    """A base and the integers on top of it, in as few bytes each as the largest needs, equal ranks side by side, compressed."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return base.to_bytes(8, "little") + len(values).to_bytes(8, "little") + bytes([width]) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> tuple[int, np.ndarray]:
    size, width = int.from_bytes(data[8:16], "little"), data[16]
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = np.frombuffer(pa.decompress(data[17:], size * width, "zstd", asbytes=True), np.uint8).reshape(width, size).T
    return int.from_bytes(data[:8], "little"), values.view("<i8").ravel()


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``_START``, ``_ALL``, each word's hash and then each bigram's; and each row's number of words."""
    single, double, sizes = [], [], []
    for piece in slices(iter([batch])):
        x, at = text_bytes(piece.column("text"))
        starts, ends, row = words(x, at)
        word = span_hashes(x, starts, ends)
        before = np.append(_START, word[:-1])[:len(word)]
        before[np.append(True, row[1:] != row[:-1])[:len(row)]] = _START
        single.append(word)
        double.append(mix(before, word))
        sizes.append(np.bincount(row, minlength=len(piece)))
    return np.concatenate([[_START, _ALL], *single, *double]), np.concatenate(sizes)


def block_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """``block, bucket, keys, counts, texts, sizes, doc_ids`` of ``docs(doc_id, text)``.

    A block has a row for each bucket of hashes that it has words or bigrams in, with their hashes in order and
    counts, and one row with its documents: their texts, compressed, and the texts' sizes.
    """
    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                        ("texts", pa.binary()), ("sizes", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([k * 2**64 // buckets for k in range(buckets)], np.uint64)
        part, number = TaskContext.get().partitionId(), 0
        for batch in slices(batches, most=BLOCK_BYTES):
            hashes, n_words = _hashes(batch)
            keys, n = np.unique(hashes, return_counts=True)
            n[:2] = len(batch), n_words.sum()
            cuts = np.append(np.searchsorted(keys, edges), len(keys)).tolist()
            block = part << 32 | number
            rows = [(block, k, _pack(np.diff(keys[a:b], prepend=keys[a]), int(keys[a])), _pack(n[a:b]), None, None, None)
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            x, at = text_bytes(batch.column("text"))
            texts = pa.compress(x.tobytes(), "zstd", asbytes=True)
            rows.append((block, block % buckets, None, None, texts, np.diff(at).tolist(), batch.column("doc_id").to_pylist()))
            number += 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return docs.mapInArrow(
        count, "block long, bucket int, keys binary, counts binary, texts binary, sizes array<long>, doc_ids array<long>")


def document_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, perplexity`` for each row of ``docs(doc_id, text)``.

    Words are runs without ASCII white space.  A word after another scores their count over the
    first one's count, or ``BACKOFF`` times the word's share of all words if the pair is rarer than
    ``LEAST_COUNT``; a document's start counts as a word before it.  ``log_score`` is the sum of the natural
    logarithms.  Texts without words, and nulls, have 0 words, score 0 and no perplexity.  Rows that
    repeat an id are scored one by one.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_up(table: pa.Table) -> pa.Table:
        counted = np.flatnonzero(table["keys"].is_valid().to_numpy())
        keys = []
        for data in table["keys"].take(pa.array(counted)).to_pylist():
            base, steps = _unpack(data)
            keys.append(np.uint64(base) + np.cumsum(steps.view(np.uint64)))
        n = [_unpack(data)[1] for data in table["counts"].take(pa.array(counted)).to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        sums: list[bytes | None] = [None] * len(table)
        if keys:
            for k, found in zip(counted.tolist(), np.split(_sums(np.concatenate(keys), np.concatenate(n)), cuts)):
                sums[k] = _pack(found)
        return table.drop_columns(["keys", "counts"]).add_column(2, "counts", pa.array(sums, pa.binary()))

    def score(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["texts"] is not None, r["bucket"]))
        about = rows.pop()
        at = np.append(0, np.cumsum(about["sizes"]))
        data = pa.py_buffer(pa.decompress(about["texts"], int(at[-1]), "zstd", asbytes=True))
        texts = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), data])
        hashes, n_words = _hashes(pa.record_batch({"text": texts}))
        n = np.concatenate([_unpack(r["counts"])[1] for r in rows])
        single, double = np.split(n[np.unique(hashes, return_inverse=True)[1][2:]], 2)
        before = np.append(n[0], single[:-1])[:len(single)]
        before[(np.cumsum(n_words) - n_words)[n_words > 0]] = n[0]
        value = np.log(np.where(double >= LEAST_COUNT, double / before, BACKOFF * single / max(1, n[1])))
        return pa.table({"doc_id": pa.array(about["doc_ids"], pa.int64()), "n_words": pa.array(n_words, pa.int64()),
                         "log_score": np.bincount(np.repeat(np.arange(len(n_words)), n_words), value, len(n_words))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summed = block_counts(texts, buckets).groupBy("bucket").applyInArrow(
        add_up, "block long, bucket int, counts binary, texts binary, sizes array<long>, doc_ids array<long>")
    scored = summed.groupBy("block").applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
