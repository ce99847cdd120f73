"""Language of a text by prediction by partial matching over bytes.

For each language a context tree counts which byte follows which earlier bytes, up to ``ORDER`` of
them.  The code length of a byte is taken at the longest context known, with an escape to the next
shorter one for bytes that never followed it.  All trees are frozen after training and compiled into
tables, so that the exact code length of a whole text is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import slices, text_bytes

ORDER = 3
# Documents of each language that the trees learn from at most, and how often a context must occur.
TRAINING_DOCS = 1500
LEAST_CONTEXT = 20
UNKNOWN = "und"
_START = 0  # stands for the bytes before a text


def _sample(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of each ``lang`` at most, chosen by the hash of ``doc_id`` and text."""
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return docs
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, int(min(1.0, most / n) * 1_000_000))])
    return docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")])


def _grams(x: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """At each byte, the integer made of the ``order`` bytes before it and itself."""
    code = x.astype(np.int64)
    inside = np.arange(len(x)) - np.repeat(at[:-1], np.diff(at))
    for k in range(1, order + 1):
        before = np.full(len(x), _START, np.int64)
        before[k:] = x[:len(x) - k]
        before[inside < k] = _START
        code |= before << (8 * k)
    return code


def count_contexts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``lang, gram, n``: how often each run of ``order + 1`` bytes occurs in ``docs(lang, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, at = text_bytes(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            row = np.repeat(langs.indices.to_numpy(), np.diff(at)).astype(np.int64)
            keys, n = np.unique(row << 40 | _grams(x, at, order), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys >> 40)), pa.array(keys & (1 << 40) - 1), pa.array(n)], ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


class ContextTrees:
    """The frozen trees of all languages, compiled from the counts of ``gram`` (see above)."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER, least: int = LEAST_CONTEXT):
        self.langs, self.order = sorted(counts), order
        # Contexts of each length that occur often enough in all languages together; the root is 0.
        everything = np.concatenate([counts[k][0] for k in self.langs]), np.concatenate([counts[k][1] for k in self.langs])
        self.nodes: list[np.ndarray] = [np.zeros(1, np.int64)]
        for k in range(1, order + 1):
            contexts, at = np.unique(everything[0] >> 8 & (1 << 8 * k) - 1, return_inverse=True)
            known = contexts[np.bincount(at, everything[1]) >= least]
            self.nodes.append(known[np.isin(known & (1 << 8 * (k - 1)) - 1, self.nodes[-1])])
        first = np.cumsum([0, *map(len, self.nodes)])
        # steps[k][node, byte]: the node of a context of k bytes when one earlier byte is known too.
        self.steps = []
        for k in range(order):
            step = np.repeat(np.arange(first[k + 1], dtype=np.int32)[:, None], 256, axis=1)
            longer = self.nodes[k + 1]
            parent = first[k] + np.searchsorted(self.nodes[k], longer & (1 << 8 * k) - 1)
            step[parent, longer >> 8 * k] = first[k + 1] + np.arange(len(longer))
            self.steps.append(step)
        self.bits = np.zeros((len(self.langs), first[-1], 256), np.float32)
        for bits, lang in zip(self.bits, self.langs):
            grams, n = counts[lang]
            shorter = np.full((1, 256), 1 / 256)
            for k, nodes in enumerate(self.nodes):
                context = grams >> 8 & (1 << 8 * k) - 1
                at = np.minimum(np.searchsorted(nodes, context), len(nodes) - 1) if len(nodes) else context
                known = nodes[at] == context if len(nodes) else np.zeros(len(grams), bool)
                seen = np.bincount(at[known] * 256 + (grams[known] & 255), n[known], len(nodes) * 256).reshape(-1, 256)
                kinds, total = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
                if k:
                    up = np.searchsorted(self.nodes[k - 1], nodes & (1 << 8 * (k - 1)) - 1)
                    shorter = chances[up]
                # A byte that never followed the context has the escape's share of its shorter chance.
                escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
                chances = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * shorter)
                bits[first[k]:first[k + 1]] = -np.log2(chances)

    def code_lengths(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits for each text (rows) in each language (columns)."""
        inside = np.arange(len(x), dtype=np.int64) - np.repeat(at[:-1], np.diff(at))
        node = np.zeros(len(x), np.int32)
        for k, step in enumerate(self.steps, 1):
            before = np.full(len(x), _START, np.uint8)
            before[k:] = x[:len(x) - k]
            before[inside < k] = _START
            node = step[node, before]
        cell = node.astype(np.int64) << 8 | x
        total = np.zeros((len(self.langs), len(x) + 1))
        for row, bits in zip(total, self.bits):
            np.cumsum(bits.reshape(-1)[cell], out=row[1:], dtype=np.float64)
        return (total[:, at[1:]] - total[:, at[:-1]]).T


def train(docs: DataFrame, most: int = TRAINING_DOCS) -> ContextTrees:
    """Trees for every ``lang`` of ``docs(doc_id, lang, text)``; rows without lang or text are ignored.

    The trees learn from at most about ``most`` whole documents of each language.
    """
    sample = _sample(docs.where("lang is not null and text is not null"), most)
    found = count_contexts(sample).toPandas()
    return ContextTrees({k: (g["gram"].to_numpy(), g["n"].to_numpy()) for k, g in found.groupby("lang")}) if len(found) else None


def predict(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs(doc_id, text)``.

    The language with the shortest code for the whole text wins; the first in alphabetical order
    if several tie.  ``score`` is its share when the languages' chances for an average stretch of up to 50
    bytes are compared.  A text that is null or has no letter is ``und`` with score 0.  Without
    trees (nothing to learn from) every text is ``und``.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        for batch in slices(batches):
            x, at = text_bytes(batch.column("text"))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            if trees is None:
                names, score = [UNKNOWN] * len(batch), np.zeros(len(batch))
            else:
                bits = trees.code_lengths(x, at)
                best = bits.argmin(axis=1)
                size = np.diff(at)
                scaled = (bits - bits.min(axis=1, keepdims=True)) * (np.minimum(size, 50) / np.maximum(size, 1))[:, None]
                score = np.where(lettered, 1 / np.exp2(-scaled).sum(axis=1), 0)
                names = [trees.langs[k] if known else UNKNOWN for k, known in zip(best.tolist(), lettered.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return texts.select("*", lettered).mapInArrow(classify, "doc_id long, lang_pred string, score double")
