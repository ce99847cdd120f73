"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a rule (a conjunction of
threshold tests).  A logistic regression with an L1 penalty keeps few rules, and the score is a
plain Spark column expression over the statistics.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellthrough.llm.arrays import SMALL_SLICE_BYTES, numbered, slices, span_hashes, staged, text_bytes, words

# Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.001

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER = range(7)
_KINDS = np.full(256, _SYMBOL, np.uint8)
_KINDS[ord("A"):ord("Z") + 1] = _UPPER
_KINDS[ord("a"):ord("z") + 1] = _LOWER
_KINDS[ord("0"):ord("9") + 1] = _DIGIT
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[[ord(c) for c in ".,;:?'\"-()"]] = _STOP
_KINDS[128:] = _OTHER

STATISTICS = tuple("stat_" + s for s in (
    "length", "words", "upper", "digits", "spaces", "stops", "symbols", "other", "word_length", "repeated", "packed"))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``STATISTICS`` (doubles) of each whole ``text``; columns of the same names are replaced.

    They are the logarithms of the byte and word counts; the shares of bytes that are A-Z, digits,
    white space, sentence punctuation, other ASCII signs and non-ASCII; the mean bytes of a word;
    the share of words equal to the word before; and the compressed share of the text's size.  All
    are 0 for null and empty texts.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SMALL_SLICE_BYTES):
            x, at = text_bytes(batch.column("text"))
            size = np.diff(at)
            share = 1 / np.maximum(size, 1)
            kinds = _KINDS[x]
            starts, ends, row = words(x, at)
            n_words = np.bincount(row, minlength=len(size))
            hashes = span_hashes(x, starts, ends)
            again = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[:len(row)]
            data = x.tobytes()
            found = [np.log1p(size), np.log1p(n_words)]
            found += [_sums(kinds == k, at) * share for k in (_UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER)]
            found += [
                np.bincount(row, ends - starts, len(size)) / np.maximum(n_words, 1),
                np.bincount(row, again, len(size)) / np.maximum(n_words, 1),
                np.array([len(zlib.compress(data[a:b], 1)) if b > a else 0 for a, b in zip(at[:-1].tolist(), at[1:].tolist())]) * share,
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(v, pa.float64()) for v in found]],
                                             [*batch.schema.names, *STATISTICS])

    docs = docs.drop(*STATISTICS)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(measure, fields + "".join(f", {s} double" for s in STATISTICS))


def tree_rules(description: str) -> set[tuple[tuple[int, str, float], ...]]:
    """All paths of a printed decision tree, each as ``(feature, "<=" or ">", threshold)`` tests."""
    rules, path = set(), []
    for line in description.splitlines():
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            depth = len(test[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(test[2]), test[3], float(test[4])))]
            rules.add(tuple(sorted(p[1] for p in path)))
    return rules


def _holds(rule: tuple[tuple[int, str, float], ...]) -> Column:
    tests = [F.col(STATISTICS[i]) <= v if sign == "<=" else F.col(STATISTICS[i]) > v for i, sign, v in rule]
    held = tests[0]
    for test in tests[1:]:
        held = held & test
    return held.cast("double")


def fit_score(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Column:
    """The score column, from 0 to 1, for tables with the ``STATISTICS``.

    ``labelled`` has ``doc_id``, ``label`` (0 or 1) and the statistics.  Above ``training_rows``
    rows, a sample chosen by the hash of ``doc_id`` is fitted.  Without labels of both kinds the
    score is the only label seen, or 0.5.
    """
    labelled = labelled.select("doc_id", F.col("label").cast("double").alias("label"), *STATISTICS).where("label in (0, 1)")
    seen = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return F.lit(next(iter(seen), 0.5))
    share = training_rows / sum(seen.values())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The fit reads its rows many times, so they are written once, in few files.
    labelled = staged(labelled.coalesce(6), "training-rows")
    table = labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(table)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    if not rules:
        return F.lit(seen[1.0] / sum(seen.values()))
    table = labelled.select("label", array_to_vector(F.array(*[_holds(r) for r in rules])).alias("features"))
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60).fit(table)
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray().tolist()):
        if weight:
            total = total + _holds(rule) * weight
    return 1 / (1 + F.exp(-total))


def labelled_statistics(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """``statistics`` with the ``label`` of ``labels(doc_id, label)``; the smallest where labels differ."""
    one = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    return statistics.join(one, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``, learned from ``labels(doc_id, label)``.

    Every row is judged by its text alone, empty and null texts too.
    """
    measured = with_statistics(numbered(docs))
    # Texts are measured again for the choice: that takes less than a second copy of them all on disk.
    score = fit_score(labelled_statistics(staged(measured.select("doc_id", *STATISTICS), "text-statistics"), labels))
    return measured.where(score >= least).drop(*STATISTICS).toDF(*docs.columns)
