"""Passages of a benchmark in a corpus, also where they were reworded.

Benchmark passages become TF-IDF vectors, and a distributed randomised singular value decomposition
gives the latent space they lie in, one for each group of at most as many passages as it has
dimensions, so that no passage loses length there.  Long passages are cut into parts, and every stretch
of every document is compared with all parts of about its length.  A candidate is confirmed by the longest common subsequence of words; one
that is only similar must also hold the words of the passage's answer: its last sentence, or the closing
words if it has only one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.llm.arrays import numbered, slices, span_hashes, text_bytes, words

# Words of the longest and the shortest stretches; each begins half a stretch after the one before.
STRETCH, SHORTEST = 32, 2
DIMENSIONS, SPARE = 256, 16
LEAST_COSINE = 0.35
# Share of a passage's words, in order, that makes a copy; that makes a paraphrase if the answer is there too.
COPY, PARAPHRASE, ANSWER = 0.8, 0.55, 0.8
# The answer of a passage of one sentence: so many closing words, but at most a quarter of it.
CLOSING = 5
# Characters of passages that are searched for in one pass over the documents.
BLOCK_CHARS = 1_000_000

# ASCII letters in lower case; ASCII signs and controls as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[k for k in range(128) if not chr(k).isalnum()]] = 32


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The hash and row of each word, case and signs aside."""
    x, at = text_bytes(column)
    x = _PLAIN[x]
    starts, ends, row = words(x, at)
    return span_hashes(x, starts, ends), row, len(at) - 1


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


class Passages:
    """A block of benchmark passages: their words, vocabulary and answers."""

    def __init__(self, rows: list):
        self.ids = [r["item_id"] for r in rows]
        texts = [r["text"] for r in rows]
        hashes, row, n = _hashed_words(pa.array(texts, pa.string()))
        self.vocabulary = np.unique(hashes)
        self.words = np.split(_find(self.vocabulary, hashes), np.cumsum(np.bincount(row, minlength=n))[:-1])
        sentences = [[s for s in re.split(r"[.!?]+\s*", t) if s.strip()] for t in texts]
        hashes, row, n = _hashed_words(pa.array([s[-1] if s else "" for s in sentences], pa.string()))
        last = np.split(_find(self.vocabulary, hashes), np.cumsum(np.bincount(row, minlength=n))[:-1])
        self.answers = [w if len(s) > 1 else w[-max(1, min(CLOSING, len(w) // 4)):] for s, w in zip(sentences, last)]


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = model.value, 0
        total = np.zeros(len(known), np.int64)
        for batch in slices(batches):
            hashes, row, size = _hashed_words(batch.column("text"))
            at = _find(known, hashes)
            pairs = np.unique((row * len(known) + at)[at >= 0])
            total += np.bincount(pairs % max(1, len(known)), minlength=len(known))
            n += size
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known))), pa.array(np.append(n, total))], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[found["word"].to_numpy(np.int64) + 1] = found["n"]
    return total[1:], int(total[0])


def latent_space(passages: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading right singular vectors, one column each, of the TF-IDF rows of ``passages(words)``.

    ``words`` are places in ``weights``.

    The matrix is never gathered: tasks send its product with a narrow random matrix, and then its
    Gram matrix within the space that the product spans.
    """
    spark, size = passages.sparkSession, len(weights)
    width = min(dimensions + SPARE, size)

    def product(basis: np.ndarray, inner: bool) -> np.ndarray:
        model = spark.sparkContext.broadcast((weights, basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, basis = model.value
            total = np.zeros((width if inner else size, width))
            for batch in batches:
                column = batch.column("words")
                at, row = column.flatten().to_numpy(), pc.list_parent_indices(column).to_numpy()
                image = np.zeros((len(batch), width))
                np.add.at(image, row, basis[at] * weights[at, None])
                if inner:
                    total += image.T @ image
                else:
                    np.add.at(total, at, image[row] * weights[at, None])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["row", "part"])

        def add(table: pa.Table) -> pa.Table:
            parts = np.array([r.as_py() for r in table["part"]])
            return pa.table({"row": table["row"][:1], "part": pa.array([parts.sum(axis=0)], pa.list_(pa.float64()))})

        rows = passages.select("words").mapInArrow(multiply, "row long, part array<double>").groupBy("row").applyInArrow(
            add, "row long, part array<double>").toPandas().sort_values("row")
        return np.array(rows["part"].tolist())

    sketch = np.linalg.qr(product(np.random.default_rng(5).standard_normal((size, width)), False))[0]
    strength, turn = np.linalg.eigh(product(sketch, True))
    return (sketch @ turn[:, np.argsort(-strength)[:dimensions]]).astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each place of ``a``."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, common``: which passages of ``benchmark(item_id, text)`` are in which documents.

    ``common`` is the share of the passage's words that a stretch of the document has in the same
    order, ``cosine`` the latent likeness that led there; both are the best of the document.  Words are
    compared without case and ASCII signs.  Null and wordless texts on either side match nothing.  Rows
    that repeat an id are searched one by one and reported once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    blocks = -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = spark.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = found.unionByName(_search(docs, block))
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def _parts(words: list[np.ndarray]) -> dict[int, list[tuple[int, np.ndarray]]]:
    """For each length of stretches, the parts to search with them: place and words of the passage part."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, word in enumerate(words):
        for part in np.array_split(word, max(1, len(word) // STRETCH)):
            stretch = STRETCH
            while stretch > SHORTEST and len(part) < 0.75 * stretch:
                stretch //= 2
            found.setdefault(stretch, []).append((item, part))
    return found


class Group:
    """Parts of passages that share a latent space: their passages' places in the block and their vectors."""

    def __init__(self, spark: SparkSession, weights: np.ndarray, stretch: int, parts: list[tuple[int, np.ndarray]]):
        self.stretch, self.items = stretch, [item for item, _ in parts]
        own = np.unique(np.concatenate([part for _, part in parts]))
        # The place of each word of the block among the group's own; the last one stands for all others.
        self.place = np.full(len(weights) + 1, len(own), np.int32)
        self.place[own] = np.arange(len(own))
        # As an Arrow table, which Spark reads without further Python workers beside those of the next step.
        words = pa.array([self.place[part] for _, part in parts], pa.list_(pa.int32()))
        rows = spark.createDataFrame(pa.table({"words": words})).coalesce(2)
        space = latent_space(rows, weights[own]) * weights[own, None]
        self.space = np.append(space, np.zeros((1, space.shape[1])), axis=0).astype(np.float32)
        self.norms = np.maximum([np.sqrt((np.bincount(part, weights[part]) ** 2).sum()) for _, part in parts], 1e-9)
        self.least = min((weights[part] ** 2).sum() for _, part in parts)
        latent = np.array([self.space[self.place[part]].sum(axis=0) for _, part in parts])
        self.latent = (latent / self.norms[:, None]).astype(np.float32)


def _search(docs: DataFrame, block: DataFrame) -> DataFrame:
    items = Passages(block.collect())
    often, n_docs = _document_frequencies(docs, items.vocabulary)
    weights = np.log((n_docs + 1) / (often + 0.5))
    groups = [Group(docs.sparkSession, weights, stretch, parts[k:k + DIMENSIONS])
              for stretch, parts in _parts(items.words).items() for k in range(0, len(parts), DIMENSIONS)]
    model = docs.sparkSession.sparkContext.broadcast((items, weights, groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, groups = model.value
        # A word that no passage has is as rare as the rarest of theirs.
        squares = np.append(weights, weights.max()) ** 2
        for batch in slices(batches):
            hashes, row, n = _hashed_words(batch.column("text"))
            at = _find(items.vocabulary, hashes)
            ends = np.cumsum(np.bincount(row, minlength=n))
            begins = np.append(0, ends[:-1])
            own = np.append(0, np.cumsum(squares[at]))
            hits, stretch = [], 0
            for group in groups:
                if group.stretch != stretch:
                    stretch = group.stretch
                    # Stretches start at every half stretch of each row; the last of a row may be shorter.
                    step = stretch // 2
                    many = np.where(ends > begins, np.maximum(0, -(-(ends - begins - stretch) // step)) + 1, 0)
                    owner = np.repeat(np.arange(n), many)
                    first = begins[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many))
                    last = np.minimum(first + stretch, ends[owner])
                    norm = own[last] - own[first]
                none = len(group.space) - 1
                word = group.place[at]
                shared = np.append(0, np.cumsum(np.where(word < none, squares[at], 0)))
                # The cosine is at most the share of the stretch's length that lies on words of passages.
                some = np.flatnonzero(shared[last] - shared[first] >= LEAST_COSINE**2 * np.minimum(norm, group.least))
                for begin in range(0, len(some), 2000):
                    chosen = some[begin:begin + 2000]
                    vectors = np.zeros((len(chosen), group.space.shape[1]), np.float32)
                    for k in range(stretch):
                        place = first[chosen] + k
                        vectors += group.space[np.where(place < last[chosen], word[np.minimum(place, len(at) - 1)], none)]
                    along, length = vectors @ group.latent.T, np.sqrt(norm[chosen])[:, None]
                    # Rare words around a copy lengthen the stretch, but must not hide a part of common words.
                    for i, j in zip(*np.nonzero(along >= LEAST_COSINE * np.minimum(length, group.norms))):
                        k, item = chosen[i], group.items[j]
                        target = items.words[item].tolist()
                        reach = len(target)
                        region = at[max(begins[owner[k]], first[k] - reach):min(ends[owner[k]], last[k] + reach)].tolist()
                        common = common_subsequence(target, region) / len(target)
                        if common < COPY:
                            answer = set(items.answers[item].tolist())
                            if common < PARAPHRASE or len(answer.intersection(region)) < ANSWER * len(answer):
                                continue
                        hits.append((int(owner[k]), items.ids[item], float(along[i, j] / length[i, 0]), common))
            rows, ids, cosines, shares = zip(*hits) if hits else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()),
                pa.array(cosines, pa.float64()), pa.array(shares, pa.float64()),
            ], ["doc_id", "item_id", "cosine", "common"])

    return docs.mapInArrow(search, "doc_id long, item_id long, cosine double, common double")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return numbered(docs).join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti").toDF(*docs.columns)
