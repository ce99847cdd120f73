"""Hard negatives by Fagin's threshold algorithm.

A hard negative of an anchor and one of its positives has another label, but scores almost as high
as the positive.  Scores are inner products of integer vectors.

All rows are dealt into blocks, and every block meets every group of anchors in a task of its own.  A
task sorts its rows by each dimension once.  For an anchor it reads these lists in step, from the end
that the sign of the anchor's component favours, and scores each row it meets.  A row not yet met
scores at most the threshold: the anchor's score with the components read last.  Reading stops when
that is below what the search still needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellthrough.llm.arrays import staged
from sellthrough.llm.vectors import matrix

BLOCK_ROWS = 8192
GROUP_ANCHORS = 1024
SCALE = 256
# Rows read from each list before the first test of the threshold; each later test reads four times as many.
FIRST_DEPTH = 64


class SortedLists:
    """The rows of ``values`` in order of each dimension, from either end.

    List ``k`` starts with the highest value of dimension ``k``, list ``-1 - k`` with its lowest.
    ``place`` has each row's place in each list, ``values`` the value at each place.
    """

    def __init__(self, values: np.ndarray):
        self.rows = np.ascontiguousarray(values)
        order = np.argsort(-values, axis=0, kind="stable").T
        place = np.empty(order.shape, np.int32)
        np.put_along_axis(place, order, np.arange(len(values), dtype=np.int32)[None, :], axis=1)
        ranked = np.take_along_axis(values.T, order, axis=1)
        self.place = np.concatenate([place, (len(values) - 1 - place)[::-1]])
        self.values = np.concatenate([ranked, ranked[::-1, ::-1]])


def threshold_search(anchor: np.ndarray, lists: SortedLists, ids: np.ndarray, allowed: np.ndarray,
                     windows: list[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window ``(low, high)`` of scores, the ``most`` best allowed rows and their scores.

    Higher scores come first, ties by smaller id.
    """
    used = np.flatnonzero(anchor)
    read = np.where(anchor[used] > 0, used, -1 - used)
    n = len(lists.rows)
    # The depth at which the first of the lists reaches each row.
    reached = lists.place[read].min(axis=0) if len(used) else np.zeros(n, np.int32)
    seen, scores = np.zeros(n, bool), np.zeros(n)
    depth, until = 0, FIRST_DEPTH
    while depth < n:
        until = min(n, until)
        fresh = np.flatnonzero((reached >= depth) & (reached < until))
        # From a quarter of the block on, one product over it is cheaper than gathering the rows.
        scores[fresh] = lists.rows[fresh] @ anchor if 4 * len(fresh) < n else (lists.rows @ anchor)[fresh]
        seen[fresh] = True
        threshold = anchor[used] @ lists.values[read, until - 1]
        depth, until = until, 4 * until
        found = scores[seen & allowed]
        for low, high in windows:
            inside = found[(found >= low) & (found <= high)]
            needed = np.partition(inside, -most)[-most] if len(inside) >= most else low
            if threshold >= needed:
                break
        else:
            break
    results = []
    for low, high in windows:
        rows = np.flatnonzero(seen & allowed & (scores >= low) & (scores <= high))
        best = rows[np.lexsort((ids[rows], -scores[rows]))[:most]]
        results.append((best, scores[best]))
    return results


def _integer_rows(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` of the usable rows, components times ``SCALE`` rounded down."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, usable = matrix(batch.column("embedding"))
            kept = pa.array(np.flatnonzero(usable))
            whole = np.floor(SCALE * x[usable])
            at = np.arange(len(whole) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(kept), batch.column("label").take(kept),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(whole.ravel().astype(np.float64)))], ["vec_id", "label", "vector"])

    rows = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    whole = rows.mapInArrow(convert, "vec_id long, label string, vector array<double>")
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _search(rows: DataFrame, anchors: DataFrame, most: int, least_percent: int) -> DataFrame:
    """The ``most`` best rows of each block for each of an anchor's ``windows(positive_id, positive_score)``.

    A window without a positive takes the anchor's own label and any score; others take other labels
    and ``least_percent`` to 100 percent of the positive's score.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    each_block, each_group = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    met = rows.select("*", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"), block.alias("block"), each_group.alias("group"))
    met = met.unionByName(anchors.select("*", group.alias("group"), each_block.alias("block")))

    def search(table: pa.Table) -> pa.Table:
        asked = table["windows"].is_valid().to_numpy()
        vectors, _ = matrix(table["vector"])
        values = vectors[~asked]
        lists = SortedLists(values)
        ids = table["vec_id"].to_numpy()[~asked]
        labels = np.array(table["label"].to_pylist(), object)
        parts = []
        for at in np.flatnonzero(asked).tolist():
            anchor, windows = table["vec_id"][at].as_py(), table["windows"][at].as_py()
            own = labels[~asked] == labels[at]
            for allowed, some in ((own & (ids != anchor), [w for w in windows if w["positive_id"] is None]),
                                  (~own, [w for w in windows if w["positive_id"] is not None])):
                limits = [(-np.inf, np.inf) if w["positive_id"] is None
                          else (-(-least_percent * w["positive_score"] // 100), w["positive_score"]) for w in some]
                for w, (best, scores) in zip(some, threshold_search(vectors[at], lists, ids, allowed, limits, most)):
                    parts += [(anchor, w["positive_id"], w["positive_score"], i, int(v)) for i, v in zip(ids[best].tolist(), scores.tolist())]
        columns = zip(*parts) if parts else [[]] * 5
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "positive_id", "positive_score", "id", "score"), columns)})

    found = met.groupBy("block", "group").applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` has the ``vec_id`` of those to
    search for.  Components are multiplied by 256 and rounded down; a score is the inner product of
    two such vectors.  Higher scores come first, ties by smaller id.  An anchor's positives are its
    ``positives`` best other rows of its label.  The negatives of each are the ``negatives`` best rows
    of other labels that score from ``least_percent`` to 100 percent of the positive.

    Rows with a null id, label or vector, an empty vector, or a component that is null or not finite
    take no part.  Shorter vectors count as ending in zeros.  Of rows that repeat an id, the least by
    label and vector counts.  Other columns are ignored; an empty table gives no rows.
    """
    rows = staged(_integer_rows(vectors), "integer-vectors")
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    any_score = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score")))
    near = _search(rows, asked.withColumn("windows", any_score), positives, least_percent)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("windows"))
    asked = staged(asked.join(windows, "vec_id"), "anchor-positives")
    return _search(rows, asked, negatives, least_percent).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
