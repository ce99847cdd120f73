"""Vector operators against brute force, on small made-up vectors with odd rows among them."""

import numpy as np
import pytest

from sellthrough.llm import close_vectors
from sellthrough.llm.close_vectors import near_duplicate_vectors
from sellthrough.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _vectors(count=400, seed=3):
    """Groups of near copies around random centres, exact copies, and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 8, 16))
    rows = [(i, (centres[i % 7 if i % 3 == 0 else i % len(centres)] + 0.08 * rng.normal(size=16)).tolist()) for i in range(count)]
    rows += [(count + i, rows[5][1]) for i in range(60)]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0, 3.0]]
    rows += [(9000 + i, v) for i, v in enumerate(odd)]
    return [(i, v, None if i % 50 == 49 else i % 4, "clashing column") for i, v in rows]


def _usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def _padded(rows):
    return np.array([np.float32(v + [0.0] * (16 - len(v))).astype(float) for v in rows])


@pytest.mark.parametrize("block", [32, 1024])
def test_near_duplicates_match_all_pairs(spark, block):
    rows = _vectors()
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if _usable(r[1]) and any(r[1])]
    x = _padded([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    group = np.arange(len(good))
    for _ in range(len(good)):
        group = np.array([group[row].min() for row in near])
    for k, r in enumerate(good):
        assert found[r[0]]["n_links"] == near[k].sum() - 1
        assert found[r[0]]["component_id"] == min(good[i][0] for i in np.flatnonzero(group == group[k]))
    for r in rows:
        if r not in good:
            assert (found[r[0]]["n_links"], found[r[0]]["component_id"]) == (0, r[0])


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_close_pairs_get_equal_hashes_more_often_than_others():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1)[:, None] * x
    y = 0.95 * x + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    same = np.mean([(close_vectors._hashes(x, k)[:, 0] == close_vectors._hashes(y, k)[:, 0]).mean() for k in range(12)])
    other = (close_vectors._hashes(x, 0)[:, 0] == close_vectors._hashes(x[::-1], 0)[:, 0]).mean()
    assert same > 0.5 and other < 0.05


def test_hard_negatives_match_full_ranking(spark):
    rows = _vectors()
    rows += rows[:3]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = table.where("vec_id % 10 = 0")
    found = {tuple(r) for r in hard_negatives(table, anchors).collect()}
    good = sorted({r[0]: r for r in rows if _usable(r[1]) and r[2] is not None}.values())
    ids, labels = [r[0] for r in good], [r[2] for r in good]
    q = np.floor(256 * _padded([r[1] for r in good])).astype(int)
    expected = set()
    for a in range(len(good)):
        if ids[a] % 10:
            continue
        scores = (q @ q[a]).tolist()
        order = sorted(range(len(good)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            window = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(ids[a], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(window[:5], 1)}
    assert len(expected) > 100 and found == expected


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, empty).count() == 0
