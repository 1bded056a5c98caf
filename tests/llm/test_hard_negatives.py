"""Hard negatives against scoring every row with every anchor."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives


def usable(row) -> bool:
    return row[0] is not None and row[1] is not None and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[2])


def expected(rows, every: int) -> list:
    """The definition, followed literally."""
    table = {row[0]: (row[1], [math.floor(256 * x) for x in row[2]]) for row in rows if usable(row)}
    found = []
    for anchor in table:
        if anchor % every:
            continue
        label, own = table[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in table.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few directions, many of them equal, with odd rows among them."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(9)]
    made = []
    for i in range(1200):
        centre = rng.choice(centres)
        made.append((i, rng.randrange(4), [x + (0 if i % 3 else rng.gauss(0, 0.1)) for x in centre]))
    odd = [(1205, None, centres[0]), (1210, 1, None), (1220, 1, [None] + centres[0][1:]), (1230, 1, [math.nan] + centres[0][1:])]
    odd += [(1240, 2, [math.inf] + centres[0][1:]), (None, 1, centres[0]), (1250, 3, [0.0] * 12), (1260, 77, centres[1]), (-20, 1, centres[2])]
    return made + odd


@pytest.mark.parametrize(("limit", "anchors", "block"), [(hard_negatives.BROADCAST_BYTES, 4096, 8192), (0, 10, 100)])
def test_equals_brute_force(spark, monkeypatch, rows, limit, anchors, block):
    monkeypatch.setattr(hard_negatives, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "STRIDE", block // 4)
    repeated = rows + rows[:50]
    table = spark.createDataFrame([(*r, 1) for r in repeated], "vec_id long, label int, embedding array<double>, rank int").repartition(3)
    mined = hard_negatives.mine(table, F.col("vec_id") % 20 == 0)
    found = sorted(map(tuple, mined.collect()))
    assert found == expected(rows, 20) and len(found) > 500


def test_shared_lists_bound_every_product(rows):
    import numpy as np

    vectors = np.array([r[2] for r in rows[:600]]) * 256
    anchors = np.floor(vectors[::7]).astype(np.int32)
    vectors = np.floor(vectors).astype(np.int32)
    seen = []
    for members, order, bounds in hard_negatives.shared_lists(anchors, vectors):
        assert (np.diff(bounds) <= 0).all()
        lengths = np.linalg.norm(anchors[members], axis=1)[:, None]
        assert (anchors[members] @ vectors[order].T <= lengths * bounds + 1e-3).all()
        seen += members.tolist()
    assert sorted(seen) == list(range(len(anchors)))


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [0.5])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(table, F.col("vec_id") == 2).count() == 0
    assert hard_negatives.mine(table, F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 1).count() == 0
