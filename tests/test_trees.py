"""Boosted trees and forests: the same splits as a plain search on one machine, and small stored rows."""

from __future__ import annotations

import numpy as np
import pytest

from hoopla.operators import trees

FEATS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    # Made-up rows: few different values per feature, so that each value is a class of its own.
    rng = np.random.default_rng(3)
    x = rng.integers(0, 10, size=(600, 3)).astype(float)
    return x, x[:, 0] * (x[:, 1] > 4) + rng.normal(size=600)


def _tree(x, y, depth, min_rows):
    """Predictions of a regression tree that tries every split of every node."""
    best = None
    for f in range(x.shape[1]) if depth else []:
        for cut in np.unique(x[:, f]):
            low = x[:, f] <= cut
            if min(low.sum(), (~low).sum()) >= min_rows:
                error = y[low].var() * low.sum() + y[~low].var() * (~low).sum()
                if best is None or error < best[0] - 1e-9:
                    best = error, low
    if best is None:
        return np.full(len(y), y.mean())
    out = np.empty(len(y))
    for side in (best[1], ~best[1]):
        out[side] = _tree(x[side], y[side], depth - 1, min_rows)
    return out


def _frame(spark, x, y):
    data = [(*map(float, v), float(t)) for v, t in zip(x, y)]
    return spark.createDataFrame(data, "a double, b double, c double, y double")


def test_trees_split_like_a_plain_search(spark, rows):
    x, y = rows
    want = _tree(x, y, 3, 5)
    for _ in range(4):
        want = want + 0.2 * _tree(x, y - want, 3, 5)
    frame = _frame(spark, x, y)
    model = trees.boosted(frame.repartition(3), "y", FEATS, trees=5, depth=3, share=1.0)
    got = [r["prediction"] for r in model.transform(frame.coalesce(1)).collect()]
    assert got == pytest.approx(list(want))


def test_stored_rows_take_a_byte_per_feature(spark, rows):
    blocks, _ = trees._blocks(_frame(spark, *rows), "y", FEATS)
    assert blocks.map(lambda b: b[1].nbytes + b[2].nbytes).sum() == 600 * (len(FEATS) + 8)


def test_missing_values_count_as_the_mean_and_no_rows_predict_no_change(spark):
    frame = spark.createDataFrame([(float(i % 2 * 2), float(i % 2)) for i in range(40)] + [(None, 1.0)] * 20, "a double, y double")
    model = trees.boosted(frame, "y", ["a"], trees=1, depth=1, share=1.0)
    asked = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "a double")
    assert [r["prediction"] for r in model.transform(asked).collect()] == pytest.approx([0.0, 1.0, 1.0])
    empty = trees.boosted(frame.where("y > 5"), "y", ["a"], trees=2, depth=1)
    assert [r["prediction"] for r in empty.transform(asked).collect()] == [0.0] * 3


def test_forest_finds_the_features_that_matter(spark, rows):
    x, y = rows
    frame = _frame(spark, x, y)
    model = trees.forest(frame.repartition(3), "y", FEATS, trees=20, depth=4)
    got = np.array([r["prediction"] for r in model.transform(frame.coalesce(1)).collect()])
    assert ((got - y) ** 2).mean() < 0.6 * y.var()
    a, b, c = model.importances()
    assert a + b + c == pytest.approx(1.0) and c < min(a, b) / 3
