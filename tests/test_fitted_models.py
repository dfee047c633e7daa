"""Likelihood fits, ageing curve, screening, bootstrap and career filter against plain numpy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopla.operators import ageing, bootstrap, screening


def climb(derivatives, values, start):
    """Plain Newton steps over all rows at once."""
    beta = np.array(start, float)
    for _ in range(50):
        _, gradient, information = derivatives(values, beta)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.linalg.inv(information)


def test_ageing_curve_equals_a_direct_solve(spark):
    rng = np.random.default_rng(4)
    rows = [(str(p), int(a), float(rng.normal() + 3 * (p % 4) - 0.05 * (a - 27) ** 2)) for p in range(60) for a in range(19 + p % 9, 24 + p % 15)]
    rows += [(r[0], r[1], 1.0) for r in rows[:5]]  # a second row at the same age
    frame = spark.createDataFrame([*rows, ("x", None, 1.0), ("x", 20, None)], "player_id string, age int, ppg double")
    got = {r["age"]: (r["n"], r["effect"]) for r in ageing.ageing_effect(frame.repartition(3)).collect()}
    ages, players = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    design = np.zeros((len(rows) + len(ages) - 2, len(players) + len(ages)))
    target = np.zeros(len(design))
    for i, (p, a, y) in enumerate(rows):
        design[i, players.index(p)] = design[i, len(players) + ages.index(a)] = 1
        target[i] = y
    design[len(rows) :, len(players) :] = 10 * np.diff(np.eye(len(ages)), 2, axis=0)
    curve = np.linalg.lstsq(design, target, rcond=None)[0][len(players) :]
    assert {a: n for a, (n, _) in got.items()} == {a: sum(r[1] == a for r in rows) for a in ages}
    assert [got[a][1] for a in ages] == pytest.approx(list(curve - curve.max()), abs=1e-6)
    assert ageing.ageing_effect(frame.limit(0)).count() == 0


def test_screening_equals_plain_classes_and_finds_bent_links(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=400)
    table = {"bent": x, "rounded": np.round(x), "noise": rng.normal(size=400), "same": np.ones(400), "gone": np.full(400, np.nan), "y": x**2}
    table = {k: [None if np.isnan(a) or (i % 7 == 0 and k in ("noise", "y")) or (i % 5 == 0 and k == "bent") else float(a) for i, a in enumerate(v)] for k, v in table.items()}
    frame = spark.createDataFrame(list(zip(*table.values())), ", ".join(f"{k} double" for k in table)).repartition(4)
    features = [k for k in table if k != "y"]
    got = {r["feature"]: (r["n"], r["information"]) for r in screening.predictor_screening(frame, features, ["y"]).collect()}
    for name in features:
        both = [(a, b) for a, b in zip(table[name], table["y"]) if a is not None and b is not None]
        n = len(both)
        if not n:
            assert got[name] == (0, None)
            continue
        classes = [[10 * sum(w < v for w in side) // n for v in side] for side in zip(*both)]
        share = lambda keys: {k: keys.count(k) / n for k in set(keys)}
        joint, a, b = share(list(zip(*classes))), share(classes[0]), share(classes[1])
        assert got[name][0] == n
        assert got[name][1] == pytest.approx(sum(p * math.log(p / (a[i] * b[j])) for (i, j), p in joint.items()), abs=1e-12)
    assert got["same"][1] == 0 and got["bent"][1] > 3 * got["noise"][1]
    assert abs(np.corrcoef(x, x**2)[0, 1]) < 0.2  # which a correlation would miss


def test_class_bounds_are_exact_however_few_rows_are_drawn(spark, monkeypatch):
    monkeypatch.setattr(screening, "DRAWN", 30)
    monkeypatch.setattr(screening, "RANGES", 5)
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=3001), np.round(rng.exponential(3, size=3001))
    rows = [(None if i % 11 == 0 else float(a), None if i % 7 == 0 else float(b)) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "x double, y double").repartition(4)
    got = screening.class_bounds(frame, [("x", "y"), ("y", "x")])
    for part, side in enumerate(zip(*[r for r in rows if None not in r])):
        assert got[part] == [sorted(side)[-(-k * len(side) // 10) - 1] for k in range(1, 10)]


def test_models_share_the_draws_of_a_player(spark):
    rng = np.random.default_rng(9)
    rows = [(str(i % 60), 2020 + i // 60, float(d), float(d + e)) for i, (d, e) in enumerate(rng.normal(size=(180, 2)))]
    actuals = spark.createDataFrame(rows, "player_id string, season int, delta_ppg double, prediction double")
    made = actuals.drop("delta_ppg")
    both = made.withColumn("model", F.lit("a")).unionByName(made.where("player_id < '3'").withColumn("model", F.lit("b")))
    together = {r["model"]: r for r in bootstrap.gain_intervals(both, actuals, ["a", "b"]).collect()}
    assert (together["a"]["n"], together["a"]["players"]) == (180, 60)
    for model, row in together.items():
        alone = bootstrap.gain_intervals(both.where(F.col("model") == model), actuals, [model]).first()
        assert tuple(row) == pytest.approx(tuple(alone))


def test_gain_intervals_are_close_to_drawing_players(spark):
    rng = np.random.default_rng(6)
    players = np.repeat(np.arange(300), rng.integers(1, 6, 300))
    actual = rng.normal(size=len(players)) + rng.normal(size=300)[players]
    predicted = 0.4 * actual + rng.normal(0, 0.3, len(players))
    rows = [(str(p), i, float(a), float(q)) for i, (p, a, q) in enumerate(zip(players, actual, predicted))]
    frame = spark.createDataFrame([*rows, ("odd", 1, None, 1.0), ("odd", 2, 1.0, None)], "player_id string, season int, delta_ppg double, prediction double")
    got = {r["model"]: r for r in bootstrap.gain_intervals(frame.select("*", F.lit("m").alias("model")).drop("delta_ppg"), frame, ["m", "none"]).collect()}
    assert tuple(got["none"])[1:] == (0, 0, None, None, None)
    sums = np.zeros((300, 3))
    np.add.at(sums, players, np.column_stack([np.ones(len(players)), actual**2, (predicted - actual) ** 2]))
    gain = lambda s: np.sqrt(s[..., 1] / s[..., 0]) - np.sqrt(s[..., 2] / s[..., 0])
    low, high = np.quantile([gain(sums[rng.integers(0, 300, 300)].sum(0)) for _ in range(4000)], [0.025, 0.975])
    row = got["m"]
    assert (row["n"], row["players"]) == (len(players), 300) and row["gain"] == pytest.approx(gain(sums.sum(0)))
    assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)
