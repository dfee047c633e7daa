"""Approximate aggregates stay within their stated error against exact counts."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from hoopla.plans import common, feature_jobs
from tests.conftest import data_dir


def test_score_quantiles_rank_error_within_one_percent(spark):
    root = data_dir("sf0.01")
    scores = collections.defaultdict(list)
    for r in common.pair_scores(spark, root).collect():
        scores[r["season"]].append(r["fantasy_score"])
    for r in feature_jobs.score_quantiles(spark, root).collect():
        m = scores[r["season"]]
        n = len(m)
        assert r["value"] in m
        lo = 1 + sum(1 for v in m if v < r["value"])
        hi = sum(1 for v in m if v <= r["value"])
        assert lo <= r["q"] * n + 0.01 * n and hi >= r["q"] * n - 0.01 * n


def test_approx_players_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = collections.defaultdict(set)
    for r in pq.read_table(f"{root}/player_totals.parquet", columns=["season", "player_id"]).to_pylist():
        if r["player_id"] is not None:
            exact[r["season"]].add(r["player_id"])
    got = {r["season"]: r["players_estimate"] for r in feature_jobs.approx_season_players(spark, root).collect()}
    assert got.keys() == exact.keys()
    for season, ids in exact.items():
        assert abs(got[season] - len(ids)) <= 0.05 * len(ids)


def test_model_evaluation_follows_from_predictions(spark):
    import math

    root = data_dir("sf0.01")
    evaluation = {r["model"]: r for r in feature_jobs.model_evaluation(spark, root).collect()}
    assert set(evaluation) == {"persistence", "linear", "forest", "boosted", "trend"}
    feats = {(r["player_id"], r["season"]): r["delta_ppg"] for r in feature_jobs.feature_table(spark, root).collect()}
    preds = feature_jobs.linear_forecast(spark, root).collect()
    pairs = [(r["prediction"], feats[(r["player_id"], r["season"])]) for r in preds]
    pairs = [(p, y) for p, y in pairs if p is not None and y is not None]
    n = len(pairs)
    rmse = math.sqrt(sum((p - y) ** 2 for p, y in pairs) / n)
    mean = sum(y for _, y in pairs) / n
    r2 = 1 - sum((p - y) ** 2 for p, y in pairs) / sum((y - mean) ** 2 for _, y in pairs)
    lin = evaluation["linear"]
    assert lin["n"] == n
    assert math.isclose(lin["rmse"], rmse, rel_tol=1e-9) and math.isclose(lin["r2"], r2, rel_tol=1e-9)
