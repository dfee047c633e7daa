"""Career twins, estimates for missing statistics and the report's history against plain Python."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopla.functions.scoring import SCORED_STATS, rule_set_weights
from hoopla.operators import estimates
from hoopla.operators.panel import PANEL_COUNTS
from hoopla.plans import repair_jobs, report_jobs
from hoopla.operators.current import current_rows
from hoopla.operators.report import season_report
from hoopla.sources import tables
from tests.conftest import data_dir


def aligned(a, b):
    @lru_cache(None)
    def cost(i, j):
        apart = abs(a[i] - b[j])
        if i == j == 0:
            return apart
        return apart + min(cost(x, y) for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0)

    return cost(len(a) - 1, len(b) - 1)


def test_missing_statistics_are_estimated_from_other_seasons_or_players(spark):
    rng = random.Random(2)
    names = ["player_id", "season", "position", *PANEL_COUNTS]
    rows = [
        {"player_id": str(p), "season": s, "position": rng.choice(["C", "PG", None]), **{c: rng.choice([None, 0, rng.randrange(1, 90)]) if rng.random() < 0.4 else 7 for c in PANEL_COUNTS}}
        for p in range(40) for s in range(p % 3, 4)
    ]
    rows.append({"player_id": "alone", "season": 99, "position": "SF", **dict.fromkeys(PANEL_COUNTS)})
    types = ", ".join(f"{n} {'string' if n in ('player_id', 'position') else 'int' if n == 'season' else 'bigint'}" for n in names)
    panel = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], types).repartition(3)
    rules = tables.scoring_rules(spark, data_dir("sf0.001"))
    weights = {r["stat"]: r["weight"] for r in rules.where("rule_set = 'standard'").collect()}
    got = {(r["player_id"], r["season"]): tuple(r)[2:] for r in estimates.missing_stat_estimates(panel, rule_set_weights(rules)).collect()}

    def rate(others, stat):
        both = [r for r in others if r[stat] is not None and r["minutes_total"] is not None]
        minutes = sum(r["minutes_total"] for r in both)
        return sum(r[stat] for r in both) / minutes if minutes else None

    want = {}
    for row in rows:
        missing = sorted(s for s in SCORED_STATS if row[s] is None)
        recorded = estimated = sum((row[s] or 0) * weights[s] for s in SCORED_STATS)
        for stat in missing:
            found = rate([r for r in rows if r["player_id"] == row["player_id"] and r is not row], stat)
            if found is None:
                found = rate([r for r in rows if (r["season"], r["position"]) == (row["season"], row["position"])], stat)
            estimated += (row["minutes_total"] or 0) * (found or 0) * weights[stat]
        if missing:
            want[row["player_id"], row["season"]] = missing, recorded, pytest.approx(estimated)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_every_past_report(spark, folder):
    root = data_dir(folder)
    facts = tables.player_totals(spark, root)
    history = repair_jobs.report_history(spark, root).checkpoint()
    weights = rule_set_weights(tables.scoring_rules(spark, root))
    loads = [r[0] for r in facts.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    scores = lambda report: {(r["player_id"], r["season"]): r["fantasy_score"] for r in report.where("player_id IS NOT NULL").collect()}
    for at in (loads[0], loads[len(loads) // 2], loads[-2]):
        then = season_report(current_rows(facts.where(F.col("loaded_at") <= at)), weights, sort=False)
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert held.count() == held.select("player_id", "season").distinct().count()
        assert scores(held) == scores(then)
    assert scores(history.where("valid_to IS NULL")) == scores(report_jobs.season_report(spark, root))
    ends = history.select("player_id", "season", F.col("valid_to").alias("valid_from"), "fantasy_score")
    assert history.join(ends, ["player_id", "season", "valid_from", "fantasy_score"]).count() == 0  # no row only repeats a score
