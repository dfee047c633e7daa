"""Physical-plan checks: the flagship scans the facts once, runs no Python and joins nothing."""

from __future__ import annotations

import contextlib
import io
import re

from hoopla.plans import feature_jobs, feed_jobs, report_jobs
from tests.conftest import data_dir


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_season_report_plan(spark):
    plan = formatted_plan(report_jobs.season_report(spark, data_dir("sf0.001")))
    scans = re.findall(r"Scan parquet .*\n(?:.*\n){0,3}?Location: .*?\[(.*?)\]", plan)
    assert sum("player_totals" in s for s in scans) == 1
    assert sum("scoring_rules" in s for s in scans) == 1
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|PythonUDF|InPandas", plan)
    assert not re.search(r"SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|NestedLoopJoin", plan)
    assert len(re.findall(r"^Subquery:\d+", plan, flags=re.M)) == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = formatted_plan(feed_jobs.recent_seasons(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(season), GreaterThanOrEqual(season,2021), LessThanOrEqual(season,2025)]" in plan
    pruned = formatted_plan(feature_jobs.team_season_totals(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<(.*)>", pruned).group(1)
    assert "player_name" not in schema and "field_pct" not in schema


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = formatted_plan(feature_jobs.season_leaders(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
