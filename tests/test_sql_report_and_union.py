"""The SQL-text report equals the DataFrame report; season frames stack by name."""

from __future__ import annotations

from hoopla.plans.report_jobs import season_report
from hoopla.plans.sql_report import season_report_sql
from hoopla.schemas import RULES_TABLE
from hoopla.sources.tables import union_seasons
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_sql_text_report_matches(spark):
    root = data_dir("sf0.01")
    a = season_report(spark, root)
    b = season_report_sql(spark, root)
    assert b.columns == a.columns
    assert_same_rows(b.collect(), a.collect(), a.columns)


def test_union_conforms_and_keeps_duplicates(spark):
    one = spark.createDataFrame([("points", 1.0), ("points", 1.0)], "stat string, weight double")
    two = spark.createDataFrame([(2.0, "assists", "extra")], "weight double, stat string, note string")
    three = spark.createDataFrame([("steals",)], "stat string")
    out = union_seasons([one, two, three], RULES_TABLE)
    assert out.columns == ["stat", "weight"]
    assert sorted(out.collect(), key=lambda r: (r[0], r[1] or 0)) == [
        ("assists", 2.0), ("points", 1.0), ("points", 1.0), ("steals", None)]
