"""Fetching, rules under source names, and repeatable publishing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from hoopla.plans import ingest, report_jobs, source_jobs
from hoopla.sources.versions import VersionedTable
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_two_fetches_load_each_record_once_and_mend_failures(spark):
    folder, store = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="store-")
    # Made-up answers: page 1 changes between the runs, page 2 is missing at first.
    def answer(page, records):
        with open(os.path.join(folder, f"2025-{page}.json"), "w") as file:
            json.dump(records, file)

    url = "file://" + folder + "/{season}-{page}.json"
    answer(1, [{"playerId": "a", "points": 1}, {"playerId": "b", "points": 2}])
    assert source_jobs.fetch_and_load(spark, url, 2026, store, pages=2).count() == 2
    answer(1, [{"playerId": "a", "points": 5}, {"playerId": "b", "points": 2}])
    answer(2, [{"playerId": "c", "points": 3}])
    facts = source_jobs.fetch_and_load(spark, url, 2026, store, pages=2)
    assert sorted((r["player_id"], r["points"]) for r in facts.collect()) == [("a", 5), ("b", 2), ("c", 3)]
    landed = spark.read.parquet(os.path.join(store, "landed_pages"))
    assert landed.count() == 20 == landed.select("page_id").distinct().count()


def test_source_names_score_like_the_standard_rules(spark):
    root, store = data_dir("sf0.001"), tempfile.mkdtemp(prefix="rules-")
    got = source_jobs.source_rules_refresh(spark, root, store=store)
    want = {(r["player_id"], r["season"]): r["fantasy_score"] for r in report_jobs.season_report(spark, root).collect() if r["player_id"]}
    assert {(r["player_id"], r["season"]): r["fantasy_score"] for r in got.collect()} == pytest.approx(want)
    with pytest.raises(ValueError):
        source_jobs.source_rules_refresh(spark, root, {"ft": 1.0, "ft_made": 2.0}, store=store)
    assert ingest.read_rules_table(spark, ingest.store_paths(store)["rules"]).count() == 11


def test_restating_gives_the_whole_report_once(spark):
    root, store = data_dir("sf0.001"), tempfile.mkdtemp(prefix="restate-")
    want = report_jobs.season_report(spark, root)
    first = source_jobs.report_restate(spark, root, store=store)
    assert first.columns == want.columns
    assert_same_rows(first.collect(), want.collect(), want.columns)
    table = VersionedTable(spark, os.path.join(store, "analytics", "season_report_by_season"), want.schema)
    kept = lambda: [f for f in table.version().folders if f.endswith("/season=1999")]
    before = kept()
    assert_same_rows(source_jobs.report_restate(spark, root, store=store).collect(), want.collect(), want.columns)
    assert kept() == before != []


def test_rules_that_differ_only_in_time_are_repeated(spark):
    rows = [("s", "points", 1.0, "2025-01-01"), ("s", "points", 1.0, "2025-01-02"), ("t", "points", 1.0, "2025-01-01"),
            ("t", "points", 1.0, "2025-01-01")]
    rules = spark.createDataFrame(rows, "rule_set string, stat string, weight double, updated_at string")
    weights = {r["rule_set"]: r["has_duplicates"] for r in report_jobs.rule_weights(rules).collect()}
    assert weights == {"s": True, "t": False}
    with pytest.raises(ValueError):
        ingest.load_scoring_rules(rules, tempfile.mkdtemp(prefix="rules-") + "/r", "s")
