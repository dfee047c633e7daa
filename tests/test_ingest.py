"""Sinks and loads: rules table, full refresh, upsert, publishing and the player table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopla.plans import feed_jobs, ingest
from hoopla.plans.report_jobs import season_report
from hoopla.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_rules_load_replaces_and_rejects_repeats(spark, scratch_dir):
    root = data_dir("sf0.01")
    target = os.path.join(scratch_dir, "rules1")
    rules = tables.scoring_rules(spark, root)
    assert ingest.load_scoring_rules(rules, target, "standard") == 11
    assert ingest.load_scoring_rules(rules, target, "points_only") == 1
    with pytest.raises(ValueError):
        ingest.load_scoring_rules(rules, target, "draft_dup")
    kept = spark.read.parquet(target).collect()
    assert [(r["stat"], r["weight"]) for r in kept] == [("points", 1.0)]
    assert ingest.load_scoring_rules(rules, target, "no_such_set") == 0


def test_season_ingest_full_refresh_and_empty_window(spark, scratch_dir):
    root = data_dir("sf0.01")
    target = os.path.join(scratch_dir, "facts1")
    pages = tables.feed_pages(spark, root)
    counts = ingest.season_ingest(pages, target, 2026)
    assert set(counts) == {2021, 2022, 2023, 2024, 2025}
    first = ingest.read_facts(spark, target).collect()
    assert sum(counts.values()) == len(first)
    # A window without any good page keeps the table.
    assert ingest.season_ingest(pages, target, 2040) is None
    assert ingest.read_facts(spark, target).count() == len(first)
    # A narrower window drops the seasons outside it.
    ingest.season_ingest(pages, target, 2024, n=1)
    assert {r["season"] for r in ingest.read_facts(spark, target).select("season").distinct().collect()} == {2023}


def test_ingest_rows_follow_latest_good_fetch(spark):
    root = data_dir("sf0.01")
    facts = feed_jobs.season_ingest(spark, root)
    chosen = {r["chosen_page_id"] for r in feed_jobs.latest_pages(spark, root).collect() if r["chosen_page_id"]}
    flat = feed_jobs.json_flatten(spark, root).where(F.col("page_id").isin(list(chosen)))
    assert facts.count() == flat.count()
    assert facts.select("season", "source_ordinal").distinct().count() == facts.count()


def test_publish_appends_full_copies(spark, scratch_dir):
    root = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "report")
    rep = season_report(spark, root)
    ingest.publish_report(rep, target)
    ingest.publish_report(rep, target)
    stored = spark.read.parquet(target)
    assert stored.columns == rep.columns
    assert stored.count() == 2 * rep.count()
    assert stored.distinct().count() == rep.distinct().count()


def test_publish_raises_on_failure(spark, scratch_dir):
    path = os.path.join(scratch_dir, "not_a_folder")
    with open(path, "w") as fh:
        fh.write("occupied")
    with pytest.raises(Exception):
        ingest.publish_report(season_report(spark, data_dir("sf0.001")), path + "/x")


def test_upsert_replaces_only_delivered_seasons_and_repeats_cleanly(spark):
    root = data_dir("sf0.01")
    store = os.path.join(spark.conf.get("hoopla.store.dir"), "upsert-test")
    merged = feed_jobs.season_upsert(spark, root, store=store)
    stored = tables.player_totals(spark, root)
    fresh = ingest.ingest_rows(tables.feed_pages(spark, root), 2026)
    delivered = {r["season"] for r in fresh.select("season").distinct().collect()}
    keep = stored.where(~F.col("season").isin(list(delivered)))
    assert merged.where(~F.col("season").isin(list(delivered))).exceptAll(keep).count() == 0
    assert keep.exceptAll(merged.where(~F.col("season").isin(list(delivered)))).count() == 0
    assert merged.where(F.col("season").isin(list(delivered))).count() == fresh.count()
    assert merged.where(F.col("season").isin(list(delivered)) & F.col("minutes_total").isNotNull()).count() == 0
    history = ingest.store_paths(store)["history"]
    before = merged.drop("loaded_at").collect()
    ingest.upsert_seasons(fresh, history)
    after = ingest.read_history(spark, history).drop("loaded_at").collect()
    assert_same_rows(after, before)


def test_player_table_upsert(spark, scratch_dir):
    root = data_dir("sf0.01")
    target = os.path.join(scratch_dir, "players")
    players = tables.players(spark, root)
    old = players.where(F.col("updated_at") < F.lit("2020-01-01").cast("timestamp"))
    ingest.upsert_players(old, target)
    ingest.upsert_players(players, target)
    got = ingest.read_players(spark, target)
    want = pq.read_table(f"{root}/players.parquet").to_pylist()
    latest = {}
    for r in want:
        if r["player_id"] not in latest or r["updated_at"] > latest[r["player_id"]]["updated_at"]:
            latest[r["player_id"]] = r
    assert got.count() == len(latest)
    assert got.select("player_id").distinct().count() == len(latest)


def test_full_refresh_publishes_and_records_counts(spark):
    root = data_dir("sf0.01")
    store = os.path.join(spark.conf.get("hoopla.store.dir"), "refresh-test")
    published = feed_jobs.full_refresh(spark, root, store=store)
    facts = ingest.read_facts(spark, ingest.store_paths(store)["facts"])
    assert published.count() == ingest.score_ingested(facts, tables.scoring_rules(spark, root)).count()
    audit = spark.read.parquet(os.path.join(store, "load_audit")).collect()
    seasons = {r["season"]: r["rows"] for r in audit if r["scope"] == "season"}
    assert sum(seasons.values()) == facts.count()
    assert [r["rows"] for r in audit if r["scope"] == "total"] == [facts.count()]
    feed_jobs.full_refresh(spark, root, store=store)
    stored = spark.read.parquet(ingest.store_paths(store)["report"])
    assert stored.count() == 2 * published.count()
