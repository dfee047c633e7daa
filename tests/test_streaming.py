"""Streaming feed ingest: order independence, resume after a stop, and agreement with the batch jobs."""

from __future__ import annotations

import collections
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from hoopla.plans import feed_jobs, ingest
from hoopla.plans.ingest import score_ingested
from hoopla.sources import feed, tables
from hoopla.streaming import feed_stream as FS
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def land(folder, table, parts, start=0):
    """Write row groups of the landed table as separate files, in the given order."""
    for i, rows in enumerate(parts, start=start):
        pq.write_table(table.take(rows), os.path.join(folder, f"feed_pages-{i:04d}.parquet"))


def shuffled_parts(table, n):
    # Latest fetches first, so older fetches of a page arrive after newer ones.
    order = sorted(range(table.num_rows), key=lambda i: table["fetched_at"][i].as_py(), reverse=True)
    return [order[i::n] for i in range(n)]


def test_stream_matches_batch_and_resumes(spark):
    root = data_dir("sf0.01")
    table = pq.read_table(f"{root}/feed_pages.parquet")
    parts = shuffled_parts(table, 6)
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    paths = FS.FeedStreamPaths(store=os.path.join(work, "store"))
    rules = tables.scoring_rules(spark, root)

    land(landing, table, parts[:3])
    FS.run_feed_stream(spark, landing, paths, 2026, rules=rules, max_files_per_trigger=1)
    land(landing, table, parts[3:], start=3)
    FS.run_feed_stream(spark, landing, paths, 2026, rules=rules, max_files_per_trigger=1)
    FS.run_feed_stream(spark, landing, paths, 2026, rules=rules, max_files_per_trigger=1)

    batch = ingest.ingest_rows(tables.feed_pages(spark, root), 2026)
    streamed = FS.read_stream_facts(spark, paths)
    assert_same_rows(streamed.collect(), batch.collect(), batch.columns)

    report = score_ingested(batch, rules)
    assert_same_rows(FS.read_stream_report(spark, paths).collect(), report.collect(), report.columns)

    audit = {r["season"]: r for r in FS.stream_load_audit(spark, paths).collect()}
    fetches = collections.Counter(table["season"].to_pylist())
    per_season = collections.Counter(r["season"] for r in batch.select("season").collect())
    good = collections.Counter(r["season"] for r in feed_jobs.latest_pages(spark, root).collect()
                               if r["chosen_page_id"] is not None)
    for season, rec in audit.items():
        assert (rec["fetches"], rec["good_pages"], rec["records"]) == (fetches[season], good[season], per_season[season])


def test_fetch_health_counts_every_fetch_once(spark):
    root = data_dir("sf0.01")
    table = pq.read_table(f"{root}/feed_pages.parquet")
    work = tempfile.mkdtemp(prefix="health-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    parts = shuffled_parts(table, 4)
    target, ckpt = os.path.join(work, "health"), os.path.join(work, "ckpt")
    land(landing, table, parts[:2])
    FS.run_fetch_health(spark, landing, target, ckpt, max_files_per_trigger=1)
    land(landing, table, parts[2:], start=2)
    FS.run_fetch_health(spark, landing, target, ckpt, max_files_per_trigger=1)
    got = {(r["window_start"], r["season"]): tuple(r[c] for c in FS.HEALTH_COLUMNS[2:])
           for r in FS.read_fetch_health(spark, target).collect()}
    triaged = feed.triage(tables.feed_pages(spark, root)).collect()
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in triaged:
        hour = r["fetched_at"].replace(minute=0, second=0, microsecond=0)
        row = want[(hour, r["season"])]
        row[0] += 1
        row[1 + feed.OUTCOMES.index(r["outcome"])] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_stream_job_reads_a_folder_shaped_table(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="folder-root-")
    folder = os.path.join(work, "feed_pages.parquet")
    os.makedirs(folder)
    table = pq.read_table(f"{root}/feed_pages.parquet")
    land(folder, table, shuffled_parts(table, 3))
    got = feed_jobs.feed_stream_ingest(spark, work, store=os.path.join(work, "store"))
    want = ingest.ingest_rows(tables.feed_pages(spark, root), 2026)
    assert_same_rows(got.collect(), want.collect(), want.columns)


def test_quarantine_summary_matches_batch_triage(spark):
    root = data_dir("sf0.01")
    got = {(r["season"], r["outcome"], r["http_status"]): r["fetches"]
           for r in feed_jobs.stream_quarantine_summary(spark, root).collect()}
    want = collections.Counter()
    for r in feed.triage(tables.feed_pages(spark, root)).collect():
        if r["outcome"] != feed.GOOD:
            want[(r["season"], r["outcome"], r["http_status"])] += 1
    assert got == dict(want)


def test_a_stopped_batch_is_finished_and_progress_belongs_to_the_store(spark, monkeypatch):
    root = data_dir("sf0.001")
    table = pq.read_table(f"{root}/feed_pages.parquet")
    work = tempfile.mkdtemp(prefix="stopped-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    land(landing, table, [list(range(table.num_rows))])
    rules = tables.scoring_rules(spark, root)
    paths = FS.FeedStreamPaths(store=os.path.join(work, "a", "store"))
    with monkeypatch.context() as patch:
        patch.setattr(FS.report, "season_report", lambda *_, **__: 1 / 0)
        with pytest.raises(Exception):
            FS.run_feed_stream(spark, landing, paths, 2026, rules=rules)
    FS.run_feed_stream(spark, landing, paths, 2026, rules=rules)
    batch = ingest.ingest_rows(tables.feed_pages(spark, root), 2026)
    want = score_ingested(batch, rules)
    assert_same_rows(FS.read_stream_report(spark, paths).collect(), want.collect(), want.columns)
    # another store whose folder has the same last name starts from nothing
    other = FS.FeedStreamPaths(store=os.path.join(work, "b", "store"))
    FS.run_feed_stream(spark, landing, other, 2026)
    assert sum(r["fetches"] for r in FS.stream_load_audit(spark, other).collect()) == table.num_rows
    assert sum(r["fetches"] for r in FS.stream_load_audit(spark, paths).collect()) == table.num_rows


def test_streams_over_a_table_without_rows(spark):
    root = tempfile.mkdtemp(prefix="no-pages-")
    for name in ("feed_pages", "scoring_rules"):
        tables.read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(f"{root}/{name}.parquet")
    for job in (feed_jobs.stream_season_scores, feed_jobs.fetch_health_windows, feed_jobs.feed_stream_ingest):
        assert job(spark, root).count() == 0
