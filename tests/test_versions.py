"""Versioned tables: load modes, stopped and refused loads, and earlier versions."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from hoopla.plans import feed_jobs, ingest, source_jobs
from hoopla.sources import tables
from hoopla.sources.versions import VersionedTable
from tests.conftest import data_dir

SCHEMA = StructType().add("season", IntegerType()).add("name", StringType())


def rows_of(table, number=None):
    return sorted(((r["season"], r["name"]) for r in table.read(number).collect()), key=str)


@pytest.fixture
def table(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="versions-") + "/t", SCHEMA)


def make(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_each_mode_commits_one_version_and_earlier_ones_stay(spark, table):
    assert table.read().count() == 0 and table.version() is None
    assert table.load(make(spark, (1, "a"), (2, "b"), (None, "n")), "fail").rows == 3
    assert table.load(make(spark, (2, "b"), (3, "c")), "append").number == 2
    counted = table.load(make(spark, (2, "x"), (None, "m")), "upsert", {"first": F.min("name")})
    assert (counted.rows, counted.metrics) == (2, {"first": "m"})
    table.load(make(spark, (9, "z")))
    assert rows_of(table, 1) == [(1, "a"), (2, "b"), (None, "n")]
    assert rows_of(table, 2) == [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")]
    assert rows_of(table, 3) == [(1, "a"), (2, "x"), (3, "c"), (None, "m")]
    assert rows_of(table) == [(9, "z")]
    assert {r["version"]: r["table_rows"] for r in table.row_counts().collect()} == {1: 3, 2: 5, 3: 4, 4: 1}


def test_refused_empty_and_stopped_loads_commit_nothing(spark, table, monkeypatch):
    table.load(make(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        table.load(make(spark, (2, "b")), "fail")
    with pytest.raises(ValueError):
        table.load(make(spark, (2, "b")), "overwrite")
    assert table.load(make(spark, (2, "b")).limit(0)) is None
    broken = make(spark, (2, "b"), (3, "c")).withColumn("name", F.when(F.col("season") == 3, F.raise_error(F.lit("stopped"))).otherwise("b"))
    with pytest.raises(Exception, match="stopped"):
        table.load(broken)
    with monkeypatch.context() as patch:  # the rows are written, but the driver stops before the commit
        patch.setattr(VersionedTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.load(make(spark, (4, "d")))
    assert table.versions() == [1] and rows_of(table) == [(1, "a")]


def test_of_two_loads_at_once_the_second_is_refused(spark, table):
    first = table.load(make(spark, (1, "a")))
    with pytest.raises(RuntimeError, match="not committed"):
        table._commit(first)
    assert table.versions() == [1] and rows_of(table) == [(1, "a")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versioned_load_holds_every_row(spark, folder):
    root, store = data_dir(folder), tempfile.mkdtemp(prefix="load-")
    stored = tables.player_totals(spark, root)
    want = Counter(r["season"] for r in stored.select("season").collect())
    got = sorted(tuple(r) for r in feed_jobs.versioned_load(spark, root, store).collect())
    total = 0
    for number, season in enumerate(sorted(want), 1):
        total += want[season]
        assert got[number - 1] == (number, season, "append" if number > 1 else "replace", want[season], total)
    written = ingest.history_table(spark, store + "/player_totals_versions").read()
    assert written.exceptAll(stored).count() == stored.exceptAll(written).count() == 0


def test_a_stopped_first_run_costs_no_rows(spark, monkeypatch):
    root, store = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stopped-")
    whole = feed_jobs.season_upsert(spark, root, store=tempfile.mkdtemp(prefix="whole-")).count()
    report = source_jobs.report_restate(spark, root, store=tempfile.mkdtemp(prefix="whole-")).count()
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        for job in (feed_jobs.season_upsert, source_jobs.report_restate, feed_jobs.season_ingest):
            with pytest.raises(KeyboardInterrupt):
                job(spark, root, store=store)
    assert feed_jobs.season_upsert(spark, root, store=store).count() == whole
    assert source_jobs.report_restate(spark, root, store=store).count() == report


def test_loads_of_tables_without_rows(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    for name in ("player_totals", "feed_pages", "scoring_rules"):
        tables.read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(f"{root}/{name}.parquet")
    for job in (feed_jobs.versioned_load, feed_jobs.season_upsert, feed_jobs.season_ingest, source_jobs.report_restate):
        assert job(spark, root).count() == 0
