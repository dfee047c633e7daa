"""Feed, loading and publishing jobs.

Jobs that write take a ``store`` root for the tables they maintain.  When it
is omitted, each run gets a fresh folder in the store (``hoopla.store.dir``
or the SQL warehouse), so a run always starts from an empty store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.scoring import STANDARD_RULE_SET
from hoopla.plans import ingest
from hoopla.plans.report_jobs import season_report
from hoopla.session import checkpoint_root, fresh_run_dir, is_directory, join_path
from hoopla.sources import feed, tables, versions
from hoopla.streaming import feed_stream as FS

DEFAULT_AS_OF_YEAR = 2026
# Landed fetch files in a root folder: the stored table and any later landings.
FEED_FILES = "feed_pages*.parquet"


def payload_triage(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed fetch as good, empty, malformed or failed, with its record count."""
    return feed.payload_triage(tables.feed_pages(spark, root))


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """For each season page: how many fetches landed and which one counts (the latest good fetch)."""
    return feed.latest_pages(tables.feed_pages(spark, root))


def json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every good fetch's records as typed rows, nested objects flattened, tagged with the requested season."""
    return feed.json_flatten(tables.feed_pages(spark, root))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which record fields the feed sends per season, how often, and how often with a wrong type."""
    return feed.feed_field_profile(tables.feed_pages(spark, root))


def recent_seasons(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR, n: int = 5) -> DataFrame:
    """Stored rows of the n seasons before the as-of year (the filter reaches the scan)."""
    return ingest.recent_seasons(tables.player_totals(spark, root), as_of_year, n)


def scoring_rules_load(spark: SparkSession, root: str, rule_set: str = STANDARD_RULE_SET,
                       store: str | None = None) -> DataFrame:
    """Replace the store's rules table with one rule set and return the written table."""
    store = store or fresh_run_dir(spark, "scoring_rules_load")
    path = ingest.store_paths(store)["rules"]
    ingest.load_scoring_rules(tables.scoring_rules(spark, root), path, rule_set)
    return spark.read.parquet(path).select("stat", "weight")


def season_ingest(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                  store: str | None = None) -> DataFrame:
    """Full refresh of the store's fact table from the landed pages; returns the table."""
    store = store or fresh_run_dir(spark, "season_ingest")
    paths = ingest.store_paths(store)
    ingest.season_ingest(tables.feed_pages(spark, root), paths["facts"], as_of_year,
                         quarantine=paths["quarantine"])
    return ingest.read_facts(spark, paths["facts"])


def report_publish(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the standard season report to the store's analytical area; return this run's rows."""
    store = store or fresh_run_dir(spark, "report_publish")
    checkpoint_root(spark)
    rows = season_report(spark, root, STANDARD_RULE_SET).checkpoint()
    ingest.publish_report(rows, ingest.store_paths(store)["report"])
    return rows


def full_refresh(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                 store: str | None = None) -> DataFrame:
    """Rules first, then feed ingest with full refresh, then score and append the report.

    Returns the rows this run published.  When no page of the window is
    good, the earlier fact table of the store is reported.
    """
    store = store or fresh_run_dir(spark, "full_refresh")
    paths = ingest.store_paths(store)
    ingest.load_scoring_rules(tables.scoring_rules(spark, root), paths["rules"], STANDARD_RULE_SET)
    counts = ingest.season_ingest(tables.feed_pages(spark, root), paths["facts"], as_of_year,
                                  quarantine=paths["quarantine"])
    facts = ingest.read_facts(spark, paths["facts"])
    rules = ingest.read_rules_table(spark, paths["rules"])
    checkpoint_root(spark)
    rows = ingest.score_ingested(facts, rules).checkpoint()
    ingest.publish_report(rows, paths["report"])
    per_season = [("season", s, c) for s, c in sorted((counts or {}).items())]
    total = [("total", None, sum((counts or {}).values()))] if counts else []
    audit = spark.createDataFrame(per_season + total, "scope string, season int, rows bigint")
    audit.write.mode("append").parquet(join_path(store, "load_audit"))
    return rows


def season_upsert(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                  store: str | None = None) -> DataFrame:
    """Replace the seasons the feed delivered in the store's history, which starts from player_totals."""
    store = store or fresh_run_dir(spark, "season_upsert")
    paths = ingest.store_paths(store)
    history = ingest.history_table(spark, paths["history"])
    if not history.versions():
        history.load(tables.player_totals(spark, root))
    fresh = ingest.ingest_rows(tables.feed_pages(spark, root), as_of_year)
    ingest.upsert_seasons(fresh, paths["history"])
    return ingest.read_history(spark, paths["history"])


def versioned_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the stored facts season by season into a versioned table; one row per version.

    The first season replaces the table, the others are appended.  ``rows_loaded`` is counted while a season is
    written, ``table_rows`` by reading all versions after the last load.
    """
    store = store or fresh_run_dir(spark, "versioned_load")
    table = ingest.history_table(spark, join_path(store, "player_totals_versions"))
    facts = tables.player_totals(spark, root)
    loaded = []
    for row in facts.select("season").distinct().orderBy("season").collect():
        mode = versions.APPEND if table.versions() else versions.REPLACE
        version = table.load(facts.where(F.col("season") == row["season"]), mode)
        loaded.append((version.number, row["season"], mode, version.rows))
    report = spark.createDataFrame(loaded, "version int, season int, mode string, rows_loaded bigint")
    return report.join(table.row_counts(), "version")


def player_dim_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the players' versioned bios into the store's current player table."""
    store = store or fresh_run_dir(spark, "player_dim_upsert")
    target = ingest.store_paths(store)["players"]
    ingest.upsert_players(tables.players(spark, root), target)
    return ingest.read_players(spark, target)


# ------------------------------------------------------------------ streams

def _landing(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Where landed fetch files are: the table's own folder, or its file inside ``root``."""
    table = tables.table_path(root, "feed_pages")
    if is_directory(spark, table):
        return table, None
    return root, FEED_FILES


def _stream_paths(spark: SparkSession, kind: str, store: str | None) -> FS.FeedStreamPaths:
    return FS.FeedStreamPaths(store=store or fresh_run_dir(spark, kind))


def feed_stream_ingest(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                       store: str | None = None) -> DataFrame:
    """Stream the landed pages into the store's fact table, page by page; return the table."""
    paths = _stream_paths(spark, "feed_stream_ingest", store)
    source, glob = _landing(spark, root)
    FS.run_feed_stream(spark, source, paths, as_of_year, file_glob=glob)
    return FS.read_stream_facts(spark, paths)


def stream_load_audit(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                      store: str | None = None) -> DataFrame:
    """Stream the landed pages and report fetches, good pages and fact rows per season."""
    paths = _stream_paths(spark, "stream_load_audit", store)
    source, glob = _landing(spark, root)
    FS.run_feed_stream(spark, source, paths, as_of_year, file_glob=glob)
    return FS.stream_load_audit(spark, paths)


def stream_quarantine_summary(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                              store: str | None = None) -> DataFrame:
    """Stream the landed pages and count the quarantined fetches per season, outcome and HTTP status."""
    paths = _stream_paths(spark, "stream_quarantine_summary", store)
    source, glob = _landing(spark, root)
    FS.run_feed_stream(spark, source, paths, as_of_year, file_glob=glob)
    return FS.stream_quarantine_summary(spark, paths)


def stream_season_scores(spark: SparkSession, root: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                         store: str | None = None) -> DataFrame:
    """Stream the landed pages and keep the season fantasy report current as pages replace each other."""
    paths = _stream_paths(spark, "stream_season_scores", store)
    rules = tables.scoring_rules(spark, root)
    source, glob = _landing(spark, root)
    FS.run_feed_stream(spark, source, paths, as_of_year, rules=rules, file_glob=glob)
    return FS.read_stream_report(spark, paths)


def fetch_health_windows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the landed pages and count fetch outcomes per UTC hour of fetch time and season."""
    paths = _stream_paths(spark, "fetch_health_windows", store)
    target = join_path(paths.store, "fetch_health")
    source, glob = _landing(spark, root)
    FS.run_fetch_health(spark, source, target, join_path(paths.checkpoint, "fetch_health"), file_glob=glob)
    return FS.read_fetch_health(spark, target)


# Reference SQL (DuckDB) for the tests.
RECENT_SEASONS_SQL = "SELECT * FROM player_totals WHERE season BETWEEN 2021 AND 2025"
