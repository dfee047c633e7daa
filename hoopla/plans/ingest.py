"""Loading jobs: rules table, season ingest with full refresh, upsert, report publishing.

Written tables live below a store root that the caller passes in.  Facts and
histories are versioned, so a load that stops midway loses nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.names import clean_name
from hoopla.functions.scoring import STANDARD_RULE_SET, distinct_rules, rule_set_weights
from hoopla.operators import report
from hoopla.schemas import INGESTED_FACTS, PLAYER_TOTALS, RULES_TABLE
from hoopla.session import checkpoint_root, join_path
from hoopla.sources import feed, versions
from hoopla.sources.versions import VersionedTable

RECORDS_PER_PAGE = 1000


def season_window(as_of_year: int, n: int = 5) -> tuple[int, int]:
    """The n seasons before ``as_of_year`` (which is excluded)."""
    return as_of_year - n, as_of_year - 1


def recent_seasons(facts: DataFrame, as_of_year: int, n: int = 5) -> DataFrame:
    """Rows of the recent seasons; the range filter reaches the scan (or prunes season partitions)."""
    lo, hi = season_window(as_of_year, n)
    return facts.where(F.col("season").between(lo, hi))


# ---------------------------------------------------------------- rules table

def rules_for_set(rules: DataFrame, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    return distinct_rules(rules.where(F.col("rule_set") == F.lit(rule_set))).select(
        F.col("stat").cast("string"), F.col("weight").cast("double"))


def load_scoring_rules(rules: DataFrame, target: str, rule_set: str = STANDARD_RULE_SET) -> int:
    """Replace the rules table at ``target`` with one rule set; reject repeated stats first.

    Returns the number of rules written.  The duplicate check runs on the
    set's rows before anything is written, so a bad set leaves the old
    table in place.
    """
    chosen = rules_for_set(rules, rule_set)
    repeated = chosen.groupBy("stat").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"rule set '{rule_set}' has a stat more than once; rules table left unchanged")
    chosen.write.mode("overwrite").parquet(target)
    return chosen.sparkSession.read.schema(RULES_TABLE).parquet(target).count()


def read_rules_table(spark: SparkSession, target: str) -> DataFrame:
    """The written rules table as a one-set rule frame usable for scoring."""
    return spark.read.schema(RULES_TABLE).parquet(target).withColumn("rule_set", F.lit(STANDARD_RULE_SET))


# --------------------------------------------------------------- season ingest

def ingest_rows(pages: DataFrame, as_of_year: int, n: int = 5) -> DataFrame:
    """Fact rows from the window's landed pages: each page's latest good fetch, flattened.

    ``source_ordinal`` = page_no × 1000 + record position, so rows keep the
    feed's order within a season.  Names are cleaned beside the raw name.
    """
    return rows_from_triaged(triaged_window(pages, as_of_year, n))


def triaged_window(pages: DataFrame, as_of_year: int, n: int = 5) -> DataFrame:
    """The window's landed fetches, parsed and classified once."""
    lo, hi = season_window(as_of_year, n)
    return feed.triage(pages.where(F.col("season").between(lo, hi)))


def rows_from_triaged(t: DataFrame) -> DataFrame:
    chosen = feed.latest_of_triaged(t).where(F.col("chosen_page_id").isNotNull()).select(
        F.col("chosen_page_id").alias("page_id"))
    winners = t.join(chosen, "page_id", "left_semi")
    flat = feed.flatten_triaged(winners, extra=["page_no"])
    ordinal = F.col("page_no").cast("bigint") * RECORDS_PER_PAGE + F.col("record_index")
    out = flat.withColumn("source_ordinal", ordinal).withColumn("name", clean_name("player_name"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in INGESTED_FACTS.fields])


def quarantine_rows(pages: DataFrame, as_of_year: int, n: int = 5) -> DataFrame:
    """The window's fetches that are not good, with their outcome, for inspection."""
    return quarantine_of_triaged(triaged_window(pages, as_of_year, n))


def quarantine_of_triaged(t: DataFrame) -> DataFrame:
    return t.where(F.col("outcome") != feed.GOOD).select(
        "page_id", "season", "page_no", "url", "http_status", "fetched_at", "error", "outcome")


def season_ingest(pages: DataFrame, target: str, as_of_year: int, n: int = 5,
                  quarantine: str | None = None) -> dict[int, int] | None:
    """Full refresh of the fact table at ``target`` from the window's landed pages.

    The window's seasons become a new version of the table, so seasons outside the window disappear and a load that
    stops midway leaves the old version in place.  When the window has no good page the old version stays and None is
    returned; otherwise the row count per season, counted during the write.  The window's pages are parsed once and
    kept, without their bodies, for the quarantine, the page choice and the flattening.
    """
    low, high = season_window(as_of_year, n)
    t = triaged_window(pages, as_of_year, n).drop("body").persist()
    try:
        if quarantine:
            quarantine_of_triaged(t).write.mode("append").parquet(quarantine)
        counts = {f"season_{s}": F.count_if(F.col("season") == s) for s in range(low, high + 1)}
        version = facts_table(pages.sparkSession, target).load(rows_from_triaged(t), versions.REPLACE, counts)
    finally:
        t.unpersist()
    return version and {s: version.metrics[f"season_{s}"] for s in range(low, high + 1) if version.metrics[f"season_{s}"]}


def facts_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, target, INGESTED_FACTS)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """The ingested fact table; empty when nothing was ever ingested at ``target``."""
    return facts_table(spark, target).read()


# ---------------------------------------------------------------- season upsert

def upsert_seasons(fresh: DataFrame, target: str, loaded_at: _dt.datetime | None = None) -> None:
    """Replace, in the fact history at ``target``, only the seasons present in ``fresh``.

    Fresh rows take the history's columns, with ``minutes_total`` NULL and one ``loaded_at`` for the run.  Untouched
    seasons keep their files; repeating the same upsert yields the same rows apart from ``loaded_at``.
    """
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    conformed = fresh.select(*[
        (F.lit(stamp).cast("timestamp") if f.name == "loaded_at"
         else F.col(f.name).cast(f.dataType) if f.name in fresh.columns
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in PLAYER_TOTALS.fields
    ])
    history_table(fresh.sparkSession, target).load(conformed, versions.UPSERT)


def history_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, target, PLAYER_TOTALS)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return history_table(spark, target).read()


# -------------------------------------------------------------- report publish

def publish_report(report_rows: DataFrame, target: str) -> None:
    """Append one full copy of the report to the analytical store (no index column).

    A failed write raises; nothing reports success before the commit.
    """
    report_rows.write.mode("append").parquet(target)


def score_ingested(facts: DataFrame, rules: DataFrame, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    """Season report over an ingested fact table: every row is current."""
    return report.season_report(facts, rule_set_weights(rules, rule_set))


def store_paths(store: str) -> dict[str, str]:
    return {
        "rules": join_path(store, "scoring_rules"),
        "facts": join_path(store, "player_seasons"),
        "quarantine": join_path(store, "quarantine"),
        "report": join_path(store, "analytics", "season_report"),
        "history": join_path(store, "player_totals"),
        "players": join_path(store, "players_current"),
    }


# --------------------------------------------------------- current player table

def upsert_players(updates: DataFrame, target: str) -> None:
    """Merge versioned bio records into the current player table at ``target``.

    The stored rows and the updates are reduced together to the latest
    version per player_id, so ids without a newer version keep their row.
    The merged rows are checkpointed to the shared checkpoint folder first,
    which cuts them loose from the files about to be replaced.
    """
    from hoopla.operators.features import current_bio
    from hoopla.schemas import PLAYERS

    spark = updates.sparkSession
    cols = PLAYERS.fieldNames()
    try:
        existing = spark.read.schema(PLAYERS).parquet(target).select(*cols)
        exists = True
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing, exists = None, False
    merged_input = updates.select(*cols) if not exists else existing.unionByName(updates.select(*cols))
    merged = current_bio(merged_input).select(*cols)
    if exists:
        checkpoint_root(spark)
        merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(target)


def read_players(spark: SparkSession, target: str) -> DataFrame:
    from hoopla.schemas import PLAYERS

    return spark.read.schema(PLAYERS).parquet(target).select(*PLAYERS.fieldNames())
