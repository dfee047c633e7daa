"""Jobs that start at the statistics source, and repeatable publishing of what it delivers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.scoring import SCORED_STATS, rule_set_weights, with_score
from hoopla.operators import report
from hoopla.operators.current import current_rows
from hoopla.plans import common, ingest
from hoopla.plans.report_jobs import REPORT_INPUT
from hoopla.schemas import FEED_PAGES, RULES_TABLE
from hoopla.session import fresh_run_dir, join_path
from hoopla.sources import tables
from hoopla.sources.season_feed import read_season_feed
from hoopla.sources.versions import UPSERT, VersionedTable

# Scoring weights under the source's own statistic names, as the source spells them.
SOURCE_RULES = {
    "twoFg": 2.0, "twoAttemps": -1.0, "ft": 1.0, "ftAttemps": -1.0, "threeFg": 1.0, "totalRb": -1.0, "assists": 2.0,
    "steals": 4.0, "blocks": 4.0, "turnovers": -2.0, "points": 1.0,
}
# The fact column each source name stands for; other names are columns themselves.
SOURCE_COLUMNS = {
    "twoFg": "two_made", "twoAttemps": "two_attempts", "ft": "ft_made", "ftAttemps": "ft_attempts",
    "threeFg": "three_made", "totalRb": "rebounds",
}
RELOADED_SINCE = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def fetch_and_load(spark: SparkSession, url: str, as_of_year: int, store: str, pages: int = 1) -> DataFrame:
    """Request the recent seasons' pages, land every response, and load the fact table from all that landed.

    ``url`` has ``{season}`` and ``{page}`` in it; pages 1 to ``pages`` of each season are requested once.  Every
    request lands one row, failures too.  The facts stay as they are while no page has a good response.
    """
    landed = join_path(store, "landed_pages")
    low, high = ingest.season_window(as_of_year)
    read_season_feed(spark, url, f"{low}-{high}", pages).write.mode("append").parquet(landed)
    paths = ingest.store_paths(store)
    counts = ingest.season_ingest(spark.read.schema(FEED_PAGES).parquet(landed), paths["facts"], as_of_year)
    audit = spark.createDataFrame(sorted((counts or {}).items()), "season int, rows bigint")
    audit.write.mode("append").parquet(join_path(store, "load_audit"))
    return ingest.read_facts(spark, paths["facts"])


def resolve_rules(rules: Mapping[str, float], columns: Mapping[str, str]) -> dict[str, float]:
    """Weights by fact column; two names for one column are an error."""
    resolved: dict[str, float] = {}
    for name, weight in rules.items():
        column = columns.get(name, name)
        if column in resolved:
            raise ValueError(f"two scoring rules reach the column '{column}'; rules table left unchanged")
        resolved[column] = weight
    return resolved


def source_rules_refresh(spark: SparkSession, root: str, rules: Mapping[str, float] | None = None,
                         columns: Mapping[str, str] | None = None, store: str | None = None) -> DataFrame:
    """Replace the rules table with rules under the source's names, and score every player-season with them."""
    store = store or fresh_run_dir(spark, "source_rules_refresh")
    resolved = resolve_rules(SOURCE_RULES if rules is None else rules, SOURCE_COLUMNS if columns is None else columns)
    path = ingest.store_paths(store)["rules"]
    spark.createDataFrame(list(resolved.items()), RULES_TABLE).write.mode("overwrite").parquet(path)
    current = common.current_facts(spark, root, ["player_id", *SCORED_STATS])
    first = report.pair_first_rows(current, SCORED_STATS)
    return with_score(first, rule_set_weights(ingest.read_rules_table(spark, path))).select(
        "player_id", "season", "fantasy_score")


def report_restate(spark: SparkSession, root: str, since: dt.datetime = RELOADED_SINCE,
                   store: str | None = None) -> DataFrame:
    """Replace the seasons reloaded at or after ``since`` in the published report; return the whole report.

    An empty store first gets the report as it was before ``since``.  Each step is a version of the table in which
    seasons without reloaded rows keep their files, so a run that stops midway loses nothing, and running the job
    again gives the same table.
    """
    facts = tables.player_totals(spark, root).select("season", "source_ordinal", "loaded_at", *REPORT_INPUT)
    weights = rule_set_weights(tables.scoring_rules(spark, root))
    reloaded = F.col("loaded_at") >= F.lit(since)

    def scored(rows: DataFrame) -> DataFrame:
        return report.season_report(current_rows(rows), weights, sort=False)

    path = join_path(store or fresh_run_dir(spark, "report_restate"), "analytics", "season_report_by_season")
    table = VersionedTable(spark, path, scored(facts).schema)
    if not table.versions():
        table.load(scored(facts.where(~reloaded)))
    table.load(scored(facts.join(facts.where(reloaded).select("season").distinct(), "season", "left_semi")), UPSERT)
    return table.read()
