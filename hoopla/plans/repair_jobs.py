"""Jobs that mend the stored facts, and show what a refresh would do before it runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopla.functions.scoring import SCORED_STATS, rule_set_weights, with_score
from hoopla.operators import estimates, misspellings, repair
from hoopla.operators.report import pair_first_rows
from hoopla.plans import common, ingest
from hoopla.session import checkpoint_root, fresh_run_dir, join_path
from hoopla.sources import tables


def fact_table_cleanup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the fact table with each record once, by season, and set the removed rows aside with their reason.

    Each run writes a new folder below the store's ``clean_player_totals`` in one commit: ``fate=kept`` holds the
    clean table, ``fate=repeat`` and ``fate=superseded`` the removed rows.  Tables written before stay as they are,
    so a run that fails costs nothing.
    """
    facts = tables.player_totals(spark, root)
    store = store or fresh_run_dir(spark, "fact_table_cleanup")
    target = join_path(store, "clean_player_totals", f"version-{uuid.uuid4().hex}")
    repair.with_fate(facts).write.partitionBy("fate", "season").parquet(target)
    written = spark.read.schema(StructType([*facts.schema.fields, StructField("fate", StringType())])).parquet(target)
    return written.where(F.col("fate") == repair.KEPT).select(*facts.columns)


def missing_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """The player behind each stored row that lacks an id, where name and age leave only one."""
    return repair.missing_id_repair(common.current_facts(spark, root, ["player_id", "player_name", "age"]))


def misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """Names that are probably misspellings of one another, with the ids and birth years found under both."""
    return misspellings.misspelt_names(common.current_facts(spark, root, ["player_id", "player_name", "age"]))


def missing_stat_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Fantasy scores of player-seasons with missing statistics, as recorded and with estimates in their place."""
    return estimates.missing_stat_estimates(common.panel(spark, root), rule_set_weights(tables.scoring_rules(spark, root)))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """Which fantasy score each player-season had in the report, from when until when."""
    return estimates.score_history(tables.player_totals(spark, root), rule_set_weights(tables.scoring_rules(spark, root)))


def refresh_impact(spark: SparkSession, root: str, as_of_year: int = 2026) -> DataFrame:
    """What replacing the seasons that the feed delivered would do to each player's fantasy score."""
    checkpoint_root(spark)
    fresh = ingest.ingest_rows(tables.feed_pages(spark, root), as_of_year).select(
        "player_id", "season", "source_ordinal", *SCORED_STATS).checkpoint()
    weights = rule_set_weights(tables.scoring_rules(spark, root))
    fresh_scores = with_score(pair_first_rows(fresh, SCORED_STATS), weights)
    stored_scores = common.pair_scores(spark, root).join(fresh.select("season").distinct(), "season", "left_semi")
    return repair.compare_scores(stored_scores, fresh_scores)
