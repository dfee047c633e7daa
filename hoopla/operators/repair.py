"""Mending the stored fact table: surplus rows, missing ids, and the effect of a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.functions.names import clean_name

KEPT, REPEAT, SUPERSEDED = "kept", "repeat", "superseded"


def with_fate(facts: DataFrame) -> DataFrame:
    """Mark each stored row as kept, a repeat of a kept row, or superseded by a later load of its record.

    Records are spread by ranges of (season, ordinal), so that a task meets few seasons and writes few files.
    """
    versions = Window.partitionBy("season", "source_ordinal").orderBy(F.col("loaded_at").desc())
    fate = F.when(F.row_number().over(versions) == 1, KEPT).when(F.rank().over(versions) == 1, REPEAT).otherwise(SUPERSEDED)
    return facts.repartitionByRange("season", "source_ordinal").withColumn("fate", fate)


def missing_id_repair(current: DataFrame) -> DataFrame:
    """For each current row without an id, the one player of the same name and birth season, if only one exists.

    Birth season is season − age.  Rows without a name or an age have no candidates and are no evidence for others.
    """
    name = F.trim(F.regexp_replace(clean_name("player_name", null_as=None), " +", " "))
    rows = current.select("season", "source_ordinal", "player_id", name.alias("name"),
                          (F.col("season") - F.col("age")).alias("born"))
    known = rows.where("player_id IS NOT NULL AND name IS NOT NULL AND born IS NOT NULL")
    evidence = known.select("name", "born", "player_id").distinct().groupBy("name", "born").agg(
        F.count("*").alias("found"), F.min("player_id").alias("only_id"))
    joined = rows.where("player_id IS NULL").drop("player_id").join(evidence, ["name", "born"], "left")
    return joined.select("season", "source_ordinal", "name", F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
                         F.when(F.col("found") == 1, F.col("only_id")).alias("resolved_id"))


def compare_scores(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per player-season of either side: whether it was added, removed, changed or stayed the same.

    Both sides have player_id, season and fantasy_score, one row per pair.
    """
    def side(scores: DataFrame, name: str) -> DataFrame:
        return scores.select("player_id", "season", F.col("fantasy_score").alias(name + "_score"), F.lit(True).alias(name))

    both = side(stored, "stored").join(side(fresh, "fresh"), ["player_id", "season"], "full")
    status = F.when(F.col("stored").isNull(), "added").when(F.col("fresh").isNull(), "removed").when(
        F.col("stored_score").eqNullSafe(F.col("fresh_score")), "same").otherwise("changed")
    return both.select("season", "player_id", status.alias("status"), "stored_score", "fresh_score")
