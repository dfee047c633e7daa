"""Forecasts for the season to come, from every player's newest season.

The newest season L takes part in a fit only as the target of season L − 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.operators.features import RATE_STATS
from hoopla.operators.forecast import LINEAR_FEATURES, apply_coefficients, with_age2
from hoopla.operators.ranking import rank_within
from hoopla.operators.regression import fit_ols

SCORE_FEATURES = ["score", "games", "age", "age2", "tenure"]


def split_newest(rows: DataFrame, seasons: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of earlier seasons, and rows of the newest season in ``seasons`` (by default the rows themselves)."""
    newest = F.lit((rows if seasons is None else seasons).agg(F.max("season")).first()[0])
    return rows.where(F.col("season") < newest), rows.where(F.col("season") == newest)


def season_outlook(features: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Next season's percent change and value of ppg, rpg and apg for each player of the newest season.

    ``outlook_X`` is 3 above +threshold percent, 1 below −threshold and 2 otherwise.  All three columns are NULL
    when a predictor is NULL or no earlier season can be learned from.
    """
    earlier, out = split_newest(with_age2(features))
    columns = ["player_id", "season"]
    for stat in RATE_STATS:
        percent = F.col("pred_pct_" + stat)
        out = apply_coefficients(out, fit_ols(earlier, LINEAR_FEATURES, "pct_" + stat), LINEAR_FEATURES, "pred_pct_" + stat)
        label = F.when(percent > threshold, 3).when(percent < -threshold, 1).when(percent.isNotNull(), 2)
        columns += [percent, (F.col(stat) * (1 + percent / 100)).alias("next_" + stat), label.alias("outlook_" + stat)]
    return out.select(*columns)


def with_next_score(player_seasons: DataFrame) -> DataFrame:
    """Add ``next_score``, the player's score in exactly the following season."""
    career = Window.partitionBy("player_id").orderBy("season")
    follows = F.lead("season").over(career) == F.col("season") + 1
    return player_seasons.withColumn("next_score", F.when(follows, F.lead("score").over(career)))


def draft_board(player_seasons: DataFrame, replacement_rank: int = 30) -> DataFrame:
    """Players of the newest season by projected score above a replacement at their position.

    ``player_seasons`` has player_id, season, position, score, next_score, games, age and tenure.  A position's
    replacement is its lowest projection among ranks up to ``replacement_rank``; players without a position form a
    group of their own.  Players who lack a predictor are left out.
    """
    earlier, newest = split_newest(with_age2(player_seasons))
    projected = apply_coefficients(newest, fit_ols(earlier, SCORE_FEATURES, "next_score"), SCORE_FEATURES, "projected_score")
    group = F.when(F.col("position").isNull(), "none").otherwise(F.concat(F.lit("at "), "position"))
    ranked = rank_within(projected.select("player_id", "position", "projected_score", group.alias("slot")),
                         "slot", "projected_score").withColumnRenamed("rank", "position_rank").drop("group_size")
    replacement = ranked.where(F.col("position_rank") <= replacement_rank).groupBy("slot").agg(
        F.min("projected_score").alias("replacement"))
    valued = ranked.join(replacement, "slot").withColumn("value", F.col("projected_score") - F.col("replacement"))
    board = rank_within(valued.withColumn("everyone", F.lit(0)), "everyone", "value")
    return board.select("player_id", "position", "projected_score", "position_rank", "value",
                        F.col("rank").alias("draft_rank"))
