"""Jobs that prepare the coming season: forecasts for every current player, and the draft board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopla.operators import comparable, features, outlook, twins
from hoopla.plans import common
from hoopla.plans.feature_jobs import materialized_features
from hoopla.session import checkpoint_root


def season_outlook(spark: SparkSession, root: str) -> DataFrame:
    """How each current player's points, rebounds and assists per game should change next season."""
    return outlook.season_outlook(materialized_features(spark, root, extra=["pct_rpg", "pct_apg"]))


def draft_board(spark: SparkSession, root: str, replacement_rank: int = 30) -> DataFrame:
    """Current players ranked by projected fantasy score above a replacement at their position."""
    context = features.with_context(common.panel(spark, root), common.bio(spark, root))
    scores = common.pair_scores(spark, root).withColumnRenamed("fantasy_score", "score")
    scored = context.select("player_id", "season", "position", "games", "age", "tenure").join(
        scores, ["player_id", "season"], "left")
    checkpoint_root(spark)
    return outlook.draft_board(outlook.with_next_score(scored).checkpoint(), replacement_rank)


def comparable_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten earlier player-seasons most like each current player's, and how scoring went on after them."""
    return comparable.comparable_players(materialized_features(spark, root))


def career_twins(spark: SparkSession, root: str) -> DataFrame:
    """For each current player the finished career that began most like theirs, and what was still to come in it."""
    return twins.career_twins(common.rates(spark, root))
