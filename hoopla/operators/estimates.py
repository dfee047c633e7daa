"""Estimates for missing statistics, which a fantasy score would count as zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopla.functions.scoring import SCORED_STATS, with_score

_GROUP = ["season", "position"]


def _rates(prefix: str) -> list[Column]:
    """Per statistic its sum over the sum of minutes, where both are known; NULL without minutes."""
    both = lambda s: F.col(s).isNotNull() & F.col("minutes_total").isNotNull()
    return [
        F.try_divide(F.sum(F.when(both(s), F.col(s))).cast("double"), F.sum(F.when(both(s), F.col("minutes_total")))).alias(f"{prefix}_{s}")
        for s in SCORED_STATS
    ]


def missing_stat_estimates(panel: DataFrame, weights: DataFrame) -> DataFrame:
    """Scores of player-seasons that lack a scored statistic, as recorded and with estimates in place.

    A missing value becomes the player's minutes times a rate per minute: the player's own in other seasons, or else
    that of all players of the season and position.  Without either, or without minutes, it stays missing and counts
    as 0.  Estimates never feed other estimates.
    """
    lacking = F.filter(F.array(*[F.when(F.col(s).isNull(), F.lit(s)) for s in sorted(SCORED_STATS)]), lambda s: s.isNotNull())
    # The season itself lacks the statistic, so sums over all of the player's seasons are sums over the others.
    own = panel.groupBy("player_id").agg(*_rates("own"))
    group = panel.groupBy(*_GROUP).agg(*_rates("group")).toDF("at_season", "at_position", *[f"group_{s}" for s in SCORED_STATS])
    rows = panel.withColumn("missing", lacking).where(F.size("missing") > 0).join(own, "player_id")
    rows = rows.join(group, (F.col("season") == F.col("at_season")) & F.col("position").eqNullSafe(F.col("at_position")))
    rows = with_score(rows, weights, "recorded_score")
    filled = rows.withColumns({
        s: F.coalesce(F.col(s).cast("double"), F.col("minutes_total") * F.coalesce(f"own_{s}", f"group_{s}")) for s in SCORED_STATS
    })
    return with_score(filled, weights, "estimated_score").select("player_id", "season", "missing", "recorded_score", "estimated_score")


def score_history(facts: DataFrame, weights: DataFrame) -> DataFrame:
    """Which score each player-season had in the report, from when until when.

    ``facts`` are all stored versions of the records.  A version holds from its load until the record's next one.  At
    each time when something changes, the pair's score is that of its first record then; times that change nothing
    are merged.  ``valid_to`` is NULL while a score still holds.
    """
    record, pair = Window.partitionBy("season", "source_ordinal").orderBy("loaded_at"), Window.partitionBy("player_id", "season").orderBy("at")
    stored = facts.select("season", "source_ordinal", "loaded_at", "player_id", *SCORED_STATS).dropDuplicates(["season", "source_ordinal", "loaded_at"])
    held = with_score(stored.withColumn("until", F.lead("loaded_at").over(record)).where("player_id IS NOT NULL"), weights)
    held = held.select("player_id", "season", "source_ordinal", F.col("loaded_at").alias("since"), "until", "fantasy_score")
    times = held.select("player_id", "season", F.explode(F.array_compact(F.array("since", "until"))).alias("at")).distinct()
    spans = held.toDF(*held.columns).join(times, ["player_id", "season"]).where("since <= at AND (until IS NULL OR at < until)")
    scores = spans.groupBy("player_id", "season", "at").agg(F.min_by("fantasy_score", "source_ordinal").alias("fantasy_score"))
    steps = times.join(scores, ["player_id", "season", "at"], "left")
    changes = steps.withColumn("before", F.lag("fantasy_score").over(pair)).where(~F.col("fantasy_score").eqNullSafe(F.col("before")))
    ended = changes.withColumn("valid_to", F.lead("at").over(pair)).where("fantasy_score IS NOT NULL")
    return ended.select("player_id", "season", F.col("at").alias("valid_from"), "valid_to", "fantasy_score")
