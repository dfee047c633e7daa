"""The player-season panel: one row of season totals per player and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANEL_COUNTS = [
    "games", "minutes_total", "points", "two_made", "two_attempts", "three_made", "three_attempts",
    "ft_made", "ft_attempts", "rebounds", "assists", "steals", "blocks", "turnovers", "fouls",
    "on_court_for", "on_court_against",
]
PANEL_COLUMNS = ["player_id", "season", "teams", "age", "position"] + PANEL_COUNTS
COMBINED_TEAM = "TOT"


def player_season_panel(current: DataFrame) -> DataFrame:
    """Exactly one row per non-NULL (player_id, season) among current rows.

    A player who changed teams has one row per team spell and usually a
    combined ``TOT`` row.  When a combined row exists it is taken whole (its
    lowest-ordinal one); otherwise counts are summed over the spells and
    age and position come from the lowest-ordinal row.  ``teams`` counts the
    real team spells.  Everything is one grouped aggregation whose partial
    step runs before the shuffle, so a player with many rows costs one row
    per map task in the exchange.
    """
    rows = current.where(F.col("player_id").isNotNull())
    is_tot = F.col("team") == F.lit(COMBINED_TEAM)
    tot_row = F.min(F.when(is_tot, F.struct(F.col("source_ordinal"), F.col("age"), F.col("position"),
                                             *[F.col(c) for c in PANEL_COUNTS]))).alias("_tot")
    first_row = F.min(F.struct(F.col("source_ordinal"), F.col("age"), F.col("position"))).alias("_first")
    sums = [F.sum(c).alias("_sum_" + c) for c in PANEL_COUNTS]
    teams = F.count_if(F.col("team").isNotNull() & ~is_tot).cast("int").alias("teams")
    agg = rows.groupBy("player_id", "season").agg(tot_row, first_row, teams, *sums)
    has_tot = F.col("_tot").isNotNull()
    out = [
        F.col("player_id"), F.col("season"), F.col("teams"),
        F.when(has_tot, F.col("_tot.age")).otherwise(F.col("_first.age")).alias("age"),
        F.when(has_tot, F.col("_tot.position")).otherwise(F.col("_first.position")).alias("position"),
    ]
    for c in PANEL_COUNTS:
        out.append(F.when(has_tot, F.col("_tot." + c)).otherwise(F.col("_sum_" + c)).cast("bigint").alias(c))
    return agg.select(*out)
