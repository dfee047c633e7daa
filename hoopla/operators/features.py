"""Per-season rates, career context and history, efficiency and next-season targets.

All features are computed over the player-season panel.  Career features use
one window partitioned by player and ordered by season; its partitions hold
one row per season a player played, so no partition grows with the data.
A feature of season T only reads frames that end at T, and a target only
reads the row of season T + 1, so later seasons never leak into features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopla.functions.stats import ratio, shot_attempts
from hoopla.operators.panel import COMBINED_TEAM

RATE_STATS = ["ppg", "rpg", "apg"]
_RATE_SOURCE = {"ppg": "points", "rpg": "rebounds", "apg": "assists", "mpg": "minutes_total"}


def career_window() -> Window:
    return Window.partitionBy("player_id").orderBy("season")


def _earlier() -> Window:
    return career_window().rowsBetween(Window.unboundedPreceding, -1)


def with_rates(panel: DataFrame) -> DataFrame:
    """Add ppg, rpg, apg and mpg: totals divided by games, NULL when games is NULL or 0."""
    return panel.select("*", *[ratio(src, "games").alias(rate) for rate, src in _RATE_SOURCE.items()])


def per_game_rates(panel: DataFrame) -> DataFrame:
    return with_rates(panel).select("player_id", "season", "games", "ppg", "rpg", "apg", "mpg")


def true_shooting(panel: DataFrame) -> DataFrame:
    """ts_pct = points / (2 × (FGA + 0.44 × FTA)) as a fraction."""
    return panel.select("player_id", "season", ts_pct_expr().alias("ts_pct"))


def ts_pct_expr() -> Column:
    return ratio(F.col("points"), F.lit(2.0) * shot_attempts())


def plus_minus(panel: DataFrame) -> DataFrame:
    """Points for minus points against while on court, in total and per game."""
    pm = (F.col("on_court_for") - F.col("on_court_against")).cast("bigint")
    return panel.select("player_id", "season", pm.alias("plus_minus"), ratio(pm, "games").alias("plus_minus_pg"))


def usage_rate(current: DataFrame) -> DataFrame:
    """Usage of each team spell: 100 × U × (TM / 5) / (minutes × TU).

    U = FGA + 0.44 × FTA + turnovers.  Team totals TU and TM come from one
    partial aggregation per (team, season) joined back to the spells; the
    aggregate is small, so adaptive execution broadcasts it once measured,
    and a skewed team key is split by the skew-join handling otherwise.
    Combined ``TOT`` rows and rows without a team are left out.
    """
    spells = current.where(F.col("team").isNotNull() & (F.col("team") != F.lit(COMBINED_TEAM)))
    spells = spells.select("season", "source_ordinal", "player_id", "team", "minutes_total",
                           (shot_attempts() + F.col("turnovers")).alias("_u"))
    both = F.col("_u").isNotNull() & F.col("minutes_total").isNotNull()
    team = spells.groupBy("team", "season").agg(
        F.sum(F.when(both, F.col("_u"))).alias("_tu"),
        F.sum(F.when(both, F.col("minutes_total"))).alias("_tm"),
    )
    joined = spells.join(team, ["team", "season"], "left")
    usg = F.when(
        (F.col("minutes_total") != 0) & (F.col("_tu") != 0),
        F.lit(100.0) * F.col("_u") * (F.col("_tm") / F.lit(5.0)) / (F.col("minutes_total") * F.col("_tu")),
    )
    return joined.select("season", "source_ordinal", "player_id", "team", "minutes_total",
                         usg.cast("double").alias("usg_pct"))


def player_season_usage(spell_usage: DataFrame) -> DataFrame:
    """Minutes-weighted usage rate per player-season over the player's team spells.

    Spells without a usage rate or without minutes are left out of the
    average; ``spells`` counts the team spells, ``rated_minutes`` the
    minutes behind the average.
    """
    rows = spell_usage.where(F.col("player_id").isNotNull())
    rated = F.col("usg_pct").isNotNull() & (F.col("minutes_total") > 0)
    agg = rows.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("int").alias("spells"),
        F.sum(F.when(rated, F.col("minutes_total"))).cast("bigint").alias("rated_minutes"),
        F.sum(F.when(rated, F.col("usg_pct") * F.col("minutes_total"))).alias("_w"),
    )
    return agg.select("player_id", "season", "spells", "rated_minutes",
                      F.when(F.col("rated_minutes") > 0, F.col("_w") / F.col("rated_minutes")).alias("usg_pct"))


def current_bio(players: DataFrame) -> DataFrame:
    """Current bio per player_id: the version with the greatest updated_at.

    ``max(struct(updated_at, ...))`` keeps one version whole; versions with
    equal updated_at are identical copies.
    """
    others = [c for c in players.columns if c not in ("player_id", "updated_at")]
    latest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in others])).alias("_v")
    agg = players.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(latest)
    return agg.select("player_id", *[F.col("_v." + c).alias(c) for c in others],
                      F.col("_v.updated_at").alias("updated_at"))


def with_context(panel: DataFrame, bio: DataFrame) -> DataFrame:
    """Add age, tenure, position and stage from the panel and the current bio.

    age falls back to season − birth year; debut is the bio's debut season or
    the first panel season; tenure = season − debut; stage is 'rookie' when
    tenure ≤ 0.  The join and the career window share one partitioning by
    player_id.
    """
    b = bio.select("player_id", F.col("birth_date").alias("_birth"), F.col("position").alias("_bio_position"),
                   F.col("debut_season").alias("_debut"))
    joined = panel.join(b, "player_id", "left")
    first_season = F.min("season").over(Window.partitionBy("player_id"))
    debut = F.coalesce(F.col("_debut"), first_season)
    tenure = (F.col("season") - debut).cast("int")
    age = F.coalesce(F.col("age"), (F.col("season") - F.year("_birth")).cast("int"))
    return (
        joined.withColumn("age", age.cast("int"))
        .withColumn("tenure", tenure)
        .withColumn("position", F.coalesce(F.col("_bio_position"), F.col("position")))
        .withColumn("stage", F.when(F.col("tenure") <= 0, F.lit("rookie")).when(F.col("tenure").isNotNull(), F.lit("veteran")))
        .drop("_birth", "_bio_position", "_debut")
    )


def career_context(panel: DataFrame, bio: DataFrame) -> DataFrame:
    return with_context(panel, bio).select("player_id", "season", "age", "tenure", "position", "stage")


def with_history(rates: DataFrame) -> DataFrame:
    """Add counts, previous season and prior means over strictly earlier seasons."""
    w = career_window()
    prior = _earlier()
    hist = F.collect_list(
        F.struct(F.col("season").cast("int").alias("season"), F.col("ppg").alias("ppg"),
                 F.col("rpg").alias("rpg"), F.col("apg").alias("apg"))
    ).over(prior)
    return rates.select(
        "*",
        F.count(F.lit(1)).over(prior).cast("int").alias("prior_seasons"),
        F.lag("season").over(w).cast("int").alias("prev_season"),
        F.lag("ppg").over(w).alias("prev_ppg"),
        F.avg("ppg").over(prior).alias("prior_mean_ppg"),
        F.avg("rpg").over(prior).alias("prior_mean_rpg"),
        F.avg("apg").over(prior).alias("prior_mean_apg"),
        hist.alias("history"),
    )


def career_history(rates: DataFrame) -> DataFrame:
    return with_history(rates).select(
        "player_id", "season", "prior_seasons", "prev_season", "prev_ppg",
        "prior_mean_ppg", "prior_mean_rpg", "prior_mean_apg", "history",
    )


def with_targets(rates: DataFrame, stats: list[str] = RATE_STATS, threshold: float = 10.0,
                 label_stat: str = "ppg") -> DataFrame:
    """Add next_X, delta_X, pct_X and the progression label.

    next_X is the value of season + 1 exactly: a gap never counts as the
    next season.  delta_X = next_X − X, pct_X = 100 × delta_X / X (NULL when
    X is 0), computed in that order.  label is 3 above +threshold percent,
    1 below −threshold, 2 otherwise, NULL without a percentage.
    """
    w = career_window()
    is_next = F.lead("season").over(w) == F.col("season") + 1
    cols = []
    for x in stats:
        nxt = F.when(is_next, F.lead(x).over(w))
        cols.append(nxt.alias("next_" + x))
    out = rates.select("*", *cols)
    for x in stats:
        delta = F.col("next_" + x) - F.col(x)
        out = out.withColumn("delta_" + x, delta)
        out = out.withColumn("pct_" + x, F.when(F.col(x) != 0, F.lit(100.0) * F.col("delta_" + x) / F.col(x)))
    pct = F.col("pct_" + label_stat)
    label = F.when(pct > threshold, 3).when(pct < -threshold, 1).when(pct.isNotNull(), 2)
    return out.withColumn("label", label.cast("int"))


def next_season_target(rates: DataFrame) -> DataFrame:
    return with_targets(rates).select("player_id", "season", "next_ppg", "next_rpg", "next_apg")


def season_change(rates: DataFrame) -> DataFrame:
    return with_targets(rates).select("player_id", "season", "delta_ppg", "pct_ppg", "delta_rpg", "pct_rpg",
                                      "delta_apg", "pct_apg")


def progression_label(rates: DataFrame, threshold: float = 10.0) -> DataFrame:
    return with_targets(rates, threshold=threshold).select("player_id", "season", "pct_ppg", "label")


def career_sequences(rates: DataFrame) -> DataFrame:
    """Each player's seasons as one ordered array of (season, age, games, ppg, rpg, apg).

    A group holds one entry per season played, so its size is bounded by
    the number of seasons, not by the data volume.
    """
    entry = F.struct(F.col("season").cast("int").alias("season"), F.col("age").cast("int").alias("age"),
                     F.col("games").cast("bigint").alias("games"), F.col("ppg").alias("ppg"),
                     F.col("rpg").alias("rpg"), F.col("apg").alias("apg"))
    agg = rates.groupBy("player_id").agg(F.sort_array(F.collect_list(entry)).alias("seasons"))
    return agg.select(
        "player_id",
        F.size("seasons").cast("int").alias("n_seasons"),
        F.col("seasons")[0]["season"].alias("first_season"),
        F.element_at("seasons", -1)["season"].alias("last_season"),
        "seasons",
    )


def career_gaps(panel: DataFrame) -> DataFrame:
    """Consecutive played seasons a < b with b − a > 1, and how many seasons are missing."""
    nxt = F.lead("season").over(career_window())
    pairs = panel.select("player_id", F.col("season").alias("season_before"), nxt.alias("season_after"))
    return pairs.where(F.col("season_after") - F.col("season_before") > 1).select(
        "player_id", "season_before", "season_after",
        (F.col("season_after") - F.col("season_before") - 1).cast("int").alias("missing"),
    )


FEATURE_COLUMNS = [
    "player_id", "season", "age", "tenure", "position", "stage", "ppg", "rpg", "apg", "mpg", "ts_pct",
    "plus_minus_pg", "prior_seasons", "prior_mean_ppg", "prev_ppg", "next_ppg", "delta_ppg", "pct_ppg", "label",
]


def feature_table(panel: DataFrame, bio: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The modelling table: context, rates, efficiency, history and targets per player-season.

    One join to the bio and one career window: every feature column of
    season T is computed from frames ending at T, and the targets from the
    row of season T + 1.
    """
    ctx = with_context(with_rates(panel), bio)
    pm = F.col("on_court_for") - F.col("on_court_against")
    ctx = ctx.withColumn("ts_pct", ts_pct_expr()).withColumn("plus_minus_pg", ratio(pm, "games"))
    full = with_targets(with_history(ctx))
    return full.select(*FEATURE_COLUMNS, *(extra or []))
