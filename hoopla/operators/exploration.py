"""Exploratory aggregates over the panel: age and tenure curves, profiles, leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.operators.panel import COMBINED_TEAM


def age_curve(features: DataFrame) -> DataFrame:
    """Mean ppg per age over rows with age and ppg; the highest mean (youngest on ties) is the peak.

    The peak is picked on the aggregated rows (one per age), so the final
    window sees a handful of rows whatever the data size.
    """
    rows = features.where(F.col("age").isNotNull() & F.col("ppg").isNotNull())
    by_age = rows.groupBy("age").agg(F.count(F.lit(1)).alias("n"), F.avg("ppg").alias("mean_ppg"))
    best = F.max(F.struct(F.col("mean_ppg").alias("m"), (-F.col("age")).alias("neg_age"))).over(Window.partitionBy())
    return by_age.select("age", "n", "mean_ppg", (F.col("age") == -best["neg_age"]).alias("is_peak"))


def tenure_curve(features: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of delta_ppg per years in the league."""
    rows = features.where(F.col("tenure").isNotNull() & F.col("delta_ppg").isNotNull())
    return rows.groupBy("tenure").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delta_ppg").alias("mean_delta_ppg"),
        F.stddev_samp("delta_ppg").alias("stddev_delta_ppg"),
    )


CORRELATION_FEATURES = ["ppg", "rpg", "apg", "mpg", "ts_pct", "plus_minus_pg", "age", "tenure"]


def predictor_correlation(features: DataFrame, target: str = "delta_ppg",
                          candidates: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson r between each candidate and the target over rows where both are present.

    The candidates are unpivoted into (feature, value) rows and reduced by
    one grouped aggregation.  r is NULL below two rows or at zero variance.
    """
    long = features.select(
        F.col(target).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                            for c in candidates])).alias("_f"),
    ).select("_f.feature", "_f.value", "_y")
    both = long.where(F.col("value").isNotNull() & F.col("_y").isNotNull())
    agg = both.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("value", "_y").alias("_cov"),
        F.stddev_samp("value").alias("_sx"),
        F.stddev_samp("_y").alias("_sy"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    present = features.sparkSession.createDataFrame([(c,) for c in candidates], "feature string")
    out = present.join(agg, "feature", "left")
    return out.select("feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), r.alias("r"))


def _label_shares(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == 1).cast("double")).alias("share_regression"),
        F.avg((F.col("label") == 2).cast("double")).alias("share_stable"),
        F.avg((F.col("label") == 3).cast("double")).alias("share_progression"),
    )


def progression_by_age(features: DataFrame) -> DataFrame:
    rows = features.where(F.col("label").isNotNull() & F.col("age").isNotNull())
    return _label_shares(rows, "age")


def progression_by_stage(features: DataFrame) -> DataFrame:
    rows = features.where(F.col("label").isNotNull() & F.col("stage").isNotNull())
    return _label_shares(rows, "stage")


def position_season_profile(features: DataFrame) -> DataFrame:
    rows = features.where(F.col("position").isNotNull())
    return rows.groupBy("position", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ppg").alias("mean_ppg"), F.avg("rpg").alias("mean_rpg"), F.avg("apg").alias("mean_apg"),
    )


def peak_age_by_position(features: DataFrame) -> DataFrame:
    """Per position, the age with the highest mean ppg (youngest on ties)."""
    rows = features.where(F.col("position").isNotNull() & F.col("age").isNotNull() & F.col("ppg").isNotNull())
    by_age = rows.groupBy("position", "age").agg(F.count(F.lit(1)).alias("n"), F.avg("ppg").alias("mean"))
    best = F.max(F.struct(F.col("mean"), (-F.col("age")).alias("neg_age"), F.col("age"), F.col("n"))).alias("_b")
    return by_age.groupBy("position").agg(best).select(
        "position", F.col("_b.age").alias("peak_age"), F.col("_b.n").alias("n_at_peak"),
        F.col("_b.mean").alias("mean_ppg_at_peak"),
    )


def team_season_totals(current: DataFrame) -> DataFrame:
    """Per (team, season): spells, distinct players and summed totals, combined rows excluded."""
    rows = current.where(F.col("team").isNotNull() & (F.col("team") != F.lit(COMBINED_TEAM)))
    return rows.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player_id").alias("players"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["minutes_total", "points", "rebounds", "assists", "turnovers"]],
    )


def career_totals(panel: DataFrame, pair_scores: DataFrame) -> DataFrame:
    """Career span, totals, scoring rate and summed fantasy score per player."""
    rows = panel.join(pair_scores, ["player_id", "season"], "left")
    agg = rows.groupBy("player_id").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count(F.lit(1)).cast("int").alias("seasons"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["games", "points", "rebounds", "assists"]],
        F.sum("fantasy_score").alias("fantasy_total"),
    )
    ppg = F.when(F.col("games") != 0, F.col("points") / F.col("games"))
    return agg.select("player_id", "first_season", "last_season", "seasons", "games", "points", "rebounds",
                      "assists", ppg.cast("double").alias("career_ppg"), "fantasy_total")


def season_leaders(rates: DataFrame, top: int = 10, stats: tuple[str, ...] = ("ppg", "rpg", "apg")) -> DataFrame:
    """Top players per season and stat; rank counts strictly greater values, so ties share a rank.

    ``rank() <= top`` lets Spark apply a partial group limit before the
    shuffle, so each map task sends at most the top rows of each season.
    """
    long = rates.select(
        "season", "player_id",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value")) for s in stats])).alias("_s"),
    ).select("season", "_s.stat", "player_id", "_s.value").where(F.col("value").isNotNull())
    w = Window.partitionBy("season", "stat").orderBy(F.col("value").desc())
    ranked = long.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    return ranked.select("season", "stat", "player_id", "value", F.col("rank").cast("int").alias("rank"))


QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]


def score_quantiles(pair_scores: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the pair scores per season (rank error about 1/accuracy)."""
    agg = pair_scores.groupBy("season").agg(
        F.percentile_approx("fantasy_score", quantiles, accuracy).alias("_v"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return agg.select("season", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")) \
        .select("season", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def approx_season_players(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct player ids per season over all stored rows."""
    return facts.groupBy("season").agg(
        F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players_estimate"))


def age_curve_fit(features: DataFrame) -> DataFrame:
    """Least-squares quadratic ppg = a + b·age + c·age²; peak at −b / 2c when c < 0."""
    from hoopla.operators.regression import fit_ols

    rows = features.where(F.col("age").isNotNull() & F.col("ppg").isNotNull()).select(
        F.col("age").cast("double").alias("age"), (F.col("age") * F.col("age")).cast("double").alias("age2"), "ppg")
    coefs = fit_ols(rows, ["age", "age2"], "ppg")
    peak = F.when(F.col("b_2") < 0, -F.col("b_1") / (F.lit(2.0) * F.col("b_2")))
    return coefs.select(F.col("n").cast("bigint"), F.col("b_0").alias("intercept"), F.col("b_1").alias("b_age"),
                        F.col("b_2").alias("b_age2"), peak.alias("peak_age"))


def rookie_class_report(features: DataFrame) -> DataFrame:
    """Per rookie class (season of the rookie year): size, rookie-year rates and later progression.

    ``share_progression_1`` is the share of label 3 (progression) for the
    change from the rookie season to the next; ``share_progression_2`` the
    same for the following change, counted over rookies whose second season
    directly follows and has a label.  The second label comes from the
    player's career window, whose partitions hold one row per season.
    """
    w = Window.partitionBy("player_id").orderBy("season")
    follows = F.lead("season").over(w) == F.col("season") + 1
    rows = features.select("*", F.when(follows, F.lead("label").over(w)).alias("_label_2"))
    rookies = rows.where(F.col("stage") == "rookie")

    def share(c: str):
        return F.avg(F.when(F.col(c).isNotNull(), (F.col(c) == 3).cast("double")))

    return rookies.groupBy("season").agg(
        F.count(F.lit(1)).alias("rookies"),
        F.avg("ppg").alias("mean_ppg"), F.avg("rpg").alias("mean_rpg"), F.avg("apg").alias("mean_apg"),
        share("label").alias("share_progression_1"),
        share("_label_2").alias("share_progression_2"),
    )
