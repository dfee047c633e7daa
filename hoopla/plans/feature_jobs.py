"""Panel, feature, exploration and forecasting jobs over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.scoring import SCORED_STATS, rule_set_weights
from hoopla.operators import ageing, bootstrap, career_filter, likelihood, screening
from hoopla.operators import exploration as X
from hoopla.operators import features as FE
from hoopla.operators import forecast as FC
from hoopla.operators import report as R
from hoopla.operators.panel import player_season_panel as panel_of
from hoopla.plans import common
from hoopla.sources import tables


def player_season_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row of season totals per player and season (combined row preferred)."""
    return common.panel(spark, root)


def per_game_rates(spark: SparkSession, root: str) -> DataFrame:
    """Points, rebounds, assists and minutes per game of every player-season (NULL without games)."""
    return FE.per_game_rates(common.panel(spark, root))


def career_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player-season with its earlier seasons: count, previous season and ppg, prior means and the ordered history."""
    return FE.career_history(common.rates(spark, root))


def career_context(spark: SparkSession, root: str) -> DataFrame:
    """Age, years in the league, position and rookie/veteran stage of each player-season, using the current bio."""
    return FE.career_context(common.panel(spark, root), common.bio(spark, root))


def true_shooting(spark: SparkSession, root: str) -> DataFrame:
    """True shooting percentage of each player-season: points per scoring attempt, free throws weighted 0.44."""
    return FE.true_shooting(common.panel(spark, root))


def usage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Usage rate of each team spell: the share of its team's possessions the player used while on court."""
    cols = ["player_id", "team", "minutes_total", "two_attempts", "three_attempts", "ft_attempts", "turnovers"]
    return FE.usage_rate(common.stored_facts(spark, root, cols)).drop("minutes_total")


def player_season_usage(spark: SparkSession, root: str) -> DataFrame:
    """Minutes-weighted usage rate of each player-season over its team spells, a candidate predictor."""
    cols = ["player_id", "team", "minutes_total", "two_attempts", "three_attempts", "ft_attempts", "turnovers"]
    return FE.player_season_usage(FE.usage_rate(common.stored_facts(spark, root, cols)))


def plus_minus(spark: SparkSession, root: str) -> DataFrame:
    """Points scored minus points allowed while on court, per season and per game."""
    return FE.plus_minus(common.panel(spark, root))


def next_season_target(spark: SparkSession, root: str) -> DataFrame:
    """Next season's ppg, rpg and apg for each player-season; a gap year never counts as next season."""
    return FE.next_season_target(common.rates(spark, root))


def season_change(spark: SparkSession, root: str) -> DataFrame:
    """Change from season T to T + 1 in ppg, rpg and apg, absolute and in percent."""
    return FE.season_change(common.rates(spark, root))


def progression_label(spark: SparkSession, root: str) -> DataFrame:
    """Regression (1), stable (2) or progression (3) label from next season's percent change in ppg."""
    return FE.progression_label(common.rates(spark, root))


def career_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each player's career as one ordered array of season rates, for sequence models."""
    return FE.career_sequences(common.rates(spark, root))


def career_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seasons missing between two consecutive seasons a player played."""
    return FE.career_gaps(common.panel(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: context, rates, efficiency, history and next-season targets per player-season."""
    return FE.feature_table(common.panel(spark, root), common.bio(spark, root))


# ------------------------------------------------------------- exploration

def age_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean ppg by age over all player-seasons, marking the peak age."""
    return X.age_curve(feature_table(spark, root))


def tenure_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of the next-season ppg change by years in the league."""
    return X.tenure_curve(feature_table(spark, root))


def predictor_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each candidate feature with next season's ppg change."""
    return X.predictor_correlation(feature_table(spark, root))


def progression_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Shares of regression, stable and progression labels by age."""
    return X.progression_by_age(feature_table(spark, root))


def progression_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Shares of regression, stable and progression labels for rookies and veterans."""
    return X.progression_by_stage(feature_table(spark, root))


def position_season_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-game production by position and season."""
    return X.position_season_profile(feature_table(spark, root))


def peak_age_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The age with the highest mean ppg for each position."""
    return X.peak_age_by_position(feature_table(spark, root))


def rookie_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Each rookie class: its size, rookie-year rates and how often it progressed in the next two seasons."""
    return X.rookie_class_report(feature_table(spark, root))


def team_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team totals per season summed from the players' team spells (combined rows excluded)."""
    cols = ["player_id", "team", "minutes_total", "points", "rebounds", "assists", "turnovers"]
    return X.team_season_totals(common.current_facts(spark, root, cols))


def career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career span, totals, scoring rate and summed standard fantasy score per player."""
    current = common.stored_facts(spark, root, list(dict.fromkeys([*common.PANEL_INPUT, *SCORED_STATS])))
    scores = common.scores_of_pairs(current, rule_set_weights(tables.scoring_rules(spark, root)))
    return X.career_totals(panel_of(current), scores)


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top ten players per season in ppg, rpg and apg; ties can add rows."""
    return X.season_leaders(common.rates(spark, root))


def score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of the standard fantasy score per season, for tiering players."""
    return X.score_quantiles(common.pair_scores(spark, root))


def approx_season_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate count of distinct players per season over all stored rows."""
    return X.approx_season_players(tables.player_totals(spark, root).select("season", "player_id"))


def age_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares quadratic of ppg on age and the peak age it implies."""
    return X.age_curve_fit(feature_table(spark, root))


def rule_set_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fantasy score of each player-season under every rule set that has no repeated stat."""
    cur = common.current_facts(spark, root, ["player_id"] + SCORED_STATS)
    return R.rule_set_scores(cur, tables.scoring_rules(spark, root))


def season_fantasy_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each player within the season by standard fantasy score; ties share a rank."""
    return R.season_fantasy_rank(common.pair_scores(spark, root))


# -------------------------------------------------------------- forecasts

def materialized_features(spark: SparkSession, root: str, extra: list[str] | None = None,
                          columns: list[str] | None = None) -> DataFrame:
    """The feature table written once to the shared checkpoint folder.

    Model jobs read it several times (fits, test rows, evaluation); the
    checkpoint keeps them from recomputing the panel and windows each time
    and cuts the lineage that an executor loss would otherwise replay.  Jobs
    that need only some ``columns`` write and read no others.
    """
    from hoopla.session import checkpoint_root

    checkpoint_root(spark)
    table = FE.feature_table(common.panel(spark, root), common.bio(spark, root), extra=extra)
    return (table.select(*columns) if columns else table).checkpoint(eager=True)


def persistence_forecast(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Naive baseline: next season equals this one, so the predicted ppg change is zero."""
    return FC.persistence_forecast(feature_table(spark, root), split)


def linear_forecast(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Least-squares forecast of next season's ppg change from rates, age and tenure."""
    return FC.linear_forecast(materialized_features(spark, root), split)


def pct_change_forecast(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Least-squares forecasts of the percent change in ppg, rpg and apg."""
    return FC.pct_change_forecast(materialized_features(spark, root, extra=["pct_rpg", "pct_apg"]), split)


def forest_forecast(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Random-forest forecast of next season's ppg change."""
    return FC.forest_forecast(materialized_features(spark, root, columns=FC.MODEL_COLUMNS), split)


def boosted_forecast(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Gradient-boosted-trees forecast of next season's ppg change."""
    return FC.boosted_forecast(materialized_features(spark, root, columns=FC.MODEL_COLUMNS), split)


def forest_importances(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Feature importances of the random-forest forecast (they sum to 1)."""
    return FC.forest_importances(materialized_features(spark, root, columns=FC.MODEL_COLUMNS), split)


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per-player linear trend of ppg over the seasons so far, extended one season."""
    return FC.trend_forecast(common.rates(spark, root))


def progression_classifier(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Random-forest classifier of next season's progression label with class probabilities."""
    return FC.progression_classifier(materialized_features(spark, root), split)


def model_evaluation(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """RMSE, MAE and R² of each forecast against the same held-out seasons."""
    feats = materialized_features(spark, root, columns=FC.MODEL_COLUMNS)
    naive = FC.persistence_forecast(feats, split).withColumn("model", F.lit("persistence"))
    return FC.evaluate(naive.unionByName(_model_predictions(feats, split)), feats)


def _model_predictions(feats: DataFrame, split: int) -> DataFrame:
    """Predictions of all forecast models for the test rows."""
    trend = FC.trend_forecast(feats.select("player_id", "season", "ppg")).where(F.col("season") >= split - 1)
    found = {
        "linear": FC.linear_forecast(feats, split), "forest": FC.forest_forecast(feats, split),
        "boosted": FC.boosted_forecast(feats, split), "trend": trend,
    }
    rows = [p.select("player_id", "season", "prediction", F.lit(m).alias("model")) for m, p in found.items()]
    return reduce(DataFrame.unionByName, rows)


def model_confidence(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT, seed: int = 7) -> DataFrame:
    """What each forecast model gains on predicting no change, with a 95 % interval from drawing players at random."""
    feats = materialized_features(spark, root, columns=FC.MODEL_COLUMNS)
    return bootstrap.gain_intervals(_model_predictions(feats, split), feats, ["linear", "forest", "boosted", "trend"], seed=seed)


def forecast_ranges(spark: SparkSession, root: str, split: int = FC.DEFAULT_SPLIT) -> DataFrame:
    """Next season's points per game from the whole career so far, with the range that holds it with 80 % probability."""
    return career_filter.forecast_ranges(common.rates(spark, root), split)


def return_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each player of the newest season plays in the next one."""
    return likelihood.return_forecast(feature_table(spark, root))


def progression_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which traits push towards progression or regression, how strongly, and with what standard error."""
    return likelihood.progression_drivers(feature_table(spark, root))


def ageing_effect(spark: SparkSession, root: str) -> DataFrame:
    """Smooth effect of age on a player's own points per game, 0 at the peak age."""
    return ageing.ageing_effect(feature_table(spark, root))


def predictor_screening(spark: SparkSession, root: str) -> DataFrame:
    """How much each statistic tells about next season's changes, links of any shape included."""
    return screening.predictor_screening(materialized_features(spark, root, extra=["delta_rpg", "delta_apg"]))


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest: linear forecast versus no change for each split season."""
    return FC.rolling_backtest(materialized_features(spark, root))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests, built on the blocks in ``common``.
# ----------------------------------------------------------------------------

PLAYER_SEASON_PANEL_SQL = common.PANEL_CHAIN_SQL + "SELECT * EXCLUDE (ppg, rpg, apg, mpg) FROM rates"

PER_GAME_RATES_SQL = common.PANEL_CHAIN_SQL + "SELECT player_id, season, games, ppg, rpg, apg, mpg FROM rates"

TRUE_SHOOTING_SQL = common.PANEL_CHAIN_SQL + """
SELECT player_id, season,
  CASE WHEN (two_attempts + three_attempts + 0.44::DOUBLE * ft_attempts) <> 0
       THEN points / (2.0::DOUBLE * (two_attempts + three_attempts + 0.44::DOUBLE * ft_attempts)) END AS ts_pct
FROM panel"""

PLUS_MINUS_SQL = common.PANEL_CHAIN_SQL + """
SELECT player_id, season, CAST(on_court_for - on_court_against AS BIGINT) AS plus_minus,
  CASE WHEN games <> 0 THEN CAST(on_court_for - on_court_against AS DOUBLE) / games END AS plus_minus_pg
FROM panel"""

_TARGET_CHAIN = "WITH " + ",\n".join([common.CURRENT_ROWS_SQL, common.PANEL_SQL, common.RATES_SQL,
                                      common.TARGETS_SQL]) + "\n"

NEXT_SEASON_TARGET_SQL = _TARGET_CHAIN + "SELECT player_id, season, next_ppg, next_rpg, next_apg FROM targets"

SEASON_CHANGE_SQL = _TARGET_CHAIN + """
SELECT player_id, season, delta_ppg, pct_ppg, delta_rpg, pct_rpg, delta_apg, pct_apg FROM targets"""

PROGRESSION_LABEL_SQL = _TARGET_CHAIN + "SELECT player_id, season, pct_ppg, label FROM labels"

CAREER_GAPS_SQL = common.PANEL_CHAIN_SQL + """,
nxt AS (
  SELECT player_id, season AS season_before,
         lead(season) OVER (PARTITION BY player_id ORDER BY season) AS season_after
  FROM panel
)
SELECT player_id, season_before, season_after, CAST(season_after - season_before - 1 AS INTEGER) AS missing
FROM nxt WHERE season_after - season_before > 1"""

CAREER_CONTEXT_SQL = "WITH " + ",\n".join([common.CURRENT_ROWS_SQL, common.PANEL_SQL, common.BIO_SQL]) + """
SELECT player_id, season, age, tenure, position, stage FROM context_stage"""

CAREER_HISTORY_SCALARS_SQL = common.PANEL_CHAIN_SQL + """
SELECT player_id, season,
  CAST(count(*) OVER w AS INTEGER) AS prior_seasons,
  CAST(lag(season) OVER (PARTITION BY player_id ORDER BY season) AS INTEGER) AS prev_season,
  lag(ppg) OVER (PARTITION BY player_id ORDER BY season) AS prev_ppg,
  avg(ppg) OVER w AS prior_mean_ppg, avg(rpg) OVER w AS prior_mean_rpg, avg(apg) OVER w AS prior_mean_apg
FROM rates
WINDOW w AS (PARTITION BY player_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

USAGE_RATE_SQL = "WITH " + common.CURRENT_ROWS_SQL + """,
spells AS (
  SELECT season, source_ordinal, player_id, team, minutes_total,
         two_attempts + three_attempts + 0.44::DOUBLE * ft_attempts + turnovers AS u
  FROM current_rows WHERE team IS NOT NULL AND team <> 'TOT'
),
team AS (
  SELECT team, season,
    sum(CASE WHEN u IS NOT NULL AND minutes_total IS NOT NULL THEN u END) AS tu,
    sum(CASE WHEN u IS NOT NULL AND minutes_total IS NOT NULL THEN minutes_total END) AS tm
  FROM spells GROUP BY team, season
)
SELECT s.season, s.source_ordinal, s.player_id, s.team,
  CASE WHEN s.minutes_total <> 0 AND t.tu <> 0
       THEN 100.0::DOUBLE * s.u * (t.tm / 5.0::DOUBLE) / (s.minutes_total * t.tu) END AS usg_pct
FROM spells s JOIN team t ON s.team = t.team AND s.season = t.season"""

PLAYER_SEASON_USAGE_SQL = USAGE_RATE_SQL.replace("SELECT s.season, s.source_ordinal, s.player_id, s.team,",
                                                 "SELECT s.season, s.source_ordinal, s.player_id, s.team, s.minutes_total,")
PLAYER_SEASON_USAGE_SQL = "WITH spell_usage AS (" + PLAYER_SEASON_USAGE_SQL + """)
SELECT player_id, season, CAST(count(*) AS INTEGER) AS spells,
  CAST(sum(minutes_total) FILTER (WHERE usg_pct IS NOT NULL AND minutes_total > 0) AS BIGINT) AS rated_minutes,
  sum(usg_pct * minutes_total) FILTER (WHERE usg_pct IS NOT NULL AND minutes_total > 0)
    / sum(minutes_total) FILTER (WHERE usg_pct IS NOT NULL AND minutes_total > 0) AS usg_pct
FROM spell_usage WHERE player_id IS NOT NULL GROUP BY player_id, season"""

TEAM_SEASON_TOTALS_SQL = "WITH " + common.CURRENT_ROWS_SQL + """
SELECT team, season, count(*) AS rows, count(DISTINCT player_id) AS players,
  CAST(sum(minutes_total) AS BIGINT) AS minutes_total, CAST(sum(points) AS BIGINT) AS points,
  CAST(sum(rebounds) AS BIGINT) AS rebounds, CAST(sum(assists) AS BIGINT) AS assists,
  CAST(sum(turnovers) AS BIGINT) AS turnovers
FROM current_rows WHERE team IS NOT NULL AND team <> 'TOT' GROUP BY team, season"""

SEASON_FANTASY_RANK_SQL = common.SCORE_CHAIN_SQL + """
SELECT season, player_id, fantasy_score,
  CAST(rank() OVER (PARTITION BY season ORDER BY fantasy_score DESC) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY season) AS players_in_season
FROM pair_scores"""

CAREER_TOTALS_SQL = "WITH " + ",\n".join([common.CURRENT_ROWS_SQL, common.PANEL_SQL, common.WEIGHTS_SQL,
                                          common.PAIR_SCORES_SQL]) + """
SELECT p.player_id, min(p.season) AS first_season, max(p.season) AS last_season,
  CAST(count(*) AS INTEGER) AS seasons, CAST(sum(games) AS BIGINT) AS games, CAST(sum(points) AS BIGINT) AS points,
  CAST(sum(rebounds) AS BIGINT) AS rebounds, CAST(sum(assists) AS BIGINT) AS assists,
  CASE WHEN sum(games) <> 0 THEN CAST(sum(points) AS DOUBLE) / sum(games) END AS career_ppg,
  sum(s.fantasy_score) AS fantasy_total
FROM panel p LEFT JOIN pair_scores s ON s.player_id = p.player_id AND s.season = p.season
GROUP BY p.player_id"""

SEASON_LEADERS_SQL = common.PANEL_CHAIN_SQL + """,
long AS (
  SELECT season, 'ppg' AS stat, player_id, ppg AS value FROM rates WHERE ppg IS NOT NULL
  UNION ALL SELECT season, 'rpg', player_id, rpg FROM rates WHERE rpg IS NOT NULL
  UNION ALL SELECT season, 'apg', player_id, apg FROM rates WHERE apg IS NOT NULL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season, stat ORDER BY value DESC) AS INTEGER) AS rank FROM long
)
SELECT season, stat, player_id, value, rank FROM ranked WHERE rank <= 10"""

RULE_SET_SCORES_SQL = "WITH " + common.CURRENT_ROWS_SQL + """,
firsts AS (
  SELECT c.* FROM current_rows c
  JOIN (SELECT player_id, season, min(source_ordinal) AS source_ordinal
        FROM current_rows WHERE player_id IS NOT NULL GROUP BY player_id, season) f
    ON c.season = f.season AND c.source_ordinal = f.source_ordinal
),
rules AS (SELECT rule_set, stat, weight FROM (SELECT DISTINCT * FROM scoring_rules)),
valid AS (
  SELECT rule_set FROM rules GROUP BY rule_set HAVING count(stat) = count(DISTINCT stat)
),
w AS (
  SELECT v.rule_set,
""" + ",\n".join(f"    max(CASE WHEN r.stat = '{s}' THEN r.weight END) AS w_{s}" for s in SCORED_STATS) + """
  FROM valid v JOIN rules r ON r.rule_set = v.rule_set GROUP BY v.rule_set
)
SELECT w.rule_set, f.player_id, f.season, CAST(""" + common._score_sql() + """ AS DOUBLE) AS fantasy_score
FROM firsts f CROSS JOIN w"""

_FEATURES = common.FEATURE_CHAIN_SQL

AGE_CURVE_SQL = _FEATURES + """,
by_age AS (
  SELECT age, count(*) AS n, avg(ppg) AS mean_ppg FROM features
  WHERE age IS NOT NULL AND ppg IS NOT NULL GROUP BY age
)
SELECT age, n, mean_ppg,
  age = (SELECT age FROM by_age ORDER BY mean_ppg DESC, age ASC LIMIT 1) AS is_peak
FROM by_age"""

TENURE_CURVE_SQL = _FEATURES + """
SELECT tenure, count(*) AS n, avg(delta_ppg) AS mean_delta_ppg, stddev_samp(delta_ppg) AS stddev_delta_ppg
FROM features WHERE tenure IS NOT NULL AND delta_ppg IS NOT NULL GROUP BY tenure"""

PREDICTOR_CORRELATION_SQL = _FEATURES + """,
long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x, delta_ppg AS y FROM features"
    for f in ["ppg", "rpg", "apg", "mpg", "ts_pct", "plus_minus_pg", "age", "tenure"]) + """
),
agg AS (
  SELECT feature, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
    covar_samp(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS c,
    stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
    stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
  FROM long GROUP BY feature
)
SELECT feature, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r FROM agg"""

PROGRESSION_BY_AGE_SQL = _FEATURES + """
SELECT age, count(*) AS n,
  avg(CASE WHEN label = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS share_regression,
  avg(CASE WHEN label = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS share_stable,
  avg(CASE WHEN label = 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS share_progression
FROM features WHERE label IS NOT NULL AND age IS NOT NULL GROUP BY age"""

PROGRESSION_BY_STAGE_SQL = _FEATURES + """
SELECT stage, count(*) AS n,
  avg(CASE WHEN label = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS share_regression,
  avg(CASE WHEN label = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS share_stable,
  avg(CASE WHEN label = 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS share_progression
FROM features WHERE label IS NOT NULL GROUP BY stage"""

POSITION_SEASON_PROFILE_SQL = _FEATURES + """
SELECT position, season, count(*) AS n, avg(ppg) AS mean_ppg, avg(rpg) AS mean_rpg, avg(apg) AS mean_apg
FROM features WHERE position IS NOT NULL GROUP BY position, season"""

PEAK_AGE_BY_POSITION_SQL = _FEATURES + """,
by_age AS (
  SELECT position, age, count(*) AS n, avg(ppg) AS m FROM features
  WHERE position IS NOT NULL AND age IS NOT NULL AND ppg IS NOT NULL GROUP BY position, age
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY position ORDER BY m DESC, age ASC) AS rn FROM by_age
)
SELECT position, age AS peak_age, n AS n_at_peak, m AS mean_ppg_at_peak FROM ranked WHERE rn = 1"""

ROOKIE_CLASS_REPORT_SQL = _FEATURES + """,
second AS (
  SELECT f.player_id, f.season, n.label AS label_2
  FROM features f LEFT JOIN features n ON n.player_id = f.player_id AND n.season = f.season + 1
)
SELECT f.season, count(*) AS rookies, avg(f.ppg) AS mean_ppg, avg(f.rpg) AS mean_rpg, avg(f.apg) AS mean_apg,
  avg(CASE WHEN f.label IS NOT NULL THEN CASE WHEN f.label = 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END)
    AS share_progression_1,
  avg(CASE WHEN s.label_2 IS NOT NULL THEN CASE WHEN s.label_2 = 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END)
    AS share_progression_2
FROM features f JOIN second s ON s.player_id = f.player_id AND s.season = f.season
WHERE f.stage = 'rookie' GROUP BY f.season"""

PERSISTENCE_FORECAST_SQL = _FEATURES + """
SELECT player_id, season, CASE WHEN ppg IS NOT NULL THEN 0.0::DOUBLE END AS prediction
FROM features WHERE season >= 2020"""

TREND_FORECAST_SQL = common.PANEL_CHAIN_SQL + """,
fitted AS (
  SELECT player_id, season, ppg,
    CASE WHEN count(*) OVER w > 1 THEN regr_slope(ppg, season) OVER w END AS b,
    CASE WHEN count(*) OVER w > 1 THEN regr_intercept(ppg, season) OVER w END AS a
  FROM rates WHERE ppg IS NOT NULL
  WINDOW w AS (PARTITION BY player_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT player_id, season,
  CASE WHEN b IS NULL THEN ppg ELSE a + b * (season + 1) END AS forecast_ppg,
  CASE WHEN b IS NULL THEN ppg ELSE a + b * (season + 1) END - ppg AS prediction
FROM fitted"""
