"""Shared building blocks of the jobs: current facts, panel, bio and pair scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.scoring import SCORED_STATS, STANDARD_RULE_SET, rule_set_weights, with_score
from hoopla.operators.current import current_rows
from hoopla.operators.features import current_bio, with_rates
from hoopla.operators.panel import PANEL_COUNTS, player_season_panel
from hoopla.operators.report import first_row_per_group
from hoopla.session import checkpoint_root
from hoopla.sources import tables

PANEL_INPUT = ["player_id", "season", "source_ordinal", "loaded_at", "team", "age", "position"] + PANEL_COUNTS


def current_facts(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows of player_totals, reading only ``columns`` (plus the record key)."""
    facts = tables.player_totals(spark, root)
    if columns:
        keep = list(dict.fromkeys(["season", "source_ordinal", "loaded_at"] + columns))
        facts = facts.select(*keep)
    return current_rows(facts)


def stored_facts(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """:func:`current_facts`, stored for jobs that read them more than once."""
    checkpoint_root(spark)
    return current_facts(spark, root, columns).checkpoint()


def panel(spark: SparkSession, root: str) -> DataFrame:
    return player_season_panel(current_facts(spark, root, PANEL_INPUT))


def rates(spark: SparkSession, root: str) -> DataFrame:
    return with_rates(panel(spark, root))


def bio(spark: SparkSession, root: str) -> DataFrame:
    """Current bio per player, with only the fields the career context reads."""
    cols = ["player_id", "updated_at", "birth_date", "position", "debut_season"]
    return current_bio(tables.players(spark, root).select(*cols))


def pair_scores(spark: SparkSession, root: str, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    """Fantasy score of each non-NULL (player_id, season): its lowest-ordinal current row's score."""
    current = current_facts(spark, root, ["player_id"] + SCORED_STATS)
    return scores_of_pairs(current, rule_set_weights(tables.scoring_rules(spark, root), rule_set))


def scores_of_pairs(current: DataFrame, weights: DataFrame) -> DataFrame:
    scored = with_score(current.where(F.col("player_id").isNotNull()), weights)
    first = first_row_per_group(scored, ["player_id", "season"], "source_ordinal",
                                ["player_id", "season", "source_ordinal", "fantasy_score"])
    return first.select("player_id", "season", "fantasy_score")


# ----------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB dialect) over the stored tables, used
# by the tests to check the jobs.  They state each rule with joins and plain
# aggregates rather than the windows and struct aggregates the jobs use.
# ----------------------------------------------------------------------------

def _weights_sql(rule_set: str = STANDARD_RULE_SET) -> str:
    from hoopla.functions.scoring import SCORED_STATS

    cols = ",\n    ".join(f"max(CASE WHEN stat = '{s}' THEN weight END) AS w_{s}" for s in SCORED_STATS)
    return (f"SELECT\n    {cols}\n  FROM (SELECT rule_set, stat, weight FROM (SELECT DISTINCT * FROM scoring_rules)) r"
            f" WHERE rule_set = '{rule_set}'")


def _score_sql() -> str:
    from hoopla.functions.scoring import SCORED_STATS

    return " + ".join(f"coalesce({s} * w_{s}, 0)" for s in SCORED_STATS)


CURRENT_ROWS_SQL = """current_rows AS (
  SELECT DISTINCT t.* FROM player_totals t
  JOIN (SELECT season, source_ordinal, max(loaded_at) AS loaded_at
        FROM player_totals GROUP BY season, source_ordinal) m
    ON t.season = m.season AND t.source_ordinal = m.source_ordinal AND t.loaded_at = m.loaded_at
)"""

WEIGHTS_SQL = "weights AS (\n  " + _weights_sql() + "\n)"

PAIR_SCORES_SQL = """pair_scores AS (
  SELECT c.player_id, c.season, CAST(""" + _score_sql() + """ AS DOUBLE) AS fantasy_score
  FROM current_rows c
  JOIN (SELECT player_id, season, min(source_ordinal) AS source_ordinal
        FROM current_rows WHERE player_id IS NOT NULL GROUP BY player_id, season) f
    ON c.season = f.season AND c.source_ordinal = f.source_ordinal
  CROSS JOIN weights
)"""

_PANEL_SUMS = ",\n    ".join(f"sum({c}) AS s_{c}" for c in PANEL_COUNTS)
_PANEL_PICK = ",\n    ".join(
    f"CAST(CASE WHEN p.tot_ord IS NOT NULL THEN t.{c} ELSE p.s_{c} END AS BIGINT) AS {c}" for c in PANEL_COUNTS)

PANEL_SQL = """pair_rows AS (
  SELECT player_id, season,
    min(source_ordinal) FILTER (WHERE team = 'TOT') AS tot_ord,
    min(source_ordinal) AS first_ord,
    CAST(count(*) FILTER (WHERE team IS NOT NULL AND team <> 'TOT') AS INTEGER) AS teams,
    """ + _PANEL_SUMS + """
  FROM current_rows WHERE player_id IS NOT NULL GROUP BY player_id, season
),
panel AS (
  SELECT p.player_id, p.season, p.teams,
    CASE WHEN p.tot_ord IS NOT NULL THEN t.age ELSE f.age END AS age,
    CASE WHEN p.tot_ord IS NOT NULL THEN t.position ELSE f.position END AS position,
    """ + _PANEL_PICK + """
  FROM pair_rows p
  LEFT JOIN current_rows t ON t.season = p.season AND t.source_ordinal = p.tot_ord
  JOIN current_rows f ON f.season = p.season AND f.source_ordinal = p.first_ord
)"""

RATES_SQL = """rates AS (
  SELECT panel.*,
    CASE WHEN games <> 0 THEN CAST(points AS DOUBLE) / games END AS ppg,
    CASE WHEN games <> 0 THEN CAST(rebounds AS DOUBLE) / games END AS rpg,
    CASE WHEN games <> 0 THEN CAST(assists AS DOUBLE) / games END AS apg,
    CASE WHEN games <> 0 THEN CAST(minutes_total AS DOUBLE) / games END AS mpg
  FROM panel
)"""

TARGETS_SQL = """targets AS (
  SELECT r.player_id, r.season,
    n.ppg AS next_ppg, n.rpg AS next_rpg, n.apg AS next_apg,
    n.ppg - r.ppg AS delta_ppg, n.rpg - r.rpg AS delta_rpg, n.apg - r.apg AS delta_apg,
    CASE WHEN r.ppg <> 0 THEN 100.0::DOUBLE * (n.ppg - r.ppg) / r.ppg END AS pct_ppg,
    CASE WHEN r.rpg <> 0 THEN 100.0::DOUBLE * (n.rpg - r.rpg) / r.rpg END AS pct_rpg,
    CASE WHEN r.apg <> 0 THEN 100.0::DOUBLE * (n.apg - r.apg) / r.apg END AS pct_apg
  FROM rates r LEFT JOIN rates n ON n.player_id = r.player_id AND n.season = r.season + 1
),
labels AS (
  SELECT player_id, season, pct_ppg,
    CAST(CASE WHEN pct_ppg > 10 THEN 3 WHEN pct_ppg < -10 THEN 1 WHEN pct_ppg IS NOT NULL THEN 2 END AS INTEGER) AS label
  FROM targets
)"""

BIO_SQL = """bio AS (
  SELECT * FROM players WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC) = 1
),
context AS (
  SELECT r.player_id, r.season,
    CAST(coalesce(r.age, r.season - year(b.birth_date)) AS INTEGER) AS age,
    CAST(r.season - coalesce(b.debut_season, min(r.season) OVER (PARTITION BY r.player_id)) AS INTEGER) AS tenure,
    coalesce(b.position, r.position) AS position
  FROM panel r LEFT JOIN bio b ON b.player_id = r.player_id
),
context_stage AS (
  SELECT *, CASE WHEN tenure <= 0 THEN 'rookie' ELSE 'veteran' END AS stage FROM context
)"""

FEATURES_SQL = """features AS (
  SELECT r.player_id, r.season, c.age, c.tenure, c.position, c.stage, r.ppg, r.rpg, r.apg, r.mpg,
    CASE WHEN (two_attempts + three_attempts + 0.44::DOUBLE * ft_attempts) <> 0
         THEN points / (2.0::DOUBLE * (two_attempts + three_attempts + 0.44::DOUBLE * ft_attempts)) END AS ts_pct,
    CASE WHEN games <> 0 THEN CAST(on_court_for - on_court_against AS DOUBLE) / games END AS plus_minus_pg,
    t.delta_ppg, t.pct_ppg, l.label
  FROM rates r
  JOIN context_stage c ON c.player_id = r.player_id AND c.season = r.season
  JOIN targets t ON t.player_id = r.player_id AND t.season = r.season
  JOIN labels l ON l.player_id = r.player_id AND l.season = r.season
)"""

PANEL_CHAIN_SQL = "WITH " + ",\n".join([CURRENT_ROWS_SQL, PANEL_SQL, RATES_SQL]) + "\n"
FEATURE_CHAIN_SQL = "WITH " + ",\n".join([CURRENT_ROWS_SQL, PANEL_SQL, RATES_SQL, TARGETS_SQL, BIO_SQL,
                                          FEATURES_SQL]) + "\n"
SCORE_CHAIN_SQL = "WITH " + ",\n".join([CURRENT_ROWS_SQL, WEIGHTS_SQL, PAIR_SCORES_SQL]) + "\n"
