"""Audit jobs over the stored fact table and player bios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.scoring import STANDARD_RULE_SET
from hoopla.operators import quality as Q
from hoopla.plans import common
from hoopla.sources import tables


def duplicate_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per season: stored rows, exact repeats, loads and superseded versions of the fact table."""
    return Q.duplicate_rows_audit(tables.player_totals(spark, root))


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Which columns a reload changed, for each record loaded more than once."""
    return Q.restatement_diff(tables.player_totals(spark, root))


def stint_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each combined TOT row equals the sum of the player's team spells."""
    cols = ["player_id", "team"] + Q.RECONCILED
    return Q.stint_reconciliation(common.current_facts(spark, root, cols))


def stat_consistency_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every failed box-score consistency check of the current rows."""
    cols = ["player_id", "points", "two_made", "two_attempts", "three_made", "three_attempts", "ft_made",
            "ft_attempts", "ft_pct", "two_pct", "three_pct", "field_pct", "minutes_pg", "minutes_total", "games"]
    return Q.stat_consistency_checks(common.current_facts(spark, root, cols))


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Player ids whose rows carry two or more different cleaned names."""
    return Q.name_conflicts(common.current_facts(spark, root, ["player_id", "player_name"]))


def player_identity_links(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked through shared cleaned names, grouped into connected components."""
    return Q.player_identity_links(common.current_facts(spark, root, ["player_id", "player_name"]))


def load_audit(spark: SparkSession, root: str, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    """Stored and current row counts per season and in total, plus the rule count of one set."""
    facts = tables.player_totals(spark, root)
    records = facts.groupBy("season", "source_ordinal").agg(F.count(F.lit(1)).alias("copies"))
    per_season = records.groupBy("season").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("current_rows")) \
        .select(F.lit("season").alias("scope"), "season", "rows", "current_rows")
    total = per_season.agg(F.sum("rows").cast("bigint").alias("rows"),
                           F.sum("current_rows").cast("bigint").alias("current_rows")).select(
        F.lit("total").alias("scope"), F.lit(None).cast("int").alias("season"), "rows", "current_rows")
    rules = tables.scoring_rules(spark, root).where(F.col("rule_set") == rule_set).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit("rules").alias("scope"), F.lit(None).cast("int").alias("season"), "rows",
        F.lit(None).cast("bigint").alias("current_rows"))
    return per_season.unionByName(total).unionByName(rules)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ----------------------------------------------------------------------------

DUPLICATE_ROWS_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_totals),
latest AS (SELECT season, source_ordinal, max(loaded_at) AS m FROM player_totals GROUP BY season, source_ordinal),
per AS (
  SELECT d.season, count(*) AS distinct_rows, count(*) FILTER (WHERE d.loaded_at < l.m) AS superseded,
         count(DISTINCT d.loaded_at) AS loads
  FROM d JOIN latest l ON d.season = l.season AND d.source_ordinal = l.source_ordinal GROUP BY d.season
),
tot AS (SELECT season, count(*) AS rows FROM player_totals GROUP BY season)
SELECT t.season, t.rows, t.rows - p.distinct_rows AS exact_repeats, p.loads, p.superseded
FROM tot t JOIN per p ON p.season = t.season"""

STINT_RECONCILIATION_SQL = "WITH " + common.CURRENT_ROWS_SQL + """,
pairs AS (
  SELECT player_id, season,
    min(source_ordinal) FILTER (WHERE team = 'TOT') AS tot_ord,
    CAST(count(*) FILTER (WHERE team IS NOT NULL AND team <> 'TOT') AS INTEGER) AS teams,
    sum(games) FILTER (WHERE team IS NOT NULL AND team <> 'TOT') AS s_games,
    sum(points) FILTER (WHERE team IS NOT NULL AND team <> 'TOT') AS s_points,
    sum(rebounds) FILTER (WHERE team IS NOT NULL AND team <> 'TOT') AS s_rebounds,
    sum(assists) FILTER (WHERE team IS NOT NULL AND team <> 'TOT') AS s_assists
  FROM current_rows WHERE player_id IS NOT NULL GROUP BY player_id, season
),
d AS (
  SELECT p.player_id, p.season, p.teams,
    CAST(t.games - p.s_games AS BIGINT) AS games_diff, CAST(t.points - p.s_points AS BIGINT) AS points_diff,
    CAST(t.rebounds - p.s_rebounds AS BIGINT) AS rebounds_diff, CAST(t.assists - p.s_assists AS BIGINT) AS assists_diff
  FROM pairs p JOIN current_rows t ON t.season = p.season AND t.source_ordinal = p.tot_ord
  WHERE p.teams >= 1
)
SELECT *, CASE
  WHEN (games_diff IS NOT NULL AND games_diff <> 0) OR (points_diff IS NOT NULL AND points_diff <> 0)
    OR (rebounds_diff IS NOT NULL AND rebounds_diff <> 0) OR (assists_diff IS NOT NULL AND assists_diff <> 0) THEN false
  WHEN games_diff = 0 AND points_diff = 0 AND rebounds_diff = 0 AND assists_diff = 0 THEN true END AS consistent
FROM d"""

STAT_CONSISTENCY_CHECKS_SQL = "WITH " + common.CURRENT_ROWS_SQL + """,
c AS (
  SELECT season, source_ordinal, player_id,
    coalesce(points <> 2 * two_made + 3 * three_made + ft_made, false) AS points_formula,
    coalesce(two_made > two_attempts, false) OR coalesce(three_made > three_attempts, false)
      OR coalesce(ft_made > ft_attempts, false) AS made_over_attempts,
    coalesce(CASE WHEN ft_attempts > 0 THEN abs(ft_pct - ft_made / ft_attempts) > 0.001
                  WHEN ft_attempts = 0 THEN ft_pct IS NOT NULL END, false)
    OR coalesce(CASE WHEN two_attempts > 0 THEN abs(two_pct - two_made / two_attempts) > 0.001
                  WHEN two_attempts = 0 THEN two_pct IS NOT NULL END, false)
    OR coalesce(CASE WHEN three_attempts > 0 THEN abs(three_pct - three_made / three_attempts) > 0.001
                  WHEN three_attempts = 0 THEN three_pct IS NOT NULL END, false)
    OR coalesce(CASE WHEN two_attempts + three_attempts > 0
                     THEN abs(field_pct - (two_made + three_made) / (two_attempts + three_attempts)) > 0.001
                  WHEN two_attempts + three_attempts = 0 THEN field_pct IS NOT NULL END, false) AS pct_mismatch,
    coalesce(CASE WHEN games > 0 THEN abs(minutes_pg - minutes_total / games) > 0.1 END, false) AS minutes_mismatch
  FROM current_rows
)
SELECT season, source_ordinal, player_id, 'points_formula' AS "check" FROM c WHERE points_formula
UNION ALL SELECT season, source_ordinal, player_id, 'made_over_attempts' FROM c WHERE made_over_attempts
UNION ALL SELECT season, source_ordinal, player_id, 'pct_mismatch' FROM c WHERE pct_mismatch
UNION ALL SELECT season, source_ordinal, player_id, 'minutes_mismatch' FROM c WHERE minutes_mismatch"""

LOAD_AUDIT_SQL = "WITH " + common.CURRENT_ROWS_SQL + """,
s AS (SELECT season, count(*) AS rows FROM player_totals GROUP BY season),
c AS (SELECT season, count(*) AS current_rows FROM current_rows GROUP BY season),
per AS (SELECT 'season' AS scope, s.season, s.rows, c.current_rows FROM s JOIN c ON s.season = c.season)
SELECT * FROM per
UNION ALL SELECT 'total', NULL, CAST(sum(rows) AS BIGINT), CAST(sum(current_rows) AS BIGINT) FROM per
UNION ALL SELECT 'rules', NULL, count(*), NULL FROM scoring_rules WHERE rule_set = 'standard'"""
