"""Scoring and report jobs over the stored fact and rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.names import clean_name_sql, normalize_names
from hoopla.functions.scoring import SCORED_STATS, STANDARD_RULE_SET, rule_set_weights, rule_weights, with_score
from hoopla.operators.current import current_rows
from hoopla.operators import report
from hoopla.plans.common import CURRENT_ROWS_SQL, WEIGHTS_SQL, _score_sql
from hoopla.sources import tables


# Columns the report reads: keys, the raw name, the box statistics and the scored counts.
REPORT_INPUT = ["player_id", "player_name", "games", "minutes_pg", "points", "assists", "rebounds", "steals",
                "blocks", "turnovers", "fouls", "ft_pct", "two_pct", "three_pct", "field_pct"] + \
    [s for s in SCORED_STATS if s not in ("points", "assists", "rebounds", "steals", "blocks", "turnovers")]


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current rows with only the report's columns, so the version choice carries no unused fields."""
    facts = tables.player_totals(spark, root).select("season", "source_ordinal", "loaded_at", *REPORT_INPUT)
    return current_rows(facts)


def season_report(spark: SparkSession, root: str, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    """Flagship: fantasy score per player, season and cleaned name, sorted by name, season, id."""
    return report.season_report_for(current_facts(spark, root), tables.scoring_rules(spark, root), rule_set)


def player_season_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic current row per (player_id, season, cleaned name)."""
    return report.player_season_dedup(current_facts(spark, root))


def normalize_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw player name beside its cleaned form."""
    names = tables.player_totals(spark, root).select("player_name").distinct()
    return normalize_names(names)


def weighted_score(spark: SparkSession, root: str, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    """Score of every distinct stored fact row (all loads) under one rule set."""
    keep = ["season", "source_ordinal", "loaded_at", "player_id"] + SCORED_STATS
    facts = tables.player_totals(spark, root).select(*keep).dropDuplicates(["season", "source_ordinal", "loaded_at"])
    weights = rule_set_weights(tables.scoring_rules(spark, root), rule_set)
    return with_score(facts, weights).select("season", "source_ordinal", "loaded_at", "player_id", "fantasy_score")


def rule_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Each rule set resolved to one row of weights for the 11 scored stats."""
    return rule_weights(tables.scoring_rules(spark, root))


# Reference SQL (DuckDB) for the tests.  The report is stated as joins: the
# first row of each (id, season, name) and the score of the first row of each
# (id, season).
SEASON_REPORT_SQL = ("WITH " + CURRENT_ROWS_SQL + ",\n" + WEIGHTS_SQL + """,
named AS (
  SELECT c.*, {name_sql} AS name, CAST({score_sql} AS DOUBLE) AS score
  FROM current_rows c CROSS JOIN weights
),
firsts AS (
  SELECT player_id, season, name, min(source_ordinal) AS source_ordinal
  FROM named GROUP BY player_id, season, name
),
pair_first AS (
  SELECT player_id, season, min(source_ordinal) AS source_ordinal
  FROM named WHERE player_id IS NOT NULL GROUP BY player_id, season
),
pair_score AS (
  SELECT n.player_id, n.season, n.score FROM named n
  JOIN pair_first p ON n.player_id = p.player_id AND n.season = p.season
   AND n.source_ordinal = p.source_ordinal
)
SELECT n.player_id, n.name, n.season, n.games, n.minutes_pg, n.points, n.assists, n.rebounds,
       n.steals, n.blocks, n.turnovers, n.fouls, n.ft_pct, n.two_pct, n.three_pct, n.field_pct,
       s.score AS fantasy_score
FROM firsts f
JOIN named n ON f.season = n.season AND f.source_ordinal = n.source_ordinal
LEFT JOIN pair_score s ON n.player_id = s.player_id AND n.season = s.season
ORDER BY n.name, n.season, n.player_id NULLS FIRST
""").replace("{name_sql}", clean_name_sql("c.player_name")).replace("{score_sql}", _score_sql())

WEIGHTED_SCORE_SQL = ("WITH " + WEIGHTS_SQL + """,
rows AS (SELECT DISTINCT ON (season, source_ordinal, loaded_at) * FROM player_totals)
SELECT season, source_ordinal, loaded_at, player_id, CAST({score_sql} AS DOUBLE) AS fantasy_score
FROM rows CROSS JOIN weights
""").replace("{score_sql}", _score_sql())

RULE_WEIGHTS_SQL = """
SELECT rule_set,
""" + ",\n".join(
    f"  CAST(CASE WHEN count(*) FILTER (WHERE stat = '{st}') = 1 THEN max(weight) FILTER (WHERE stat = '{st}') END"
    f" AS DOUBLE) AS w_{st}" for st in SCORED_STATS) + """,
  CAST(count(*) FILTER (WHERE stat NOT IN (""" + ", ".join(f"'{st}'" for st in SCORED_STATS) + """)) AS INTEGER)
    AS ignored_rules,
  count(stat) > count(DISTINCT stat) AS has_duplicates
FROM (SELECT rule_set, stat, weight FROM (SELECT DISTINCT * FROM scoring_rules)) r GROUP BY rule_set
"""

PLAYER_SEASON_DEDUP_SQL = ("WITH " + CURRENT_ROWS_SQL + """,
named AS (SELECT c.*, {name_sql} AS name FROM current_rows c),
firsts AS (
  SELECT player_id, season, name, min(source_ordinal) AS source_ordinal
  FROM named GROUP BY player_id, season, name
)
SELECT n.player_id, n.name, n.season, n.source_ordinal, n.games, n.minutes_pg, n.points, n.assists,
       n.rebounds, n.steals, n.blocks, n.turnovers, n.fouls, n.ft_pct, n.two_pct, n.three_pct, n.field_pct
FROM firsts f JOIN named n ON f.season = n.season AND f.source_ordinal = n.source_ordinal
""").replace("{name_sql}", clean_name_sql("c.player_name"))

NORMALIZE_NAMES_SQL = ("SELECT player_name, {name_sql} AS name FROM (SELECT DISTINCT player_name FROM player_totals) t"
                       ).replace("{name_sql}", clean_name_sql("player_name"))
