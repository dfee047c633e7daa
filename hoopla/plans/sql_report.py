"""The season report as Spark SQL text over DataFrame parameters.

For teams that keep reports as SQL: ``spark.sql`` receives the current,
name-cleaned facts and the chosen rule set's weights as parameters, so no
session-wide temporary view is created.  Catalyst plans the text exactly
like the DataFrame version in :mod:`hoopla.operators.report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopla.functions.names import normalize_names
from hoopla.functions.scoring import SCORED_STATS, STANDARD_RULE_SET, rule_set_weights
from hoopla.plans.common import current_facts
from hoopla.plans.report_jobs import REPORT_INPUT
from hoopla.sources import tables

_SCORE = " + ".join(f"coalesce(CAST({s} AS DOUBLE) * w.w_{s}, 0D)" for s in SCORED_STATS)

SEASON_REPORT_SPARK_SQL = """
WITH scored AS (
  SELECT f.*, """ + _SCORE + """ AS score
  FROM {facts} f CROSS JOIN {weights} w
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY player_id, season, name ORDER BY source_ordinal) AS group_rank,
    -- Rows without an id get no score; their names spread them over many partitions.
    first_value(score) OVER (PARTITION BY player_id, season, CASE WHEN player_id IS NULL THEN name END
                             ORDER BY source_ordinal) AS pair_score
  FROM scored
)
SELECT player_id, name, season, games, minutes_pg, points, assists, rebounds, steals, blocks, turnovers,
       fouls, ft_pct, two_pct, three_pct, field_pct,
       CASE WHEN player_id IS NOT NULL THEN pair_score END AS fantasy_score
FROM ranked
WHERE group_rank = 1
ORDER BY name, season, player_id
"""


def sql_report(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run report SQL whose ``{name}`` placeholders are the given DataFrames."""
    return spark.sql(sql, **frames)


def season_report_sql(spark: SparkSession, root: str, rule_set: str = STANDARD_RULE_SET) -> DataFrame:
    """The flagship season report, run as Spark SQL text."""
    facts = normalize_names(current_facts(spark, root, REPORT_INPUT))
    weights = rule_set_weights(tables.scoring_rules(spark, root), rule_set)
    return sql_report(spark, SEASON_REPORT_SPARK_SQL, facts=facts, weights=weights)
