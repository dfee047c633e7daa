"""Fantasy scoring: rule-set weights and the weighted score of a fact row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 11 scored statistics, in evaluation order, with the standard weights.
STANDARD_WEIGHTS = {
    "two_made": 2.0,
    "two_attempts": -1.0,
    "ft_made": 1.0,
    "ft_attempts": -1.0,
    "three_made": 1.0,
    "rebounds": -1.0,
    "assists": 2.0,
    "steals": 4.0,
    "blocks": 4.0,
    "turnovers": -2.0,
    "points": 1.0,
}
SCORED_STATS = list(STANDARD_WEIGHTS)
STANDARD_RULE_SET = "standard"


def weight_column(stat: str) -> str:
    return f"w_{stat}"


def distinct_rules(rules: DataFrame) -> DataFrame:
    """Rules with exact copies (rows equal in every column) counted once.

    A copy is a repeated load of the same rule.  Two rules for one stat that
    differ in anything, if only in their time, are a repeated stat.
    """
    return rules.distinct().select("rule_set", "stat", "weight")


def rule_weights(rules: DataFrame, stats: Sequence[str] = SCORED_STATS) -> DataFrame:
    """One row per rule set with a ``w_<stat>`` weight for each scored stat.

    Stats match exactly (case-sensitive, untrimmed).  A weight is NULL when
    the set has no rule for it or has it more than once; ``has_duplicates``
    flags sets that repeat any stat and ``ignored_rules`` counts rules for
    other stats.  One grouped aggregation with map-side combine.
    """
    rules = distinct_rules(rules)
    aggs = []
    for stat in stats:
        hit = F.col("stat") == F.lit(stat)
        aggs.append(
            F.when(F.count_if(hit) == 1, F.max(F.when(hit, F.col("weight"))))
            .cast("double")
            .alias(weight_column(stat))
        )
    aggs.append(F.count_if(~F.col("stat").isin(list(stats))).cast("int").alias("ignored_rules"))
    aggs.append((F.count("stat") > F.count_distinct("stat")).alias("has_duplicates"))
    return rules.groupBy("rule_set").agg(*aggs)


def rule_set_weights(rules: DataFrame, rule_set: str = STANDARD_RULE_SET,
                     stats: Sequence[str] = SCORED_STATS) -> DataFrame:
    """Exactly one row of weights for one rule set; the job fails on a repeated stat.

    An aggregate without grouping always yields one row, so an unknown set
    gives all-NULL weights and every term scores 0.
    """
    chosen = distinct_rules(rules.where(F.col("rule_set") == F.lit(rule_set)))
    aggs = []
    for stat in stats:
        hit = F.col("stat") == F.lit(stat)
        aggs.append(F.max(F.when(hit, F.col("weight"))).cast("double").alias(weight_column(stat)))
    dup = F.count("stat") > F.count_distinct("stat")
    row = chosen.agg(dup.alias("_dup"), *aggs)
    guard = F.when(
        F.col("_dup"),
        F.raise_error(F.lit(f"rule set '{rule_set}' has a stat more than once")),
    )
    first = weight_column(stats[0])
    return row.select(
        F.coalesce(guard.cast("double"), F.col(first)).alias(first),
        *[F.col(weight_column(s)) for s in stats[1:]],
    )


def weights_struct(weights: DataFrame, stats: Sequence[str] = SCORED_STATS) -> Column:
    """The one-row weights as a scalar subquery holding a struct.

    Spark runs the subquery once and inlines its value into the scoring
    projection, so scoring needs no join and stays in generated code.
    """
    return weights.select(F.struct(*[F.col(weight_column(s)) for s in stats]).alias("w")).scalar()


def score_expr(weights: Column, stats: Sequence[str] = SCORED_STATS) -> Column:
    """Sum of value × weight over the scored stats; a NULL product scores 0."""
    total = None
    for stat in stats:
        term = F.coalesce(F.col(stat).cast("double") * weights[weight_column(stat)], F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def with_score(facts: DataFrame, weights: DataFrame, name: str = "fantasy_score",
               stats: Sequence[str] = SCORED_STATS) -> DataFrame:
    """Add the weighted score of each row under the one-row ``weights``.

    The weights struct is bound to a column once, so the subquery behind it
    runs once per query however many stats read from it.
    """
    bound = facts.withColumn("_weights", weights_struct(weights, stats))
    return bound.withColumn(name, score_expr(F.col("_weights"), stats)).drop("_weights")
