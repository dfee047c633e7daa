"""The season fantasy report and the operators it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.functions.names import normalize_names
from hoopla.functions.scoring import STANDARD_RULE_SET, rule_set_weights, with_score

REPORT_COLUMNS = [
    "player_id", "name", "season", "games", "minutes_pg", "points", "assists", "rebounds",
    "steals", "blocks", "turnovers", "fouls", "ft_pct", "two_pct", "three_pct", "field_pct",
]
DEDUP_COLUMNS = REPORT_COLUMNS[:3] + ["source_ordinal"] + REPORT_COLUMNS[3:]
GROUP_KEY = ["player_id", "season", "name"]
PAIR_KEY = ["player_id", "season"]


def first_row_per_group(df: DataFrame, key: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the lowest ``order``.

    ``min(struct(order, ...))`` keeps a whole row together and is a partial
    aggregate, so large groups shrink on the map side before the shuffle.
    ``order`` must be unique within a group for the choice to be exact.
    NULL key values group together.
    """
    carried = [c for c in columns if c not in key and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carried])).alias("_first")
    out = df.groupBy(*key).agg(first)
    return out.select(*[F.col(k) for k in key], F.col("_first." + order).alias(order),
                      *[F.col("_first." + c).alias(c) for c in carried])


def player_season_dedup(current: DataFrame) -> DataFrame:
    """One row per (player_id, season, cleaned name), from its lowest-ordinal row."""
    named = normalize_names(current)
    rows = first_row_per_group(named, GROUP_KEY, "source_ordinal", DEDUP_COLUMNS)
    return rows.select(*DEDUP_COLUMNS)


def season_report(current: DataFrame, weights: DataFrame, sort: bool = True) -> DataFrame:
    """Fantasy score per player, season and cleaned name, with box statistics.

    Each (player_id, season, name) group takes its statistics from its own
    lowest-ordinal row; its score is that of the lowest-ordinal row of the
    whole (player_id, season), so spellings of one player share one score.
    A NULL player_id never matches, so its score is NULL.  Nothing is summed.

    Plan: score every row inline (weights come from a scalar subquery), take
    the first row per group with a partial aggregate, then spread the
    pair's first score over its groups with a window on the reduced rows.
    """
    scored = with_score(normalize_names(current), weights, "_score")
    groups = first_row_per_group(scored, GROUP_KEY, "source_ordinal", DEDUP_COLUMNS + ["_score"])
    # Rows with a NULL id get no score; giving each of their groups its own
    # window partition keeps them from piling into one task.
    spread = F.when(F.col("player_id").isNull(), F.col("name"))
    pair = Window.partitionBy(*PAIR_KEY, spread)
    pair_score = F.min_by(F.col("_score"), F.col("source_ordinal")).over(pair)
    out = groups.select(
        *REPORT_COLUMNS,
        F.when(F.col("player_id").isNotNull(), pair_score).cast("double").alias("fantasy_score"),
    )
    if sort:
        out = out.orderBy(F.col("name").asc_nulls_first(), F.col("season").asc_nulls_first(),
                          F.col("player_id").asc_nulls_first())
    return out


def season_report_for(current: DataFrame, rules: DataFrame, rule_set: str = STANDARD_RULE_SET,
                      sort: bool = True) -> DataFrame:
    return season_report(current, rule_set_weights(rules, rule_set), sort=sort)


def pair_first_rows(current: DataFrame, columns: list[str]) -> DataFrame:
    """The lowest-ordinal current row of each non-NULL (player_id, season)."""
    rows = current.where(F.col("player_id").isNotNull())
    return first_row_per_group(rows, PAIR_KEY, "source_ordinal", PAIR_KEY + ["source_ordinal"] + columns)


def rule_set_scores(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Score of each (player_id, season) under every rule set without a repeated stat.

    The valid sets' weights are gathered into one small array by a scalar
    subquery (its size is the number of rule sets), and each pair row is
    expanded over that array; no join is needed.
    """
    from hoopla.functions.scoring import SCORED_STATS, rule_weights, score_expr, weight_column

    sets = rule_weights(rules).where(~F.col("has_duplicates"))
    packed = sets.select(F.sort_array(F.collect_list(F.struct(
        F.col("rule_set"), *[F.col(weight_column(s)) for s in SCORED_STATS]))).alias("sets")).scalar()
    firsts = pair_first_rows(current, SCORED_STATS)
    expanded = firsts.select(*PAIR_KEY, *SCORED_STATS, F.explode(packed).alias("_w"))
    return expanded.select(F.col("_w.rule_set").alias("rule_set"), *PAIR_KEY,
                           score_expr(F.col("_w")).alias("fantasy_score"))


def season_fantasy_rank(pair_scores: DataFrame) -> DataFrame:
    """Rank of each player within the season: 1 + players with a strictly greater score.

    Uses the range-partitioned rank, so a season never lands in one task.
    """
    from hoopla.operators.ranking import rank_within

    ranked = rank_within(pair_scores, "season", "fantasy_score")
    return ranked.select("season", "player_id", "fantasy_score", "rank",
                         F.col("group_size").alias("players_in_season"))
