"""Data-quality audits of the stored fact table and player identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.functions.names import clean_name
from hoopla.operators.panel import COMBINED_TEAM
from hoopla.operators.graph import connected_components
from hoopla.session import checkpoint_root


def duplicate_rows_audit(facts: DataFrame) -> DataFrame:
    """Per season: stored rows, exact repeats, distinct loads and superseded distinct rows.

    Rows of one record and load are copies, so only these columns are read;
    a distinct row is superseded when its record key has a later load.
    Partial aggregation folds repeats before the shuffle.
    """
    distinct = facts.groupBy("season", "source_ordinal", "loaded_at").agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.max("loaded_at").over(Window.partitionBy("season", "source_ordinal"))
    flagged = distinct.withColumn("_superseded", F.col("loaded_at") < latest)
    return flagged.groupBy("season").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.count_distinct("loaded_at").cast("bigint").alias("loads"),
        F.count_if("_superseded").cast("bigint").alias("superseded"),
    )


def restatement_diff(facts: DataFrame) -> DataFrame:
    """Columns a reload changed, comparing each record's first and last load."""
    key = ["season", "source_ordinal"]
    compared = sorted(c for c in facts.columns if c not in key and c != "loaded_at")
    row = F.struct(F.col("loaded_at"), *[F.col(c) for c in compared])
    agg = facts.groupBy(*key).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    changed = F.filter(
        F.array(*[F.when(~F.col("_first." + c).eqNullSafe(F.col("_last." + c)), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    out = agg.where(F.col("_first.loaded_at") < F.col("_last.loaded_at")).select(
        *key, F.col("_last.player_id").alias("player_id"),
        F.col("_first.loaded_at").alias("first_loaded_at"), F.col("_last.loaded_at").alias("last_loaded_at"),
        changed.alias("changed_columns"),
    )
    return out.where(F.size("changed_columns") > 0)


RECONCILED = ["games", "points", "rebounds", "assists"]


def stint_reconciliation(current: DataFrame) -> DataFrame:
    """Compare each combined TOT row with the sum of the player's team spells."""
    rows = current.where(F.col("player_id").isNotNull())
    is_tot = F.col("team") == F.lit(COMBINED_TEAM)
    is_spell = F.col("team").isNotNull() & ~is_tot
    agg = rows.groupBy("player_id", "season").agg(
        F.min(F.when(is_tot, F.struct(F.col("source_ordinal"), *[F.col(c) for c in RECONCILED]))).alias("_tot"),
        F.count_if(is_spell).cast("int").alias("teams"),
        *[F.sum(F.when(is_spell, F.col(c))).alias("_sum_" + c) for c in RECONCILED],
    )
    agg = agg.where(F.col("_tot").isNotNull() & (F.col("teams") >= 1))
    diffs = [(F.col("_tot." + c) - F.col("_sum_" + c)).cast("bigint").alias(c + "_diff") for c in RECONCILED]
    out = agg.select("player_id", "season", "teams", *diffs)
    d = [F.col(c + "_diff") for c in RECONCILED]
    any_nonzero = F.exists(F.array(*d), lambda x: x.isNotNull() & (x != 0))
    all_zero = F.forall(F.array(*d), lambda x: x.isNotNull() & (x == 0))
    consistent = F.when(any_nonzero, F.lit(False)).when(all_zero, F.lit(True))
    return out.withColumn("consistent", consistent)


def _pct_check(pct: str, made, attempts):
    diff = F.abs(F.col(pct) - made.cast("double") / attempts)
    return F.when(attempts > 0, diff > 0.001).when(attempts == 0, F.col(pct).isNotNull())


def stat_consistency_checks(current: DataFrame) -> DataFrame:
    """One row per current row and failed check; a check with a NULL input does not apply."""
    c = F.col
    checks = {
        "points_formula": c("points") != 2 * c("two_made") + 3 * c("three_made") + c("ft_made"),
        "made_over_attempts": F.coalesce(c("two_made") > c("two_attempts"), F.lit(False))
        | F.coalesce(c("three_made") > c("three_attempts"), F.lit(False))
        | F.coalesce(c("ft_made") > c("ft_attempts"), F.lit(False)),
        "pct_mismatch": F.coalesce(_pct_check("ft_pct", c("ft_made"), c("ft_attempts")), F.lit(False))
        | F.coalesce(_pct_check("two_pct", c("two_made"), c("two_attempts")), F.lit(False))
        | F.coalesce(_pct_check("three_pct", c("three_made"), c("three_attempts")), F.lit(False))
        | F.coalesce(_pct_check("field_pct", c("two_made") + c("three_made"),
                                c("two_attempts") + c("three_attempts")), F.lit(False)),
        "minutes_mismatch": F.when(c("games") > 0,
                                   F.abs(c("minutes_pg") - c("minutes_total") / c("games")) > 0.1),
    }
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
                      lambda x: x.isNotNull())
    return current.select("season", "source_ordinal", "player_id", F.explode(failed).alias("check"))


def id_names(current: DataFrame, keep_null_names: bool = True) -> DataFrame:
    """Distinct (player_id, cleaned name) pairs of current rows with an id."""
    rows = current.where(F.col("player_id").isNotNull())
    if not keep_null_names:
        rows = rows.where(F.col("player_name").isNotNull())
    return rows.select("player_id", clean_name("player_name").alias("name")).distinct()


def name_conflicts(current: DataFrame) -> DataFrame:
    """Player ids whose rows carry two or more different cleaned names."""
    agg = id_names(current).groupBy("player_id").agg(F.sort_array(F.collect_list("name")).alias("names"))
    return agg.select("player_id", F.size("names").cast("int").alias("n_names"), "names") \
        .where(F.col("n_names") >= 2)


def player_identity_links(current: DataFrame) -> DataFrame:
    """Connected components of the id–name graph, labelled by the smallest id.

    Ids are linked through the cleaned names they share, over chains of any length.  A name that only one id has
    links nothing, so such names are left out before the components are sought, and few edges remain.
    """
    checkpoint_root(current.sparkSession)
    pairs = id_names(current, keep_null_names=False).checkpoint()
    shared = pairs.groupBy("name").agg(F.count("*").alias("ids")).where("ids > 1").select("name")
    # The prefixes keep ids and names apart and sort ids first, so an id labels each component.
    edges = pairs.join(shared, "name").select(F.concat(F.lit("i"), "player_id").alias("id"), F.concat(F.lit("n"), "name").alias("name"))
    ids = connected_components(edges, "id", "name").where(F.col("node").startswith("i"))
    linked = ids.select(F.expr("substring(node, 2)").alias("player_id"), F.expr("substring(component, 2)").alias("component"))
    labels = pairs.select("player_id").distinct().join(linked, "player_id", "left").select(
        "player_id", F.coalesce("component", "player_id").alias("component")).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component").select("player_id", "component", "component_size")
