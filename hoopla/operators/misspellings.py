"""Names that one edit turns into each other, found by deleting one character at each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopla.functions.names import clean_name
from hoopla.session import checkpoint_root


def tidy_name(column: str) -> Column:
    """The cleaned name with single spaces inside and none at its ends; NULL stays NULL."""
    return F.trim(F.regexp_replace(clean_name(column, null_as=None), " +", " "))


def _spread(side: DataFrame) -> DataFrame:
    """A side of a join that is shuffled, never sent whole to every task.

    Spark takes a table with exploded rows to be as small as it was before, and would pass it through the driver.
    """
    return side.hint("merge")


def names_within_one_edit(names: DataFrame) -> DataFrame:
    """All pairs of different names that one inserted, deleted or replaced character turns into each other.

    ``names`` has one column, ``name``, with distinct values.  Two names that differ in one character are equal once
    it is deleted from both at the same place; one that lacks a character equals the other with it deleted.  So names
    meet on digests of such remainders, and only pairs that belong together meet.  Returns name_a < name_b.
    """
    names = names.select("name", F.xxhash64("name").alias("id"))
    places = F.when(F.length("name") > 0, F.sequence(F.lit(1), F.length("name"))).otherwise(F.array().cast("array<int>"))
    cut = names.select("id", "name", F.explode(places).alias("place")).select(
        "id", "place", F.xxhash64(F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)"))).alias("rest")
    )
    other = cut.select(F.col("id").alias("other"), "place", "rest")
    replaced = cut.join(_spread(other), ["place", "rest"]).where("id < other").select("id", "other")
    missing = names.select("id").join(_spread(other), F.col("id") == F.col("rest")).select("id", "other")
    pairs = replaced.union(missing).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    first, second = names.select(F.col("id").alias("a"), F.col("name").alias("x")), names.select(F.col("id").alias("b"), F.col("name").alias("y"))
    found = pairs.join(_spread(first), "a").join(_spread(second), "b").where(F.levenshtein("x", "y", 1) == 1)
    return found.select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"))


def misspelt_names(current: DataFrame) -> DataFrame:
    """Pairs of names one edit apart, with their rows, and the ids and birth years found under both."""
    rows = current.select(tidy_name("player_name").alias("name"), "player_id", (F.col("season") - F.col("age")).alias("born"))
    checkpoint_root(current.sparkSession)
    rows = rows.where("name IS NOT NULL").groupBy("name", "player_id", "born").agg(F.count("*").alias("rows")).checkpoint()
    counts = rows.groupBy("name").agg(F.sum("rows").alias("rows"))
    pairs = names_within_one_edit(counts.select("name")).checkpoint()

    def shared(what: str) -> DataFrame:
        under = rows.select("name", what).dropna().distinct()
        first, second = (under.select(F.col("name").alias(f"name_{side}"), what) for side in "ab")
        both = pairs.join(_spread(first), "name_a").join(_spread(second), ["name_b", what])
        return _spread(both.groupBy("name_a", "name_b").agg(F.count("*").alias(f"shared_{what}")))

    out = pairs.join(shared("player_id"), ["name_a", "name_b"], "left").join(shared("born"), ["name_a", "name_b"], "left")
    for side in "ab":
        counted = counts.select(F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}"))
        out = out.join(_spread(counted), f"name_{side}")
    zero = F.lit(0).cast("bigint")
    return out.select("name_a", "name_b", "rows_a", "rows_b", F.coalesce("shared_player_id", zero).alias("shared_ids"),
                      F.coalesce("shared_born", zero).alias("shared_birth_years"))
