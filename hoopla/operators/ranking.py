"""Rank within a group without gathering a whole group into one task.

``rank = 1 + number of rows of the group with a strictly greater value``.
A window partitioned by the group would send every row of a group to one
task; instead the distinct (group, value) counts are range-partitioned by
(group, value descending), each partition computes running counts locally,
and a small table of per-partition totals supplies the count of greater
values held by earlier partitions.  Ranks are joined back on (group, value).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.session import checkpoint_root


def _local_counts(group: str, value: str):
    def run(batches):
        frames = [b for b in batches]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        pdf = pdf.sort_values([group, value], ascending=[True, False], kind="mergesort")
        running = pdf.groupby(group, sort=False)["_c"].cumsum()
        pdf["_before_local"] = (running - pdf["_c"]).astype("int64")
        yield pdf[["_pid", group, value, "_c", "_before_local"]]
    return run


def rank_within(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (ties share a rank) and ``group_size`` to rows with a non-NULL value."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The rows are read twice (counts, then the join back), so they are
    # materialised once in the shared checkpoint folder.
    checkpoint_root(spark)
    rows = df.where(F.col(value).isNotNull()).checkpoint(eager=True)
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(n, F.col(group).asc(), F.col(value).desc()) \
        .withColumn("_pid", F.spark_partition_id())
    gtype = counts.schema[group].dataType.simpleString()
    vtype = counts.schema[value].dataType.simpleString()
    local = ranged.mapInPandas(
        _local_counts(group, value),
        f"_pid int, {group} {gtype}, {value} {vtype}, _c bigint, _before_local bigint",
    ).checkpoint(eager=True)  # read twice below, and partition numbers must be the same both times
    # Per partition and group: how many rows it holds.  At most partitions × groups rows.
    totals = local.groupBy("_pid", group).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before_parts"))
    ranks = local.join(offsets, ["_pid", group]).select(
        group, value, (F.lit(1) + F.col("_before_parts") + F.col("_before_local")).cast("int").alias("rank"))
    sizes = counts.groupBy(group).agg(F.sum("_c").cast("bigint").alias("group_size"))
    return rows.join(ranks.join(sizes, group), [group, value])
