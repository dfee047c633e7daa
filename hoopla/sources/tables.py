"""Read the stored parquet tables by name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopla.schemas import TABLES
from hoopla.session import join_path


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and conform it to the declared schema.

    Columns are selected and cast by name, so a file with extra or reordered
    columns still yields the declared layout; a missing column becomes NULL.
    Casting happens above the scan, so filters and column pruning still
    reach the parquet reader.
    """
    return conform(spark.read.parquet(table_path(root, name)), TABLES[name])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and order ``df``'s columns as ``schema`` declares; missing ones are NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def union_seasons(frames: list[DataFrame], schema: StructType) -> DataFrame:
    """Stack per-season frames by column name, keeping duplicates.

    Each frame is conformed to ``schema`` first, so a season whose feed
    added or dropped a column still loads instead of failing the union.
    """
    if not frames:
        raise ValueError("no frames to stack")
    out = conform(frames[0], schema)
    for frame in frames[1:]:
        out = out.unionByName(conform(frame, schema))
    return out


def player_totals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_totals")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")


def players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")


def scoring_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_rules")
