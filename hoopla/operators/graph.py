"""Connected components of an edge table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.session import checkpoint_root


#: Edges that one task handles; small edge tables take few tasks, and so leave few shuffle files per round.
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an edge table with the smallest node it is connected to.

    Returns ``node`` and ``component``, one row per node that occurs in an edge.  Null ends are ignored.

    Each round hangs the larger neighbours of every node, then the smaller ones, under the smallest
    neighbour.  Long chains shrink by a constant factor per round, so few rounds are needed whatever the shape of
    the graph, and the number of edges never grows.  Rounds go on until the edges stay the same.  Nodes with very
    many neighbours are only aggregated and joined, never gathered in one group.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna()
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct().checkpoint()
    links = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = _state(links)
    while state[0]:
        tasks = math.ceil(state[0] / EDGES_PER_TASK)
        links = _hang_smaller(_hang_larger(links.coalesce(tasks), tasks), tasks).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return nodes.join(links, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _state(links: DataFrame) -> tuple:
    """Number of edges and an order-free checksum."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _hang_larger(links: DataFrame, tasks: int) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks).checkpoint()  # so that a hub's join can be split
    kept = both.where("v > u").join(smallest, "u").coalesce(tasks)
    return kept.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct().coalesce(tasks)


def _hang_smaller(links: DataFrame, tasks: int) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks).checkpoint()
    moved = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct().coalesce(tasks)
