"""The most similar earlier player-seasons of every current player, at the same age.

Earlier seasons are cut into tiles of similar size, one statistic after the other.  A player first looks within the
own tile; the distance of the last neighbour found there bounds the search, so a second look at just the tiles within
that distance finds the nearest of all.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopla.operators.outlook import split_newest

COMPARED = ["ppg", "rpg", "apg", "mpg"]
#: Earlier player-seasons that a tile should hold.
TILE_ROWS = 4000
#: Larger groups of players or earlier seasons are compared part by part.
BLOCK_ROWS = 20_000


def into_tiles(points: DataFrame, axes: list[str], cuts: list[DataFrame], radius: Column | None = None) -> DataFrame:
    """Add the tile of each point, or with a radius one row per tile that may hold points within it."""
    reach = F.lit(0.0) if radius is None else radius
    tiled = points.withColumn("tile", F.col("age").cast("string"))
    for axis, cut in zip(axes, cuts):
        def slice_of(value: Column) -> Column:
            return F.size(F.filter("cuts", lambda c: c < value))

        slices = F.sequence(slice_of(F.col(axis) - reach), slice_of(F.col(axis) + reach))
        tiled = tiled.join(cut, "tile").withColumn("slice", F.explode(slices)).withColumn(
            "tile", F.concat_ws("/", "tile", "slice")).drop("slice", "cuts")
    return tiled


def cut_tiles(points: DataFrame, axes: list[str], tile_rows: int) -> list[DataFrame]:
    """Per axis, where the tiles made so far are cut into slices of similar size."""
    largest = points.groupBy("age").count().agg(F.max("count")).first()[0] or 0
    slices = math.ceil((largest / tile_rows) ** (1 / max(len(axes), 1)))
    cuts: list[DataFrame] = []
    for axis in axes if slices > 1 else []:
        shares = [n / slices for n in range(1, slices)]
        cuts.append(into_tiles(points, axes, cuts).groupBy("tile").agg(
            F.percentile_approx(axis, shares, 1000).alias("cuts")).checkpoint())
    return cuts


def _nearest(axes: list[str], k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(players: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        ids = pd.factorize(pd.concat([players["player_id"], earlier["player_id"]]))[0]
        own, other = ids[: len(players)], ids[len(players) :]
        take, found = min(k, len(earlier)), []
        step = max(1, 2_000_000 // max(len(earlier), 1))
        for start in range(0, len(players) if take else 0, step):
            part = slice(start, start + step)
            squares = np.zeros((len(own[part]), len(earlier)))
            for axis in axes:
                squares += np.subtract.outer(players[axis].to_numpy()[part], earlier[axis].to_numpy()) ** 2
            squares[own[part, None] == other] = np.inf
            nearest = np.argpartition(squares, take - 1, axis=1)[:, :take]
            distance = np.sqrt(np.take_along_axis(squares, nearest, axis=1)).ravel()
            chosen = earlier.iloc[nearest.ravel()]
            found.append(pd.DataFrame({
                "player_id": np.repeat(players["player_id"].to_numpy()[part], take),
                "similar_id": chosen["player_id"].to_numpy(), "similar_season": chosen["season"].to_numpy(),
                "distance": distance, "delta_ppg": chosen["delta_ppg"].to_numpy(),
            })[np.isfinite(distance)])
        return pd.concat(found) if found else pd.DataFrame(
            columns=["player_id", "similar_id", "similar_season", "distance", "delta_ppg"])
    return search


def _search_tiles(players: DataFrame, earlier: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Each player's k nearest earlier seasons among those that share a tile with the player."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    blocks = parts(players, "player_parts").join(parts(earlier, "earlier_parts"), "tile").checkpoint()

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row into one part of its side, once for every part of the other side."""
        return rows.join(blocks, "tile").withColumn(own, F.pmod(F.xxhash64("player_id", "season"), own).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    key = ["tile", "player_parts", "earlier_parts"]
    found = spread(players, "player_parts", "earlier_parts").groupBy(*key).cogroup(
        spread(earlier, "earlier_parts", "player_parts").groupBy(*key)).applyInPandas(
        _nearest(axes, k), "player_id string, similar_id string, similar_season int, distance double, delta_ppg double")
    order = Window.partitionBy("player_id").orderBy("distance", "similar_id", "similar_season")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def comparable_players(features: DataFrame, k: int = 10, tile_rows: int = TILE_ROWS) -> DataFrame:
    """For each player of the newest season, the k nearest earlier seasons of other players at the same age.

    The distance is Euclidean over the compared rates, each divided by its standard deviation over the earlier
    seasons; a rate without spread is left out.  Seasons that lack a rate, an age or, if earlier, the change that
    followed take no part.
    """
    complete = features.select("player_id", "season", "age", "delta_ppg", *COMPARED).dropna(subset=["age", *COMPARED])
    earlier, newest = split_newest(complete, features)
    earlier = earlier.where(F.col("delta_ppg").isNotNull())
    spread = earlier.agg(*[F.stddev_pop(c).alias(c) for c in COMPARED]).first().asDict()
    axes = [c for c in COMPARED if spread[c]]

    def scaled(rows: DataFrame) -> DataFrame:
        # Aliases give both sides columns of their own, which Spark needs to tell them apart.
        kept = [F.col(c).alias(c) for c in ["player_id", "season", "age", "delta_ppg"]]
        return rows.select(*kept, *[(F.col(c) / spread[c]).alias(c) for c in axes])

    earlier, players = scaled(earlier).checkpoint(), scaled(newest).checkpoint()
    cuts = cut_tiles(earlier, axes, tile_rows)
    tiled = into_tiles(earlier, axes, cuts).checkpoint()
    near = _search_tiles(into_tiles(players, axes, cuts), tiled, axes, k)
    # Without k neighbours in the own tile, every tile of the age is searched.
    bound = near.where(F.col("place") == k).select("player_id", F.col("distance").alias("bound"))
    bounded = players.join(bound, "player_id", "left").withColumn("bound", F.coalesce("bound", F.lit(math.inf))).checkpoint()
    found = _search_tiles(into_tiles(bounded, axes, cuts, F.col("bound")), tiled, axes, k)
    return found.select("player_id", "similar_id", "similar_season", "distance", "delta_ppg")
