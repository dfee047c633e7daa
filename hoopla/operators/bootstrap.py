"""Confidence intervals for what a forecast gains, by drawing players at random."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.session import checkpoint_root

#: Draws; the ends of a 95 % interval then vary by about 1.5 % of its width.
DRAWS = 2_000
_SLICE = 64


def draw_counts(players: np.ndarray, seed: int, draws: int = DRAWS) -> np.ndarray:
    """How often each player, given by a 64-bit number, is in each draw.

    The counts are Poisson distributed with mean 1, as for drawing with replacement from many players, and depend on
    player, draw and seed only, so every task that meets a player finds the same ones.
    """
    with np.errstate(over="ignore"):
        x = players.view(np.uint64)[:, None] + (np.arange(1, draws + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(draws)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    counts = np.zeros(uniform.shape, np.uint8)
    for bound in np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]):
        more = uniform > bound
        if not more.any():
            break
        counts += more
    return counts


def gain_intervals(predictions: DataFrame, actuals: DataFrame, models: list[str], target: str = "delta_ppg", seed: int = 7) -> DataFrame:
    """How much smaller each model's root mean squared error is than that of predicting 0, with its 95 % interval.

    ``predictions`` has model, player_id, season and prediction.  Whole players are drawn, since a player's seasons
    are alike.  All draws are made in one pass over one row of sums per player, which serves all models, and the
    predictions are made once.  Models without rows get NULLs.
    """
    known = predictions.join(actuals.select("player_id", "season", F.col(target).alias("actual")), ["player_id", "season"])
    known = known.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    error = F.col("prediction") - F.col("actual")
    sums = {"rows": F.lit(1.0), "naive": F.col("actual") ** 2, "model_error": error**2}
    names = list(sums)
    per_model = [F.struct(F.lit(m).alias("model"), *[F.coalesce(F.sum(F.when(F.col("model") == m, v)), F.lit(0.0)).alias(c) for c, v in sums.items()]) for m in models]
    checkpoint_root(predictions.sparkSession)
    players = known.groupBy("player_id").agg(F.array(*per_model).alias("sums")).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(models) * len(names), DRAWS))
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), np.stack([c.to_numpy() for c in batch.columns[1:]])
            for low in range(0, len(ids), _SLICE):
                totals += values[:, low : low + _SLICE] @ draw_counts(ids[low : low + _SLICE], seed).astype(float)
        for name, total in zip(models, totals.reshape(len(models), len(names), DRAWS), strict=True):
            columns = [pa.array([name] * DRAWS, pa.string()), pa.array(np.arange(DRAWS)), *[pa.array(t) for t in total]]
            yield pa.RecordBatch.from_arrays(columns, ["model", "draw", *names])

    flat = [F.col("sums")[i][c].alias(f"{c}_{i}") for i in range(len(models)) for c in sums]
    drawn = players.select(F.xxhash64("player_id").alias("player"), *flat).mapInArrow(run, "model string, draw bigint, rows double, naive double, model_error double")
    drawn = drawn.groupBy("model", "draw").agg(*[F.sum(c).alias(c) for c in sums]).where("rows > 0")
    gain = F.sqrt(F.col("naive") / F.col("rows")) - F.sqrt(F.col("model_error") / F.col("rows"))
    ends = drawn.groupBy("model").agg(F.percentile(gain, [0.025, 0.975]).alias("ends"))
    whole = players.select(F.inline("sums")).where("rows > 0").groupBy("model").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("*").alias("players"), F.sum("naive").alias("naive"), F.sum("model_error").alias("model_error"))
    listed = predictions.sparkSession.createDataFrame([(m,) for m in models], "model string")
    zero = F.lit(0).cast("bigint")
    return listed.join(whole, "model", "left").join(ends, "model", "left").select(
        "model", F.coalesce("rows", zero).alias("n"), F.coalesce("players", zero).alias("players"), gain.alias("gain"),
        F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"),
    )
