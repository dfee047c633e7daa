"""How age changes a player's own scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.operators.likelihood import sum_over_rows
from hoopla.session import checkpoint_root

SMOOTHNESS = 100.0


def solve_curve(curvature: np.ndarray, slope: np.ndarray, smoothness: float) -> np.ndarray:
    """Values per age that fit best with a penalty on second differences, relative to the greatest one."""
    bend = np.diff(np.eye(len(slope)), 2, axis=0)
    value = np.linalg.lstsq(curvature + smoothness * bend.T @ bend, slope, rcond=None)[0]
    return value - value.max()


def ageing_effect(rows: DataFrame, smoothness: float = SMOOTHNESS) -> DataFrame:
    """Points per game that players score below their own peak at each age: ``age``, ``n`` and ``effect``.

    ``rows`` has player_id, age and ppg.  Every player has a level of their own, so players who leave early or come
    late do not bend the curve.  The levels drop out of the equations: per player, only sums by age remain, and these
    are added up over all players.  What is solved on the driver is as small as the number of different ages.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    known = rows.where("age IS NOT NULL AND ppg IS NOT NULL").select("player_id", F.col("age").cast("int").alias("age"), F.col("ppg").cast("double").alias("ppg"))
    careers = known.groupBy("player_id").agg(F.collect_list(F.struct("age", "ppg")).alias("seasons")).select("seasons").checkpoint()
    ages = np.array(sorted(r[0] for r in careers.select(F.explode("seasons.age")).distinct().collect()), np.int64)
    m = len(ages)

    def compute(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((m + 2, m))
        for low in range(0, batch.num_rows, 4096):
            seasons = batch.column(0).slice(low, 4096)
            length = seasons.value_lengths().to_numpy()
            age, ppg = (c.to_numpy() for c in seasons.flatten().flatten())
            place = np.repeat(np.arange(len(length)), length), np.searchsorted(ages, age)
            count, points = np.zeros((2, len(length), m))
            np.add.at(count, place, 1)
            np.add.at(points, place, ppg)
            total[:m] += np.diag(count.sum(0)) - (count / length[:, None]).T @ count
            total[m] += points.sum(0) - (points.sum(1) / length) @ count
            total[m + 1] += count.sum(0)
        return total.ravel()

    sums = sum_over_rows(careers, compute, (m + 2) * m).reshape(m + 2, m)
    effect = solve_curve(sums[:m], sums[m], smoothness) if m else []
    return spark.createDataFrame(
        [(int(a), int(n), float(e)) for a, n, e in zip(ages, sums[m + 1], effect, strict=True)], "age int, n bigint, effect double"
    )
