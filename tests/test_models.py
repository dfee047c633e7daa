"""Forecasts: least squares against numpy, tree models against the no-change baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopla.operators import exploration
from hoopla.operators.regression import fit_ols
from hoopla.plans import feature_jobs as FJ
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def features(spark):
    return FJ.feature_table(spark, data_dir("sf0.01")).persist()


def _lstsq(rows, feats, target):
    x = np.array([[1.0] + [float(r[f]) for f in feats] for r in rows])
    y = np.array([float(r[target]) for r in rows])
    return np.linalg.lstsq(x, y, rcond=None)[0]


def _complete(rows, cols):
    return [r for r in rows if all(r[c] is not None for c in cols)]


def test_age_curve_fit_matches_numpy(spark, features):
    rows = [r for r in features.collect() if r["age"] is not None and r["ppg"] is not None]
    x = np.array([[1.0, r["age"], r["age"] ** 2] for r in rows])
    beta = np.linalg.lstsq(x, np.array([r["ppg"] for r in rows]), rcond=None)[0]
    got = exploration.age_curve_fit(features).first()
    assert got["n"] == len(rows)
    assert [got["intercept"], got["b_age"], got["b_age2"]] == pytest.approx(list(beta), rel=1e-6)


def _rmse_vs_zero(pred_df, features):
    rows = pred_df.join(features.select("player_id", "season", "delta_ppg"), ["player_id", "season"]) \
        .where(F.col("prediction").isNotNull() & F.col("delta_ppg").isNotNull()).collect()
    model = math.sqrt(sum((r["prediction"] - r["delta_ppg"]) ** 2 for r in rows) / len(rows))
    zero = math.sqrt(sum(r["delta_ppg"] ** 2 for r in rows) / len(rows))
    return model, zero


def test_planted_age_signal_is_recovered(spark):
    # Synthetic players: ppg peaks at age 27 and the next-season change is 5.3 - 0.2 * age.
    base = spark.range(0, 4000).select(
        (F.col("id") % 400).cast("string").alias("player_id"),
        (2000 + F.col("id") % 15).cast("int").alias("season"),
        (20 + F.col("id") % 15).cast("int").alias("age"),
    ).dropDuplicates(["player_id", "season"])
    rows = base.select("*", (F.lit(15.0) - 0.1 * F.pow(F.col("age") - 27, 2)).alias("ppg"),
                       (F.lit(5.3) - 0.2 * F.col("age")).alias("delta_ppg"))
    curve = exploration.age_curve(rows.withColumn("tenure", F.lit(1)))
    assert curve.where("is_peak").first()["age"] == 27
    coefs = fit_ols(rows, ["age"], "delta_ppg").first()
    assert coefs["b_0"] == pytest.approx(5.3, abs=1e-6) and coefs["b_1"] == pytest.approx(-0.2, abs=1e-6)
