"""How much a statistic tells about a target, whatever the shape of the link."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.session import checkpoint_root

CLASSES = 10
FEATURES = ["ppg", "rpg", "apg", "mpg", "ts_pct", "plus_minus_pg", "age", "tenure", "prior_seasons", "prev_ppg"]
TARGETS = ["delta_ppg", "delta_rpg", "delta_apg"]


#: Rows that are drawn to split the values of each column into ranges, and ranges per column, about.
DRAWN = 4_000
RANGES = 400


def _tallied(rows: DataFrame, tally: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], Iterator[np.ndarray]]) -> DataFrame:
    """Sums over all rows of what ``tally`` counts in a batch: for each part the number of rows per slot.

    ``tally`` gets the values of each column and where they are known.  Returns part, slot and n.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[np.ndarray] = []
        for batch in batches:
            found = [*tally(*_columns(batch))]
            totals = [t + f for t, f in zip(totals, found, strict=True)] if totals else found
        for part, total in enumerate(totals):
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), part), pa.int32()), pa.array(slots, pa.int32()), pa.array(total[slots], pa.int64())], ["part", "slot", "n"])

    return rows.mapInArrow(run, "part int, slot int, n bigint").groupBy("part", "slot").agg(F.sum("n").alias("n"))


def _columns(batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    named = dict(zip(batch.schema.names, batch.columns, strict=True))
    return ({c: v.to_numpy(zero_copy_only=False) for c, v in named.items()}, {c: v.is_valid().to_numpy(zero_copy_only=False) for c, v in named.items()})


def class_bounds(rows: DataFrame, sides: list[tuple[str, str]], classes: int = CLASSES) -> dict[int, list[float]]:
    """Exact bounds of equally large classes of a column, over the rows in which another one is known too.

    ``sides`` lists these pairs; the result has, by place in that list, for each class but the first the value before
    it, and nothing for pairs without rows.  The rows are counted by ranges of values first.  Only values in the few
    ranges that hold a bound are then compared with one another.  A few drawn rows set the ranges; any draw leads to
    the same bounds.
    """
    names = sorted({c for c, _ in sides})
    drawn = rows.select(*names).sample(min(DRAWN / max(rows.count(), 1), 1.0), seed=7).toArrow()
    edges = {c: np.unique(v[:: max(len(v) // RANGES, 1)]) for c in names for v in [np.sort(drawn[c].drop_null().to_numpy())]}

    def count(values, known):
        slots = {c: np.searchsorted(edges[c], values[c]) for c in names}
        return (np.bincount(slots[c][known[c] & known[other]], minlength=len(edges[c]) + 1) for c, other in sides)

    held: dict[int, dict[int, int]] = {}
    for r in _tallied(rows, count).collect():
        held.setdefault(r["part"], {})[r["slot"]] = r["n"]
    # A value is in class k or above if at least k / classes of all values are smaller.
    wanted = []
    for part, slots in held.items():
        total, upto, k = sum(slots.values()), 0, 1
        for slot in sorted(slots):
            earlier, upto = upto, upto + slots[slot]
            while k < classes and upto * classes >= k * total:
                wanted.append((part, slot, k, -(-k * total // classes) - earlier))
                k += 1
    if not wanted:
        return {}
    places = {part: np.unique([w[1] for w in wanted if w[0] == part]) for part in held}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, known = _columns(batch)
            slots = {c: np.searchsorted(edges[c], values[c]) for c in names}
            for part, (c, other) in enumerate(sides):
                if part in places:
                    at = np.flatnonzero(known[c] & known[other] & np.isin(slots[c], places[part]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), part), pa.int32()), pa.array(slots[c][at], pa.int32()), pa.array(values[c][at])], ["part", "slot", "value"])

    counts = rows.mapInArrow(pick, "part int, slot int, value double").groupBy("part", "slot", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("part", "slot").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    bounds = F.broadcast(rows.sparkSession.createDataFrame(wanted, "part int, slot int, k int, least bigint"))
    found = counts.withColumn("upto", upto).join(bounds, ["part", "slot"]).where("upto >= least").groupBy("part", "k").agg(F.min("value").alias("bound"))
    out: dict[int, list[float]] = {}
    for r in sorted(found.collect(), key=lambda r: r["k"]):
        out.setdefault(r["part"], []).append(r["bound"])
    return out


def predictor_screening(rows: DataFrame, features: list[str] = FEATURES, targets: list[str] = TARGETS) -> DataFrame:
    """Mutual information, in nats, of every feature and target, each cut into ten classes of equal size.

    Equal values share a class, so a class can be larger.  ``n`` counts the rows in which both are known; without
    any, the information is NULL.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in [*features, *targets]]).checkpoint()
    pairs = [(f, t) for f in features for t in targets]
    bounds = class_bounds(rows, [side for f, t in pairs for side in ((f, t), (t, f))])

    def count(values, known):
        for i, (f, t) in enumerate(pairs):
            both = known[f] & known[t]
            x, y = (np.searchsorted(bounds.get(at, []), values[c][both]) for at, c in ((2 * i, f), (2 * i + 1, t)))
            yield np.bincount(x * CLASSES + y, minlength=CLASSES**2)

    counted = _tallied(rows, count).collect()
    out = []
    for i, (feature, target) in enumerate(pairs):
        table = {divmod(r["slot"], CLASSES): r["n"] for r in counted if r["part"] == i}
        n, by_x, by_y = sum(table.values()), {}, {}
        for (x, y), c in table.items():
            by_x[x], by_y[y] = by_x.get(x, 0) + c, by_y.get(y, 0) + c
        told = math.fsum(c / n * math.log(c * n / (by_x[x] * by_y[y])) for (x, y), c in table.items()) if n else None
        out.append((feature, target, n, told))
    return spark.createDataFrame(out, "feature string, target string, n bigint, information double")
