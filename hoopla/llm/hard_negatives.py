"""Hard negatives for embedding training, from exact integer scores.

Scores are inner products of integer vectors.  They are computed in a residue number system: the vectors are reduced
modulo several small primes, multiplied in float32, where sums of such small products are exact, and the signed score
is put together again by Chinese remaindering.

Anchors and rows are dealt into a grid of cells.  Each cell yields its best rows per anchor, so what is shuffled and
sorted afterwards stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopla.session import checkpoint_root

PRIMES = (1021, 1019, 1013, 1009, 997, 991)
#: Products of residues that float32 sums exactly: 64 * 510² < 2²⁴.
TERMS = 64
#: Rows and anchors that meet in one cell, about; small tables get smaller cells, so that all cores take part.
CELL_ROWS, SMALL_CELL_ROWS = 65_536, 2_048
#: Rows and anchors multiplied at once.
TILE_ROWS, TILE_ANCHORS = 8_192, 256
_NONE = np.iinfo(np.int64).min + 1  # sorts after every score


def primes_for(bound: int) -> tuple[int, ...]:
    """As many primes as tell all integers from ``-bound`` to ``bound`` apart."""
    for n in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:n]) > 2 * bound and 100 * bound < 1 << 63:  # percentages of scores fit 64 bits too
            return PRIMES[:n]
    raise ValueError(f"scores of up to {bound} are too large to be computed exactly")


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    rest = values % prime
    return rest - prime * (rest > prime // 2)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Vectors modulo each prime, between minus and plus half of it."""
    return np.stack([_centred(vectors, p) for p in primes]).astype(np.float32)


def multiply(left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all pairs of vectors, given by their residues."""
    total, weight = np.zeros((left.shape[1], right.shape[1]), np.int64), 1
    for prime, a, b in zip(primes, left, right, strict=True):
        rest = np.zeros(total.shape, np.float32)
        for low in range(0, a.shape[1], TERMS):
            rest += a[:, low : low + TERMS] @ b[:, low : low + TERMS].T
            rest -= prime * np.rint(rest / prime)
        # The digit that makes the total right modulo this prime too, in the mixed radix of the primes before.
        digit = _centred((rest.astype(np.int64) - total % prime) * pow(weight, -1, prime), prime)
        total += digit * weight
        weight *= prime
    return total


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _best_positives(anchors: pa.Table, rows: pa.Table, primes: tuple[int, ...], wanted: int) -> pa.Table:
    """Per anchor the best other rows of its label in this cell."""
    out: list[list[np.ndarray]] = [[], [], []]
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("id")
        (a_id, a_label), (r_id, r_label) = ([t[c].to_numpy() for c in ("id", "label")] for t in (anchors, rows))
        left, right = (residues(_matrix(t["vector"], t.num_rows), primes) for t in (anchors, rows))
        for label in np.intersect1d(a_label, r_label):
            mine, same = np.flatnonzero(a_label == label), np.flatnonzero(r_label == label)
            for i in range(0, len(mine), TILE_ANCHORS):
                for j in range(0, len(same), TILE_ROWS):
                    a, r = mine[i : i + TILE_ANCHORS], same[j : j + TILE_ROWS]
                    scores = multiply(left[:, a], right[:, r], primes)
                    scores[a_id[a][:, None] == r_id[r][None, :]] = _NONE
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :wanted]
                    best = np.take_along_axis(scores, order, 1)
                    at, place = np.nonzero(best != _NONE)
                    for column, values in zip(out, (a_id[a][at], r_id[r][order[at, place]], best[at, place]), strict=True):
                        column.append(values)
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in out]
    return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], columns, strict=True)))


def _best_negatives(anchors: pa.Table, rows: pa.Table, primes: tuple[int, ...], wanted: int, window: tuple[int, int]) -> pa.Table:
    """Per anchor and positive the best rows of other labels in this cell whose scores lie in the positive's window."""
    out: list[list[np.ndarray]] = [[], [], [], []]
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("id")
        (a_id, a_label), (r_id, r_label) = ([t[c].to_numpy() for c in ("id", "label")] for t in (anchors, rows))
        left, right = (residues(_matrix(t["vector"], t.num_rows), primes) for t in (anchors, rows))
        positives = anchors["positives"].combine_chunks()
        counts = positives.value_lengths().to_numpy()
        low, high = np.zeros((2, len(a_id), counts.max()), np.int64)
        held = np.arange(counts.max()) < counts[:, None]
        value = positives.flatten().to_numpy()
        low[held], high[held] = -(-window[0] * value // 100), window[1] * value // 100
        for i in range(0, len(a_id), TILE_ANCHORS):
            a = slice(i, i + TILE_ANCHORS)
            for j in range(0, len(r_id), TILE_ROWS):
                r = slice(j, j + TILE_ROWS)
                scores = multiply(left[:, a], right[:, r], primes)
                scores[a_label[a][:, None] == r_label[r][None, :]] = _NONE
                order = np.argsort(-scores, axis=1, kind="stable")
                scores = np.take_along_axis(scores, order, 1)
                for place in range(low.shape[1]):
                    first = (scores > high[a, place, None]).sum(1)
                    at = first[:, None] + np.arange(wanted)
                    best = np.take_along_axis(scores, np.minimum(at, scores.shape[1] - 1), 1)
                    anchor, n = np.nonzero((at < scores.shape[1]) & (best >= low[a, place, None]) & (best != _NONE) & held[a, place, None])
                    values = a_id[a][anchor], np.full(len(anchor), place), r_id[r][order[anchor, at[anchor, n]]], best[anchor, n]
                    for column, v in zip(out, values, strict=True):
                        column.append(v)
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in out]
    return pa.table(dict(zip(["anchor_id", "place", "negative_id", "negative_score"], columns, strict=True)))


def _grid(anchors: DataFrame, rows: DataFrame, height: int, width: int):
    """Let every anchor meet every row: cells of ``height`` parts of the rows by ``width`` parts of the anchors."""
    row, column = F.pmod(F.xxhash64("id"), F.lit(height)), F.pmod(F.xxhash64("id"), F.lit(width))
    dealt = rows.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: row * width + j)))
    asked = anchors.toDF(*anchors.columns).withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(height - 1)), lambda i: i * width + column)))
    return asked.groupBy("cell").cogroup(dealt.groupBy("cell"))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Find rows of other labels that score nearly as high as an anchor's positives.

    A score is the inner product of two vectors whose components x became ``floor(scale * x)``.  An anchor's positives
    are its best other rows of the same label.  For each of them, the best ``negatives`` rows of other labels are
    returned whose scores are between ``window`` percent of the positive's.  Ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Rows with a null key, label or vector, or with a null or non-finite component, take no part.  Of rows that share
    a key, the one with the smallest label and vector counts.  Shorter vectors are filled up with zeros.  Scores have
    to stay below about 10^16; larger vectors raise an error.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    is_finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, is_finite)
    whole = rows.where(usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), is_anchor.alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    whole = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*").checkpoint()
    size = whole.agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("terms"),
        F.max(F.array_max(F.transform("vector", F.abs))).alias("largest"),
    ).first()
    terms = max(size["terms"] or 0, 1)
    primes = primes_for(terms * (size["largest"] or 0) ** 2)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(terms) - F.size("vector")))
    whole = whole.withColumn("vector", filled).withColumn("label", F.xxhash64("label"))
    rows, anchors = whole.drop("asks"), whole.where("asks").drop("asks")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    height = max(math.ceil(size["rows"] / CELL_ROWS), min(tasks, math.ceil(size["rows"] / SMALL_CELL_ROWS)), 1)
    width = math.ceil(size["anchors"] / CELL_ROWS) or 1

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _grid(anchors, rows, height, width).applyInArrow(
        lambda a, r: _best_positives(a, r, primes, positives), "anchor_id bigint, positive_id bigint, positive_score bigint"
    ).withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives).checkpoint()
    scores = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("best"))
    asked = anchors.join(scores, anchors.id == scores.anchor_id).select("id", "label", "vector", F.col("best.positive_score").alias("positives"))

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return _grid(asked, rows, height, width).applyInArrow(
        lambda a, r: _best_negatives(a, r, primes, negatives, window),
        "anchor_id bigint, place bigint, negative_id bigint, negative_score bigint",
    ).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
