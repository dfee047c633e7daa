"""Boosted regression trees and regression forests with cheap passes over the training rows.

Boosted trees take one pass over all training rows per level and tree, and a
forest one per level.  The rows are therefore stored as blocks of one-byte
classes, one per feature, next to the value to fit.  A pass adds up rows and
values by node, feature and class in the tasks, and only these sums, whose
size does not depend on the number of rows, are gathered to choose the splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 128  # classes of about equal size per feature; splits lie between them
TASK_ROWS = 1_000_000
CHECKPOINT_TREES = 10  # after so many trees the remaining errors are written, which keeps their lineage short


@dataclass
class Tree:
    """A complete binary tree: the children of node i are 2 i + 1 and 2 i + 2, and rows above the cut go to the latter."""

    depth: int
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)

    def __post_init__(self):
        self.feature = np.zeros(2 ** self.depth - 1, dtype=np.int64)
        self.cut = np.full(2 ** self.depth - 1, CLASSES - 1, dtype=np.uint8)
        self.gain = np.zeros(2 ** self.depth - 1)
        self.value = np.zeros(2 ** self.depth)

    def places(self, classes: np.ndarray, level: int) -> np.ndarray:
        """The node of each row on a level, counted from its left."""
        node = np.zeros(classes.shape[1], dtype=np.uint8)
        for above in range(level):
            right = np.zeros(len(node), dtype=bool)
            for i in range(2 ** above):
                at = 2 ** above - 1 + i
                right |= (node == i) & (classes[self.feature[at]] > self.cut[at])
            node = 2 * node + right
        return node

    def predict(self, classes: np.ndarray) -> np.ndarray:
        return self.value[self.places(classes, self.depth)]

    def split(self, level: int, sums: np.ndarray, min_rows: int, weight: float, allowed: np.ndarray | None = None) -> None:
        """Split a level's nodes where the squared error falls most; nodes without such a place keep all rows on the left.

        ``allowed`` says by feature and node which splits may be used.
        """
        left = sums.cumsum(axis=-1)
        right = left[..., -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - left[1, ..., -1:] ** 2 / left[0, ..., -1:]
        gain = np.where((left[0] >= min_rows) & (right[0] >= min_rows), gain, -np.inf)
        if allowed is not None:
            gain[~allowed] = -np.inf
        for node in range(2 ** level):
            feature, cut = np.unravel_index(np.argmax(gain[:, node]), gain[:, node].shape)
            at = 2 ** level - 1 + node
            if gain[feature, node, cut] == -np.inf:
                feature, cut = 0, CLASSES - 1
            else:
                self.gain[at] = gain[feature, node, cut]
            self.feature[at], self.cut[at] = feature, cut
            if level == self.depth - 1:
                for side, part in enumerate((left, right)):
                    rows, error = part[:, feature, node, cut]
                    self.value[2 * node + side] = weight * error / max(rows, 1.0)


@dataclass
class TreeModel:
    """A fitted model: the sum of its trees over the classes of the features."""

    feats: list[str]
    cuts: list[np.ndarray]
    trees: list[Tree]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the column ``prediction``; all features have to be known."""
        cuts, trees = self.cuts, self.trees

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            classes = _classes(columns, cuts)
            return pd.Series(sum(tree.predict(classes) for tree in trees))

        return rows.withColumn("prediction", predicted(*[F.col(f).cast("double") for f in self.feats]))

    def importances(self) -> np.ndarray:
        """Each feature's part in how far the trees lower the squared error, every tree counting the same."""
        parts = [np.bincount(t.feature, weights=t.gain, minlength=len(self.feats)) for t in self.trees]
        total = sum(p / (p.sum() or 1.0) for p in parts)
        return total / (total.sum() or 1.0)


def _classes(columns, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, np.asarray(x)) for x, c in zip(columns, cuts)]).astype(np.uint8)


def _blocks(train: DataFrame, label: str, feats: list[str]) -> tuple[RDD, list[np.ndarray]]:
    """The training rows as (number, classes, label) blocks, missing values filled with the mean, and the features' cuts."""
    places = F.array(*[F.lit(i / CLASSES) for i in range(1, CLASSES)])
    known = [F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in feats]
    seen = train.select(F.count(F.lit(1)), *[F.avg(x) for x in known],
                        *[F.percentile_approx(x, places, 1000) for x in known]).first()
    means = [x or 0.0 for x in seen[1:len(feats) + 1]]
    cuts = [np.unique(np.array(x or [], dtype=float)) for x in seen[len(feats) + 1:]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(batches):
            *columns, labels = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            number = (TaskContext.get().partitionId() << 32) + i
            yield pa.RecordBatch.from_pydict({
                "number": [number], "classes": [_classes(columns, cuts).tobytes()], "label": [labels.tobytes()]})

    filled = train.select(*[F.coalesce(x, F.lit(m)).alias(f) for x, m, f in zip(known, means, feats)],
                          F.col(label).cast("double").alias("_label"))
    packed = filled.mapInArrow(pack, "number long, classes binary, label binary").rdd
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, seen[0] // TASK_ROWS)
    width = len(feats)
    return packed.repartition(tasks).map(lambda r: (
        r[0], np.frombuffer(r[1], dtype=np.uint8).reshape(width, -1), np.frombuffer(r[2]))), cuts


def _sums(classes: np.ndarray, node: np.ndarray, nodes: int, drawn: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Rows and summed values by feature, node and class; ``drawn`` says how often each row counts."""
    sums = np.empty((2, len(classes), nodes * CLASSES))
    start, weighted = node.astype(np.int64) * CLASSES, drawn * value
    for f, of_rows in enumerate(classes):
        cell = start + of_rows
        sums[0, f] = np.bincount(cell, weights=drawn, minlength=nodes * CLASSES)
        sums[1, f] = np.bincount(cell, weights=weighted, minlength=nodes * CLASSES)
    return sums.reshape(2, len(classes), nodes, CLASSES)


def _level_sums(blocks: RDD, tree: Tree, level: int, width: int, share: float, seed: tuple[int, int]) -> np.ndarray:
    """The sums of one tree's level over the rows drawn for this tree."""
    nodes = 2 ** level
    nothing = np.zeros((2, width, nodes, CLASSES))

    def add_up(part):
        sums = nothing.copy()
        for number, classes, error in part:
            drawn = (np.random.default_rng((*seed, number)).random(len(error)) < share).astype(float)
            sums += _sums(classes, tree.places(classes, level), nodes, drawn, error)
        yield sums

    return blocks.mapPartitions(add_up).fold(nothing, np.add)


def boosted(train: DataFrame, label: str, feats: list[str], trees: int = 40, depth: int = 4, step: float = 0.1,
        min_rows: int = 5, share: float = 0.8, seed: int = 7) -> TreeModel:
    """Fit trees one after another, each to the error that the earlier ones leave on a drawn share of the rows.

    The first tree counts in full.  Each later one goes a ``step`` along the
    gradient of the squared error, which is twice the remaining error.
    """
    blocks, cuts = _blocks(train, label, feats)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    fitted: list[Tree] = []
    for i in range(trees):
        tree = Tree(depth)
        for level in range(depth):
            sums = _level_sums(blocks, tree, level, len(feats), share, (seed, i))
            if level == 0 and fitted:
                before.unpersist()
            tree.split(level, sums, min_rows, weight=2 * step if fitted else 1.0)
        fitted.append(tree)
        before, blocks = blocks, _after(blocks, tree).persist(StorageLevel.MEMORY_AND_DISK)
        if len(fitted) % CHECKPOINT_TREES == 0 and len(fitted) < trees and train.sparkSession.sparkContext.getCheckpointDir():
            blocks.checkpoint()
    before.unpersist()
    blocks.unpersist()
    return TreeModel(feats, cuts, fitted)


def _after(blocks: RDD, tree: Tree) -> RDD:
    """The blocks with the errors that remain after one more tree."""
    return blocks.map(lambda b: (b[0], b[1], b[2] - tree.predict(b[1])))


def _times_drawn(share: float) -> np.ndarray:
    """65,536 equally likely numbers of times that a row is drawn with replacement, which follow Poisson's distribution."""
    chances = [math.exp(-share) * share ** k / math.factorial(k) for k in range(20)]
    return np.searchsorted(np.cumsum(chances), (np.arange(2 ** 16) + 0.5) / 2 ** 16).astype(float)


def forest(train: DataFrame, label: str, feats: list[str], trees: int = 60, depth: int = 6, min_rows: int = 5,
           share: float = 0.8, seed: int = 7) -> TreeModel:
    """Fit trees to rows drawn with replacement, each node split by one of a random third of the features.

    All trees grow together, one level per pass.  Their sums are brought
    together by tree, and each tree is split in a task.
    """
    blocks, cuts = _blocks(train, label, feats)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    width, tried, times = len(feats), -(-len(feats) // 3), _times_drawn(share)
    grown = [Tree(depth) for _ in range(trees)]
    for level in range(depth):
        nodes = 2 ** level

        def add_up(part, grown=grown, level=level, nodes=nodes):
            sums = np.zeros((trees, 2, width, nodes, CLASSES))
            for number, classes, value in part:
                for i, tree in enumerate(grown):
                    drawn = times[np.random.default_rng((seed, i, number)).integers(0, len(times), len(value), dtype=np.uint16)]
                    rows = np.flatnonzero(drawn)
                    of_rows = classes.take(rows, axis=1)
                    sums[i] += _sums(of_rows, tree.places(of_rows, level), nodes, drawn[rows], value[rows])
            yield from enumerate(sums)

        def split(found, grown=grown, level=level, nodes=nodes):
            i, sums = found
            order = np.tile(np.arange(width)[:, None], (1, nodes))
            allowed = np.random.default_rng((seed, i, level)).permuted(order, axis=0) < tried
            grown[i].split(level, sums, min_rows, 1.0 / trees, allowed)
            return i, grown[i]

        grown = [tree for _, tree in sorted(blocks.mapPartitions(add_up).reduceByKey(np.add).map(split).collect(),
                                            key=lambda found: found[0])]
    blocks.unpersist()
    return TreeModel(feats, cuts, grown)
