"""Document quality from its lines, with a linear-chain conditional random field.

Each line is good or bad.  Its features describe the line and its neighbours; a transition weight ties
neighbouring labels together.  Forward-backward passes give each line's probability of being good, and their
length-weighted mean is the document's quality.  The model is fitted here from documents with a quality label,
which every line of the document takes over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import VISIBLE, batch_words, map_texts, text_buffer

#: At most so many labelled documents are learned from, none of them with more lines.
TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 400
#: Documents with this score or more are predicted to be good.
GOOD_SCORE = 0.7

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    "symbol": np.isin(_BYTES, list(b"#*$%&|<>{}[]=_~^\\/@")),
    "mark": np.isin(_BYTES, list(b"!?;:\"'()-")),
    "stop": np.isin(_BYTES, list(b".,")),
    "digit": (_BYTES >= 0x30) & (_BYTES <= 0x39),
}
#: Own features of a line; those of both neighbours follow, and a constant.
LINE_FEATURES = (*_CLASSES, "repeated_word", "repeated_line", "word_length", "words")
N_FEATURES = 3 * len(LINE_FEATURES) + 1


@dataclass
class Lines:
    """Lines of a batch of texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    weight: np.ndarray  # characters that are not white space, in bytes
    features: np.ndarray


def line_features(column: pa.Array) -> Lines:
    """Cut texts into lines that hold a word and describe each by shares between 0 and 1."""
    data, offsets = text_buffer(column)
    words = batch_words(column, VISIBLE)
    breaks = np.zeros(len(data) + 1, np.int64)
    breaks[1:] = data == 0x0A
    breaks[offsets] += 1
    line_of_byte = np.cumsum(breaks)[:-1] if len(data) else np.zeros(0, np.int64)
    used, line = np.unique(line_of_byte[words.at], return_inverse=True)
    n = len(used)
    if not n:
        return Lines(np.zeros(len(offsets), np.int64), np.zeros(0), np.zeros((0, N_FEATURES)))
    start_word = np.searchsorted(line, np.arange(n))
    start = words.at[start_word]
    first = np.searchsorted(start, offsets)
    counts = np.bincount(line, minlength=n)
    size = np.add.reduceat((VISIBLE[data] != 0).astype(np.int32), start)
    own = np.empty((n, len(LINE_FEATURES)))
    for k, members in enumerate(_CLASSES.values()):
        # the root makes small shares count: a tenth of symbols is already much
        own[:, k] = np.sqrt(np.minimum(1.0, np.add.reduceat(members[data].astype(np.int32), start) / size))
    again = np.zeros(len(line), np.int64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    own[:, -4] = np.bincount(line, again, n) / counts
    with np.errstate(over="ignore"):
        place = (np.arange(len(line)) - start_word[line]).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
        whole = np.add.reduceat(words.hashes * place, start_word) + text * np.uint64(0x9E3779B97F4A7C15)
    _, same, times = np.unique(whole, return_inverse=True, return_counts=True)
    own[:, -3] = times[same] > 1
    own[:, -2] = np.minimum(1.0, size / counts / 20)
    own[:, -1] = np.minimum(1.0, np.log1p(counts) / 6)
    features = np.zeros((n, N_FEATURES))
    width = len(LINE_FEATURES)
    features[:, :width] = own
    features[1:, width : 2 * width] = own[:-1]
    features[:-1, 2 * width : 3 * width] = own[1:]
    begins, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    features[begins, width : 2 * width] = 0
    features[ends, 2 * width : 3 * width] = 0
    features[:, -1] = 1
    return Lines(first, size.astype(np.float64), features)


@dataclass
class QualityModel:
    emission: np.ndarray  # log odds of a good line by feature
    transition: np.ndarray  # log potential by label of a line and of the next one
    scale: float = 1.0
    shift: float = 0.0
    empty: float = 0.0  # score of a text without words


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First lines of the texts with lines, longest text first, and how many texts have more than ``t`` lines."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    longest = int(counts[order[0]]) if len(order) else 0
    return first[:-1][order], np.searchsorted(-counts[order], -np.arange(longest), "left")


def forward_backward(model: QualityModel, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected labels of each line and the next one.

    The second result has, per line, a 2 x 2 table that is zero for the last line of a text.
    """
    n = len(lines.features)
    odds = np.clip(lines.features @ model.emission, -40, 40)
    local = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
    step = np.exp(model.transition - model.transition.max())
    begin, live = _chains(lines.first)
    alpha, beta, pairs = np.ones((n, 2)), np.ones((n, 2)), np.zeros((n, 2, 2))
    for t, m in enumerate(live):
        at = begin[:m] + t
        now = local[at] * (alpha[at - 1] @ step if t else 1.0)
        alpha[at] = now / now.sum(1, keepdims=True)
    for t in range(len(live) - 1, 0, -1):
        at = begin[: live[t]] + t
        ahead = local[at] * beta[at]
        back = ahead @ step.T
        beta[at - 1] = back / back.sum(1, keepdims=True)
        both = alpha[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs[at - 1] = both / both.sum((1, 2), keepdims=True)
    good = alpha * beta
    return good[:, 1] / good.sum(1), pairs


def document_scores(model: QualityModel, lines: Lines) -> np.ndarray:
    """Length-weighted mean of the line probabilities, calibrated to the chance of a good document."""
    good, _ = forward_backward(model, lines)
    texts = np.diff(lines.first) > 0
    out = np.full(len(texts), model.empty)
    if len(good):
        first = lines.first[:-1][texts]
        mean = np.add.reduceat(good * lines.weight, first) / np.add.reduceat(lines.weight, first)
        odds = np.log(np.clip(mean, 1e-6, 1 - 1e-6) / (1 - np.clip(mean, 1e-6, 1 - 1e-6)))
        out[texts] = 1 / (1 + np.exp(-np.clip(model.scale * odds + model.shift, -40, 40)))
    return out


def fit_quality(lines: Lines, labels: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> QualityModel:
    """Maximise the likelihood of the line labels by gradient steps of adaptive size."""
    model = QualityModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    counts = np.diff(lines.first)
    if not len(lines.features):
        return model
    target = np.repeat(labels.astype(np.float64), counts)
    weight = np.repeat(1.0 / np.maximum(counts, 1), counts)  # every document counts the same
    inner = np.ones(len(target), bool)
    inner[lines.first[1:][counts > 0] - 1] = False
    seen = np.zeros((2, 2))
    for k in (0, 1):
        seen[k, k] = weight[inner & (target == k)].sum()
    n = (counts > 0).sum()
    moment, square = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for i in range(1, rounds + 1):
        good, pairs = forward_backward(model, lines)
        slope = np.concatenate([
            lines.features.T @ (weight * (target - good)),
            (seen - (pairs * weight[:, None, None]).sum(0)).ravel(),
        ]) / n - penalty * np.concatenate([model.emission, model.transition.ravel()])
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        model.emission += move[:N_FEATURES]
        model.transition += move[N_FEATURES:].reshape(2, 2)
    _calibrate(model, lines, labels.astype(np.float64))
    return model


def _calibrate(model: QualityModel, lines: Lines, labels: np.ndarray) -> None:
    """Fit scale and shift of the document odds to the labels by Newton steps, with a weak pull to (1, 0)."""
    used = np.diff(lines.first) > 0
    raw = np.clip(document_scores(model, lines)[used], 1e-6, 1 - 1e-6)
    x = np.stack([np.log(raw / (1 - raw)), np.ones(len(raw))], 1)
    at, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -40, 40)))
        slope = x.T @ (labels[used] - p) - (at - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        at = at + np.linalg.solve(bend, slope)
    model.scale, model.shift = max(float(at[0]), 1e-3), float(at[1])


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    limit: int = TRAINING_DOCUMENTS,
    usable: Column | None = None,
) -> QualityModel:
    """Fit the model to up to ``limit`` labelled documents, chosen by a hash of the key.

    ``usable`` is a condition on the labels that leaves rows for testing.  Documents of over
    :data:`TRAINING_LINES` lines are not learned from.  Without any label the model scores all texts 0.5.
    """
    rows = labels if usable is None else labels.where(usable)
    chosen = (
        rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(limit)
    )
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    schema = "label int, weight array<double>, features array<double>"

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = line_features(batch.column(0))
        keep = [n for n, size in enumerate(np.diff(lines.first)) if 0 < size <= TRAINING_LINES]
        cut = lambda values: [values[lines.first[n] : lines.first[n + 1]].ravel() for n in keep]
        columns = [batch.column(1).take(pa.array(keep, pa.int64()))]
        columns += [pa.array(cut(v), pa.list_(pa.float64())) for v in (lines.weight, lines.features)]
        return pa.RecordBatch.from_arrays(columns, ["label", "weight", "features"])

    found = map_texts(texts.join(F.broadcast(chosen), "key").select("text", "label"), "text", compute, schema).toArrow()
    sizes = [len(w) for w in found["weight"].to_pylist()]
    lines = Lines(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
        found["weight"].combine_chunks().flatten().to_numpy(),
        found["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES),
    )
    return fit_quality(lines, found["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality of every whole text: ``key``, ``score`` between 0 and 1, and ``predicted`` (1 for good).

    Null texts and texts without a word score 0.  Repeated rows are scored each; other columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = document_scores(shared.value, line_features(batch.column(1)))
        columns = [batch.column(0), pa.array(scores), pa.array((scores >= GOOD_SCORE).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["key", "score", "predicted"])

    schema = "score double, predicted int"
    return map_texts(rows, "text", compute, schema).withColumnRenamed("key", key)
