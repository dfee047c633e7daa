"""Language identification with multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language are summed by Spark.  Their smoothed log probabilities form one small
matrix, which every task gets; a text's score for a language is the sum over its own n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import map_texts

NGRAM = 3
BUCKETS = 1 << 16
#: At most so many labelled documents are learned from.
TRAINING_DOCUMENTS = 20_000
#: Returned for texts without a letter.
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability by n-gram bucket and language, float32


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m[0].isalpha() for m in _LETTER.finditer(text))


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all character n-grams, and the first place of each text (one more at the end).

    Texts are lower-cased and every ASCII character but a letter counts as a space.  Each text gets a space at
    both ends, so that every text with a letter has n-grams.
    """
    low = [f" {t.lower()} " if t else "" for t in texts]
    sizes = np.array([len(t) for t in low], np.int64)
    codes = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 0x61) | ((codes > 0x7A) & (codes < 0x80)), np.uint32(0x20), codes)
    n = max(0, len(codes) - NGRAM + 1)
    hashed = np.zeros(n, np.uint32)
    with np.errstate(over="ignore"):
        for k in range(NGRAM):
            hashed = (hashed ^ codes[k : k + n]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
    ends = np.cumsum(sizes)
    keep = np.ones(n, bool)
    for k in range(1, NGRAM):  # n-grams that would run into the next text
        keep[(ends - k)[(ends >= k) & (ends - k < n)]] = False
    first = np.concatenate([[0], np.cumsum(np.maximum(sizes - NGRAM + 1, 0))])
    return (hashed[keep] >> np.uint32(16)).astype(np.int64) & (BUCKETS - 1), first


def train_languages(
    documents: DataFrame,
    usable: Column,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    limit: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Learn from up to ``limit`` documents with a language among the ``usable`` rows, chosen by a hash of the key."""
    chosen = (
        documents.where(usable & F.col(language).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(language).alias("language"))
        .orderBy(F.xxhash64("key"), "key", "language")
        .limit(limit)
        .distinct()
    )
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            buckets, first = ngram_buckets(batch.column(0).to_pylist())
            for n, name in enumerate(batch.column(1).to_pylist()):
                mine = buckets[first[n] : first[n + 1]]
                np.add.at(sums.setdefault(name, np.zeros(BUCKETS, np.int64)), mine, 1)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            columns = [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "n"])

    counts = (
        texts.join(F.broadcast(chosen), "key")
        .select("text", "language")
        .mapInArrow(count, "language string, bucket int, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = sorted(set(counts["language"].to_pylist()))
    total = np.zeros((BUCKETS, max(1, len(names))))
    at = np.array([names.index(x) for x in counts["language"].to_pylist()], np.int64)
    total[counts["bucket"].to_numpy(), at] = counts["n"].to_numpy()
    weights = np.log((total + 0.5) / (total.sum(0) + 0.5 * BUCKETS))
    return LanguageModel(names, weights.astype(np.float32))


def detect_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``key``, ``lang_pred`` and ``score``, its posterior probability.

    Null texts, texts without a letter, and all texts when the model knows no language get ``und`` and score 0.
    Equal scores go to the first language by name.  Repeated rows are judged each; other columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, texts = shared.value, batch.column(1).to_pylist()
        known = np.array([bool(model.languages) and has_letter(t) for t in texts], bool)
        names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            buckets, first = ngram_buckets([t for t, k in zip(texts, known, strict=True) if k])
            sums = np.stack(
                [np.add.reduceat(model.weights[:, i][buckets].astype(np.float64), first[:-1]) for i in range(len(model.languages))], 1
            )
            sums -= sums.max(1, keepdims=True)
            chances = np.exp(sums) / np.exp(sums).sum(1, keepdims=True)
            names[known] = np.array(model.languages, object)[chances.argmax(1)]
            best[known] = chances.max(1)
        columns = [batch.column(0), pa.array(names.tolist(), pa.string()), pa.array(best)]
        return pa.RecordBatch.from_arrays(columns, ["key", "lang_pred", "score"])

    schema = "lang_pred string, score double"
    return map_texts(rows, "text", compute, schema).withColumnRenamed("key", key)
