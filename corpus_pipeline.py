"""Corpus pipeline: from raw documents to the tokens of clean, distinct ones.

Each stage reads what the one before it kept, as Parquet, and decides on all of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.llm import bpe, contamination, near_duplicates, quality, repetition
from hoopla.llm.queries import read_table, word_vocabulary
from hoopla.session import checkpoint_root, join_path

#: A list of dropped documents is sent to all tasks up to this length; a longer one is joined by shuffling.
BROADCAST_KEYS = 1_000_000


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, with a ``row_id`` of its own, since ids can be missing or repeated.

    The rows are written first: numbers made anew at each reading could fall on other rows.
    """
    path = join_path(checkpoint_root(docs.sparkSession), f"numbered-{uuid.uuid4().hex}")
    docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents of the numbered rows whose ``row_id`` is not among the dropped ones."""
    keys = dropped.select("row_id").distinct().checkpoint()
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "row_id", "left_anti").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier takes for junk, and texts without words."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.score_quality(rows, model, key="row").where("predicted = 1").select("row.*")


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat too much of themselves."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return repetition.judge_repetition(repetition.measure_repetition(rows, key="row")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    rows = _numbered(docs)
    order = F.struct(F.col("document.doc_id").isNull().alias("no_id"), "document.doc_id", "row_id")
    linked = near_duplicates.link_near_duplicates(rows.select(order.alias("place"), "document.text"), key="place")
    return _without(rows, linked.where("class_id <> place").select("place.row_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold the text of a benchmark item."""
    rows = _numbered(docs)
    texts = rows.select("row_id", "document.text")
    return _without(rows, contamination.find_contamination(texts, read_table(spark, sf_dir, "benchmark"), key="row_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    encoded = bpe.encode_texts(docs, word_vocabulary())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the last one's result."""
    folder = join_path(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
