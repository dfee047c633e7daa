"""A crawl of season pages that remembers every answer, so that it can stop anywhere and go on later."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hoopla.schemas import FEED_PAGES
from hoopla.sources import feed
from hoopla.sources.season_feed import fetch
from hoopla.sources.versions import APPEND, VersionedTable

#: A landed answer: the response, which request of its page it answers, and how it was classified.
ANSWERS = StructType([
    *FEED_PAGES.fields, StructField("request_no", IntegerType()), StructField("outcome", StringType()), StructField("records", IntegerType()),
])
PAGE = ["season", "page_no"]


def answers_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, ANSWERS)


def last_answers(answers: DataFrame) -> DataFrame:
    """Per page the number of requests so far and what the last one brought."""
    last = F.max_by(F.struct("outcome", "records", "page_id"), "request_no").alias("last")
    return answers.groupBy(*PAGE).agg(F.count("*").cast("int").alias("requests"), last).select(*PAGE, "requests", "last.*")


def unfinished(pages: DataFrame, answers: DataFrame, max_requests: int) -> DataFrame:
    """Pages to request, with the number of that request: those without a good answer and with requests left."""
    so_far = last_answers(answers).select(*PAGE, "requests", "outcome")
    open_pages = pages.join(so_far, PAGE, "left").where(
        F.col("requests").isNull() | ((F.col("outcome") != feed.GOOD) & (F.col("requests") < max_requests)))
    return open_pages.select(*PAGE, (F.coalesce("requests", F.lit(0)) + 1).cast("int").alias("request_no"))


def request_pages(url: str, timeout: float = 30) -> Callable[[DataFrame], DataFrame]:
    """Requests over HTTP: ``url`` has ``{season}`` and ``{page}`` in it.  Every request is made in a task."""

    def ask(requests: DataFrame) -> DataFrame:
        def run(frames):
            for frame in frames:
                for season, page, number in frame.itertuples(index=False):
                    address, now = url.format(season=season, page=page), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    status, body, error = fetch(address, timeout)
                    row = uuid.uuid4().int >> 65, season, page, address, status, now, body, error, number
                    yield pd.DataFrame([row], columns=[*FEED_PAGES.fieldNames(), "request_no"]).astype({"http_status": "Int32"})

        return requests.repartition(*PAGE).mapInPandas(run, StructType([*FEED_PAGES.fields, ANSWERS["request_no"]]))

    return ask


def crawl(
    pages: DataFrame, answers: VersionedTable, ask: Callable[[DataFrame], DataFrame], max_requests: int = 3,
    batch_pages: int = 10_000, max_batches: int | None = None,
) -> bool:
    """Request pages until each has a good answer or was asked for ``max_requests`` times; True once all are finished.

    ``ask`` turns requests (season, page_no, request_no) into landed rows, one per request, failures too.  The answers
    of a batch are committed together, and what is left to do follows from the committed answers alone.  So a crawl
    that was stopped goes on where it was; at most the answers of one batch are asked for again.  ``max_batches`` ends
    a run early.
    """
    done = 0
    while True:
        todo = unfinished(pages, answers.read(), max_requests)
        open_pages = todo.count()
        if not open_pages:
            return True
        if done == max_batches:
            return False
        if open_pages > batch_pages:
            todo = todo.orderBy("request_no", *PAGE).limit(batch_pages)
        # Stored first, so that a task which is run again asks for the same pages.
        landed = feed.triage(ask(todo.checkpoint()))
        answers.load(landed.select(*ANSWERS.fieldNames()), APPEND)
        done += 1
