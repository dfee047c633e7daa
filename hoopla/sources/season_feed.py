"""A Spark data source that fetches season-feed pages on the executors.

``spark.read.format("season_feed")`` deals the (season, page) requests out to
at most ``MOST_TASKS`` input partitions, so the fetches run in parallel tasks
and their responses land as rows with the landed-page schema (status, time,
body, error).  Failures become rows with an error text instead of failing the job,
which is what the triage step expects.

Options:

* ``url`` – URL template with ``{season}`` and ``{page}`` placeholders.
* ``seasons`` – ``"2021-2025"`` or ``"2021,2023"``.
* ``pages`` – pages per season (default 1).
* ``timeout`` – seconds per request (default 30).
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hoopla.schemas import FEED_PAGES


#: Tasks that a read is split into at most; beyond as many requests, each task makes several, one after the other.
MOST_TASKS = 200


def parse_seasons(spec: str) -> list[int]:
    out: list[int] = []
    for part in spec.split(","):
        part = part.strip()
        if not part:
            continue
        if "-" in part:
            lo, hi = part.split("-", 1)
            out.extend(range(int(lo), int(hi) + 1))
        else:
            out.append(int(part))
    return out


class PageRequests(InputPartition):
    """Every ``step``-th request from ``first`` on; requests are numbered by season, then page."""

    def __init__(self, first: int, step: int):
        super().__init__((first, step))
        self.first, self.step = first, step


def fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one request; errors are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            body = resp.read().decode("utf-8", errors="replace")
            return status, body, None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, f"HTTP {exc.code}"
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


class SeasonFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url"]
        self.seasons = parse_seasons(options.get("seasons", ""))
        self.pages = int(options.get("pages", "1"))
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        tasks = min(len(self.seasons) * self.pages, MOST_TASKS)
        return [PageRequests(first, tasks) for first in range(tasks)]

    def read(self, partition: PageRequests):
        for number in range(partition.first, len(self.seasons) * self.pages, partition.step):
            season, page = self.seasons[number // self.pages], number % self.pages + 1
            url = self.template.format(season=season, page=page)
            fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            status, body, error = fetch(url, self.timeout)
            page_id = uuid.uuid4().int >> 65  # every fetch has an id of its own
            yield (page_id, season, page, url, status, fetched_at, body, error)


class SeasonFeedSource(DataSource):
    """Fetch season-feed pages in parallel tasks."""

    @classmethod
    def name(cls) -> str:
        return "season_feed"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return SeasonFeedReader(self.options)


def read_season_feed(spark: SparkSession, url: str, seasons: str, pages: int = 1, timeout: float = 30) -> DataFrame:
    """Fetch the requested season pages now and return them as landed-page rows."""
    spark.dataSource.register(SeasonFeedSource)
    return (spark.read.format("season_feed").option("url", url).option("seasons", seasons)
            .option("pages", str(pages)).option("timeout", str(timeout)).load())
