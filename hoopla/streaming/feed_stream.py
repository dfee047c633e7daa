"""Continuous feed ingest with Structured Streaming.

Landed fetches are read as a file stream with a declared schema and handled
in ``foreachBatch``.  Each page (season, page_no) keeps the good fetch with
the greatest (fetched_at, page_id); a batch only replaces pages whose
candidate beats the stored one.  Pages are stored in ranges of
``PAGES_PER_RANGE`` per season, and a batch rewrites the ranges it touches.
The list of chosen pages is written last: a batch that stopped before that is
done again in full, with the same rows, so restarts neither lose nor repeat
rows.  Progress is kept in the store, next to the tables it belongs to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.functions.names import clean_name
from hoopla.functions.scoring import STANDARD_RULE_SET, rule_set_weights
from hoopla.operators import report
from hoopla.plans.ingest import RECORDS_PER_PAGE, season_window
from hoopla.schemas import FEED_PAGES, INGESTED_FACTS
from hoopla.session import checkpoint_root, join_path
from hoopla.sources import feed

PAGE_KEY = ["season", "page_no"]
PAGES_PER_RANGE = 1000


@dataclass
class FeedStreamPaths:
    """Tables one feed stream maintains below a store root, and the stream's progress."""

    store: str

    @property
    def checkpoint(self) -> str:
        return join_path(self.store, "_progress")

    @property
    def facts(self) -> str:
        return join_path(self.store, "stream_facts")

    @property
    def chosen(self) -> str:
        return join_path(self.store, "stream_chosen_pages")

    @property
    def fetches(self) -> str:
        return join_path(self.store, "stream_fetch_counts")

    @property
    def quarantine(self) -> str:
        return join_path(self.store, "stream_quarantine")

    @property
    def report(self) -> str:
        return join_path(self.store, "stream_season_report")


CHOSEN_SCHEMA = "season int, page_no int, fetched_at timestamp, page_id bigint"
STREAM_FACTS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INGESTED_FACTS.fields) + \
    ", chosen_fetched_at timestamp, chosen_page_id bigint, page_no int, page_range int"
FETCH_COUNT_SCHEMA = "batch_id bigint, season int, fetches bigint"


def read_page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Landed fetch files in the folder ``source`` as a stream, with the declared schema.

    ``file_glob`` limits the stream to matching file names when the landing
    folder also holds other files.
    """
    reader = spark.readStream.schema(FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _batch_rows(good: DataFrame) -> DataFrame:
    flat = feed.flatten_records(good, extra=["page_no", "fetched_at"])
    ordinal = F.col("page_no").cast("bigint") * RECORDS_PER_PAGE + F.col("record_index")
    out = flat.withColumn("source_ordinal", ordinal).withColumn("name", clean_name("player_name"))
    cols = [F.col(f.name).cast(f.dataType) for f in INGESTED_FACTS.fields if f.name != "season"]
    return out.select(*cols, F.col("fetched_at").alias("chosen_fetched_at"),
                      F.col("page_id").alias("chosen_page_id"), "season", "page_no")


class FeedUpserter:
    """foreachBatch handler: quarantine, count fetches, upsert pages, refresh affected report seasons."""

    def __init__(self, paths: FeedStreamPaths, as_of_year: int, n: int = 5,
                 rules: DataFrame | None = None, rule_set: str = STANDARD_RULE_SET):
        self.paths = paths
        self.lo, self.hi = season_window(as_of_year, n)
        self.rules = rules
        self.rule_set = rule_set

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = self.paths
        checkpoint_root(spark)
        # Every landed fetch is counted, whatever its season.
        counts = batch.groupBy("season").agg(F.count(F.lit(1)).alias("fetches")) \
            .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "season", "fetches")
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(p.fetches))
        # Bodies are left out of what is kept; those of chosen fetches are read again.
        known = ["page_id", *PAGE_KEY, "http_status", "fetched_at", "error", "outcome"]
        t = feed.triage(batch).select(*known).checkpoint(eager=True)
        (t.where(F.col("outcome") != feed.GOOD)
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), *known)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(p.quarantine))

        candidates = t.where(F.col("outcome") == feed.GOOD).groupBy(*PAGE_KEY).agg(
            F.max(F.struct("fetched_at", "page_id")).alias("_c")
        ).select(*PAGE_KEY, F.col("_c.fetched_at").alias("fetched_at"), F.col("_c.page_id").alias("page_id"))
        stored = _read_or_empty(spark, p.chosen, CHOSEN_SCHEMA).alias("s")
        newer = candidates.alias("c").join(stored, PAGE_KEY, "left").where(
            F.col("s.page_id").isNull()
            | (F.struct(F.col("c.fetched_at"), F.col("c.page_id")) > F.struct(F.col("s.fetched_at"), F.col("s.page_id")))
        ).select(*PAGE_KEY, F.col("c.fetched_at").alias("fetched_at"), F.col("c.page_id").alias("page_id"))
        newer = newer.checkpoint(eager=True)
        if newer.isEmpty():
            return
        self._replace_facts(batch, newer.where(F.col("season").between(self.lo, self.hi)))
        if self.rules is not None:
            seasons = newer.select("season").distinct()
            facts = read_stream_facts(spark, p).join(seasons, "season", "left_semi")
            scored = report.season_report(facts, rule_set_weights(self.rules, self.rule_set), sort=False)
            (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("season").parquet(p.report))
        self._remember(stored, newer)

    def _replace_facts(self, batch: DataFrame, newer: DataFrame) -> None:
        """Put the records of newly chosen fetches in place of their pages' earlier ones."""
        rows = _batch_rows(batch.join(newer.select("page_id"), "page_id", "left_semi"))
        stored = _read_or_empty(batch.sparkSession, self.paths.facts, STREAM_FACTS_SCHEMA)
        touched = newer.select("season", _page_range()).distinct()
        kept = stored.join(touched, ["season", "page_range"], "left_semi").join(newer.select(*PAGE_KEY), PAGE_KEY, "left_anti")
        merged = kept.unionByName(rows.withColumn("page_range", _page_range())).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season", "page_range").parquet(self.paths.facts))

    def _remember(self, stored: DataFrame, newer: DataFrame) -> None:
        """Write the chosen fetches of the seasons that changed; this completes a batch."""
        merged = stored.select(*PAGE_KEY, "fetched_at", "page_id").join(
            newer.select(*PAGE_KEY), PAGE_KEY, "left_anti").unionByName(newer)
        merged = merged.join(newer.select("season").distinct(), "season", "left_semi").checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season").parquet(self.paths.chosen))


def _page_range() -> Column:
    return F.floor(F.col("page_no") / PAGES_PER_RANGE).cast("int").alias("page_range")


def read_stream_facts(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    return _read_or_empty(spark, paths.facts, STREAM_FACTS_SCHEMA).select(*INGESTED_FACTS.fieldNames())


def run_feed_stream(spark: SparkSession, source: str, paths: FeedStreamPaths, as_of_year: int = 2026,
                    rules: DataFrame | None = None, max_files_per_trigger: int | None = None,
                    n: int = 5, file_glob: str | None = None) -> None:
    """Process every landed file now available, then stop (``availableNow``).

    Run it again with the same paths to pick up files that landed since;
    the checkpoint makes it resume where it stopped.
    """
    stream = read_page_stream(spark, source, max_files_per_trigger, file_glob)
    query = (stream.writeStream.foreachBatch(FeedUpserter(paths, as_of_year, n, rules))
             .option("checkpointLocation", join_path(paths.checkpoint, "feed_upsert"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_load_audit(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    """Per season: fetches seen, pages with a good fetch, and current fact rows."""
    fetches = _read_or_empty(spark, paths.fetches, FETCH_COUNT_SCHEMA).groupBy("season").agg(
        F.sum("fetches").cast("bigint").alias("fetches"))
    pages = _read_or_empty(spark, paths.chosen, CHOSEN_SCHEMA).groupBy("season").agg(
        F.count(F.lit(1)).cast("bigint").alias("good_pages"))
    records = read_stream_facts(spark, paths).groupBy("season").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    out = fetches.join(pages, "season", "left").join(records, "season", "left")
    return out.select("season", "fetches", F.coalesce("good_pages", F.lit(0)).cast("bigint").alias("good_pages"),
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


QUARANTINE_SCHEMA = ("batch_id bigint, page_id bigint, season int, page_no int, http_status int, "
                     "fetched_at timestamp, error string, outcome string")


def stream_quarantine_summary(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    """Quarantined fetches per season, outcome and HTTP status, counted once per landed fetch."""
    q = _read_or_empty(spark, paths.quarantine, QUARANTINE_SCHEMA)
    return q.groupBy("season", "outcome", "http_status").agg(
        F.count_distinct("page_id").cast("bigint").alias("fetches"))


def read_stream_report(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    """The stored report, sorted; empty while no page had a good fetch."""
    types = {f.name: f.dataType.simpleString() for f in INGESTED_FACTS.fields} | {"fantasy_score": "double"}
    cols = report.REPORT_COLUMNS + ["fantasy_score"]
    df = _read_or_empty(spark, paths.report, ", ".join(f"{c} {types[c]}" for c in cols))
    return df.select(*cols).orderBy(F.col("name").asc_nulls_first(), F.col("season").asc_nulls_first(),
                                    F.col("player_id").asc_nulls_first())


# ------------------------------------------------------------ fetch health

HEALTH_COLUMNS = ["window_start", "season", "fetches", "good", "empty", "malformed", "failed"]
HEALTH_SCHEMA = ("window_start timestamp, season int, fetches bigint, good bigint, empty bigint, malformed bigint, "
                 "failed bigint, hour_date date")


def fetch_health_stream(pages: DataFrame) -> DataFrame:
    """Streaming counts of fetch outcomes per UTC hour of fetch time and season.

    No watermark is set, so late rows still update their hour; the state
    holds one small row per (hour, season).
    """
    t = feed.triage(pages)
    agg = t.groupBy(F.window("fetched_at", "1 hour").alias("w"), "season").agg(
        F.count(F.lit(1)).alias("fetches"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in feed.OUTCOMES],
    )
    return agg.select(F.col("w.start").alias("window_start"), "season", "fetches", *feed.OUTCOMES)


def run_fetch_health(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Maintain the per-hour health table at ``target`` from the landed fetch stream.

    Update mode emits only the hours a batch touched; each batch rewrites
    exactly those (hour, season) rows by merging them into the stored table.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        checkpoint_root(s)
        days = batch.select(F.to_date("window_start").alias("hour_date")).distinct()
        old = _read_or_empty(s, target, HEALTH_SCHEMA).join(days, "hour_date", "left_semi").drop("hour_date")
        keep = old.join(batch.select("window_start", "season"), ["window_start", "season"], "left_anti")
        merged = keep.unionByName(batch.select(*HEALTH_COLUMNS)).withColumn(
            "hour_date", F.to_date("window_start")).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_date").parquet(target))

    stream = fetch_health_stream(read_page_stream(spark, source, max_files_per_trigger, file_glob))
    query = (stream.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_fetch_health(spark: SparkSession, target: str) -> DataFrame:
    return _read_or_empty(spark, target, HEALTH_SCHEMA).select(*HEALTH_COLUMNS)
