"""Stored tables as numbered versions, so that a load that stops midway costs nothing.

A load writes its rows to a folder of their own and then commits a small manifest, which lists all folders of the
new version.  Readers follow the latest manifest.  Folders are never changed or removed, so every earlier version
stays readable, and what an unfinished load left behind is in no manifest.

Layout below a table's path: ``rows/load=<id>/<column>=<value>/`` holds Parquet files, ``versions/<number>.json``
the manifests.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopla.session import join_path

REPLACE, APPEND, FAIL, UPSERT = "replace", "append", "fail", "upsert"
#: How Spark names the folder of rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A committed version: how it was loaded, the rows of that load, and all folders of the table."""

    number: int
    mode: str
    rows: int
    metrics: dict
    folders: tuple[str, ...]


class VersionedTable:
    """A table of Parquet folders, partitioned by one column, with a manifest per version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition: str = "season") -> None:
        self.spark, self.path, self.schema, self.partition = spark, path, schema, partition
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(conf)
        self._context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files.getUri(), conf)
        self._options = jvm.org.apache.hadoop.fs.Options

    def _list(self, *parts: str) -> list[str]:
        folder = self._path(join_path(self.path, *parts))
        return sorted(f.getPath().getName() for f in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._list("versions") if name.endswith(".json")]

    def version(self, number: int | None = None) -> Version | None:
        """A version by number, or the latest one; None while nothing was loaded."""
        numbers = self.versions()
        if number is None and not numbers:
            return None
        number = numbers[-1] if number is None else number
        stream = self._files.open(self._path(join_path(self.path, "versions", f"{number:010d}.json")))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        found = json.loads(text)
        return Version(number, found["mode"], found["rows"], found["metrics"], tuple(found["folders"]))

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Rows of some folders, with ``load``, the id of the load that wrote them."""
        schema = StructType([*self.schema.fields, StructField("load", StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [join_path(self.path, "rows", f) for f in folders]
        read = self.spark.read.schema(schema).option("basePath", join_path(self.path, "rows"))
        return read.parquet(*paths).select(*schema.fieldNames())

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of a version; of the latest one by default, none while nothing was loaded."""
        version = self.version(number)
        return self._read_folders(version.folders if version else ()).drop("load")

    def load(self, rows: DataFrame, mode: str = REPLACE, metrics: Mapping[str, Column] | None = None) -> Version | None:
        """Write rows and commit them as the next version; None if there were none, which commits nothing.

        ``replace`` makes them the whole table, ``append`` adds them, ``upsert`` replaces the partitions that they
        have, and ``fail`` is refused when the table exists.  ``metrics`` are aggregates over the rows, counted while
        they are written.  If another load commits first, this one raises an error and its rows stay out.
        """
        if mode not in (REPLACE, APPEND, FAIL, UPSERT):
            raise ValueError(f"unknown load mode '{mode}'")
        before = self.version()
        if mode == FAIL and before:
            raise FileExistsError(f"the table {self.path} exists, with version {before.number}")
        load, counts = f"load={uuid.uuid4().hex}", Observation()
        observed = rows.select(*self.schema.fieldNames()).observe(
            counts, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in (metrics or {}).items()]
        )
        observed.write.partitionBy(self.partition).parquet(join_path(self.path, "rows", load))
        found = dict(counts.get)
        if not found.get("rows"):
            return None
        folders = [f"{load}/{name}" for name in self._list("rows", load) if "=" in name]
        kept: list[str] = []
        if before and mode in (APPEND, UPSERT):
            new = {f.split("/")[1] for f in folders} if mode == UPSERT else set()
            kept = [f for f in before.folders if f.split("/")[1] not in new]
        version = Version(before.number + 1 if before else 1, mode, found.pop("rows"), found, (*kept, *folders))
        self._commit(version)
        return version

    def _commit(self, version: Version) -> None:
        """Write the manifest under another name, then rename it, which fails if the version exists."""
        target = self._path(join_path(self.path, "versions", f"{version.number:010d}.json"))
        draft = self._path(join_path(self.path, "versions", f"{uuid.uuid4().hex}.draft"))
        text = json.dumps({"mode": version.mode, "rows": version.rows, "metrics": version.metrics, "folders": version.folders})
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        options = self.spark.sparkContext._gateway.new_array(self._options.Rename, 0)
        try:
            self._context.rename(draft, target, options)
        except Py4JJavaError as error:
            self._files.delete(draft, False)
            raise RuntimeError(f"version {version.number} of {self.path} was not committed") from error

    def row_counts(self) -> DataFrame:
        """Rows that reading each version gives now: ``version`` and ``table_rows``.  Every folder is read once."""
        listed = [(n, folder) for n in self.versions() for folder in self.version(n).folders]
        rows = self._read_folders(sorted({folder for _, folder in listed}))
        folder = F.concat(F.lit("load="), "load", F.lit(f"/{self.partition}="), F.coalesce(F.col(self.partition).cast("string"), F.lit(NULL_PARTITION)))
        counts = rows.groupBy("load", self.partition).count().select(folder.alias("folder"), "count")
        pairs = self.spark.createDataFrame(listed, "version int, folder string")
        return pairs.join(counts, "folder", "left").groupBy("version").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("table_rows"))
