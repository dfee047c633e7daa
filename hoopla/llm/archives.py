"""Web archives with a two-level capture index.

Pages become WARC records, each a gzip member of its own, so a record can be read by its byte range.  A payload
that another page already brought is stored as a revisit of that page.  The index sorts captures by URL key (the
host reversed, so that a domain's pages stand together) into compressed blocks; a sparse directory holds only the
first key of every block.  A look-up searches the directory, then one block, then reads one range.

Tasks write archive files below a folder that all executors share.  Only files named by the committed capture
table count: what a lost or repeated task attempt left behind is never read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.session import checkpoint_root

#: Shorter payloads are always stored, since a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
CAPTURES_PER_BLOCK = 3000
ARCHIVE_BYTES = 1 << 30

_CAPTURE = "url_key string, page_id bigint, archive string, start bigint, length bigint"
_RECORD = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary"
)
_URL = re.compile(r"(?s).*?://(?:[^/?#@]*@)?([^/?#]*)(.*)")
_PLAIN = re.compile(r"[!#-~][!-~]*")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels in reverse order, then path and query in lower case."""
    found = _URL.fullmatch(url or "")
    if not found:
        return (url or "").lower()
    host = re.sub(r":\d+$", "", found[1].lower())
    rest = found[2].partition("#")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest if rest.startswith("/") else "/" + rest)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else "file://" + folder)


def _header(url: str | None) -> str:
    """A URL as a header value; one with characters that a header can't hold, or none, is written as JSON."""
    return url if url and url != "null" and _PLAIN.fullmatch(url) else json.dumps(url)


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit that leaves its payload out."""
    status = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = status.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {_header(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The fields of one compressed record; size and digest of a stored payload are computed anew."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    status, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    stored, target = fields["WARC-Type"] == "response", fields["WARC-Target-URI"]
    return {
        "page_id": number("WARC-Record-ID"),
        "url": json.loads(target) if target == "null" or target.startswith('"') else target,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", status)[1]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][7:],
        "payload": payload if stored else None,
    }


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", source: str = "html") -> None:
    """Write one record per page below ``folder``, with the capture table, the index blocks and their directory.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest key is stored and the others
    revisit it; equal keys with equal payloads are all stored.  A null source is an empty payload.  Other columns
    are not read.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(source), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    stored = F.octet_length("payload") >= MIN_REVISIT_BYTES
    # Only payloads that occur twice are looked up, and they are stored first, so that Spark can split the join of a
    # payload that most pages share.
    checkpoint_root(spark)
    firsts = rows.where(stored).groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
    firsts = firsts.where("pages > 1").drop("pages").checkpoint()
    records = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first_page") < F.col("page_id"), F.col("first_page")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        name, sink, at = "", None, 0
        try:
            for batch in batches:
                captures = []
                for row in (r for low in range(0, batch.num_rows, 100) for r in batch.slice(low, 100).to_pylist()):
                    if sink is None or at > ARCHIVE_BYTES:
                        if sink is not None:
                            sink.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        files.create_dir(posixpath.join(root, "archives"), recursive=True)
                        sink = files.open_output_stream(posixpath.join(root, "archives", name), compression=None)
                    record = make_record(row["page_id"], row["url"], row["payload"].encode(), row["digest"], row["refers_to"])
                    sink.write(record)
                    captures.append((url_key(row["url"]), row["page_id"], name, at, len(record)))
                    at += len(record)
                yield _batch(captures, ["url_key", "page_id", "archive", "start", "length"])
        finally:
            if sink is not None:
                sink.close()

    records.mapInArrow(write, _CAPTURE).write.mode("errorifexists").parquet(f"{folder}/captures")
    _write_index(spark.read.parquet(f"{folder}/captures"), folder)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"url_key": pa.string(), "archive": pa.string(), "first_key": pa.string(), "block": pa.string(), "lines": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    arrays = [pa.array(list(c), kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def _write_index(captures: DataFrame, folder: str) -> None:
    """Sort the captures by URL key into compressed blocks and write the directory of their first keys."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[list] = []

        def block() -> pa.RecordBatch:
            packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            return _batch([(lines[0][0], uuid.uuid4().hex, packed)], ["first_key", "block", "lines"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines.append(list(row))
                if len(lines) == CAPTURES_PER_BLOCK:
                    yield block()
                    lines = []
        if lines:
            yield block()

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(pack, "first_key string, block string, lines binary").write.parquet(f"{folder}/blocks")
    blocks = captures.sparkSession.read.parquet(f"{folder}/blocks")
    blocks.select("first_key", "block").write.parquet(f"{folder}/directory")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives below ``folder``, found through the index and read by their byte ranges.

    Returns page, URL, record type, the page that a revisit refers to, size and digest of the full payload, and
    the payload itself (null for revisits).
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                lines = [json.loads(x) for x in zlib.decompress(packed).decode().split("\n")]
                yield _batch([tuple(x) for x in lines], ["url_key", "page_id", "archive", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        name, source = None, None
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for part in (batch.slice(low, 500) for low in range(0, batch.num_rows, 500)):
                records = []
                for archive, start, length in zip(*(part.column(i).to_pylist() for i in range(3)), strict=True):
                    if archive != name:
                        name, source = archive, files.open_input_file(posixpath.join(root, "archives", archive))
                    records.append(parse_record(source.read_at(length, start)))
                yield pa.RecordBatch.from_pylist(records, schema)

    captures = spark.read.parquet(f"{folder}/blocks").select("lines").mapInArrow(unpack, _CAPTURE)
    in_order = captures.select("archive", "start", "length").repartitionByRange("archive", "start")
    return in_order.sortWithinPartitions("archive", "start").mapInArrow(read, _RECORD)


def find_captures(spark: SparkSession, folder: str, url: str) -> list[dict]:
    """All records of one URL: a search in the directory, one in the blocks that can hold it, and range reads.

    The directory has one key per block of thousands of captures, and only that table is read as a whole.
    """
    key = url_key(url)
    directory = sorted(map(tuple, spark.read.parquet(f"{folder}/directory").toArrow().to_pandas().itertuples(index=False)))
    firsts = [first for first, _ in directory]
    near = directory[max(0, bisect.bisect_left(firsts, key) - 1) : bisect.bisect_right(firsts, key)]
    blocks = spark.read.parquet(f"{folder}/blocks").where(F.col("block").isin([b for _, b in near]))
    files, root = _open_folder(folder)
    found = []
    for row in blocks.select("lines").toLocalIterator():
        lines = [json.loads(x) for x in zlib.decompress(row["lines"]).decode().split("\n")]
        at = bisect.bisect_left(lines, [key])
        while at < len(lines) and lines[at][0] == key:
            _, _, archive, start, length = lines[at]
            with files.open_input_file(posixpath.join(root, "archives", archive)) as source:
                found.append(parse_record(source.read_at(length, start)))
            at += 1
    return sorted(found, key=lambda r: r["page_id"])
