"""Archives are read back exactly, and the pipeline's stages take effect."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import corpus_pipeline
from hoopla.llm import archives
from tests.conftest import data_dir
from tests.llm.samples import sentence


def test_archives_round_trip(spark):
    long = "é" * 60
    sources = [None, "", "small", "small", long, long, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 5, "\r\n\r\n" + "x" * 200_000, long]
    urls = ["http://B.example.org/x?y#z", None, "null", '"q"', "http://a.example.org/", "http://a.example.org/", "no url", "http://a.b/\n", "http://c/"]
    rows = [(i, u, s, "odd") for i, (u, s) in enumerate(zip(urls, sources, strict=True))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "web")
    archives.write_archives(pages, folder)
    got = {r["page_id"]: r for r in archives.read_archives(spark, folder).collect()}
    assert len(got) == len(sources)
    for i, source in enumerate(sources):
        raw = (source or "").encode()
        first = sources.index(source) if len(raw) >= 100 else i
        row = got[i]
        assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (urls[i], len(raw), hashlib.sha256(raw).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert row["payload"] == (raw if first == i else None)
    assert [r["page_id"] for r in archives.find_captures(spark, folder, "http://a.example.org/")] == [4, 5]
    assert archives.find_captures(spark, folder, "http://nowhere.example.org/") == []


def test_pipeline_keeps_columns_and_only_clean_distinct_documents(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "docs")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        kept = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= left, name
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        left = set(kept)
    assert len(left) > 100


def test_dropping_stages_decide_by_row_whatever_the_ids(spark):
    rng = random.Random(4)
    a, b, c, d, item = (sentence(rng, 40) for _ in range(5))
    root = tempfile.mkdtemp(prefix="items-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    # Repeated rows, ids shared by different texts, and missing ids.
    rows = [(7, a), (7, a), (7, a), (3, b), (5, b), (5, c), (None, c), (None, d), (None, d), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert kept.columns == docs.columns
    want = [(7, a), (3, b), (5, c), (None, d), (9, None), (None, None)]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))

    rows = [(1, a), (1, f"{b} {item}"), (None, item), (None, c), (2, item), (2, item), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(1, a), (None, c), (None, None)]))
