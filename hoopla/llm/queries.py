"""Jobs over the corpus tables: each takes ``(spark, root)`` and reads whole tables below ``root``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopla.llm import (
    archives, bpe, contamination, hard_negatives, languages, licenses, middle_infill, near_duplicates, quality, repetition,
    secrets, url_rules, web_pages,
)
from hoopla.session import checkpoint_root, join_path

#: File name of the word vocabulary in the tokenizer folder.
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word vocabulary, in ``folder`` or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def key_remainder(key: str, parts: int) -> Column:
    """Deals keys into ``parts`` by the CRC-32 of their text, to hold rows out of training."""
    return F.crc32(F.col(key).cast("string")) % parts


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, notices and labels of every document."""
    return licenses.license_summary(licenses.scan_licenses(read_table(spark, root, "documents")))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to tokens, decode them again, and return digests of both."""
    path = word_vocabulary()
    encoded = bpe.encode_texts(read_table(spark, root, "documents"), path)
    return bpe.decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document and whether it passes the quality rules."""
    return repetition.judge_repetition(repetition.measure_repetition(read_table(spark, root, "documents")))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.filter_urls(read_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = key_remainder("doc_id", 4) == 2
    model = quality.train_quality(documents, labels, usable=~held_out)
    return quality.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents that name theirs."""
    documents = read_table(spark, root, "documents")
    held_out = key_remainder("doc_id", 3) == 1
    model = languages.train_languages(documents, ~held_out)
    return languages.detect_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages")
    texts = web_pages.extract_pages(pages.withColumn("page", F.struct("page_id", "url")), key="page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, read the archives back and describe each record."""
    folder = join_path(checkpoint_root(spark), f"archives-{uuid.uuid4().hex}")
    archives.write_archives(read_table(spark, root, "pages"), folder)
    return archives.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.link_near_duplicates(read_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose text it holds."""
    documents, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return contamination.find_contamination(documents, items)


#: Kinds of secrets that are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def _span_list(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the main kinds, and the places of all."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    counts = [F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in COUNTED_SECRETS]
    digest = F.sha2(_span_list(_of_kinds(*COUNTED_SECRETS)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"))


def infill_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Turn every document into its fill-in-the-middle form, restore it again, and return digests of both."""
    made = middle_infill.make_infill(read_table(spark, root, "documents"))
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    restored = middle_infill.restore_texts(made.withColumn("document", F.struct(*kept)), key="document")
    return restored.select("document.*", F.col("text_sha256").alias("restored_sha256"))


def hard_negative_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector; the labels of every seventh are shifted first, as mislabelled data."""
    rows = read_table(spark, root, "embeddings").select(
        "vec_id", "embedding", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    )
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
