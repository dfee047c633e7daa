"""Near-duplicate documents: a Jaccard join on five-word shingles along chosen paths.

Documents with the same set of shingles form one class, and the join runs on classes.  Each class samples tokens
of its set with min-wise hashes.  A run of the join splits all classes by one sampled token; classes that share it
meet in a bucket.  Large buckets are split again by further tokens that the bucket chooses at random, small ones are
compared pair by pair.  Runs repeat until a pair at the least similarity is found with the target chance.

The buckets compare short samples only and yield groups of likely duplicates.  Within each group all sets are then
compared in full, in blocks, so the links returned are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopla.llm.key_filter import KeyFilter
from hoopla.llm.word_arrays import Words, batch_words, map_texts, mix, shingles
from hoopla.operators.graph import connected_components
from hoopla.session import checkpoint_root

SIMILARITY = 0.8
TARGET_RECALL = 0.99
#: Tokens sampled of each set.
SAMPLES = 64
#: Buckets with more classes are split again, at most so often.
LARGE_BUCKET = 500
MAX_SPLITS = 3
#: Sets, and shingles of sets, in one block; larger buckets and groups are compared block by block.
BLOCK = 1_000
BLOCK_SHINGLES = 2_000_000
#: Bytes of rows that are compared in one call, unless a single group has more.
CALL_BYTES = 64 << 20

_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def path_chance(similarity: float, splits: int) -> float:
    """Chance that two sets of this similarity still share a bucket after so many random splits."""
    chance = 1.0
    for _ in range(splits):
        chance = 1 - math.exp(-chance)
    return similarity * chance


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair is found with chance ``recall``, even if all its buckets had to be split."""
    return math.ceil(math.log(1 - recall) / math.log(1 - path_chance(similarity, MAX_SPLITS)))


def distinct_shingles(words: Words) -> Words:
    """Each text's shingles once, in order of their hashes."""
    found = shingles(words)
    owner = np.repeat(np.arange(len(found.counts)), found.counts)
    order = np.lexsort((found.hashes, owner))
    hashes = found.hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    first = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(found.counts)))]).astype(np.int64)
    return Words(first, hashes[new], found.at[order][new])


def set_ids(sets: Words) -> list[bytes | None]:
    """128-bit id of each set, equal for equal sets; null for empty ones."""
    filled = sets.counts > 0
    out = np.zeros((len(filled), 2), np.uint64)
    if filled.any():
        first = sets.first[:-1][filled]
        out[filled, 0] = np.add.reduceat(sets.hashes, first)
        out[filled, 1] = np.add.reduceat(mix(sets.hashes + np.uint64(1)), first)
    return [row.tobytes() if f else None for row, f in zip(out, filled, strict=True)]


def sample_tokens(sets: Words) -> np.ndarray:
    """Min-wise samples: one row per non-empty set, one column per hash function."""
    first = sets.first[:-1][sets.counts > 0]
    out = np.empty((len(first), SAMPLES), np.uint64)
    for i, factor in enumerate(_MULTIPLIERS if len(first) else ()):
        with np.errstate(over="ignore"):
            out[:, i] = np.minimum.reduceat(sets.hashes * factor, first)
    return out


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest connected item of each of ``n`` items."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def map_groups(
    rows: DataFrame, group: str, compute: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, size: int = 4_000
) -> DataFrame:
    """Run ``compute`` on whole groups of rows, many small groups per call.

    It gets the rows and the group number of each.  Groups have to be of bounded size.  A call gets about ``size``
    rows or :data:`CALL_BYTES`, whichever is less.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            step = max(1, min(size, batch.num_rows * CALL_BYTES // (4 * batch.nbytes + 1)))
            for low in range(0, batch.num_rows, step):
                held.append(batch.slice(low, step))
                if sum(b.num_rows for b in held) < size and sum(b.nbytes for b in held) < CALL_BYTES:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table[group].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1], "left"))
                if cut:
                    yield from compute(table.slice(0, cut), _numbers(keys[:cut])).to_batches()
                held = table.slice(cut).to_batches()
        if held and sum(b.num_rows for b in held):
            table = pa.Table.from_batches(held).combine_chunks()
            yield from compute(table, _numbers(table[group].to_numpy())).to_batches()

    return rows.repartition(F.col(group)).sortWithinPartitions(group).mapInArrow(run, schema)


def _numbers(keys: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(0, keys[1:] != keys[:-1]))


def in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Split groups into so many blocks that any two members still meet in one ``part``.

    Members are dealt into blocks by their hash, and each pair of blocks is a part.  ``block`` and ``other`` name
    the blocks of a part, so that pairs within a block can be counted once.
    """
    blocks = F.ceil(blocks).cast("int")
    mine = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    dealt = rows.withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("block", F.least("mine", "theirs")).withColumn("other", F.greatest("mine", "theirs"))
    return dealt.withColumn("part", F.xxhash64(group, "block", "other")).drop("theirs")


def describe_sets(documents: DataFrame, key: str, text: str, runs: int) -> DataFrame:
    """Per document the id and size of its set, and the first bucket of every run and the token samples of the set."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = distinct_shingles(batch_words(batch.column(1)))
        ids = set_ids(sets)
        tokens = sample_tokens(sets)
        with np.errstate(over="ignore"):
            buckets = mix(tokens[:, :runs] + np.arange(runs, dtype=np.uint64)).view(np.int64)
        row = np.cumsum([i is not None for i in ids]) - 1
        columns = [
            batch.column(0),
            pa.array(ids, pa.binary()),
            pa.array(sets.counts, pa.int64()),
            pa.array([None if i is None else buckets[r] for i, r in zip(ids, row, strict=True)], pa.list_(pa.int64())),
            pa.array(
                [None if i is None else t.tobytes() for i, t in zip(ids, (tokens >> np.uint64(48)).astype(np.uint16)[row] if len(tokens) else ids, strict=True)],
                pa.binary(),
            ),
        ]
        return pa.RecordBatch.from_arrays(columns, ["key", "set_id", "size", "buckets", "samples"])

    return map_texts(rows, "text", compute, "set_id binary, size bigint, buckets array<bigint>, samples binary")


def split_buckets(members: DataFrame) -> DataFrame:
    """Split large buckets again by tokens that each bucket chooses; small ones pass as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 20_000):
                yield _split(batch.slice(low, 20_000))

    columns = members.select("bucket", "members", "set_id", "samples")
    return columns.mapInArrow(run, "bucket bigint, split boolean, members bigint, set_id binary, samples binary")


def _split(batch: pa.RecordBatch) -> pa.RecordBatch:
    bucket = batch.column(0).to_numpy().view(np.uint64)
    members = batch.column(1).to_numpy()
    splits = np.where(members > LARGE_BUCKET, np.minimum(MAX_SPLITS, np.ceil(np.log2(np.maximum(members, 1) / LARGE_BUCKET))), 0)
    samples = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint16).reshape(-1, SAMPLES)
    row, chance = np.arange(len(bucket)), np.uint64(int(2**64 / (SIMILARITY * SAMPLES)))
    ready = [(row[splits == 0], bucket[splits == 0])]
    row, bucket = row[splits > 0], bucket[splits > 0]
    for level in range(1, MAX_SPLITS + 1):
        at, token = np.nonzero(mix(bucket[:, None] ^ _MULTIPLIERS[None, :]) < chance)
        with np.errstate(over="ignore"):
            bucket = mix(bucket[at] + _MULTIPLIERS[token] * (samples[row[at], token].astype(np.uint64) + np.uint64(1)))
        row = row[at]
        done = splits[row] <= level
        ready.append((row[done], bucket[done]))
        row, bucket = row[~done], bucket[~done]
    rows, buckets = np.concatenate([r for r, _ in ready]), np.concatenate([b for _, b in ready])
    kept = batch.take(pa.array(rows))
    columns = [pa.array(buckets.view(np.int64)), pa.array(splits[rows] > 0), *kept.columns[1:]]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "split", "members", "set_id", "samples"])


def _alike(table: pa.Table, group: np.ndarray) -> pa.Table:
    """Compare the samples of all pairs within a bucket; link each set to the smallest one it is connected to."""
    samples = np.frombuffer(b"".join(table["samples"].to_pylist()), np.uint16).reshape(-1, SAMPLES)
    least = SAMPLES * (SIMILARITY - 3.5 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SAMPLES))
    left, right = [], []
    for apart in range(1, int(np.bincount(group).max())):
        at = np.flatnonzero(group[apart:] == group[:-apart])
        at = at[(samples[at] == samples[at + apart]).sum(1) >= least]
        left.append(at)
        right.append(at + apart)
    none = np.zeros(0, np.int64)
    root = local_components(len(group), np.concatenate([none, *left]), np.concatenate([none, *right]))
    moved = pa.array(np.flatnonzero(root != np.arange(len(root))))
    ids = table["set_id"].combine_chunks()
    return pa.table({"a": ids.take(moved), "b": ids.take(pa.array(root)).take(moved)})


def _exact(table: pa.Table, group: np.ndarray) -> pa.Table:
    """Jaccard similarity of all pairs within a part, from the number of shingles that they share."""
    sets = table["shingles"].combine_chunks()
    flat, ends = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
    mine, same_block = table["mine"].to_numpy(), table["block"].to_numpy() == table["other"].to_numpy()
    copies = table["copies"].to_numpy()
    links, root = np.zeros(len(group), np.int64), np.arange(len(group))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    for low, high in zip(starts, np.append(starts[1:], len(group)), strict=True):
        if high - low < 2:
            continue
        sizes = np.diff(ends[low : high + 1])
        _, token, times = np.unique(flat[ends[low] : ends[high]], return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(high - low), sizes)
        common = times > 1
        column, keep = np.cumsum(common) - 1, common[token]
        column, owner = column[token[keep]], owner[keep]
        shared = np.zeros((high - low, high - low), np.float32)
        for begin in range(0, int(common.sum()), 8192):
            part = (column >= begin) & (column < begin + 8192)
            held = np.zeros((high - low, 8192), np.float32)
            held[owner[part], column[part] - begin] = 1
            shared += held @ held.T
        linked = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if not same_block[low]:
            linked &= mine[low:high, None] != mine[None, low:high]
        links[low:high] = linked @ copies[low:high]
        root[low:high] = low + local_components(high - low, *np.nonzero(linked))
    ids = table["set_id"].combine_chunks()
    return pa.table({"set_id": ids, "links": pa.array(links), "root": ids.take(pa.array(root))})


def link_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

    Returns one row per document: ``key``, ``class_id`` (the smallest key among all documents it is linked to,
    directly or through others) and ``n_links`` (documents it is linked to directly, copies included).  Words are
    lower-cased runs of letters and digits; a text of fewer than five words has one shingle.  Null texts and texts
    without words are linked to nothing.  Rows that repeat a key count as documents of their own.
    """
    checkpoint_root(documents.sparkSession)
    described = describe_sets(documents, key, text, runs_needed(SIMILARITY, TARGET_RECALL)).checkpoint()
    classes = described.where("set_id is not null").groupBy("set_id")
    classes = classes.agg(
        F.min("key").alias("first_key"), F.count("*").alias("copies"), F.min("size").alias("size"), F.min("buckets").alias("buckets"), F.min("samples").alias("samples")
    ).checkpoint()

    met = classes.select("set_id", F.explode("buckets").alias("bucket"))
    # Counts are materialised before they are joined, so that Spark can split a hot bucket's or group's join.
    shared = met.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    members = met.join(shared, "bucket").join(classes.select("set_id", "samples"), "set_id")
    buckets = split_buckets(members)
    parts = buckets.where("not split").drop("split")
    again = buckets.where("split").drop("split", "members").checkpoint()
    sizes = again.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    parts = parts.unionByName(again.join(sizes, "bucket"))
    likely = map_groups(in_blocks(parts, "bucket", F.col("members") / BLOCK), "part", _alike, "a binary, b binary")
    groups = connected_components(likely.distinct(), "a", "b").withColumnRenamed("node", "set_id").checkpoint()

    candidates = groups.join(classes.select("set_id", "first_key", "copies", "size"), "set_id").checkpoint()
    blocks = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    sizes = candidates.groupBy("component").agg(blocks.alias("blocks")).checkpoint()
    candidates = candidates.drop("size").join(sizes, "component")
    compared = map_groups(
        in_blocks(candidates.join(_full_sets(documents, candidates, key, text), "set_id"), "component", F.col("blocks")),
        "part", _exact, "set_id binary, links bigint, root binary", size=BLOCK,
    ).checkpoint()
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = connected_components(compared.where("set_id <> root"), "set_id", "root").withColumnRenamed("node", "set_id")
    found = classes.select("set_id", "first_key", "copies").join(links, "set_id", "left").join(linked, "set_id", "left")
    found = found.withColumn("component", F.coalesce("component", "set_id")).checkpoint()
    named = found.groupBy("component").agg(F.min("first_key").alias("class_id")).checkpoint()
    found = found.join(named, "component").select(
        "set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return described.select("key", "set_id").join(found, "set_id", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def _full_sets(documents: DataFrame, candidates: DataFrame, key: str, text: str) -> DataFrame:
    """All shingles of the candidates' sets, taken from the first document of each."""
    wanted = documents.sparkSession.sparkContext.broadcast(
        KeyFilter.of(candidates.select(F.xxhash64("first_key").alias("hash")), "hash")
    )
    rows = documents.select(F.xxhash64(key).alias("hash"), F.col(text).alias("text"))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        chosen = np.flatnonzero(wanted.value.may_hold(batch.column(0).to_numpy()))
        if not len(chosen):
            return None
        sets = distinct_shingles(batch_words(batch.column(1).take(pa.array(chosen))))
        lists = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.hashes.view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(set_ids(sets), pa.binary()), lists], ["set_id", "shingles"])

    return map_texts(rows, "text", compute, "set_id binary, shingles array<bigint>").dropDuplicates(["set_id"])
