"""Benchmark decontamination: find documents that hold the text of test items, even with its parts reordered.

Documents and items that share runs of five words are joined on them.  Each pair is then compared by greedy string
tiling: the longest common runs are marked first and never overlap, and hashes of sliding windows find them.  A
document is contaminated by an item when the tiles cover enough of the item's words.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopla.llm.key_filter import KeyFilter
from hoopla.llm.word_arrays import WORDS_PER_SHINGLE, Words, batch_words, map_texts, shingles
from hoopla.session import checkpoint_root

#: Share of an item's words that tiles have to cover.
MIN_COVERED = 0.5

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


def tile(item: list[int], text: list[int], least: int = WORDS_PER_SHINGLE) -> list[tuple[int, int, int]]:
    """Greedy tiles of two word lists: (place in item, place in text, words), longest first.

    ``None`` in the text ends a run.  Windows of the current size are hashed on both sides; when a match turns out
    much longer than the window, the search starts over with that size, else the window halves.
    """
    free_item, free_text = [True] * len(item), [w is not None for w in text]
    tiles: list[tuple[int, int, int]] = []
    least = max(1, min(least, len(item)))
    size = max(least, min(len(item), 32))
    while True:
        found = _common_runs(item, text, free_item, free_text, size)
        if found and found[0][0] > 2 * size:
            size = found[0][0]
            continue
        for length, i, j in found:
            if all(free_item[i : i + length]) and all(free_text[j : j + length]):
                free_item[i : i + length] = free_text[j : j + length] = [False] * length
                tiles.append((i, j, length))
            else:  # part of it was just taken; what is left is found again
                found = None
                break
        if found is None:
            continue
        if size == least:
            return tiles
        size = max(least, size // 2)


def _windows(words: list[int], free: list[bool], size: int) -> list[tuple[int, int]]:
    """Hash of each window of free words, with its place."""
    out, value, run, drop = [], 0, 0, pow(_BASE, size, _MODULUS)
    for at, word in enumerate(words):
        if not free[at]:
            value = run = 0
            continue
        value, run = (value * _BASE + word) % _MODULUS, run + 1
        if run > size:
            value = (value - words[at - size] * drop) % _MODULUS
        if run >= size:
            out.append((value, at - size + 1))
    return out


def _common_runs(item: list[int], text: list[int], free_item: list[bool], free_text: list[bool], size: int) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``size`` free words, longest first: (words, place in item, place in text)."""
    places: dict[int, list[int]] = defaultdict(list)
    for value, at in _windows(item, free_item, size):
        places[value].append(at)
    found = []
    for value, j in _windows(text, free_text, size):
        for i in places.get(value, ()):
            if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                continue  # part of a run that began earlier
            n = 0
            while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                n += 1
            if n >= size:
                found.append((n, i, j))
    return sorted(found, key=lambda m: (-m[0], m[1], m[2]))


def _seeds_needed(seeds: np.ndarray, words: int, min_covered: float) -> int:
    """Fewest distinct seeds that tiles covering enough of an item can hold.

    A tile of five or more words has a seed for every five of them at least; seeds that repeat in the item count
    as often as they occur, the most frequent ones first.
    """
    times = np.sort(np.unique(seeds, return_counts=True)[1])[::-1]
    places = min(len(seeds), max(1, math.ceil(words * min_covered / WORDS_PER_SHINGLE - 1e-9)))
    return int(np.searchsorted(np.cumsum(times), places)) + 1


def _item_words(items: DataFrame, key: str, text: str, min_covered: float) -> DataFrame:
    """Word hashes and distinct five-word runs of each test item that has words, and how many runs a match needs."""

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch_words(batch.column(1))
        runs = shingles(words)
        needed = [
            _seeds_needed(runs.hashes[a:b], n, min_covered) if n else 0
            for a, b, n in zip(runs.first, runs.first[1:], words.counts.tolist(), strict=False)
        ]
        lists = [
            pa.ListArray.from_arrays(pa.array(w.first, pa.int32()), pa.array(w.hashes.view(np.int64))) for w in (words, runs)
        ]
        columns = [batch.column(0), *lists, pa.array(needed, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["item", "item_words", "seeds", "needed"])

    rows = items.select(F.col(key).alias("item"), F.col(text).alias("text"))
    kind = rows.schema["item"].dataType.simpleString()
    words = map_texts(rows, "text", compute, f"item {kind}, item_words array<bigint>, seeds array<bigint>, needed int")
    return words.where(F.size("item_words") > 0).withColumn("seeds", F.array_distinct("seeds")).distinct()


def _short_runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and seed of each run of ``width`` words, hashed like the only seed of an item of that length."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    start = np.flatnonzero(left >= width)
    inside = (start[:, None] + np.arange(width)).ravel()
    runs = Words(np.arange(len(start) + 1) * width, words.hashes[inside], words.at[inside])
    return start, shingles(runs).hashes


def _matching_runs(documents: DataFrame, seeds: DataFrame, key: str, text: str, short: list[int]) -> DataFrame:
    """Per document that can share a seed with an item: the words inside such seeds, their places, and the seeds.

    ``short`` lists the numbers of words, below five, that items have.
    """
    known = documents.sparkSession.sparkContext.broadcast(KeyFilter.of(seeds, "seed"))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = batch_words(batch.column(1))
        runs = shingles(words)
        hits = np.flatnonzero(known.value.may_hold(runs.hashes))
        text = np.searchsorted(runs.first, hits, "right") - 1
        start, found = hits - runs.first[text] + words.first[text], runs.hashes[hits]
        end = np.minimum(start + WORDS_PER_SHINGLE, words.first[text + 1])
        for width in short:
            places, hashes = _short_runs(words, width)
            held = known.value.may_hold(hashes)
            start, found = np.append(start, places[held]), np.append(found, hashes[held])
            end = np.append(end, places[held] + width)
        if not len(start):
            return None
        order = np.argsort(start, kind="stable")
        start, end, found = start[order], end[order], found[order]
        text = np.searchsorted(words.first, start, "right") - 1
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(depth, start, 1)
        np.add.at(depth, end, -1)
        inside = np.flatnonzero(np.cumsum(depth[:-1]) > 0)
        used = np.unique(text)
        cut = lambda places, first: pa.array(
            np.append(np.searchsorted(places, first[used]), len(places)), pa.int32()
        )
        owner = np.searchsorted(words.first, inside, "right") - 1
        columns = [
            batch.column(0).take(pa.array(used)),
            pa.ListArray.from_arrays(cut(inside, words.first), pa.array(words.hashes[inside].view(np.int64))),
            pa.ListArray.from_arrays(cut(inside, words.first), pa.array(inside - words.first[owner])),
            pa.ListArray.from_arrays(cut(start, words.first), pa.array(found.view(np.int64))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["key", "words", "places", "seeds"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = "words array<bigint>, places array<bigint>, seeds array<bigint>"
    return map_texts(rows, "text", compute, schema).withColumn("row", F.expr("uuid()"))


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_covered: float = MIN_COVERED,
) -> DataFrame:
    """Pairs of a document and a test item whose words it holds.

    Returns ``key``, ``item_key``, ``covered`` (share of the item's words inside tiles) and ``tiles`` (word places
    in item and document, and words, of each tile).  Documents without a contaminating item have no row.  Words are
    lower-cased runs of letters and digits; an item of fewer than five words has to occur as a whole, anywhere in the document.  Null and
    empty texts match nothing, and repeated rows of either table give equal pairs once.
    """
    checkpoint_root(documents.sparkSession)
    words = _item_words(items, item_key, item_text, min_covered).checkpoint()
    # A pair needs at least ``needed`` common seeds, so one of the item's rarest seeds must be among them: common
    # phrases never bring documents and items together on their own.
    seeds = words.select("item", "item_words", "needed", F.size("seeds").alias("n"), F.explode("seeds").alias("seed"))
    items_with = seeds.groupBy("seed").agg(F.count("*").alias("items"))
    rarest = Window.partitionBy("item", "item_words").orderBy("items", "seed")
    index = seeds.join(items_with, "seed").withColumn("place", F.row_number().over(rarest))
    index = index.where(F.col("place") <= F.col("n") - F.col("needed") + 1).select("seed", "item", "item_words")

    lengths = words.select(F.size("item_words").alias("n")).where(F.col("n") < WORDS_PER_SHINGLE).distinct()
    runs = _matching_runs(documents, seeds, key, text, sorted(r["n"] for r in lengths.collect())).checkpoint()
    pairs = runs.select("row", F.explode(F.array_distinct("seeds")).alias("seed")).join(index, "seed")
    pairs = pairs.select("row", "item", "item_words").distinct().join(runs.drop("seeds"), "row")
    tile_type = pa.list_(pa.struct([("item_word", pa.int64()), ("word", pa.int64()), ("words", pa.int64())]))

    def compare(batches):
        for batch in batches:
            for part in (batch.slice(low, 500) for low in range(0, batch.num_rows, 500)):
                covered, tiles = [], []
                for item, mine, places in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                    broken, at = [], []
                    for word, place in zip(mine, places, strict=True):
                        if at and place != at[-1] + 1:  # the places in between match no item
                            broken.append(None)
                            at.append(None)
                        broken.append(word)
                        at.append(place)
                    found = tile(item, broken)
                    covered.append(sum(n for _, _, n in found) / len(item))
                    tiles.append([{"item_word": i, "word": at[j], "words": n} for i, j, n in found])
                columns = [part.column(0), part.column(1), pa.array(covered, pa.float64()), pa.array(tiles, tile_type)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "item", "covered", "tiles"])

    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema}
    schema = f"key {kinds['key']}, item {kinds['item']}, covered double, tiles array<struct<item_word:bigint,word:bigint,words:bigint>>"
    found = pairs.select("key", "item", "item_words", "words", "places").mapInArrow(compare, schema)
    found = found.where(F.col("covered") >= min_covered).distinct()
    return found.withColumnRenamed("item", item_key).withColumnRenamed("key", key)
