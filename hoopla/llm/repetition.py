"""Quality rules from repeated passages within a text.

The words of a batch of texts share one suffix array.  Longest-common-prefix values of neighbouring suffixes
give, for every word, the longest passage starting there that the same text holds elsewhere; the spans of these
maximal repeats are united per text.  A text fails when the repeats cover too much of it or one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import VISIBLE, Words, batch_words, map_texts, mix, text_buffer

#: A passage of so many words that stands in a text twice counts as a repeat.
REPEAT_WORDS = 5
#: A text fails with fewer words, or with a larger percentage of its words in repeats.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A text fails with a single repeat of more words than this.
MAX_REPEAT_WORDS = 100

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, the number of words of the longest run from it that its text holds at another place too.

    Prefix doubling: after round ``k`` equal ranks mean equal runs of ``2**k`` words.  Only suffixes whose rank
    is not yet their own are sorted again, and the ranks of all rounds together give common prefix lengths.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    _, ids = np.unique(mix(words.hashes ^ mix(owner + np.uint64(1))), return_inverse=True)
    sizes = np.bincount(ids)
    rank = (np.cumsum(sizes) - sizes)[ids]
    rounds = [rank.astype(np.int32)]
    shared = np.flatnonzero(sizes[ids] > 1)
    step = 1
    while len(shared):
        behind = shared + step
        second = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        keys = rank[shared] * np.int64(n + 1) + second
        order = np.argsort(keys, kind="stable")
        at, keys = shared[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        old = rank[at]
        group = np.append(True, old[1:] != old[:-1])
        places = np.arange(len(at))
        first = np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(group, places, 0))
        rank = rank.copy()
        rank[at] = old + first
        rounds.append(rank.astype(np.int32))
        alone = new & np.append(new[1:], True)
        shared = np.sort(at[~alone])
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n + 1, np.int64)
    live = np.flatnonzero(rounds[0][left] == rounds[0][right])
    left, right = left[live], right[live]
    for k in range(len(rounds) - 1, -1, -1):
        inside = (left < n) & (right < n)
        equal = inside & (rounds[k][np.minimum(left, n - 1)] == rounds[k][np.minimum(right, n - 1)])
        length = np.where(equal, 1 << k, 0)
        common[live + 1] += length
        left, right = left + length, right + length
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(common[:-1], common[1:])
    return longest


def repeated_spans(words: Words, least: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the united repeats of at least ``least`` words, and the longest repeat of each text."""
    longest = repeat_lengths(words)
    where = np.flatnonzero(longest >= least)
    depth = np.zeros(len(longest) + 1, np.int64)
    np.add.at(depth, where, 1)
    np.add.at(depth, where + longest[where], -1)
    covered = np.cumsum(depth[:-1]) > 0
    edge = np.concatenate([[False], covered, [False]])
    starts = edge[1:-1] & ~edge[:-2]
    first = words.first[:-1][words.counts > 0]
    starts[first] = covered[first]
    ends = np.zeros(len(longest), bool)
    ends[:-1] = covered[:-1] & (~covered[1:] | starts[1:])
    ends[-1:] = covered[-1:]
    most = np.zeros(len(words.counts), np.int64)
    if len(first):
        most[words.counts > 0] = np.maximum.reduceat(longest, first)
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1, most


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure_repetition(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repeated passages and plain counts of every whole text.

    Returns ``key``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters typical of
    markup remains), ``n_dup_lines`` (lines with a word that equal an earlier line), ``repeats`` (array of word
    spans that occur again in the text, united) and ``longest_repeat`` (words of the longest one).  Words end at
    ASCII white space.  A null or empty text has zeros and no repeats; repeated rows are measured each; other
    columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(1)
        data, offsets = text_buffer(column)
        words = batch_words(column, VISIBLE)
        starts, ends, longest = repeated_spans(words)
        owner = np.searchsorted(words.first, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - words.first[owner], pa.int32()), pa.array(ends - words.first[owner], pa.int32())],
            fields=list(span),
        )
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        columns = [
            batch.column(0),
            pa.array(words.counts, pa.int64()),
            pa.array(total((_NEW_CHARACTER & ~_SPACE)[data]), pa.int64()),
            pa.array(total(_SYMBOLS[data]), pa.int64()),
            pa.array([_repeated_lines(t) for t in column.to_pylist()], pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32()), spans),
            pa.array(longest, pa.int64()),
        ]
        names = ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "repeats", "longest_repeat"]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, repeats array<struct<start:int,end:int>>, longest_repeat bigint"
    )
    return map_texts(rows, "text", compute, schema).withColumnRenamed("key", key)


def judge_repetition(measured: DataFrame) -> DataFrame:
    """Add the number of repeated words and the verdicts to measured texts; the spans themselves are dropped.

    ``base_failed`` holds for texts of under ten words and for those with over a fifth of their words in
    repeats; ``kept`` is false for these and for texts with one repeat of over a hundred words.
    """
    repeated = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.withColumn("n_repeat_words", repeated)
        .drop("repeats")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= MAX_REPEAT_WORDS))
    )
