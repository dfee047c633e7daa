"""Words of many texts as flat numpy arrays.

An Arrow string column keeps its texts back to back in one byte buffer.  The helpers here find the words of
all texts of a batch in that buffer at once and give each word a 64-bit polynomial hash, so callers work on
arrays of numbers and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WORDS_PER_SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE = 1 << 20


def _word_classes() -> np.ndarray:
    """Per byte value: its lower-cased value inside words, 0 between words."""
    table = np.zeros(256, np.uint8)
    table[0x30:0x3A] = np.arange(0x30, 0x3A)
    table[0x61:0x7B] = np.arange(0x61, 0x7B)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


def _visible_classes() -> np.ndarray:
    """Like :func:`_word_classes` for words that end only at ASCII white space; case is kept."""
    table = np.arange(256).astype(np.uint16) + 1
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


#: Lower-cased runs of ASCII letters, digits and all non-ASCII characters.
LETTERS_AND_DIGITS = _word_classes()
#: Runs of anything but ASCII white space, case kept.
VISIBLE = _visible_classes()


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, _SLICE + 1)
_INVERSE_POWERS = _powers(_BASE_INVERSE, _SLICE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts; the words of text ``i`` are ``first[i]:first[i + 1]``.

    ``at`` has the place of each word's first byte in the text buffer of the batch.
    """

    first: np.ndarray
    hashes: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text offsets of a string column; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def batch_words(column: pa.Array, classes: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """Hash every word of every text of a string column."""
    data, offsets = text_buffer(column)
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = classes[data] != 0
    cut = np.ones(n + 1, bool)  # True where no word runs on from the byte before
    cut[1:] = ~inside[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(inside & cut)
    after = np.zeros(n + 1, bool)
    after[1:] = inside[:-1]
    ends = np.flatnonzero(after & (cut | ~inside))
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):  # slices of bounded size; a longer word gets a slice of its own
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _SLICE, "right")))
        hashes[low:high] = _hash_slice(classes, data, starts[low:high], ends[low:high])
        low = high
    return Words(np.searchsorted(starts, offsets), mix(hashes), starts)


def _hash_slice(classes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    origin, end = int(starts[0]), int(ends[-1])
    if end - origin > _SLICE:
        value = 0
        for at in range(origin, end, _SLICE):
            part = classes[data[at : min(end, at + _SLICE)]].astype(np.uint64)
            with np.errstate(over="ignore"):
                total = int((part * _POWERS[: len(part)]).sum(dtype=np.uint64))
            value = (value + total * pow(_BASE, at - origin, 1 << 64)) % (1 << 64)
        return np.array([value], np.uint64)
    with np.errstate(over="ignore"):
        sums = np.zeros(end - origin + 1, np.uint64)
        np.cumsum(classes[data[origin:end]] * _POWERS[: end - origin], out=sums[1:])
        return (sums[ends - origin] - sums[starts - origin]) * _INVERSE_POWERS[starts - origin]


def shingles(words: Words, width: int = WORDS_PER_SHINGLE) -> Words:
    """Hashes of all runs of ``width`` words that stay within a text.

    A text with words but fewer than ``width`` has one shingle, made of all its words.
    """
    counts = words.counts
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    ends = np.repeat(words.first[1:], made)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(counts < width, made)
    with np.errstate(over="ignore"):
        for k in range(width):
            part = padded[at + k]
            if short.any():
                part = np.where(short & (at + k >= ends), np.uint64(0), part)
            out = (out + part) * np.uint64(_BASE)
    return Words(first, mix(out), words.at[at])


def map_texts(
    rows: DataFrame,
    text: str,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    limit: int = 4 << 20,
) -> DataFrame:
    """Run ``compute`` on the rows in record batches of about ``limit`` bytes of text (or one longer text).

    ``schema`` lists the columns that ``compute`` returns after ``key``, which every result row takes over from
    its input row if there is one.  A key may be a struct of whole rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
                if (out := compute(batch.slice(low, high - low))) is not None:
                    yield out
                low = high

    keys = [f for f in rows.schema if f.name == "key"]
    return rows.mapInArrow(run, StructType(keys + StructType.fromDDL(schema).fields))
