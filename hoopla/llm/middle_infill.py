"""Fill-in-the-middle texts for training, made and undone with a piece table.

A document is a list of pieces.  Each piece names a buffer and a range of its bytes; the buffers, one for the text
and one per sentinel, never change.  Cutting splits a piece in two, arranging permutes the pieces, and the inverse
permutation restores the text.  Digests are streamed piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import VISIBLE, map_texts, text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN = "plain"
#: Order of the pieces prefix, middle, suffix and the sentinels <P>, <S>, <M> (0 to 5) in each form.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


class PieceTable:
    """A document as pieces of immutable buffers."""

    def __init__(self, buffers: Sequence[bytes], pieces: Sequence[Piece] | None = None) -> None:
        self.buffers = buffers
        self.pieces = [Piece(i, 0, len(b)) for i, b in enumerate(buffers)] if pieces is None else list(pieces)

    def cut(self, piece: int, at: int) -> None:
        """Split a piece ``at`` bytes after its start."""
        piece %= len(self.pieces)
        buffer, start, end = self.pieces[piece]
        self.pieces[piece : piece + 1] = [Piece(buffer, start, start + at), Piece(buffer, start + at, end)]

    def arranged(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo :meth:`arranged`."""
        pieces = list(self.pieces)
        for place, i in enumerate(order):
            pieces[i] = self.pieces[place]
        return PieceTable(self.buffers, pieces)

    def parts(self) -> list[memoryview]:
        return [memoryview(self.buffers[b])[start:end] for b, start, end in self.pieces]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


def draws(key: Column, seed: int) -> Column:
    """Four random numbers below 2^32 that depend on the seed and the key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def infill(text: bytes, prefix: int, middle: int, form: str) -> PieceTable:
    """Arrange a text whose prefix and middle end after so many bytes."""
    table = PieceTable([text, PREFIX, SUFFIX, MIDDLE])
    table.cut(0, middle)
    table.cut(0, prefix)
    return table.arranged(ARRANGEMENTS[form])


def restore(output: bytes, form: str) -> PieceTable:
    """The text that an output of this form was made of."""
    table = PieceTable([output])
    if form == PLAIN:
        return table
    at = 0
    for piece in ARRANGEMENTS[form][::2]:
        sentinel = (PREFIX, SUFFIX, MIDDLE)[piece - 3]
        found = output.index(sentinel, at)
        table.cut(-1, found - at)
        table.cut(-1, len(sentinel))
        at = found + len(sentinel)
    table.pieces = table.pieces[1:]  # nothing stands before the first sentinel
    table = table.restored(ARRANGEMENTS[form])
    return PieceTable(table.buffers, table.pieces[:3])


def make_infill(
    documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Turn ``share`` percent of the documents into fill-in-the-middle texts.

    A text is cut at two random ends of its units, which are words with the white space before them, and white space
    at the end.  The form ``spm`` (``suffix_first`` percent of them) puts the suffix first, ``psm`` the prefix;
    ``plain`` leaves the text as it is, as always for texts that are null, empty or hold a sentinel.  The choices
    depend on the seed and the key only, so repeated rows get equal results; null keys count as an empty one.

    Returns one row per document: ``key``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (null for
    plain), ``output`` and its ``output_sha256``.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), draws(F.col(key), seed).alias("draws"))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_buffer(batch.column(1))
        inside = np.append(VISIBLE[data] != 0, False)
        breaks = ~inside
        breaks[offsets] = True
        ends = np.flatnonzero(inside[:-1] & breaks[1:]) + 1
        first = np.searchsorted(ends, offsets, "right")
        numbers = batch.column(2).flatten().to_numpy().reshape(-1, 4)
        out: list[list] = [[] for _ in range(6)]
        for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            content = data[low:high].tobytes()
            units = ends[first[i] : first[i + 1]] - low
            if high > low and not inside[high - 1]:
                units = np.append(units, high - low)
            n, (h1, h2, h3, h4) = len(units), numbers[i].tolist()
            if not n or h3 % 100 >= share or any(s in content for s in (PREFIX, SUFFIX, MIDDLE)):
                row = n, PLAIN, None, None, content, PieceTable([content]).sha256()
            else:
                form = "spm" if h4 % 100 < suffix_first else "psm"
                places = np.append(0, units)[sorted((h1 % (n + 1), h2 % (n + 1)))].tolist()
                table = infill(content, *places, form)
                chars = [len(content[a:b].decode()) for a, b in zip([0, places[0]], places, strict=True)]
                row = n, form, *chars, b"".join(table.parts()), table.sha256()
            for column, value in zip(out, row, strict=True):
                column.append(value)
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(out, types, strict=True)]
        columns[4] = columns[4].cast(pa.string())
        names = ["key", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    schema = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"
    return map_texts(rows, "text", compute, schema).withColumnRenamed("key", key)


def restore_texts(rows: DataFrame, key: str = "doc_id", output: str = "output", form: str = "form") -> DataFrame:
    """Rebuild the text behind every output from the output and its form alone.

    Returns ``key``, ``text`` and ``text_sha256``, one row per input row.  Null outputs give an empty text.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(output).alias("text"), F.col(form).alias("form"))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_buffer(batch.column(1))
        tables = [
            restore(data[low:high].tobytes(), form or PLAIN)
            for low, high, form in zip(offsets[:-1], offsets[1:], batch.column(2).to_pylist(), strict=True)
        ]
        texts = pa.array([b"".join(t.parts()) for t in tables], pa.binary()).cast(pa.string())
        digests = pa.array([t.sha256() for t in tables], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), texts, digests], ["key", "text", "text_sha256"])

    return map_texts(rows, "text", compute, "text string, text_sha256 string").withColumnRenamed("key", key)
