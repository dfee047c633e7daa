"""Byte-pair encoding and decoding of whole texts with a published word vocabulary.

Texts are normalised and cut into words; every distinct word is encoded once per task.  Encoding runs in
merge rounds over one flat numpy array that holds the symbols of many words: the merge rank of each
neighbouring pair is found by binary search in the sorted pair keys, and each word's lowest-ranked pair is
merged, until no word has a known pair left.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import map_texts

#: Words kept with their token ids in a task before the store starts afresh; bounds its memory.
KNOWN_WORDS = 400_000
#: Characters that Unicode made letters or digits after version 16, by which the published tokenizer goes; to it they
#: are symbols.
LATER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
#: Capitals that Python does not know yet: first, last, and the distance to their small letters.
LATER_CAPITALS = (
    (0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, -42343), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1), (0xA7D4, 0xA7D4, 1),
    (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, -42561), (0x10D50, 0x10D65, 32), (0x16EA0, 0x16EB8, 27),
)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (chr(0x100 + n) for n in range(256))
    return [chr(b) if b in plain else next(others) for b in range(256)]


@dataclass
class Vocabulary:
    """What encoding and decoding need of a tokenizer file, as arrays."""

    tokens: list[str]  # by token id
    added: dict[str, int]  # strings that are tokens wherever they stand in a raw text
    pattern: str  # what counts as a word
    inner: np.ndarray  # symbol id of each byte inside a word
    last: np.ndarray  # symbol id of each byte at a word's end
    pairs: np.ndarray  # sorted keys of the symbol pairs that can merge
    ranks: np.ndarray  # their merge ranks
    merged: np.ndarray  # the symbols they become

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        ending = model.get("end_of_word_suffix") or ""
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        tokens = [""] * (1 + max([*ids.values(), *added.values()]))
        for token, i in [*ids.items(), *added.items()]:
            tokens[i] = token
        splits = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(x["pattern"]["Regex"] for x in splits if x["type"] == "Split")
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        symbols = _byte_symbols()
        return cls(
            tokens=tokens,
            added=added,
            pattern=pattern,
            inner=np.array([ids.get(s, -1) for s in symbols], np.int64),
            last=np.array([ids.get(s + ending, -1) for s in symbols], np.int64),
            pairs=keys[order],
            ranks=order.astype(np.int64),
            merged=np.array([ids[a + b] for a, b in merges], np.int64)[order],
        )


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and how many tokens each word has."""
    raw = [w.encode("utf-8") for w in words]
    sizes = np.array([len(w) for w in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    symbols = vocabulary.inner[data]
    ends = np.cumsum(sizes) - 1
    symbols[ends] = vocabulary.last[data[ends]]
    owner = np.repeat(np.arange(len(words)), sizes)
    known = symbols >= 0
    symbols, owner = symbols[known], owner[known]
    done: list[tuple[np.ndarray, np.ndarray]] = []
    never = np.int32(len(vocabulary.pairs))

    def look_up(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that begin at ``left``; ``never`` where none is known."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left] << 32 | symbols[right]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), never - 1)
        found = (vocabulary.pairs[at] == keys) & (owner[left] == owner[right]) & (left < right)
        return np.where(found, vocabulary.ranks[at], never).astype(np.int32), vocabulary.merged[at]

    rank, becomes = look_up(np.arange(len(symbols)))
    while len(symbols):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.minimum.reduceat(rank, first)
        counts = np.diff(np.append(first, len(owner)))
        # of overlapping pairs, as in "aaa", every other one from the left is merged
        where = np.flatnonzero((rank == np.repeat(lowest, counts)) & (rank < never))
        run = np.flatnonzero(np.append(True, np.diff(where) != 1)[: len(where)])
        place = np.arange(len(where)) - np.repeat(run, np.diff(np.append(run, len(where))))
        where = where[place % 2 == 0]
        symbols[where] = becomes[where]
        keep = np.repeat(lowest < never, counts)
        done.append((symbols[~keep], owner[~keep]))
        keep[where + 1] = False
        moved = (np.cumsum(keep) - 1)[where]
        symbols, owner, rank, becomes = symbols[keep], owner[keep], rank[keep], becomes[keep]
        if len(moved):
            stale = np.concatenate([moved, moved[moved > 0] - 1])
            rank[stale], becomes[stale] = look_up(stale)
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    tokens = np.concatenate([t for t, _ in done])
    owners = np.concatenate([o for _, o in done])
    return tokens[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


class Encoder:
    """Encodes texts and remembers the words it has met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary, known_words: int = KNOWN_WORDS) -> None:
        self.vocabulary, self.limit = vocabulary, known_words
        self.words = regex.compile(vocabulary.pattern)
        self.small = {c: c + distance for first, last, distance in LATER_CAPITALS for c in range(first, last + 1)}
        self.later = regex.compile(f"[{LATER_LETTERS}{''.join(map(chr, self.small))}]")
        known = [(kind, f"[{kind}--[{LATER_LETTERS}]]") for kind in (r"\p{L}", r"\p{N}")]
        self.careful_words = regex.compile(reduce(lambda pattern, swap: pattern.replace(*swap), known, vocabulary.pattern), regex.V1)
        self.ascii_words = re.compile(vocabulary.pattern.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.added = regex.compile("(" + "|".join(map(regex.escape, vocabulary.added)) + ")") if vocabulary.added else None
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {t: n for n, t in enumerate(self.vocabulary.added)}
        self.tokens = np.array(list(self.vocabulary.added.values()), np.int32)
        self.first = np.arange(len(self.place) + 1)

    def cut(self, text: str) -> list[str]:
        """The words of a text in order."""
        if self.added and "<|" in text and len(parts := self.added.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.vocabulary.added else self.cut_plain(p))]
        return self.cut_plain(text)

    def cut_plain(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_words.findall(text.lower())
        text, words = unicodedata.normalize("NFC", text), self.words
        if self.later.search(text):
            text, words = text.translate(self.small), self.careful_words
        return words.findall(text.replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's first place in it (one more at the end)."""
        cut = [self.cut(t) if t else [] for t in texts]
        new = sorted(set().union(*cut) - self.place.keys())
        if len(self.place) + len(new) > self.limit:
            self._forget()
            new = sorted(set().union(*cut) - self.place.keys())
        if new:
            tokens, counts = merge_words(self.vocabulary, new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        sizes = np.array([len(c) for c in cut], np.int64)
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        starts = self.first[places]
        counts = self.first[places + 1] - starts
        total = np.concatenate([[0], np.cumsum(counts)])
        flat = self.tokens[np.arange(total[-1]) + np.repeat(starts - total[:-1], counts)]
        return flat, total[np.concatenate([[0], np.cumsum(sizes)])]


def encode_texts(documents: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``key`` and ``token_ids`` (array of int).

    A null or empty text has no tokens.  Strings of added tokens inside a text become those tokens, and no
    token is put before or after a text.  Repeated rows are encoded each; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path))
    made: list[Encoder] = []

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = made[0] if made else Encoder(shared.value)
        made[:] = [encoder]
        flat, first = encoder.encode(batch.column(1).to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(flat, pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["key", "token_ids"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = "token_ids array<int>"
    return map_texts(rows, "text", compute, schema, limit=1 << 20).withColumnRenamed("key", key)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the token strings of each row joined by one space, added tokens included.

    Null or empty token lists give an empty string.  The vocabulary has no rule that restores white space, so
    words keep their end marks.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path).tokens)

    def run(batches):
        tokens = pa.array(shared.value, pa.string())
        for batch in batches:
            at = batch.schema.get_field_index(token_ids)
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                lists = part.column(at).fill_null([]) if part.column(at).null_count else part.column(at)
                lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                strings = pa.LargeListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64()), tokens.take(lists.flatten())
                )
                text = pc.binary_join(strings.cast(pa.large_list(pa.large_string())), pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([*part.columns, text.cast(pa.string())], [*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded string")
