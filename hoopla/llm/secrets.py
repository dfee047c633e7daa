"""Secrets in texts, found with a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams that every match must hold.  The texts
of a batch are indexed by trigram; intersecting the postings of a query leaves few candidates, and only these are
searched with the expression itself.  Rules without such trigrams search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce
from itertools import product
from re import _constants as op  # the parsed form of a pattern has no public name
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import map_texts, text_buffer

#: A finite set of strings with more members than this is not spelled out.
MAX_STRINGS = 64
_CHUNK = 1 << 20


class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Letters match as ASCII does.  Matches are taken from left to right; one that is too short still uses up its text.
    """

    def __init__(self, kind: str, pattern: str, least: int = 1, group: int = 0, ignore_case: bool = False) -> None:
        self.kind, self.least, self.group = kind, least, group
        self.regex = re.compile(pattern, re.ASCII | (re.IGNORECASE if ignore_case else 0))

    def spans(self, text: str) -> Iterable[tuple[int, int]]:
        for match in self.regex.finditer(text):
            if match.end(self.group) - match.start(self.group) >= self.least:
                yield match.span()


#: Assignments to telling names, access key ids and long hexadecimal runs; then published formats of keys and tokens.
#: A look-behind keeps long runs of one character class from being searched from each of their places.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:\s{1,4}[A-Za-z0-9+/=]{16,100})*"),
    Rule("code_host_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)

#: A text has to hold all trigrams of at least one alternative of every clause.
Clause = frozenset[frozenset[int]]


def _clause(strings: Iterable[str]) -> list[Clause]:
    """What holds for texts with any of the strings; nothing if one of them is shorter than a trigram."""
    alternatives = set()
    for string in strings:
        data = string.encode().lower()  # ASCII letters only, as in the index
        alternatives.add(frozenset(data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)))
    return [] if frozenset() in alternatives else [frozenset(a for a in alternatives if not any(b < a for b in alternatives))]


def _any_of(queries: Sequence[list[Clause]]) -> list[Clause]:
    """What holds if one of several queries does: one clause of each, merged."""
    return [frozenset().union(*(min(q, key=len) for q in queries))] if all(queries) else []


def _analyse(tokens: Iterable) -> tuple[set[str] | None, list[Clause]]:
    """The strings that a parsed expression matches, if few, or else a query that its matches fulfil."""
    strings: set[str] = {""}
    clauses: list[Clause] = []
    finite = True
    for token in tokens:
        found, query = _analyse_token(*token)
        if found is not None and len(strings) * len(found) <= MAX_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
            continue
        clauses += _clause(strings) + (query if found is None else _clause(found))
        strings, finite = {""}, False
    return (strings, []) if finite else (None, clauses + _clause(strings))


def _analyse_token(kind: object, value: object) -> tuple[set[str] | None, list[Clause]]:
    if kind is op.LITERAL:
        return {chr(value)}, []
    if kind is op.IN:
        members: set[str] = set()
        for what, which in value:
            if what is op.LITERAL:
                members.add(chr(which))
            elif what is op.RANGE and which[1] - which[0] < MAX_STRINGS:
                members |= {chr(c) for c in range(which[0], which[1] + 1)}
            else:
                return None, []
        return (members, []) if len(members) <= 8 else (None, [])
    if kind is op.AT or kind is op.ASSERT or kind is op.ASSERT_NOT:
        return {""}, []
    if kind is op.SUBPATTERN:
        return _analyse(value[3])
    if kind is op.BRANCH:
        parts = [_analyse(part) for part in value[1]]
        if all(found is not None for found, _ in parts):
            return set().union(*(found for found, _ in parts)), []
        return None, _any_of([query if found is None else _clause(found) for found, query in parts])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        low, high, part = value
        found, query = _analyse(part)
        if found is not None and high == 1:
            return (found | {""} if low == 0 else found), []
        return None, [] if low == 0 else query if found is None else _clause(found)
    return None, []


def trigram_query(regex: re.Pattern) -> list[Clause]:
    """Clauses over trigrams of the lower-cased text that hold wherever the expression matches; empty if there are none."""
    found, query = _analyse(_parser.parse(regex.pattern, regex.flags))
    return query if found is None else _clause(found)


@lru_cache(maxsize=4)
def _slots(vocabulary: tuple[int, ...]) -> np.ndarray:
    """Place of each possible trigram in the vocabulary, from 1; 0 for all others."""
    slots = np.zeros(1 << 24, np.uint16)
    slots[list(vocabulary)] = np.arange(1, len(vocabulary) + 1)
    return slots


class TrigramIndex:
    """Postings of a batch of texts: for each trigram of a vocabulary, the texts that hold it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: tuple[int, ...]) -> None:
        lower = np.arange(256, dtype=np.uint32)
        lower[0x41:0x5B] += 32
        n, found = len(offsets) - 1, [np.zeros(0, np.int64)]
        for low in range(0, len(data) - 2, _CHUNK):
            part = lower[data[low : low + _CHUNK + 2]]
            slot = _slots(vocabulary)[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(slot)
            text = np.searchsorted(offsets, low + at, "right") - 1
            whole = low + at + 3 <= offsets[text + 1]
            found.append(np.unique(slot[at[whole]].astype(np.int64) * n + text[whole]))
        entries = np.unique(np.concatenate(found))
        cuts = np.searchsorted(entries, np.arange(1, len(vocabulary) + 2) * n)
        self.postings = {t: entries[a:b] % max(n, 1) for t, a, b in zip(vocabulary, cuts[:-1], cuts[1:], strict=True)}

    def candidates(self, query: list[Clause]) -> np.ndarray:
        """Texts that fulfil every clause."""
        both = lambda a, b: np.intersect1d(a, b, assume_unique=True)
        clauses = [reduce(np.union1d, [reduce(both, [self.postings[t] for t in a]) for a in clause]) for clause in query]
        return reduce(both, clauses)


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find secrets in every text.

    Returns one row per document: ``key`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` (in characters,
    end exclusive), sorted by start, then in the order of the rules.  Null and empty texts have none; repeated rows are
    searched one by one.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    queries = [trigram_query(rule.regex) for rule in rules]
    vocabulary = tuple(sorted({t for query in queries for clause in query for a in clause for t in a}))

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        index = TrigramIndex(*text_buffer(batch.column(1)), vocabulary)
        found: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        texts = batch.column(1)
        for place, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            chosen = index.candidates(query) if query else np.arange(batch.num_rows)
            for i in chosen.tolist():
                found[i] += [(start, place, end) for start, end in rule.spans(texts[i].as_py() or "")]
        spans = [[{"kind": rules[p].kind, "start": s, "end": e} for s, p, e in sorted(f)] for f in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["key", "secrets"])

    return map_texts(rows, "text", compute, "secrets array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("key", key)
