"""Player-name cleaning as one JVM-side column expression.

A name is compatibility-decomposed (Unicode NFKD), stripped of combining
marks, has a few Latin letters that do not decompose spelled out in ASCII,
typographic quotes folded to ASCII quotes, and is then upper-cased.  Other
characters (Cyrillic, Greek, punctuation) are kept and upper-cased.  Nothing
is trimmed.

Spark has no NFKD function, so the per-character result of the rule is
precomputed with :mod:`unicodedata` at import time for all code points:
characters that fold to one character go into a single ``translate`` map,
common letters that fold to several are replaced one by one, rare ones are
looked up per character, and combining marks are deleted by ``translate``.
Hangul syllables are composed by a rule, so their parts are computed.  No
Python runs per row.
"""

from __future__ import annotations

import json
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that NFKD leaves alone but that have a conventional ASCII spelling.
LETTER_SPELLINGS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D",
    "ð": "d", "Ð": "D",
    "ł": "l", "Ł": "L",
    "þ": "th", "Þ": "TH",
    "ı": "i",
}
# Typographic quotes folded to ASCII.
QUOTE_SPELLINGS = {"’": "'", "‘": "'", "“": '"', "”": '"'}

NULL_NAME = "NONE"

# Small letters that gained capitals only in Unicode 16 (ƛ, ɤ, the Cyrillic
# small tall te, s with diagonal stroke, small lambda, and the Garay letters).  Spark's case mapping
# knows those capitals while the Unicode 15 rule followed here does not, so
# these letters are kept as they are through upper-casing.
KEEP_CASE = "\u019b\u0264\u1c8a\ua7cd\ua7db" + "".join(map(chr, range(0x10D70, 0x10D86)))
_KEEP_PLACEHOLDERS = "".join(chr(0xE000 + i) for i in range(len(KEEP_CASE)))

_SPECIAL = {**LETTER_SPELLINGS, **QUOTE_SPELLINGS}
# Hangul syllables: first and last one, and their lead, vowel and tail parts in composition order.
_SYLLABLES = (0xAC00, 0xD7A3)
_LEADS, _VOWELS, _TAILS = (
    [chr(first + i) for i in range(n)] for first, n in ((0x1100, 19), (0x1161, 21), (0x11A7, 28))
)


def fold_char(ch: str) -> str:
    """The cleaning rule for one character, before upper-casing."""
    out = []
    for part in unicodedata.normalize("NFKD", ch):
        if unicodedata.combining(part):
            continue
        out.append(_SPECIAL.get(part, part))
    return "".join(out)


def _build_tables() -> tuple[str, str, list[tuple[str, str]]]:
    single_from, single_to, deleted, multi = [], [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp < 0xE000 or _SYLLABLES[0] <= cp <= _SYLLABLES[1]:
            continue
        ch = chr(cp)
        folded = fold_char(ch)
        if folded == ch:
            continue
        if len(folded) == 1:
            single_from.append(ch)
            single_to.append(folded)
        elif not folded:
            deleted.append(ch)
        else:
            multi.append((ch, folded))
    # translate() deletes matched characters that have no counterpart, so the
    # deleted ones go after the mapped ones.
    return "".join(single_from + deleted), "".join(single_to), multi


TRANSLATE_FROM, TRANSLATE_TO, EXPANSIONS = _build_tables()
# Letters spelled out in names often get a short replace chain; the long
# tail of compatibility expansions (ligatures, fractions, roman numerals,
# enclosed letters) goes through a per-character map lookup that only runs
# for the rare names containing one of them.
COMMON_EXPANSIONS = [(ch, out) for ch, out in EXPANSIONS if ch in LETTER_SPELLINGS]
RARE_EXPANSIONS = [(ch, out) for ch, out in EXPANSIONS if ch not in LETTER_SPELLINGS]


def _split_syllable(ch: Column) -> Column:
    """Lead, vowel and tail of a Hangul syllable; NULL for other characters."""
    at = F.ascii(ch) - _SYLLABLES[0]
    part = lambda parts, n: F.element_at(F.lit(parts), (n + 1).cast("int"))
    tail = F.when(at % 28 > 0, part(_TAILS, at % 28)).otherwise("")
    whole = F.concat(part(_LEADS, F.floor(at / 588)), part(_VOWELS, F.floor(at % 588 / 28)), tail)
    return F.when(F.ascii(ch).between(*_SYLLABLES), whole)


def _contains_any(col: Column, pairs: list[tuple[str, str]]) -> Column:
    """True when ``col`` holds one of the pairs' characters (deleting them shortens it)."""
    chars = "".join(ch for ch, _ in pairs)
    return F.length(F.translate(col, chars, "")) < F.length(col)


def clean_name(col: Column | str, null_as: str | None = NULL_NAME) -> Column:
    """Clean one name column; NULL becomes ``null_as`` (``'NONE'`` by default).

    Pure-ASCII names (byte length equals character length) only need
    upper-casing; the table lookups run for the others.
    """
    c = F.col(col) if isinstance(col, str) else col
    common = c
    for ch, folded in COMMON_EXPANSIONS:
        common = F.replace(common, F.lit(ch), F.lit(folded))
    # One constant instead of thousands of literals; the outer transform reads it once per name, not per character.
    rare_map = F.from_json(F.lit(json.dumps(dict(RARE_EXPANSIONS))), "map<string,string>")
    spelled = F.transform(F.array(rare_map), lambda table: F.array_join(
        F.transform(F.split(common, ""), lambda ch: F.coalesce(_split_syllable(ch), table[ch], ch)), ""))[0]
    rare = _contains_any(common, RARE_EXPANSIONS) | common.rlike("[\\uAC00-\\uD7A3]")
    expanded = F.when(rare, spelled).otherwise(common)
    kept = str.maketrans(KEEP_CASE, _KEEP_PLACEHOLDERS)
    folded = F.translate(expanded, KEEP_CASE + TRANSLATE_FROM, _KEEP_PLACEHOLDERS + TRANSLATE_TO.translate(kept))
    unicode_path = F.translate(F.upper(folded), _KEEP_PLACEHOLDERS, KEEP_CASE)
    cleaned = F.when(F.length(c) == F.octet_length(c), F.upper(c)).otherwise(unicode_path)
    if null_as is None:
        return cleaned
    return F.coalesce(cleaned, F.lit(null_as))


def clean_name_python(name: str | None, null_as: str | None = NULL_NAME) -> str | None:
    """The same rule in plain Python, for tests and small lookups."""
    if name is None:
        return null_as
    return "".join(fold_char(ch) if ord(ch) >= 0x80 else ch for ch in name).upper()


def normalize_names(
    df: DataFrame, source: str = "player_name", target: str = "name", null_as: str | None = NULL_NAME
) -> DataFrame:
    """Add the cleaned ``target`` column beside the raw ``source`` column.

    A frame without the source column is returned unchanged.
    """
    if source not in df.columns:
        return df
    return df.withColumn(target, clean_name(source, null_as))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def clean_name_sql(column: str, null_as: str = NULL_NAME) -> str:
    """The cleaning rule as a DuckDB SQL expression, for reference queries.

    Characters from U+3000 on that fold to several are left out, since DuckDB
    limits how deep an expression can be.
    """
    expr = column
    for ch, folded in (pair for pair in EXPANSIONS if pair[0] < "\u3000"):
        expr = f"replace({expr}, {_sql_literal(ch)}, {_sql_literal(folded)})"
    expr = f"upper(translate({expr}, {_sql_literal(TRANSLATE_FROM)}, {_sql_literal(TRANSLATE_TO)}))"
    return f"coalesce({expr}, {_sql_literal(null_as)})"
