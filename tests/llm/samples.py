"""Small made-up texts with odd rows, and readings of them in plain Python."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = [f"{a}{b}" for a in ("ba", "de", "ki", "lo", "mu", "né") for b in ("ra", "st", "ng", "vo", "x")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(words))


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles_of(text: str | None) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


ODD_TEXTS = [None, "", " \n\t ", "!!! ???", "one", "É", "x" * 70_000, "a " * 9_000, "\x00   \U0001f600", "Line\n\nLine\nline"]


def frame(spark, texts, extra: bool = True):
    """Documents with repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)]
    out = spark.createDataFrame(rows, "doc_id long, text string, key string, score int").repartition(3)
    return out if extra else out.select("doc_id", "text")
