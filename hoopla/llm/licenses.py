"""Licence scans: find licence notices, and parts of them, in whole texts.

All notices go into one generalised suffix automaton over their words.  A text streams through it once and
yields matching statistics: for every word, the longest run ending there that stands somewhere in a notice.
Long runs that follow each other in the text and in the same notice are chained into spans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopla.llm.word_arrays import Words, batch_words, map_texts

#: Label and words of the phrases that name a licence on their own.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Label and short name of common licences, and the notices that such a name stands in.
SHORT_NAMES = (
    ("mit", "MIT"), ("apache", "Apache-2.0"), ("gpl", "GPL-2.0"), ("gpl", "GPL-3.0"), ("lgpl", "LGPL-2.1"),
    ("lgpl", "LGPL-3.0"), ("agpl", "AGPL-3.0"), ("bsd", "BSD-2-Clause"), ("bsd", "BSD-3-Clause"), ("mpl", "MPL-2.0"),
    ("epl", "EPL-2.0"), ("isc", "ISC"), ("zlib", "Zlib"), ("bsl", "BSL-1.0"), ("unlicense", "Unlicense"), ("cc", "CC0-1.0"),
    *(("cc", f"CC-{terms}-{version}") for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for version in ("4.0", "3.0", "2.5", "2.0")),
)
SHORT_NOTICES = ("Licensed under {}.", "Licensed under the {} license.", "Licensed under the {} licence.", "SPDX-License-Identifier: {}")

#: Label and wording of common licence notices.  One of fewer than MIN_RUN words has to occur as a whole.  Words that
#: a short one shares with notices of other licences must not reach MIN_COVERED, so that the licence's name decides.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
            "(at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met: Redistributions of source code must retain the above copyright "
            "notice, this list of conditions and the following disclaimer."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc", "Licensed under CC BY-NC 4.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("bsd", "BSD License"),
    ("bsd", "BSD licence"),
    ("bsd", "Licensed under the New BSD License."),
    ("bsd", "BSD 3-Clause License"),
    ("bsd", "BSD 2-Clause License"),
    ("bsd", "3-Clause BSD License"),
    ("bsd", "2-Clause BSD License"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "Licensed under the GNU GPL version 3."),
    ("gpl", "Licensed under the GPL."),
    ("gpl", "Licensed under the GPLv2."),
    ("gpl", "Licensed under the GPLv3."),
    ("bsl", "Boost Software License"),
    ("artistic", "Licensed under the Artistic License 2.0."),
    ("ofl", "SIL Open Font License"),
    ("unlicense", "Licensed under the Unlicense."),
    ("cc", "Licensed under a Creative Commons license."),
    ("cc", "https://creativecommons.org/licenses/by/4.0/"),
    ("cc", "https://creativecommons.org/publicdomain/zero/1.0/"),
    ("cc", "CC0 1.0"),
    *(("cc", f"CC {terms}") for terms in ("BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *(("cc", f"Creative Commons Attribution{terms} {version}")
      for terms in ("", "-ShareAlike", "-NonCommercial", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives")
      for version in ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic")),
    *((label, notice.format(name)) for label, name in SHORT_NAMES for notice in SHORT_NOTICES),
)

MIN_RUN = 4
MAX_GAP = 8
MIN_COVERED = 0.6


@dataclass
class State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # notice -> first place where the state's words end in it
    phrases: tuple[tuple[int, int], ...] = ()  # (phrase, number of words) of phrases that end here


class NoticeAutomaton:
    """Suffix automaton of the words of several notices and phrases."""

    def __init__(self, notices=NOTICES, phrases=PHRASES) -> None:
        self.labels = [label for label, _ in notices]
        self.phrase_labels = [label for label, _ in phrases]
        words = batch_words(pa.array([t for _, t in notices] + [t for _, t in phrases]))
        self.known, ids = np.unique(words.hashes, return_inverse=True)
        texts = [ids[a:b].tolist() for a, b in zip(words.first, words.first[1:], strict=False)]
        self.sizes = [len(t) for t in texts[: len(notices)]]
        self.pairs = np.zeros((len(self.known) + 1, len(self.known) + 1), bool)
        self.states = [State()]
        for n, text in enumerate(texts):
            self.pairs[text[:-1], text[1:]] = True
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(n, at)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            parent = self.states[state.link].ends
            for n, at in state.ends.items():
                parent[n] = min(at, parent.get(n, at))
        found: dict[int, list[tuple[int, int]]] = {}
        for n, text in enumerate(texts, -len(notices)):
            if n < 0 and len(text) >= MIN_RUN:
                continue
            at = 0
            for word in text:
                at = self.states[at].next[word]
            found.setdefault(at, []).append((n, len(text)))
        for at in sorted(range(1, len(self.states)), key=lambda i: self.states[i].length):
            self.states[at].phrases = (*self.states[self.states[at].link].phrases, *found.get(at, ()))

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if (there := states[last].next.get(word)) is not None and states[there].length == states[last].length + 1:
            return there
        split_only = there is not None
        new = len(states)
        if not split_only:
            states.append(State(length=states[last].length + 1, link=0))
            at = last
            while at >= 0 and word not in states[at].next:
                states[at].next[word] = new
                at = states[at].link
            if at < 0:
                return new
            there = states[at].next[word]
            if states[there].length == states[at].length + 1:
                states[new].link = there
                return new
        else:
            at = last
        copy = len(states)
        states.append(State(states[at].length + 1, states[there].link, dict(states[there].next), dict(states[there].ends)))
        states[there].link = copy
        if not split_only:
            states[new].link = copy
        while at >= 0 and states[at].next.get(word) == there:
            states[at].next[word] = copy
            at = states[at].link
        return copy if split_only else new

    def runs(self, words: Words) -> list[tuple[int, list[int]]]:
        """Stretches of two or more words whose neighbouring pairs all stand in a notice: (start, word ids)."""
        if not len(words.hashes):
            return []
        at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        ids = np.where(self.known[at] == words.hashes, at, len(self.known))
        linked = np.append(self.pairs[ids[:-1], ids[1:]], False)
        starts = words.first[1:-1]
        linked[starts[starts > 0] - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        return [(a, ids[a : b + 1].tolist()) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]

    def matches(self, ids: list[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
        """Stream words through the automaton.

        Returns the maximal matches (end, length, state) and the phrases found (start, phrase).  Notices that are
        too short for a match are found like phrases; they have negative numbers, counted from the last notice.
        """
        states, state, length = self.states, 0, 0
        found: list[tuple[int, int, int]] = []
        phrases: list[tuple[int, int]] = []
        for i, word in enumerate(ids):
            if word not in states[state].next and length >= MIN_RUN:
                found.append((i - 1, length, state))
            while state and word not in states[state].next:
                state = states[state].link
                length = states[state].length
            if word in states[state].next:
                state, length = states[state].next[word], length + 1
            phrases += [(i - size + 1, n) for n, size in states[state].phrases if size <= length]
        if length >= MIN_RUN:
            found.append((len(ids) - 1, length, state))
        return found, phrases

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Chain a text's matches, in text order, into (start, end, label, share of the notice covered)."""
        chains: dict[int, list[list[int]]] = {}
        for end, length, state in matches:
            for notice, at in self.states[state].ends.items():
                if notice >= len(self.labels):
                    continue
                mine = chains.setdefault(notice, [])
                last = mine[-1] if mine else None
                start = end - length + 1
                if last and start - last[1] <= MAX_GAP + 1 and last[2] < at:
                    last[3] += min(length, at - last[2], end - last[1])
                    last[1], last[2] = end, at
                else:
                    mine.append([start, end, at, length])
        return sorted(
            (start, end + 1, self.labels[notice], covered / self.sizes[notice])
            for notice, found in chains.items()
            for start, end, _, covered in found
            if covered >= MIN_COVERED * self.sizes[notice]
        )


SPAN = "struct<start:int,end:int,label:string,covered:double>"


def scan_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns ``key``, ``n_words``, ``phrases`` (array of word position and label, one per place where a phrase's
    words stand consecutively) and ``notices`` (array of word span, label and covered share of the notice).
    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.  A null or empty text has no
    words and empty arrays; repeated rows are scanned each; other columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    made: list[NoticeAutomaton] = []
    phrase_type = pa.list_(pa.struct([("start", pa.int32()), ("label", pa.string())]))
    notice_type = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("covered", pa.float64())])
    )

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        automaton = made[0] if made else NoticeAutomaton()
        made[:] = [automaton]
        words = batch_words(batch.column(1))
        runs = automaton.runs(words)
        texts = np.searchsorted(words.first, [start for start, _ in runs], "right") - 1
        matches: dict[int, list[tuple[int, int, int]]] = {}
        phrases: list[list[tuple[int, str]]] = [[] for _ in range(batch.num_rows)]
        short: list[list[tuple[int, int, str, float]]] = [[] for _ in range(batch.num_rows)]
        for (start, ids), n in zip(runs, texts.tolist(), strict=True):
            found, named = automaton.matches(ids)
            start -= int(words.first[n])
            phrases[n] += [(start + at, automaton.phrase_labels[p]) for at, p in named if p >= 0]
            short[n] += [(start + at, start + at + automaton.sizes[p], automaton.labels[p], 1.0) for at, p in named if p < 0]
            if found:
                matches.setdefault(n, []).extend((start + end, length, state) for end, length, state in found)
        notices = [sorted(short[n] + automaton.spans(matches.get(n, []))) for n in range(batch.num_rows)]
        columns = [
            batch.column(0),
            pa.array(words.counts, pa.int64()),
            pa.array([[{"start": s, "label": x} for s, x in p] for p in phrases], phrase_type),
            pa.array([[{"start": s, "end": e, "label": x, "covered": c} for s, e, x, c in p] for p in notices], notice_type),
        ]
        return pa.RecordBatch.from_arrays(columns, ["key", "n_words", "phrases", "notices"])

    schema = f"n_words bigint, phrases array<struct<start:int,label:string>>, notices array<{SPAN}>"
    return map_texts(rows, "text", compute, schema).withColumnRenamed("key", key)


def license_summary(scanned: DataFrame) -> DataFrame:
    """One flat row per scanned text: word and phrase counts, first and last phrase, labels and a score.

    ``base_labels`` come from the phrases, ``labels`` from phrases and notices.  ``score`` is the largest share
    of a notice that the text holds, and at least 0.5 where a phrase names a licence.
    """
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    of_phrases = F.transform("phrases", lambda p: p["label"])
    of_notices = F.transform("notices", lambda p: p["label"])
    covered = F.coalesce(F.array_max(F.transform("notices", lambda p: p["covered"])), F.lit(0.0))
    return scanned.select(
        *[c for c in scanned.columns if c not in ("phrases", "notices")],
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(of_phrases)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(of_phrases, of_notices))), ",").alias("labels"),
        F.least(F.lit(1.0), F.greatest(covered, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0))).alias("score"),
    )
