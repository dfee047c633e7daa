"""Licence scans, repetition rules and URL rules against plain readings of the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from hoopla.llm import licenses, repetition, url_rules
from tests.llm.samples import ODD_TEXTS, frame, words_of


def test_phrases_are_found_wherever_their_words_stand_together(spark):
    texts = [*ODD_TEXTS, "MIT  License, the mit-license", "gnu General\nPublic License apache license", "mit", "permit license",
             licenses.NOTICES[1][1], "So: " + licenses.NOTICES[5][1].replace("binary", "object")]
    got = {r["doc_id"]: r for r in licenses.license_summary(licenses.scan_licenses(frame(spark, texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((a for a, _ in places), default=None)
        assert row["last_word"] == max((a for a, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert 0 <= row["score"] <= 1
    assert got[len(texts) - 2]["labels"] == "mit" and got[len(texts) - 1]["labels"] == "bsd"


def test_short_notices_name_their_licence_and_no_other(spark):
    cases = {
        "Licensed under CC BY 4.0.": "cc",
        "Licensed under CC BY-SA 4.0.": "cc",
        "Text and images: CC BY-NC-ND 3.0": "cc",
        "Shared under a Creative Commons Attribution-ShareAlike 2.5 licence": "cc",
        "see https://creativecommons.org/licenses/by-nc/3.0/de/": "cc",
        "Released under CC0 1.0": "cc",
        "Licensed under the BSD 3-Clause License": "bsd",
        "Distributed under the BSD licence, see the file": "bsd",
        "released under the modified 3-clause BSD license": "bsd",
        "Licensed under the Mozilla Public License 2.0": "mpl",
        "under the terms of the Mozilla Public License, version 2.0": "mpl",
        "Available under the Eclipse Public License 2.0": "epl",
        "Released under the ISC license": "isc",
        "All code is licensed under MIT": "mit",
        "Shared under a CC BY-SA licence": "cc",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "Licensed under Apache-2.0": "apache",
        "the GNU Lesser General Public License, version 3": "gpl,lgpl",
        "Licensed under the GNU General Public License, version 3": "gpl",
        "Licensed under the Sample Public License, Version 2.0": "",
        "Licensed under the Sample 3-Clause License 2.0": "",
        "SPDX-License-Identifier: Sample-2.0": "",
        "licensed under the terms of the 4.0 international license by the city": "",
    }
    notices = [n for n in licenses.NOTICES if n[1] not in cases]
    texts = [*cases, *(text for _, text in notices)]
    got = {r["doc_id"]: r["labels"] for r in licenses.license_summary(licenses.scan_licenses(frame(spark, texts))).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases
    for i, (label, text) in enumerate(notices, len(cases)):
        named = {x for x, phrase in licenses.PHRASES if phrase in " ".join(words_of(text))}
        assert got[i] == ",".join(sorted({label} | named)), text


def test_matching_statistics_equal_brute_force():
    automaton = licenses.NoticeAutomaton()
    texts = [[int(w) for w in licenses.batch_words(pa.array([t])).hashes] for _, t in licenses.NOTICES + licenses.PHRASES]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    numbers = {int(h): i for i, h in enumerate(automaton.known)}
    rng = random.Random(5)
    for _ in range(50):
        mixed: list[int] = []
        while len(mixed) < 40:
            source = rng.choice(texts)
            at = rng.randrange(len(source))
            mixed += source[at : at + rng.randrange(1, 9)]
        best = [max(n for n in range(i + 2) if not n or tuple(mixed[i - n + 1 : i + 1]) in runs) for i in range(len(mixed))]
        want = [(i, n) for i, n in enumerate(best)
                if n >= licenses.MIN_RUN and (i == len(mixed) - 1 or best[i + 1] != n + 1)]
        assert [(end, n) for end, n, _ in automaton.matches([numbers[w] for w in mixed])[0]] == want


def test_repetition_equals_counting_windows(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(" ".join(rng.choice("abcdefg"[: rng.randrange(1, 8)]) for _ in range(rng.randrange(90))) for _ in range(60))]
    got = {r["doc_id"]: r for r in repetition.judge_repetition(repetition.measure_repetition(frame(spark, texts))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        row = got[i]
        assert (row["n_words"], row["n_repeat_words"], row["base_failed"]) == (len(words), len(repeated), failed), text
        assert row["word_chars"] == sum(map(len, words)) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert not (failed and row["kept"])


def test_longest_host_rule_decides(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://example.net/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://x.org/fr/?a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.org/a.net/b": ("x.org", "/a.net/b", None, "allow"),
        "http://net?/": ("net", "", None, "allow"),
        "http://x.org/login/": ("x.org", "/login/", None, "block"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://x.net/" + "é" * 3000: ("x.net", "/" + "é" * 3000, "net/", "block"),
    }
    rows = [(i, u, "odd") for i, u in enumerate([*cases, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.filter_urls(pages).collect()}
    assert got == dict(enumerate([*cases.values(), ("", "", None, "allow")]))
    assert url_rules.filter_urls(pages.limit(0)).count() == 0


def test_globs_see_canonical_urls(spark):
    cases = {
        "http://me:pw@site.com:8080/%6Cogin/x": "*/login/**", "http://ads.site.com./x": ".ads.*/**", "http://s.com/a/../login/": "*/login/**",
        "http://s.com/login/..": None, "http://s.com/./cart/x": "*/cart/**", "http://s.com/login%2Fx": None, "http://s.com:80": None, "http://s.com/%zz/../ads/1": "*/ads/**",
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: (r["glob"], r["host"]) for r in url_rules.filter_urls(frame).collect()}
    assert [got[i][0] for i in range(len(cases))] == list(cases.values())
    assert got[0][1] == "me:pw@site.com:8080"  # the host itself stays as it is
    assert url_rules.canonical_target("a.b", "/x/../../y/.") == ".a.b/y/"
