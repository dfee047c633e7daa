"""Secrets, fill-in-the-middle texts and hard negatives against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopla.llm import hard_negatives, middle_infill, queries, secrets
from tests.llm.samples import ODD_TEXTS, frame, sentence

HEX = "0123456789abcdef" * 3


def made_up_secrets(rng: random.Random) -> list[str]:
    """Texts with credentials made up for the test."""
    run = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    return [
        f"é password = '{run(HEX, 20)}' and PASSWD:{run(letters, 12)}", f"api_key{' ' * 500}:{run(letters, 11)}", "apıkey=abcdefghijklmnop",
        f"token: secret: {run(letters, 20)}", f"token=secret={run(letters, 20)}", f"toKen={run(letters, 20)}", f'"apikey": "{run(letters, 30)}"',
        f"AKIA{run(letters, 13)} AKIA{run(letters, 14)} xAKIA{run(letters, 40)}", run(HEX, 15) + "g" + run(HEX, 16), run(HEX, 5000),
        f"-----BEGIN RSA PRIVATE KEY-----\n{run(letters, 64)}\n{run(letters, 64)}\n-----END", "ghp_" + run(letters, 36), "xoxb-" + run(letters, 12),
        "AIza" + run(letters, 35), "sk_live_" + run(letters, 24), f"eyJ{run(letters, 9)}.eyJ{run(letters, 9)}.{run(letters, 9)}", "eyJ" * 50_000,
        "db://user:hunter2@host", "pass", "password=" + "x" * 100_000,
    ]


def test_secrets_equal_plain_searches(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *made_up_secrets(rng)]
    texts += [f"{sentence(rng, 40)} {rng.choice(texts) or ''} {rng.choice(texts) or ''}" for _ in range(30)]
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    kinds = [rule.kind for rule in secrets.RULES]
    for i, text in enumerate(texts):
        spans = [(start, kinds.index(rule.kind), end) for rule in secrets.RULES for start, end in rule.spans(text or "")]
        assert found[i] == [(kinds[k], start, end) for start, k, end in sorted(spans)], text
    assert {s[0] for spans in found.values() for s in spans} == set(kinds)


def test_main_kinds_follow_their_definition(spark, tmp_path):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *made_up_secrets(rng)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r.asDict() for r in queries.secret_scan(spark, str(tmp_path)).collect()}
    word = "".join  # each letter in either case, nothing else
    names = "|".join(word(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    assign = re.compile(f"({names})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[1] == k for s in spans) for k in range(3)]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_trigram_queries_hold_what_every_match_needs():
    alternatives = lambda pattern, **more: [
        {frozenset(t.to_bytes(3, "big").decode() for t in a) for a in clause} for clause in secrets.trigram_query(secrets.Rule("", pattern, **more).regex)
    ]
    assert alternatives("AKIA[A-Z]+") == [{frozenset({"aki", "kia"})}]
    assert alternatives("(?:abc|de?f)x*") == []
    assert alternatives("(?:abc|xyz)[0-9]*Foo") == [{frozenset({"abc"}), frozenset({"xyz"})}, {frozenset({"foo"})}]
    assert alternatives("[0-9a-f]{16,}") == [] == alternatives("a.b")
    assert alternatives("api_?key") == [{frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"api", "pik", "ike", "key"})}]


def test_infill_follows_its_definition_and_restores_every_text(spark, tmp_path):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "has <P> inside", "<", "ends <", "two\x0bwords ", "<S"] + [f" {sentence(rng, rng.randrange(1, 60))}é\n" * rng.randrange(1, 3) for _ in range(150)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.infill_round_trip(spark, str(tmp_path)).collect()}
    outputs = {r["doc_id"]: r["output"] for r in middle_infill.make_infill(frame(spark, texts)).collect()}
    forms = set()
    for i, text in enumerate(texts):
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
        n = len(units)
        low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        plain = not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50
        form = "plain" if plain else "spm" if h4 % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        chars = (None, None) if plain else (len(prefix), len(middle))
        assert tuple(got[i]) == (i, n, form, *chars, sha(output), sha(text))
        assert outputs[i] == output
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_restored_texts_use_output_and_form_only(spark):
    texts = [f"word{i} and <more" * (i % 7) for i in range(60)]
    made = middle_infill.make_infill(frame(spark, texts), share=100).select("doc_id", "output", "form")
    assert {r["doc_id"]: r["text"] for r in middle_infill.restore_texts(made).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize(("terms", "largest"), [(1, 3), (64, 200), (200, 60_000), (700, 4_000_000)])
def test_scores_are_exact(terms, largest):
    rng = np.random.default_rng(4)
    a, b = (rng.integers(-largest, largest + 1, (20, terms)) for _ in range(2))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = hard_negatives.primes_for(terms * largest**2)
    scores = hard_negatives.multiply(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
    assert (scores == a.astype(object) @ b.T.astype(object)).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 3)
    rng = np.random.default_rng(5)
    base = rng.normal(0, 0.2, (6, 5))
    rows = [(i, [float(x) for x in base[i % 6] + rng.normal(0, 0.05, 5)], int(rng.integers(0, 3)), i) for i in range(240)]
    rows += [(240 + i, rows[i][1], rows[i][2], 0) for i in range(40)]  # equal vectors under other keys
    rows += rows[:15]  # repeated rows
    odd = [(900, None, 1, 0), (901, [0.1] * 5, None, 0), (902, [0.1, None, 0.1, 0.1, 0.1], 1, 0), (903, [math.nan] * 5, 1, 0),
           (904, [math.inf] * 5, 1, 0), (None, [0.1] * 5, 1, 0), (908, [], 2, 0), (912, [0.5], 2, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, place int").repartition(5)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 4 == 0, positives=3, negatives=4)
    got = sorted(tuple(r) for r in got.collect())

    whole = {i: (np.floor(256 * np.array([*v, *[0.0] * (5 - len(v))], np.float32).astype(float)).astype(int), label) for i, v, label, _ in rows + odd[6:]}
    want = []
    for i, (vector, label) in whole.items():
        if i % 4:
            continue
        scored = sorted((-int(vector @ v), j, other) for j, (v, other) in whole.items() if j != i)
        for positive, p_id in [(-s, j) for s, j, other in scored if other == label][:3]:
            hard = [(j, -s) for s, j, other in scored if other != label and 30 * positive <= -100 * s <= 90 * positive][:4]
            want += [(i, p_id, rank, j, positive, s) for rank, (j, s) in enumerate(hard, 1)]
    assert got == sorted(want)
    assert len(got) > 200


def test_new_operators_take_empty_tables(spark):
    empty = frame(spark, ["x"]).limit(0)
    assert secrets.find_secrets(empty).count() == middle_infill.make_infill(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 2 == 0).count() == 0
