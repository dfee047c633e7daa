"""Near-duplicate links and contaminated documents against comparing everything with everything."""

from __future__ import annotations

import random
import re
from collections import Counter

from hoopla.llm import contamination, near_duplicates
from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS, frame, sentence, shingles_of, words_of


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)  # so that the large group takes several blocks
    rng = random.Random(8)
    texts = [*ODD_TEXTS, "short text", "Short, text!"]
    for copies, words in ((60, 120), (4, 30), (2, 300), (3, 8)):
        base = sentence(rng, words).split()
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randrange(1 + words // 60)):
                changed[rng.randrange(words)] = "changed"
            texts.append(" ".join(changed))
    texts += [sentence(rng, 50) for _ in range(40)]
    sets = [shingles_of(t) for t in texts]
    linked = [{j for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)} for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(texts))]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.link_near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (label[i], len(linked[i])) for i in range(len(texts))}


def test_leaks_are_found_in_any_order_and_clean_texts_are_not(spark):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (15, 40, 40, 60)] + [None, "", "two words"]
    half = items[2].split()
    texts = [
        *ODD_TEXTS,
        sentence(rng, 30) + " " + re.sub("[a-z]", lambda m: m[0].upper(), items[0]) + "! " + sentence(rng, 20),
        " ".join([*half[20:], "between", *half[:20]]),
        " ".join(items[3].split()[:20]),  # a third of an item
        sentence(rng, 5000) + " " + items[1],
    ]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, doc_id int")
    found = contamination.find_contamination(frame(spark, texts), benchmark).collect()
    first = len(ODD_TEXTS)
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(first, 0), (first + 1, 2), (first + 3, 1)}
    assert all(r["covered"] == 1 for r in found)
    for row in found:
        text, item = words_of(texts[row["doc_id"]]), words_of(items[row["item_id"]])
        for t in row["tiles"]:
            assert text[t["word"] : t["word"] + t["words"]] == item[t["item_word"] : t["item_word"] + t["words"]]
    assert contamination.find_contamination(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_items_that_repeat_themselves_are_found(spark):
    rng = random.Random(6)
    line = sentence(rng, 8)
    items = [" ".join([line] * 12), " ".join([sentence(rng, 45), *["again"] * 60])]
    texts = [f"{sentence(rng, 30)} {items[0]}", items[1], " ".join(["again"] * 60), sentence(rng, 90), line]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 1)}


def test_short_items_are_found_inside_longer_texts(spark):
    rng = random.Random(7)
    items = ["Forty-two", "one short item here", "single", sentence(rng, 20)]
    texts = [
        f"{sentence(rng, 30)} forty two. {sentence(rng, 9)}", "It is forty-two", "forty, then two", "two forty",
        "", None, f"One short item here {items[3]} Single", "one short item", "forty", "two", "single", f"{sentence(rng, 9)} single",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(frame(spark, texts).coalesce(1), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 0), (6, 1), (6, 2), (6, 3), (10, 2), (11, 2)}
    assert all(r["covered"] == 1 for r in found)
    for row in found:
        text, item = words_of(texts[row["doc_id"]]), words_of(items[row["item_id"]])
        assert [text[t["word"] : t["word"] + t["words"]] for t in row["tiles"]] == [item]


def test_tiles_never_overlap_and_longest_come_first():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ([rng.randrange(3) for _ in range(rng.randrange(1, 40))] for _ in range(2))
        tiles = contamination.tile(item, text, 3)
        assert [n for _, _, n in tiles] == sorted((n for _, _, n in tiles), reverse=True)
        for side in (0, 1):
            places = [t[side] + k for t in tiles for k in range(t[2])]
            assert len(places) == len(set(places))
        assert all(item[i : i + n] == text[j : j + n] for i, j, n in tiles)


def test_recall_over_all_pairs_of_a_corpus(spark):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    sets = {r["doc_id"]: shingles_of(r["text"]) for r in documents.collect()}
    holders: dict[tuple, list[int]] = {}
    for i, shingles in sets.items():
        for s in shingles:
            holders.setdefault(s, []).append(i)
    linked = {i: 0 for i in sets}
    for i, shingles in sets.items():
        shared = Counter(j for s in shingles for j in holders[s] if j != i)
        linked[i] = sum(5 * n >= 4 * (len(shingles) + len(sets[j]) - n) for j, n in shared.items())
    found = {r["doc_id"]: r["n_links"] for r in near_duplicates.link_near_duplicates(documents).collect()}
    assert all(found[i] <= n for i, n in linked.items())
    assert sum(found.values()) >= 0.98 * sum(linked.values()) > 100
