"""Misspelt names against all pairs, and crawls that stop and go on."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hoopla.operators import misspellings
from hoopla.schemas import FEED_PAGES
from hoopla.sources import crawl


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_misspelt_names_equal_all_pairs(spark):
    rng = random.Random(1)
    names = {"", "A", "B", "AB", "AA", "AAA", "\U0001f600A", "\U0001f601A", "X" * 400, "X" * 399 + "Y", "X" * 401}
    for _ in range(60):
        name = "".join(rng.choice("ABЖ ") for _ in range(rng.randrange(1, 6)))
        names |= {name, name[:2] + rng.choice("AC") + name[2:]}
    spellings = [f" {n.lower()}  " for n in sorted(names)]
    rows = [(rng.choice(spellings), rng.choice(["p", "q", "r", None]), 2000 + rng.randrange(3), rng.choice([20, 21, None])) for _ in range(900)]
    rows += [(None, "p", 2000, 20)] + rows[:20]
    current = spark.createDataFrame(rows, "player_name string, player_id string, season int, age int").repartition(3)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in misspellings.misspelt_names(current).collect()}
    tidy = lambda n: " ".join(part for part in n.upper().split(" ") if part)
    under: dict[str, list] = {}
    for name, *rest in rows:
        if name is not None:
            under.setdefault(tidy(name), []).append(rest)
    want = {}
    for a in under:
        for b in under:
            if a < b and one_edit(a, b):
                ids, years = ([{f(r) for r in under[n]} - {None} for n in (a, b)] for f in (lambda r: r[0], lambda r: r[2] and r[1] - r[2]))
                want[a, b] = len(under[a]), len(under[b]), len(ids[0] & ids[1]), len(years[0] & years[1])
    assert got == want
    assert len(want) > 50


def test_names_are_never_sent_whole_to_every_task(spark):
    current = spark.createDataFrame([("Ana", "p", 2000, 20), ("Anna", "p", 2001, 21)], "player_name string, player_id string, season int, age int")
    names = current.select(F.upper("player_name").alias("name"))
    for found in (misspellings.names_within_one_edit(names), misspellings.misspelt_names(current)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_stopped_crawl_asks_for_no_finished_page_again(spark):
    # Made-up answers: page 1 is good at once, page 2 at the second request, page 3 never.
    pages = spark.createDataFrame([(2025, p) for p in (1, 2, 3)], "season int, page_no int")
    asked: list[tuple] = []

    def ask(requests):
        found = sorted(tuple(r) for r in requests.collect())
        asked.extend(found)
        rows = [(10 * p + n, s, p, "u", 200, None, '[{"playerId": "a"}]' if p <= n and p < 3 else "[]", None, n) for s, p, n in found]
        return spark.createDataFrame(rows, StructType([*FEED_PAGES.fields, StructField("request_no", IntegerType())]))

    def run(batches):
        asked.clear()
        answers = crawl.answers_table(spark, tempfile.mkdtemp(prefix="crawl-") + "/answers")
        for most in batches:
            crawl.crawl(pages, answers, ask, max_requests=3, batch_pages=2, max_batches=most)
        assert crawl.crawl(pages, answers, ask, max_requests=3)
        assert len(asked) == len(set(asked)) == 6
        return sorted(tuple(r) for r in crawl.last_answers(answers.read()).collect())

    want = [(2025, 1, 1, "good", 1, 11), (2025, 2, 2, "good", 1, 22), (2025, 3, 3, "empty", None, 33)]
    assert run([]) == run([1, 0, 1]) == want


def test_requests_over_files_land_failures_too(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    with open(f"{folder}/2025-1.json", "w") as file:
        file.write('[{"playerId": "a"}, {"playerId": "b"}]')
    pages = spark.createDataFrame([(2025, 1), (2025, 2)], "season int, page_no int")
    answers = crawl.answers_table(spark, folder + "/answers")
    assert crawl.crawl(pages, answers, crawl.request_pages(f"file://{folder}/{{season}}-{{page}}.json"), max_requests=2)
    got = {r["page_no"]: (r["requests"], r["outcome"], r["records"]) for r in crawl.last_answers(answers.read()).collect()}
    assert got == {1: (1, "good", 2), 2: (2, "failed", None)}
    assert answers.read().where(F.col("page_no") == 2).select("error").first()[0].startswith("URLError")
