"""The range-partitioned rank against a direct count, with ties, NULLs and many partitions."""

from __future__ import annotations

import random

from hoopla.operators.ranking import rank_within


def test_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        group = rnd.choice([1, 2, 3]) if i % 50 else 1  # group 1 is the large one
        value = None if i % 97 == 0 else float(rnd.choice(range(40)))
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id int, g int, v double")
    got = {r["id"]: (r["rank"], r["group_size"]) for r in rank_within(df, "g", "v", partitions=7).collect()}
    present = [r for r in rows if r[2] is not None]
    want = {}
    for i, g, v in present:
        greater = sum(1 for _, g2, v2 in present if g2 == g and v2 > v)
        size = sum(1 for _, g2, _ in present if g2 == g)
        want[i] = (1 + greater, size)
    assert got == want


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    rows = spark.range(3000).selectExpr("id % 3 AS season", "id % 700 AS value").repartition(4)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rank_within(rows, "season", "value", partitions=7).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = {s: [r["value"] for r in got if r["season"] == s] for s in range(3)}
    assert len(got) == 3000
    assert all(r["rank"] == 1 + sum(v > r["value"] for v in values[r["season"]]) for r in got)
