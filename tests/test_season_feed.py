"""The fetching data source, exercised with file:// URLs (no network)."""

from __future__ import annotations

import json
import os
import tempfile

from hoopla.sources import feed
from hoopla.sources.season_feed import MOST_TASKS, parse_seasons, read_season_feed


def test_parse_seasons():
    assert parse_seasons("2021-2023, 2025") == [2021, 2022, 2023, 2025]


def test_fetches_become_landed_rows(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    # Made-up season payloads: two good pages, one empty, one malformed; 2024 is missing.
    bodies = {
        (2021, 1): json.dumps([{"playerId": "a", "playerName": "Ana", "games": 10}]),
        (2021, 2): json.dumps([{"playerId": "b", "games": "12"}, {"playerId": "c"}]),
        (2022, 1): "[]",
        (2022, 2): "[{\"playerId\": ",
        (2023, 1): json.dumps({"playerId": "d", "bio": {"age": 30}}),
    }
    for (season, page), body in bodies.items():
        with open(os.path.join(folder, f"{season}-{page}.json"), "w") as fh:
            fh.write(body)
    url = "file://" + folder + "/{season}-{page}.json"
    pages = read_season_feed(spark, url, "2021-2024", pages=2)
    rows = {(r["season"], r["page_no"]): r for r in pages.collect()}
    assert len(rows) == 8
    assert rows[(2024, 1)]["body"] is None and rows[(2024, 1)]["error"] is not None
    outcomes = {(r["season"], r["page_no"]): r["outcome"] for r in feed.payload_triage(pages).collect()}
    assert outcomes[(2021, 1)] == "good" and outcomes[(2021, 2)] == "good"
    assert outcomes[(2022, 1)] == "empty" and outcomes[(2022, 2)] == "malformed"
    assert outcomes[(2023, 1)] == "good" and outcomes[(2024, 1)] == "failed"
    flat = feed.json_flatten(pages).collect()
    assert sorted(r["player_id"] for r in flat) == ["a", "b", "c", "d"]
    assert {r["player_id"]: r["games"] for r in flat}["b"] == 12


def test_many_requests_share_a_bounded_number_of_tasks(spark):
    url = "file://" + tempfile.mkdtemp(prefix="feed-") + "/{season}-{page}.json"
    pages = read_season_feed(spark, url, "2021-2023", pages=150)
    assert pages.rdd.getNumPartitions() == MOST_TASKS
    rows = pages.collect()
    assert sorted((r["season"], r["page_no"]) for r in rows) == [(s, p) for s in (2021, 2022, 2023) for p in range(1, 151)]
    assert all(r["url"].endswith(f"/{r['season']}-{r['page_no']}.json") for r in rows)
    assert len({r["page_id"] for r in rows}) == 450
