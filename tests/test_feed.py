"""Feed triage, page choice and record flattening against a plain-Python reading of the pages."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from hoopla.plans import feed_jobs
from hoopla.schemas import FEED_PAGES
from hoopla.sources import feed
from tests.conftest import data_dir

FIELDS = [(path, col, dtype) for path, col, dtype in feed.RECORD_FIELDS]


def py_outcome(status, error, body):
    if status is None or status < 200 or status > 299 or error is not None:
        return "failed", None
    if body is None:
        return "malformed", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if doc is None or doc == [] or doc == {}:
        return "empty", None
    if isinstance(doc, list):
        return "good", doc
    if isinstance(doc, dict):
        return "good", [doc]
    return "good", None


def py_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v) or v != math.floor(v)):
            return None
        return int(v)
    return None


def py_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def py_string(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def py_field(rec, path, dtype):
    v = rec
    for part in path.split("."):
        if not isinstance(v, dict):
            return None
        v = v.get(part)
    if dtype == "string":
        return py_string(v)
    if dtype == "double":
        return py_double(v)
    return py_int(v)


def load_pages(folder):
    return pq.read_table(f"{data_dir(folder)}/feed_pages.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triage_matches_python(spark, folder):
    pages = load_pages(folder)
    want = {}
    for p in pages:
        outcome, recs = py_outcome(p["http_status"], p["error"], p["body"])
        want[p["page_id"]] = (outcome, len(recs) if outcome == "good" and recs is not None else None)
    got = {r["page_id"]: (r["outcome"], r["records"]) for r in feed_jobs.payload_triage(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_pages_match_python(spark, folder):
    pages = load_pages(folder)
    groups = {}
    for p in pages:
        groups.setdefault((p["season"], p["page_no"]), []).append(p)
    want = {}
    for key, fetches in groups.items():
        order = sorted(fetches, key=lambda p: (p["fetched_at"], p["page_id"]))
        good = [p for p in order if py_outcome(p["http_status"], p["error"], p["body"])[0] == "good"]
        chosen = good[-1]["page_id"] if good else None
        outcome = "good" if good else py_outcome(order[-1]["http_status"], order[-1]["error"], order[-1]["body"])[0]
        want[key] = (len(fetches), chosen, outcome)
    got = {(r["season"], r["page_no"]): (r["fetches"], r["chosen_page_id"], r["outcome"])
           for r in feed_jobs.latest_pages(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_python(spark, folder):
    want = {}
    for p in load_pages(folder):
        outcome, recs = py_outcome(p["http_status"], p["error"], p["body"])
        if outcome != "good":
            continue
        for i, rec in enumerate(recs):
            row = {"season": p["season"], "feed_season": py_field(rec, "season", "string")}
            for path, col, dtype in FIELDS:
                row[col] = py_field(rec, path, dtype)
            want[(p["page_id"], i)] = row
    got = {}
    for r in feed_jobs.json_flatten(spark, data_dir(folder)).collect():
        d = r.asDict()
        got[(d.pop("page_id"), d.pop("record_index"))] = d
    assert got.keys() == want.keys()
    for key, row in want.items():
        for col, value in row.items():
            g = got[key][col]
            if isinstance(value, float):
                assert g == pytest.approx(value), (key, col)
            else:
                assert g == value, (key, col, g, value)


def test_payload_cases(spark):
    # Made-up fetches covering each outcome.
    rows = [
        (1, 2021, 1, "u", 200, dt.datetime(2026, 1, 1), '[{"playerId":"a"},{"playerId":"b"}]', None),
        (2, 2021, 2, "u", 200, dt.datetime(2026, 1, 1), ' {"playerId":"a","bio":{"age":24}} ', None),
        (3, 2021, 3, "u", 200, dt.datetime(2026, 1, 1), "[]", None),
        (4, 2021, 4, "u", 200, dt.datetime(2026, 1, 1), "{}", None),
        (5, 2021, 5, "u", 200, dt.datetime(2026, 1, 1), "null", None),
        (6, 2021, 6, "u", 200, dt.datetime(2026, 1, 1), "", None),
        (7, 2021, 7, "u", 502, dt.datetime(2026, 1, 1), "<html>", None),
        (8, 2021, 8, "u", 429, dt.datetime(2026, 1, 1), '{"error":"rate limited"}', "HTTP 429"),
        (9, 2021, 9, "u", None, dt.datetime(2026, 1, 1), None, "read timeout"),
        (10, 2021, 10, "u", 200, dt.datetime(2026, 1, 1), '[{"playerId":"a"', None),
        (11, 2021, 11, "u", 200, dt.datetime(2026, 1, 1), '[{"games":"12","points":12.0,"steals":12.5,"blocks":true}]', None),
    ]
    pages = spark.createDataFrame(rows, FEED_PAGES)
    got = {r["page_id"]: (r["outcome"], r["records"]) for r in feed.payload_triage(pages).collect()}
    assert got == {1: ("good", 2), 2: ("good", 1), 3: ("empty", None), 4: ("empty", None), 5: ("empty", None),
                   6: ("malformed", None), 7: ("failed", None), 8: ("failed", None), 9: ("failed", None),
                   10: ("malformed", None), 11: ("good", 1)}
    flat = {(r["page_id"], r["record_index"]): r for r in feed.json_flatten(pages).collect()}
    assert flat[(2, 0)]["age"] == 24 and flat[(1, 1)]["player_id"] == "b"
    odd = flat[(11, 0)]
    assert (odd["games"], odd["points"], odd["steals"], odd["blocks"]) == (12, 12, None, None)


def test_field_profile_counts_chosen_records(spark):
    prof = {(r["season"], r["field"]): r for r in feed_jobs.feed_field_profile(spark, data_dir("sf0.01")).collect()}
    seasons = {s for s, _ in prof}
    for s in seasons:
        rec = prof[(s, "playerId")]
        assert rec["present"] <= rec["records"] and rec["non_null"] <= rec["present"]
        assert rec["wrong_type"] is not None
    unmapped = [r for (s, f), r in prof.items() if f not in {p.split(".")[0] for p, _, _ in FIELDS} | {"season"}]
    assert all(r["wrong_type"] is None for r in unmapped)


def test_field_profile_matches_python(spark):
    folder = "sf0.01"
    pages = load_pages(folder)
    groups = {}
    for p in pages:
        groups.setdefault((p["season"], p["page_no"]), []).append(p)
    records = {}
    for fetches in groups.values():
        good = [p for p in sorted(fetches, key=lambda p: (p["fetched_at"], p["page_id"]))
                if py_outcome(p["http_status"], p["error"], p["body"])[0] == "good"]
        if good:
            records.setdefault(good[-1]["season"], []).extend(py_outcome(200, None, good[-1]["body"])[1])
    mapped = {path.split(".")[0]: (path, dtype) for path, _, dtype in FIELDS if "." not in path}
    mapped["season"] = ("season", "string")
    want = {}
    for season, recs in records.items():
        fields = sorted({k for r in recs for k in r})
        for f in fields:
            present = [r[f] for r in recs if f in r]
            non_null = [v for v in present if v is not None]
            if f in mapped:
                wrong = sum(1 for r in recs if f in r and r[f] is not None and py_field(r, *mapped[f]) is None)
            elif f in ("bio", "onCourt"):
                wrong = sum(1 for v in non_null if not isinstance(v, dict))
            else:
                wrong = None
            want[(season, f)] = (len(recs), len(present), len(non_null), wrong)
    got = {(r["season"], r["field"]): (r["records"], r["present"], r["non_null"], r["wrong_type"])
           for r in feed_jobs.feed_field_profile(spark, data_dir(folder)).collect()}
    assert got == want


def test_bodies_have_to_be_one_complete_value(spark):
    bodies = {  # made-up bodies and what they are
        '[{"playerId":"a"}]<html>': "malformed", '{"a":1}{"b":2}': "malformed", "[]]": "malformed", "1,2": "malformed",
        '{"a":1},"x":{"b":2}': "malformed", "": "malformed", " ": "malformed", '[{"a":1}],': "malformed",
        "[null]": "good", '{"playerId":"a","playerId":"b"}': "good", ' [{"a":1}]\n': "good",
        "[]": "empty", " {} ": "empty", "null": "empty",
    }
    pages = spark.createDataFrame(
        [(i, 2025, 1, 200, None, b) for i, b in enumerate(bodies)],
        "page_id long, season int, page_no int, http_status int, error string, body string")
    got = {list(bodies)[r["page_id"]]: r["outcome"] for r in feed.payload_triage(pages).collect()}
    assert got == bodies


def test_odd_numbers_give_null_instead_of_failing(spark):
    values = {"3000000000": None, '"12f"': None, '"1d"': None, '"12"': 12, "12.0": 12, '"NaN"': None, "true": None}
    record = lambda v: '{"bio":{"age":%s},"points":%s}' % (v, v)
    body = "[" + ",".join(map(record, values)) + ',{"points":9223372036854775808},{"points":9223372036854775807}]'
    pages = spark.createDataFrame([(1, 2025, 1, 200, None, body)],
                                  "page_id long, season int, page_no int, http_status int, error string, body string")
    rows = feed.json_flatten(pages).orderBy("record_index").collect()
    assert [r["age"] for r in rows][:-2] == list(values.values())
    assert [r["points"] for r in rows] == [3000000000, *list(values.values())[1:], None, 9223372036854775807]
