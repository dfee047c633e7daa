"""Audits and career arrays against plain-Python computations over the stored rows."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from hoopla.functions.names import clean_name_python
from hoopla.plans import audit_jobs, feature_jobs
from hoopla.schemas import PLAYER_TOTALS
from tests.conftest import data_dir


def stored_rows(folder):
    return pq.read_table(f"{data_dir(folder)}/player_totals.parquet").to_pylist()


def current(rows):
    latest = {}
    for r in rows:
        key = (r["season"], r["source_ordinal"])
        if key not in latest or r["loaded_at"] > latest[key]["loaded_at"]:
            latest[key] = r
    return list(latest.values())


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (a != a and b != b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatement_diff(spark, folder):
    rows = stored_rows(folder)
    by_key = collections.defaultdict(dict)
    for r in rows:
        by_key[(r["season"], r["source_ordinal"])][r["loaded_at"]] = r
    cols = sorted(f.name for f in PLAYER_TOTALS.fields if f.name not in ("season", "source_ordinal", "loaded_at"))
    want = {}
    for key, versions in by_key.items():
        if len(versions) < 2:
            continue
        first, last = versions[min(versions)], versions[max(versions)]
        changed = [c for c in cols if not _same(first[c], last[c])]
        if changed:
            want[key] = (last["player_id"], changed)
    got = {(r["season"], r["source_ordinal"]): (r["player_id"], list(r["changed_columns"]))
           for r in audit_jobs.restatement_diff(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_conflicts(spark, folder):
    names = collections.defaultdict(set)
    for r in current(stored_rows(folder)):
        if r["player_id"] is not None:
            names[r["player_id"]].add(clean_name_python(r["player_name"]))
    want = {pid: sorted(v) for pid, v in names.items() if len(v) >= 2}
    got = {r["player_id"]: list(r["names"]) for r in audit_jobs.name_conflicts(spark, data_dir(folder)).collect()}
    assert got == want
    assert all(r["n_names"] == len(r["names"]) for r in audit_jobs.name_conflicts(spark, data_dir(folder)).collect())


def test_identity_links_are_connected_components(spark):
    folder = "sf0.01"
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = set()
    for r in current(stored_rows(folder)):
        if r["player_id"] is None or r["player_name"] is None:
            continue
        pid, name = ("i", r["player_id"]), ("n", clean_name_python(r["player_name"]))
        parent.setdefault(pid, pid)
        parent.setdefault(name, name)
        union(pid, name)
        ids.add(r["player_id"])
    members = collections.defaultdict(list)
    for pid in ids:
        members[find(("i", pid))].append(pid)
    want = {}
    for group in members.values():
        for pid in group:
            want[pid] = (min(group), len(group))
    got = {r["player_id"]: (r["component"], r["component_size"])
           for r in audit_jobs.player_identity_links(spark, data_dir(folder)).collect()}
    assert got == want


def test_career_history_and_sequences(spark):
    root = data_dir("sf0.01")
    rates = {(r["player_id"], r["season"]): r for r in feature_jobs.per_game_rates(spark, root).collect()}
    panel_age = {(r["player_id"], r["season"]): r["age"] for r in feature_jobs.player_season_panel(spark, root).collect()}
    seasons = collections.defaultdict(list)
    for pid, season in rates:
        seasons[pid].append(season)
    hist = {(r["player_id"], r["season"]): r for r in feature_jobs.career_history(spark, root).collect()}
    for (pid, season), r in hist.items():
        earlier = sorted(s for s in seasons[pid] if s < season)
        assert [h["season"] for h in r["history"]] == earlier
        assert [h["ppg"] for h in r["history"]] == [rates[(pid, s)]["ppg"] for s in earlier]
        assert r["prior_seasons"] == len(earlier)
        assert r["prev_season"] == (earlier[-1] if earlier else None)
    seq = {r["player_id"]: r for r in feature_jobs.career_sequences(spark, root).collect()}
    assert set(seq) == set(seasons)
    for pid, r in seq.items():
        ss = sorted(seasons[pid])
        assert [e["season"] for e in r["seasons"]] == ss
        assert [e["age"] for e in r["seasons"]] == [panel_age[(pid, s)] for s in ss]
        assert (r["n_seasons"], r["first_season"], r["last_season"]) == (len(ss), ss[0], ss[-1])


def test_later_season_never_changes_earlier_features(spark):
    from pyspark.sql import functions as F

    from hoopla.operators import features as FE
    from hoopla.plans import common

    root = data_dir("sf0.01")
    panel = common.panel(spark, root)
    bio = common.bio(spark, root)
    base = FE.feature_table(panel, bio).drop("next_ppg", "delta_ppg", "pct_ppg", "label")
    edited = panel.withColumn("points", F.when(F.col("season") == 2025, F.col("points") * 3).otherwise(F.col("points")))
    changed = FE.feature_table(edited, bio).drop("next_ppg", "delta_ppg", "pct_ppg", "label")
    early = "season < 2025"
    assert base.where(early).exceptAll(changed.where(early)).count() == 0
