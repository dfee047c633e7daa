"""Coming-season forecasts and repairs of the stored facts against plain Python and numpy."""

from __future__ import annotations

import collections
import os
import re
import tempfile

import numpy as np
import pytest

from hoopla.functions.names import clean_name_python
from hoopla.operators import comparable, outlook, repair
from hoopla.plans import feature_jobs, feed_jobs, repair_jobs, report_jobs, season_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_quality_and_careers import current, stored_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def fit(rows, features, target):
    """Least-squares predictor learned from the rows that have every value."""
    complete = [r for r in rows if r[target] is not None and all(r[f] is not None for f in features)]
    inputs = np.array([[1.0, *[r[f] for f in features]] for r in complete])
    weights = np.linalg.lstsq(inputs, np.array([r[target] for r in complete], dtype=float), rcond=None)[0]
    return lambda r: None if any(r[f] is None for f in features) else float(weights @ [1.0, *[r[f] for f in features]])


def by_pair(df):
    return {(r["player_id"], r["season"]): r.asDict() for r in df.collect()}


def test_outlook_matches_numpy(spark):
    root = data_dir("sf0.01")
    rows = by_pair(feature_jobs.feature_table(spark, root))
    for key, change in by_pair(feature_jobs.season_change(spark, root)).items():
        rows[key] |= change | {"age2": None if rows[key]["age"] is None else rows[key]["age"] ** 2}
    newest = max(season for _, season in rows)
    got = by_pair(season_jobs.season_outlook(spark, root))
    assert set(got) == {key for key in rows if key[1] == newest}
    for stat in ["ppg", "rpg", "apg"]:
        predict = fit([r for r in rows.values() if r["season"] < newest],
                      ["ppg", "rpg", "apg", "mpg", "age", "age2", "tenure"], "pct_" + stat)
        for key, r in got.items():
            percent = predict(rows[key])
            assert r["pred_pct_" + stat] == (percent if percent is None else pytest.approx(percent, rel=1e-5, abs=1e-5))
            if percent is None:
                assert r["next_" + stat] is None and r["outlook_" + stat] is None
            else:
                assert r["next_" + stat] == pytest.approx(rows[key][stat] * (1 + percent / 100), rel=1e-5, abs=1e-5)
                assert r["outlook_" + stat] == (3 if percent > 10 else 1 if percent < -10 else 2)


def test_outlook_without_earlier_seasons_is_unknown(spark):
    columns = "player_id string, season int, " + ", ".join(
        f"{c} double" for c in ["ppg", "rpg", "apg", "mpg", "age", "tenure", "pct_ppg", "pct_rpg", "pct_apg"])
    row = ("a", 2025, 1.0, 1.0, 1.0, 1.0, 20.0, 1.0, None, None, None)
    only, = outlook.season_outlook(spark.createDataFrame([row], columns)).collect()
    assert [only["pred_pct_ppg"], only["next_ppg"], only["outlook_ppg"]] == [None, None, None]
    assert outlook.season_outlook(spark.createDataFrame([], columns)).collect() == []


def test_draft_board_matches_numpy(spark):
    root = data_dir("sf0.01")
    rows = by_pair(feature_jobs.career_context(spark, root))
    games = by_pair(feature_jobs.player_season_panel(spark, root))
    scores = {(r["player_id"], r["season"]): r["fantasy_score"] for r in report_jobs.season_report(spark, root).collect()}
    for (player, season), r in rows.items():
        r |= {"games": games[player, season]["games"], "score": scores[player, season],
              "next": scores.get((player, season + 1)), "age2": None if r["age"] is None else r["age"] ** 2}
    newest = max(season for _, season in rows)
    predict = fit([r for r in rows.values() if r["season"] < newest], ["score", "games", "age", "age2", "tenure"], "next")
    want = {r["player_id"]: predict(r) for r in rows.values() if r["season"] == newest and predict(r) is not None}
    got = {r["player_id"]: r for r in season_jobs.draft_board(spark, root, replacement_rank=5).collect()}
    assert {player: r["projected_score"] for player, r in got.items()} == pytest.approx(want, rel=1e-6)
    groups = collections.defaultdict(list)
    for player, r in got.items():
        assert r["position"] == rows[player, newest]["position"]
        groups[r["position"]].append(r)
    for members in groups.values():
        for r in members:
            assert r["position_rank"] == 1 + sum(o["projected_score"] > r["projected_score"] for o in members)
        replacement = min(o["projected_score"] for o in members if o["position_rank"] <= 5)
        assert all(r["value"] == r["projected_score"] - replacement for r in members)
    for r in got.values():
        assert r["draft_rank"] == 1 + sum(o["value"] > r["value"] for o in got.values())


@pytest.mark.parametrize("tile_rows", [4000, 20])
def test_comparable_players_are_the_nearest_of_all(spark, tile_rows, monkeypatch):
    monkeypatch.setattr(comparable, "BLOCK_ROWS", 20_000 if tile_rows == 4000 else 15)
    table = feature_jobs.materialized_features(spark, data_dir("sf0.01"))
    rates = ["ppg", "rpg", "apg", "mpg"]
    rows = [r for r in table.collect() if all(r[c] is not None for c in ["age", *rates])]
    newest = max(r["season"] for r in rows)
    earlier = [r for r in rows if r["season"] < newest and r["delta_ppg"] is not None]
    points = np.array([[r[c] for c in rates] for r in earlier])
    spread = points.std(axis=0)
    got = collections.defaultdict(dict)
    for r in comparable.comparable_players(table, tile_rows=tile_rows).collect():
        got[r["player_id"]][r["similar_id"], r["similar_season"]] = (r["distance"], r["delta_ppg"])
    for player in (r for r in rows if r["season"] == newest):
        distances = np.sqrt((((points - [player[c] for c in rates]) / spread) ** 2).sum(axis=1))
        others = {(r["player_id"], r["season"]): (d, r["delta_ppg"]) for r, d in zip(earlier, distances)
                  if r["age"] == player["age"] and r["player_id"] != player["player_id"]}
        found = got.pop(player["player_id"], {})
        assert sorted(d for d, _ in found.values()) == pytest.approx(sorted(d for d, _ in others.values())[:10])
        assert all(found[pair] == pytest.approx(others[pair]) for pair in found)
    assert not got


@FOLDERS
def test_cleanup_keeps_each_record_once_and_all_removed_rows(spark, folder):
    stored, store = stored_rows(folder), tempfile.mkdtemp(prefix="cleanup-")
    kept = repair_jobs.fact_table_cleanup(spark, data_dir(folder), store=store)
    want = [tuple(r[c] for c in kept.columns) for r in current(stored)]
    rows = [tuple(v.replace(tzinfo=None) if c == "loaded_at" else v for c, v in zip(kept.columns, r)) for r in want]
    assert_same_rows(kept.collect(), rows, kept.columns)
    version, = os.listdir(os.path.join(store, "clean_player_totals"))
    fates = {r["fate"]: r["count"] for r in
             spark.read.parquet(os.path.join(store, "clean_player_totals", version)).groupBy("fate").count().collect()}
    latest = {(r["season"], r["source_ordinal"]): r["loaded_at"] for r in current(stored)}
    superseded = sum(r["loaded_at"] < latest[r["season"], r["source_ordinal"]] for r in stored)
    assert fates.get("superseded", 0) == superseded
    assert sum(fates.values()) == len(stored)
    assert {r["fate"] for r in repair.with_fate(kept).select("fate").collect()} == {"kept"}


@FOLDERS
def test_missing_ids_are_found_by_name_and_birth_season(spark, folder):
    evidence, want = collections.defaultdict(set), {}
    rows = current(stored_rows(folder))

    def key(r):
        name = clean_name_python(r["player_name"], null_as=None)
        name = None if name is None else re.sub(" +", " ", name).strip(" ")
        return name, None if r["age"] is None else r["season"] - r["age"]

    for r in rows:
        if r["player_id"] is not None and None not in key(r):
            evidence[key(r)].add(r["player_id"])
    for r in rows:
        if r["player_id"] is None:
            found = evidence.get(key(r), set())
            want[r["season"], r["source_ordinal"]] = (key(r)[0], len(found), min(found) if len(found) == 1 else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in repair_jobs.missing_id_repair(spark, data_dir(folder)).collect()}
    assert got == want


@FOLDERS
def test_refresh_impact_compares_both_reports(spark, folder):
    root = data_dir(folder)
    stored = {(r["season"], r["player_id"]): r["fantasy_score"] for r in report_jobs.season_report(spark, root).collect()}
    delivered = {r["season"] for r in feed_jobs.season_ingest(spark, root).select("season").distinct().collect()}
    fresh = {(r["season"], r["player_id"]): r["fantasy_score"] for r in feed_jobs.full_refresh(spark, root).collect()}
    want = {}
    for season, player in stored.keys() | fresh.keys():
        if season in delivered and player is not None:
            pair, old, new = (season, player), stored.get((season, player)), fresh.get((season, player))
            status = "added" if pair not in stored else "removed" if pair not in fresh else "same" if old == new else "changed"
            want[pair] = (status, old, new)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in repair_jobs.refresh_impact(spark, root).collect()}
    assert got == want
