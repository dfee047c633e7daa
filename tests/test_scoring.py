"""Scoring and the report on small hand-built rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoopla.functions.scoring import (SCORED_STATS, STANDARD_WEIGHTS, rule_set_weights, rule_weights,
                                      with_score)
from hoopla.operators.current import current_rows
from hoopla.operators.report import player_season_dedup, rule_set_scores, season_report
from hoopla.schemas import PLAYER_TOTALS

LOAD = dt.datetime(2025, 1, 1)

# (ordinal, id, name, two_made, two_attempts, ft_made, ft_attempts, three_made, rebounds, assists,
#  steals, blocks, turnovers, points, row score, report score or 'dropped')
HAND = [
    (0, "a", "ANA", 10, 20, 5, 6, 3, 8, 7, 2, 1, 4, 34, 46, 46),
    (1, "b", "BO", 10, 20, 5, 6, 3, 8, 7, None, 1, 4, 34, 38, 38),
    (2, "c", "CY", None, None, None, None, None, None, None, None, None, None, None, 0, 0),
    (3, "d", "DI", 1, 4, 0, 2, 0, 9, 0, 0, 0, 3, 2, -17, -17),
    (4, "d", "DI", 10, 20, 5, 6, 3, 8, 7, 2, 1, 4, 34, 46, "dropped"),
    (5, "d", "DI JR.", 10, 20, 5, 6, 3, 8, 7, 2, 1, 4, 34, 46, -17),
    (6, None, "ED", 10, 20, 5, 6, 3, 8, 7, 2, 1, 4, 34, 46, None),
]


def standard_rules(spark, extra=()):
    rows = [("standard", k, v, LOAD) for k, v in STANDARD_WEIGHTS.items()] + list(extra)
    return spark.createDataFrame(rows, "rule_set string, stat string, weight double, updated_at timestamp")


def hand_facts(spark):
    rows = []
    for (o, pid, name, tm, ta, fm, fa, thm, reb, ast, stl, blk, tov, pts, *_rest) in HAND:
        rec = {f.name: None for f in PLAYER_TOTALS.fields}
        rec.update(player_id=pid, player_name=name, season=2020, source_ordinal=o, loaded_at=LOAD,
                   two_made=tm, two_attempts=ta, ft_made=fm, ft_attempts=fa, three_made=thm, rebounds=reb,
                   assists=ast, steals=stl, blocks=blk, turnovers=tov, points=pts, games=1)
        rows.append(tuple(rec[f.name] for f in PLAYER_TOTALS.fields))
    return spark.createDataFrame(rows, PLAYER_TOTALS)


def test_row_scores(spark):
    scored = with_score(hand_facts(spark), rule_set_weights(standard_rules(spark)))
    got = {r["source_ordinal"]: r["fantasy_score"] for r in scored.collect()}
    assert got == {row[0]: float(row[14]) for row in HAND}


def test_report_scores_follow_first_row_of_each_player_season(spark):
    rep = season_report(current_rows(hand_facts(spark)), rule_set_weights(standard_rules(spark)))
    got = {(r["player_id"], r["name"]): r["fantasy_score"] for r in rep.collect()}
    want = {(row[1], row[2]): (None if row[15] is None else float(row[15])) for row in HAND if row[15] != "dropped"}
    assert got == want


def test_dedup_keeps_lowest_ordinal_row(spark):
    rows = player_season_dedup(current_rows(hand_facts(spark))).collect()
    assert sorted(r["source_ordinal"] for r in rows) == [0, 1, 2, 3, 5, 6]


def test_empty_rule_set_scores_zero(spark):
    empty = standard_rules(spark).where(F.lit(False))
    scored = with_score(hand_facts(spark), rule_set_weights(empty))
    assert {r["fantasy_score"] for r in scored.collect()} == {0.0}


def test_repeated_stat_fails_the_job(spark):
    rules = standard_rules(spark, extra=[("standard", "points", 3.0, LOAD)])
    with pytest.raises(Exception, match="more than once"):
        with_score(hand_facts(spark), rule_set_weights(rules)).collect()


def test_exact_copy_of_a_rule_counts_once(spark):
    rules = standard_rules(spark, extra=[("standard", "points", 1.0, LOAD)])
    scored = with_score(hand_facts(spark), rule_set_weights(rules))
    assert scored.where("source_ordinal = 0").first()["fantasy_score"] == 46.0


def test_rule_weights_flags_and_ignores(spark):
    rules = spark.createDataFrame([
        ("s", "points", 1.0, LOAD), ("s", "Points", 9.0, LOAD), ("s", "fouls", -0.5, LOAD),
        ("d", "assists", 2.0, LOAD), ("d", "assists", 3.0, LOAD), ("d", "points", 1.0, LOAD),
    ], "rule_set string, stat string, weight double, updated_at timestamp")
    got = {r["rule_set"]: r for r in rule_weights(rules).collect()}
    assert got["s"]["w_points"] == 1.0 and got["s"]["ignored_rules"] == 2 and not got["s"]["has_duplicates"]
    assert got["d"]["w_assists"] is None and got["d"]["w_points"] == 1.0 and got["d"]["has_duplicates"]


def test_rule_set_scores_skip_sets_with_repeats(spark):
    rules = standard_rules(spark, extra=[("dup", "points", 1.0, LOAD), ("dup", "points", 2.0, LOAD),
                                         ("pts", "points", 1.0, LOAD)])
    rows = rule_set_scores(current_rows(hand_facts(spark)), rules).collect()
    assert {r["rule_set"] for r in rows} == {"standard", "pts"}
    pts = {r["player_id"]: r["fantasy_score"] for r in rows if r["rule_set"] == "pts"}
    assert pts == {"a": 34.0, "b": 34.0, "c": 0.0, "d": 2.0}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-5, 5, allow_nan=False), min_size=len(SCORED_STATS), max_size=len(SCORED_STATS)),
       st.floats(-3, 3, allow_nan=False))
def test_score_is_linear_in_the_weights(spark, weights, k):
    def rules(ws):
        rows = [("x", s, float(w), LOAD) for s, w in zip(SCORED_STATS, ws)]
        return spark.createDataFrame(rows, "rule_set string, stat string, weight double, updated_at timestamp")

    facts = hand_facts(spark)
    base = {r["source_ordinal"]: r["fantasy_score"] for r in with_score(facts, rule_set_weights(rules(weights), "x")).collect()}
    scaled = {r["source_ordinal"]: r["fantasy_score"]
              for r in with_score(facts, rule_set_weights(rules([k * w for w in weights]), "x")).collect()}
    for key, value in base.items():
        assert scaled[key] == pytest.approx(k * value, abs=1e-6)
