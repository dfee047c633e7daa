"""Each job against its reference SQL over the stored tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import pytest

from hoopla.plans import audit_jobs as A
from hoopla.plans import feature_jobs as FJ
from hoopla.plans import feed_jobs as FD
from hoopla.plans import report_jobs as R
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "season_report": (R.season_report, R.SEASON_REPORT_SQL),
    "weighted_score": (R.weighted_score, R.WEIGHTED_SCORE_SQL),
    "rule_weights": (R.rule_weights_job, R.RULE_WEIGHTS_SQL),
    "player_season_dedup": (R.player_season_dedup, R.PLAYER_SEASON_DEDUP_SQL),
    "normalize_names": (R.normalize_names_job, R.NORMALIZE_NAMES_SQL),
    "player_season_panel": (FJ.player_season_panel, FJ.PLAYER_SEASON_PANEL_SQL),
    "per_game_rates": (FJ.per_game_rates, FJ.PER_GAME_RATES_SQL),
    "true_shooting": (FJ.true_shooting, FJ.TRUE_SHOOTING_SQL),
    "plus_minus": (FJ.plus_minus, FJ.PLUS_MINUS_SQL),
    "next_season_target": (FJ.next_season_target, FJ.NEXT_SEASON_TARGET_SQL),
    "season_change": (FJ.season_change, FJ.SEASON_CHANGE_SQL),
    "progression_label": (FJ.progression_label, FJ.PROGRESSION_LABEL_SQL),
    "career_gaps": (FJ.career_gaps, FJ.CAREER_GAPS_SQL),
    "career_context": (FJ.career_context, FJ.CAREER_CONTEXT_SQL),
    "usage_rate": (FJ.usage_rate, FJ.USAGE_RATE_SQL),
    "player_season_usage": (FJ.player_season_usage, FJ.PLAYER_SEASON_USAGE_SQL),
    "team_season_totals": (FJ.team_season_totals, FJ.TEAM_SEASON_TOTALS_SQL),
    "rookie_class_report": (FJ.rookie_class_report, FJ.ROOKIE_CLASS_REPORT_SQL),
    "season_fantasy_rank": (FJ.season_fantasy_rank, FJ.SEASON_FANTASY_RANK_SQL),
    "career_totals": (FJ.career_totals, FJ.CAREER_TOTALS_SQL),
    "season_leaders": (FJ.season_leaders, FJ.SEASON_LEADERS_SQL),
    "rule_set_scores": (FJ.rule_set_scores, FJ.RULE_SET_SCORES_SQL),
    "age_curve": (FJ.age_curve, FJ.AGE_CURVE_SQL),
    "tenure_curve": (FJ.tenure_curve, FJ.TENURE_CURVE_SQL),
    "predictor_correlation": (FJ.predictor_correlation, FJ.PREDICTOR_CORRELATION_SQL),
    "progression_by_age": (FJ.progression_by_age, FJ.PROGRESSION_BY_AGE_SQL),
    "progression_by_stage": (FJ.progression_by_stage, FJ.PROGRESSION_BY_STAGE_SQL),
    "position_season_profile": (FJ.position_season_profile, FJ.POSITION_SEASON_PROFILE_SQL),
    "peak_age_by_position": (FJ.peak_age_by_position, FJ.PEAK_AGE_BY_POSITION_SQL),
    "persistence_forecast": (FJ.persistence_forecast, FJ.PERSISTENCE_FORECAST_SQL),
    "trend_forecast": (FJ.trend_forecast, FJ.TREND_FORECAST_SQL),
    "duplicate_rows_audit": (A.duplicate_rows_audit, A.DUPLICATE_ROWS_AUDIT_SQL),
    "stint_reconciliation": (A.stint_reconciliation, A.STINT_RECONCILIATION_SQL),
    "stat_consistency_checks": (A.stat_consistency_checks, A.STAT_CONSISTENCY_CHECKS_SQL),
    "load_audit": (A.load_audit, A.LOAD_AUDIT_SQL),
    "recent_seasons": (FD.recent_seasons, FD.RECENT_SEASONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    df = job(spark, root)
    got = df.collect()
    want = duck(root).execute(sql).fetchall()
    assert_same_rows(got, want, df.columns)


def test_career_history_scalars_match_reference_sql(spark):
    root = data_dir("sf0.01")
    df = FJ.career_history(spark, root).drop("history")
    assert_same_rows(df.collect(), duck(root).execute(FJ.CAREER_HISTORY_SCALARS_SQL).fetchall(), df.columns)


def test_season_report_is_sorted_by_name_season_id(spark):
    rows = R.season_report(spark, data_dir("sf0.01")).select("name", "season", "player_id").collect()
    keys = [((r[0] is not None, r[0] or ""), r[1], (r[2] is not None, r[2] or "")) for r in rows]
    assert keys == sorted(keys)
