"""Physical plans stay inside the JVM, avoid pair explosions and read only needed columns."""

from __future__ import annotations

import pytest

from riftlake import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [
    jobs.latest_summoner_state, jobs.player_daily_snapshot, jobs.ladder_progress, jobs.player_match_history,
    jobs.player_champion_summary, jobs.player_lane_profile, jobs.duo_partners, jobs.player_recent_form,
    jobs.tracked_player_fetch_coverage, jobs.summoner_name_changes, jobs.listed_match_ids,
    jobs.approx_distinct_matches_per_player, jobs.champion_win_rates, jobs.champion_ban_rates, jobs.champion_pick_rates, jobs.objective_first_win_rate,
    jobs.match_team_objectives, jobs.game_duration_by_patch, jobs.approx_distinct_players_per_day,
    jobs.approx_game_duration_quantiles, jobs.fetch_lag_by_day, jobs.mastery_latest_per_champion,
    jobs.mastery_champion_totals, jobs.mastery_untracked_players, jobs.duplicate_document_report,
    jobs.match_redelivery_report, jobs.untracked_match_ids, jobs.orphan_match_documents,
    jobs.match_roster_conflicts, jobs.timeline_gold_diff, jobs.timeline_participant_curves,
    jobs.table_partition_stats, jobs.preview_rows, jobs.timeline_participant_frames,
    jobs.win_rate_by_mastery_level, jobs.gold_lead_win_rate, jobs.ladder_daily_change,
]


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_pair_explosion(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not [name for name in FORBIDDEN if name in plan]


def test_nested_columns_are_pruned_at_the_scan(spark, data_root):
    plan = _plan(jobs.champion_win_rates(spark, f"{data_root}/sf0.001"))
    text = " ".join(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "championName" in text and "goldSpent" not in text and "challenges" not in text


def test_preview_is_a_top_k_not_a_global_sort(spark, data_root):
    plan = _plan(jobs.preview_rows(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_reports_over_the_silver_table_read_only_needed_leaves(spark, data_root, scratch):
    from riftlake import schemas
    from riftlake.plans import matches, silver
    from riftlake.plans.documents import fetched_documents_from_silver
    from riftlake.sources import tables
    from riftlake.sources.tables import scan_table

    silver.silver_match_detail(tables.match_documents(spark, f"{data_root}/sf0.001")).write.parquet(
        f"{scratch}/silver")
    table = scan_table(spark, f"{scratch}/silver", schema=schemas.SILVER_MATCH)
    plan = _plan(matches.champion_win_rates(fetched_documents_from_silver(table)))
    text = " ".join(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "championName" in text and "goldSpent" not in text and "objectives" not in text
