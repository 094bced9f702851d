"""Every report and job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from riftlake import jobs
from riftlake.plans import (mastery, matches, matchups, players, quality, silver, standings, timelines,
                             )
from tests.oracle import compare

# Reports: cheap, checked on the smallest scale and on the copy with odd rows.
REPORTS = {
    "latest_summoner_state": (jobs.latest_summoner_state, players.LATEST_SUMMONER_STATE_SQL),
    "player_daily_snapshot": (jobs.player_daily_snapshot, players.PLAYER_DAILY_SNAPSHOT_SQL),
    "ladder_progress": (jobs.ladder_progress, players.LADDER_PROGRESS_SQL),
    "ladder_daily_change": (jobs.ladder_daily_change, players.LADDER_DAILY_CHANGE_SQL),
    "player_match_history": (jobs.player_match_history, players.PLAYER_MATCH_HISTORY_SQL),
    "player_champion_summary": (jobs.player_champion_summary, players.PLAYER_CHAMPION_SUMMARY_SQL),
    "player_lane_profile": (jobs.player_lane_profile, players.PLAYER_LANE_PROFILE_SQL),
    "duo_partners": (jobs.duo_partners, players.DUO_PARTNERS_SQL),
    "player_recent_form": (jobs.player_recent_form, players.PLAYER_RECENT_FORM_SQL),
    "tracked_player_fetch_coverage": (jobs.tracked_player_fetch_coverage, players.TRACKED_PLAYER_FETCH_COVERAGE_SQL),
    "summoner_name_changes": (jobs.summoner_name_changes, players.SUMMONER_NAME_CHANGES_SQL),
    "listed_match_ids": (jobs.listed_match_ids, players.LISTED_MATCH_IDS_SQL),
    "champion_win_rates": (jobs.champion_win_rates, matches.CHAMPION_WIN_RATES_SQL),
    "champion_ban_rates": (jobs.champion_ban_rates, matches.CHAMPION_BAN_RATES_SQL),
    "champion_pick_rates": (jobs.champion_pick_rates, matches.CHAMPION_PICK_RATES_SQL),
    "win_rate_by_mastery_level": (jobs.win_rate_by_mastery_level, mastery.WIN_RATE_BY_MASTERY_LEVEL_SQL),
    "gold_lead_win_rate": (jobs.gold_lead_win_rate, timelines.GOLD_LEAD_WIN_RATE_SQL),
    "objective_first_win_rate": (jobs.objective_first_win_rate, matches.OBJECTIVE_FIRST_WIN_RATE_SQL),
    "match_team_objectives": (jobs.match_team_objectives, matches.MATCH_TEAM_OBJECTIVES_SQL),
    "game_duration_by_patch": (jobs.game_duration_by_patch, matches.GAME_DURATION_BY_PATCH_SQL),
    "fetch_lag_by_day": (jobs.fetch_lag_by_day, matches.FETCH_LAG_BY_DAY_SQL),
    "mastery_latest_per_champion": (jobs.mastery_latest_per_champion, mastery.MASTERY_LATEST_PER_CHAMPION_SQL),
    "mastery_champion_totals": (jobs.mastery_champion_totals, mastery.MASTERY_CHAMPION_TOTALS_SQL),
    "mastery_untracked_players": (jobs.mastery_untracked_players, mastery.MASTERY_UNTRACKED_PLAYERS_SQL),
    "duplicate_document_report": (jobs.duplicate_document_report, quality.DUPLICATE_DOCUMENT_REPORT_SQL),
    "match_redelivery_report": (jobs.match_redelivery_report, quality.MATCH_REDELIVERY_REPORT_SQL),
    "untracked_match_ids": (jobs.untracked_match_ids, quality.UNTRACKED_MATCH_IDS_SQL),
    "orphan_match_documents": (jobs.orphan_match_documents, quality.ORPHAN_MATCH_DOCUMENTS_SQL),
    "match_roster_conflicts": (jobs.match_roster_conflicts, quality.MATCH_ROSTER_CONFLICTS_SQL),
    "timeline_gold_diff": (jobs.timeline_gold_diff, timelines.TIMELINE_GOLD_DIFF_SQL),
    "timeline_participant_curves": (jobs.timeline_participant_curves, timelines.TIMELINE_PARTICIPANT_CURVES_SQL),
    "timeline_participant_frames": (jobs.timeline_participant_frames, silver.TIMELINE_PARTICIPANT_FRAMES_SQL),
    "table_partition_stats": (jobs.table_partition_stats, jobs.TABLE_PARTITION_STATS_SQL),
    "lane_matchup_win_rates": (jobs.lane_matchup_win_rates, matchups.LANE_MATCHUP_WIN_RATES_SQL),
    "champion_item_win_rates": (jobs.champion_item_win_rates, matchups.CHAMPION_ITEM_WIN_RATES_SQL),
    "weekly_ladder_standings": (jobs.weekly_ladder_standings, standings.WEEKLY_LADDER_STANDINGS_SQL),
    "player_state_periods": (jobs.player_state_periods, standings.PLAYER_STATE_PERIODS_SQL),
    "preview_rows": (jobs.preview_rows, jobs.PREVIEW_ROWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, data_root, name, scale):
    job, sql = REPORTS[name]
    data_dir = f"{data_root}/{scale}"
    ok, message = compare(job(spark, data_dir), data_dir, sql)
    assert ok, message


@pytest.mark.parametrize("name", ["champion_win_rates", "player_recent_form", "duo_partners", "timeline_gold_diff",
                                  "win_rate_by_mastery_level", "gold_lead_win_rate"])
def test_report_matches_reference_sql_at_sf001(spark, data_root, name):
    job, sql = REPORTS[name]
    data_dir = f"{data_root}/sf0.01"
    ok, message = compare(job(spark, data_dir), data_dir, sql)
    assert ok, message
