"""Matchups, items, weekly places and state periods on hand-worked rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from riftlake.plans.matchups import champion_item_win_rates, lane_matchup_win_rates
from riftlake.plans.standings import player_state_periods, weekly_ladder_standings
from tests.builders import documents_frame, match_document, participant, snapshot, snapshots_frame


def _player(champion, team, win, position="TOP", **items):
    return participant(championId=champion, teamId=team, win=win, teamPosition=position, **items)


def _rows(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*columns).collect())


def test_matchups_count_once_from_each_side(spark):
    roster = [_player(1, 100, True), _player(2, 200, False), _player(3, 100, True, "JUNGLE"),
              _player(4, 200, False, ""), _player(5, 100, True, ""), _player(None, 200, False), _player(6, 200, None)]
    first = match_document("BR1_1", "2026-01-02", roster, [])
    mirror = match_document("BR1_2", "2026-01-02", [_player(1, 100, True), _player(1, 200, False)], [])
    found = lane_matchup_win_rates(documents_frame(spark, [first, first, mirror]))
    assert _rows(found, "teamPosition", "championId", "opponentId", "games", "wins", "win_rate") == [
        ("TOP", 1, 1, 2, 1, 0.5), ("TOP", 1, 2, 1, 1, 1.0), ("TOP", 2, 1, 1, 0, 0.0)]


def test_item_in_two_slots_counts_once_and_games_without_items_count_for_the_champion(spark):
    roster = [_player(1, 100, True, item0=7, item3=7, item6=0), _player(1, 200, False), _player(2, 200, False)]
    found = champion_item_win_rates(documents_frame(spark, [match_document("BR1_1", "2026-01-02", roster, [])]))
    assert _rows(found, "championId", "item", "games", "wins", "win_rate", "champion_win_rate") == [
        (1, 7, 1, 1, 1.0, 0.5)]


def _ladder(puuid, day, points):
    row = snapshot(puuid, day)
    row["summoner_data"]["leaguePoints"] = points
    return row


def test_equal_points_share_a_place_and_a_missed_week_gives_no_move(spark):
    monday, next_monday = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    rows = [_ladder("a", "2026-01-05", 90), _ladder("a", "2026-01-11", 50), _ladder("b", "2026-01-06", 50),
            _ladder("c", "2026-01-06", 20), _ladder("c", "2026-01-12", 80), _ladder("a", "2026-01-13", 60),
            _ladder("d", "2026-01-13", 10), _ladder("b", "2026-01-20", 10), _ladder("e", "2026-01-06", None)]
    found = weekly_ladder_standings(snapshots_frame(spark, rows + rows))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (monday, "a", 50, 1, None), (monday, "b", 50, 1, None), (monday, "c", 20, 3, None),
        (next_monday, "c", 80, 1, 2), (next_monday, "a", 60, 2, -1), (next_monday, "d", 10, 3, None),
        (dt.date(2026, 1, 19), "b", 10, 1, None)], key=str)


def test_returning_state_opens_a_new_period(spark):
    rows = [snapshot("a", "2026-01-01", name="Old"), snapshot("a", "2026-01-02", name="Old"),
            snapshot("a", "2026-01-03", name="New", revision=2), snapshot("a", "2026-01-03", name="Old"),
            snapshot("a", "2026-01-05", name="Old"), snapshot("b", "2026-01-01", name=None, ladder=False),
            snapshot("b", "2026-01-02", name=None, ladder=False)]
    found = player_state_periods(snapshots_frame(spark, rows))
    day = [dt.date(2026, 1, n) for n in range(6)[1:]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", day[0], day[2], "Old", "I"), ("a", day[2], day[4], "New", "I"), ("a", day[4], None, "Old", "I"),
        ("b", day[0], None, None, None)], key=str)
