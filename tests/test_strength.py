"""The objective model and player ratings against plain calculations. All matches are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from riftlake import schemas
from riftlake.plans.strength import objective_win_model, player_ratings
from tests.builders import documents_frame, match_document, participant, team

WEEK = 7 * 24 * 3600 * 1000


def _teams(draw, won):
    sides = [team(100, won), team(200, not won)]
    for side in sides:
        for objective in side["objectives"].values():
            objective["kills"] = draw.randrange(4) + (1 if side["win"] else 0)
    return sides


def test_objective_weights_minimise_the_penalised_loss(spark):
    draw = random.Random(1)
    matches = [_teams(draw, draw.random() < 0.6) for _ in range(60)]
    odd = [[team(100, True)], [team(100, True), team(100, True), team(200, False)], [team(100, None), team(200, True)], None]
    rows = [match_document(f"BR1_{n}", "2026-01-02", [], teams) for n, teams in enumerate(matches + odd)]
    found = {r.objective: math.log(r.odds_ratio) for r in objective_win_model(documents_frame(spark, rows + rows[:5])).collect()}
    assert set(found) == {*schemas.ALL_OBJECTIVES, "intercept"}
    slopes = defaultdict(float)
    for blue, red in matches:
        leads = {name: blue["objectives"][name]["kills"] - red["objectives"][name]["kills"] for name in schemas.ALL_OBJECTIVES}
        leads["intercept"] = 1
        error = 1 / (1 + math.exp(-sum(found[name] * lead for name, lead in leads.items()))) - blue["win"]
        for name, lead in leads.items():
            slopes[name] += error * lead / len(matches)
    for name in schemas.ALL_OBJECTIVES:
        slopes[name] += 0.01 * found[name]
    assert max(map(abs, slopes.values())) < 1e-6  # the minimum is where every slope is zero


def test_no_objective_weights_when_all_matches_end_alike(spark):
    rows = [match_document("BR1_1", "2026-01-02", [], [team(100, True), team(200, False)])]
    assert objective_win_model(documents_frame(spark, rows)).collect() == []
    assert objective_win_model(documents_frame(spark, [])).collect() == []


def test_ratings_follow_the_weeks(spark):
    draw, rows, games = random.Random(2), [], []
    for number in range(24):
        players, won = draw.sample("abcdefgh", 4), draw.random() < 0.5
        roster = [participant(puuid=p, teamId=100 if k < 2 else 200, win=(k < 2) == won) for k, p in enumerate(players)]
        week = draw.randrange(3)
        games.append((week, roster))
        ignored = [participant(puuid=None, teamId=300, win=True), participant(puuid="z", teamId=100)]
        rows.append(match_document(f"BR1_{number}", "2026-02-02", roster + ignored, [], creation=1_767_600_000_000 + week * WEEK))
    third = [participant(puuid=p, teamId=t, win=True) for p, t in (("a", 100), ("b", 200), ("c", 300))]
    rows += [match_document("BR1_90", "2026-02-02", third, []), match_document("BR1_91", "2026-02-02", third[:1], []),
             match_document("BR1_92", "2026-02-02", info=False), rows[0]]
    ratings, played = defaultdict(lambda: 1500.0), defaultdict(int)
    for week in range(3):
        before = defaultdict(lambda: 1500.0, ratings)
        for roster in (roster for when, roster in games if when == week):
            for player in roster:
                own, other = (sum(before[p["puuid"]] for p in roster if (p["teamId"] == player["teamId"]) == same) / 2
                              for same in (True, False))
                ratings[player["puuid"]] += 16 * (player["win"] - 1 / (1 + 10 ** ((other - own) / 400)))
                played[player["puuid"]] += 1
    found = {r.puuid: (r.rating, r.games) for r in player_ratings(documents_frame(spark, rows)).collect()}
    assert {p: n for p, (_, n) in found.items()} == dict(played)
    assert {p: r for p, (r, _) in found.items()} == pytest.approx(dict(ratings))
    assert player_ratings(documents_frame(spark, [])).collect() == []
