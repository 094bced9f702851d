"""Sets chosen together, influence, traits and play sessions against plain calculations. All matches are made up."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from statistics import mean, pstdev

import numpy as np
import pytest
from riftlake.plans.influence import ladder_player_traits, player_influence, write_victories
from riftlake.plans.together import champion_compositions, items_bought_together
from tests.builders import documents_frame, match_document, participant, snapshot, snapshots_frame


def _documents(spark, rosters):
    rows = [match_document(f"M_{n}", "2026-01-02", roster, []) for n, roster in enumerate(rosters)]
    return documents_frame(spark, [*rows, *rows[:3], match_document("M_900", "2026-01-02", None, None),
                                   match_document("M_901", "2026-01-02", info=False)])


def _counts(groups, sizes):
    return Counter(part for group in groups for size in sizes for part in combinations(sorted(group), size))


def test_item_sets_equal_counting_all_sets(spark):
    draw = random.Random(3)
    slots = [[draw.choice([0, None, 9, 10, 10, 11, 100, 3000, draw.randrange(1, 60)]) for _ in range(7)] for _ in range(90)]
    players = [participant(**{f"item{n}": item for n, item in enumerate(row)}) for row in slots]
    held = [set(row) - {0, None} for row in slots]
    held = [group for group in held if group]
    found = _counts(held, (1, 2, 3, 4))
    for share in (Fraction(1, 1000), Fraction(1, 10), Fraction(2, 5)):
        expected = {part: n for part, n in found.items() if n >= share * len(held)}
        got = items_bought_together(_documents(spark, [players[:50], players[50:], [participant()]]), share).collect()
        assert {tuple(map(int, r["items"].split(","))): r["inventories"] for r in got} == expected and len(got) == len(expected)
        for row in got:
            by_chance = np.prod([found[int(item),] / len(held) for item in row["items"].split(",")])
            assert row["lift"] == pytest.approx(row["inventories"] / len(held) / by_chance)
    assert items_bought_together(documents_frame(spark, [])).collect() == []


def test_compositions_equal_counting_all_sets(spark):
    draw, rosters, teams = random.Random(4), [], []
    for number in range(40):
        roster = []
        for side in (100, 200):
            picks = [draw.randrange(1, 9) for _ in range(draw.randrange(1, 7))]
            roster += [participant(championId=pick, teamId=side, win=number % 2 == side // 200) for pick in picks]
            teams.append((set(picks), number % 2 == side // 200))
        rosters.append(roster + [participant(championId=99, teamId=100), participant(teamId=300, win=True)])
    n, wins = _counts([t for t, _ in teams], (2, 3, 4, 5)), _counts([t for t, won in teams if won], (2, 3, 4, 5))
    got = champion_compositions(_documents(spark, rosters), Fraction(1, 20)).collect()
    assert {tuple(map(int, r["champions"].split(","))): (r["teams"], r["wins"]) for r in got} == {
        part: (count, wins[part]) for part, count in n.items() if 20 * count >= len(teams)}
    assert all(r["win_rate"] == r["wins"] / r["teams"] for r in got)


def _influence(pairs):
    """Solves the equations as they stand: 0.15 + 0.85 * (shares of beaten players + undefeated players' / N)."""
    names = sorted({name for pair in pairs for name in pair})
    beaten = np.zeros((len(names), len(names)))
    for (winner, loser), n in pairs.items():
        beaten[names.index(winner), names.index(loser)] = n
    defeats = beaten.sum(axis=0)
    passed = np.where(defeats > 0, beaten / np.maximum(defeats, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15))))


@pytest.mark.parametrize("games", ["random", "circle", "two who take turns", "one"])
def test_influence_solves_its_equations(spark, games):
    draw = random.Random(5)
    duels = {"random": [(draw.sample("abcdefghijkl", 2), draw.sample("mnopabq", 2)) for _ in range(25)],
             "circle": [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")],
             "two who take turns": [("a", "b"), ("b", "a"), ("b", "a"), ("c", "b")], "one": [("a", "b")]}[games]
    pairs = Counter((w, x) for winners, losers in duels for w in winners for x in losers if w != x)
    ignored = [participant(puuid=None, teamId=200, win=False), participant(puuid="z", teamId=200)]
    rosters = [[participant(puuid=p, teamId=100, win=True) for p in winners]
               + [participant(puuid=p, teamId=200, win=False) for p in losers] + ignored for winners, losers in duels]
    got = {r["puuid"]: r for r in player_influence(_documents(spark, rosters)).collect()}
    assert {p: r["influence"] for p, r in got.items()} == pytest.approx(_influence(pairs), rel=0.001)
    assert mean(r["influence"] for r in got.values()) == pytest.approx(1)
    assert all(r["victories"] == sum(n for (w, _), n in pairs.items() if w == p)
               and r["defeats"] == sum(n for (_, x), n in pairs.items() if x == p) for p, r in got.items())


def test_no_matches_no_influence(spark):
    assert player_influence(documents_frame(spark, [])).collect() == []


def test_victories_hold_numbers_instead_of_long_ids(spark, scratch):
    rosters = [[participant(puuid=p * 78, teamId=100 + 100 * (p in losers), win=p not in losers) for p in "abcd"]
               for losers in ("cd", "bd")]
    players, pairs = write_victories(_documents(spark, rosters), scratch)
    assert dict(pairs.dtypes) == {"winner": "bigint", "loser": "bigint", "n": "bigint"}
    names = {r["player"]: r["puuid"][0] for r in players.collect()}
    assert len(names) == players.count() == 4
    assert {(names[r["winner"]] + names[r["loser"]], r["n"]) for r in pairs.collect()} == {
        ("ac", 1), ("ad", 2), ("bc", 1), ("bd", 1), ("ab", 1), ("cb", 1), ("cd", 1)}


def test_traits_of_ladder_players(spark):
    kills = {"a": [1, 5, None], "b": [2], "c": [9, 4]}
    roster = [participant(puuid=p, kills=k, deaths=3, teamId=100) for p, values in kills.items() for k in values]
    known = snapshots_frame(spark, [snapshot("a", "2026-01-01"), snapshot("a", "2026-01-02"), snapshot("A", "2026-01-02")])
    got = {r["trait"]: r for r in ladder_player_traits(_documents(spark, [[*roster, participant(kills=50)]]), known).collect()}
    assert (got["kills"]["ladder_mean"], got["kills"]["other_mean"]) == (3, 5)
    assert got["kills"]["effect"] == pytest.approx(-2 / pstdev([1, 5, 2, 9, 4]))
    assert tuple(got["deaths"])[1:] == (3, 3, None) and tuple(got["assists"])[1:] == (None, None, None)
    assert not {"championId", "item0", "teamId", "puuid", "win"} & set(got)
