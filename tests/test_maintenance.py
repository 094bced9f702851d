"""Players' ids, small files and changes to the warehouse. All players and matches are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from riftlake import jobs, schemas
from riftlake.plans.identity import player_identity_map
from riftlake.plans.silver import silver_match_detail
from riftlake.sources.tables import Buckets, match_documents, subfolders, write_table
from tests.builders import documents_frame, full_roster, match_document, participant, snapshot, snapshots_frame, team

TEAMS = [team(100, True, "tower"), team(200, False)]


def mastery_frame(spark, *pairs):
    blank = dict.fromkeys(schemas.CHAMPION_MASTERY.fieldNames())
    return spark.createDataFrame([{**blank, "puuid": p, "summonerId": s} for p, s in pairs], schemas.CHAMPION_MASTERY)


# Ids of players.

def grouped_by_hand(rows):
    """The same map by merging sets one after the other."""
    groups = []
    for row in rows:
        ids = {(kind, value) for kind, value in row if value}
        touching = [g for g in groups if g & ids]
        groups = [g for g in groups if not g & ids] + ([ids.union(*touching)] if ids else [])
    result = set()
    for group in groups:
        puuids = sorted(value.encode() for kind, value in group if kind == "puuid")
        result |= {(kind, value, puuids[0].decode() if puuids else None, len(puuids)) for kind, value in group}
    return result


def test_ids_that_stand_together_belong_to_one_player(spark, scratch):
    seen = [snapshot("P1", "2026-03-01"), snapshot("P1", "2026-03-02", summoner_id="moved"), snapshot("P1", "2026-03-01"),
            snapshot("é", None), snapshot("z", None, summoner_id="S:colon", ladder=False)]
    seen[0]["summoner_data"]["summonerId"] = "ladder only"
    mastery = [("P1", "Sx"), ("P0", "Sx"), (None, "alone"), ("", ""), (None, None), ("", "alone too"), ("alone", None)]
    played = [participant(puuid="P7", summonerId="S7"), participant(puuid="P8", summonerId="S7"), participant()]
    documents = [match_document("BR1_1", "2026-03-01", played, TEAMS), match_document("BR1_1", None, played, TEAMS),
                 match_document("BR1_2", None, None, None), match_document("BR1_3", None, info=False)]
    got = player_identity_map(snapshots_frame(spark, seen), mastery_frame(spark, *mastery), documents_frame(spark, documents),
                              f"{scratch}/steps").collect()

    rows = [[("accountId", s["summoner_detail"]["accountId"]), ("summonerId", s["summoner_detail"]["id"]),
             ("summonerId", (s["summoner_data"] or {}).get("summonerId")), ("puuid", s["summoner_detail"]["puuid"])] for s in seen]
    rows += [[("puuid", p), ("summonerId", s)] for p, s in mastery + [(p["puuid"], p["summonerId"]) for p in played]]
    assert len(got) == len(set(got)) and set(map(tuple, got)) == grouped_by_hand(rows)
    assert ("accountId", "AP1", "P0", 2) in set(map(tuple, got))


def test_no_rows_give_no_ids(spark, scratch):
    got = player_identity_map(snapshots_frame(spark, []), mastery_frame(spark), documents_frame(spark, []), f"{scratch}/steps")
    assert got.count() == 0


# Small files.

@pytest.fixture()
def loaded(spark, scratch):
    """A silver match table that eight loads have written to, each with the same three days."""
    lake = jobs.open_lake(spark, f"{scratch}/lake", "")
    for load in range(8):
        documents = [match_document(f"BR1_{load}", day, full_roster(), TEAMS) for day in ("2026-03-01", "2026-03-02", None)]
        documents += [match_document("BR1_99", "2026-03-01", None, TEAMS)]
        write_table(silver_match_detail(documents_frame(spark, documents)), lake.silver_match, ["extracted_at"], mode="append")
    return lake


def contents(spark, lake):
    return Counter(map(str, spark.read.parquet(lake.silver_match).collect()))


def files(spark, lake):
    return set(spark.read.parquet(lake.silver_match).inputFiles())


# Changes to the warehouse.

def played_on(match, day, *players):
    created = int(dt.datetime.fromisoformat(f"{day}T12:00:00+00:00").timestamp() * 1000)
    entries = [participant(puuid=name, win=won) for name, won in players]
    return match_document(match, "2026-07-02", entries, TEAMS, creation=created)


# Tables with buckets of players or matches in place of a folder for each.

def test_player_table_in_buckets_has_the_same_rows_in_few_folders(spark, scratch):
    bronze = f"{scratch}/bronze"
    first = [snapshot(f"P{n}", "2026-03-01") for n in range(60)] + [snapshot("", "2026-03-01", summoner_id="no player id")]
    more = [snapshot(f"P{n}", "2026-04-01", wins=5 + n % 9) for n in range(30, 90)]

    def run_twice(lake, partition_by):
        for now, seen in (("2026-03-02 00:00:00", first), ("2026-04-02 00:00:00", more)):
            table = jobs.silver_summoner_detail(spark, bronze, f"{scratch}/{lake}", now=now, partition_by=partition_by,
                                                snapshots=snapshots_frame(spark, seen))
        return Counter(map(str, table.collect()))

    assert run_twice("buckets", (Buckets("puuid", 4),)) == run_twice("folders", ("puuid",))
    assert len(subfolders(spark, jobs.open_lake(spark, f"{scratch}/buckets", "").silver_summoner)) == 4
