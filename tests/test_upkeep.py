"""A standing lake: deliveries, results from a stream, erased players, the dashboard model, SQL questions.

All players and matches are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from riftlake import jobs, schemas
from tests.builders import documents_frame, full_roster, match_document, snapshot, snapshots_frame, team

CLOCKS = ("2026-04-01 00:00:00", "2026-07-02 00:00:00")
TEAMS = [team(100, True, "tower"), team(200, False)]


def rows(df, *dropped):
    return Counter(map(str, df.select(*sorted(set(df.columns) - {"batch", *dropped})).collect()))


def mastery_frame(spark, *players):
    values = [{**dict.fromkeys(schemas.CHAMPION_MASTERY.fieldNames()), "puuid": p, "summonerId": f"S{p}", "championId": 1,
               "championPoints": 5} for p in players]
    return spark.createDataFrame(values, schemas.CHAMPION_MASTERY)


def deliver(folder, **collections):
    for name, frame in collections.items():
        frame.coalesce(1).write.mode("append").json(f"{folder}/{name}")


def test_a_repeated_batch_changes_no_result(spark, scratch):
    from riftlake.streaming.player_results import RESULTS, update_results
    batch = documents_frame(spark, [match_document("M_1", "2026-01-02", full_roster())])
    for number in (0, 0, 1):
        update_results(scratch)(batch, number)
    got = spark.read.schema(RESULTS).parquet(f"{scratch}/results")
    assert {r["games"] for r in got.collect()} == {1} and got.count() == 10


def test_empty_text_in_a_partition_column_stays_empty(spark, scratch):
    snapshots_frame(spark, [snapshot("", "2026-01-01", matches=["M"]), snapshot("P", "2026-01-01", matches=["M"])]
                    ).write.parquet(f"{scratch}/summoner_snapshots.parquet")
    assert {r["puuid"] for r in jobs.silver_summoner_matches(spark, scratch).collect()} == {"", "P"}
    assert {r["puuid"] for r in jobs.gold_summoner(spark, scratch).collect()} == {"", "P"}
