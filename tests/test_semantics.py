"""Edge cases of the lake's semantics on small hand-made rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riftlake import jobs, schemas
from riftlake.functions.nested import explode_values
from riftlake.functions.scalar import epoch_ms_to_text, seconds_to_minutes
from riftlake.plans import players, quality, silver
from riftlake.sources.jdbc import embedded_warehouse_url, read_jdbc, write_jdbc
from riftlake.sources.tables import scan_table, table_exists, write_table
from tests.builders import (documents_frame, full_roster, match_document, snapshot,
                            snapshots_frame, team)


def _silver_matches(spark, rows):
    return silver.silver_match_detail(documents_frame(spark, rows))


def test_newest_snapshot_survivor_does_not_depend_on_partitioning(spark):
    rows = [snapshot("X", "2026-02-01", revision=5, wins=11), snapshot("X", "2026-02-01", revision=9, wins=12),
            snapshot("X", "2026-01-01", revision=99, wins=1)]
    frame = snapshots_frame(spark, rows)
    for parts in (1, 3, 7):
        chosen = silver.silver_summoner_candidates(frame.repartition(parts), "2026-07-02 00:00:00").collect()
        assert len(chosen) == 1 and chosen[0].revisionDate == 9 and chosen[0].wins == 12


@pytest.mark.parametrize("offered,inserted,inserted_when_skipping", [
    (9, False, False), (10, True, False), (11, True, True), (None, True, True)])
def test_guarded_merge(spark, scratch, offered, inserted, inserted_when_skipping):
    for skip in (False, True):
        path = f"{scratch}/silver-{skip}"
        table = silver.silver_summoner_candidates(snapshots_frame(spark, [snapshot("X", "2026-01-01", 6, 4)]))
        write_table(table, path, ["puuid"])
        wins, losses = (offered, 0) if offered is not None else (None, None)
        offer = silver.silver_summoner_candidates(snapshots_frame(spark, [snapshot("X", "2026-01-02", wins, losses)]))
        silver.write_silver_summoner(spark, offer, path, skip_unchanged=skip)
        rows = spark.read.parquet(path).count()
        expected = inserted_when_skipping if skip else inserted
        assert rows == (2 if expected else 1)


def test_epoch_text_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1700000000999,), (0,), (-1,), (None,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_text("ms")).collect()]
    assert got == ["2023-11-14 22:13:20", "1970-01-01 00:00:00", "1970-01-01 00:00:00", None]
    assert spark.range(1).select(seconds_to_minutes(F.lit(1830))).first()[0] == 30.5


def test_empty_and_null_lists_remove_their_row(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, ["a", None, "a"])], "k int, matches array<string>")
    got = explode_values(df, "matches").groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {3: 3}


def test_missing_target_is_a_first_load_and_a_corrupt_one_raises(spark, scratch):
    assert not table_exists(spark, f"{scratch}/missing")
    os.makedirs(f"{scratch}/corrupt")
    with open(f"{scratch}/corrupt/part-0.parquet", "w") as handle:
        handle.write("this is not parquet")  # made-up corrupt file for the test
    candidates = silver.silver_summoner_candidates(snapshots_frame(spark, [snapshot("X", "2026-01-01")]))
    with pytest.raises(Exception):
        silver.write_silver_summoner(spark, candidates, f"{scratch}/corrupt")
    assert os.listdir(f"{scratch}/corrupt") == ["part-0.parquet"]


def test_mixed_root_gives_null_profiles_for_other_documents(spark, scratch):
    snapshots_frame(spark, [snapshot("X", "2026-01-01")]).write.json(f"{scratch}/root/summoners")
    documents_frame(spark, [match_document("BR1_1", "2026-01-01", full_roster(), [])]).write.json(
        f"{scratch}/root/matches")
    got = jobs.summoner_profile_extract(spark, f"{scratch}/root", f"{scratch}/profiles").collect()
    assert sorted((r.summoner_detail is None) for r in got) == [False, True]
    with pytest.raises(AnalysisException):
        jobs.summoner_profile_extract(spark, f"{scratch}/root", f"{scratch}/profiles")


def test_mastery_needs_a_known_summoner(spark):
    snaps = snapshots_frame(spark, [snapshot("X", "2026-01-01"), snapshot("X", "2026-01-02")])
    mastery = spark.createDataFrame(
        [("SX", "X", 1, 1, 10, 0, True, 0, None), ("SY", "Y", 1, 1, 10, 0, True, 0, None),
         (None, "Z", 1, 1, 10, 0, True, 0, None)], schemas.CHAMPION_MASTERY)
    got = silver.silver_mastery(mastery, snaps).collect()
    assert [(r.summonerId, r.id) for r in got] == [("SX", "SX")]


def test_partition_values_keep_declared_types_and_empty_tables_keep_columns(spark, scratch):
    df = spark.createDataFrame([("007", 1)], "code string, n int")
    write_table(df, f"{scratch}/codes", ["code"])
    back = scan_table(spark, f"{scratch}/codes", schema=df.schema).collect()
    assert back[0].code == "007"
    write_table(df.limit(0), f"{scratch}/empty", ["code"])
    assert scan_table(spark, f"{scratch}/empty", schema=df.schema).columns == ["code", "n"]


def test_malformed_json_lines_are_kept(spark, scratch):
    os.makedirs(f"{scratch}/json")
    with open(f"{scratch}/json/part.json", "w") as handle:
        # A made-up valid line and a made-up truncated one.
        handle.write('{"summoner_detail": {"puuid": "X"}, "summoner_data": null, "matches": ["a"],'
                     ' "extracted_at": "2026-01-01"}\n')
        handle.write('{"summoner_detail": {\n')
    got = jobs.snapshots_from_json(spark, f"{scratch}/json").collect()
    assert len(got) == 2
    corrupt = [r for r in got if r._corrupt_record is not None]
    assert len(corrupt) == 1 and corrupt[0]._corrupt_record == '{"summoner_detail": {'


def test_jdbc_publish_twice_leaves_one_copy(spark, scratch):
    url = embedded_warehouse_url(spark, f"{scratch}/warehouse")
    # Made-up names with leading spaces and accents.
    df = spark.createDataFrame([(" Zé", 1), ("Ñandú ", 2)], "name string, n bigint")
    write_jdbc(df, url, "players")
    write_jdbc(df, url, "players")
    assert sorted(tuple(r) for r in read_jdbc(spark, url, "players").collect()) == [(" Zé", 1), ("Ñandú ", 2)]
    with pytest.raises(ValueError):
        write_jdbc(df.select(F.struct("name").alias("nested")), url, "nested")


def test_duo_pairs_count_a_player_in_two_slots_once(spark):
    roster = full_roster()
    roster[1]["puuid"] = "P1"
    docs = documents_frame(spark, [match_document("BR1_1", "2026-01-01", roster, [team(100, True), team(200, False)])])
    snaps = snapshots_frame(spark, [snapshot(f"P{i}", "2026-01-01") for i in range(1, 11)])
    pairs = players.duo_partners(snaps, docs).collect()
    team_100 = sorted((r.player_a, r.player_b) for r in pairs if r.player_a in {"P1", "P3", "P4", "P5"})
    assert len(pairs) == 6 + 10
    assert ("P1", "P1") not in team_100
    assert all(r.games == 1 for r in pairs)


def test_roster_conflicts(spark):
    repeated = full_roster()
    repeated[2]["puuid"] = "P1"
    orphan = full_roster()
    orphan[0]["teamId"] = 300
    docs = documents_frame(spark, [
        match_document("BR1_1", "2026-01-01", full_roster(), [team(100, True), team(200, False)]),
        match_document("BR1_2", "2026-01-01", repeated, [team(100, True), team(200, False)]),
        match_document("BR1_3", "2026-01-01", orphan, [team(100, True), team(200, False)]),
        match_document("BR1_4", "2026-01-01", full_roster()[:9], [team(100, True), team(200, False)]),
    ])
    got = {r.match: (r.participants, r.repeated_player, r.orphan_team)
           for r in quality.match_roster_conflicts(docs).collect()}
    assert got == {"BR1_2": (10, True, False), "BR1_3": (10, False, True), "BR1_4": (9, False, False)}


def test_validation_reasons_follow_rule_order(spark):
    docs = documents_frame(spark, [
        match_document("BR1_1", "2026-01-01", full_roster(), []),
        match_document("BR1_2", "2026-01-01", info=False),
        match_document("BR1_3", "2026-01-01", [], []),
        match_document("BR1_9", None, full_roster(), []),
    ])
    docs = docs.withColumn("match", F.when(F.col("match") == "BR1_9", "BR1_8").otherwise(F.col("match")))
    got = {r.match: r.reason for r in quality.bronze_match_validation(docs).collect()}
    assert got == {"BR1_2": "null_info", "BR1_3": "no_participants", "BR1_8": "id_mismatch"}


def test_times_do_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([(1700000000999,), (-1,), (1767225599999,)], "ms bigint")
    from riftlake.functions.scalar import epoch_ms_to_date
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [(r[0], r[1].isoformat()) for r in df.select(epoch_ms_to_text("ms"), epoch_ms_to_date("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2023-11-14 22:13:20", "2023-11-14"), ("1970-01-01 00:00:00", "1969-12-31"),
                   ("2025-12-31 23:59:59", "2025-12-31")]


def test_failed_silver_step_leaves_later_layers_untouched(spark, data_root, scratch):
    bronze, lake_dir = f"{scratch}/bronze", f"{scratch}/lake"
    for name in ("summoner_snapshots", "match_details"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{bronze}/{name}.parquet")
    with pytest.raises(AnalysisException):
        jobs.refresh_lakehouse(spark, bronze, lake_dir)
    lake = jobs.Lake(lake_dir)
    assert os.path.exists(lake.silver_match)
    assert not os.path.exists(lake.gold_match) and not os.path.exists(lake.gold_summoner)
    assert not os.path.exists(lake.path("warehouse"))


def test_file_statistics_add_up_to_the_partition_statistics(spark, data_root):
    data_dir = f"{data_root}/odd"
    files = jobs.match_file_stats(spark, data_dir)
    per_day = files.groupBy("extracted_at").agg(
        F.sum("rows").alias("rows"), F.min("min_gameCreation").alias("min_gameCreation"),
        F.max("max_gameCreation").alias("max_gameCreation"),
        F.sum("null_gameEndTimestamp").alias("null_gameEndTimestamp"),
        F.min("min_match").alias("min_match"), F.max("max_match").alias("max_match"))
    expected = jobs.table_partition_stats(spark, data_dir)
    assert sorted(map(tuple, per_day.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
