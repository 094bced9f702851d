"""Tables with a folder for every id: names of folders, and how they are written and read."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from riftlake import jobs, schemas
from riftlake.sources.tables import scan_table, write_table
from tests.builders import documents_frame, match_document, participant, snapshot, snapshots_frame


@pytest.fixture(scope="module")
def players(spark, tmp_path_factory):
    """Made-up snapshots of 40 players on two days, with one match each."""
    bronze = str(tmp_path_factory.mktemp("players"))
    rows = [snapshot(f"P{n}", day, matches=[f"BR1_{n}"]) for n in range(40) for day in ("2026-03-01", "2026-05-01")]
    snapshots_frame(spark, rows).write.parquet(f"{bronze}/summoner_snapshots.parquet")
    return bronze


def data_files(folder):
    """All files in the folders of partitions. Hadoop's local file system adds a checksum file to each of its own."""
    return [name for path, _, names in os.walk(folder) if "=" in path for name in names]


def dictionaries(folder):
    """For each file in the folders of partitions: its rows, and whether any of its columns has a dictionary."""
    for path, _, names in os.walk(folder):
        for data in (pq.read_metadata(f"{path}/{name}") for name in names if "=" in path):
            yield data.num_rows, any(data.row_group(0).column(n).has_dictionary_page for n in range(data.num_columns))


def test_player_match_bridge_is_not_written_through_a_process_for_each_folder(spark, players, scratch):
    bridge = jobs.silver_summoner_matches(spark, players, scratch)
    assert bridge.count() == 80
    files = data_files(scratch)
    assert len(files) == 80 and all(name.endswith(".parquet") for name in files)


def test_flat_history_is_not_written_through_a_process_for_each_folder(spark, players, scratch):
    history = jobs.summoner_flat_history(spark, players, scratch)
    assert history.count() == 80 and history.where("puuid = 'P7' AND name = 'Player'").count() == 2
    files = data_files(scratch)
    assert len(files) == 80 and all(name.endswith(".parquet") for name in files)


def test_flat_history_has_dictionaries_only_where_a_file_has_many_rows(spark, scratch):
    rows = [snapshot("P1", "2026-03-01") for _ in range(500)] + [snapshot("P2", "2026-03-01")]  # made up
    snapshots_frame(spark, rows).write.parquet(f"{scratch}/summoner_snapshots.parquet")
    history = jobs.summoner_flat_history(spark, scratch, f"{scratch}/lake")
    assert {tuple(r) for r in history.groupBy("puuid").count().collect()} == {("P1", 500), ("P2", 1)}
    assert sorted(dictionaries(f"{scratch}/lake")) == [(1, False), (500, True)]


def test_files_of_old_loads_may_lack_columns_or_have_narrower_types(spark, scratch):
    path, layout = f"{scratch}/t", ("id",)
    write_table(spark.createDataFrame([("a", 1)], "id string, n int"), path, layout)
    new = spark.createDataFrame([("a", 2, "x"), ("b", 3, None)], "id string, n long, note string")
    write_table(new, path, layout, mode="append")
    assert set(scan_table(spark, path, schema=new.schema, partition_by=layout).collect()) == {
        ("a", 1, None), ("a", 2, "x"), ("b", 3, None)}


def test_match_table_is_not_written_through_a_process_for_each_folder(spark, scratch):
    rows = [match_document(f"BR1_{n}", "2026-04-01", [participant(participantId=1, kills=n)], []) for n in range(40)]
    documents_frame(spark, rows).write.parquet(f"{scratch}/match_details.parquet")
    matches = jobs.silver_match_detail(spark, scratch, f"{scratch}/lake")
    assert matches.columns == list(schemas.SILVER_MATCH_FLAT)
    assert {(r["match"], r["gameId"]) for r in matches.collect()} == {(f"BR1_{n}", n) for n in range(40)}
    files = data_files(f"{scratch}/lake")
    assert len(files) == 40 and all(name.endswith(".parquet") for name in files)
    table = spark.read.parquet(f"{scratch}/lake/silver/match/detail")
    assert sorted(r[0] for r in table.selectExpr("participants[0].kills").collect()) == list(range(40))
    assert set(dictionaries(f"{scratch}/lake")) == {(1, False)}


def test_mastery_table_is_not_written_through_a_process_for_each_folder(spark, scratch):
    day = dt.date(2026, 4, 1)
    rows = [(f"SP{n}", f"P{n}", champion, 1, 10, 0, True, 0, day) for n in range(50) for champion in (1, 2)]  # made up
    spark.createDataFrame(rows, schemas.CHAMPION_MASTERY).write.parquet(f"{scratch}/champion_mastery.parquet")
    snapshots_frame(spark, [snapshot(f"P{n}", "2026-03-01") for n in range(40)]).write.parquet(
        f"{scratch}/summoner_snapshots.parquet")
    mastery = jobs.silver_mastery(spark, scratch, f"{scratch}/lake")
    assert {tuple(r) for r in mastery.collect()} == {(*row, row[0]) for row in rows[:80]}
    files = data_files(f"{scratch}/lake")
    assert len(files) == 40 and all(name.endswith(".parquet") for name in files)


def test_any_id_comes_back_from_the_name_of_its_folder(spark, scratch):
    # Made-up ids with all that needs care in names of folders.
    ids = ["a/b", "a=b", "50%", "%41", "é ü", "a+b", " x ", "007", "", None, "__x", ".y", "[z]^{}", "tab\t", "'\"#?*:\\"]
    rows = [(name, day, n) for n, name in enumerate(ids) for day in (dt.date(2026, 1, 2), None)]
    df = spark.createDataFrame(rows, "id string, day date, n int")
    layout = ("id", "day")
    write_table(df, f"{scratch}/t", layout)
    assert set(scan_table(spark, f"{scratch}/t", schema=df.schema, partition_by=layout).collect()) == set(rows)
    # Spark's own reader understands the same folders, and Spark's own writer makes the same ones.
    plain = scan_table(spark, f"{scratch}/t", partition_by=layout).select("id", "day", "n")
    assert set(plain.collect()) == set(rows)
    df.where("id <> ''").write.partitionBy(*layout).parquet(f"{scratch}/spark")
    theirs = {d[len(f"{scratch}/spark"):] for d, _, names in os.walk(f"{scratch}/spark") if "=" in d}
    assert theirs <= {d[len(f"{scratch}/t"):] for d, _, names in os.walk(f"{scratch}/t")}
    assert set(scan_table(spark, f"{scratch}/spark", schema=df.schema, partition_by=layout).collect()) == \
        {row for row in rows if row[0]}


def test_appends_keep_rows_and_failed_or_new_writes_leave_no_mixture(spark, scratch):
    path, layout = f"{scratch}/t", ("id",)
    first, second = (spark.createDataFrame([(name, n) for name in "abc"], "id string, n int") for n in (1, 2))
    write_table(first, path, layout)
    write_table(second, path, layout, mode="append")
    assert sorted(scan_table(spark, path, schema=first.schema, partition_by=layout).collect()) == sorted(
        [(name, n) for name in "abc" for n in (1, 2)])
    with pytest.raises(Exception):
        write_table(second.selectExpr("id", "if(id = 'b', raise_error('made up'), n) AS n"), path, layout)
    assert spark.read.parquet(path).count() == 6
    write_table(second, path, layout)
    assert sorted(scan_table(spark, path, schema=first.schema, partition_by=layout).collect()) == [(n, 2) for n in "abc"]
    write_table(second.limit(0), path, layout)
    assert scan_table(spark, path, schema=first.schema, partition_by=layout).collect() == []
