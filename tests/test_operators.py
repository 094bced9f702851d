"""Generic operators on small hand-made frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.functions.nested import (expand_struct, explode_structs, flatten_aliased, select_nested,
                                       select_numeric_key)
from riftlake.functions.scalar import game_patch, games_played, stamp_time
from riftlake.operators.dedup import (dedup_by_key, distinct_keys, greatest_first, latest_per_key, least_first,
                                      row_number_by_recency)
from riftlake.operators.sql import sql_over_view
from riftlake.operators.stats import file_stats, partition_stats
from riftlake.sources.tables import write_parquet_partitioned, write_table


def test_distinct_keys_and_dedup(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v int")
    assert sorted(r.k for r in distinct_keys(df, ["k"]).collect()) == ["a", "b"]
    assert dedup_by_key(df, ["k"]).count() == 2
    kept = {r.k: r.v for r in dedup_by_key(df, ["k"], [greatest_first("v")]).collect()}
    assert kept == {"a": 2, "b": None}


def test_latest_per_key_orders_nulls_last_both_ways(spark):
    df = spark.createDataFrame([("a", None), ("a", 3), ("a", 1)], "k string, v int")
    assert latest_per_key(df, ["k"], [greatest_first("v")]).first().v == 3
    assert latest_per_key(df, ["k"], [least_first("v")]).first().v == 1


def test_row_number_by_recency_puts_null_days_last(spark):
    df = spark.createDataFrame([("a", dt.date(2026, 1, 1)), ("a", None), ("a", dt.date(2026, 1, 3))],
                               "k string, d date")
    numbered = {r.row_number: r.d for r in row_number_by_recency(df, ["k"], "d").collect()}
    assert numbered == {1: dt.date(2026, 1, 3), 2: dt.date(2026, 1, 1), 3: None}


def test_nested_helpers(spark):
    df = spark.createDataFrame([((1, "x"), [(5, 6)], {"1": (7,)})],
                               "s struct<a:int,b:string>, arr array<struct<p:int,q:int>>, "
                               "frame struct<`1`:struct<g:int>>")
    assert select_nested(df, ["s.a"], keep=["arr"]).columns == ["a", "arr"]
    assert expand_struct(df, ["s"]).columns == ["a", "b"]
    assert explode_structs(df, "arr").collect()[0].asDict() == {"p": 5, "q": 6}
    assert df.select(select_numeric_key("frame", "1").getField("g")).first()[0] == 7
    objectives = spark.createDataFrame([(((1, True), (2, False)),)],
                                       "o struct<baron:struct<kills:int,first:boolean>,"
                                       "tower:struct<kills:int,first:boolean>>")
    columns = flatten_aliased("o", objectives.schema["o"].dataType, ["kills", "first"], ["tower"])
    assert objectives.select(*columns).columns == ["tower_kills", "tower_first"]


def test_scalars(spark):
    row = spark.range(1).select(
        game_patch(F.lit("16.1.705.1604")).alias("a"), game_patch(F.lit("16")).alias("b"),
        games_played(F.lit(3), F.lit(None).cast("long")).alias("c"),
        F.unix_timestamp(stamp_time("2026-07-02 00:00:00")).alias("d")).first()
    assert (row.a, row.b, row.c) == ("16.1", "16", None)
    assert row.d == int(dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc).timestamp())


def test_sql_over_view(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1)], "k string, v int")
    got = sql_over_view(df, """
        WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY v DESC) AS rn FROM {view})
        SELECT k, v FROM ranked WHERE rn = 1""")
    assert [tuple(r) for r in got.collect()] == [("a", 2)]


def test_partition_and_file_stats(spark, scratch):
    df = spark.createDataFrame([("d1", "m2", None), ("d1", "m1", 5), ("d2", "m3", 7)], "day string, m string, g int")
    stats = {r.day: r for r in partition_stats(df, "day", ["m", "g"], ["g"]).collect()}
    assert (stats["d1"].rows, stats["d1"].min_m, stats["d1"].max_m, stats["d1"].null_g) == (2, "m1", "m2", 1)
    write_parquet_partitioned(df, f"{scratch}/t", ["day"])
    files = file_stats(spark, f"{scratch}/t", ["g"], ["g"]).collect()
    assert sum(r.rows for r in files) == 3 and sum(r.null_g for r in files) == 1


def test_declared_participant_schema_is_sorted_and_complete():
    names = [f.name for f in schemas.PARTICIPANT.fields]
    assert names == sorted(names) and len(names) == 121
    assert len(schemas.PARTICIPANT_SCALARS) == 119 and len(schemas.GOLD_MATCH_COLUMNS) == 144


def test_reports_read_the_silver_table_like_bronze(spark, data_root):
    from riftlake.plans import matches, silver
    from riftlake.plans.documents import fetched_documents_from_silver
    from riftlake.sources import tables
    from tests.oracle import normalized

    bronze = tables.match_documents(spark, f"{data_root}/odd")
    via_silver = fetched_documents_from_silver(silver.silver_match_detail(bronze))
    for report in (matches.champion_win_rates, matches.objective_first_win_rate, matches.game_duration_by_patch):
        assert normalized(report(via_silver).collect()) == normalized(report(bronze).collect())


def test_command_line_runs_a_job(spark, data_root, scratch):
    from riftlake.__main__ import _jobs, main

    assert {"refresh_lakehouse", "champion_win_rates", "gold_match"} <= set(_jobs())
    assert main(["champion_win_rates", f"{data_root}/sf0.001", "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["championName", "gameMode", "games", "wins", "win_rate"]


def test_work_folders_live_under_the_checkpoint_root_and_are_fresh(spark):
    from riftlake.session import checkpoint_root, workspace

    root = checkpoint_root(spark)
    first, second = workspace(spark, "job"), workspace(spark, "job")
    assert first.startswith(f"{root}/riftlake/job-") and first != second


def test_folders_per_id_are_shared_out_among_tasks(spark, scratch):
    rows = spark.range(60).select(F.concat(F.lit("P"), "id").alias("puuid"), F.col("id").alias("games"))
    write_table(rows, f"{scratch}/players", ["puuid"])
    table = spark.read.parquet(f"{scratch}/players")
    tasks = {path.rpartition("/part-")[2][:5] for path in table.inputFiles()}
    assert len(tasks) > 1 and len(table.inputFiles()) == table.count() == 60
