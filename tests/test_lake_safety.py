"""Jobs leave each other's tables alone, empty first loads do not block, JSON and Parquet agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riftlake import jobs, schemas
from riftlake.functions.scalar import epoch_ms_to_text
from riftlake.plans.quality import match_roster_conflicts
from riftlake.sources import tables
from riftlake.sources.jdbc import embedded_warehouse_url, read_jdbc, write_jdbc


def rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).select("match", "extracted_at").collect()))


def test_variants_and_statistics_leave_the_main_tables_alone(spark, data_root, scratch):
    bronze = f"{data_root}/sf0.001"
    jobs.silver_match_detail(spark, bronze, scratch, partition_by=("extracted_at",))
    jobs.gold_match(spark, bronze, scratch)
    silver, gold = f"{scratch}/silver/match/detail", f"{scratch}/gold/matches"
    before = (rows(spark, silver), rows(spark, gold), spark.read.parquet(silver).columns)
    jobs.gold_match_by_day(spark, bronze, scratch)
    jobs.gold_match_own_team(spark, bronze, scratch)
    jobs.match_file_stats(spark, bronze, scratch)
    assert (rows(spark, silver), rows(spark, gold), spark.read.parquet(silver).columns) == before
    assert {"participants", "teams"} <= set(before[2])


def test_an_empty_first_load_does_not_block_the_next(spark, data_root, scratch):
    silver = jobs._silver_matches(spark, f"{data_root}/sf0.001")
    assert jobs.gold_match_append_new(spark, silver.limit(0), f"{scratch}/gold").count() == 0
    assert not tables.table_exists(spark, f"{scratch}/gold")
    assert jobs.gold_match_append_new(spark, silver, f"{scratch}/gold").count() > 0


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York", "UTC"])
def test_times_are_utc_when_the_session_clock_jumps(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2026-03-29 02:30 and 2026-03-08 02:30 do not exist in Berlin and New York.
        got = spark.createDataFrame([(1774751400000,), (1772937000999,), (-1,), (None,)], "ms long").select(
            epoch_ms_to_text("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == ["2026-03-29 02:30:00", "2026-03-08 02:30:00", "1970-01-01 00:00:00", None]


def test_missing_roster_counts_as_none_without_ansi(spark, data_root):
    docs = tables.match_documents(spark, f"{data_root}/odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert match_roster_conflicts(docs).agg(F.min("participants")).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_json_and_parquet_collections_give_the_same_tables(spark, data_root, scratch):
    bronze = f"{data_root}/sf0.001"
    for name in schemas.BRONZE:
        spark.read.parquet(f"{bronze}/{name}.parquet").write.json(f"{scratch}/json/{name}")
    for job in (jobs.champion_win_rates, jobs.mastery_champion_totals, jobs.stream_match_detail, jobs.ladder_progress):
        assert sorted(map(str, job(spark, f"{scratch}/json").collect())) == sorted(map(str, job(spark, bronze).collect()))


def test_a_collection_without_a_declared_column_is_refused(spark, data_root, scratch):
    mastery = spark.read.parquet(f"{data_root}/sf0.001/champion_mastery.parquet")
    mastery.drop("championPoints").write.parquet(f"{scratch}/champion_mastery.parquet")
    with pytest.raises(ValueError, match="championPoints"):
        tables.mastery(spark, scratch)


def test_warehouse_is_read_over_several_connections(spark, scratch):
    url = embedded_warehouse_url(spark, f"{scratch}/warehouse")
    table = spark.range(100).select(F.when(F.col("id") > 2, F.col("id")).alias("n"))
    write_jdbc(table, url, "numbers", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, num_partitions=2)
    got = read_jdbc(spark, url, "numbers", split_on="n", bounds=(3, 99), num_partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert sorted(r["n"] or 0 for r in got.collect()) == [0, 0, 0, *range(3, 100)]


def test_a_cluster_needs_a_warehouse_url():
    class Context:
        master = "spark://somewhere:7077"

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="URL"):
        embedded_warehouse_url(Session(), "/tmp/warehouse")


def test_fields_added_by_the_game_reach_the_silver_match_table(spark, data_root, scratch):
    docs = tables.match_documents(spark, f"{data_root}/sf0.001").where("info IS NOT NULL").limit(20)
    placed = F.transform("info.participants", lambda p: p.withField("placement", p["participantId"]))
    info = F.col("info").withField("queueId", F.lit(420)).withField("participants", placed)
    docs.withColumn("info", info).write.parquet(f"{scratch}/bronze/match_details.parquet")
    jobs.silver_match_detail(spark, f"{scratch}/bronze", f"{scratch}/lake", partition_by=())
    written = spark.read.parquet(jobs.open_lake(spark, f"{scratch}/lake", "").silver_match)
    assert written.where("queueId = 420 AND participants.placement <=> participants.participantId").count() == 20
