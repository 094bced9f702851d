"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riftlake import jobs
from riftlake.plans.documents import fetched_matches, listed_ids, match_participants
from riftlake.functions.scalar import epoch_ms_to_date
from riftlake.sources import tables


def test_distinct_matches_per_player_is_exact(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.puuid: r.matches for r in jobs.approx_distinct_matches_per_player(spark, data_dir).collect()}
    exact: dict = {}
    for row in listed_ids(tables.snapshots(spark, data_dir)).collect():
        exact.setdefault(row.puuid, set()).add(row.match)
    assert got == {k: len(v) for k, v in exact.items()}


def test_distinct_players_per_day_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r.day: r.players for r in jobs.approx_distinct_players_per_day(spark, data_dir).collect()}
    parts = match_participants(tables.match_documents(spark, data_dir), ["puuid"],
                               [F.col("info.gameCreation").alias("gameCreation")])
    exact = {r.day: r.n for r in parts.where(F.col("puuid").isNotNull())
             .withColumn("day", epoch_ms_to_date("gameCreation")).where(F.col("day").isNotNull())
             .groupBy("day").agg(F.count_distinct("puuid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    within = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert within >= 0.95 * len(exact)


def test_duration_quantiles_within_one_percent_of_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.gameMode: r for r in jobs.approx_game_duration_quantiles(spark, data_dir).collect()}
    kept = fetched_matches(tables.match_documents(spark, data_dir),
                           [F.col("info.gameMode").alias("gameMode"), F.col("info.gameDuration").alias("d")])
    by_mode: dict = {}
    for row in kept.where(F.col("d").isNotNull()).collect():
        by_mode.setdefault(row.gameMode, []).append(row.d)
    assert got.keys() == by_mode.keys()
    for mode, values in by_mode.items():
        values.sort()
        n = len(values)
        assert got[mode].matches == n
        for q, value in ((0.5, got[mode].p50), (0.9, got[mode].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
