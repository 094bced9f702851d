"""The one-pass daily replay equals running the silver player job once per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riftlake.plans import replay, silver
from riftlake.sources.tables import scan_table
from riftlake import jobs, schemas
from tests.builders import snapshot, snapshots_frame
from tests.oracle import normalized


def _rows():
    # Made-up ladder histories: games going up, down, flat, unknown, and off the ladder.
    return [
        snapshot("A", "2026-01-01", 10, 5, revision=1), snapshot("A", "2026-01-01", 11, 5, revision=2),
        snapshot("A", "2026-01-02", 9, 5), snapshot("A", "2026-01-03", 11, 5), snapshot("A", "2026-01-04", 20, 5),
        snapshot("A", "2026-01-05", 12, 5), snapshot("A", None, 50, 50),
        snapshot("B", "2026-01-02", None, None), snapshot("B", "2026-01-03", 3, 3),
        snapshot("B", "2026-01-04", 3, 3), snapshot("B", "2026-01-05", 2, 2),
        snapshot("C", "2026-01-01", ladder=False), snapshot("C", "2026-01-03", 1, 1),
        snapshot("D", "2026-01-02", 5, 5, summoner_id="SA"),
    ]


def test_one_pass_replay_equals_day_by_day_runs(spark, scratch):
    frame = snapshots_frame(spark, _rows())
    path = f"{scratch}/silver"
    days = sorted(r[0] for r in frame.select("extracted_at").distinct().collect() if r[0] is not None)
    for day in days:
        clock = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        offered = silver.silver_summoner_candidates(frame.where(F.col("extracted_at") == F.lit(day)), clock)
        silver.write_silver_summoner(spark, offered, path)
    sequential = scan_table(spark, path, schema=schemas.SILVER_SUMMONER).collect()
    one_pass = replay.replay_daily_merges(frame).select(*schemas.SILVER_SUMMONER_COLUMNS).collect()
    assert normalized(one_pass) == normalized(sequential)
    assert len(one_pass) > len(days)


def test_the_rebuilt_table_has_no_folder_per_player(spark, scratch):
    rows = [snapshot(f"P{n}", day) for n in range(300) for day in ("2026-03-01", "2026-03-02")]
    snapshots_frame(spark, rows).write.parquet(f"{scratch}/summoner_snapshots.parquet")
    table = jobs.summoner_detail_daily_replay(spark, scratch)
    assert table.count() == 600 and len({path.rpartition("/")[0] for path in table.inputFiles()}) <= 64
