"""Reports over match timelines: team gold per frame and per-participant progress curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest
from riftlake.plans.documents import KEPT_MATCHES_SQL, fetched_matches

# Participant slots of each team in a timeline frame.
TEAM_100_SLOTS = ("1", "2", "3", "4", "5")
TEAM_200_SLOTS = ("6", "7", "8", "9", "10")

# Frame fields the progress curves carry.
CURVE_FIELDS = ("totalGold", "xp", "level", "minionsKilled")


def kept_timelines(timelines: DataFrame, columns: list[Column]) -> DataFrame:
    """One timeline per match with non-null `info`, with the given columns: the latest
    fetched, then the greatest game id, interval and frame count."""
    projected = timelines.where(F.col("info").isNotNull()).select(
        "match", "extracted_at", F.col("info.gameId").alias("__game"),
        F.col("info.frameInterval").alias("__interval"), F.size("info.frames.timestamp").alias("__frames"), *columns)
    kept = latest_per_key(projected, ["match"], [greatest_first("extracted_at"),
                                                 *then_greatest("__game", "__interval", "__frames")])
    return kept.drop("extracted_at", "__game", "__interval", "__frames")


def _gold_arrays() -> list[Column]:
    """Per-frame arrays of the timestamp and of each slot's `totalGold` (`s<slot>_totalGold`).

    Selecting leaves through the frame array lets Parquet read only those leaves."""
    return [F.col("info.frames.timestamp").alias("ts"),
            *[F.col(f"info.frames.participantFrames.`{slot}`.totalGold").alias(f"s{slot}_totalGold")
              for slot in schemas.PARTICIPANT_SLOTS]]


def _side_total(frame: Column, slots: tuple[str, ...]) -> Column:
    """Sum of the non-null `totalGold` of the given slots; null when all are null."""
    values = F.filter(F.array(*[frame[f"s{slot}_totalGold"] for slot in slots]), lambda v: v.isNotNull())
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v))


def timeline_gold_diff(timelines: DataFrame) -> DataFrame:
    """Team gold at every frame of each match and the difference between the teams."""
    kept = kept_timelines(timelines, _gold_arrays())
    names = [c for c in kept.columns if c != "match"]
    frames = kept.select("match", F.explode(F.arrays_zip(*[F.col(n) for n in names])).alias("__f"))
    sides = frames.where(F.col("__f.ts").isNotNull()).select(
        "match", F.col("__f.ts").alias("timestamp"),
        _side_total(F.col("__f"), TEAM_100_SLOTS).alias("gold_100"),
        _side_total(F.col("__f"), TEAM_200_SLOTS).alias("gold_200"))
    return sides.withColumn("gold_diff", F.col("gold_100") - F.col("gold_200"))


def timeline_participant_curves(timelines: DataFrame) -> DataFrame:
    """Long-format curves: one row per match, frame and participant slot with a frame.

    Each slot's frames are read as one array aligned with the frame timestamps; a slot is
    present in a frame when its frame struct is not null.
    """
    arrays = [F.col("info.frames.timestamp").alias("ts"),
              *[F.col(f"info.frames.participantFrames.`{slot}`").alias(f"s{slot}")
                for slot in schemas.PARTICIPANT_SLOTS]]
    kept = kept_timelines(timelines, arrays)
    names = [c for c in kept.columns if c != "match"]
    frames = kept.select("match", F.explode(F.arrays_zip(*[F.col(n) for n in names])).alias("__f"))
    slots = F.array(*[
        F.struct(F.lit(int(slot)).alias("participant"),
                 *[F.col(f"__f.s{slot}.{name}").alias(name) for name in CURVE_FIELDS],
                 F.col(f"__f.s{slot}").isNotNull().alias("__present"))
        for slot in schemas.PARTICIPANT_SLOTS])
    rows = frames.select("match", F.col("__f.ts").alias("timestamp"),
                         F.explode(F.filter(slots, lambda s: s["__present"])).alias("__s"))
    return rows.select("match", "timestamp", "__s.participant", *[f"__s.{name}" for name in CURVE_FIELDS])


# Reference SQL (DuckDB dialect) of the reports above, for tests.

KEPT_TIMELINES_SQL = """
kept AS (
    SELECT match, info FROM (
        SELECT match, info,
               row_number() OVER (PARTITION BY match ORDER BY extracted_at DESC NULLS LAST,
                   info.gameId DESC NULLS LAST, info.frameInterval DESC NULLS LAST,
                   len(info.frames) DESC NULLS LAST) AS rn
        FROM match_timelines WHERE info IS NOT NULL)
    WHERE rn = 1),
frames AS (SELECT match, unnest(info.frames) AS f FROM kept)"""


def _side_sql(slots: tuple[str, ...]) -> str:
    values = ", ".join(f'f.participantFrames."{slot}".totalGold' for slot in slots)
    return f"CAST(list_sum(list_filter([{values}], lambda x: x IS NOT NULL)) AS BIGINT)"


TIMELINE_GOLD_DIFF_SQL = f"""
WITH {KEPT_TIMELINES_SQL},
sides AS (
    SELECT match, f.timestamp AS timestamp, {_side_sql(TEAM_100_SLOTS)} AS gold_100,
           {_side_sql(TEAM_200_SLOTS)} AS gold_200
    FROM frames WHERE f.timestamp IS NOT NULL)
SELECT match, timestamp, gold_100, gold_200, gold_100 - gold_200 AS gold_diff FROM sides
"""

TIMELINE_PARTICIPANT_CURVES_SQL = f"""
WITH {KEPT_TIMELINES_SQL}
""" + "\nUNION ALL\n".join(
    f"""SELECT match, f.timestamp AS timestamp, CAST({slot} AS INTEGER) AS participant,
       {", ".join(f'f.participantFrames."{slot}".{name} AS {name}' for name in CURVE_FIELDS)}
FROM frames WHERE f.participantFrames."{slot}" IS NOT NULL"""
    for slot in schemas.PARTICIPANT_SLOTS)


# Time into the game at which the gold lead is read, in milliseconds.
LEAD_AT_MS = 15 * 60 * 1000

# Width of the gold-lead buckets.
LEAD_BUCKET = 1000


def gold_lead_win_rate(timelines: DataFrame, documents: DataFrame) -> DataFrame:
    """How often the team ahead in gold at 15 minutes wins, by size of the lead.

    The lead is read at the first frame at or after 15 minutes; matches without such a
    frame, without a lead (equal or unknown gold) or without a fetched document are left
    out. The frame is chosen by an aggregation per match before the join, so the join sees
    one row per match on each side.
    """
    frames = timeline_gold_diff(timelines).where(F.col("timestamp") >= LEAD_AT_MS)
    leads = (frames.groupBy("match").agg(F.min_by("gold_diff", "timestamp").alias("gold_diff"))
             .where(F.col("gold_diff").isNotNull() & (F.col("gold_diff") != 0)))
    results = fetched_matches(documents, [F.col("info.teams").alias("teams")])
    joined = leads.join(results, "match").select(
        F.when(F.col("gold_diff") > 0, F.lit(100)).otherwise(F.lit(200)).alias("leader"),
        (F.floor(F.abs(F.col("gold_diff")) / LEAD_BUCKET) * LEAD_BUCKET).cast("long").alias("lead_bucket"),
        "teams")
    won = F.exists("teams", lambda t: (t["teamId"] == F.col("leader")) & F.coalesce(t["win"], F.lit(False)))
    return (joined.groupBy("lead_bucket")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(won).alias("leader_wins"))
            .withColumn("win_rate", F.col("leader_wins") / F.col("matches")))


GOLD_LEAD_WIN_RATE_SQL = f"""
WITH diffs AS ({TIMELINE_GOLD_DIFF_SQL}),
leads AS (
    SELECT match, gold_diff FROM (
        SELECT match, gold_diff, row_number() OVER (PARTITION BY match ORDER BY timestamp) AS rn
        FROM diffs WHERE timestamp >= {LEAD_AT_MS})
    WHERE rn = 1 AND gold_diff IS NOT NULL AND gold_diff <> 0),
{KEPT_MATCHES_SQL.strip()},
scored AS (
    SELECT CAST(floor(abs(l.gold_diff) / {LEAD_BUCKET}) * {LEAD_BUCKET} AS BIGINT) AS lead_bucket,
           len(list_filter(k.info.teams, lambda t: t.teamId = CASE WHEN l.gold_diff > 0 THEN 100 ELSE 200 END
                                                   AND coalesce(t.win, false))) > 0 AS won
    FROM leads l JOIN kept k ON k.match = l.match)
SELECT lead_bucket, count(*)::BIGINT AS matches, count(*) FILTER (WHERE won)::BIGINT AS leader_wins,
       (count(*) FILTER (WHERE won))::DOUBLE / count(*) AS win_rate
FROM scored GROUP BY lead_bucket
"""
