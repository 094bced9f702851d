"""Bronze to silver: the player, player-match bridge, match, mastery and timeline tables.

Each function is a pure DataFrame transform over bronze documents; the jobs in
`riftlake.jobs` read the bronze collections and write the results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.functions.nested import expand_struct, explode_values, select_nested, select_numeric_key
from riftlake.functions.scalar import stamp_time
from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest
from riftlake.operators.joins import join_known_keys
from riftlake.operators.merge import load_or_merge, merge_insert_guarded
from riftlake.sources.tables import Buckets

# Profile fields the silver player table takes from each snapshot, in order.
PROFILE_FIELDS = ("accountId", "puuid", "profileIconId", "revisionDate", "summonerLevel")

# Measure of a player's progress on the ladder; the guarded merge compares it.
GAMES_PLAYED = "wins + losses"

# Layout of player tables that hold many players: their number does not change the number of folders.
BY_PLAYER = (Buckets("puuid", 64),)


def silver_summoner_rows(snapshots: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Every snapshot as a silver player row: five profile fields, the ladder entry, the day
    and the run's audit time. A missing ladder entry gives nulls."""
    stamped = snapshots.withColumn("ingested_at", stamp_time(now))
    return select_nested(stamped, [f"summoner_detail.{name}" for name in PROFILE_FIELDS],
                         expand=["summoner_data"], keep=["extracted_at", "ingested_at"])


def newest_snapshot_per_account(rows: DataFrame) -> DataFrame:
    """One silver row per account from its newest collection day (undated rows rank last).

    Among rows of that day, the latest profile revision wins, then the greatest values of
    the remaining columns in order, so the survivor does not depend on how the input is split.
    """
    rest = [c for c in rows.columns if c not in ("accountId", "extracted_at", "revisionDate")]
    return latest_per_key(rows, ["accountId"], [
        greatest_first("extracted_at"), greatest_first("revisionDate"), *then_greatest(*rest)])


def silver_summoner_candidates(snapshots: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """The rows one run of the silver player job offers to the table."""
    return newest_snapshot_per_account(silver_summoner_rows(snapshots, now))


def write_silver_summoner(spark: SparkSession, candidates: DataFrame, path: str,
                          partition_by: Sequence[str | Buckets] = ("puuid",), skip_unchanged: bool = False) -> bool:
    """Creates the silver player table on the first run, else merges into it.

    The merge is insert-only and guarded by games played: a candidate is skipped when the
    table already holds its summoner with more games (or as many, with `skip_unchanged`).
    Returns True on a first load.
    """
    def merge(session: SparkSession, source: DataFrame, target: str) -> None:
        merge_insert_guarded(session, source, target, ["summonerId"], GAMES_PLAYED,
                             partition_by=partition_by, skip_unchanged=skip_unchanged)

    return load_or_merge(spark, candidates, path, merge, partition_by=partition_by)


def silver_summoner_matches(snapshots: DataFrame) -> DataFrame:
    """Player-to-match bridge: one row per listed match id of each snapshot.

    Repeated snapshots and repeated ids each keep their row; null and empty lists give none.
    """
    bridge = snapshots.select("matches", F.col("summoner_detail.puuid").alias("puuid"), "extracted_at")
    return explode_values(bridge, "matches")


def silver_match_detail(documents: DataFrame) -> DataFrame:
    """Each match document with the fields of `info` lifted to columns.

    `participants` and `teams` stay nested arrays; a null `info` gives null columns.
    """
    return expand_struct(documents, ["info"], keep=["match", "extracted_at"])


def silver_mastery(mastery: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mastery rows of players some snapshot knows, tagged with the summoner `id`."""
    known = snapshots.select(F.col("summoner_detail.id").alias("id"))
    return join_known_keys(mastery, known, "summonerId", "id")


def summoner_flat_history(snapshots: DataFrame) -> DataFrame:
    """Every snapshot flattened to its seventeen profile and ladder fields and the day."""
    return expand_struct(snapshots, ["summoner_detail", "summoner_data"], keep=["extracted_at"])


def summoner_profile(documents: DataFrame) -> DataFrame:
    """The nested profile struct of each document; null for documents of other kinds."""
    return documents.select("summoner_detail")


def timeline_info(timelines: DataFrame) -> DataFrame:
    """Timeline documents unwrapped: interval, frames (nested, unchanged), game id, match, day."""
    return timelines.select("info.frameInterval", "info.frames", "info.gameId", "match", "extracted_at")


def timeline_participant_frames(timelines: DataFrame, participant: str = "1") -> DataFrame:
    """The list of one participant's frames per timeline, in frame order.

    A null frame stays a null element; a null `info` or frame list gives null.
    """
    frames = select_numeric_key(F.col("info.frames.participantFrames"), participant)
    return timelines.select("match", "extracted_at", frames.alias(f"frames_{participant}"))



# Reference SQL (DuckDB dialect) of the silver transforms, for tests.

SILVER_MATCH_FLAT_SQL = f"""
SELECT {", ".join(f"info.{name} AS {name}" for name in schemas.GAME_FIELDS)}, info.platformId AS platformId,
       match, extracted_at
FROM match_details
"""

SILVER_SUMMONER_MATCHES_SQL = """
SELECT unnest(matches) AS matches, summoner_detail.puuid AS puuid, extracted_at FROM summoner_snapshots
"""

SILVER_MASTERY_SQL = """
SELECT m.*, m.summonerId AS id FROM champion_mastery m
WHERE m.summonerId IN (SELECT summoner_detail.id FROM summoner_snapshots WHERE summoner_detail.id IS NOT NULL)
"""

SUMMONER_FLAT_HISTORY_SQL = f"""
SELECT {", ".join(f"summoner_detail.{f.name} AS {f.name}" for f in schemas.SUMMONER_DETAIL.fields)},
       {", ".join(f"summoner_data.{f.name} AS {f.name}" for f in schemas.SUMMONER_DATA.fields)},
       extracted_at
FROM summoner_snapshots
"""

TIMELINE_INFO_SQL = """
SELECT info.frameInterval AS frameInterval, info.gameId AS gameId, match, extracted_at FROM match_timelines
"""

TIMELINE_PARTICIPANT_FRAMES_SQL = """
SELECT match, extracted_at, list_transform(info.frames, lambda f: f.participantFrames."1") AS frames_1
FROM match_timelines
"""

SUMMONER_PROFILES_SQL = "SELECT summoner_detail FROM summoner_snapshots"


def silver_summoner_rows_sql(where: str, clock: str) -> str:
    """Reference SQL of `silver_summoner_rows` over the snapshots matching `where`."""
    detail = ", ".join(f"summoner_detail.{name} AS {name}" for name in PROFILE_FIELDS)
    data = ", ".join(f"summoner_data.{f.name} AS {f.name}" for f in schemas.SUMMONER_DATA.fields)
    return (f"SELECT {detail}, {data}, extracted_at, TIMESTAMP '{clock}' AS ingested_at "
            f"FROM summoner_snapshots WHERE {where}")


def silver_summoner_candidates_sql(where: str, clock: str) -> str:
    """Reference SQL of `silver_summoner_candidates`: the newest row per account."""
    rest = [c for c in schemas.SILVER_SUMMONER_COLUMNS if c not in ("accountId", "extracted_at", "revisionDate")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["extracted_at", "revisionDate", *rest])
    columns = ", ".join(schemas.SILVER_SUMMONER_COLUMNS)
    return f"""SELECT {columns} FROM (
        SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY {order}) AS rn
        FROM ({silver_summoner_rows_sql(where, clock)}))
    WHERE rn = 1"""
