"""Shared views of bronze match documents used by the reports.

Reports treat the documents of one match as equal and keep one fetched document per match.
Each view selects the nested leaves it needs before deduplicating, so Parquet reads only
those leaves and the deduplication shuffle moves only them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest


# Scalar fields that order the fetched documents of one match after the fetch day, so every
# report keeps the same document the gold match table keeps.
DOCUMENT_ORDER_FIELDS = (*schemas.GAME_FIELDS, "platformId")


def fetched_documents_from_silver(silver: DataFrame) -> DataFrame:
    """The fetched documents of the silver match table, back in document shape (`info`,
    `match`, `extracted_at`), so the reports over fetched matches can read the silver table
    instead of bronze. A row is fetched when any info column is set. Reading
    `info.participants.kills` through the rebuilt struct still reads only that leaf."""
    names = [f.name for f in schemas.MATCH_INFO.fields]
    # An array is null exactly when the array of one of its leaves is, and testing the leaf
    # keeps the scan pruned to the leaves a report reads.
    probes = {"participants": "participants.participantId", "teams": "teams.teamId"}
    fetched = silver.where(F.greatest(*[F.col(probes.get(name, name)).isNotNull() for name in names]))
    return fetched.select(F.struct(*[F.col(name) for name in names]).alias("info"), "match", "extracted_at")


def fetched_matches(documents: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """One row per match with a fetched document (non-null `info`), with `match` and the
    given columns, taken from the match's latest fetched document (then the greatest game
    fields, as the gold match table chooses)."""
    order = [F.col(f"info.{name}").alias(f"__order_{name}") for name in DOCUMENT_ORDER_FIELDS]
    projected = documents.where(F.col("info").isNotNull()).select("match", "extracted_at", *order, *columns)
    kept = latest_per_key(projected, ["match"], [
        greatest_first("extracted_at"), *then_greatest(*[f"__order_{name}" for name in DOCUMENT_ORDER_FIELDS])])
    return kept.drop("extracted_at", *[f"__order_{name}" for name in DOCUMENT_ORDER_FIELDS])


def participant_arrays(fields: Sequence[str]) -> list[Column]:
    """One array column per participant field, aligned by slot (`p_<field>`)."""
    return [F.col(f"info.participants.{name}").alias(f"p_{name}") for name in fields]


def zip_participants(fields: Sequence[str]) -> Column:
    """The per-field arrays of `participant_arrays` zipped back into participant structs."""
    return F.arrays_zip(*[F.col(f"p_{name}") for name in fields])


def match_participants(documents: DataFrame, fields: Sequence[str],
                       game_columns: Sequence[Column] = (), with_slot: bool = False) -> DataFrame:
    """One row per participant of each kept match: `match`, the game columns and the
    participant fields; with `with_slot`, also the 0-based slot of the participant."""
    kept = fetched_matches(documents, [*game_columns, *participant_arrays(fields)])
    game_names = [c for c in kept.columns if c != "match" and not c.startswith("p_")]
    if with_slot:
        exploded = kept.select("match", *game_names,
                               F.posexplode(zip_participants(fields)).alias("slot", "__p"))
        return exploded.select("match", *game_names, "slot",
                               *[F.col(f"__p.p_{name}").alias(name) for name in fields])
    exploded = kept.select("match", *game_names, F.explode(zip_participants(fields)).alias("__p"))
    return exploded.select("match", *game_names, *[F.col(f"__p.p_{name}").alias(name) for name in fields])


def tracked_players(snapshots: DataFrame) -> DataFrame:
    """Distinct `puuid` of all snapshots (the players the collector follows)."""
    return snapshots.select(F.col("summoner_detail.puuid").alias("puuid")).where(F.col("puuid").isNotNull()).distinct()


def listed_ids(snapshots: DataFrame, *extra: str | Column) -> DataFrame:
    """One row per non-null element of each snapshot's match list, as `match`, with the
    snapshot's `puuid`, `extracted_at` and any extra columns."""
    rows = snapshots.select(F.col("summoner_detail.puuid").alias("puuid"), "extracted_at", *extra,
                            F.explode("matches").alias("match"))
    return rows.where(F.col("match").isNotNull())


# Reference SQL (DuckDB dialect, over the bronze collections registered under their table
# names) for the shared views above. Reports compose their own reference SQL from these.

# One fetched document per match: the latest one, then the greatest game fields.
KEPT_MATCHES_SQL = f"""
kept AS (
    SELECT match, info FROM (
        SELECT match, info,
               row_number() OVER (PARTITION BY match ORDER BY extracted_at DESC NULLS LAST,
                   {", ".join(f"info.{name} DESC NULLS LAST" for name in DOCUMENT_ORDER_FIELDS)}) AS rn
        FROM match_details WHERE info IS NOT NULL)
    WHERE rn = 1)"""

# Every participant of each kept match, with the match's game fields.
KEPT_PARTICIPANTS_SQL = KEPT_MATCHES_SQL + """,
parts AS (
    SELECT match, info.gameCreation AS gameCreation, info.gameMode AS gameMode,
           unnest(info.participants) AS p
    FROM kept)"""

# Distinct puuid of all snapshots.
TRACKED_SQL = """
tracked AS (
    SELECT DISTINCT summoner_detail.puuid AS puuid FROM summoner_snapshots
    WHERE summoner_detail.puuid IS NOT NULL)"""

# Non-null listed match ids with the listing snapshot's puuid and day.
LISTED_SQL = """
listed AS (
    SELECT puuid, extracted_at, match FROM (
        SELECT summoner_detail.puuid AS puuid, extracted_at, unnest(matches) AS match
        FROM summoner_snapshots)
    WHERE match IS NOT NULL)"""
