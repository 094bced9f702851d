"""Data-quality checks of bronze documents: validation with quarantine, duplicate and
re-delivery reports, and the gaps between listed and fetched matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.plans.documents import KEPT_MATCHES_SQL, LISTED_SQL, fetched_matches, listed_ids

# Prefix of match ids on the collected server.
MATCH_ID_PREFIX = "BR1_"

# Size of a complete roster.
ROSTER_SIZE = 10


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition is true, else null."""
    reason = None
    for name, failed in rules:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def match_document_reason(prefix: str = MATCH_ID_PREFIX) -> Column:
    """Why a match document cannot go to silver, or null when it can."""
    expected_id = F.concat(F.lit(prefix), F.col("info.gameId").cast("string"))
    return _first_failure([
        ("null_info", F.col("info").isNull()),
        ("no_participants", F.coalesce(F.size("info.participants") <= 0, F.lit(True))),
        ("id_mismatch", ~F.col("match").eqNullSafe(expected_id)),
        ("no_day", F.col("extracted_at").isNull()),
    ])


def snapshot_reason() -> Column:
    """Why a player snapshot cannot go to the silver player job, or null when it can."""
    return _first_failure([
        ("no_ladder_entry", F.col("summoner_data").isNull()),
        ("no_games", F.col("summoner_data.wins").isNull() | F.col("summoner_data.losses").isNull()),
        ("id_mismatch", ~F.col("summoner_data.summonerId").eqNullSafe(F.col("summoner_detail.id"))),
        ("no_day", F.col("extracted_at").isNull()),
    ])


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Splits rows into those passing every rule and those failing one, with `reason`."""
    tagged = df.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def bronze_match_validation(documents: DataFrame) -> DataFrame:
    """Match documents that fail a rule, with the first failing rule as `reason`."""
    return documents.select("match", "extracted_at", match_document_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def bronze_summoner_validation(snapshots: DataFrame) -> DataFrame:
    """Snapshots that fail a rule, with the first failing rule as `reason`."""
    return snapshots.select(F.col("summoner_detail.puuid").alias("puuid"), "extracted_at",
                            snapshot_reason().alias("reason")).where(F.col("reason").isNotNull())


def duplicate_document_report(documents: DataFrame) -> DataFrame:
    """Match and fetch day groups holding more than one document, and whether all copies
    are identical (null `info` equal to null).

    Copies are counted from the key columns alone; only groups with copies have their
    documents compared, so the shuffle carries whole documents for duplicates only.
    """
    keys = ["match", "extracted_at"]
    repeated = (documents.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    copies = documents.join(repeated.select(*keys), [documents[k].eqNullSafe(repeated[k]) for k in keys],
                            "left_semi")
    compared = copies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("info").alias("__fetched"),
        F.min("info").alias("__low"),
        F.max("info").alias("__high"),
    )
    identical = (F.col("__fetched") == 0) | (
        (F.col("__fetched") == F.col("copies")) & (F.col("__low") == F.col("__high")))
    return compared.select(*keys, "copies", identical.alias("identical"))


def match_redelivery_report(documents: DataFrame) -> DataFrame:
    """Matches fetched on two or more days: days, documents, first and last day."""
    dated = documents.where(F.col("extracted_at").isNotNull())
    return (dated.groupBy("match").agg(
        F.count_distinct("extracted_at").alias("days"),
        F.count(F.lit(1)).alias("documents"),
        F.min("extracted_at").alias("first_day"),
        F.max("extracted_at").alias("last_day"))
        .where(F.col("days") >= 2))


def untracked_match_ids(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Listed match ids with no document: the collector's re-fetch backlog."""
    per_id = listed_ids(snapshots).groupBy("match").agg(
        F.count(F.lit(1)).alias("listings"), F.min("extracted_at").alias("first_listed"))
    fetched = documents.select("match").where(F.col("match").isNotNull()).distinct()
    return per_id.join(fetched, "match", "left_anti")


def orphan_match_documents(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetched matches that no snapshot lists, with their number of documents."""
    per_match = documents.where(F.col("match").isNotNull()).groupBy("match").agg(
        F.count(F.lit(1)).alias("documents"))
    listed = listed_ids(snapshots).select("match").distinct()
    return per_match.join(listed, "match", "left_anti")


def match_roster_conflicts(documents: DataFrame) -> DataFrame:
    """Kept matches whose roster is not ten players, repeats a player, or puts a player on
    a team the document does not have (a participant without a team id is not counted)."""
    kept = fetched_matches(documents, [
        F.col("info.participants.puuid").alias("puuids"),
        F.col("info.participants.teamId").alias("team_of"),
        F.col("info.teams.teamId").alias("team_ids"),
    ])
    known_puuids = F.filter("puuids", lambda x: x.isNotNull())
    checked = kept.select(
        "match",
        F.coalesce(F.array_size("puuids"), F.lit(0)).cast("int").alias("participants"),
        (F.size(F.array_distinct(known_puuids)) < F.size(known_puuids)).alias("repeated_player"),
        F.coalesce(F.exists("team_of", lambda t: t.isNotNull() & ~F.exists(
            F.coalesce("team_ids", F.array()), lambda x: x.eqNullSafe(t))), F.lit(False)).alias("orphan_team"),
    ).withColumn("repeated_player", F.coalesce("repeated_player", F.lit(False)))
    return checked.where((F.col("participants") != ROSTER_SIZE) | F.col("repeated_player") | F.col("orphan_team"))


# Reference SQL (DuckDB dialect) of the reports above, for tests.

BRONZE_MATCH_VALIDATION_SQL = f"""
SELECT * FROM (
    SELECT match, extracted_at,
           CASE WHEN info IS NULL THEN 'null_info'
                WHEN coalesce(len(info.participants), 0) = 0 THEN 'no_participants'
                WHEN match IS DISTINCT FROM ('{MATCH_ID_PREFIX}' || CAST(info.gameId AS VARCHAR)) THEN 'id_mismatch'
                WHEN extracted_at IS NULL THEN 'no_day' END AS reason
    FROM match_details)
WHERE reason IS NOT NULL
"""

BRONZE_SUMMONER_VALIDATION_SQL = """
SELECT * FROM (
    SELECT summoner_detail.puuid AS puuid, extracted_at,
           CASE WHEN summoner_data IS NULL THEN 'no_ladder_entry'
                WHEN summoner_data.wins IS NULL OR summoner_data.losses IS NULL THEN 'no_games'
                WHEN summoner_data.summonerId IS DISTINCT FROM summoner_detail.id THEN 'id_mismatch'
                WHEN extracted_at IS NULL THEN 'no_day' END AS reason
    FROM summoner_snapshots)
WHERE reason IS NOT NULL
"""

DUPLICATE_DOCUMENT_REPORT_SQL = """
SELECT match, extracted_at, count(*)::BIGINT AS copies,
       (count(info) = 0 OR (count(info) = count(*) AND count(DISTINCT info) = 1)) AS identical
FROM match_details GROUP BY match, extracted_at HAVING count(*) > 1
"""

MATCH_REDELIVERY_REPORT_SQL = """
SELECT match, count(DISTINCT extracted_at)::BIGINT AS days, count(*)::BIGINT AS documents,
       min(extracted_at) AS first_day, max(extracted_at) AS last_day
FROM match_details WHERE extracted_at IS NOT NULL
GROUP BY match HAVING count(DISTINCT extracted_at) >= 2
"""

UNTRACKED_MATCH_IDS_SQL = f"""
WITH {LISTED_SQL}
SELECT match, count(*)::BIGINT AS listings, min(extracted_at) AS first_listed
FROM listed
WHERE match NOT IN (SELECT match FROM match_details WHERE match IS NOT NULL)
GROUP BY match
"""

ORPHAN_MATCH_DOCUMENTS_SQL = f"""
WITH {LISTED_SQL}
SELECT match, count(*)::BIGINT AS documents FROM match_details
WHERE match IS NOT NULL AND match NOT IN (SELECT match FROM listed)
GROUP BY match
"""

MATCH_ROSTER_CONFLICTS_SQL = f"""
WITH {KEPT_MATCHES_SQL},
checked AS (
    SELECT match,
           coalesce(len(info.participants), 0)::INTEGER AS participants,
           coalesce(len(list_distinct(list_transform(info.participants, lambda p: p.puuid)))
                    < len(list_filter(list_transform(info.participants, lambda p: p.puuid), lambda x: x IS NOT NULL)),
                    false) AS repeated_player,
           coalesce(len(list_filter(info.participants, lambda p: p.teamId IS NOT NULL AND NOT list_contains(
               coalesce(list_transform(info.teams, lambda t: t.teamId), []), p.teamId))) > 0, false) AS orphan_team
    FROM kept)
SELECT * FROM checked WHERE participants <> {ROSTER_SIZE} OR repeated_player OR orphan_team
"""
