"""Reports over champion mastery collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.functions.scalar import epoch_ms_to_date
from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest
from riftlake.plans.documents import KEPT_PARTICIPANTS_SQL, match_participants


def mastery_latest_per_champion(mastery: DataFrame) -> DataFrame:
    """The latest mastery row of each player on each champion: newest day, then most points."""
    rows = mastery.where(F.col("puuid").isNotNull()).select(
        "puuid", "championId", "extracted_at", "championLevel", "championPoints", "lastPlayTime")
    return latest_per_key(rows, ["puuid", "championId"], [
        greatest_first("extracted_at"), greatest_first("championPoints"),
        *then_greatest("championLevel", "lastPlayTime"),
    ])


def mastery_champion_totals(mastery: DataFrame) -> DataFrame:
    """Per champion: players with mastery, their total latest points and the top level."""
    return mastery_latest_per_champion(mastery).groupBy("championId").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("championPoints").alias("total_points"),
        F.max("championLevel").alias("max_level"))


def mastery_untracked_players(mastery: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Summoner ids with mastery rows that no snapshot knows: rows and distinct days.

    Mastery rows are counted per id before the anti join, so the join sees one row per id.
    """
    known = snapshots.select(F.col("summoner_detail.id").alias("summonerId")).where(
        F.col("summonerId").isNotNull()).distinct()
    per_id = (mastery.where(F.col("summonerId").isNotNull()).groupBy("summonerId")
              .agg(F.count(F.lit(1)).alias("mastery_rows"), F.count_distinct("extracted_at").alias("days")))
    return per_id.join(known, "summonerId", "left_anti")


# Reference SQL (DuckDB dialect) of the reports above, for tests.

MASTERY_LATEST_PER_CHAMPION_SQL = """
SELECT puuid, championId, extracted_at, championLevel, championPoints, lastPlayTime FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid, championId ORDER BY extracted_at DESC NULLS LAST,
        championPoints DESC NULLS LAST, championLevel DESC NULLS LAST, lastPlayTime DESC NULLS LAST) AS rn
    FROM champion_mastery WHERE puuid IS NOT NULL)
WHERE rn = 1
"""

MASTERY_CHAMPION_TOTALS_SQL = f"""
WITH latest AS ({MASTERY_LATEST_PER_CHAMPION_SQL})
SELECT championId, count(*)::BIGINT AS players, sum(championPoints)::BIGINT AS total_points,
       max(championLevel) AS max_level
FROM latest GROUP BY championId
"""

MASTERY_UNTRACKED_PLAYERS_SQL = """
SELECT summonerId, count(*)::BIGINT AS mastery_rows, count(DISTINCT extracted_at)::BIGINT AS days
FROM champion_mastery
WHERE summonerId IS NOT NULL
  AND summonerId NOT IN (SELECT summoner_detail.id FROM summoner_snapshots WHERE summoner_detail.id IS NOT NULL)
GROUP BY summonerId
"""


def win_rate_by_mastery_level(mastery: DataFrame, documents: DataFrame) -> DataFrame:
    """Games, wins and win rate by the player's mastery level of the champion played, as of
    the game's UTC day (the latest mastery collected on or before that day).

    The as-of join runs on daily summaries: games are first counted per player, champion
    and day, and mastery reduced to one level per player, champion and day (the row with the
    most points). Both are unioned and each game day takes the last level seen, in a window
    per player and champion that holds at most two rows per day, however many games the
    player has. Games with no earlier mastery are left out.
    """
    players = match_participants(documents, ["puuid", "championId", "win"],
                                 [F.col("info.gameCreation").alias("gameCreation")])
    games = (players.where(F.col("puuid").isNotNull() & F.col("championId").isNotNull()
                           & F.col("win").isNotNull() & F.col("gameCreation").isNotNull())
             .groupBy("puuid", "championId", epoch_ms_to_date("gameCreation").alias("day"))
             .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins")))
    levels = (mastery.where(F.col("puuid").isNotNull() & F.col("extracted_at").isNotNull())
              .groupBy("puuid", "championId", F.col("extracted_at").alias("day"))
              .agg(F.max_by("championLevel", F.struct("championPoints", "championLevel")).alias("level")))
    timeline = (levels.select("puuid", "championId", "day", F.lit(0).alias("kind"), "level",
                              F.lit(None).cast("long").alias("games"), F.lit(None).cast("long").alias("wins"))
                .unionByName(games.select("puuid", "championId", "day", F.lit(1).alias("kind"),
                                          F.lit(None).cast("long").alias("level"), "games", "wins")))
    so_far = (Window.partitionBy("puuid", "championId").orderBy("day", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = (timeline.withColumn("championLevel", F.last("level", ignorenulls=True).over(so_far))
             .where((F.col("kind") == 1) & F.col("championLevel").isNotNull()))
    return (known.groupBy("championLevel")
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))


WIN_RATE_BY_MASTERY_LEVEL_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL},
games AS (
    SELECT p.puuid AS puuid, p.championId AS championId,
           CAST(make_timestamp((gameCreation // 86400000) * 86400000000) AS DATE) AS day,
           count(*) AS games, count(*) FILTER (WHERE p.win) AS wins
    FROM parts
    WHERE p.puuid IS NOT NULL AND p.championId IS NOT NULL AND p.win IS NOT NULL AND gameCreation IS NOT NULL
    GROUP BY 1, 2, 3),
levels AS (
    SELECT puuid, championId, extracted_at AS day,
           arg_max(championLevel, (championPoints, championLevel)) AS level
    FROM champion_mastery WHERE puuid IS NOT NULL AND extracted_at IS NOT NULL
    GROUP BY 1, 2, 3),
matched AS (
    SELECT g.games, g.wins, l.level FROM games g
    ASOF JOIN levels l ON g.puuid = l.puuid AND g.championId = l.championId AND g.day >= l.day)
SELECT level AS championLevel, sum(games)::BIGINT AS games, sum(wins)::BIGINT AS wins,
       sum(wins)::DOUBLE / sum(games) AS win_rate
FROM matched WHERE level IS NOT NULL GROUP BY level
"""
