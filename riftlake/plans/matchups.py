"""Reports that set a champion's results against its lane opponents and its items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.plans.documents import (KEPT_PARTICIPANTS_SQL, fetched_matches, match_participants, participant_arrays,
                                      zip_participants)

ITEM_SLOTS = tuple(f"item{slot}" for slot in range(7))


def lane_matchup_win_rates(documents: DataFrame) -> DataFrame:
    """Games and wins of each champion against each direct opponent: the participant of another
    team in the same position. Every matchup counts once from each side.

    Opponents are looked up in the match's own roster, so pairing needs no join. Participants
    without champion, team, result or position take no part.
    """
    fields = ["championId", "teamId", "win", "teamPosition"]
    kept = fetched_matches(documents, participant_arrays(fields))
    roster = F.filter(zip_participants(fields), lambda p: (
        p["p_championId"].isNotNull() & p["p_teamId"].isNotNull() & p["p_win"].isNotNull()
        & (p["p_teamPosition"] != "")))
    own = kept.select(roster.alias("roster")).select("roster", F.explode("roster").alias("own"))
    opponents = F.filter("roster", lambda p: (p["p_teamPosition"] == F.col("own.p_teamPosition"))
                         & (p["p_teamId"] != F.col("own.p_teamId")))
    return (own.select("own", F.explode(opponents).alias("other"))
            .groupBy(F.col("own.p_teamPosition").alias("teamPosition"), F.col("own.p_championId").alias("championId"),
                     F.col("other.p_championId").alias("opponentId"))
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("own.p_win").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))


def champion_item_win_rates(documents: DataFrame) -> DataFrame:
    """Games and wins of each champion with each item held at the end, next to the champion's
    win rate over all its games.

    An item in several slots counts once. Each participant also counts under a null item, which
    gives the champion's totals in the same aggregation; the window that spreads them runs over
    one row per champion and item.
    """
    players = match_participants(documents, ["championId", "win", *ITEM_SLOTS])
    held = F.array_distinct(F.filter(F.array(*ITEM_SLOTS), lambda item: item != 0))
    counts = (players.where(F.col("championId").isNotNull() & F.col("win").isNotNull())
              .select("championId", "win", F.explode(F.array_append(held, F.lit(None).cast("long"))).alias("item"))
              .groupBy("championId", "item")
              .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"))
              .withColumn("win_rate", F.col("wins") / F.col("games")))
    overall = F.max(F.when(F.col("item").isNull(), F.col("win_rate"))).over(Window.partitionBy("championId"))
    return counts.withColumn("champion_win_rate", overall).where(F.col("item").isNotNull())


# Reference SQL (DuckDB dialect) of the reports above, for tests.

LANE_MATCHUP_WIN_RATES_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL},
players AS (
    SELECT match, p.championId AS championId, p.teamId AS teamId, p.win AS win, p.teamPosition AS teamPosition
    FROM parts WHERE p.championId IS NOT NULL AND p.teamId IS NOT NULL AND p.win IS NOT NULL AND p.teamPosition <> '')
SELECT a.teamPosition, a.championId, b.championId AS opponentId, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE a.win)::BIGINT AS wins, count(*) FILTER (WHERE a.win) / count(*)::DOUBLE AS win_rate
FROM players a JOIN players b
  ON a.match IS NOT DISTINCT FROM b.match AND a.teamPosition = b.teamPosition AND a.teamId <> b.teamId
GROUP BY ALL
"""

CHAMPION_ITEM_WIN_RATES_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL},
players AS (SELECT p, row_number() OVER () AS player FROM parts WHERE p.championId IS NOT NULL AND p.win IS NOT NULL),
overall AS (SELECT p.championId AS championId, avg(p.win::INTEGER) AS champion_win_rate FROM players GROUP BY 1),
held AS (
    SELECT DISTINCT player, championId, win, item FROM (
        SELECT player, p.championId AS championId, p.win AS win,
               unnest([{", ".join(f"p.{slot}" for slot in ITEM_SLOTS)}]) AS item
        FROM players)
    WHERE item <> 0)
SELECT championId, item, count(*)::BIGINT AS games, count(*) FILTER (WHERE win)::BIGINT AS wins,
       avg(win::INTEGER) AS win_rate, any_value(champion_win_rate) AS champion_win_rate
FROM held JOIN overall USING (championId)
GROUP BY championId, item
"""
