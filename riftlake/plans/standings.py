"""Reports of how players stood over time: weekly places and periods of equal state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest


def weekly_ladder_standings(snapshots: DataFrame) -> DataFrame:
    """Every player's place by league points in each week (Monday to Sunday), and how many places
    they moved up since the week directly before.

    A player's last snapshot of the week counts. Equal points share a place. Places come from the
    number of players at each points value, so no task ranks all players of a week.
    """
    rows = snapshots.select(
        F.col("summoner_detail.puuid").alias("puuid"), "extracted_at",
        F.trunc("extracted_at", "week").alias("week"),
        F.col("summoner_detail.revisionDate").alias("revisionDate"),
        F.col("summoner_data.leaguePoints").alias("leaguePoints"),
    ).dropna(subset=["puuid", "extracted_at", "leaguePoints"])
    weekly = latest_per_key(rows, ["week", "puuid"], [
        greatest_first("extracted_at"), *then_greatest("revisionDate", "leaguePoints")])
    ahead = (Window.partitionBy("week").orderBy(F.desc("leaguePoints"))
             .rowsBetween(Window.unboundedPreceding, -1))
    places = (weekly.groupBy("week", "leaguePoints").agg(F.count(F.lit(1)).alias("players"))
              .select("week", "leaguePoints", (F.coalesce(F.sum("players").over(ahead), F.lit(0)) + 1).alias("place")))
    # Ordered by the number of the week's first day, the row 7 before is the week directly before.
    week_before = Window.partitionBy("puuid").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    return (weekly.join(places, ["week", "leaguePoints"])
            .select("week", "puuid", "leaguePoints", "place",
                    (F.max("place").over(week_before) - F.col("place")).alias("moved")))


def player_state_periods(snapshots: DataFrame) -> DataFrame:
    """Periods in which a player's name and division stayed the same, from the first collection
    day of the state to the first day of the next one (null for the last).

    The latest profile revision of a day decides that day's state, so the windows hold one row per
    player and collection day. A state that returns after another opens a new period.
    """
    rows = snapshots.select(
        F.col("summoner_detail.puuid").alias("puuid"), "extracted_at",
        F.col("summoner_detail.revisionDate").alias("revisionDate"),
        F.col("summoner_detail.name").alias("name"), F.col("summoner_data.rank").alias("rank"),
    ).dropna(subset=["puuid", "extracted_at"])
    daily = latest_per_key(rows, ["puuid", "extracted_at"], [
        greatest_first("revisionDate"), *then_greatest("name", "rank")])
    by_day = Window.partitionBy("puuid").orderBy("extracted_at")
    state = F.struct("name", "rank")
    # The first day has no state before it, and a struct is never null, so it opens a period.
    opened = daily.withColumn("opens", ~state.eqNullSafe(F.lag(state).over(by_day))).where("opens")
    return opened.select("puuid", F.col("extracted_at").alias("valid_from"),
                         F.lead("extracted_at").over(by_day).alias("valid_to"), "name", "rank")


# Reference SQL (DuckDB dialect) of the reports above, for tests.

WEEKLY_LADDER_STANDINGS_SQL = """
WITH weekly AS (
    SELECT week, puuid, leaguePoints, rank() OVER (PARTITION BY week ORDER BY leaguePoints DESC) AS place FROM (
        SELECT date_trunc('week', extracted_at)::DATE AS week, summoner_detail.puuid AS puuid,
               summoner_data.leaguePoints AS leaguePoints,
               row_number() OVER (PARTITION BY date_trunc('week', extracted_at), summoner_detail.puuid
                   ORDER BY extracted_at DESC, summoner_detail.revisionDate DESC NULLS LAST,
                            summoner_data.leaguePoints DESC) AS rn
        FROM summoner_snapshots
        WHERE summoner_detail.puuid IS NOT NULL AND extracted_at IS NOT NULL
          AND summoner_data.leaguePoints IS NOT NULL)
    WHERE rn = 1)
SELECT a.week, a.puuid, a.leaguePoints, a.place, b.place - a.place AS moved
FROM weekly a LEFT JOIN weekly b ON a.puuid = b.puuid AND b.week = a.week - 7
"""

PLAYER_STATE_PERIODS_SQL = """
WITH daily AS (
    SELECT * FROM (
        SELECT summoner_detail.puuid AS puuid, extracted_at, summoner_detail.name AS name, summoner_data.rank AS rank,
               row_number() OVER (PARTITION BY summoner_detail.puuid, extracted_at
                   ORDER BY summoner_detail.revisionDate DESC NULLS LAST, summoner_detail.name DESC NULLS LAST,
                            summoner_data.rank DESC NULLS LAST) AS rn
        FROM summoner_snapshots WHERE summoner_detail.puuid IS NOT NULL AND extracted_at IS NOT NULL)
    WHERE rn = 1),
compared AS (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
              OR rank IS DISTINCT FROM lag(rank) OVER w AS opens
    FROM daily WINDOW w AS (PARTITION BY puuid ORDER BY extracted_at))
SELECT puuid, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY puuid ORDER BY extracted_at) AS valid_to,
       name, rank
FROM compared WHERE opens
"""
