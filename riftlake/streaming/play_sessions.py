"""Each player's play sessions, kept current from the stream of match documents.

The table holds the sessions of every UTC day on their own, so a batch replaces only the days that its
matches are from, however late they arrive. Sessions that go on past midnight are joined on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlake.functions.scalar import epoch_ms_to_date
from riftlake.plans.documents import KEPT_PARTICIPANTS_SQL, match_participants
from riftlake.streaming.match_stream import as_glob, stream_documents
from riftlake.streaming.player_results import update_results

LONGEST_BREAK = 2 * 3600 * 1000  # milliseconds between the starts of two games of one session
GAMES = "match string, puuid string, created long, win boolean, batch long, day date"
SESSIONS = "puuid string, first_game long, last_game long, games long, wins long, day date"


def session_games(documents: DataFrame) -> DataFrame:
    """One row per match and player: `day`, `match`, `puuid`, `created` and `win`."""
    rows = match_participants(documents, ["puuid", "win"], [F.col("info.gameCreation").alias("created")])
    return (rows.where("created IS NOT NULL AND puuid IS NOT NULL")
            .groupBy(epoch_ms_to_date("created").alias("day"), "match", "puuid")
            .agg(F.max("created").alias("created"), F.coalesce(F.max("win"), F.lit(False)).alias("win")))


def join_sessions(pieces: DataFrame, *within: str) -> DataFrame:
    """Joins the sessions of a player that follow each other closely enough. `pieces` may be single games; those
    of one player must not overlap. With `within`, only pieces equal in those columns are joined."""
    by_player = Window.partitionBy(*within, "puuid").orderBy("first_game", "last_game")
    opens = F.col("first_game") - F.lag("last_game").over(by_player) > LONGEST_BREAK
    return (pieces.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("opens").over(by_player.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*within, "puuid", "session")
            .agg(F.min("first_game").alias("first_game"), F.max("last_game").alias("last_game"),
                 F.sum("games").alias("games"), F.sum("wins").alias("wins")).drop("session"))


def day_sessions(games: DataFrame) -> DataFrame:
    """Sessions within each day. Games that several batches report count once."""
    once = games.groupBy("day", "match", "puuid").agg(F.max("created").alias("first_game"), F.max("win").alias("win"))
    return join_sessions(once.select("day", "puuid", "first_game", F.col("first_game").alias("last_game"),
                                     F.lit(1).cast("long").alias("games"), F.col("win").cast("long").alias("wins")), "day")


def run_play_sessions(spark: SparkSession, source: str, folder: str, fmt: str = "json",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Brings the sessions up to date with all files under `source` that no earlier run has read, and returns
    them: `puuid`, `first_game`, `last_game` (creation times), `games` and `wins`.

    A game created at most two hours after the one before belongs to the same session. Matches without a
    creation time and participants without a puuid are left out. `folder` holds the tables and the progress,
    so a restart goes on where the last run ended.
    """
    stream = stream_documents(spark, as_glob(source), fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    (stream.writeStream.option("checkpointLocation", f"{folder}/progress")
     .foreachBatch(update_results(folder, session_games, GAMES, day_sessions)).trigger(availableNow=True).start()
     .awaitTermination())
    return join_sessions(spark.read.schema(SESSIONS).parquet(as_glob(f"{folder}/results")).drop("day"))


# Reference SQL (DuckDB dialect) of the sessions over all documents, for tests.
PLAY_SESSIONS_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL},
games AS (
    SELECT p.puuid AS puuid, match, gameCreation AS created, coalesce(bool_or(p.win), false) AS win
    FROM parts WHERE gameCreation IS NOT NULL AND p.puuid IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, coalesce(created - lag(created) OVER (PARTITION BY puuid ORDER BY created, match) > {LONGEST_BREAK}, true) AS opens
    FROM games),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY puuid ORDER BY created, match ROWS UNBOUNDED PRECEDING) AS session
    FROM marked)
SELECT puuid, min(created) AS first_game, max(created) AS last_game, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE win)::BIGINT AS wins
FROM numbered GROUP BY puuid, session
"""
