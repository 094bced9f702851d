"""Each player's results of the day, kept current from the stream of match documents.

Every micro-batch writes what it says about games to a folder of its own, by day. The days that it
touches are then computed anew from all folders, and only their partitions of the result are replaced.
A repeated batch writes the same folder again, so it changes nothing, and a late or repeated document
finds the earlier ones of its match in the same day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlake.functions.scalar import epoch_ms_to_date
from riftlake.plans.documents import KEPT_PARTICIPANTS_SQL, match_participants
from riftlake.streaming.match_stream import as_glob, stream_documents

GAMES = "match string, puuid string, win boolean, kills long, batch long, day date"
RESULTS = "puuid string, games long, wins long, kills long, day date"


def player_games(documents: DataFrame) -> DataFrame:
    """One row per match and player: `day`, `match`, `puuid`, `win` and `kills`."""
    rows = match_participants(documents, ["puuid", "win", "kills"], [epoch_ms_to_date("info.gameCreation").alias("day")])
    return (rows.where("day IS NOT NULL AND puuid IS NOT NULL").groupBy("day", "match", "puuid")
            .agg(F.coalesce(F.max("win"), F.lit(False)).alias("win"), F.coalesce(F.sum("kills"), F.lit(0)).alias("kills")))


def day_results(games: DataFrame) -> DataFrame:
    """Results per day and player. Games that several batches report count once."""
    once = games.groupBy("day", "match", "puuid").agg(F.max("win").alias("win"), F.max("kills").alias("kills"))
    return once.groupBy("day", "puuid").agg(F.count("*").alias("games"), F.count_if("win").alias("wins"),
                                            F.sum("kills").alias("kills"))


def update_results(folder: str, extract: Callable[[DataFrame], DataFrame] = player_games, schema: str = GAMES,
                   summarise: Callable[[DataFrame], DataFrame] = day_results) -> Callable[[DataFrame, int], None]:
    """The micro-batch function. `folder` gets the tables `games`, which `extract` takes from the documents
    and `schema` describes, and `results`, which `summarise` makes of the games of whole days."""
    def run(batch: DataFrame, number: int) -> None:
        spark, path = batch.sparkSession, f"{folder}/games/batch={number}"
        extract(batch).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
        new = spark.read.schema(schema.replace("batch long, ", "")).parquet(path)
        days = [row["day"] for row in new.select("day").distinct().collect()]  # at most the days of the batch
        if days:
            games = spark.read.schema(schema).parquet(f"{folder}/games").where(F.col("day").isin(days))
            (summarise(games).hint("rebalance", "day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/results"))
    return run


def run_player_results(spark: SparkSession, source: str, folder: str, fmt: str = "json",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Brings the results up to date with all files under `source` that no earlier run has read, and
    returns them: `day`, `puuid`, `games`, `wins` and `kills`.

    Matches without a creation time and participants without a puuid are left out. `folder` holds the
    tables and the progress, so a restart goes on where the last run ended.
    """
    stream = stream_documents(spark, as_glob(source), fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.option("checkpointLocation", f"{folder}/progress").foreachBatch(update_results(folder))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(RESULTS).parquet(as_glob(f"{folder}/results")).select("day", "puuid", "games", "wins", "kills")


# Reference SQL (DuckDB dialect) of the results over all documents, for tests.
PLAYER_DAY_RESULTS_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL},
games AS (
    SELECT (epoch_ms(gameCreation))::DATE AS day, match, p.puuid AS puuid, coalesce(bool_or(p.win), false) AS win,
           coalesce(sum(p.kills), 0) AS kills
    FROM parts WHERE gameCreation IS NOT NULL AND p.puuid IS NOT NULL GROUP BY ALL)
SELECT day, puuid, count(*)::BIGINT AS games, count(*) FILTER (WHERE win)::BIGINT AS wins, sum(kills)::BIGINT AS kills
FROM games GROUP BY day, puuid
"""
