"""Players ranked by whom they beat, and what sets ladder players apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.plans.documents import (fetched_matches, match_participants, participant_arrays, tracked_players,
                                      zip_participants)
from riftlake.session import workspace

# Numbers of a participant that name something instead of measuring it.
NAMING_FIELDS = ("championId", "item0", "item1", "item2", "item3", "item4", "item5", "item6", "participantId",
                 "profileIcon", "summoner1Id", "summoner2Id", "teamId")


def write_victories(documents: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes to `folder` all players (`puuid`) with a number each (`player`), and how often each (`winner`) beat
    each other one (`loser`): `n`. Returns both tables.

    There are many more pairs than players, so pairs hold the short numbers instead of the long ids. Opponents
    are looked up in the match's own roster. Participants without puuid, team or result take no part.
    """
    spark, fields = documents.sparkSession, ["puuid", "teamId", "win"]
    roster = F.filter(zip_participants(fields), lambda p: (
        p["p_puuid"].isNotNull() & p["p_teamId"].isNotNull() & p["p_win"].isNotNull()))
    (fetched_matches(documents, participant_arrays(fields))
     .select(F.monotonically_increasing_id().alias("game"), roster.alias("roster")).select("game", F.explode("roster").alias("p"))
     .select("game", F.col("p.p_puuid").alias("puuid"), F.col("p.p_teamId").alias("team"), F.col("p.p_win").alias("win"))
     .write.parquet(f"{folder}/rosters"))
    rosters = spark.read.parquet(f"{folder}/rosters")
    (rosters.select("puuid").distinct().withColumn("player", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/players"))
    players = spark.read.parquet(f"{folder}/players")
    games = rosters.join(players, "puuid").groupBy("game").agg(F.collect_list(F.struct("player", "team", "win")).alias("roster"))
    won = games.select("roster", F.explode(F.filter("roster", lambda p: p["win"])).alias("own"))
    beaten = F.filter("roster", lambda p: ~p["win"] & (p["team"] != F.col("own.team")) & (p["player"] != F.col("own.player")))
    (won.select(F.col("own.player").alias("winner"), F.explode(beaten.player).alias("loser"))
     .groupBy("winner", "loser").agg(F.count("*").alias("n")).write.parquet(f"{folder}/victories"))
    return players, spark.read.parquet(f"{folder}/victories")


def player_influence(documents: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """PageRank of players, in which everyone passes influence on to those who beat them.

    Each player hands `damping` of its influence to its victors, by their number of victories over it;
    undefeated players hand theirs to all alike. That common part is the same for everyone. So influence is
    in proportion to y = 1 + damping * (what the beaten players pass on of y), scaled to an average of 1.

    y is the sum of ever smaller terms, one for each step from player to player, and every step is a job that
    writes its table. Once no player's term is more than r < 1 times its last one, all that is still to come is at
    most r / (1 - r) times the last term. The steps end when this is within `tolerance` of every player's
    influence. Terms also shrink by `damping` in total, which ends the steps where players' terms alternate.

    The victories are dealt out by loser once and kept so for all steps, which then move only what is passed on.
    """
    spark, folder = documents.sparkSession, workspace(documents.sparkSession, "player-influence")
    players, pairs = write_victories(documents, folder)
    none = F.lit(0).cast("long")
    (pairs.select(F.col("winner").alias("player"), F.col("n").alias("victories"), none.alias("defeats"))
     .union(pairs.select("loser", none, "n"))
     .groupBy("player").agg(F.sum("victories").alias("victories"), F.sum("defeats").alias("defeats"))
     .write.parquet(f"{folder}/results"))
    results = spark.read.parquet(f"{folder}/results")
    pairs = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "loser").persist()
    state = results.select("player", "defeats", F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    step, left = 0, 1.0
    while left > tolerance:
        passed = (pairs.join(state.select(F.col("player").alias("loser"), "defeats", "term"), "loser")
                  .groupBy(F.col("winner").alias("player"))
                  .agg(F.sum(damping * F.col("n") / F.col("defeats") * F.col("term")).alias("passed")))
        seen = Observation()
        (state.withColumnRenamed("term", "last").join(passed, "player", "left")
         .withColumn("term", F.coalesce("passed", F.lit(0.0))).withColumn("total", F.col("total") + F.col("term"))
         .observe(seen, F.max(F.try_divide("term", "last")).alias("ratio"),
                  F.max(F.col("term") / F.col("total")).alias("share"), F.sum("term").alias("sum"))
         .select("player", "defeats", "term", "total").write.parquet(f"{folder}/step-{step}"))
        state, step = spark.read.parquet(f"{folder}/step-{step}"), step + 1
        ratio, share, rest = (seen.get[name] or 0.0 for name in ("ratio", "share", "sum"))
        left = min(share * ratio / (1 - ratio) if ratio < 1 else 1.0, rest * damping / (1 - damping))
    pairs.unpersist()
    scale = state.agg(F.avg("total")).first()[0] or 1.0
    return (state.select("player", (F.col("total") / scale).alias("influence")).join(results, "player").join(players, "player")
            .select("puuid", "influence", "victories", "defeats"))


def ladder_player_traits(documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every measured number of a participant: its mean among players with a snapshot and among all others, and
    the difference in standard deviations of both together. All numbers are taken in one pass."""
    traits = [f.name for f in schemas.PARTICIPANT.fields
              if f.dataType.typeName() == "long" and f.name not in NAMING_FIELDS]
    ladder = tracked_players(snapshots).withColumn("ladder", F.lit(True))
    rows = match_participants(documents, ["puuid", *traits]).where("puuid IS NOT NULL").join(ladder, "puuid", "left")
    measured = [F.struct(F.lit(name).alias("trait"), F.avg(F.when(F.col("ladder"), F.col(name))).alias("ladder_mean"),
                         F.avg(F.when(F.col("ladder").isNull(), F.col(name))).alias("other_mean"),
                         F.stddev_pop(name).alias("spread")) for name in traits]
    return (rows.agg(F.array(*measured).alias("traits")).select(F.inline("traits"))
            .select("trait", "ladder_mean", "other_mean",
                    F.try_divide(F.col("ladder_mean") - F.col("other_mean"), F.col("spread")).alias("effect")))
