"""Models of what wins matches: the weight of each objective and the rating of each player."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.functions.scalar import epoch_ms_to_date
from riftlake.plans.documents import fetched_matches, match_participants
from riftlake.session import workspace
from riftlake.sources.tables import write_table


def objective_leads(documents: DataFrame) -> DataFrame:
    """Per match, whether team 100 won (`won`, 0 or 1) and its lead in kills of every objective.

    Matches without exactly one entry for each team, or with an unknown result or count, are left out.
    """
    kills = {name: F.col(f"info.teams.objectives.{name}.kills").alias(name) for name in schemas.ALL_OBJECTIVES}
    kept = fetched_matches(documents, [F.col("info.teams.teamId").alias("teams"), F.col("info.teams.win").alias("win"),
                                       *kills.values()])

    def of_team(values: str, team: int) -> Column:
        return F.get(values, F.array_position("teams", F.lit(team).cast("long")).cast("int") - 1)

    def entries(team: int) -> Column:
        return F.size(F.filter("teams", lambda found: found == team))

    return (kept.where((entries(100) == 1) & (entries(200) == 1))
            .select(of_team("win", 100).cast("double").alias("won"),
                    *[(of_team(name, 100) - of_team(name, 200)).cast("double").alias(name) for name in kills])
            .dropna())


def objective_win_model(documents: DataFrame, penalty: float = 0.005) -> DataFrame:
    """By how much one more kill of each objective multiplies the odds of winning, other leads equal.

    A logistic regression of the result on the leads, with `penalty` times the squared weights added
    to the mean loss. Returns one row per objective and one for the intercept, or none when all
    matches ended alike. Equal matches are counted first, so the fit reads each kind of match once.
    """
    spark, names = documents.sparkSession, list(schemas.ALL_OBJECTIVES)
    kinds = objective_leads(documents).groupBy("won", *names).agg(F.count("*").cast("double").alias("matches")).cache()
    try:
        if kinds.select("won").distinct().count() < 2:
            return spark.createDataFrame([], "objective string, odds_ratio double")
        # The regression halves its penalty, hence twice the value.
        regression = LogisticRegression(featuresCol="leads", labelCol="won", weightCol="matches", regParam=2 * penalty,
                                        standardization=False, tol=1e-12, maxIter=500)
        model = regression.fit(VectorAssembler(inputCols=names, outputCol="leads").transform(kinds))
    finally:
        kinds.unpersist()
    weights = {**dict(zip(names, model.coefficients)), "intercept": model.intercept}
    return spark.createDataFrame([(name, math.exp(weight)) for name, weight in weights.items()],
                                 "objective string, odds_ratio double")


def rated_participants(documents: DataFrame) -> DataFrame:
    """Participants of matches between exactly two teams: `match`, `puuid`, `win`, whether they are in
    the team with the lower id (`low_team`) and the match's `week`, by its Monday."""
    rows = match_participants(documents, ["puuid", "teamId", "win"], [F.col("info.gameCreation").alias("created")])
    by_match = Window.partitionBy("match")
    return (rows.dropna(subset=["puuid", "teamId", "win", "created"])
            .withColumn("low", F.min("teamId").over(by_match)).withColumn("high", F.max("teamId").over(by_match))
            .withColumn("third", F.max((F.col("teamId") != F.col("low")) & (F.col("teamId") != F.col("high"))).over(by_match))
            .where("low < high AND NOT third")
            .select("match", "puuid", "win", (F.col("teamId") == F.col("low")).alias("low_team"),
                    F.trunc(epoch_ms_to_date("created"), "week").alias("week")))


def player_ratings(documents: DataFrame, start: float = 1500.0, step: float = 16.0) -> DataFrame:
    """Elo ratings of all players, from the mean rating of both teams of every match.

    The matches of a week are rated together from the ratings before it, so each week is one job over
    that week's folder, and only weeks follow each other. What players have gained so far is written
    after every week: a lost executor costs no earlier week, and plans stay short.
    """
    spark, folder = documents.sparkSession, workspace(documents.sparkSession, "player-ratings")
    write_table(rated_participants(documents), f"{folder}/participants", ["week"])
    weeks = [row["week"] for row in spark.read.schema("match string, puuid string, win boolean, low_team boolean, week date")
             .parquet(f"{folder}/participants").select("week").distinct().orderBy("week").collect()]
    gained = spark.createDataFrame([], "puuid string, gain double, games long")
    by_match = Window.partitionBy("match")
    for number, week in enumerate(weeks):
        players = (spark.read.parquet(f"{folder}/participants").where(F.col("week") == F.lit(week))
                   .join(gained.select("puuid", "gain"), "puuid", "left").fillna(0.0, "gain"))
        low, high = (F.avg(F.when(F.col("low_team") == side, F.col("gain"))).over(by_match) for side in (True, False))
        lead = F.when(F.col("low_team"), low - high).otherwise(high - low)
        expected = 1 / (1 + F.pow(F.lit(10.0), -lead / 400))
        rated = players.select("puuid", (step * (F.col("win").cast("double") - expected)).alias("gain"),
                               F.lit(1).cast("long").alias("games"))
        (gained.union(rated).groupBy("puuid").agg(F.sum("gain").alias("gain"), F.sum("games").alias("games"))
         .write.parquet(f"{folder}/week-{number}"))
        gained = spark.read.parquet(f"{folder}/week-{number}")
    return gained.select("puuid", (start + F.col("gain")).alias("rating"), "games")
