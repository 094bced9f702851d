"""Reports over fetched matches: champions, objectives, game lengths and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlake import schemas
from riftlake.functions.scalar import epoch_ms_to_date, game_patch, seconds_to_minutes
from riftlake.plans.documents import KEPT_MATCHES_SQL, KEPT_PARTICIPANTS_SQL, fetched_matches, match_participants

# Relative standard deviation of the distinct-count sketch. At 1% the 95% interval of the
# estimate is about 2% wide, so small groups (tens of values, where one hash collision is
# several percent) also stay within 5% of the true count.
DISTINCT_RSD = 0.01

# Accuracy of the percentile sketch: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000

# Games shorter than this many seconds are remakes.
REMAKE_SECONDS = 300


def champion_win_rates(documents: DataFrame) -> DataFrame:
    """Games, wins and win rate per champion and game mode over kept matches."""
    players = match_participants(documents, ["championName", "win"], [F.col("info.gameMode").alias("gameMode")])
    played = players.where(F.col("championName").isNotNull() & F.col("win").isNotNull())
    return (played.groupBy("championName", "gameMode")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("games")))


def match_team_objectives(documents: DataFrame) -> DataFrame:
    """One flat row per kept match and team entry with every objective's kills and first flag."""
    kept = fetched_matches(documents, [F.col("info.teams").alias("teams")])
    teams = kept.select("match", F.explode("teams").alias("__t"))
    return teams.select(
        "match", F.col("__t.teamId").alias("teamId"), F.col("__t.win").alias("win"),
        *[F.col(f"__t.objectives.{obj}.{leaf}").alias(f"{obj}_{leaf}")
          for obj in schemas.ALL_OBJECTIVES for leaf in ("kills", "first")],
    )


def objective_first_win_rate(documents: DataFrame) -> DataFrame:
    """For each objective, how often the team that took it first won the match.

    One aggregation pass computes all objectives; the result always has one row per
    objective, with a null rate when no team took it first.
    """
    kept = fetched_matches(documents, [F.col("info.teams").alias("teams")])
    teams = kept.select(F.explode("teams").alias("__t"))
    aggs = []
    for obj in schemas.ALL_OBJECTIVES:
        first = F.col(f"__t.objectives.{obj}.first")
        aggs.append(F.count_if(first).alias(f"{obj}__firsts"))
        aggs.append(F.count_if(first & F.col("__t.win")).alias(f"{obj}__won"))
    totals = teams.agg(*aggs)
    rows = ", ".join(f"'{obj}', `{obj}__firsts`, `{obj}__won`" for obj in schemas.ALL_OBJECTIVES)
    long = totals.selectExpr(f"stack({len(schemas.ALL_OBJECTIVES)}, {rows}) as (objective, firsts, first_and_won)")
    return long.withColumn(
        "rate", F.when(F.col("firsts") > 0, F.col("first_and_won") / F.col("firsts")))


def game_duration_by_patch(documents: DataFrame) -> DataFrame:
    """Matches, mean length in minutes and remakes per game patch and mode."""
    kept = fetched_matches(documents, [
        F.col("info.gameVersion").alias("gameVersion"),
        F.col("info.gameMode").alias("gameMode"),
        F.col("info.gameDuration").alias("gameDuration"),
    ])
    return (kept.withColumn("patch", game_patch("gameVersion"))
            .groupBy("patch", "gameMode")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg(seconds_to_minutes("gameDuration")).alias("avg_minutes"),
                 F.count_if(F.col("gameDuration") < REMAKE_SECONDS).alias("remakes")))


def approx_distinct_players_per_day(documents: DataFrame) -> DataFrame:
    """Approximate distinct players per UTC day of game creation (HyperLogLog++ sketch).

    At 1% relative standard deviation about 95% of days are within 2% of the true count, and
    small days can be off by a hash collision (one player). Each map task keeps one sketch
    per day, so the shuffle carries a few kilobytes per day however many players there are.
    """
    players = match_participants(documents, ["puuid"], [F.col("info.gameCreation").alias("gameCreation")])
    dated = players.where(F.col("puuid").isNotNull()).withColumn("day", epoch_ms_to_date("gameCreation"))
    return (dated.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("puuid", DISTINCT_RSD).alias("players")))


def approx_game_duration_quantiles(documents: DataFrame) -> DataFrame:
    """Per game mode: matches and approximate median and 90th percentile length in seconds."""
    kept = fetched_matches(documents, [
        F.col("info.gameMode").alias("gameMode"),
        F.col("info.gameDuration").alias("gameDuration"),
    ])
    timed = kept.where(F.col("gameDuration").isNotNull())
    quantiles = F.percentile_approx("gameDuration", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (timed.groupBy("gameMode")
            .agg(F.count(F.lit(1)).alias("matches"), quantiles.alias("__q"))
            .select("gameMode", "matches",
                    F.col("__q")[0].cast("long").alias("p50"), F.col("__q")[1].cast("long").alias("p90")))


def fetch_lag_by_day(documents: DataFrame) -> DataFrame:
    """Matches per number of days between a game and the first fetch of its document."""
    fetched = documents.where(F.col("info").isNotNull() & F.col("extracted_at").isNotNull())
    per_match = (fetched.groupBy("match")
                 .agg(F.min("extracted_at").alias("first_day"),
                      F.min("info.gameCreation").alias("gameCreation")))
    lags = per_match.select(F.date_diff("first_day", epoch_ms_to_date("gameCreation")).alias("lag_days"))
    return lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("matches"))


def _matches_with_each(kept: DataFrame, values: Column, name: str, *keys: str) -> DataFrame:
    """Per element of the array `values` and per `keys`: `entries`, how often it stands there, `matches`,
    in how many rows of `kept`, and `share`, that number among all rows with the same keys.

    Every row also counts once under null, which gives the totals in the same aggregation. The
    window that spreads them runs over one row per element and keys. Null elements do not count.
    """
    present = F.coalesce(F.filter(values, lambda v: v.isNotNull()), F.array())
    counted = (kept.select(*keys, present.alias("__all"))
               .select(*keys, "__all", F.posexplode(F.array_append("__all", F.lit(None))).alias("__at", name))
               .withColumn("__first", F.col(name).isNull() | (F.array_position("__all", F.col(name)) == F.col("__at") + 1))
               .groupBy(name, *keys).agg(F.count(F.lit(1)).alias("entries"), F.count_if("__first").alias("matches")))
    total = F.max(F.when(F.col(name).isNull(), F.col("matches"))).over(Window.partitionBy(*keys))
    return counted.withColumn("share", F.col("matches") / total).where(F.col(name).isNotNull())


def champion_ban_rates(documents: DataFrame) -> DataFrame:
    """Per banned champion: ban entries, matches where either team banned it, and the share
    of kept matches with that ban.

    A negative champion id is the collector's marker for a skipped ban and is not a ban.
    """
    kept = fetched_matches(documents, [F.col("info.teams.bans").alias("bans")])
    champions = F.flatten(F.filter("bans", lambda team: team.isNotNull()))["championId"]
    bans = F.filter(champions, lambda champion: champion >= 0)
    return _matches_with_each(kept, bans, "championId").select(
        "championId", F.col("entries").alias("bans"), F.col("matches").alias("matches_banned"),
        F.col("share").alias("ban_rate"))


def champion_pick_rates(documents: DataFrame) -> DataFrame:
    """Per champion and game mode: picks, matches where the champion was picked, and the
    share of that mode's kept matches with the pick.

    Participants with a null champion name are not picks.
    """
    kept = fetched_matches(documents, [F.col("info.gameMode").alias("gameMode"),
                                       F.col("info.participants.championName").alias("champions")])
    return _matches_with_each(kept, F.col("champions"), "championName", "gameMode").select(
        "championName", "gameMode", F.col("entries").alias("picks"), F.col("matches").alias("matches_picked"),
        F.col("share").alias("pick_rate"))


# Reference SQL (DuckDB dialect) of the exact reports above, for tests.

CHAMPION_WIN_RATES_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL}
SELECT p.championName AS championName, gameMode,
       count(*)::BIGINT AS games,
       count(*) FILTER (WHERE p.win)::BIGINT AS wins,
       (count(*) FILTER (WHERE p.win))::DOUBLE / count(*) AS win_rate
FROM parts
WHERE p.championName IS NOT NULL AND p.win IS NOT NULL
GROUP BY 1, 2
"""

MATCH_TEAM_OBJECTIVES_SQL = f"""
WITH {KEPT_MATCHES_SQL},
teams AS (SELECT match, unnest(info.teams) AS t FROM kept)
SELECT match, t.teamId AS teamId, t.win AS win,
       {", ".join(f"t.objectives.{o}.kills AS {o}_kills, t.objectives.{o}.first AS {o}_first"
                  for o in schemas.ALL_OBJECTIVES)}
FROM teams
"""

OBJECTIVE_FIRST_WIN_RATE_SQL = f"""
WITH {KEPT_MATCHES_SQL},
teams AS (SELECT unnest(info.teams) AS t FROM kept),
flags AS (
    {" UNION ALL ".join(f"SELECT '{o}' AS objective, t.objectives.{o}.first AS f, t.win AS w FROM teams"
                        for o in schemas.ALL_OBJECTIVES)}),
names AS (SELECT unnest([{", ".join(f"'{o}'" for o in schemas.ALL_OBJECTIVES)}]) AS objective)
SELECT n.objective,
       count(*) FILTER (WHERE f)::BIGINT AS firsts,
       count(*) FILTER (WHERE f AND w)::BIGINT AS first_and_won,
       CASE WHEN count(*) FILTER (WHERE f) > 0
            THEN (count(*) FILTER (WHERE f AND w))::DOUBLE / count(*) FILTER (WHERE f) END AS rate
FROM names n LEFT JOIN flags ON flags.objective = n.objective
GROUP BY n.objective
"""

GAME_DURATION_BY_PATCH_SQL = f"""
WITH {KEPT_MATCHES_SQL},
games AS (
    SELECT CASE WHEN info.gameVersion IS NOT NULL
                THEN array_to_string(string_split(info.gameVersion, '.')[1:2], '.') END AS patch,
           info.gameMode AS gameMode, info.gameDuration AS gameDuration
    FROM kept)
SELECT patch, gameMode, count(*)::BIGINT AS matches, avg(gameDuration / 60.0) AS avg_minutes,
       count(*) FILTER (WHERE gameDuration < {REMAKE_SECONDS})::BIGINT AS remakes
FROM games GROUP BY 1, 2
"""

FETCH_LAG_BY_DAY_SQL = """
WITH per_match AS (
    SELECT match, min(extracted_at) AS first_day, min(info.gameCreation) AS gameCreation
    FROM match_details WHERE info IS NOT NULL AND extracted_at IS NOT NULL GROUP BY match)
SELECT (first_day - CAST(make_timestamp(gameCreation * 1000) AS DATE))::INTEGER AS lag_days,
       count(*)::BIGINT AS matches
FROM per_match GROUP BY 1
"""

CHAMPION_BAN_RATES_SQL = f"""
WITH {KEPT_MATCHES_SQL},
bans AS (
    SELECT match, b.championId AS championId FROM (
        SELECT match, unnest(flatten(list_transform(info.teams, lambda t: t.bans))) AS b FROM kept)
    WHERE b.championId >= 0)
SELECT championId, count(*)::BIGINT AS bans, count(DISTINCT match)::BIGINT AS matches_banned,
       count(DISTINCT match)::DOUBLE / (SELECT count(*) FROM kept) AS ban_rate
FROM bans GROUP BY championId
"""

CHAMPION_PICK_RATES_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL},
per_mode AS (SELECT info.gameMode AS gameMode, count(*) AS mode_matches FROM kept GROUP BY 1),
picks AS (
    SELECT p.championName AS championName, gameMode, count(*)::BIGINT AS picks,
           count(DISTINCT match)::BIGINT AS matches_picked
    FROM parts WHERE p.championName IS NOT NULL GROUP BY 1, 2)
SELECT championName, picks.gameMode, picks, matches_picked, matches_picked::DOUBLE / mode_matches AS pick_rate
FROM picks JOIN per_mode ON picks.gameMode IS NOT DISTINCT FROM per_mode.gameMode
"""
