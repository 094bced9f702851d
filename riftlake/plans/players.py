"""Reports about players: ladder state and history, match history and play patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest
from riftlake.plans.documents import (KEPT_MATCHES_SQL, KEPT_PARTICIPANTS_SQL, LISTED_SQL, TRACKED_SQL, fetched_matches,
                                      listed_ids, match_participants, tracked_players)


def _puuid():
    return F.col("summoner_detail.puuid").alias("puuid")


def latest_summoner_state(snapshots: DataFrame) -> DataFrame:
    """The newest dated snapshot of each player: latest day, then latest profile revision."""
    rows = snapshots.where(F.col("extracted_at").isNotNull()).select(
        _puuid(), "extracted_at",
        F.col("summoner_detail.revisionDate").alias("revisionDate"),
        F.col("summoner_detail.summonerLevel").alias("summonerLevel"),
        F.col("summoner_data.leaguePoints").alias("leaguePoints"),
        F.col("summoner_data.wins").alias("wins"),
        F.col("summoner_data.losses").alias("losses"),
        F.col("summoner_data.rank").alias("rank"),
    )
    return latest_per_key(rows, ["puuid"], [
        greatest_first("extracted_at"), greatest_first("revisionDate"),
        *then_greatest("summonerLevel", "leaguePoints", "wins", "losses", "rank"),
    ])


def player_daily_snapshot(snapshots: DataFrame) -> DataFrame:
    """One snapshot per player and day: the one with the latest profile revision."""
    rows = snapshots.where(F.col("extracted_at").isNotNull()).select(
        _puuid(), "extracted_at",
        F.col("summoner_detail.revisionDate").alias("revisionDate"),
        F.col("summoner_data.leaguePoints").alias("leaguePoints"),
        F.col("summoner_data.wins").alias("wins"),
        F.col("summoner_data.losses").alias("losses"),
    )
    return latest_per_key(rows, ["puuid", "extracted_at"], [
        greatest_first("revisionDate"), *then_greatest("leaguePoints", "wins", "losses"),
    ])


def ladder_daily_change(snapshots: DataFrame) -> DataFrame:
    """Day-over-day ladder movement of each player: league points, wins and losses against
    the player's previous collection day, and the days between the two.

    Built on one snapshot per player and day, so the window per player holds one row per
    collection day however many snapshots a day has. A player's first day has null changes.
    """
    daily = player_daily_snapshot(snapshots)
    previous = Window.partitionBy("puuid").orderBy("extracted_at")
    return daily.select(
        "puuid", "extracted_at", "leaguePoints",
        (F.col("leaguePoints") - F.lag("leaguePoints").over(previous)).alias("points_change"),
        (F.col("wins") - F.lag("wins").over(previous)).alias("wins_change"),
        (F.col("losses") - F.lag("losses").over(previous)).alias("losses_change"),
        F.date_diff("extracted_at", F.lag("extracted_at").over(previous)).alias("days_since_previous"),
    )


def ladder_progress(snapshots: DataFrame) -> DataFrame:
    """Wins and losses gained by each player between its first and last collection.

    First: earliest day, then fewest games; last: latest day, then most games.
    """
    rows = (snapshots
            .where(F.col("extracted_at").isNotNull() & F.col("summoner_data").isNotNull()
                   & F.col("summoner_data.wins").isNotNull() & F.col("summoner_data.losses").isNotNull())
            .select(_puuid(), "extracted_at",
                    F.col("summoner_data.wins").alias("wins"), F.col("summoner_data.losses").alias("losses")))
    games = F.col("wins") + F.col("losses")
    record = F.struct("wins", "losses")
    order = F.struct("extracted_at", games, "wins")
    per_player = rows.groupBy("puuid").agg(
        F.min("extracted_at").alias("first_day"),
        F.max("extracted_at").alias("last_day"),
        F.min_by(record, order).alias("__first"),
        F.max_by(record, order).alias("__last"),
    )
    return per_player.select(
        "puuid", "first_day", "last_day",
        (F.col("__last.wins") - F.col("__first.wins")).alias("wins_gained"),
        (F.col("__last.losses") - F.col("__first.losses")).alias("losses_gained"),
    )


def player_match_history(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """What each tracked player did in each fetched match its snapshots list."""
    pairs = listed_ids(snapshots).select("puuid", "match").distinct()
    players = match_participants(
        documents,
        ["puuid", "championName", "teamPosition", "kills", "deaths", "assists", "goldEarned", "win"],
        [F.col("info.gameCreation").alias("gameCreation"), F.col("info.gameMode").alias("gameMode")],
    )
    return players.join(pairs, ["match", "puuid"], "inner").select(
        "puuid", "match", "gameCreation", "gameMode", "championName", "teamPosition",
        "kills", "deaths", "assists", "goldEarned", "win")


def player_champion_summary(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Per tracked player and champion: games, wins and mean kills, deaths and assists.

    Participants are aggregated first and joined to the tracked set after, so the join
    handles one row per player and champion instead of one per game.
    """
    players = match_participants(documents, ["puuid", "championId", "win", "kills", "deaths", "assists"])
    per_champion = players.groupBy("puuid", "championId").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win")).alias("wins"),
        F.avg("kills").alias("avg_kills"),
        F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"),
    )
    return per_champion.join(tracked_players(snapshots), "puuid", "left_semi")


def player_lane_profile(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """How often each tracked player plays each team position, and its share of games."""
    players = match_participants(documents, ["puuid", "teamPosition"])
    per_position = (players.groupBy("puuid", "teamPosition").agg(F.count(F.lit(1)).alias("games"))
                    .join(tracked_players(snapshots), "puuid", "left_semi"))
    total = F.sum("games").over(Window.partitionBy("puuid"))
    return per_position.withColumn("share", F.col("games") / total)


def duo_partners(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs of tracked players on the same team of a kept match, with games and wins.

    A team's slots are gathered per match and team (a bounded roster), the distinct
    tracked players are sorted, and each unordered pair is emitted once, with the team's
    result read from either player's slots.
    """
    players = (match_participants(documents, ["puuid", "teamId", "win"])
               .join(tracked_players(snapshots), "puuid", "left_semi"))
    teams = players.groupBy("match", "teamId").agg(F.collect_list(F.struct("puuid", "win")).alias("slots"))
    roster = F.array_sort(F.array_distinct(F.transform("slots", lambda s: s["puuid"])))
    with_result = F.transform(roster, lambda p: F.struct(
        p.alias("puuid"),
        F.exists("slots", lambda s: (s["puuid"] == p) & s["win"]).alias("won")))
    pairs = F.flatten(F.transform(with_result, lambda x, i: F.transform(
        F.slice(with_result, i + 2, F.size(with_result) - i - 1),
        lambda y: F.struct(x["puuid"].alias("player_a"), y["puuid"].alias("player_b"),
                           (x["won"] | y["won"]).alias("won")))))
    together = teams.select(F.explode(pairs).alias("__pair")).select("__pair.*")
    return together.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("won")).alias("wins"))


def player_recent_form(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """For each dated snapshot with a match list: ids listed, fetched, won and lost.

    Identical snapshots (same player, day and distinct list) are computed once and their
    row repeated, so a player collected many times a day costs one evaluation per list.
    Each listed id is joined once to its kept match, which carries the roster's ids and
    results as arrays. The player's first slot in that roster decides won or lost, read
    in place without exploding the roster.
    """
    distinct_ids = F.array_sort(F.array_distinct(F.filter("matches", lambda x: x.isNotNull())))
    lists = (snapshots
             .where(F.col("extracted_at").isNotNull() & F.col("matches").isNotNull())
             .select(_puuid(), "extracted_at", distinct_ids.alias("ids"))
             .groupBy("puuid", "extracted_at", "ids").agg(F.count(F.lit(1)).alias("copies")))
    entries = lists.select("puuid", "extracted_at", "ids", "copies", F.explode_outer("ids").alias("match"))

    kept = fetched_matches(documents, [F.col("info.participants.puuid").alias("slot_puuid"),
                                       F.col("info.participants.win").alias("slot_win")])
    scored = entries.join(kept.withColumn("fetched", F.lit(True)), "match", "left")
    slots = F.arrays_zip("slot_puuid", "slot_win")
    first_slot = F.try_element_at(F.filter(slots, lambda s: s["slot_puuid"] == F.col("puuid")), F.lit(1))
    scored = scored.withColumn("won", first_slot["slot_win"])
    counts = scored.groupBy("puuid", "extracted_at", "ids", "copies").agg(
        F.count("match").alias("listed"),
        F.count_if(F.col("fetched")).alias("fetched"),
        F.count_if(F.col("fetched") & (F.col("won") == F.lit(True))).alias("wins"),
        F.count_if(F.col("fetched") & (F.col("won") == F.lit(False))).alias("losses"),
    )
    repeated = counts.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select("puuid", "extracted_at", "listed", "fetched", "wins", "losses")


def tracked_player_fetch_coverage(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Per tracked player: distinct listed ids, how many have a document, and the share."""
    listed = listed_ids(snapshots).select("puuid", "match").distinct()
    known = documents.select("match").where(F.col("match").isNotNull()).distinct().withColumn("__doc", F.lit(True))
    per_player = (listed.join(known, "match", "left").groupBy("puuid")
                  .agg(F.count(F.lit(1)).alias("listed"), F.count_if(F.col("__doc")).alias("fetched")))
    everyone = tracked_players(snapshots)
    return (everyone.join(per_player, "puuid", "left")
            .select("puuid",
                    F.coalesce("listed", F.lit(0)).alias("listed"),
                    F.coalesce("fetched", F.lit(0)).alias("fetched"))
            .withColumn("coverage", F.when(F.col("listed") > 0, F.col("fetched") / F.col("listed"))))


def summoner_name_changes(snapshots: DataFrame) -> DataFrame:
    """Players seen under at least two distinct profile or ladder names (exact text)."""
    names = snapshots.select(
        _puuid(), "extracted_at",
        F.explode(F.array(F.col("summoner_detail.name"), F.col("summoner_data.summonerName"))).alias("name"))
    per_player = names.groupBy("puuid").agg(
        F.count_distinct("name").alias("names"),
        F.min("extracted_at").alias("first_day"),
        F.max("extracted_at").alias("last_day"))
    return per_player.where(F.col("names") >= 2)


def listed_match_ids(snapshots: DataFrame) -> DataFrame:
    """The fetch queue: each distinct listed match id, when it was first listed and by how
    many players."""
    return listed_ids(snapshots).groupBy("match").agg(
        F.min("extracted_at").alias("first_listed"),
        F.count_distinct("puuid").alias("players"))


def approx_distinct_matches_per_player(snapshots: DataFrame) -> DataFrame:
    """Distinct match ids each player's snapshots have listed, counted exactly.

    A distinct-count sketch pays off for few large groups. Grouped by player there are many
    small groups: every map task would hold a fixed-size sketch buffer (kilobytes) per
    player it sees, more than the player's distinct ids themselves. The exact count runs as
    a two-phase aggregation: distinct (player, id) pairs are reduced in each map task before
    the shuffle, then counted per player.
    """
    return listed_ids(snapshots).groupBy("puuid").agg(F.count_distinct("match").alias("matches"))


# Reference SQL (DuckDB dialect) of the exact reports above, for tests.

LATEST_SUMMONER_STATE_SQL = """
WITH rows AS (
    SELECT summoner_detail.puuid AS puuid, extracted_at, summoner_detail.revisionDate AS revisionDate,
           summoner_detail.summonerLevel AS summonerLevel, summoner_data.leaguePoints AS leaguePoints,
           summoner_data.wins AS wins, summoner_data.losses AS losses, summoner_data.rank AS rank
    FROM summoner_snapshots WHERE extracted_at IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY extracted_at DESC, revisionDate DESC NULLS LAST,
        summonerLevel DESC NULLS LAST, leaguePoints DESC NULLS LAST, wins DESC NULLS LAST,
        losses DESC NULLS LAST, rank DESC NULLS LAST) AS rn
    FROM rows)
SELECT puuid, extracted_at, revisionDate, summonerLevel, leaguePoints, wins, losses, rank
FROM ranked WHERE rn = 1
"""

PLAYER_DAILY_SNAPSHOT_SQL = """
WITH rows AS (
    SELECT summoner_detail.puuid AS puuid, extracted_at, summoner_detail.revisionDate AS revisionDate,
           summoner_data.leaguePoints AS leaguePoints, summoner_data.wins AS wins,
           summoner_data.losses AS losses
    FROM summoner_snapshots WHERE extracted_at IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY puuid, extracted_at ORDER BY revisionDate DESC NULLS LAST,
        leaguePoints DESC NULLS LAST, wins DESC NULLS LAST, losses DESC NULLS LAST) AS rn
    FROM rows)
SELECT puuid, extracted_at, revisionDate, leaguePoints, wins, losses FROM ranked WHERE rn = 1
"""

LADDER_PROGRESS_SQL = """
WITH rows AS (
    SELECT summoner_detail.puuid AS puuid, extracted_at, summoner_data.wins AS wins,
           summoner_data.losses AS losses
    FROM summoner_snapshots
    WHERE extracted_at IS NOT NULL AND summoner_data IS NOT NULL
      AND summoner_data.wins IS NOT NULL AND summoner_data.losses IS NOT NULL),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY puuid ORDER BY extracted_at, wins + losses, wins) AS first_rn,
        row_number() OVER (PARTITION BY puuid ORDER BY extracted_at DESC, wins + losses DESC, wins DESC) AS last_rn,
        min(extracted_at) OVER (PARTITION BY puuid) AS first_day,
        max(extracted_at) OVER (PARTITION BY puuid) AS last_day
    FROM rows)
SELECT f.puuid, f.first_day, f.last_day, l.wins - f.wins AS wins_gained, l.losses - f.losses AS losses_gained
FROM ranked f JOIN ranked l ON f.puuid IS NOT DISTINCT FROM l.puuid
WHERE f.first_rn = 1 AND l.last_rn = 1
"""

PLAYER_MATCH_HISTORY_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL}, {LISTED_SQL},
pairs AS (SELECT DISTINCT puuid, match FROM listed)
SELECT pairs.puuid, parts.match, gameCreation, gameMode, p.championName AS championName,
       p.teamPosition AS teamPosition, p.kills AS kills, p.deaths AS deaths, p.assists AS assists,
       p.goldEarned AS goldEarned, p.win AS win
FROM parts JOIN pairs ON parts.match = pairs.match AND p.puuid = pairs.puuid
"""

PLAYER_CHAMPION_SUMMARY_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL}, {TRACKED_SQL}
SELECT p.puuid AS puuid, p.championId AS championId, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE p.win)::BIGINT AS wins, avg(p.kills) AS avg_kills,
       avg(p.deaths) AS avg_deaths, avg(p.assists) AS avg_assists
FROM parts WHERE p.puuid IN (SELECT puuid FROM tracked)
GROUP BY 1, 2
"""

PLAYER_LANE_PROFILE_SQL = f"""
WITH {KEPT_PARTICIPANTS_SQL}, {TRACKED_SQL},
per_position AS (
    SELECT p.puuid AS puuid, p.teamPosition AS teamPosition, count(*)::BIGINT AS games
    FROM parts WHERE p.puuid IN (SELECT puuid FROM tracked) GROUP BY 1, 2)
SELECT puuid, teamPosition, games, games::DOUBLE / sum(games) OVER (PARTITION BY puuid) AS share
FROM per_position
"""

DUO_PARTNERS_SQL = f"""
WITH {KEPT_MATCHES_SQL}, {TRACKED_SQL},
slots AS (
    SELECT match, p.teamId AS teamId, p.puuid AS puuid, p.win AS win
    FROM (SELECT match, unnest(info.participants) AS p FROM kept)),
players AS (
    SELECT match, teamId, puuid, bool_or(win) AS won FROM slots
    WHERE puuid IN (SELECT puuid FROM tracked) GROUP BY match, teamId, puuid)
SELECT a.puuid AS player_a, b.puuid AS player_b, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE a.won OR b.won)::BIGINT AS wins
FROM players a JOIN players b
  ON a.match = b.match AND a.teamId IS NOT DISTINCT FROM b.teamId AND a.puuid < b.puuid
GROUP BY 1, 2
"""

PLAYER_RECENT_FORM_SQL = f"""
WITH {KEPT_MATCHES_SQL},
slots AS (
    SELECT match, p.puuid AS puuid, p.win AS win, slot FROM (
        SELECT match, unnest(info.participants) AS p,
               unnest(generate_series(0, len(info.participants) - 1)) AS slot
        FROM kept)),
first_result AS (
    SELECT match, puuid, win AS won FROM (
        SELECT *, row_number() OVER (PARTITION BY match, puuid ORDER BY slot) AS rn
        FROM slots WHERE puuid IS NOT NULL)
    WHERE rn = 1),
snaps AS (
    SELECT row_number() OVER () AS sid, summoner_detail.puuid AS puuid, extracted_at, matches
    FROM summoner_snapshots WHERE extracted_at IS NOT NULL AND matches IS NOT NULL),
entries AS (
    SELECT sid, unnest(list_distinct(list_filter(matches, lambda x: x IS NOT NULL))) AS match FROM snaps)
SELECT s.puuid, s.extracted_at, count(e.match)::BIGINT AS listed, count(k.match)::BIGINT AS fetched,
       count(*) FILTER (WHERE k.match IS NOT NULL AND r.won = true)::BIGINT AS wins,
       count(*) FILTER (WHERE k.match IS NOT NULL AND r.won = false)::BIGINT AS losses
FROM snaps s
LEFT JOIN entries e ON e.sid = s.sid
LEFT JOIN kept k ON k.match = e.match
LEFT JOIN first_result r ON r.match = e.match AND r.puuid = s.puuid
GROUP BY s.sid, s.puuid, s.extracted_at
"""

TRACKED_PLAYER_FETCH_COVERAGE_SQL = f"""
WITH {TRACKED_SQL}, {LISTED_SQL},
pairs AS (SELECT DISTINCT puuid, match FROM listed),
docs AS (SELECT DISTINCT match FROM match_details WHERE match IS NOT NULL),
per_player AS (
    SELECT pairs.puuid, count(*) AS listed, count(docs.match) AS fetched
    FROM pairs LEFT JOIN docs ON docs.match = pairs.match GROUP BY pairs.puuid)
SELECT t.puuid, coalesce(listed, 0)::BIGINT AS listed, coalesce(fetched, 0)::BIGINT AS fetched,
       CASE WHEN coalesce(listed, 0) > 0 THEN fetched::DOUBLE / listed END AS coverage
FROM tracked t LEFT JOIN per_player pp ON pp.puuid = t.puuid
"""

SUMMONER_NAME_CHANGES_SQL = """
WITH names AS (
    SELECT summoner_detail.puuid AS puuid, extracted_at,
           unnest([summoner_detail.name, summoner_data.summonerName]) AS name
    FROM summoner_snapshots)
SELECT puuid, count(DISTINCT name)::BIGINT AS names, min(extracted_at) AS first_day,
       max(extracted_at) AS last_day
FROM names GROUP BY puuid HAVING count(DISTINCT name) >= 2
"""

LISTED_MATCH_IDS_SQL = f"""
WITH {LISTED_SQL}
SELECT match, min(extracted_at) AS first_listed, count(DISTINCT puuid)::BIGINT AS players
FROM listed GROUP BY match
"""

LADDER_DAILY_CHANGE_SQL = f"""
WITH daily AS ({PLAYER_DAILY_SNAPSHOT_SQL})
SELECT puuid, extracted_at, leaguePoints,
       leaguePoints - lag(leaguePoints) OVER w AS points_change,
       wins - lag(wins) OVER w AS wins_change,
       losses - lag(losses) OVER w AS losses_change,
       CAST(extracted_at - lag(extracted_at) OVER w AS INTEGER) AS days_since_previous
FROM daily
WINDOW w AS (PARTITION BY puuid ORDER BY extracted_at)
"""
