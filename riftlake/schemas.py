"""Declared schemas of the bronze documents and the column layouts of the lake tables.

Bronze documents come from the game's public match and ladder APIs. Declaring their
schema instead of inferring it keeps reads to one pass, lets Parquet prune nested
columns, and makes a missing field fail at analysis instead of producing a silently
different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Profile document of a player, as collected from the summoner endpoint.
SUMMONER_DETAIL = T.StructType([
    T.StructField("accountId", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("profileIconId", T.LongType()),
    T.StructField("puuid", T.StringType()),
    T.StructField("revisionDate", T.LongType()),
    T.StructField("summonerLevel", T.LongType()),
])

# Ladder entry of a player, as collected from the ranked-ladder endpoint.
SUMMONER_DATA = T.StructType([
    T.StructField("freshBlood", T.BooleanType()),
    T.StructField("hotStreak", T.BooleanType()),
    T.StructField("inactive", T.BooleanType()),
    T.StructField("leaguePoints", T.LongType()),
    T.StructField("losses", T.LongType()),
    T.StructField("rank", T.StringType()),
    T.StructField("summonerId", T.StringType()),
    T.StructField("summonerName", T.StringType()),
    T.StructField("veteran", T.BooleanType()),
    T.StructField("wins", T.LongType()),
])

SUMMONER_SNAPSHOT = T.StructType([
    T.StructField("summoner_detail", SUMMONER_DETAIL),
    T.StructField("summoner_data", SUMMONER_DATA),
    T.StructField("matches", T.ArrayType(T.StringType())),
    T.StructField("extracted_at", T.DateType()),
])

# Scalar fields of one participant of a match, grouped by type. The gold match table
# carries exactly these, in case-sensitive name order.
PARTICIPANT_BOOLEAN_FIELDS = (
    "eligibleForProgression firstBloodAssist firstBloodKill firstTowerAssist firstTowerKill "
    "gameEndedInEarlySurrender gameEndedInSurrender teamEarlySurrendered win"
).split()

PARTICIPANT_STRING_FIELDS = (
    "championName individualPosition lane puuid riotIdName riotIdTagline role summonerId "
    "summonerName teamPosition"
).split()

PARTICIPANT_LONG_FIELDS = (
    "allInPings assistMePings assists baitPings baronKills basicPings bountyLevel "
    "champExperience champLevel championId championTransform commandPings consumablesPurchased "
    "damageDealtToBuildings damageDealtToObjectives damageDealtToTurrets damageSelfMitigated "
    "dangerPings deaths detectorWardsPlaced doubleKills dragonKills enemyMissingPings "
    "enemyVisionPings getBackPings goldEarned goldSpent holdPings inhibitorKills "
    "inhibitorTakedowns inhibitorsLost item0 item1 item2 item3 item4 item5 item6 "
    "itemsPurchased killingSprees kills largestCriticalStrike largestKillingSpree "
    "largestMultiKill longestTimeSpentLiving magicDamageDealt magicDamageDealtToChampions "
    "magicDamageTaken needVisionPings neutralMinionsKilled nexusKills nexusLost nexusTakedowns "
    "objectivesStolen objectivesStolenAssists onMyWayPings participantId pentaKills "
    "physicalDamageDealt physicalDamageDealtToChampions physicalDamageTaken profileIcon pushPings "
    "quadraKills sightWardsBoughtInGame spell1Casts spell2Casts spell3Casts spell4Casts "
    "summoner1Casts summoner1Id summoner2Casts summoner2Id summonerLevel teamId timeCCingOthers "
    "timePlayed totalDamageDealt totalDamageDealtToChampions totalDamageShieldedOnTeammates "
    "totalDamageTaken totalHeal totalHealsOnTeammates totalMinionsKilled totalTimeCCDealt "
    "totalTimeSpentDead totalUnitsHealed tripleKills trueDamageDealt trueDamageDealtToChampions "
    "trueDamageTaken turretKills turretTakedowns turretsLost unrealKills visionClearedPings "
    "visionScore visionWardsBoughtInGame wardsKilled wardsPlaced"
).split()

# Nested participant fields that the flat tables drop.
PARTICIPANT_CHALLENGES = T.StructType([
    T.StructField("kda", T.DoubleType()),
    T.StructField("goldPerMinute", T.DoubleType()),
    T.StructField("visionScorePerMinute", T.DoubleType()),
])
PARTICIPANT_PERKS = T.StructType([
    T.StructField("statPerks", T.StructType([
        T.StructField("defense", T.LongType()),
        T.StructField("flex", T.LongType()),
        T.StructField("offense", T.LongType()),
    ])),
])
DROPPED_PARTICIPANT_FIELDS = ("challenges", "perks")


def _participant_type() -> T.StructType:
    types: dict[str, T.DataType] = {}
    types.update({name: T.BooleanType() for name in PARTICIPANT_BOOLEAN_FIELDS})
    types.update({name: T.StringType() for name in PARTICIPANT_STRING_FIELDS})
    types.update({name: T.LongType() for name in PARTICIPANT_LONG_FIELDS})
    types["challenges"] = PARTICIPANT_CHALLENGES
    types["perks"] = PARTICIPANT_PERKS
    return T.StructType([T.StructField(name, types[name]) for name in sorted(types)])


PARTICIPANT = _participant_type()

# Scalar participant columns of the gold match table, in case-sensitive name order.
PARTICIPANT_SCALARS = tuple(f.name for f in PARTICIPANT.fields if f.name not in DROPPED_PARTICIPANT_FIELDS)

# Team objectives: the six the gold table carries, and the full set a team document holds.
GOLD_OBJECTIVES = ("baron", "champion", "dragon", "inhibitor", "riftHerald", "tower")
ALL_OBJECTIVES = ("baron", "champion", "dragon", "horde", "inhibitor", "riftHerald", "tower")

OBJECTIVE = T.StructType([
    T.StructField("first", T.BooleanType()),
    T.StructField("kills", T.LongType()),
])

TEAM = T.StructType([
    T.StructField("bans", T.ArrayType(T.StructType([
        T.StructField("championId", T.LongType()),
        T.StructField("pickTurn", T.LongType()),
    ]))),
    T.StructField("objectives", T.StructType([T.StructField(name, OBJECTIVE) for name in ALL_OBJECTIVES])),
    T.StructField("teamId", T.LongType()),
    T.StructField("win", T.BooleanType()),
])

# Game-level fields of a match, in document order; the gold table carries them all.
GAME_FIELDS = (
    "gameCreation", "gameDuration", "gameEndTimestamp", "gameId", "gameMode", "gameName",
    "gameStartTimestamp", "gameType", "gameVersion", "mapId",
)

MATCH_INFO = T.StructType([
    T.StructField("gameCreation", T.LongType()),
    T.StructField("gameDuration", T.LongType()),
    T.StructField("gameEndTimestamp", T.LongType()),
    T.StructField("gameId", T.LongType()),
    T.StructField("gameMode", T.StringType()),
    T.StructField("gameName", T.StringType()),
    T.StructField("gameStartTimestamp", T.LongType()),
    T.StructField("gameType", T.StringType()),
    T.StructField("gameVersion", T.StringType()),
    T.StructField("mapId", T.LongType()),
    T.StructField("participants", T.ArrayType(PARTICIPANT)),
    T.StructField("platformId", T.StringType()),
    T.StructField("teams", T.ArrayType(TEAM)),
])

MATCH_DOCUMENT = T.StructType([
    T.StructField("info", MATCH_INFO),
    T.StructField("match", T.StringType()),
    T.StructField("extracted_at", T.DateType()),
])

CHAMPION_MASTERY = T.StructType([
    T.StructField("summonerId", T.StringType()),
    T.StructField("puuid", T.StringType()),
    T.StructField("championId", T.LongType()),
    T.StructField("championLevel", T.LongType()),
    T.StructField("championPoints", T.LongType()),
    T.StructField("lastPlayTime", T.LongType()),
    T.StructField("chestGranted", T.BooleanType()),
    T.StructField("tokensEarned", T.LongType()),
    T.StructField("extracted_at", T.DateType()),
])

# One participant's state in a timeline frame.
FRAME = T.StructType([
    T.StructField("currentGold", T.LongType()),
    T.StructField("jungleMinionsKilled", T.LongType()),
    T.StructField("level", T.LongType()),
    T.StructField("minionsKilled", T.LongType()),
    T.StructField("participantId", T.LongType()),
    T.StructField("totalGold", T.LongType()),
    T.StructField("xp", T.LongType()),
    T.StructField("position", T.StructType([
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
    ])),
])

# Participant slots of a timeline frame are keyed by their number as text.
PARTICIPANT_SLOTS = tuple(str(n) for n in range(1, 11))

TIMELINE_INFO = T.StructType([
    T.StructField("frameInterval", T.LongType()),
    T.StructField("frames", T.ArrayType(T.StructType([
        T.StructField("participantFrames", T.StructType([T.StructField(slot, FRAME) for slot in PARTICIPANT_SLOTS])),
        T.StructField("timestamp", T.LongType()),
    ]))),
    T.StructField("gameId", T.LongType()),
])

MATCH_TIMELINE = T.StructType([
    T.StructField("info", TIMELINE_INFO),
    T.StructField("match", T.StringType()),
    T.StructField("extracted_at", T.DateType()),
])

# Bronze collections by table name.
BRONZE = {
    "summoner_snapshots": SUMMONER_SNAPSHOT,
    "match_details": MATCH_DOCUMENT,
    "champion_mastery": CHAMPION_MASTERY,
    "match_timelines": MATCH_TIMELINE,
}

# Game columns the silver match table exposes flat (info without its two arrays).
SILVER_MATCH_FLAT = GAME_FIELDS + ("platformId", "match", "extracted_at")

# Columns of the gold match table, in order.
GOLD_MATCH_COLUMNS = tuple(
    [f"{obj}_{leaf}" for obj in GOLD_OBJECTIVES for leaf in ("kills", "first")]
    + list(GAME_FIELDS)
    + list(PARTICIPANT_SCALARS)
    + ["platformId", "match", "extracted_at"]
)

# Columns returned when a gold match table is read back for a summary.
GOLD_MATCH_SUMMARY = (
    "baron_kills", "baron_first", "dragon_kills", "dragon_first", "tower_kills", "tower_first",
    "gameDuration", "gameId", "assists", "deaths", "kills", "participantId", "puuid", "teamId",
    "win", "match", "extracted_at",
)

# Columns of the silver player table, in order.
SILVER_SUMMONER_COLUMNS = (
    "accountId", "puuid", "profileIconId", "revisionDate", "summonerLevel",
    *[f.name for f in SUMMONER_DATA.fields], "extracted_at", "ingested_at",
)

# Profile columns the gold player table does not carry.
GOLD_SUMMONER_DROPPED = ("summonerId", "summonerName", "profileIconId")

# Columns returned when the warehouse match table is read back for a summary.
WAREHOUSE_MATCH_SUMMARY = (
    "tower_kills", "tower_first", "gameCreation", "gameDuration", "gameEndTimestamp", "gameId",
    "gameStartTimestamp", "kills", "participantId", "puuid", "teamId", "win", "match", "extracted_at",
)

# The silver player table.
SILVER_SUMMONER = T.StructType([
    *[SUMMONER_DETAIL[name] for name in ("accountId", "puuid", "profileIconId", "revisionDate", "summonerLevel")],
    *SUMMONER_DATA.fields,
    T.StructField("extracted_at", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The silver match table: the fields of a match's info, then its id and fetch day.
SILVER_MATCH = T.StructType([
    *MATCH_INFO.fields,
    T.StructField("match", T.StringType()),
    T.StructField("extracted_at", T.DateType()),
])
