"""Small hand-made bronze documents for tests. All ids, names and values are made up."""

from __future__ import annotations

import datetime as dt

from riftlake import schemas


def participant(**fields) -> dict:
    row = {f.name: None for f in schemas.PARTICIPANT.fields}
    row.update(fields)
    return row


def team(team_id: int, win: bool, first: str | None = None, kills: int = 1) -> dict:
    objectives = {name: {"first": name == first, "kills": kills} for name in schemas.ALL_OBJECTIVES}
    return {"bans": [], "objectives": objectives, "teamId": team_id, "win": win}


def full_roster(prefix: str = "P", winner: int = 100) -> list[dict]:
    return [participant(participantId=i, puuid=f"{prefix}{i}", teamId=100 if i <= 5 else 200,
                        win=(100 if i <= 5 else 200) == winner, kills=i, deaths=1, assists=2,
                        championId=i, championName=f"Champ{i}", teamPosition="TOP", goldEarned=1000)
            for i in range(1, 11)]


def match_document(match: str, day: str | None, participants=None, teams=None, info: bool = True,
                   creation: int = 1_767_225_600_000, duration: int = 1830) -> dict:
    if not info:
        return {"info": None, "match": match, "extracted_at": _date(day)}
    game_id = int(match.split("_")[1]) if "_" in match else None
    return {
        "info": {
            "gameCreation": creation, "gameDuration": duration, "gameEndTimestamp": creation + duration * 1000,
            "gameId": game_id, "gameMode": "CLASSIC", "gameName": "teambuilder-match", "gameStartTimestamp": creation,
            "gameType": "MATCHED_GAME", "gameVersion": "16.1.705.1604", "mapId": 11,
            "participants": participants, "platformId": "BR1", "teams": teams,
        },
        "match": match,
        "extracted_at": _date(day),
    }


def snapshot(puuid: str, day: str | None, wins: int | None = 10, losses: int | None = 5, revision: int | None = 1,
             matches=None, name: str = "Player", ladder: bool = True, summoner_id: str | None = None) -> dict:
    summoner_id = summoner_id or f"S{puuid}"
    return {
        "summoner_detail": {"accountId": f"A{puuid}", "id": summoner_id, "name": name, "profileIconId": 7,
                            "puuid": puuid, "revisionDate": revision, "summonerLevel": 30},
        "summoner_data": {"freshBlood": False, "hotStreak": False, "inactive": False, "leaguePoints": 100,
                          "losses": losses, "rank": "I", "summonerId": summoner_id, "summonerName": name,
                          "veteran": False, "wins": wins} if ladder else None,
        "matches": matches,
        "extracted_at": _date(day),
    }


def _date(day: str | None):
    return dt.date.fromisoformat(day) if day else None


def documents_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCH_DOCUMENT)


def snapshots_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SUMMONER_SNAPSHOT)
