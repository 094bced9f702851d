"""Runnable lake jobs over a folder of bronze collections stored as Parquet.

Every job takes the session and the bronze folder, reads what it needs under declared
schemas, and returns a DataFrame. Jobs that publish a table write it first (to `lake_dir`,
by default a fresh folder under the session's checkpoint folder) and return the written
table read back, so that the result is what a reader of the lake sees and its lineage
starts at the written files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlake import schemas
from riftlake.operators import preview, stats
from riftlake.operators.merge import merge_insert_by_key, merge_insert_guarded
from riftlake.plans import erasure as erasure_plans
from riftlake.plans import gold as gold_plans
from riftlake.plans import influence as influence_plans
from riftlake.plans import mastery as mastery_plans
from riftlake.plans import matches as match_plans
from riftlake.plans import matchups as matchup_plans
from riftlake.plans import players as player_plans
from riftlake.plans import quality as quality_plans
from riftlake.plans import replay as replay_plans
from riftlake.plans import silver as silver_plans
from riftlake.plans import standings as standing_plans
from riftlake.plans import strength as strength_plans
from riftlake.plans import timelines as timeline_plans
from riftlake.plans import together as together_plans
from riftlake.plans import warehouse as warehouse_plans
from riftlake.session import workspace
from riftlake.sources import tables
from riftlake.sources.jdbc import column_bounds, embedded_warehouse_url, read_jdbc, write_jdbc
from riftlake.sources.json import (CORRUPT_COLUMN, scan_json_inferred, scan_json_schema, scan_json_tree,
                                   scan_partition_columns)
from riftlake.sources.tables import Buckets, scan_table, write_parquet_once, write_table
from riftlake.streaming.match_stream import BY_MATCH, as_glob, run_match_stream


@dataclass(frozen=True)
class Lake:
    """Locations of the lake's silver and gold tables and of the warehouse."""

    root: str
    warehouse_url: str | None = None
    # Options of the warehouse connection (`user`, `password`, `driver`) and the most connections
    # that a publish or a read-back opens.
    warehouse_options: Mapping[str, str] | None = None
    warehouse_connections: int = 8

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def silver_summoner(self) -> str:
        return self.path("silver/summoner/detail")

    @property
    def silver_summoner_matches(self) -> str:
        return self.path("silver/summoner/matches")

    @property
    def silver_mastery(self) -> str:
        return self.path("silver/summoner/mastery")

    @property
    def silver_match(self) -> str:
        return self.path("silver/match/detail")

    @property
    def silver_timeline(self) -> str:
        return self.path("silver/match/timeline")

    @property
    def gold_summoner(self) -> str:
        return self.path("gold/summoner/detail")

    @property
    def erased(self) -> str:
        return self.path("erased/players")

    @property
    def gold_match(self) -> str:
        return self.path("gold/matches")

    def jdbc_url(self, spark: SparkSession) -> str:
        """The warehouse URL given, else, on a local master, an embedded warehouse in the lake folder."""
        return self.warehouse_url or embedded_warehouse_url(spark, self.path("warehouse"))


def open_lake(spark: SparkSession, lake_dir: str | None, name: str, warehouse_url: str | None = None,
              warehouse_options: Mapping[str, str] | None = None) -> Lake:
    """The lake at `lake_dir`, or at a fresh work folder named after `name` when it is None."""
    return Lake(lake_dir or workspace(spark, name), warehouse_url, warehouse_options)


def _publish(df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Writes `df` as a table replacing `path` and returns the table, or `columns` of it, read back."""
    schema = df.schema if columns is None else T.StructType([df.schema[name] for name in columns])
    write_table(df, path, partition_by, rebalance=rebalance)
    return scan_table(df.sparkSession, path, schema=schema, partition_by=partition_by)


def erased_players(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """Digests of the ids that the lake must not take in again, if any player was erased."""
    return scan_table(spark, lake.erased) if tables.table_exists(spark, lake.erased) else None


def incoming(spark: SparkSession, lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """`rows` of the bronze collection `name` as the lake may take them in: without erased players."""
    ids = erased_players(spark, lake)
    return rows if ids is None else erasure_plans.erased_from(name, rows, ids)


def _summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


# Silver jobs.

def silver_summoner_detail(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                           now: dt.datetime | str | None = None,
                           partition_by: Sequence[str] = ("puuid",), skip_unchanged: bool = False,
                           snapshots: DataFrame | None = None) -> DataFrame:
    """Runs the silver player job once: the newest snapshot per account, stamped with `now`,
    creates the silver player table or is merged into it. Returns the whole table."""
    lake = open_lake(spark, lake_dir, "silver-summoner")
    source = snapshots if snapshots is not None else tables.snapshots(spark, bronze_dir)
    candidates = silver_plans.silver_summoner_candidates(incoming(spark, lake, "summoner_snapshots", source), now)
    schema = candidates.schema
    silver_plans.write_silver_summoner(spark, candidates, lake.silver_summoner, partition_by, skip_unchanged)
    return scan_table(spark, lake.silver_summoner, schema=schema, partition_by=partition_by)


def silver_summoner_matches(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                            partition_by: Sequence[str] = ("puuid", "extracted_at")) -> DataFrame:
    """Writes the player-to-match bridge and returns it."""
    lake = open_lake(spark, lake_dir, "silver-bridge")
    snapshots = incoming(spark, lake, "summoner_snapshots", tables.snapshots(spark, bronze_dir))
    bridge = silver_plans.silver_summoner_matches(snapshots)
    return _publish(bridge, lake.silver_summoner_matches, partition_by)


def silver_match_detail(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                        partition_by: Sequence[str] = ("match", "extracted_at")) -> DataFrame:
    """Writes the silver match table; returns its flat columns (the arrays stay in the table).

    Fields that the game has added to its documents become columns or stay in their arrays."""
    lake = open_lake(spark, lake_dir, "silver-match")
    documents = tables.match_documents(spark, bronze_dir, new_fields=True)
    silver = silver_plans.silver_match_detail(incoming(spark, lake, "match_details", documents))
    return _publish(silver, lake.silver_match, partition_by, columns=schemas.SILVER_MATCH_FLAT)


def silver_mastery(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                   partition_by: Sequence[str] = ("puuid", "extracted_at")) -> DataFrame:
    """Writes the silver mastery table: mastery rows of known players, tagged with `id`."""
    lake = open_lake(spark, lake_dir, "silver-mastery")
    mastery = incoming(spark, lake, "champion_mastery", tables.mastery(spark, bronze_dir))
    rows = silver_plans.silver_mastery(mastery, tables.snapshots(spark, bronze_dir))
    return _publish(rows, lake.silver_mastery, partition_by)


def summoner_flat_history(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                          partition_by: Sequence[str] = ("puuid", "extracted_at")) -> DataFrame:
    """Writes every snapshot as one flat row, without deduplication."""
    lake = open_lake(spark, lake_dir, "flat-history")
    flat = silver_plans.summoner_flat_history(tables.snapshots(spark, bronze_dir))
    return _publish(flat, lake.path("silver/summoner/history"), partition_by)


def timeline_info(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                  partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Writes the unwrapped timeline table (frames nested) and returns its flat columns."""
    lake = open_lake(spark, lake_dir, "silver-timeline")
    info = silver_plans.timeline_info(tables.timelines(spark, bronze_dir))
    return _summary(_publish(info, lake.silver_timeline, partition_by),
                    ["frameInterval", "gameId", "match", "extracted_at"])


def timeline_participant_frames(spark: SparkSession, bronze_dir: str, participant: str = "1") -> DataFrame:
    """One participant's frame list per timeline document."""
    return silver_plans.timeline_participant_frames(tables.timelines(spark, bronze_dir), participant)


# Gold jobs.

def _silver_matches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return silver_plans.silver_match_detail(tables.match_documents(spark, bronze_dir))


def write_gold_match(spark: SparkSession, silver: DataFrame, gold_path: str, teams: str = "all",
                     per_day: bool = False, partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Replaces the gold match table built from silver match rows; returns all 144 columns."""
    rows = gold_plans.gold_match(silver, teams=teams, per_day=per_day, rebalance_on=partition_by)
    return _publish(rows, gold_path, partition_by, rebalance=False)


def _gold_match_job(spark: SparkSession, bronze_dir: str, lake_dir: str | None, variant: str, teams: str,
                    per_day: bool, partition_by: Sequence[str]) -> DataFrame:
    # Each variant has a table of its own, so building one never replaces another.
    path = open_lake(spark, lake_dir, "gold-match").gold_match + variant
    table = write_gold_match(spark, _silver_matches(spark, bronze_dir), path, teams, per_day, partition_by)
    return _summary(table, schemas.GOLD_MATCH_SUMMARY)


def gold_match(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
               partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Writes the gold match table (one document per match, participants crossed with both
    teams, 144 columns) and returns its summary columns."""
    return _gold_match_job(spark, bronze_dir, lake_dir, "", "all", False, partition_by)


def gold_match_by_day(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                      partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """As `gold_match`, keeping one document per match and fetch day."""
    return _gold_match_job(spark, bronze_dir, lake_dir, "_by_day", "all", True, partition_by)


def gold_match_own_team(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                        partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """As `gold_match`, pairing each participant only with its own team's objectives."""
    return _gold_match_job(spark, bronze_dir, lake_dir, "_own_team", "own", False, partition_by)


def gold_match_append_new(spark: SparkSession, silver: DataFrame, gold_path: str,
                          partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Appends gold rows for the matches of `silver` that the gold table does not hold.

    Creates the table when it does not exist. Existing rows never change. Returns the
    whole table read back.
    """
    if tables.table_exists(spark, gold_path):
        existing = spark.read.parquet(gold_path).select("match")
        fresh = gold_plans.new_match_documents(silver, existing)
        rows = gold_plans.gold_match(fresh, rebalance_on=partition_by)
        schema = rows.schema
        write_table(rows, gold_path, partition_by, mode="append", rebalance=False)
    else:
        rows = gold_plans.gold_match(silver, rebalance_on=partition_by)
        schema = rows.schema
        write_table(rows, gold_path, partition_by, rebalance=False)
    return scan_table(spark, gold_path, schema=schema)


def gold_summoner_from_silver(spark: SparkSession, silver_path: str, gold_path: str,
                              partition_by: Sequence[str] = ("puuid",),
                              silver_partition_by: Sequence[str | Buckets] | None = None) -> DataFrame:
    """Builds the gold player table from the silver player table and returns it.

    `silver_partition_by` is the layout of the silver table where it is not that of the gold table."""
    layout = partition_by if silver_partition_by is None else silver_partition_by
    silver = scan_table(spark, silver_path, schema=schemas.SILVER_SUMMONER, partition_by=layout)
    return _publish(gold_plans.gold_summoner(silver), gold_path, partition_by)


def gold_summoner(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                  now: dt.datetime | str | None = None, partition_by: Sequence[str] = ("puuid",),
                  silver_partition_by: Sequence[str | Buckets] = ("puuid",)) -> DataFrame:
    """Runs the silver player job, then writes the gold player table and returns it.

    `silver_partition_by` is the layout of the silver player table; for a table that exists, name the one it has."""
    lake = open_lake(spark, lake_dir, "gold-summoner")
    silver_summoner_detail(spark, bronze_dir, lake.root, now=now, partition_by=silver_partition_by)
    return gold_summoner_from_silver(spark, lake.silver_summoner, lake.gold_summoner, partition_by, silver_partition_by)


# Warehouse jobs.

def publish_match_detail(spark: SparkSession, gold: DataFrame, url: str, table: str = "match_detail",
                         options: Mapping[str, str] | None = None, connections: int = 8) -> DataFrame:
    """Replaces the warehouse match table with the converted gold rows; returns it read back.

    At most `connections` connections are open at a time, for writing as for reading back.
    """
    write_jdbc(warehouse_plans.warehouse_match_detail(gold), url, table, options, connections)
    return read_jdbc(spark, url, table, options, "gameId", column_bounds(gold, "gameId"), connections)


def publish_summoner_detail(spark: SparkSession, gold: DataFrame, url: str,
                            table: str = "summoner_detail", options: Mapping[str, str] | None = None,
                            connections: int = 8) -> DataFrame:
    """Replaces the warehouse player table with the gold player rows; returns it read back."""
    write_jdbc(warehouse_plans.warehouse_summoner_detail(gold), url, table, options, connections)
    return read_jdbc(spark, url, table, options, "summonerLevel", column_bounds(gold, "summonerLevel"), connections)


def warehouse_match_detail(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                           warehouse_url: str | None = None,
                           warehouse_options: Mapping[str, str] | None = None) -> DataFrame:
    """Builds the gold match table and publishes it to the warehouse; returns the summary
    columns of the warehouse table."""
    lake = open_lake(spark, lake_dir, "warehouse-match", warehouse_url, warehouse_options)
    url = lake.jdbc_url(spark)
    gold = write_gold_match(spark, _silver_matches(spark, bronze_dir), lake.gold_match)
    published = publish_match_detail(spark, gold, url, options=lake.warehouse_options,
                                     connections=lake.warehouse_connections)
    return _summary(published, schemas.WAREHOUSE_MATCH_SUMMARY)


def warehouse_summoner_detail(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                              now: dt.datetime | str | None = None,
                              warehouse_url: str | None = None,
                              warehouse_options: Mapping[str, str] | None = None) -> DataFrame:
    """Builds the gold player table and publishes it to the warehouse; returns it read back."""
    lake = open_lake(spark, lake_dir, "warehouse-summoner", warehouse_url, warehouse_options)
    url = lake.jdbc_url(spark)
    gold = gold_summoner(spark, bronze_dir, lake.root, now=now)
    return publish_summoner_detail(spark, gold, url, options=lake.warehouse_options,
                                   connections=lake.warehouse_connections)

# Reports over the bronze collections. Each reads only the collections it needs.

def _snapshots(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return tables.snapshots(spark, bronze_dir)


def _documents(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return tables.match_documents(spark, bronze_dir)


def latest_summoner_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current ladder state of every player: its newest snapshot."""
    return player_plans.latest_summoner_state(_snapshots(spark, bronze_dir))


def player_daily_snapshot(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One snapshot per player and day, the latest revision, for daily history."""
    return player_plans.player_daily_snapshot(_snapshots(spark, bronze_dir))


def ladder_daily_change(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Day-over-day ladder movement of each player."""
    return player_plans.ladder_daily_change(_snapshots(spark, bronze_dir))


def ladder_progress(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Games won and lost by each player between its first and last collection."""
    return player_plans.ladder_progress(_snapshots(spark, bronze_dir))


def player_match_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """What each tracked player did in each match its snapshots list."""
    return player_plans.player_match_history(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def player_champion_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per tracked player and champion: games, wins and mean kills, deaths and assists."""
    return player_plans.player_champion_summary(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def player_lane_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How often each tracked player plays each team position."""
    return player_plans.player_lane_profile(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def duo_partners(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Pairs of tracked players who played on the same team, with games and wins together."""
    return player_plans.duo_partners(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def player_recent_form(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """For each snapshot, the listed matches fetched, won and lost."""
    return player_plans.player_recent_form(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def tracked_player_fetch_coverage(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per tracked player, the share of its listed matches that have a document."""
    return player_plans.tracked_player_fetch_coverage(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def summoner_name_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Players whose profile or ladder name varies across snapshots."""
    return player_plans.summoner_name_changes(_snapshots(spark, bronze_dir))


def listed_match_ids(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The fetch queue: distinct listed match ids with first listing day and players."""
    return player_plans.listed_match_ids(_snapshots(spark, bronze_dir))


def approx_distinct_matches_per_player(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate distinct listed matches per player."""
    return player_plans.approx_distinct_matches_per_player(_snapshots(spark, bronze_dir))


def champion_win_rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Games, wins and win rate per champion and game mode."""
    return match_plans.champion_win_rates(_documents(spark, bronze_dir))


def champion_pick_rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Picks per champion and mode and the share of that mode's matches with the pick."""
    return match_plans.champion_pick_rates(_documents(spark, bronze_dir))


def lane_matchup_win_rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How each champion fares against each direct opponent in the same position."""
    return matchup_plans.lane_matchup_win_rates(_documents(spark, bronze_dir))


def champion_item_win_rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Win rate of each champion with each item, next to its usual win rate."""
    return matchup_plans.champion_item_win_rates(_documents(spark, bronze_dir))


def weekly_ladder_standings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every player's place on the ladder each week, and how far they moved."""
    return standing_plans.weekly_ladder_standings(_snapshots(spark, bronze_dir))


def player_state_periods(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Validity periods of each player's name and division."""
    return standing_plans.player_state_periods(_snapshots(spark, bronze_dir))


def objective_win_model(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """By how much one more kill of each objective raises the odds of winning."""
    return strength_plans.objective_win_model(_documents(spark, bronze_dir))


def player_ratings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Playing strength of everyone seen in matches, rated week by week."""
    return strength_plans.player_ratings(_documents(spark, bronze_dir))


def player_influence(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Players ranked by whom they beat."""
    return influence_plans.player_influence(_documents(spark, bronze_dir))


def ladder_player_traits(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """What sets the players of the ladder apart from everyone they play with."""
    return influence_plans.ladder_player_traits(_documents(spark, bronze_dir), _snapshots(spark, bronze_dir))


def items_bought_together(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Items that are often held together at the end of a match."""
    return together_plans.items_bought_together(_documents(spark, bronze_dir))


def champion_compositions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Champions that are often picked together in one team, and how often such teams win."""
    return together_plans.champion_compositions(_documents(spark, bronze_dir))


def champion_ban_rates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bans per champion and the share of matches where it was banned."""
    return match_plans.champion_ban_rates(_documents(spark, bronze_dir))


def objective_first_win_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How often the team that took each objective first won."""
    return match_plans.objective_first_win_rate(_documents(spark, bronze_dir))


def match_team_objectives(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One flat row per match and team with every objective."""
    return match_plans.match_team_objectives(_documents(spark, bronze_dir))


def game_duration_by_patch(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Matches and mean length per game patch and mode."""
    return match_plans.game_duration_by_patch(_documents(spark, bronze_dir))


def approx_distinct_players_per_day(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate distinct players per day of play."""
    return match_plans.approx_distinct_players_per_day(_documents(spark, bronze_dir))


def approx_game_duration_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate median and 90th percentile game length per mode."""
    return match_plans.approx_game_duration_quantiles(_documents(spark, bronze_dir))


def fetch_lag_by_day(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Matches per number of days between the game and its first fetch."""
    return match_plans.fetch_lag_by_day(_documents(spark, bronze_dir))


def mastery_latest_per_champion(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Latest mastery of each player on each champion."""
    return mastery_plans.mastery_latest_per_champion(tables.mastery(spark, bronze_dir))


def mastery_champion_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per champion: players and total latest mastery points."""
    return mastery_plans.mastery_champion_totals(tables.mastery(spark, bronze_dir))


def win_rate_by_mastery_level(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Win rate by the player's mastery level of the champion, as of the game day."""
    return mastery_plans.win_rate_by_mastery_level(tables.mastery(spark, bronze_dir), _documents(spark, bronze_dir))


def mastery_untracked_players(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Mastery of players no snapshot knows, which the silver mastery job drops."""
    return mastery_plans.mastery_untracked_players(tables.mastery(spark, bronze_dir), _snapshots(spark, bronze_dir))


def duplicate_document_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Match documents stored more than once on one fetch day."""
    return quality_plans.duplicate_document_report(_documents(spark, bronze_dir))


def match_redelivery_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Matches fetched on more than one day."""
    return quality_plans.match_redelivery_report(_documents(spark, bronze_dir))


def untracked_match_ids(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Listed match ids with no fetched document."""
    return quality_plans.untracked_match_ids(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def orphan_match_documents(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Fetched matches that no snapshot lists."""
    return quality_plans.orphan_match_documents(_snapshots(spark, bronze_dir), _documents(spark, bronze_dir))


def match_roster_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Matches whose roster breaks the expected shape."""
    return quality_plans.match_roster_conflicts(_documents(spark, bronze_dir))


def timeline_gold_diff(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Team gold difference at every timeline frame."""
    return timeline_plans.timeline_gold_diff(tables.timelines(spark, bronze_dir))


def gold_lead_win_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How often the team ahead in gold at 15 minutes wins, by lead size."""
    return timeline_plans.gold_lead_win_rate(tables.timelines(spark, bronze_dir), _documents(spark, bronze_dir))


def timeline_participant_curves(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per-participant progress curves from timeline frames."""
    return timeline_plans.timeline_participant_curves(tables.timelines(spark, bronze_dir))


def table_partition_stats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Column statistics per fetch-day partition of the silver match table."""
    return stats.partition_stats(
        silver_plans.silver_match_detail(_documents(spark, bronze_dir)), "extracted_at",
        min_max=["gameCreation", "match"], nulls=["gameEndTimestamp"],
    ).select("extracted_at", "rows", "min_gameCreation", "max_gameCreation", "null_gameEndTimestamp",
             "min_match", "max_match")


def match_file_stats(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                     partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Writes the flat columns of the silver match table and returns per-file column statistics, as a table log
    records them for data skipping: rows, min and max creation time and match id, and rows
    without an end time. Files are labelled by fetch day and their ordinal within the day
    (by file name), not by their storage path."""
    lake = open_lake(spark, lake_dir, "match-file-stats")
    silver = silver_plans.silver_match_detail(_documents(spark, bronze_dir))
    path = lake.path("silver/match/flat")  # the silver match table itself keeps its nested columns
    write_table(silver.select(*schemas.SILVER_MATCH_FLAT), path, partition_by)
    per_file = stats.file_stats(spark, path, ["gameCreation", "match"], ["gameEndTimestamp"])
    with_day = per_file.withColumn("extracted_at", F.to_date(F.regexp_extract(
        "file_path", "extracted_at=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"))
    name = F.regexp_extract("file_path", "([^/]+)$", 1)
    ordinal = F.row_number().over(Window.partitionBy("extracted_at").orderBy(name))
    return with_day.select("extracted_at", ordinal.alias("file"), "rows", "min_gameCreation", "max_gameCreation",
                           "null_gameEndTimestamp", "min_match", "max_match")


def preview_rows(spark: SparkSession, bronze_dir: str, n: int = 20) -> DataFrame:
    """The `n` silver match rows with the latest creation time (ties go to the greatest
    match id, then the latest fetch day)."""
    silver = silver_plans.silver_match_detail(_documents(spark, bronze_dir))
    timed = silver.where(F.col("gameCreation").isNotNull()).select("match", "gameCreation", "gameMode", "extracted_at")
    newest_first = [F.col(c).desc_nulls_last() for c in ("gameCreation", "match", "extracted_at", "gameMode")]
    return preview.preview_rows(timed, n, newest_first)


def bronze_match_validation(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                            partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Passes valid match documents to silver and quarantines the others with a reason.

    Writes the silver match rows of valid documents and the quarantine table; returns the
    quarantined documents' match, day and reason.
    """
    lake = open_lake(spark, lake_dir, "match-validation")
    valid, quarantined = quality_plans.split_valid(_documents(spark, bronze_dir),
                                                   quality_plans.match_document_reason())
    write_table(silver_plans.silver_match_detail(valid), lake.path("silver/match/validated"), partition_by)
    table = _publish(quarantined, lake.path("quarantine/match/detail"), partition_by)
    return table.select("match", "extracted_at", "reason")


def bronze_summoner_validation(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                               partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Passes usable snapshots on and quarantines the others with a reason.

    Writes the valid snapshots and the quarantine table; returns the quarantined
    snapshots' puuid, day and reason.
    """
    lake = open_lake(spark, lake_dir, "summoner-validation")
    valid, quarantined = quality_plans.split_valid(_snapshots(spark, bronze_dir), quality_plans.snapshot_reason())
    write_table(valid, lake.path("bronze/summoners/validated"), partition_by)
    table = _publish(quarantined, lake.path("quarantine/summoner/detail"), partition_by)
    return table.select(F.col("summoner_detail.puuid").alias("puuid"), "extracted_at", "reason")


# Merges, replays and incremental loads.

def merge_summoner_rows(spark: SparkSession, rows: DataFrame, silver_path: str, skip_unchanged: bool = False,
                        partition_by: Sequence[str | Buckets] = ("puuid",)) -> DataFrame:
    """Guarded insert of silver player rows (not reduced per account) into an existing
    silver player table; returns the table read back."""
    schema = rows.schema
    merge_insert_guarded(spark, rows, silver_path, ["summonerId"], silver_plans.GAMES_PLAYED,
                         partition_by=partition_by, skip_unchanged=skip_unchanged)
    return scan_table(spark, silver_path, schema=schema, partition_by=partition_by)


def merge_match_documents(spark: SparkSession, rows: DataFrame, target_path: str,
                          partition_by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Insert-only merge of silver match rows by match id; returns the table's flat columns."""
    schema = rows.schema
    merge_insert_by_key(spark, rows, target_path, ["match"], partition_by)
    return _summary(scan_table(spark, target_path, schema=schema), schemas.SILVER_MATCH_FLAT)


def summoner_detail_daily_replay(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                                 partition_by: Sequence[str | Buckets] = silver_plans.BY_PLAYER) -> DataFrame:
    """Rebuilds the silver player table as if its job had run once per collection day, in
    one pass (see `riftlake.plans.replay`); writes and returns it."""
    lake = open_lake(spark, lake_dir, "daily-replay")
    rebuilt = replay_plans.replay_daily_merges(_snapshots(spark, bronze_dir))
    return _publish(rebuilt, lake.silver_summoner, partition_by)


def stream_match_detail(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                        partition_by: Sequence[str | Buckets] = BY_MATCH) -> DataFrame:
    """Ingests the bronze match documents as a file stream until no unread file remains;
    returns the stream table's flat columns."""
    lake = open_lake(spark, lake_dir, "match-stream")
    target = lake.path("silver/stream/match/detail")
    source, fmt = tables.bronze_files(spark, bronze_dir, "match_details")
    run_match_stream(spark, as_glob(source), target, lake.path("checkpoints/match-stream"), fmt, partition_by)
    return _summary(scan_table(spark, target, schema=schemas.SILVER_MATCH), schemas.SILVER_MATCH_FLAT)


def refresh_lakehouse(spark: SparkSession, bronze_dir: str, lake_dir: str | None = None,
                      now: dt.datetime | str | None = None, warehouse_url: str | None = None,
                      warehouse_options: Mapping[str, str] | None = None) -> DataFrame:
    """The whole refresh as one application: the four silver jobs, then the two gold jobs
    over the written silver tables, then both warehouse tables.

    Jobs of one layer are independent and run as concurrent Spark jobs, so the cluster is
    shared between them. The silver jobs each scan the snapshot collection, but each reads a
    different set of nested columns (profile and ladder fields, match lists, summoner ids),
    so together they read about what one scan of all columns would. Each layer starts only
    after the previous one is fully written, so a failure leaves the later layers as they
    were. Returns the summary columns of the warehouse match table.
    """
    lake = open_lake(spark, lake_dir, "lakehouse", warehouse_url, warehouse_options)
    url, options, connections = lake.jdbc_url(spark), lake.warehouse_options, lake.warehouse_connections
    run_together([
        lambda: silver_summoner_detail(spark, bronze_dir, lake.root, now=now),
        lambda: silver_summoner_matches(spark, bronze_dir, lake.root),
        lambda: silver_match_detail(spark, bronze_dir, lake.root),
        lambda: silver_mastery(spark, bronze_dir, lake.root),
    ])

    silver_matches = scan_table(spark, lake.silver_match, schema=schemas.SILVER_MATCH)
    gold_players, gold_matches = run_together([
        lambda: gold_summoner_from_silver(spark, lake.silver_summoner, lake.gold_summoner),
        lambda: write_gold_match(spark, silver_matches, lake.gold_match),
    ])

    published = run_together([
        lambda: publish_summoner_detail(spark, gold_players, url, options=options, connections=connections),
        lambda: publish_match_detail(spark, gold_matches, url, options=options, connections=connections),
    ])
    return _summary(published[1], schemas.WAREHOUSE_MATCH_SUMMARY)


def run_together(steps: list) -> list:
    """Runs independent steps as concurrent Spark jobs and waits for all of them.

    Results come back in order. If any step fails, its error is raised after every step
    has finished, so the next layer never starts on a partial one.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [future.result() for future in futures]


# File formats.

def match_documents_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Match documents read from JSON lines under the declared schema (unknown fields are
    ignored), as the silver match table's flat columns."""
    docs = scan_json_schema(spark, path, schemas.MATCH_DOCUMENT)
    return _summary(silver_plans.silver_match_detail(docs), schemas.SILVER_MATCH_FLAT)


def snapshots_from_json(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Lands snapshot documents from JSON lines, with every field that they have, as a Parquet table.

    Malformed lines are kept with their text in `_corrupt_record` (a null column when every
    line parsed). The parsed rows are written to `target` (default: a fresh folder under the
    checkpoint folder) and the table is returned: Spark cannot answer a query on raw JSON
    that reads only the corrupt-record column, and the landed table can.
    """
    docs = scan_json_inferred(spark, path)
    if CORRUPT_COLUMN not in docs.columns:
        docs = docs.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    return _publish(docs, target or workspace(spark, "landed-snapshots"), ())


def match_ids_from_day_folders(spark: SparkSession, path: str) -> DataFrame:
    """Match documents stored in `extracted_at=<day>` folders: match, game id and the day
    recovered from the folder as a date."""
    docs = scan_partition_columns(spark, path, schemas.MATCH_DOCUMENT)
    return docs.select("match", F.col("info.gameId").alias("gameId"), "extracted_at")


def summoner_profile_extract(spark: SparkSession, bronze_root: str, target: str) -> DataFrame:
    """Reads every JSON document below `bronze_root`, whatever its kind, keeps the nested
    profile struct (null for other kinds) and writes it as nested Parquet to a new path.
    Returns the written table."""
    profile_schema = T.StructType([T.StructField("summoner_detail", schemas.SUMMONER_DETAIL)])
    profiles = silver_plans.summoner_profile(scan_json_tree(spark, bronze_root, profile_schema))
    write_parquet_once(profiles, target)
    return spark.read.schema(profile_schema).parquet(target)


def write_profiles_once(spark: SparkSession, bronze_dir: str, target: str) -> DataFrame:
    """Writes the profile struct of every snapshot to a new Parquet path, refusing to
    overwrite; returns the written table."""
    profiles = silver_plans.summoner_profile(_snapshots(spark, bronze_dir))
    schema = profiles.schema
    write_parquet_once(profiles, target)
    return spark.read.schema(schema).parquet(target)


# Reference SQL (DuckDB dialect) of the jobs above whose code has no plan module, for tests.

TABLE_PARTITION_STATS_SQL = """
SELECT extracted_at, count(*)::BIGINT AS rows, min(info.gameCreation) AS min_gameCreation,
       max(info.gameCreation) AS max_gameCreation,
       count(*) FILTER (WHERE info.gameEndTimestamp IS NULL)::BIGINT AS null_gameEndTimestamp,
       min(match) AS min_match, max(match) AS max_match
FROM match_details GROUP BY extracted_at
"""

PREVIEW_ROWS_SQL = """
SELECT match, info.gameCreation AS gameCreation, info.gameMode AS gameMode, extracted_at FROM match_details
WHERE info.gameCreation IS NOT NULL
ORDER BY gameCreation DESC, match DESC NULLS LAST, extracted_at DESC NULLS LAST, gameMode DESC NULLS LAST
LIMIT 20
"""
