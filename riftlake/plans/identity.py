"""Which account, summoner and player ids belong to one player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.operators.components import connected_components


def _ids(**columns: str | Column) -> Column:
    """The ids that stand in one row, each as `kind:id`, without null and empty ones."""
    named = [F.when(value != "", F.concat(F.lit(f"{kind.rstrip('_')}:"), value))
             for kind, value in ((kind, F.col(c) if isinstance(c, str) else c) for kind, c in columns.items())]
    return F.array_compact(F.array(*named)).alias("ids")


def ids_seen_together(snapshots: DataFrame, mastery: DataFrame, documents: DataFrame) -> DataFrame:
    """The distinct sets of ids (`ids`) that stand together in a snapshot, a mastery row or a participant
    of any match document."""
    in_snapshots = snapshots.select(_ids(accountId="summoner_detail.accountId", summonerId="summoner_detail.id",
                                         summonerId_="summoner_data.summonerId", puuid="summoner_detail.puuid"))
    in_mastery = mastery.select(_ids(summonerId="summonerId", puuid="puuid"))
    slots = documents.select(F.col("info.participants.summonerId").alias("summonerId"),
                             F.col("info.participants.puuid").alias("puuid"))
    in_matches = (slots.select(F.explode(F.arrays_zip("summonerId", "puuid")).alias("p"))
                  .select(_ids(summonerId="p.summonerId", puuid="p.puuid")))
    return in_snapshots.union(in_mastery).union(in_matches).where(F.size("ids") > 0).distinct()


def player_identity_map(snapshots: DataFrame, mastery: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """One row per distinct `kind` and `id` with the `player` it belongs to and that player's number of `puuids`.

    Ids seen together belong to one player, and so do ids linked through others. A player goes by the
    smallest of their puuids, or by null if they have none. More than one puuid points to a conflict in the data.
    `folder` is a new folder that every executor can reach; it takes the steps of the search.
    """
    together = ids_seen_together(snapshots, mastery, documents)
    # Linking each id to the first one of its row, itself included, also keeps ids that stand alone.
    links = together.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b"))
    members = connected_components(links, folder).select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substring(node, locate(':', node) + 1)").alias("id"), "component")
    puuid = F.when(F.col("kind") == "puuid", F.col("id"))
    players = members.groupBy("component").agg(F.min(puuid).alias("player"), F.count(puuid).alias("puuids"))
    return members.join(players, "component").select("kind", "id", "player", "puuids")
