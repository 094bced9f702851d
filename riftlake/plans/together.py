"""What is chosen together: items in one inventory, champions in one team."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.plans.documents import fetched_matches, match_participants, participant_arrays, zip_participants
from riftlake.plans.matchups import ITEM_SLOTS
from riftlake.session import workspace


def subsets(members: str, size: int) -> Column:
    """All subsets of `size` elements of the array `members`, each in the array's order."""
    def extend(found: Column, member: Column) -> Column:
        return F.concat(found, F.transform(F.filter(found, lambda s: F.size(s) < size), lambda s: F.array_append(s, member)))

    grown = F.aggregate(members, F.array(F.array().cast("array<long>")), extend)
    return F.filter(grown, lambda s: F.size(s) == size)


def frequent_sets(groups: DataFrame, largest: int, share: Fraction) -> tuple[DataFrame, int]:
    """Sets of one to `largest` members that at least `share` of all groups contain, and the number of groups.

    `groups` has `members`, an array of distinct long values, and `wins`, a number that is added up. Returns
    `members` in ascending order, `n` and `wins`.

    Equal groups are counted first. Sets are then counted size by size, and only those whose first and last
    members were frequent as a smaller set. A group of m members has no more than C(m, k) sets of size k, so no
    more than C(m, k) / `share` are frequent, however many groups there are: few enough to send to every task.
    """
    spark, folder = groups.sparkSession, workspace(groups.sparkSession, "frequent-sets")
    (groups.groupBy(F.array_sort("members").alias("members")).agg(F.count("*").alias("n"), F.sum("wins").alias("wins"))
     .write.parquet(f"{folder}/groups"))
    counted = spark.read.parquet(f"{folder}/groups")
    total = counted.agg(F.sum("n")).first()[0] or 0
    needed = max(1, math.ceil(share * total))
    levels: list[DataFrame] = []
    for size in range(1, largest + 1):
        sets = counted.select(F.explode(subsets("members", size)).alias("members"), "n", "wins")
        if levels:
            smaller = F.broadcast(levels[-1].select(F.col("members").alias("part")))
            for start in (1, 2):
                sets = sets.join(smaller, F.slice("members", start, size - 1) == F.col("part"), "left_semi")
        (sets.groupBy("members").agg(F.sum("n").alias("n"), F.sum("wins").alias("wins")).where(F.col("n") >= needed)
         .write.parquet(f"{folder}/size-{size}"))
        levels.append(spark.read.parquet(f"{folder}/size-{size}"))
    return reduce(DataFrame.union, levels), total


def items_bought_together(documents: DataFrame, share: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Sets of one to four items that at least `share` of all final inventories hold, and how much more often
    than if items were bought independently (`lift`). An item in several slots counts once, and participants
    without items are left out."""
    players = match_participants(documents, list(ITEM_SLOTS))
    held = F.array_distinct(F.filter(F.array(*ITEM_SLOTS), lambda item: item != 0))
    sets, total = frequent_sets(players.select(held.alias("members"), F.lit(0).alias("wins")).where(F.size("members") > 0),
                                4, share)
    single = F.broadcast(sets.where(F.size("members") == 1)
                         .select(F.col("members")[0].alias("item"), (F.col("n") / total).alias("item_share")))
    return (sets.select("members", "n", F.explode("members").alias("item")).join(single, "item")
            .groupBy("members", "n").agg(F.product("item_share").alias("by_chance"))
            .select(F.array_join("members", ",").alias("items"), F.col("n").alias("inventories"),
                    (F.col("n") / total / F.col("by_chance")).alias("lift")))


def champion_compositions(documents: DataFrame, share: Fraction = Fraction(1, 100)) -> DataFrame:
    """Sets of two to five champions that at least `share` of all teams have, with those teams' wins.

    A team is everyone in one match with the same team id. Participants without champion, team or result
    take no part."""
    fields = ["championId", "teamId", "win"]
    roster = F.filter(zip_participants(fields), lambda p: (
        p["p_championId"].isNotNull() & p["p_teamId"].isNotNull() & p["p_win"].isNotNull()))
    kept = fetched_matches(documents, participant_arrays(fields)).select(roster.alias("roster"))
    sides = kept.select("roster", F.explode(F.array_distinct("roster.p_teamId")).alias("side"))
    team = F.filter("roster", lambda p: p["p_teamId"] == F.col("side"))
    teams = (sides.select(team.alias("team"))
             .select(F.array_distinct("team.p_championId").alias("members"),
                     F.exists("team.p_win", lambda win: win).cast("long").alias("wins")))
    sets, _ = frequent_sets(teams, 5, share)
    return (sets.where(F.size("members") > 1)
            .select(F.array_join("members", ",").alias("champions"), F.col("n").alias("teams"), "wins",
                    (F.col("wins") / F.col("n")).alias("win_rate")))
