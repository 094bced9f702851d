"""Rebuilding the silver player table's history as if its job had run once per day.

Running the silver player job once per extraction day, in order, inserts a day's candidate
(the newest snapshot of each account that day) unless the table already holds its summoner
with strictly more games. The table only grows, so the greatest game count it holds for a
summoner before day d is the greatest count among that summoner's candidates of earlier
days, whether they were inserted or not (a skipped candidate had fewer games than a stored
row). The whole replay is therefore one pass: a candidate is kept unless the running
maximum of its summoner's earlier candidates is greater than its own count. A null summoner
id, a null count or no earlier count never blocks.

The window runs per summoner over at most one candidate per account and day, so its size
is bounded by the number of collection days however many snapshots a player has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest
from riftlake.plans.silver import silver_summoner_rows


def daily_candidates(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot of each account on each dated collection day, as silver rows
    stamped with the end of their day (the day's run time)."""
    rows = silver_summoner_rows(snapshots.where(F.col("extracted_at").isNotNull()))
    day_end = F.timestamp_seconds(F.unix_date(F.date_add("extracted_at", 1)).cast("long") * 86_400)
    stamped = rows.withColumn("ingested_at", day_end)
    rest = [c for c in stamped.columns if c not in ("accountId", "extracted_at", "revisionDate")]
    return latest_per_key(stamped, ["accountId", "extracted_at"], [
        greatest_first("revisionDate"), *then_greatest(*rest)])


def replay_daily_merges(snapshots: DataFrame) -> DataFrame:
    """The silver player table after one guarded merge per extraction day, oldest first."""
    candidates = daily_candidates(snapshots)
    games = F.col("wins") + F.col("losses")
    # Rows without a summoner are never blocked; their account spreads them over the tasks.
    alone = F.when(F.col("summonerId").isNull(), F.col("accountId"))
    earlier = (Window.partitionBy("summonerId", alone).orderBy(F.unix_date("extracted_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    blocked = F.col("summonerId").isNotNull() & (F.col("__best_before") > games)
    return (candidates.withColumn("__best_before", F.max(games).over(earlier))
            .where(~F.coalesce(blocked, F.lit(False))).drop("__best_before"))
