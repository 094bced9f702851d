"""Running numbers over tables too large for one sorted task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str, buckets: int = 4096) -> DataFrame:
    """Adds `name`, counting from 0 within each value of `group`.

    Rows are spread over `buckets` by the hash of `order` and sorted within each; the sizes of the
    buckets, at most `buckets` rows for each group, give every bucket its first number. So no task
    sorts a whole group, and the numbering depends on the rows only, not on their partitions.
    `order` must tell rows apart; rows equal in it are numbered in any order.
    """
    spread = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (spread.groupBy(group, "_bucket").agg(F.count("*").alias("_size"))
              .select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (spread.withColumn("_within", within).join(firsts, [group, "_bucket"])
            .withColumn(name, F.col("_first") + F.col("_within"))
            .drop("_bucket", "_within", "_first"))
