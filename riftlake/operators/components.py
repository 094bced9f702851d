"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of `edges` (`a`, `b`) can reach: `node` and `component`.

    Every round, nodes take the smallest label among their neighbours and then the label of that
    label, so a chain shortens by more than half each time. The labels of each round are written
    under `folder`, a new folder that every executor can reach; nothing is collected.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    step, changed = 0, True
    while changed:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        lowered = (labels.join(near, F.col("node") == F.col("a"))
                   .select("node", F.col("component").alias("old"), F.least("component", "near").alias("low")))
        ahead = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = (lowered.join(ahead, "low")
                 .select("node", F.least("low", "next").alias("component"), "old"))
        moved.write.parquet(f"{folder}/moved-{step}")
        moved = spark.read.parquet(f"{folder}/moved-{step}")
        changed = not moved.where("component < old").isEmpty()
        labels = moved.select("node", "component")
        step += 1
    return labels
