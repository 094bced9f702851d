"""Merging the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlake.sources.tables import subfolders


def partition_files(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per value of the partition column: its number of data `files`, their `bytes` and a digest of their
    names (`state`). Data columns are not read."""
    files = spark.read.parquet(path).select(column, "_metadata.file_name", "_metadata.file_size").distinct()
    return files.groupBy(column).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"),
                                     F.md5(F.concat_ws("/", F.sort_array(F.collect_list("file_name")))).alias("state"))


def _replace_partitions(spark: SparkSession, staged: str, path: str, column: str) -> None:
    """Replaces those partitions of the table at `path` that `staged` holds, one file for each slice."""
    rows = spark.read.parquet(staged)
    (rows.repartition(column, "file_slice").drop("file_slice").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def compact_table(spark: SparkSession, path: str, journal: str, column: str, file_bytes: int = 128 << 20) -> None:
    """Rewrites the partitions of a Parquet table that lie in more files than their size calls for.

    The table is partitioned by `column`. Each rewritten partition ends as one file, or as one for each
    `file_bytes` of its data. Partitions that no one has written to since the last run are left alone.

    Every run first copies the rows it will move to a folder of its own under `journal`. If it is interrupted
    while partitions are replaced, the next run finishes the job from that copy, so no row is lost. Nothing else
    may write to the table in between.
    """
    runs = subfolders(spark, journal)
    for run in runs:
        rows, done = f"{journal}/{run}/rows", f"{journal}/{run}/done"
        if _complete(spark, rows) and not _complete(spark, done):
            _replace_partitions(spark, rows, path, column)
            partition_files(spark, path, column).write.mode("overwrite").parquet(done)
    found = partition_files(spark, path, column)
    finished = [f"{journal}/{run}/done" for run in runs if _complete(spark, f"{journal}/{run}/done")]
    if finished:
        found = found.join(spark.read.parquet(*finished).select("state").distinct(), "state", "left_anti")
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes))
    crowded = found.where(F.col("files") > needed).select(F.col(column).alias("crowded"), needed.alias("needed"))
    if crowded.isEmpty():
        return
    run = f"{journal}/{len(runs):06d}"
    table = spark.read.option("mergeSchema", "true").parquet(path)
    (table.join(crowded, F.col(column).eqNullSafe(F.col("crowded")))
     .withColumn("file_slice", F.floor(F.rand() * F.col("needed"))).drop("crowded", "needed")
     .write.parquet(f"{run}/rows"))
    _replace_partitions(spark, f"{run}/rows", path, column)
    partition_files(spark, path, column).write.parquet(f"{run}/done")
    copy = spark._jvm.org.apache.hadoop.fs.Path(f"{run}/rows")
    copy.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(copy, True)


def _complete(spark: SparkSession, path: str) -> bool:
    """True when a write to `path` has ended."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
