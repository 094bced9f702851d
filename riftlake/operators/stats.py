"""Column statistics of the kind a table log keeps for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _column_aggs(min_max: Sequence[str], nulls: Sequence[str]) -> list:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in min_max:
        aggs.append(F.min(name).alias(f"min_{name}"))
        aggs.append(F.max(name).alias(f"max_{name}"))
    for name in nulls:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"null_{name}"))
    return aggs


def partition_stats(df: DataFrame, partition_column: str, min_max: Sequence[str],
                    nulls: Sequence[str] = ()) -> DataFrame:
    """Per partition value: row count, min and max of `min_max` columns (nulls ignored,
    text in binary order) and null counts of `nulls` columns."""
    return df.groupBy(partition_column).agg(*_column_aggs(min_max, nulls))


def file_stats(spark: SparkSession, path: str, min_max: Sequence[str], nulls: Sequence[str] = (),
               fmt: str = "parquet") -> DataFrame:
    """The same statistics per data file of a table on disk, keyed by `file_path`."""
    df = spark.read.format(fmt).load(path)
    with_file = df.select("*", F.col("_metadata.file_path").alias("file_path"))
    return with_file.groupBy("file_path").agg(*_column_aggs(min_max, nulls))
