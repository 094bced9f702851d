"""Readers of bronze documents stored as JSON lines, as the collector lands them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def scan_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Reads a JSON-lines folder, inferring the union of its nested schemas.

    Malformed lines are kept: their fields are null and `_corrupt_record` holds the raw line.
    Inference costs a full extra pass; `sampling_ratio` below 1 trades that for a chance of
    missing rare fields.
    """
    return (spark.read
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .option("samplingRatio", sampling_ratio)
            .json(path))


def scan_json_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON lines under a declared schema; fields outside it are ignored."""
    return spark.read.schema(schema).json(path)


def scan_partition_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON lines laid out in `key=value` folders.

    Columns of `schema` that are not in the files are recovered from the folder names, with
    the declared type; the null partition folder gives null.
    """
    return spark.read.schema(schema).option("basePath", path).json(path)


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads every JSON file below `root`, whatever its folder, as one collection.

    Folder names are not turned into columns. With a schema only its fields are parsed and a
    document without them gives nulls.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)
