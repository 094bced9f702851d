"""Readers and writers of lake tables, and the bronze collections as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from riftlake import schemas
from riftlake.session import workspace
from riftlake.sources.folders import read_folders, shared_disk_path, write_folders

# The folder of empty text in a text partition column. Spark files it with the nulls otherwise.
EMPTY_TEXT = "__EMPTY_TEXT__"
NESTED = (T.StructType, T.ArrayType, T.MapType)


@dataclass(frozen=True)
class Buckets:
    """A partition column by hash, for keys with too many values for a folder each.

    Given among the partition columns of a table, it files every row under one of `number` folders by its value
    of `column`. Merges by that column then read only the folders that can hold the incoming keys."""

    column: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.column}_bucket"

    def value(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.number)).cast("int").alias(self.name)


def bronze_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Where a bronze collection lies and in which format: the folder `root/<name>` of JSON lines if
    there is one, else Parquet at `root/<name>.parquet`."""
    path = f"{root.rstrip('/')}/{name}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return path, "json"
    return f"{path}.parquet", "parquet"


def with_new_fields(declared: T.DataType, found: T.DataType) -> T.DataType:
    """The declared type with the fields that only `found` has, at every level of structs and arrays.

    Declared fields keep their type and come first. Names that differ only in case are the same
    field, as Spark resolves them.
    """
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(with_new_fields(declared.elementType, found.elementType))
    if not (isinstance(declared, T.StructType) and isinstance(found, T.StructType)):
        return declared
    theirs, known = {f.name: f.dataType for f in found.fields}, {f.name.lower() for f in declared.fields}
    fields = [T.StructField(f.name, with_new_fields(f.dataType, theirs.get(f.name))) for f in declared.fields]
    return T.StructType([*fields, *(f for f in found.fields if f.name.lower() not in known)])


def read_bronze(spark: SparkSession, root: str, name: str, new_fields: bool = False) -> DataFrame:
    """Reads one bronze collection, stored as Parquet or as JSON lines.

    The declared schema is applied, so only the fields a job uses are read from disk. Spark fills
    a column that the files lack with nulls, which would pass for missing data, so a Parquet
    collection without a declared column raises. JSON leaves out null fields and is not checked.

    With `new_fields`, fields that the declared schema does not know yet are read too. Parquet
    files name them in their footers; finding them in JSON takes one more pass over the files.
    """
    (path, fmt), declared = bronze_files(spark, root, name), schemas.BRONZE[name]
    if fmt == "parquet":
        missing = set(declared.fieldNames()) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{name} lacks the declared columns {sorted(missing)}")
    if new_fields:
        found = spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
        declared = with_new_fields(declared, found)
    return spark.read.schema(declared).format(fmt).load(path)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The `summoner_snapshots` collection under `root`."""
    return read_bronze(spark, root, "summoner_snapshots")


def match_documents(spark: SparkSession, root: str, new_fields: bool = False) -> DataFrame:
    """The `match_details` collection under `root`, with fields not declared yet on request."""
    return read_bronze(spark, root, "match_details", new_fields)


def mastery(spark: SparkSession, root: str) -> DataFrame:
    """The `champion_mastery` collection under `root`."""
    return read_bronze(spark, root, "champion_mastery")


def timelines(spark: SparkSession, root: str) -> DataFrame:
    """The `match_timelines` collection under `root`."""
    return read_bronze(spark, root, "match_timelines")


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, partition_by: Sequence[str | Buckets] = ()) -> DataFrame:
    """Reads the current contents of a lake table.

    Name the partition columns in `partition_by` to get empty text in them back as `write_table` took it, and
    the rows without their buckets.

    With a schema, columns come back in the schema's order and partition values keep the
    declared type (a directory named `007` stays the text `007`), and an empty partitioned
    table still has its columns.
    """
    reader = spark.read.format(fmt)
    if (schema is not None and fmt == "parquet" and _text_columns(schema, partition_by)
            and not any(isinstance(f.dataType, NESTED) for f in schema) and shared_disk_path(spark, path)):
        df = read_folders(spark, path, schema)
    elif schema is not None:
        df = reader.schema(schema).load(path).select(*[f.name for f in schema.fields])
    else:
        df = reader.load(path).drop(*[part.name for part in partition_by if isinstance(part, Buckets)])
    return df.withColumns({name: F.when(F.col(name) == EMPTY_TEXT, "").otherwise(F.col(name))
                           for name in _text_columns(df.schema, partition_by)})


def _text_columns(schema: T.StructType, names: Sequence[str]) -> list[str]:
    return [f.name for f in schema if f.name in names and isinstance(f.dataType, T.StringType)]


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when `path` holds a readable table; false when nothing is there, or a table that was
    written without rows.

    A folder with data files that cannot be read as a table raises, so that a corrupt target is
    never mistaken for a first load and overwritten.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return False
    # A partitioned table written without rows has a success marker and no data file.
    entries = [entry.getPath().getName() for entry in fs.listStatus(jvm_path)]
    if fmt == "parquet" and entries and all(name.startswith("_SUCCESS") or name.startswith("._SUCCESS")
                                            for name in entries):
        return False
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as exc:
        raise RuntimeError(f"target {path} exists but is not a readable {fmt} table") from exc
    return True


def write_table(df: DataFrame, path: str, partition_by: Sequence[str | Buckets] = (), fmt: str = "parquet",
                mode: str = "overwrite", rebalance: bool = True) -> None:
    """Writes a lake table, replacing it by default.

    Rows are rebalanced on the partition columns first, so that each partition folder gets
    few files; adaptive execution splits a hot partition value over several tasks instead
    of sending all of its rows to one. Pass `rebalance=False` when the rows were already
    rebalanced on those columns earlier in the plan.

    Text partition columns hold ids, with a folder for every few rows. Creating the folders then takes
    most of the time, but adaptive execution goes by bytes and would leave them to one or a few tasks. Such
    rows are dealt over all shuffle partitions instead. On shared disks, `write_folders` then writes them.
    """
    df = df.withColumns({part.name: part.value() for part in partition_by if isinstance(part, Buckets)})
    partition_by = [part.name if isinstance(part, Buckets) else part for part in partition_by]
    ids = _text_columns(df.schema, partition_by)
    df = df.withColumns({name: F.when(F.col(name) == "", EMPTY_TEXT).otherwise(F.col(name)) for name in ids})
    if ids and rebalance:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
        if fmt == "parquet" and mode in ("overwrite", "append") and shared_disk_path(df.sparkSession, path):
            return write_folders(df, path, partition_by, mode)
    elif partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces a plain partitioned Parquet folder."""
    write_table(df, path, partition_by, fmt="parquet", mode="overwrite")


def write_parquet_once(df: DataFrame, path: str) -> None:
    """Writes nested Parquet to a new path; raises if anything is already there."""
    df.write.mode("errorifexists").parquet(path)


def rewrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replaces the table at `path` by rows that were computed from it.

    The new rows are written to a work folder first, where they stay, so an interrupted run loses none.
    """
    spark, staged = df.sparkSession, f"{workspace(df.sparkSession, 'rewrite')}/table"
    schema = df.schema
    df.write.format(fmt).save(staged)
    write_table(spark.read.schema(schema).format(fmt).load(staged), path, partition_by, fmt)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`, in order; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(e.getPath().getName() for e in fs.listStatus(folder) if e.isDirectory()) if fs.exists(folder) else []
