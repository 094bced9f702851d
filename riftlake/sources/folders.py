"""Tables that have a folder for every id, on disks that all tasks share.

Hadoop's local file system starts several processes for each file and folder, to set permissions. With a
file for every few rows these processes take most of a write. Here Spark deals out and sorts the rows, and
every task writes its folders through Arrow. Tasks also read such tables folder by folder: Spark would first
compare the names of all folders in the driver, in a time that grows with the square of their number.
"""

from __future__ import annotations

import errno
import os
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# What Spark writes as %XX in the name of a partition folder.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def shared_disk_path(spark: SparkSession, path: str) -> str | None:
    """`path` as the operating system names it, or None where it lies in another kind of store."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def folder_name(column: str, value: str | None) -> str:
    """The folder of a partition value, as Spark names it."""
    column, value = (ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", text) for text in (column, value or NO_VALUE))
    return f"{column}={value}"


def write_folders(df: DataFrame, path: str, partition_by: Sequence[str], mode: str) -> None:
    """Writes `df` as Parquet to the shared disk, one file for each combination of partition values.

    Rows with the same values have to lie in the same partition of `df`. Files are written beside the table
    and moved into it when all are complete, so a write that fails leaves the table as it was. A task that
    runs again replaces its own files.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    table = shared_disk_path(spark, path).rstrip("/")
    staged = f"{os.path.dirname(table)}/_{os.path.basename(table)}-{run}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, attempt = f"part-{TaskContext.get().partitionId():05d}-{run}.parquet", uuid.uuid4().hex
        current, file, writer = None, None, None

        def finish() -> None:
            if writer is not None:
                writer.close()
                file.close()
                os.replace(f"{current}/.{attempt}", f"{current}/{name}")

        for batch in batches:
            keys = [batch.column(column) for column in partition_by]
            rows = batch.drop_columns(list(partition_by))
            start = 0
            for end in sorted({end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()}):
                values = (key[start].as_py() for key in keys)
                folder = "/".join([staged, *map(folder_name, partition_by, values)])
                if folder != current:
                    finish()
                    os.makedirs(folder, exist_ok=True)
                    current, file = folder, pa.OSFile(f"{folder}/.{attempt}", "wb")
                    # A file has a few rows of one key, so statistics would only add to its size, as dictionaries
                    # do unless there are many rows.
                    writer = pq.ParquetWriter(file, rows.schema, store_schema=False, write_statistics=False,
                                              use_dictionary=end - start > 100)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield from ()

    os.makedirs(staged)
    as_text = df.withColumns({column: F.col(column).cast("string") for column in partition_by})
    as_text.sortWithinPartitions(*partition_by).mapInArrow(write, "done int").count()
    # Spark replaces or creates the table, without rows.
    spark.createDataFrame([], df.schema).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        *partition_by).parquet(path)
    _move_into(staged, table)


def _move_into(staged: str, table: str) -> None:
    """Moves what lies in `staged` to `table`, where some of its folders may exist, and removes `staged`."""
    for name in os.listdir(staged):
        try:
            os.rename(f"{staged}/{name}", f"{table}/{name}")
        except OSError as error:
            if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                raise
            _move_into(f"{staged}/{name}", f"{table}/{name}")
    os.rmdir(staged)


def _files(folder: str, values: dict[str, str]) -> Iterator[tuple[str, dict[str, str]]]:
    """Data files in a partition folder and those below it, each with all values that the names of folders give."""
    column, value = (re.sub("%([0-9A-F]{2})", lambda found: chr(int(found[1], 16)), text)
                     for text in os.path.basename(folder).split("=", 1))
    values = {**values, column: value}
    for entry in os.scandir(folder):
        if entry.is_dir() and "=" in entry.name:
            yield from _files(entry.path, values)
        elif not entry.name.startswith(("_", ".")):
            yield entry.path, values


def _as(rows: pa.RecordBatch | pa.Table, schema: pa.Schema) -> pa.RecordBatch | pa.Table:
    """`rows` with the columns of `schema`: null where they are missing, others left out."""
    if rows.schema.equals(schema):
        return rows
    places = {name: place for place, name in enumerate(rows.schema.names)}
    return type(rows).from_arrays([rows.column(places[field.name]).cast(field.type) if field.name in places
                                   else pa.nulls(len(rows), field.type) for field in schema], schema=schema)


def read_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads the columns of `schema`, none of them nested, from a partitioned Parquet table on the shared disk.

    Only the outermost folders are listed at once; what lies in them is found when the rows are read."""
    fields, table = spark.createDataFrame([], schema).toArrow().schema, shared_disk_path(spark, path)

    def together(found: list[tuple[pa.RecordBatch, dict[str, str]]]) -> Iterator[pa.RecordBatch]:
        """The rows of many files as one batch, with the values that the names of their folders give."""
        parts = found[0][1].keys() if found else ()
        stored = pa.schema([field for field in fields if field.name not in parts])
        rows = pa.Table.from_batches([_as(batch, stored) for batch, _ in found], stored).combine_chunks()
        for part in parts:
            values = [None if values[part] == NO_VALUE else values[part] for batch, values in found for _ in range(len(batch))]
            rows = rows.append_column(part, pa.array(values, pa.string()))
        yield from _as(rows, fields).to_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for names in batches:
            for name in names.column(0).to_pylist():
                for path, values in _files(f"{table}/{name}", {}):
                    # Threads would cost more than they save: most files have a few rows.
                    with pa.OSFile(path) as file:
                        for batch in pq.ParquetFile(file).iter_batches(10_000, columns=fields.names, use_threads=False):
                            found.append((batch, values))
                            rows += len(batch)
                            if rows >= 10_000:
                                yield from together(found)
                                found, rows = [], 0
        yield from together(found)

    names = pa.array([entry.name for entry in os.scandir(table) if entry.is_dir() and "=" in entry.name], pa.string())
    dealt = spark.createDataFrame(pa.table({"name": names})).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(read, schema)
