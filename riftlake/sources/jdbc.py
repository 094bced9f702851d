"""Publishing flat tables to a relational warehouse over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NESTED = (T.StructType, T.ArrayType, T.MapType)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Drops, recreates and fills a warehouse table.

    Warehouse tables are flat, so a nested column is refused before anything is dropped.
    `properties` takes the connection's `user`, `password` and `driver`. `num_partitions` bounds
    the number of concurrent connections the insert opens.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, _NESTED)]
    if nested:
        raise ValueError(f"warehouse tables take flat columns only; nested: {nested}")
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    options = {"truncate": "false", "batchsize": str(batch_size), **dict(properties or {})}
    df.write.mode("overwrite").options(**options).jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              split_on: str | None = None, bounds: tuple[int, int] | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Reads a warehouse table back.

    With `split_on`, a numeric column, the table is read over `num_partitions` connections, each
    taking a range of the column between `bounds`; rows outside them and nulls are read too. Other
    predicates are evaluated by Spark, not the database: some warehouses store long text as large
    objects that cannot be compared in SQL.
    """
    options = {"pushDownPredicate": "false", **dict(properties or {})}
    reader = spark.read.options(**options)
    if split_on is None or bounds is None or bounds[0] >= bounds[1]:
        return reader.jdbc(url, table)
    return reader.jdbc(url, table, column=split_on, lowerBound=bounds[0], upperBound=bounds[1],
                       numPartitions=num_partitions)


def column_bounds(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Smallest and largest value of a numeric column, or None when it has none."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return None if low is None else (int(low), int(high))


def embedded_warehouse_url(spark: SparkSession, folder: str) -> str:
    """JDBC URL of an embedded Derby database stored in `folder`, for a local master only.

    Embedded Derby runs inside the driver's JVM and opens no port (a `file:` URI is accepted).
    Executors of a cluster cannot share it, so there the warehouse's own URL has to be given.
    """
    if not (spark.sparkContext.master or "").startswith("local"):
        raise RuntimeError("pass the URL of a warehouse that every executor can reach")
    for prefix in ("file://", "file:"):
        if folder.startswith(prefix):
            folder = folder[len(prefix):]
            break
    return f"jdbc:derby:{folder};create=true"


def merge_jdbc(changes: DataFrame, url: str, table: str, key: str, columns: Mapping[str, str],
               properties: Mapping[str, str] | None = None, num_partitions: int = 8) -> None:
    """Applies `changes` to a warehouse table in place, all at once for its readers.

    `columns` gives the SQL type of every column of the table, `key` among them. Rows of `changes` whose column
    `change` is `deleted` remove the row with their key; all others update or insert it. The changes are first
    written to `<table>_changes` over up to `num_partitions` connections. One MERGE statement then applies them,
    in the transaction that creates the table where it is missing. Applying the same changes again alters nothing.
    """
    options, staged = dict(properties or {}), f"{table}_changes"
    types = ", ".join(f"{name} {kind}" for name, kind in {**columns, "change": "VARCHAR(10)"}.items())
    (changes.select(*columns, "change").coalesce(num_partitions).write.mode("overwrite")
     .option("createTableColumnTypes", types).options(**options).jdbc(url, staged))
    values = [name for name in columns if name != key]
    merge = f"""
        MERGE INTO {table} AS t USING {staged} AS c ON t."{key}" = c."{key}"
        WHEN MATCHED AND c."change" = 'deleted' THEN DELETE
        WHEN MATCHED THEN UPDATE SET {", ".join(f'"{name}" = c."{name}"' for name in values)}
        WHEN NOT MATCHED AND c."change" <> 'deleted' THEN INSERT ({", ".join(f'"{name}"' for name in columns)})
            VALUES ({", ".join(f'c."{name}"' for name in columns)})"""
    declared = ", ".join(f'"{name}" {kind} NOT NULL' for name, kind in columns.items())
    with _transaction(changes.sparkSession, url, options) as connection:
        statement = connection.createStatement()
        if not _has_table(connection, table):
            statement.executeUpdate(f'CREATE TABLE {table} ({declared}, PRIMARY KEY ("{key}"))')
        statement.executeUpdate(merge)


def has_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> bool:
    """True when the warehouse has a table of that name."""
    with _transaction(spark, url, properties) as connection:
        return _has_table(connection, table)


def _has_table(connection, table: str) -> bool:
    facts = connection.getMetaData()
    stored = table.upper() if facts.storesUpperCaseIdentifiers() else table
    return facts.getTables(None, None, stored, None).next()


@contextmanager
def _transaction(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None) -> Iterator:
    """A connection of this process to the warehouse, committed at the end and rolled back after an error."""
    options = spark._jvm.java.util.Properties()
    for name, value in dict(properties or {}).items():
        options.setProperty(name, value)
    if "driver" in dict(properties or {}):
        spark._jvm.java.lang.Class.forName(properties["driver"])
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, options)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()
