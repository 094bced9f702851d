"""Word splitting and column naming shared by the corpus operators, as native expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.session import workspace

# Every ASCII character that is neither a digit nor a lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of `text` in order: runs of lower-cased letters, digits and non-ASCII
    characters. Null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def free_name(name: str, *frames: DataFrame) -> str:
    """`name`, extended until no column of `frames` has it in any letter case."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed_rows(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """`docs` with a whole number of its own for every row, and the name of that column.

    Filters decide by row, since ids may be missing or repeated. Whole-number ids that are neither are
    used as they are. Otherwise rows are numbered and the table is written once, because numbers given
    anew on every reading could differ.
    """
    row = free_name("row_key", docs)
    if dict(docs.dtypes).get(id_col) in ("bigint", "int", "smallint", "tinyint"):
        ids = docs.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.count("*").alias("rows"))
        if ids.where("rows > 1 OR id IS NULL").isEmpty():
            return docs.withColumn(row, F.col(id_col).cast("long")), row
    path = f"{workspace(docs.sparkSession, 'rows')}/keyed"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), row


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose id is not in the only column of `dropped`; null ids stay."""
    name = free_name("dropped_id", docs)
    return docs.join(dropped.toDF(name), F.col(id_col) == F.col(name), "left_anti")
