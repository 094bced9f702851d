"""Removal of lines that many documents share: navigation, notices, signatures and the like."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.llm.words import ascii_lower, keyed_rows
from riftlake.session import workspace

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lines are compared by: `line` without blanks at both ends, with A-Z in lower case."""
    stripped = F.btrim(line, F.lit(BLANKS))
    # In plain ASCII the built-in function lowers nothing but A-Z, and is faster.
    return F.when(F.octet_length(stripped) == F.char_length(stripped), F.lower(stripped)).otherwise(ascii_lower(stripped))


def hashes(key: Column) -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check")]


def common_lines(texts: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """Hashes of the lines that stand in at least `least_documents` rows of `texts`. A row counts once,
    however often it repeats a line, and its counts are added up before they are exchanged."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    return (texts.select(F.explode(keys).alias("key")).where(F.char_length("key") >= least_length)
            .select(*hashes(F.col("key"))).groupBy("hash", "check").agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def without_lines(text: pd.Series, places: pd.Series) -> pd.Series:
    """Each text without the lines at `places`, counted from 0."""
    def left(text: str, places) -> str:
        if places is None:
            return text
        dropped = set(places)
        return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in dropped)

    return pd.Series([left(*pair) for pair in zip(text, places)], dtype=object)


def drop_common_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Every document without the lines that at least `least_documents` documents have.

    Lines are compared without surrounding blanks and without regard to the case of A-Z; those shorter
    than `least_length` characters, empty ones included, always stay. All occurrences of a common line
    go, and the others stay in order.

    Returns one row per input row: the id column, `n_lines` (before), `n_dropped` and `text`, which is
    empty if no line is left. Null and empty texts are one empty line. Rows count as documents of their
    own, also if they repeat an id or have none. Other columns are ignored; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, f"{workspace(docs.sparkSession, 'lines')}/common"
    keyed, row = keyed_rows(docs, id_col)
    texts = keyed.select(F.col(row).alias("row"), F.col(id_col).alias("id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common_lines(texts, least_documents, least_length).write.parquet(path)
    lines = (texts.select("row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("row", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_length)
             .select("row", "place", *hashes(F.col("key"))))
    dropped = (lines.join(spark.read.parquet(path), ["hash", "check"])
               .groupBy("row").agg(F.collect_list("place").alias("places")))
    return (texts.join(dropped, "row", "left")
            .select(F.col("id").alias(id_col), F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.pandas_udf(without_lines, "string")("text", "places").alias("text")))
