"""Keyed deduplication: distinct keys, numbering by recency and keeping one row per key.

Keeping one row per key is written as an aggregation (`max_by` over a struct of the row),
not as a window: the aggregation combines rows inside each map task before the shuffle, so
a key that holds a large share of the rows (a player collected many times a day, a match
re-delivered on every run) reaches the reducer as one row per map task instead of all of
its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW = "__kept_row"


def distinct_keys(df: DataFrame, paths: Sequence[str | Column]) -> DataFrame:
    """Distinct values of the given columns or nested paths (leaf names as column names)."""
    cols = [F.col(p).alias(p.split(".")[-1]) if isinstance(p, str) else p for p in paths]
    return df.select(*cols).distinct()


def greatest_first(column: str | Column) -> Column:
    """Ordering term preferring the greatest value; nulls rank last."""
    return F.col(column) if isinstance(column, str) else column


def least_first(column: str | Column) -> Column:
    """Ordering term preferring the least value of a numeric or date column; nulls rank last."""
    col = F.col(column) if isinstance(column, str) else column
    return F.struct(col.isNotNull(), -col)


def least_first_date(column: str | Column) -> Column:
    """Ordering term preferring the earliest date; nulls rank last."""
    col = F.col(column) if isinstance(column, str) else column
    return F.struct(col.isNotNull(), -F.unix_date(col))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keeps, for each key, the row whose ordering terms are greatest.

    Terms compare left to right and a null term ranks below any value, so `greatest_first`
    terms need no wrapping. Rows tied on every term leave the choice to Spark; append a
    tie-break term (such as the remaining columns) when the survivor must not depend on input
    order (see `then_greatest`). Columns keep their names and order.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    kept = F.max_by(F.struct(*values), F.struct(*order_by)).alias(_ROW)
    return df.groupBy(*keys).agg(kept).select(*keys, f"{_ROW}.*").select(*df.columns)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key; without an order any row of the key may survive."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, keys, order_by)


def row_number_by_recency(df: DataFrame, keys: Sequence[str], order_by: str,
                          name: str = "row_number") -> DataFrame:
    """Numbers the rows of each key from the newest `order_by` value down; nulls come last."""
    window = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last())
    return df.withColumn(name, F.row_number().over(window))


def then_greatest(*columns: str) -> list[Column]:
    """Tie-break terms: the greatest value of each column in turn, nulls last.

    Ordering by the row's own values (rather than by a hash) makes the survivor a
    documented function of the data that any SQL engine can reproduce.
    """
    return [greatest_first(c) for c in columns]
