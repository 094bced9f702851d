"""Row previews as DataFrames, for notebooks and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first `n` rows under `order_by` (any `n` rows without an order).

    An ordered preview is a top-k: each task keeps its own best `n` rows and only those
    reach the final merge, so the whole input is never sorted or gathered.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
