"""Running SQL text over a DataFrame through a temporary view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, sql: str, name: str | None = None, replace: bool = True) -> DataFrame:
    """Registers `df` as a temporary view and runs `sql` against it.

    `sql` refers to the view as `{view}`. Without a name, a unique one is made, so
    concurrent callers in one session never see each other's views. With `replace=False` an
    existing view of that name is an error. The plan is the same as the DataFrame form; the
    view only names the input for the SQL text.
    """
    view = name or f"riftlake_view_{uuid.uuid4().hex[:12]}"
    if replace:
        df.createOrReplaceTempView(view)
    else:
        df.createTempView(view)
    return df.sparkSession.sql(sql.format(view=view))
