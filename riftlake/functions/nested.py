"""Column helpers for nested documents: lifting struct fields, flattening and unnesting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_nested(df: DataFrame, paths: Sequence[str], expand: Sequence[str] = (),
                  keep: Sequence[str] = ()) -> DataFrame:
    """Lifts struct leaves to columns named after the leaf (`a.b.c` becomes `c`), then every
    field of each struct in `expand`, then the `keep` columns, in that order."""
    cols = [F.col(path).alias(path.split(".")[-1]) for path in paths]
    return df.select(*cols, *[f"{name}.*" for name in expand], *keep)


def expand_struct(df: DataFrame, structs: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Lifts every field of each named struct by one level; a null struct gives null fields."""
    return df.select(*[f"{name}.*" for name in structs], *keep)


def flatten_aliased(root: str, schema: T.StructType, leaves: Sequence[str],
                    parents: Iterable[str] | None = None) -> list[Column]:
    """Columns `<parent>_<leaf>` for each child struct of `root` and each leaf.

    `schema` is the type of `root`; `parents` restricts and orders the child structs.
    """
    names = list(parents) if parents is not None else [f.name for f in schema.fields]
    return [F.col(f"{root}.{parent}.{leaf}").alias(f"{parent}_{leaf}") for parent in names for leaf in leaves]


def select_numeric_key(column: str | Column, key: str) -> Column:
    """Picks the field named by a number, such as participant `1` of a frame.

    Applied through an array of structs it returns the array of that field per element.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col.getField(key)


def explode_values(df: DataFrame, column: str) -> DataFrame:
    """One row per array element under the array's name; null and empty arrays give none."""
    others = [c for c in df.columns if c != column]
    return df.select(F.explode(column).alias(column), *others)


def explode_structs(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per struct element of an array column with its fields lifted to columns."""
    return df.select(*keep, F.inline(column))
