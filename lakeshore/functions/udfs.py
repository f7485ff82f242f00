"""User functions: the slow path, kept for callers' own logic.

Built-in expressions stay inside generated code; a Python function does not. When a
caller must run Python per row, these wrappers use Arrow batches (``useArrow``) or
pandas Series so rows cross to Python in columnar batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def arrow_udf(fn: Callable, return_type: str = "string") -> Callable[..., Column]:
    """A per-row Python function evaluated over Arrow batches (default result: string)."""
    return F.udf(fn, return_type, useArrow=True)


def series_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """A vectorised function of pandas Series."""
    return F.pandas_udf(fn, return_type)


def spread_map(df: DataFrame, column: str, keys: Sequence[str], drop: bool = True) -> DataFrame:
    """Turn a map column into one column per key (missing keys give NULL)."""
    out = df.withColumns({k: F.try_element_at(F.col(column), F.lit(k)) for k in keys})
    return out.drop(column) if drop else out


def register_sql_function(spark: SparkSession, name: str, fn: Callable, return_type: str = "string") -> None:
    """Make a Python function callable from SQL as ``name(...)`` (Arrow-batched)."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def create_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A SQL-bodied function (``CREATE TEMPORARY FUNCTION ... RETURN``); it is inlined
    into plans and needs no Python at run time. ``returns`` may be ``TABLE (...)``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def group_concat(col: str, sep: str = ", ", distinct: bool = False, order_by: str | None = None) -> Column:
    """Join the non-NULL values of a group with ``sep``, sorted (by ``order_by`` when
    given, else by value); NULL when the group has no non-NULL value."""
    values = F.collect_set(col) if distinct else F.collect_list(col)
    if order_by is None:
        joined = F.array_join(F.array_sort(values), sep)
        size = F.size(values)
    else:
        pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("k"), F.col(col).alias("v"))))
        pairs = F.filter(pairs, lambda p: p["v"].isNotNull())
        values = F.transform(pairs, lambda p: p["v"])
        if distinct:  # a repeated value stays at its first place
            values = F.array_distinct(values)
        joined = F.array_join(values, sep)
        size = F.size(values)
    return F.when(size > 0, joined)
