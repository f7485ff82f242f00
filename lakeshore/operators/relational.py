"""Small relational helpers where a plain DataFrame call needs a rule around it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_missing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns are NULL or, for text keys, empty."""
    return df.where(_all_present(df, keys))


def _all_present(df: DataFrame, keys: Sequence[str]):
    types = dict(df.dtypes)
    cond = F.lit(True)
    for k in keys:
        present = F.col(k).isNotNull()
        if types[k] == "string":
            present = present & (F.col(k) != "")
        cond = cond & present
    return cond


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b`` (a distributed set difference).

    Both sides are counted together, so a row that is repeated very often is reduced
    before the shuffle instead of landing whole in one task.
    """
    marked = a.withColumn("_excluded", F.lit(False)).union(b.withColumn("_excluded", F.lit(True)))
    rows = marked.groupBy(*[F.col(f"`{c}`") for c in a.columns]).agg(F.max("_excluded").alias("_excluded"))
    return rows.where(~F.col("_excluded")).drop("_excluded")


def count_distinct_tuples(df: DataFrame, *cols: str) -> DataFrame:
    """Exact number of distinct value tuples; a NULL field is a value of its own."""
    return df.agg(F.count_distinct(F.struct(*cols)).alias("distinct_count"))


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run a (parameterised) SQL query over
    them; the query plans together with the views' own plans."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
