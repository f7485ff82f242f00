"""Top-k and top-with-ties selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows by ``order``; give a total order so ties are repeatable.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps only its
    own best ``k`` rows, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(*order).limit(k)


def top_with_ties(counts: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum, ties included.

    The maximum is a one-row global aggregate, so joining it back is a broadcast of
    a single row.
    """
    best = counts.agg(F.max(measure).alias("_best"))
    return counts.join(F.broadcast(best), F.col(measure) == F.col("_best"), "inner").drop("_best")
