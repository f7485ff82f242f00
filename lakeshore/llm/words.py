"""Words of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_list(text: Column) -> Column:
    """Runs of letters and digits, lower-cased, in order; null for a null text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is not copied into each place that uses it."""
    return df.withColumn(name, F.explode(F.array(value)))
