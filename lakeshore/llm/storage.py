"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshore.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that no lost executor undoes it."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
