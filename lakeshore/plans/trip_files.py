"""Bike trips that arrive as delimited, compressed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators.loading import replace_table
from lakeshore.session import checkpoint_root, stable_output_dir
from lakeshore.sources.schemas import TRIP_SCHEMA
from lakeshore.sources.staging import stage_csv


def load_trip_files(spark: SparkSession, folder: str, sep: str = ",", header_lines: int = 1) -> DataFrame:
    """Replace the table ``staged_trips`` by the trips in the files under ``folder``.

    Columns are taken by position. The job fails, and the table keeps its earlier content,
    if a value does not fit its column.
    """
    checkpoint_root(spark)
    trips = stage_csv(spark, folder, TRIP_SCHEMA, sep=sep, header_lines=header_lines)
    # A gzip file is read by one task, so the rows are spread before they are written.
    checked = trips.repartition("trip_id").checkpoint()
    return replace_table(spark, checked, "staged_trips", stable_output_dir(spark, "staged_trips"))
