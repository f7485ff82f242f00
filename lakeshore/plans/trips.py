"""Bike-share trips: monthly loads into a partitioned table, backfills and station,
rider and bike summaries.

``bike_trips`` grows; ``bike_stations`` is a small fixed table. Month loads write
only their own ``year=/month=`` folders (dynamic partition overwrite), so reruns
are idempotent and other months are never touched. Summary tables are replaced on
every run and registered in the catalog under their names.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.loading import replace_table
from lakeshore.session import stable_output_dir
from lakeshore.sources.files import cluster_for_write, register_table
from lakeshore.sources.tables import read_table

log = logging.getLogger(__name__)


def _month_index(month: str) -> int:
    year, mon = (int(x) for x in month.split("-"))
    return year * 12 + mon - 1


def _month_start(index: int) -> dt.datetime:
    return dt.datetime(index // 12, index % 12 + 1, 1)


def trips_in_months(trips: DataFrame, first: str, last: str) -> DataFrame:
    """Trips starting in months ``first``..``last`` (``yyyy-MM``), with ``year`` and
    ``month`` of the start. The range test is on ``start_time`` itself, so it
    reaches the Parquet scan as a pushed filter."""
    lo, hi = _month_start(_month_index(first)), _month_start(_month_index(last) + 1)
    start = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    picked = trips.where((F.col("start_time") >= start) & (F.col("start_time") < end))
    return picked.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})


def load_months(spark: SparkSession, trips: DataFrame, table_path: str, first: str, last: str,
                table_name: str = "bike_trips_by_month") -> DataFrame:
    """Write the months ``first``..``last`` into a year/month partitioned table and
    return those months as stored. Other months stay as they are; a month of the range
    without trips is stored as an empty partition."""
    rows = trips_in_months(trips, first, last)
    (cluster_for_write(rows, ["year", "month"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(table_path))
    lo, hi = _month_index(first), _month_index(last)
    found = {r["year"] * 12 + r["month"] - 1 for r in rows.select("year", "month").distinct().collect()}
    for index in sorted(set(range(lo, hi + 1)) - found):
        empty = rows.drop("year", "month").limit(0)
        empty.write.mode("overwrite").parquet(f"{table_path}/year={index // 12}/month={index % 12 + 1}")
    register_table(spark, table_name, table_path, partitioned=True)
    stored = spark.read.schema(rows.schema).parquet(table_path)
    index = F.col("year") * 12 + F.col("month") - 1
    return stored.where(index.between(lo, hi)).select(*trips.columns, F.col("year").cast("int"),
                                                      F.col("month").cast("int"))


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per (station id, name) for stations with both."""
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures"))
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return (names.join(departures, "station_id").join(arrivals, "station_id")
                 .select("station_id", "station_name", "num_departures", "num_arrivals"))


def riders_born(trips: DataFrame, after: int | None = None, up_to: int | None = None) -> DataFrame:
    cond = F.col("birthyear").isNotNull()
    if after is not None:
        cond = cond & (F.col("birthyear") > after)
    if up_to is not None:
        cond = cond & (F.col("birthyear") <= up_to)
    return trips.where(cond)


def rides_per_bike(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


def stations_per_city(stations: DataFrame) -> DataFrame:
    """Stations per city value; the NULL city row counts 0 (only non-NULL values count)."""
    return stations.groupBy("city").agg(F.count("city").alias("stations"))


def trip_duration_facts(trips: DataFrame, group: str = "bikeid", fact: str = "tripduration") -> DataFrame:
    """Longest, shortest and mean of a fact column per group."""
    return trips.groupBy(group).agg(F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
                                    F.avg(fact).cast("double").alias(f"average_{fact}"))


# --- jobs --------------------------------------------------------------------------

def _trips(spark, data_dir):
    return read_table(spark, data_dir, "bike_trips")


def load_trip_month_job(spark: SparkSession, data_dir: str, month: str = "2018-06") -> DataFrame:
    """Load one month of trips into the year/month table; reruns replace that month."""
    path = stable_output_dir(spark, "bike_trips_by_month", data_dir)
    return load_months(spark, _trips(spark, data_dir), path, month, month)


def backfill_trip_months_job(spark: SparkSession, data_dir: str, first: str = "2018-01",
                             last: str = "2018-12") -> DataFrame:
    """Load every month from ``first`` to ``last`` into the year/month table in one run."""
    path = stable_output_dir(spark, "bike_trips_by_month", data_dir)
    return load_months(spark, _trips(spark, data_dir), path, first, last)


def _replaced(spark, data_dir, name, df):
    return replace_table(spark, df, name, stable_output_dir(spark, name, data_dir))


def _report(message: str, value) -> None:
    log.info(message, value)
    print(message % value)


def station_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``station_traffic`` over the tables under ``data_dir``."""
    return _replaced(spark, data_dir, "station_traffic", station_traffic(_trips(spark, data_dir)))


def older_riders_job(spark: SparkSession, data_dir: str, up_to: int = 1945) -> DataFrame:
    """Trips by riders born in or before ``up_to``, replacing the result table."""
    table = _replaced(spark, data_dir, "older_riders", riders_born(_trips(spark, data_dir), after=0, up_to=up_to))
    _report("oldest rider birth year: %s", table.agg(F.min("birthyear")).first()[0])
    return table


def younger_riders_job(spark: SparkSession, data_dir: str, after: int = 2000) -> DataFrame:
    """Trips by riders born after ``after``, replacing the result table."""
    table = _replaced(spark, data_dir, "younger_riders", riders_born(_trips(spark, data_dir), after=after))
    _report("youngest rider birth year: %s", table.agg(F.max("birthyear")).first()[0])
    return table


def rides_per_bike_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rides_per_bike`` over the tables under ``data_dir``."""
    return _replaced(spark, data_dir, "rides_per_bike", rides_per_bike(_trips(spark, data_dir)))


def stations_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stations_per_city`` over the tables under ``data_dir``."""
    stations = read_table(spark, data_dir, "bike_stations")
    return _replaced(spark, data_dir, "stations_per_city", stations_per_city(stations))


def trip_duration_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``trip_duration_facts`` over the tables under ``data_dir``."""
    return _replaced(spark, data_dir, "trip_duration_facts", trip_duration_facts(_trips(spark, data_dir)))


_TRIP_COLS = ("trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name, "
              "to_station_id, to_station_name, usertype, gender, birthyear")

LOAD_TRIP_MONTH_SQL = f"""
SELECT {_TRIP_COLS}, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM bike_trips WHERE start_time >= TIMESTAMP '2018-06-01' AND start_time < TIMESTAMP '2018-07-01'
"""

BACKFILL_TRIP_MONTHS_SQL = f"""
SELECT {_TRIP_COLS}, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM bike_trips WHERE start_time >= TIMESTAMP '2018-01-01' AND start_time < TIMESTAMP '2019-01-01'
"""

STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM n JOIN d ON n.station_id = d.station_id JOIN a ON n.station_id = a.station_id
"""

OLDER_RIDERS_SQL = f"SELECT {_TRIP_COLS} FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945"
YOUNGER_RIDERS_SQL = f"SELECT {_TRIP_COLS} FROM bike_trips WHERE birthyear > 2000"
RIDES_PER_BIKE_SQL = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY bikeid"
STATIONS_PER_CITY_SQL = "SELECT city, count(city) AS stations FROM bike_stations GROUP BY city"
TRIP_DURATION_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       CAST(avg(tripduration) AS DOUBLE) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""
