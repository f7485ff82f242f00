"""Web requests grouped into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.weblogs import requests
from lakeshore.sources.tables import read_table


def host_visits(lines: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """A row per visit of a host: first and last request, and its requests, errors and bytes.

    A visit ends when more than ``pause_minutes`` pass without a request. Requests of one
    second are added up before they are moved, so a busy host has at most one row a second.
    """
    seconds = requests(lines).filter("time IS NOT NULL").groupBy("host", "time").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes"))
    # Log times are whole seconds; half a second more keeps a pause of exactly the limit in the visit.
    visit = F.session_window("time", f"{pause_minutes * 60_000 + 500} milliseconds")
    return seconds.groupBy("host", visit.alias("visit")).agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at"), *[F.sum(c).alias(c) for c in ("requests", "errors", "bytes")]).drop("visit")


def host_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_visits(read_table(spark, data_dir, "access_lines"))


HOST_VISITS_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(value, '^(\S+) \S+ \S+ \[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "\S+ \S+\s*\S*" (\d{3}) (\S+)',
                        ['host', 'moment', 'status', 'size']) AS p FROM access_lines),
typed AS (
  SELECT p.host AS host, try_strptime(p.moment, '%d/%b/%Y:%H:%M:%S %z') AS moment, try_cast(p.status AS INTEGER) AS status,
         CASE WHEN regexp_full_match(p.size, '[0-9]+') THEN coalesce(try_cast(p.size AS BIGINT), 0) ELSE 0 END AS size FROM parts WHERE p.host <> ''),
marked AS (SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 30 MINUTE, true) AS fresh FROM typed WHERE moment IS NOT NULL
           WINDOW w AS (PARTITION BY host ORDER BY moment)),
visits AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY host ORDER BY moment) AS visit FROM marked)
SELECT host, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(sum(size) AS BIGINT) AS bytes
FROM visits GROUP BY host, visit
"""
