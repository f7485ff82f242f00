"""Arrivals decoded with the supplied code lists, and what they say about places and people.

A code list entry names a ``dictionary`` (country, port or state), a ``code`` and its
``label``. When a code is listed twice, the entry with the largest ``code_id`` counts.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import sas_date
from lakeshore.plans.travel import TRAVEL_MODE_CODES, VISA_CATEGORY_CODES, whole_number
from lakeshore.sources.tables import read_table


def code_labels(codes: DataFrame, dictionary: str) -> DataFrame:
    """``code, label`` of one dictionary, each code once."""
    return codes.where(F.col("dictionary") == dictionary).groupBy("code").agg(F.max_by("label", "code_id").alias("label"))


def with_label(df: DataFrame, name: str, code: Column, labels: DataFrame) -> DataFrame:
    """Add the label of ``code`` as column ``name``; NULL when it is not listed."""
    return df.join(labels.select(F.col("code").alias("_code"), F.col("label").alias(name)), code == F.col("_code"), "left").drop("_code")


def decode_arrivals(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """All arrivals, repeated rows included, with the labels of six of their codes."""
    countries = code_labels(codes, "country")
    out = with_label(arrivals, "citizenship", whole_number("i94cit").cast("string"), countries)
    out = with_label(out, "residence", whole_number("i94res").cast("string"), countries)
    out = with_label(out, "port", F.col("i94port"), code_labels(codes, "port"))
    out = with_label(out, "state", F.col("i94addr"), code_labels(codes, "state"))
    for name, column, table in (("mode", "i94mode", TRAVEL_MODE_CODES), ("visa_category", "i94visa", VISA_CATEGORY_CODES)):
        labels = F.create_map(*map(F.lit, chain.from_iterable(table.items())))
        out = out.withColumn(name, F.try_element_at(labels, whole_number(column)))
    return out


def migration_by_country(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Travellers per country of residence, and how many of them left again, most first."""
    people = arrivals.select("cicid", "i94res", "depdate").dropDuplicates(["cicid"])
    left = F.when(~F.isnan("depdate"), F.col("depdate"))
    counts = people.groupBy(whole_number("i94res").alias("country_code")).agg(
        F.count("*").alias("arrivals"), F.count(left).alias("departures"))
    named = with_label(counts, "country", F.col("country_code").cast("string"), code_labels(codes, "country"))
    return named.select("country_code", "country", "arrivals", "departures").orderBy(F.desc("arrivals"), "country_code")


def arrival_statistics(arrivals: DataFrame) -> DataFrame:
    """How many people arrive per day, month and year, for every port, airport, visa type,
    gender and birth year. Periods without arrivals are left out."""
    people = arrivals.select("cicid", "arrdate", "i94port", "i94mode", "visatype", "gender", "biryear").dropDuplicates(["cicid"])
    values = {"port": F.col("i94port"), "airport": F.when(F.col("i94mode") == 1, F.col("i94port")), "visa_type": F.col("visatype"),
              "gender": F.col("gender"), "birth_year": whole_number("biryear").cast("string")}
    pairs = F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("value")) for k, v in values.items()])
    daily = people.select(sas_date("arrdate").alias("day"), F.inline(pairs)).where("value IS NOT NULL AND day IS NOT NULL").groupBy(
        "dimension", "value", "day").agg(F.count("*").alias("per_day"))
    # From here on there is at most one row per value and day.
    within = lambda unit: F.sum("per_day").over(Window.partitionBy("dimension", "value", F.trunc("day", unit)))
    counts = daily.withColumn("per_month", within("month")).withColumn("per_year", within("year"))
    extremes = [f(f"per_{p}").alias(f"{n}_per_{p}") for p in ("day", "month", "year") for n, f in (("min", F.min), ("max", F.max))]
    return counts.groupBy("dimension", "value").agg(
        F.avg("per_day").alias("mean_per_day"), F.median("per_day").alias("median_per_day"),
        F.stddev_samp("per_day").alias("stddev_per_day"), *extremes)


def arrival_codes_decoded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals with country, port, state, mode and visa category spelt out."""
    return decode_arrivals(read_table(spark, data_dir, "arrivals"), read_table(spark, data_dir, "arrival_codes"))


def migration_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries send the most travellers, and how many return."""
    return migration_by_country(read_table(spark, data_dir, "arrivals"), read_table(spark, data_dir, "arrival_codes"))


def arrival_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, spread and extremes of arrival counts per port, visa type and person group."""
    return arrival_statistics(read_table(spark, data_dir, "arrivals"))


MIGRATION_BY_COUNTRY_SQL = """
WITH people AS (
  SELECT cicid, any_value(CASE WHEN NOT isnan(i94res) THEN CAST(trunc(i94res) AS INTEGER) END) AS country_code,
         max(CASE WHEN NOT isnan(depdate) THEN 1 ELSE 0 END) AS gone
  FROM arrivals GROUP BY cicid),
labels AS (SELECT code, arg_max(label, code_id) AS label FROM arrival_codes WHERE dictionary = 'country' GROUP BY code)
SELECT country_code, any_value(label) AS country, count(*) AS arrivals, CAST(sum(gone) AS BIGINT) AS departures
FROM people LEFT JOIN labels ON CAST(country_code AS VARCHAR) = code GROUP BY country_code
"""
