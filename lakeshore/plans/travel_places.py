"""Which places, codes and stays the arrival records speak of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import multi_format_date, sas_date
from lakeshore.operators.loading import replace_table
from lakeshore.plans.arrival_reports import code_labels
from lakeshore.plans.travel import whole_number
from lakeshore.session import stable_output_dir
from lakeshore.sources.tables import read_table

# The coded columns of arrivals, each with the dictionary that should explain it.
CODED = {"i94cit": "country", "i94res": "country", "i94port": "port", "i94addr": "state"}


def arrival_code_usage(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Listed and used codes side by side: ``field, code, label, listed, arrivals``."""
    people = arrivals.select("cicid", *CODED).dropDuplicates(["cicid"])
    values = {c: whole_number(c).cast("string") if d == "country" else F.col(c) for c, d in CODED.items()}
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), v.alias("code")) for c, v in values.items()])
    used = people.select(F.inline(pairs)).filter("code IS NOT NULL").groupBy("field", "code").agg(F.count("*").alias("arrivals"))
    fields = F.create_map(*[F.lit(x) for d in ("country", "port", "state") for x in (d, ",".join(c for c in CODED if CODED[c] == d))])
    labels = codes.filter(F.col("dictionary").isin(*CODED.values())).groupBy("dictionary", "code").agg(
        F.max_by("label", "code_id").alias("label"))
    listed = labels.select(F.explode(F.split(fields[F.col("dictionary")], ",")).alias("field"), "code", "label", F.lit(True).alias("listed"))
    return listed.join(used, ["field", "code"], "full").select(
        "field", "code", "label", F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


def overstays(arrivals: DataFrame) -> DataFrame:
    """Per country of residence and visa type: stays with an end, and departures after it.

    The end is the date to which a traveller was admitted; arrivals without one are left out.
    """
    people = arrivals.select("cicid", "i94res", "visatype", "dtaddto", "depdate").dropDuplicates(["cicid"])
    stays = people.select(whole_number("i94res").alias("country_code"), F.col("visatype").alias("visa_type"),
                          multi_format_date("dtaddto", "MMddyyyy").alias("until"), sas_date("depdate").alias("departed")).filter("until IS NOT NULL")
    late = F.when(F.col("departed") > F.col("until"), F.datediff("departed", "until"))
    return stays.groupBy("country_code", "visa_type").agg(
        F.count("*").alias("limited_stays"), F.count(late).alias("overstays"),
        F.count_if(F.col("departed").isNull()).alias("not_departed"), F.max(late).alias("longest_overstay"))


def city_name(text: Column) -> Column:
    """Upper case, single blanks, none outside; NULL for a blank name."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(text), r"\s+", " ")), F.lit(""))


def geography_dimension(codes: DataFrame, airports: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The cities of every listed state, with the number of their ports, airports and arrivals.

    A state without a known city keeps one row with a NULL city.
    """
    people = arrivals.select("cicid", "i94port").dropDuplicates(["cicid"]).groupBy(F.col("i94port").alias("code")).agg(F.count("*").alias("arrivals"))
    ports = code_labels(codes, "port").filter(F.col("label").contains(",")).join(people, "code", "left").select(
        F.regexp_replace(F.substring_index("label", ",", -1), r"^\s+|\s+$", "").alias("state_code"),
        city_name(F.regexp_replace("label", r",[^,]*\z", "")).alias("city"),
        F.lit(1).alias("ports"), F.lit(0).alias("airports"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"))
    fields = airports.filter((F.col("iso_country") == "US") & F.col("iso_region").startswith("US-")).select(
        F.expr("substring(iso_region, 4)").alias("state_code"), city_name(F.col("municipality")).alias("city"),
        F.lit(0).alias("ports"), F.lit(1).alias("airports"), F.lit(0).cast("long").alias("arrivals"))
    places = ports.union(fields).filter("city IS NOT NULL").groupBy("state_code", "city").agg(
        *[F.sum(c).alias(c) for c in ("ports", "airports", "arrivals")])
    states = code_labels(codes, "state").select(F.col("code").alias("state_code"), F.col("label").alias("state_name"))
    return places.join(states, "state_code", "right").select(
        "state_code", "state_name", "city", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ports", "airports", "arrivals")])


def arrival_code_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_code_usage(read_table(spark, data_dir, "arrivals"), read_table(spark, data_dir, "arrival_codes"))


def overstays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstays(read_table(spark, data_dir, "arrivals"))


def geography_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geography dimension, replacing its earlier version, and return it."""
    places = geography_dimension(*(read_table(spark, data_dir, t) for t in ("arrival_codes", "airports", "arrivals")))
    return replace_table(spark, places, "dim_geography", stable_output_dir(spark, "dim_geography", data_dir))


ARRIVAL_CODE_USAGE_SQL = """
WITH people AS (SELECT DISTINCT ON (cicid) cicid, i94cit, i94res, i94port, i94addr FROM arrivals),
used AS (
  SELECT field, code, count(*) AS arrivals FROM (
    SELECT 'i94cit' AS field, CASE WHEN NOT isnan(i94cit) THEN CAST(CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) END AS code FROM people
    UNION ALL SELECT 'i94res', CASE WHEN NOT isnan(i94res) THEN CAST(CAST(trunc(i94res) AS INTEGER) AS VARCHAR) END FROM people
    UNION ALL SELECT 'i94port', i94port FROM people UNION ALL SELECT 'i94addr', i94addr FROM people)
  WHERE code IS NOT NULL GROUP BY ALL),
fields(field, dictionary) AS (VALUES ('i94cit', 'country'), ('i94res', 'country'), ('i94port', 'port'), ('i94addr', 'state')),
listed AS (SELECT field, code, arg_max(label, code_id) AS label FROM arrival_codes JOIN fields USING (dictionary) GROUP BY ALL)
SELECT field, code, label, listed.field IS NOT NULL AS listed, coalesce(arrivals, 0) AS arrivals
FROM listed FULL JOIN used USING (field, code)
"""

OVERSTAYS_SQL = """
WITH stays AS (
  SELECT DISTINCT ON (cicid) cicid, visatype AS visa_type,
         CASE WHEN NOT isnan(i94res) THEN CAST(trunc(i94res) AS INTEGER) END AS country_code,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE)
              WHEN regexp_full_match(dtaddto, 'Q[1-4][0-9]{6}') THEN
                make_date(CAST(substr(dtaddto, 5, 4) AS INTEGER), CAST(substr(dtaddto, 2, 1) AS INTEGER) * 3 - 2, 1)
                + CAST(substr(dtaddto, 3, 2) AS INTEGER) END AS until,
         CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS departed
  FROM arrivals)
SELECT country_code, visa_type, count(*) AS limited_stays, count(*) FILTER (WHERE departed > until) AS overstays,
       count(*) FILTER (WHERE departed IS NULL) AS not_departed,
       CAST(max(date_diff('day', CAST(until AS DATE), CAST(departed AS DATE))) FILTER (WHERE departed > until) AS INTEGER) AS longest_overstay
FROM stays WHERE until IS NOT NULL GROUP BY country_code, visa_type
"""

GEOGRAPHY_DIMENSION_SQL = """
WITH labels AS (SELECT dictionary, code, arg_max(label, code_id) AS label FROM arrival_codes GROUP BY ALL),
people AS (SELECT i94port AS code, count(DISTINCT cicid) AS arrivals FROM arrivals GROUP BY ALL),
places AS (
  SELECT trim(regexp_extract(label, ',([^,]*)$', 1)) AS state_code, regexp_replace(label, ',[^,]*$', '') AS city,
         1 AS ports, 0 AS airports, coalesce(arrivals, 0) AS arrivals
  FROM labels LEFT JOIN people USING (code) WHERE dictionary = 'port' AND contains(label, ',')
  UNION ALL SELECT substr(iso_region, 4), municipality, 0, 1, 0 FROM airports WHERE iso_country = 'US' AND iso_region LIKE 'US-%'),
cities AS (
  SELECT state_code, trim(regexp_replace(upper(city), '\\s+', ' ', 'g')) AS city, sum(ports) AS ports, sum(airports) AS airports,
         sum(arrivals) AS arrivals FROM places WHERE trim(city) <> '' GROUP BY ALL)
SELECT code AS state_code, label AS state_name, city, CAST(coalesce(ports, 0) AS BIGINT) AS ports,
       CAST(coalesce(airports, 0) AS BIGINT) AS airports, CAST(coalesce(arrivals, 0) AS BIGINT) AS arrivals
FROM labels LEFT JOIN cities ON state_code = code WHERE dictionary = 'state'
"""
