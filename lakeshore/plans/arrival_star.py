"""The arrivals star: a fact per arrival and eight dimensions, checked before they are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import sas_date, time_parts
from lakeshore.operators.keys import with_unique_ids
from lakeshore.operators.quality import raise_on_failure, reference_checks, unique_checks
from lakeshore.plans.arrival_reports import code_labels
from lakeshore.plans.travel import TRAVEL_MODE_CODES, whole_number
from lakeshore.session import checkpoint_root, new_output_dir
from lakeshore.sources.files import register_table
from lakeshore.sources.tables import read_table

# Each key of the fact with the dimension and the column that it points at.
REFERENCES = (("arrival_date", "dim_arrival_date", "date"), ("departure_date", "dim_arrival_date", "date"),
              ("citizenship_key", "dim_country", "country_key"), ("residence_key", "dim_country", "country_key"),
              ("port_key", "dim_port", "port_key"), ("state_key", "dim_state", "state_key"), ("mode_key", "dim_mode", "mode_key"),
              ("visa_type_key", "dim_visa_type", "visa_type_key"), ("airline_key", "dim_airline", "airline_key"),
              ("person_key", "dim_person", "person_key"))


def used_values(fact: DataFrame, name: str, *columns: str) -> DataFrame:
    """The values of some columns of the fact, each once, as column ``name``."""
    values = fact.select(F.explode(F.array(*columns)).alias(name))
    return values.filter(F.col(name).isNotNull()).distinct()


def labelled(used: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Used and listed codes together; a code without a list entry has a NULL label."""
    return listed.select(F.col("code").alias(key), "label").join(used, key, "full")


def arrival_star(arrivals: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """``fact_arrival`` with a row per distinct ``cicid``, and its dimensions."""
    checkpoint_root(arrivals.sparkSession)
    people = arrivals.dropDuplicates(["cicid"]).withColumn("birth_year", F.when(~F.isnan("biryear"), F.col("biryear"))).checkpoint()
    persons = with_unique_ids(people.select("gender", "birth_year").distinct(), "person_key").checkpoint()
    same = people["gender"].eqNullSafe(persons["gender"]) & people["birth_year"].eqNullSafe(persons["birth_year"])
    fact = people.join(persons, same).select(
        "cicid", sas_date("arrdate").alias("arrival_date"), sas_date("depdate").alias("departure_date"),
        whole_number("i94cit").alias("citizenship_key"), whole_number("i94res").alias("residence_key"),
        F.col("i94port").alias("port_key"), F.col("i94addr").alias("state_key"), whole_number("i94mode").alias("mode_key"),
        F.col("visatype").alias("visa_type_key"), F.col("airline").alias("airline_key"), "person_key").checkpoint()
    countries = code_labels(codes.withColumn("code", F.when(F.col("code").rlike("^[0-9]+$"), F.col("code").try_cast("int")))
                            .filter("code IS NOT NULL"), "country")
    ports = labelled(used_values(fact, "port_key", "port_key"), code_labels(codes, "port"), "port_key")
    modes = fact.sparkSession.createDataFrame(list(TRAVEL_MODE_CODES.items()), "code int, label string")
    return {
        "fact_arrival": fact,
        "dim_arrival_date": used_values(fact, "date", "arrival_date", "departure_date").select("date", *time_parts("date")[1:]),
        "dim_country": labelled(used_values(fact, "country_key", "citizenship_key", "residence_key"), countries, "country_key"),
        "dim_port": ports.select("port_key", "label", *place_and_state(F.col("label"))),
        "dim_state": labelled(used_values(fact, "state_key", "state_key"), code_labels(codes, "state"), "state_key"),
        "dim_mode": labelled(used_values(fact, "mode_key", "mode_key"), modes, "mode_key"),
        "dim_visa_type": used_values(fact, "visa_type_key", "visa_type_key"),
        "dim_airline": used_values(fact, "airline_key", "airline_key"),
        "dim_person": persons,
    }


def place_and_state(label: Column) -> tuple[Column, Column]:
    """``PLACE, ST`` cut at its last comma; a label without a comma is a place without a state."""
    comma = label.contains(",")
    return (F.trim(F.regexp_replace(label, r",[^,]*\z", "")).alias("place"),
            F.when(comma, F.trim(F.substring_index(label, ",", -1))).alias("state"))


def publish_star(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write all tables to new folders, check them, and only then register them.

    A key of the fact that is missing from its dimension, or there twice, raises
    ``DataQualityError``; the tables published before stay as they are.
    """
    folder, stored = new_output_dir(spark, "arrival_star"), {}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    keys = sorted({(dimension, (column,)) for _, dimension, column in REFERENCES})
    raise_on_failure(unique_checks(stored, keys).union(
        reference_checks(stored, [("fact_arrival", key, dimension, column) for key, dimension, column in REFERENCES])))
    return {name: register_table(spark, name, f"{folder}/{name}") for name in tables}


def arrivals_star_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and publish the arrivals star; return its fact."""
    star = arrival_star(read_table(spark, data_dir, "arrivals"), read_table(spark, data_dir, "arrival_codes"))
    return publish_star(spark, star)["fact_arrival"]


ARRIVALS_STAR_FACT_SQL = """
SELECT cicid, any_value(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER))::DATE AS arrival_date,
       any_value(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER))::DATE AS departure_date,
       any_value(CAST(trunc(i94cit) AS INTEGER)) AS citizenship_key, any_value(CAST(trunc(i94res) AS INTEGER)) AS residence_key,
       any_value(i94port) AS port_key, any_value(i94addr) AS state_key, any_value(CAST(trunc(i94mode) AS INTEGER)) AS mode_key,
       any_value(visatype) AS visa_type_key, any_value(airline) AS airline_key
FROM arrivals GROUP BY cicid
"""
