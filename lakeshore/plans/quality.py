"""Load summaries and data-quality reports over the loaded tables.

Each report is a small DataFrame with one row per rule. The default rule lists below
describe the project's tables; callers pass their own lists for other tables.
``raise_on_failure`` (in ``lakeshore.operators.quality``) is the gate a load calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import quality as q
from lakeshore.sources.tables import load_tables

LOADED_TABLES = ("listen_events", "song_catalog", "access_lines", "bike_trips", "bike_stations", "arrivals",
                 "films", "stores", "inventory", "renters", "rentals", "payments")

# Required columns, as (table, column).
REQUIRED_COLUMNS = (
    ("listen_events", "userId"), ("listen_events", "ts"), ("listen_events", "sessionId"),
    ("song_catalog", "song_id"), ("song_catalog", "title"),
    ("rentals", "rental_date"), ("rentals", "inventory_id"), ("rentals", "customer_id"),
    ("payments", "amount"), ("payments", "customer_id"),
    ("bike_trips", "start_time"), ("arrivals", "cicid"),
)

# Declared keys, as (table, key columns).
DECLARED_KEYS = (
    ("song_catalog", ("song_id",)), ("listen_events", ("sessionId", "itemInSession")),
    ("rentals", ("rental_id",)), ("payments", ("payment_id",)), ("renters", ("customer_id",)),
    ("bike_trips", ("trip_id",)), ("arrivals", ("cicid",)), ("films", ("film_id",)),
    ("inventory", ("inventory_id",)), ("bike_stations", ("id",)),
)

# References, as (child table, child column, parent table, parent column).
REFERENCES = (
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("rentals", "customer_id", "renters", "customer_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("payments", "customer_id", "renters", "customer_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("renters", "store_id", "stores", "store_id"),
    ("bike_trips", "from_station_id", "bike_stations", "id"),
    ("bike_trips", "to_station_id", "bike_stations", "id"),
)

# Allowed film ratings and listening levels.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
USER_LEVELS = ("free", "paid")
# Arrival travel modes: air, sea, land, not reported.
TRAVEL_MODES = (1.0, 2.0, 3.0, 9.0)


def domain_rules():
    """Allowed sets, ranges and the whole-number rule, as (name, table, column, predicate)."""
    return (
        ("rating", "films", "rating", F.col("rating").isin(*FILM_RATINGS)),
        ("release_year", "films", "release_year", F.col("release_year").between(1901, 2155)),
        ("level", "listen_events", "level", F.col("level").isin(*USER_LEVELS)),
        ("i94mode", "arrivals", "i94mode", F.col("i94mode").isin(*TRAVEL_MODES)),
        ("i94bir", "arrivals", "i94bir", ~F.isnan("i94bir") & ((F.col("i94bir") % 1) == 0)),
        ("birthyear", "bike_trips", "birthyear", F.col("birthyear").between(1901, 2018)),
        ("amount", "payments", "amount", F.col("amount") >= 0),
    )


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every loaded table."""
    return q.table_counts(load_tables(spark, data_dir, *LOADED_TABLES))


def not_null_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in the required columns, one check per column."""
    tables = load_tables(spark, data_dir, *{t for t, _ in REQUIRED_COLUMNS})
    return q.not_null_checks(tables, REQUIRED_COLUMNS)


def duplicate_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the declared keys, one check per key."""
    tables = load_tables(spark, data_dir, *{t for t, _ in DECLARED_KEYS})
    return q.unique_checks(tables, DECLARED_KEYS)


def orphan_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """References with no parent row, one check per reference."""
    names = {t for r in REFERENCES for t in (r[0], r[2])}
    return q.reference_checks(load_tables(spark, data_dir, *names), REFERENCES)


def domain_violation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside allowed sets, ranges or the whole-number rule."""
    rules = domain_rules()
    return q.domain_checks(load_tables(spark, data_dir, *{r[1] for r in rules}), rules)


def schema_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every loaded table with position and type."""
    return q.schema_rows(spark, load_tables(spark, data_dir, *LOADED_TABLES))


def _union_sql(parts):
    return "\nUNION ALL\n".join(parts)


TABLE_ROW_COUNTS_SQL = _union_sql(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LOADED_TABLES)

NOT_NULL_REPORT_SQL = _union_sql(
    f"SELECT 'not_null:{t}.{c}' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) AS observed, 0 AS expected, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}" for t, c in REQUIRED_COLUMNS)

DUPLICATE_KEY_REPORT_SQL = _union_sql(
    f"SELECT 'unique:{t}({','.join(k)})' AS \"check\", count(*) AS observed, 0 AS expected, count(*) = 0 AS passed "
    f"FROM (SELECT {', '.join(k)} FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1)" for t, k in DECLARED_KEYS)

ORPHAN_REPORT_SQL = _union_sql(
    f"SELECT 'references:{ct}.{cc}->{pt}.{pc}' AS \"check\", count(*) AS observed, 0 AS expected, "
    f"count(*) = 0 AS passed FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})" for ct, cc, pt, pc in REFERENCES)

_DOMAIN_PREDICATES_SQL = (
    ("rating", "films", "rating", "rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17')"),
    ("release_year", "films", "release_year", "release_year BETWEEN 1901 AND 2155"),
    ("level", "listen_events", "level", "level IN ('free', 'paid')"),
    ("i94mode", "arrivals", "i94mode", "i94mode IN (1, 2, 3, 9)"),
    ("i94bir", "arrivals", "i94bir", "NOT isnan(i94bir) AND i94bir = floor(i94bir)"),
    ("birthyear", "bike_trips", "birthyear", "birthyear BETWEEN 1901 AND 2018"),
    ("amount", "payments", "amount", "amount >= 0"),
)

DOMAIN_VIOLATION_REPORT_SQL = _union_sql(
    f"SELECT 'domain:{n}' AS \"check\", count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({p})) AS observed, "
    f"0 AS expected, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({p})) = 0 AS passed FROM {t}"
    for n, t, c, p in _DOMAIN_PREDICATES_SQL)
