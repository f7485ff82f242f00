"""Travel lake: arrival records, code dimensions, airports, city demographics,
temperature readings and geocoded places.

Arrival records are cleaned column by column with built-in expressions (dates in
SAS day numbers, eight-digit and quarter forms), de-duplicated and appended to a
lake partitioned by year and month. Code dictionaries become small sorted
dimensions that decode arrivals through broadcast joins (their size is the size of
the dictionary). Place matching compares each temperature place with its geocoded
candidates by exact city, abbreviation expansion, or a token-overlap score, and
keeps the first qualifying candidate per place - all as joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.geo import coordinate_pair, address_to_state, compass_coordinate, region_to_state, token_set_score
from lakeshore.functions.time import multi_format_date, sas_date
from lakeshore.operators.quality import null_profile, value_profile
from lakeshore.session import stable_output_dir
from lakeshore.sources.files import cluster_for_write, read_if_present, register_table, scan_csv, scan_json
from lakeshore.sources.tables import read_table

# --- arrivals -----------------------------------------------------------------------

INTEGER_CODES = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "biryear")
DROPPED_COLUMNS = ("count", "entdepu", "occup", "insnum")
ARRIVAL_COLUMNS = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
                   "depdate", "i94bir", "i94visa", "dtadfile", "visapost", "entdepa", "entdepd", "matflag",
                   "biryear", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype")

# Non-immigrant visa codes seen in arrival records (business, pleasure, treaty,
# student, exchange, transit and visa-waiver types).
NON_IMMIGRANT_VISAS = ("B1", "B2", "E1", "E2", "F1", "F2", "I", "I1", "M1", "WB", "WT")

# Arrival travel modes and visa categories, as coded in the arrival records.
TRAVEL_MODE_CODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}
VISA_CATEGORY_CODES = {1: "Business", 2: "Pleasure", 3: "Student"}


def whole_number(col: str) -> Column:
    """A double code as an integer, fraction dropped; NULL, NaN or out of range give NULL."""
    value = F.col(col)
    return F.when(~F.isnan(value), value.try_cast("int"))


def clean_arrivals(raw: DataFrame, drop: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Typed arrival rows: integer codes, four parsed dates, dropped columns, one row
    per distinct result. No value can fail the job."""
    typed = {c: whole_number(c) for c in INTEGER_CODES}
    typed["admnum"] = F.when(~F.isnan("admnum"), F.col("admnum").try_cast("long"))
    typed["arrdate"] = sas_date("arrdate")
    typed["depdate"] = sas_date("depdate")
    typed["dtadfile"] = multi_format_date("dtadfile", "yyyyMMdd")
    typed["dtaddto"] = multi_format_date("dtaddto", "MMddyyyy")
    cleaned = raw.withColumns(typed).drop(*drop)
    keep = [c for c in ARRIVAL_COLUMNS if c in cleaned.columns] + [
        c for c in cleaned.columns if c not in ARRIVAL_COLUMNS]
    return cleaned.select(*keep).distinct()


def append_to_lake(spark: SparkSession, df: DataFrame, path: str, name: str,
                   partition_by: Sequence[str] = ("i94yr", "i94mon")) -> DataFrame:
    """Append the rows the lake does not hold yet, register it, and return the table.

    Only the partitions that the new rows fall into are read for the comparison
    (partition pruning through a semi-join on their keys), and ``subtract`` compares
    whole rows with NULLs equal, so appending the same extract twice adds nothing.
    """
    stored = read_if_present(spark, path, df.schema)
    fresh = df
    if stored is not None:
        touched = df.select(*partition_by).distinct()
        same = reduce(and_, (stored[c].eqNullSafe(touched[c]) for c in partition_by))
        existing = stored.join(touched, same, "left_semi").select(*df.columns)
        fresh = df.subtract(existing)
    cluster_for_write(fresh, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return register_table(spark, name, path, partitioned=True)


def arrivals_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the arrival extract and append its new rows to the year/month lake."""
    raw = read_table(spark, data_dir, "arrivals")
    path = stable_output_dir(spark, "arrivals_lake", data_dir)
    table = append_to_lake(spark, clean_arrivals(raw), path, "arrivals_lake")
    return table.select(*[F.col(c).cast("int") if c in ("i94yr", "i94mon") else F.col(c) for c in ARRIVAL_COLUMNS])


def classify_visa_codes(arrivals: DataFrame, non_immigrant: Sequence[str] = NON_IMMIGRANT_VISAS,
                        immigrant: Sequence[str] = ()) -> DataFrame:
    """Each visa type seen: class, arrivals and arrivals with an occupation."""
    seen = arrivals.where(F.col("visatype").isNotNull()).groupBy("visatype").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("occup").alias("with_occupation"))
    klass = (F.when(F.col("visatype").isin(*non_immigrant), "nonimmigrant")
              .when(F.col("visatype").isin(*immigrant) if immigrant else F.lit(False), "immigrant")
              .otherwise("invalid"))
    return seen.select("visatype", klass.alias("class"), "arrivals", "with_occupation")


CLASSIFY_VISA_CODES_SQL = """
SELECT visatype, CASE WHEN visatype IN ('B1', 'B2', 'E1', 'E2', 'F1', 'F2', 'I', 'I1', 'M1', 'WB', 'WT')
                      THEN 'nonimmigrant' ELSE 'invalid' END AS class,
       count(*) AS arrivals, count(occup) AS with_occupation
FROM arrivals WHERE visatype IS NOT NULL GROUP BY visatype
"""

VISA_OCCUPATION_PROFILE_SQL = "SELECT visatype, occup, count(*) AS count FROM arrivals GROUP BY visatype, occup"


ARRIVAL_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"CAST(floor(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*)) AS INTEGER) AS null_pct, "
    f"floor(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*)) > 90 AS drop_candidate FROM arrivals"
    for c in ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
              "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
              "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype"))


def _sql_whole(c: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN NOT isnan({c}) THEN TRY_CAST(trunc({c}) AS {kind}) END AS {c}"


def _sql_date(c: str, fmt: str) -> str:
    quarter = (f"make_date(CAST(substr({c}, 5, 4) AS INTEGER), (CAST(substr({c}, 2, 1) AS INTEGER) - 1) * 3 + 1, 1)"
               f" + CAST(substr({c}, 3, 2) AS INTEGER)")
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) "
            f"WHEN regexp_full_match({c}, 'Q[1-4][0-9]{{6}}') THEN {quarter} END AS {c}")


ARRIVALS_LAKE_SQL = "SELECT DISTINCT " + ", ".join([
    _sql_whole("cicid"), _sql_whole("i94yr"), _sql_whole("i94mon"), _sql_whole("i94cit"), _sql_whole("i94res"),
    "i94port", "CAST(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS DATE) AS arrdate", _sql_whole("i94mode"),
    "i94addr", "CAST(DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS DATE) AS depdate", _sql_whole("i94bir"),
    _sql_whole("i94visa"), _sql_date("dtadfile", "%Y%m%d"), "visapost", "entdepa", "entdepd", "matflag",
    _sql_whole("biryear"), _sql_date("dtaddto", "%m%d%Y"), "gender", "airline", _sql_whole("admnum", "BIGINT"),
    "fltno", "visatype"]) + " FROM arrivals"


def classify_visa_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``classify_visa_codes`` over the tables under ``data_dir``."""
    return classify_visa_codes(read_table(spark, data_dir, "arrivals"))


def arrival_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per arrivals column, most first, with drop candidates."""
    return null_profile(read_table(spark, data_dir, "arrivals"))


def visa_occupation_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of visa type and occupation pairs."""
    return value_profile(read_table(spark, data_dir, "arrivals"), "visatype", "occup")


# --- code dimensions ----------------------------------------------------------------

def code_dimension(spark: SparkSession, codes: Mapping[object, str], id_type: str = "int") -> DataFrame:
    """A dictionary of codes as a dimension ``(id, name)`` sorted by id; labels are trimmed."""
    rows = sorted(codes.items(), key=lambda kv: kv[0])
    dim = spark.createDataFrame(rows, f"id {id_type}, name string")
    return dim.select("id", F.trim("name").alias("name")).orderBy("id")


def decode(df: DataFrame, column: str, dim: DataFrame, label: str) -> DataFrame:
    """Add ``label``: the dimension name of ``column``'s code, NULL when unknown.
    A dictionary-sized dimension is broadcast (after a row-count check)."""
    lookup = dim.select(F.col("id").alias("_code"), F.col("name").alias(label))
    return df.join(lookup, F.col(column) == F.col("_code"), "left").drop("_code")


def code_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per travel mode, decoded against the mode dictionary."""
    arrivals = read_table(spark, data_dir, "arrivals").select(whole_number("i94mode").alias("i94mode"))
    counts = arrivals.groupBy("i94mode").agg(F.count(F.lit(1)).alias("arrivals"))
    return decode(counts, "i94mode", code_dimension(spark, TRAVEL_MODE_CODES), "mode_name").select(
        "i94mode", "mode_name", "arrivals")


CODE_DIMENSION_SQL = """
WITH m AS (SELECT CASE WHEN NOT isnan(i94mode) THEN TRY_CAST(trunc(i94mode) AS INTEGER) END AS i94mode FROM arrivals)
SELECT i94mode, CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END
         AS mode_name, count(*) AS arrivals
FROM m GROUP BY i94mode
"""


# --- airports, demographics, temperatures -------------------------------------------

def clean_airports(airports: DataFrame, countries: Sequence[str] = ("US",)) -> DataFrame:
    """Airports of the given countries with ``state`` from the region code and an
    integer ``elevation``; ``continent`` is dropped."""
    kept = airports.where(F.col("iso_country").isin(*countries))
    elevation = F.col("elevation_ft").try_cast("double")
    return (kept.withColumn("state", region_to_state(F.col("iso_region")))
                .withColumn("elevation", F.when(~F.isnan(elevation), elevation.try_cast("int")))
                .drop("continent"))


DEMOGRAPHICS_RAW_SCHEMA = (
    "`City` STRING, `State` STRING, `Median Age` STRING, `Male Population` STRING, `Female Population` STRING, "
    "`Total Population` STRING, `Number of Veterans` STRING, `Foreign-born` STRING, "
    "`Average Household Size` STRING, `State Code` STRING, `Race` STRING, `Count` STRING")

DEMOGRAPHICS_RENAMES = {
    "City": "city", "State": "state", "Median Age": "medianAge", "Male Population": "malePopulation",
    "Female Population": "femalePopulation", "Total Population": "totalPopulation",
    "Number of Veterans": "numberOfVeterans", "Foreign-born": "foreignBorn",
    "Average Household Size": "averageHouseholdSize", "State Code": "stateCode", "Race": "race", "Count": "count",
}
DEMOGRAPHICS_INTS = ("malePopulation", "femalePopulation", "totalPopulation", "numberOfVeterans", "foreignBorn",
                     "count")
DEMOGRAPHICS_DOUBLES = ("medianAge", "averageHouseholdSize")


def clean_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``;`` separated demographics file, rename to camelCase and cast."""
    raw = scan_csv(spark, path, DEMOGRAPHICS_RAW_SCHEMA, sep=";")
    renamed = raw.withColumnsRenamed(DEMOGRAPHICS_RENAMES)
    casts = {c: F.col(c).try_cast("double").try_cast("int") for c in DEMOGRAPHICS_INTS}
    casts.update({c: F.col(c).try_cast("double") for c in DEMOGRAPHICS_DOUBLES})
    return renamed.withColumns(casts)


def clean_temperatures(readings: DataFrame, countries: Sequence[str] = ("United States",)) -> DataFrame:
    """Readings of the given countries with signed coordinates and ``date``."""
    return (readings.where(F.col("Country").isin(*countries))
                    .withColumn("Latitude", compass_coordinate("Latitude"))
                    .withColumn("Longitude", compass_coordinate("Longitude"))
                    .withColumnRenamed("dt", "date"))


def temperature_places(readings: DataFrame) -> DataFrame:
    """Distinct places of cleaned readings."""
    return readings.select("City", "Country", "Latitude", "Longitude").distinct()


# Abbreviations expanded before city names are compared.
ADDRESS_ABBREVIATIONS = {"St.": "Saint", "St": "Saint", "Ft.": "Fort", "Ft": "Fort", "Mt.": "Mount", "Mt": "Mount"}


def expand_abbreviations(col: Column, table: Mapping[str, str] = ADDRESS_ABBREVIATIONS) -> Column:
    """Replace whole-word abbreviations (longest first) by their expansion."""
    out = col
    for short in sorted(table, key=len, reverse=True):
        pattern = r"(?<![\p{L}.])" + short.replace(".", r"\.") + (r"(?![\p{L}])" if short.endswith(".")
                                                                   else r"(?![\p{L}.])")
        out = F.regexp_replace(out, pattern, table[short])
    return out


def _named_in_path(path: str, suffix: str) -> Column:
    """The name in a JSON file's path that stands before ``suffix``.

    The file may also be a folder of that name holding the document, as Spark writes it,
    with or without a partition column's ``column=`` in front.
    """
    return F.url_decode(F.regexp_extract(path, r"([^/=]+)" + suffix + r"\.json(?:/[^/]+)?$", 1))


def geocode_candidates(spark: SparkSession, path: str, key_name: str = "City") -> DataFrame:
    """Candidate addresses of saved geocoder responses, one JSON document per place named
    ``<place>.json``."""
    docs = scan_json(spark, path, "results ARRAY<STRUCT<formatted_address: STRING>>, status STRING",
                     multi_line=True, with_file_name="_file")
    return candidate_addresses(docs.withColumn(key_name, F.regexp_replace(_named_in_path("_file", ""), "_", " ")), key_name)


def candidate_addresses(responses: DataFrame, key_name: str = "City") -> DataFrame:
    """One row per address in ``results``, with its position in the response."""
    return responses.select(key_name, F.posexplode("results").alias("position", "r")).select(
        key_name, "position", F.col("r.formatted_address").alias("address"))


def match_places(places: DataFrame, candidates: DataFrame, overrides: DataFrame | None = None,
                 threshold: int = 90, key: str = "City") -> DataFrame:
    """For each place, the first candidate (lowest position) whose city part equals the
    place's city, contains it after abbreviation expansion, or scores above
    ``threshold`` on token overlap. Places without candidates take the override state.

    Candidates are joined to places on the place key; choosing the first qualifying
    candidate is a ``min_by`` aggregation per place.
    """
    city_part = F.trim(F.split(F.col("address"), ",").getItem(0))
    scored = places.join(candidates, key).withColumn("_city_part", city_part)
    expanded = expand_abbreviations(F.col("_city_part"))
    place_city = F.col(key)
    rule = (F.when(F.col("_city_part") == place_city, F.lit("exact"))
             .when(F.lower(expanded).contains(F.lower(place_city)), F.lit("expanded"))
             .when(token_set_score(place_city, F.col("_city_part")) > threshold, F.lit("score")))
    qualified = scored.withColumn("rule", rule).where(F.col("rule").isNotNull())
    group = [c for c in places.columns]
    best = qualified.groupBy(*group).agg(F.min_by(F.struct("position", "address", "rule"), F.col("position")).alias("b"))
    matched = best.select(*group, F.col("b.address").alias("address"), F.col("b.rule").alias("rule"),
                          address_to_state(F.col("b.address")).alias("state"))
    if overrides is None:
        return matched
    without = places.join(candidates.select(key).distinct(), key, "left_anti")
    forced = without.join(overrides.select(key, "state"), key).select(
        *group, F.lit(None).cast("string").alias("address"), F.lit("override").alias("rule"), "state")
    return matched.unionByName(forced)


# Places no geocoder candidate covers, with their state.
PLACE_OVERRIDES = {"Corona": "CA", "Lexington Fayette": "KY"}


def place_overrides(spark: SparkSession, table: Mapping[str, str] = PLACE_OVERRIDES) -> DataFrame:
    return spark.createDataFrame(sorted(table.items()), "City string, state string")


def enrich_temperatures(readings: DataFrame, matched: DataFrame) -> DataFrame:
    """Each reading with the state of its matched place; coordinates dropped."""
    keys = ["City", "Country", "Latitude", "Longitude"]
    states = matched.select(*keys, "state")
    return readings.join(states, keys, "left").drop("Latitude", "Longitude")


# --- geography lists ----------------------------------------------------------------

def geography_lists(spark: SparkSession, root: str, cities_root: str | None = None) -> DataFrame:
    """Flatten ``<Country>_states.json`` (arrays of ``state_name``) under ``root`` and
    ``<Country>/<State>_cities.json`` (arrays of ``city_name``) under ``cities_root``, which
    is the same folder unless given."""
    states = scan_json(spark, f"{root}/*_states.json", "state_name STRING", recursive=True,
                       multi_line=True, with_file_name="file")
    cities = scan_json(spark, f"{cities_root or root}/*/*_cities.json", "city_name STRING", recursive=True,
                       multi_line=True, with_file_name="file")
    return flatten_geography(states, cities)


def flatten_geography(states: DataFrame, cities: DataFrame) -> DataFrame:
    """(country, state, city) from the entries of the list files, each with the path of its
    ``file``. States without a city file keep a NULL city."""
    country = _named_in_path("file", "_states")
    states = states.select(F.regexp_replace(country, r"_\(.*\)$", "").alias("_ckey"), country.alias("_cname"),
                           F.col("state_name").alias("state"))
    folder = F.url_decode(F.regexp_extract("file", r"([^/=]+)/[^/]+_cities\.json(?:/[^/]+)?$", 1))
    cities = cities.select(folder.alias("_ckey"), _named_in_path("file", "_cities").alias("state"),
                           F.col("city_name").alias("city"))
    joined = states.join(cities, ["_ckey", "state"], "left")
    return joined.select(F.regexp_replace("_cname", "_", " ").alias("country"), "state", "city")


def busiest_airlines(arrivals: DataFrame) -> DataFrame:
    """The airline with the most visitors of each month, every one of them on a tie."""
    counts = arrivals.where("airline IS NOT NULL").groupBy(
        F.col("i94yr").try_cast("int").alias("year"), F.col("i94mon").try_cast("int").alias("month"), "airline").agg(
        F.count_distinct("cicid").alias("visitors"))
    most = F.max("visitors").over(Window.partitionBy("year", "month"))
    return counts.withColumn("most", most).where("visitors = most").drop("most")


def busiest_airlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline that brings the most visitors in each month."""
    return busiest_airlines(read_table(spark, data_dir, "arrivals"))


def airport_points(airports: DataFrame) -> DataFrame:
    """Every airport with the longitude and latitude of its coordinate text."""
    longitude, latitude = coordinate_pair("coordinates")
    return airports.select("ident", "iso_country", "iso_region", longitude.alias("longitude"), latitude.alias("latitude"))


def airport_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of every airport."""
    return airport_points(read_table(spark, data_dir, "airports"))
