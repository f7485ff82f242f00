"""Declared schemas of the raw inputs, as Spark DDL.

Reading with a declared schema avoids an inference pass over the data, keeps types
stable from run to run, and lets Parquet readers prune columns from the start.
"""

# Log events as they arrive in the daily JSON-lines files; file_name records the
# daily file a row came from.
LOG_EVENT_SCHEMA = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId INT, song STRING, status INT, ts BIGINT, userAgent STRING, "
    "userId STRING, file_name STRING"
)

# One song file (one JSON object per file) of the song catalogue.
SONG_FILE_SCHEMA = (
    "song_id STRING, num_songs INT, artist_id STRING, artist_latitude DOUBLE, "
    "artist_longitude DOUBLE, artist_location STRING, artist_name STRING, title STRING, "
    "duration DOUBLE, year INT, file_name STRING"
)

ARRIVALS_RAW_SCHEMA = (
    "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, i94port STRING, "
    "arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, i94bir DOUBLE, i94visa DOUBLE, "
    "count DOUBLE, dtadfile STRING, visapost STRING, occup STRING, entdepa STRING, entdepd STRING, "
    "entdepu STRING, matflag STRING, biryear DOUBLE, dtaddto STRING, gender STRING, insnum STRING, "
    "airline STRING, admnum DOUBLE, fltno STRING, visatype STRING"
)

TRIP_SCHEMA = (
    "trip_id BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, bikeid INT, "
    "tripduration DECIMAL(16,2), from_station_id BIGINT, from_station_name STRING, "
    "to_station_id BIGINT, to_station_name STRING, usertype STRING, gender STRING, birthyear INT"
)

TABLE_SCHEMAS = {
    "listen_events": LOG_EVENT_SCHEMA,
    "song_catalog": SONG_FILE_SCHEMA,
    "access_lines": "value STRING",
    "bike_trips": TRIP_SCHEMA,
    "bike_stations": (
        "id BIGINT, name STRING, city STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6), "
        "dpcapacity INT, online_date TIMESTAMP_NTZ"
    ),
    "arrivals": ARRIVALS_RAW_SCHEMA,
    "films": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, language STRING, "
        "original_language STRING, rental_duration SMALLINT, rental_rate DECIMAL(4,2), length SMALLINT, "
        "replacement_cost DECIMAL(5,2), rating STRING, special_features ARRAY<STRING>, category STRING, "
        "actors ARRAY<STRUCT<actor_id: INT, first_name: STRING, last_name: STRING>>"
    ),
    "stores": (
        "store_id BIGINT, manager_staff_id INT, manager_first_name STRING, manager_last_name STRING, "
        "address STRING, district STRING, city STRING, country STRING, postal_code STRING, phone STRING"
    ),
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    "renters": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "address STRING, address2 STRING, district STRING, city STRING, country STRING, "
        "postal_code STRING, phone STRING, activebool BOOLEAN, create_date DATE, active INT, "
        "last_update TIMESTAMP_NTZ"
    ),
    "rentals": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id INT, last_update TIMESTAMP_NTZ"
    ),
    "payments": (
        "payment_id BIGINT, customer_id BIGINT, staff_id INT, rental_id BIGINT, amount DECIMAL(5,2), "
        "payment_date TIMESTAMP_NTZ"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}
