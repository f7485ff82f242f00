"""Column functions on known cases, file round trips and malformed-input handling."""

import csv
import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.geo import address_to_state, compass_coordinate, region_to_state
from lakeshore.plans import travel, trips, weblogs
from lakeshore.plans.listening import CONSOLIDATED_SCHEMA, consolidate_event_files
from lakeshore.sources.files import read_large_quoted_csv, read_quoted_csv, write_parquet, write_quoted_csv


def test_coordinates_and_states(spark):
    df = spark.createDataFrame([("32.95N", "US-DC", "Nogales, AZ 85621, USA"),
                                ("117.77W", "PR-U-A", "Washington, USA"),
                                ("bad", "US-U-A", "Nowhere")], "c string, r string, a string")
    out = [tuple(r) for r in df.select(compass_coordinate("c"), region_to_state("r"), address_to_state("a")).collect()]
    assert out == [(32.95, "DC", "AZ"), (-117.77, "PR", "DC"), (None, None, None)]


def test_place_matching_rules(spark):
    places = spark.createDataFrame([("Saint Louis",), ("Lexington Fayette",), ("Corona",)], "City string")
    candidates = spark.createDataFrame([("Saint Louis", 0, "Elsewhere, ZZ, USA"), ("Saint Louis", 1, "St. Louis, MO, USA"),
                                        ("Lexington Fayette", 0, "Lexington, KY, USA")],
                                       "City string, position int, address string")
    out = {r.City: (r.state, r.rule) for r in
           travel.match_places(places, candidates, travel.place_overrides(spark)).collect()}
    assert out == {"Saint Louis": ("MO", "expanded"), "Lexington Fayette": ("KY", "score"),
                   "Corona": ("CA", "override")}


def test_quoted_csv_round_trip(spark):
    # Made-up rows with quotes, commas, blanks, NULLs, texts like the NULL mark, line breaks,
    # edge spaces and non-Latin text.
    rows = [('Say "hi", ok', "Zoë", None, 1, " Lee ", 2.5, "free", "Ré, CO", 7, "曲", "26"),
            ("", "", "M", None, "x", None, "paid", None, 8, "  song  ", ""),
            ("\\N", "\\\\N", "N", 2, "a\nb", 1.0, "\\N ", "\\", 9, "x\\N", None)]
    df = spark.createDataFrame(rows, CONSOLIDATED_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-")
    write_quoted_csv(df, path, single_file=True)
    back = read_quoted_csv(spark, path, CONSOLIDATED_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(p, encoding="utf-8").read() for p in __import__("glob").glob(f"{path}/part-*.csv"))
    assert text.splitlines()[0].startswith('"artist","firstName"')
    assert len(__import__("glob").glob(f"{path}/part-*.csv")) == 1


@pytest.mark.parametrize("breaks", [False, True])
def test_one_csv_file_is_written_and_read_by_many_tasks(spark, breaks):
    # Made-up texts; with breaks, some records span several lines and blocks of the file.
    rows = [(i, f'"{i}", \\N' + ("\n\n\"x\"\r\nabc," * (i % 5) if breaks and i % 3 == 0 else ""), "\\N" if i % 2 else None)
            for i in range(400)]
    schema = "id INT, a STRING, b STRING"
    path = tempfile.mkdtemp(prefix="csv-")
    write_quoted_csv(spark.createDataFrame(rows, schema).repartition(5), path, single_file=True)
    [name] = glob.glob(f"{path}/part-*.csv")
    with open(name, encoding="utf-8", newline="") as file:
        stored = list(csv.reader(file))
    assert stored[0] == ["id", "a", "b"] and sorted(int(r[0]) for r in stored[1:]) == list(range(400))
    assert {int(r[0]): r[1] for r in stored[1:]} == {r[0]: r[1] for r in rows}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        back = read_large_quoted_csv(spark, path, schema)
        assert sorted(map(tuple, back.collect())) == rows
        assert back.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_many_small_folders_are_written_by_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="lake-")
    rows = spark.range(300).selectExpr("id", "id % 2 AS year", "CONCAT('A', id % 150) AS artist_id")
    write_parquet(rows, path, partition_by=("year", "artist_id"), many_folders=True)
    files = glob.glob(f"{path}/year=*/artist_id=*/part-*.parquet")
    assert len(files) == 150  # one file for each folder
    tasks = {name.rsplit("/", 1)[1].split("-")[1] for name in files}
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.parquet(path).count() == 300


def test_consolidated_events_keep_only_rows_with_an_artist(spark, sf_small):
    from lakeshore.sources.tables import read_table

    events = read_table(spark, sf_small, "listen_events")
    out = consolidate_event_files(spark, events, tempfile.mkdtemp(prefix="ev-"))
    expected = events.where("artist IS NOT NULL AND artist <> ''").select(*out.columns)
    assert out.exceptAll(expected).isEmpty() and expected.exceptAll(out).isEmpty()


def test_malformed_log_lines_are_flagged(spark):
    # Made-up log lines: two good ones, then truncated, empty, unquoted and trailing-junk lines.
    lines = ['h1 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 123',
             'h2 - bob [01/Jul/1995:00:00:02 -0400] "POST /b" 304 -',
             'h3 - - [01/Jul/1995:00:0', '', 'h4 - - [01/Jul/1995:00:00:03 -0400] GET /c HTTP/1.0" 200 1',
             'h5 - - [31/Feb/1995:00:00:03 -0400] "GET /d HTTP/1.0" 200 12ab trailing', None]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    out = weblogs.parse_access_log(df).collect()
    assert [r.parsed for r in out] == [True, True, False, False, False, True, False]
    assert out[0].time == dt.datetime(1995, 7, 1, 4, 0, 1) and out[0].size == 123 and out[0].protocol == "HTTP/1.0"
    assert out[1].protocol is None and out[1].size == 0 and out[1].client_user == "bob"
    assert out[5].time is None and out[5].size is None and out[5].status == 200
    top = weblogs.largest_responses(df).collect()
    assert [r.host for r in top] == ["h1"]


def test_month_load_rerun_is_idempotent_and_leaves_other_months(spark, sf_mid):
    from lakeshore.sources.tables import read_table

    raw = read_table(spark, sf_mid, "bike_trips")
    path = tempfile.mkdtemp(prefix="trips-") + "/t"
    june = trips.load_months(spark, raw, path, "2018-06", "2018-06").count()
    trips.load_months(spark, raw, path, "2018-07", "2018-07")
    again = trips.load_months(spark, raw, path, "2018-06", "2018-06").count()
    stored = spark.read.parquet(path)
    assert june == again == stored.where("month = 6").count()
    assert stored.where("month = 7").count() == raw.where(F.month("start_time") == 7).count()
    assert sorted(r.month for r in stored.select("month").distinct().collect()) == [6, 7]


def test_json_files_in_nested_folders_with_byte_order_mark(spark):
    import os

    from lakeshore.sources.files import scan_json, scan_text

    root = tempfile.mkdtemp(prefix="json-")
    os.makedirs(f"{root}/2018/11")
    # Made-up daily log files; the first starts with a byte-order mark.
    with open(f"{root}/2018/11/2018-11-01-events.json", "w", encoding="utf-8-sig") as fh:
        fh.write('{"userId": "7", "ts": 1}\n{"userId": "8", "ts": 2}\n')
    with open(f"{root}/2018/11/2018-11-02-events.json", "w") as fh:
        fh.write('{"userId": "9", "ts": 3, "extra": true}\n')
    df = scan_json(spark, root, "userId string, ts long", with_file_name="file_name")
    rows = sorted((r.userId, r.ts, r.file_name.rsplit("/", 1)[1]) for r in df.collect())
    assert rows == [("7", 1, "2018-11-01-events.json"), ("8", 2, "2018-11-01-events.json"),
                    ("9", 3, "2018-11-02-events.json")]
    assert scan_text(spark, f"{root}/2018/11/2018-11-02-events.json").count() == 1


def test_station_without_arrivals_drops_out_and_two_names_share_counts(spark):
    # Made-up trips: station 1 has two names, station 3 is never an arrival point.
    trips_df = spark.createDataFrame(
        [(1, "Main St", 2), (1, "Main Street", 2), (2, "Oak Ave", 1), (3, "Elm Rd", 1)],
        "from_station_id long, from_station_name string, to_station_id long")
    out = sorted(map(tuple, trips.station_traffic(trips_df).collect()))
    assert out == [(1, "Main St", 2, 2), (1, "Main Street", 2, 2), (2, "Oak Ave", 1, 2)]
