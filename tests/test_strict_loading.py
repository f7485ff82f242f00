"""Loads that must keep every value, or stop."""

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeshore.functions.geo import common_subsequence, token_set_score
from lakeshore.operators.quality import DataQualityError
from lakeshore.plans import arrival_star, film_documents, listening_history, travel, trip_files
from lakeshore.sources.schemas import TABLE_SCHEMAS, TRIP_SCHEMA
from lakeshore.sources.staging import stage_csv
from lakeshore.sources.tables import read_table


def gzip_files(texts):
    folder = tempfile.mkdtemp(prefix="files-")
    for i, text in enumerate(texts):
        with gzip.open(os.path.join(folder, f"part-{i}.csv.gz"), "wt", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_header_lines_are_skipped_in_every_file(spark):
    # Made-up rows; texts hold the delimiter, quotes, line breaks and the NULL mark itself.
    folder = gzip_files(["first;line\nid;note;price\n1;\"a;\"\"b\"\"\nc\";2.50\n2;\\N;\\N\n", "x\ny\n3;\"\";1\n4;\"\\\\N\";0\n", "x\ny\n"])
    found = stage_csv(spark, folder, "id int, note string, price decimal(5,2)", sep=";", header_lines=2)
    assert sorted(map(tuple, found.collect())) == [
        (1, 'a;"b"\nc', Decimal("2.50")), (2, None, None), (3, "", Decimal("1.00")), (4, "\\N", Decimal("0.00"))]


def test_values_that_do_not_fit_stop_the_load(spark):
    folder = gzip_files(["id\n1\ntwelve\n"])
    with pytest.raises(PySparkException, match="twelve"):
        stage_csv(spark, folder, "id int").collect()


def test_trip_table_keeps_its_rows_when_a_load_fails(spark):
    trip = "7;2018-01-01 10:00:00.000001;2018-01-01 11:00:00;5;3600.00;1;\"A;B\";2;C;\\N;\"\";1990"
    good, bad = gzip_files([f"h\n{trip}\n"]), gzip_files([f"h\n{trip.replace('3600.00', 'long')}\n"])
    for _ in range(2):
        (row,) = trip_files.load_trip_files(spark, good, sep=";").collect()
        assert row.start_time == dt.datetime(2018, 1, 1, 10, 0, 0, 1) and row.from_station_name == "A;B"
        assert row.usertype is None and row.gender == ""
    with pytest.raises((PySparkException, Py4JJavaError), match="long"):
        trip_files.load_trip_files(spark, bad, sep=";")
    assert spark.table("staged_trips").count() == 1 and len(TRIP_SCHEMA.split(",")) >= 12


def test_strict_staging_names_the_bad_user(spark, sf_small):
    events = read_table(spark, sf_small, "listen_events").limit(1)
    ids = {"26": 26, "+7": 7, " \t": None, "": None, "1.0": None, "99999999999": None, " 5": None}
    for text, number in ids.items():
        rows = events.withColumn("userId", F.lit(text))
        assert listening_history.staged_events(rows).first().userId == number
        if number is None and text.strip():
            with pytest.raises(PySparkException, match=text.replace(".", r"\.")):
                listening_history.staged_events(rows, strict=True).collect()
        else:
            assert listening_history.staged_events(rows, strict=True).first().userId == number


def test_star_with_a_broken_key_is_not_published(spark, sf_small):
    star = arrival_star.arrival_star(read_table(spark, sf_small, "arrivals"), read_table(spark, sf_small, "arrival_codes"))
    published = arrival_star.publish_star(spark, star)
    assert {len(t.columns) > 0 and t.isEmpty() for t in published.values()} == {False}
    assert {r.code for r in spark.table("dim_mode").select(F.col("mode_key").alias("code")).collect()} >= {1, 2, 3, 9}
    assert spark.table("dim_port").filter("label LIKE '%, %' AND (state IS NULL OR place LIKE '%,')").isEmpty()
    ports = spark.table("dim_port").count()
    used = star["fact_arrival"].first().port_key
    for dim_port in (star["dim_port"].filter(F.col("port_key") != used), star["dim_port"].union(star["dim_port"].limit(1))):
        with pytest.raises(DataQualityError, match="port_key"):
            arrival_star.publish_star(spark, star | {"dim_port": dim_port})
        assert spark.table("dim_port").count() == ports


def test_film_tables_keep_lists_as_they_are(spark):
    films = spark.createDataFrame([
        {"film_id": 1, "title": "A\n\"b\"", "special_features": ["x", "x", None],
         "actors": [{"actor_id": 2, "first_name": "", "last_name": None}, None, {"actor_id": 2, "first_name": "", "last_name": None}]},
        {"film_id": 2, "title": "é\\", "actors": []}, {"film_id": 3}], TABLE_SCHEMAS["films"])
    folder = tempfile.mkdtemp(prefix="films-") + "/json"
    films.write.option("ignoreNullFields", "false").json(folder)
    for _ in range(2):
        cast = film_documents.load_film_documents(spark, folder).collect()
        assert sorted(map(tuple, cast), key=lambda r: r[1]) == [(1, 1, 2, "", None), (1, 2, None, None, None), (1, 3, 2, "", None)]
    assert spark.table("film").count() == 3 and spark.table("film_actor").count() == 1 and spark.table("film_feature").count() == 2
    with open(f"{tempfile.mkdtemp(prefix='films-')}/bad.json", "w") as out:
        out.write('{"film_id": "one"}\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        film_documents.load_film_documents(spark, out.name)
    assert spark.table("film").count() == 3


def test_names_the_catalogue_does_not_know(spark):
    events = spark.createDataFrame([("NextSong", a, s) for a, s in [
        ("Abc", "One"), ("ABC!", "one"), ("abc", "Two"), ("New", "One"), ("?", "?"), ("?", "?"), (None, "One")]], "page string, artist string, song string")
    songs = spark.createDataFrame([("S2", "A1", "Abc", "One"), ("S1", "A2", "Abc ", "One."), ("S3", "A0", "abc", "Three"), ("S4", "A9", "!", "!")],
                                  "song_id string, artist_id string, artist_name string, title string")
    found = listening_history.catalog_name_anomalies(events, songs).collect()
    assert sorted(map(tuple, found)) == [
        ("?", "?", 2, "new artist", None, None), ("ABC!", "one", 1, "spelling", "S1", "A2"),
        ("New", "One", 1, "new artist", None, None), ("abc", "Two", 1, "new song", None, "A0")]


def test_a_play_outside_all_periods_is_an_error(spark, sf_small):
    events = read_table(spark, sf_small, "listen_events")
    history = listening_history.user_history(events)
    listening_history.check_periods(events, history)
    for wrong in (history.filter("valid_to IS NOT NULL"), history.union(history)):
        with pytest.raises(DataQualityError):
            listening_history.check_periods(events, wrong)


def test_name_scores(spark):
    rows = [("Arlington", "Irlington", 8, 89), ("Saint Paul", "Paul Saint", 5, 100), ("abc", "xyz", 0, 0), ("Fort Worth", "Worth", 5, 100)]
    found = spark.createDataFrame(rows, "a string, b string, common int, score int").select(
        "common", common_subsequence(F.col("a"), F.col("b")).alias("c"), "score", token_set_score("a", "b").alias("s"))
    assert all(r.common == r.c and r.score == r.s for r in found.collect())


def test_loading_arrivals_without_a_month_twice_adds_nothing(spark, sf_small):
    raw = read_table(spark, sf_small, "arrivals").limit(20).withColumn("i94mon", F.lit(None).cast("double"))
    rows, path = travel.clean_arrivals(raw).checkpoint(), tempfile.mkdtemp(prefix="lake-") + "/arrivals"
    counts = [travel.append_to_lake(spark, rows, path, "lake_without_months").count() for _ in range(2)]
    assert counts[0] == counts[1] == rows.count() > 0
