"""Reports on small rows whose results are worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.plans import arrival_reports, listening, rentals, travel
from lakeshore.session import new_output_dir
from lakeshore.sources.schemas import SONG_FILE_SCHEMA
from tests.conftest import assert_same_rows


def test_level_changes(spark):
    rows = [("a", "free", "Home", 5), ("a", "paid", "Home", 1000), ("a", "paid", "NextSong", 2500), ("b", "free", "NextSong", 1),
            ("c", "paid", "Home", 1), ("c", "free", "NextSong", 2), ("", "free", "Home", 1), ("", "paid", "Home", 1)]
    events = spark.createDataFrame(rows, "userId string, level string, page string, ts long")
    out = listening.level_changes(events).select("user_id", F.unix_millis("first_paid_play")).collect()
    assert sorted(map(tuple, out)) == [("a", 2500), ("c", None)]


def test_late_returns(spark):
    day = lambda n, h=0: dt.datetime(2023, 1, 1) + dt.timedelta(days=n, hours=h)
    rows = [(1, day(0), day(3)), (1, day(0), day(3, 3)), (1, day(0), day(5, 1)), (1, day(0), None), (9, day(0), day(20))]
    out = rentals.late_returns(spark.createDataFrame(rows, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"),
                               spark.createDataFrame([(1, 7, 4)], "inventory_id long, film_id long, store_id long"),
                               spark.createDataFrame([(7, 3)], "film_id long, rental_duration smallint"))
    assert [tuple(r) for r in out.collect()] == [(4, 2023, 1, 2, 2)]


def test_busiest_airlines_keep_ties(spark):
    rows = [(1.0, "X"), (1.0, "X"), (2.0, "Y"), (3.0, None)]
    arrivals = spark.createDataFrame([(2016.0, 4.0, *r) for r in rows], "i94yr double, i94mon double, cicid double, airline string")
    assert sorted(map(tuple, travel.busiest_airlines(arrivals).collect())) == [(2016, 4, "X", 1), (2016, 4, "Y", 1)]


def test_airport_points(spark):
    texts = ["-71.5, 42.25", " 10 ,+200.5 ", "1", "1,2,3", "a, 2", "1., 2", None]
    airports = spark.createDataFrame([(str(i), "US", "US-MA", t) for i, t in enumerate(texts)],
                                     "ident string, iso_country string, iso_region string, coordinates string")
    out = {r.ident: (r.longitude, r.latitude) for r in travel.airport_points(airports).collect()}
    assert out == {"0": (-71.5, 42.25), "1": (10.0, 200.5), **{str(i): (None, None) for i in range(2, 7)}}


ARRIVALS = ("cicid double, i94cit double, i94res double, i94port string, i94addr string, i94mode double, i94visa double, "
            "arrdate double, depdate double, visatype string, gender string, biryear double")


def test_decoded_arrivals_keep_every_row(spark):
    nan = float("nan")
    # Codes and labels are invented for this test.
    codes = spark.createDataFrame([(1, "country", "7", "OLD"), (2, "country", "7", " NEW"), (3, "port", "AAA", "A, B"), (4, "state", "AAA", "no")],
                                  "code_id long, dictionary string, code string, label string")
    rows = [(1.0, 7.9, nan, "AAA", "AAA", 9.0, 2.0), (1.0, 7.9, nan, "AAA", "AAA", 9.0, 2.0), (2.0, None, 7.0, "aaa", None, 5.0, nan)]
    arrivals = spark.createDataFrame([(*r, 0.0, None, "B1", None, None) for r in rows], ARRIVALS)
    out = arrival_reports.decode_arrivals(arrivals, codes).select("citizenship", "residence", "port", "state", "mode", "visa_category")
    first = (" NEW", None, "A, B", "no", "Not reported", "Pleasure")
    assert sorted(map(tuple, out.collect()), key=str) == [first, first, (None, " NEW", None, None, None, None)]


def test_arrival_statistics_by_hand(spark):
    # Days 0, 1 and 31 after 1960-01-01 hold 1, 2 and 3 people; person 6 is listed twice.
    rows = [(float(i), day, 1.0 if i < 4 else 3.0) for i, day in enumerate((0.5, 1.0, 1.0, 31.0, 31.0, 31.0), 1)]
    arrivals = spark.createDataFrame([(i, None, None, "P", None, mode, 1.0, day, None, "B1", None, float("nan")) for i, day, mode in rows + rows[-1:]],
                                     ARRIVALS)
    out = {(r.dimension, r.value): tuple(r)[2:] for r in arrival_reports.arrival_statistics(arrivals).collect()}
    assert set(out) == {("port", "P"), ("airport", "P"), ("visa_type", "B1")}
    assert out["port", "P"] == (2.0, 2.0, 1.0, 1, 3, 3, 3, 6, 6)
    assert out["airport", "P"][:2] == (1.5, 1.5)


def test_migration_matches_sql(spark, sf_mid):
    assert_same_rows(arrival_reports.migration_by_country_job(spark, sf_mid), sf_mid, arrival_reports.MIGRATION_BY_COUNTRY_SQL)


def test_catalogue_splits_and_joins_again(spark):
    # Invented songs: one artist id with two places, and one row twice.
    rows = [("s1", 1, "a", None, None, "X", "n", "t", 1.0, 0, "f"), ("s2", 1, "a", None, None, "X", "n", "t", 1.0, 0, "g"),
            ("s3", 1, "a", None, None, "Y", "n", None, 1.0, 0, "h"), ("s3", 1, "a", None, None, "Y", "n", None, 1.0, 0, "h")]
    songs = spark.createDataFrame(rows, SONG_FILE_SCHEMA)
    out = {r.song_id: r for r in listening.normalize_song_catalog(spark, songs, new_output_dir(spark, "catalogue")).collect()}
    assert len(out) == 3 and len({r.song_key for r in out.values()}) == 3
    assert out["s1"].artist_key == out["s2"].artist_key != out["s3"].artist_key
