"""The four songplays facts differ exactly in how plays meet songs; query-shaped
tables answer their lookups."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.quality import DataQualityError
from lakeshore.plans import listening as L
from lakeshore.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, sf_mid):
    return read_table(spark, sf_mid, "listen_events"), read_table(spark, sf_mid, "song_catalog")


def test_upsert_fact_keeps_every_known_play_with_dense_ids(spark, inputs):
    events, songs = inputs
    fact = L.star_upsert(spark, events, songs, tempfile.mkdtemp(prefix="up-"))
    plays = events.where("page = 'NextSong' AND userId <> ''")
    assert fact.count() == plays.count()
    ids = [r[0] for r in fact.select("songplay_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    exact = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                         F.col("duration").alias("length")).distinct()
    matched = plays.join(exact, ["song", "artist", "length"], "left_semi").count()
    assert fact.where("song_id IS NOT NULL").count() == matched
    users = spark.table("upsert_users")
    assert users.count() == users.select("user_id").distinct().count()


def test_warehouse_fact_is_distinct_and_fans_out(spark, inputs):
    events, songs = inputs
    fact = L.star_warehouse(spark, events, songs, tempfile.mkdtemp(prefix="wh-"))
    cols = [c for c in fact.columns if c != "songplay_id"]
    assert fact.count() == fact.select(*cols).distinct().count() == fact.select("songplay_id").distinct().count()
    assert fact.where("song_id IS NULL").count() == 0


def test_lake_fact_has_one_valid_row_per_second(spark, inputs):
    events, songs = inputs
    fact = L.star_lake(spark, events, songs, tempfile.mkdtemp(prefix="lake-"), song_partitions=("year",))
    assert fact.count() == fact.select("start_time").distinct().count()
    pairs = (events.where("page = 'NextSong'")
             .join(songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id",
                                "artist_id"), ["song", "artist"])
             .select(F.timestamp_seconds(F.floor(F.col("ts") / 1000)).alias("start_time"),
                     F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                     F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent")))
    key = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    assert fact.select(*key).join(pairs, [fact[c].eqNullSafe(pairs[c]) for c in key], "left_anti").isEmpty()
    assert fact.select("start_time").distinct().count() == pairs.select("start_time").distinct().count()


def test_hourly_reload_is_repeatable_and_gated(spark, inputs):
    events, songs = inputs
    root = tempfile.mkdtemp(prefix="hourly-")
    first = sorted(map(tuple, L.star_hourly(spark, events, songs, root).collect()), key=str)
    second = sorted(map(tuple, L.star_hourly(spark, events, songs, root).collect()), key=str)
    assert first == second
    with pytest.raises(DataQualityError):
        L.star_hourly(spark, events.limit(0), songs, tempfile.mkdtemp(prefix="hourly-"))
    with pytest.raises(DataQualityError):
        L.star_hourly(spark, events, songs, tempfile.mkdtemp(prefix="hourly-"), checks=())


def test_lake_without_a_matched_play_is_empty(spark, inputs):
    events, songs = inputs
    fact = L.star_lake(spark, events, songs.limit(0), tempfile.mkdtemp(prefix="lake-"))
    assert fact.count() == 0 and fact.columns[:3] == ["start_time", "year", "month"]


def test_staging_tables_are_typed_and_in_the_catalog(spark, inputs):
    L.star_hourly(spark, *inputs, tempfile.mkdtemp(prefix="hourly-"))
    assert dict(spark.table("hourly_staging_events").dtypes)["ts"] == "timestamp"
    assert spark.table("hourly_staging_songs").count() == inputs[1].count()


def test_user_activity_is_in_time_order_and_blank_user_selectable(spark, inputs):
    events, _ = inputs
    ts = [r.ts for r in L.user_activity(events).collect()]
    assert ts and ts == sorted(ts)
    blank = L.user_activity(events, "").count()
    assert blank == events.where("userId = ''").count()


def test_dice_with_chosen_cities_keeps_only_those(spark, sf_mid):
    from lakeshore.plans import olap
    from lakeshore.sources.tables import load_tables

    t = load_tables(spark, sf_mid, "payments", "rentals", "inventory", "films", "renters")
    city = t["renters"].select("city").first().city
    rows = olap.olap_dice(t["payments"], t["rentals"], t["inventory"], t["films"], t["renters"],
                          cities=[city]).collect()
    assert all(r.city == city and r.rating in ("PG-13", "PG") and r.day in (1, 15, 30) for r in rows)
    revenues = [r.revenue for r in rows]
    assert revenues == sorted(revenues, reverse=True)
