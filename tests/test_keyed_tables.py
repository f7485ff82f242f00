"""Tables stored for lookups: hot keys are divided, and a lookup reads only its own buckets."""

import re
import tempfile

import pytest

from lakeshore.plans import listening as L
from lakeshore.sources.keyed import PLACE, KeyedTable
from tests.conftest import assert_same_rows, duckdb_rows

PLAYS = KeyedTable("plays_by_song_test", ("song",), ("user_id",))


@pytest.fixture(scope="module")
def stored(spark):
    """One song holds half of all rows; another has no name."""
    rows = [("hit", i) for i in range(300)] + [(f"song {i}", i) for i in range(290)] + [(None, 1), (None, None)]
    df = spark.createDataFrame(rows, "song string, user_id int")
    table = PLAYS.write(df, tempfile.mkdtemp(prefix="keyed-") + "/table", bucket_rows=50)
    assert table.columns == df.columns
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
    return rows


def _read_buckets(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return tuple(map(int, re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan).groups()))


def test_hot_key_lies_in_several_buckets(spark, stored):
    parts = spark.table(PLAYS.name).where("song = 'hit'").groupBy(PLACE).count().collect()
    assert len(parts) == 6 and max(r["count"] for r in parts) < 100
    found = PLAYS.look_up(spark, {"song": "hit"})
    assert [r.user_id for r in found.collect()] == list(range(300))


def test_lookup_reads_one_bucket(spark, stored, request):
    # Buckets are pruned either way, but only a scan bucket by bucket names them in its plan.
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")
    request.addfinalizer(lambda: spark.conf.unset(setting))
    found = PLAYS.look_up(spark, {"song": "song 7"})
    assert _read_buckets(found) == (1, 12)
    assert [tuple(r) for r in found.collect()] == [("song 7", 7)]


def test_missing_null_and_narrowed_keys(spark, stored):
    assert PLAYS.look_up(spark, {"song": "none"}).count() == 0
    assert [r.user_id for r in PLAYS.look_up(spark, {"song": None}).collect()] == [None, 1]
    assert PLAYS.look_up(spark, {"song": "hit"}, {"user_id": 9}).count() == 1


def test_empty_table(spark):
    empty = KeyedTable("empty_keyed_test", ("song",), ("user_id",))
    df = spark.createDataFrame([], "song string, user_id int")
    assert empty.write(df, tempfile.mkdtemp(prefix="keyed-") + "/table").count() == 0
    assert empty.look_up(spark, {"song": "x"}).count() == 0


def test_listening_tables_answer_their_lookups(spark, sf_mid):
    some = L.session_history_job(spark, sf_mid).first()
    key = {"session_id": some.session_id}
    assert L.SESSION_HISTORY.look_up(spark, key, {"item_in_session": some.item_in_session}).count() == 1
    assert L.SESSION_HISTORY.look_up(spark, {"session_id": -1}).count() == 0
    items = [r.item_in_session for r in L.SESSION_HISTORY.look_up(spark, key).collect()]
    assert items and items == sorted(items)
    with pytest.raises(ValueError):
        L.SESSION_HISTORY.look_up(spark, key, {"artist": "x"})
    with pytest.raises(ValueError):
        L.SESSION_HISTORY.look_up(spark, {"artist": "x"})


def test_largest_audience(spark, sf_mid, odd_dir):
    assert_same_rows(L.largest_audience_job(spark, sf_mid), sf_mid, L.LARGEST_AUDIENCE_SQL)
    # Among repeated rows of one file either name may stay, so only the keys are compared.
    got = L.largest_audience_job(spark, odd_dir).select("song", "user_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted((r[:2] for r in duckdb_rows(odd_dir, L.LARGEST_AUDIENCE_SQL)[1]), key=str)
