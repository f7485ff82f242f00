"""Incremental refresh: files arriving in two waves, a restart, late songs and
repeated plays must give the same fact as a full reload."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeshore.sources.schemas import LOG_EVENT_SCHEMA, SONG_FILE_SCHEMA
from lakeshore.streaming.refresh import LogRefresher, full_reload


# Made-up log events and song files for the tests below.
def _event(user, session, item, ts, song, artist, level, file_name, page="NextSong"):
    return (artist, "Logged In", "Ann", "F", item, "Lee", 200.0, level, "Town, ST", "PUT", page, 1.0, session,
            song, 200, ts, '"Agent"', user, file_name)


def _song(song_id, title, artist, file_name):
    return (song_id, 1, "AR" + song_id, None, None, "", artist, title, 200.0, 0, file_name)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def test_refresh_in_waves_equals_full_reload(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    events_dir, songs_dir, state = f"{root}/events", f"{root}/songs", f"{root}/state"
    day1 = [_event("7", 1, 0, 1541030400000, "Song A", "Band", "free", "log/2018-11-01.json"),
            _event("7", 1, 1, 1541030500000, "Song B", "Band", "free", "log/2018-11-01.json"),
            _event("", 2, 0, 1541030600000, "Song A", "Band", "free", "log/2018-11-01.json"),
            _event("8", 3, 0, 1541030700000, None, None, "paid", "log/2018-11-01.json", page="Home")]
    songs1 = [_song("S2", "Song A", "Band", "song/a.json"), _song("S9", "Song A", "Band", "song/a2.json")]
    _write(spark, day1, LOG_EVENT_SCHEMA, events_dir)
    _write(spark, songs1, SONG_FILE_SCHEMA, songs_dir)
    first = LogRefresher(spark, events_dir, songs_dir, state, files_per_batch=1).refresh()
    assert first.count() == 2

    # Second wave, seen by a new refresher (a restart): the play (7,1,1) is repeated in a
    # later file with a new level, and the song for "Song B" arrives only now.
    day2 = [_event("7", 1, 1, 1541030500000, "Song B", "Band", "paid", "log/2018-11-02.json"),
            _event("9", 4, 0, 1541116800000, "Song C", "Other", "free", "log/2018-11-02.json")]
    songs2 = [_song("S1", "Song B", "Band", "song/b.json"), _song("S0", "Song A", "Band", "song/a0.json")]
    _write(spark, day2, LOG_EVENT_SCHEMA, events_dir)
    _write(spark, songs2, SONG_FILE_SCHEMA, songs_dir)
    refresher = LogRefresher(spark, events_dir, songs_dir, state, files_per_batch=1)
    second = refresher.refresh()
    all_events = spark.read.schema(LOG_EVENT_SCHEMA).parquet(events_dir)
    all_songs = spark.read.schema(SONG_FILE_SCHEMA).parquet(songs_dir)
    expected = full_reload(all_events, all_songs)
    assert sorted(map(tuple, second.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    rows = {r.item_in_session: r for r in second.where("user_id = 7").collect()}
    assert rows[1].level == "paid" and rows[1].song_id == "S1" and rows[0].song_id == "S0"

    # A third run with no new files changes nothing (each file is processed once).
    again = LogRefresher(spark, events_dir, songs_dir, state, files_per_batch=1).refresh()
    assert again.count() == second.count() == 3
    assert {r.user_id: r.level for r in refresher.users().collect()} == {7: "paid", 9: "free"}


class _FailingRefresher(LogRefresher):
    """Fails at one table: in a task of the write, or right after the write."""

    def __init__(self, *args, table, in_task):
        super().__init__(*args, files_per_batch=1)
        self.table, self.in_task = table, in_task

    def _append(self, rows, table):
        if table == self.table and self.in_task:
            rows = rows.where(F.assert_true(F.rand() < 0).isNull())
        super()._append(rows, table)
        if table == self.table:
            raise OSError("failure made up for the test")


@pytest.mark.parametrize("table", ["plays", "users", "song_match"])
def test_refresh_recovers_from_failed_writes(spark, table):
    root = tempfile.mkdtemp(prefix="refresh-")
    folders = f"{root}/events", f"{root}/songs", f"{root}/state"
    for day, failures in ((1, [True, False]), (2, [True, False])):
        _write(spark, [_event("7", day, 0, 1541030400000 + day, "Song A", "Band", "free", f"log/{day}.json")],
               LOG_EVENT_SCHEMA, folders[0])
        _write(spark, [_song(f"S{day}", "Song A", "Band", f"song/{day}.json")], SONG_FILE_SCHEMA, folders[1])
        for in_task in failures:
            with pytest.raises(StreamingQueryException):
                _FailingRefresher(spark, *folders, table=table, in_task=in_task).refresh()
        refresher = LogRefresher(spark, *folders)
        got = sorted(map(tuple, refresher.refresh().collect()))
        expected = full_reload(spark.read.parquet(folders[0]), spark.read.parquet(folders[1]))
        assert len(got) == day and got == sorted(map(tuple, expected.collect()))
        assert refresher.users().count() == 1


class _StoppedBeforeTheSwitch(LogRefresher):
    def _name_current(self, number, folder):
        raise OSError("failure made up for the test")


def _settled_wave(spark, folders, day):
    """Each day repeats a play of the first one from a later file, and brings a smaller song id."""
    _write(spark, [_event("7", 1, 0, 1541030400000, "Song A", "Band", "paid" if day % 2 else "free", f"log/{day}.json"),
                   _event(str(day), day, 1, 1541030400000 + day, None, None, "free", f"log/{day}.json")],
           LOG_EVENT_SCHEMA, folders[0])
    _write(spark, [_song(f"S{9 - day}", "Song A", "Band", f"song/{day}.json"), _song(f"N{9 - day}", None, None, "song/n.json")],
           SONG_FILE_SCHEMA, folders[1])


def test_compacted_state_equals_full_reload(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    folders = f"{root}/events", f"{root}/songs", f"{root}/state"
    expected = lambda: sorted(map(tuple, full_reload(spark.read.parquet(folders[0]), spark.read.parquet(folders[1])).collect()), key=str)
    for day in (1, 2, 3):
        _settled_wave(spark, folders, day)
        refresher = LogRefresher(spark, *folders, files_before_compaction=0)
        assert sorted(map(tuple, refresher.refresh().collect()), key=str) == expected()
    assert refresher.number >= 2
    # The state holds one row per key, however many batches there were.
    assert refresher.stored("song_match").count() == 2 and refresher.stored("plays").count() == 4

    # A stop between writing the new folder and naming it leaves the old one in force.
    _settled_wave(spark, folders, 4)
    stopped = _StoppedBeforeTheSwitch(spark, *folders, files_before_compaction=10 ** 6)
    stopped.refresh()
    with pytest.raises(OSError):
        stopped.compact()
    later = LogRefresher(spark, *folders)
    assert later.folder == refresher.folder
    assert sorted(map(tuple, later.refresh().collect()), key=str) == expected()
    later.compact()
    assert sorted(map(tuple, LogRefresher(spark, *folders).songplays().collect()), key=str) == expected()
    assert {r.user_id: r.level for r in later.users().collect()}[4] == "free"


def test_refresh_shuffles_plays_once_and_only_the_columns_of_the_fact(spark, capsys):
    root = tempfile.mkdtemp(prefix="refresh-")
    folders = f"{root}/events", f"{root}/songs", f"{root}/state"
    _settled_wave(spark, folders, 1)
    appended = {}

    class Recording(LogRefresher):
        def _append(self, rows, table):
            rows.explain()
            appended[table] = capsys.readouterr().out
            super()._append(rows, table)

    fact = Recording(spark, *folders).refresh()
    assert "Exchange" not in appended["plays"]
    fact.explain()
    plan = capsys.readouterr().out
    assert "userAgent" in plan and "registration" not in plan and "firstName" not in plan
    assert fact.count() == 2
