"""Music-streaming warehouse: star schemas, query-shaped tables and behaviour queries.

Inputs are the app's event log (``listen_events``: one row per event, ``ts`` epoch
milliseconds, ``file_name`` the daily file it arrived in) and the song catalogue
(``song_catalog``: one row per song file). Plays are events with page ``NextSong``.

The songplays fact is built four ways, because loaders differ in how a play finds
its song and what a repeated play means:

* ``star_upsert``    - every play of a known user, first matching song on title,
                       artist and exact length, dense ids from 1;
* ``star_warehouse`` - plays paired with every song on title and artist, distinct rows;
* ``star_lake``      - one matched play per second, written as a partitioned lake;
* ``star_hourly``    - all plays, left-joined on title, artist and whole-second
                       length, with an MD5 id; guarded by data-quality checks.

Joins between plays and songs shuffle on (title, artist); Zipf-popular songs make
some join keys hot, which adaptive execution's skew-join splitting absorbs. Where
only the existence of a match matters, plays are pre-aggregated per key first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import (epoch_ms_to_second, epoch_ms_to_timestamp, time_parts,
                                      weekday_monday0, weekday_sunday0)
from lakeshore.operators.dedup import latest_per_key
from lakeshore.operators.loading import replace_table
from lakeshore.operators.keys import with_dense_ids, with_unique_ids
from lakeshore.operators.quality import check_expected, check_has_rows, raise_on_failure, table_counts
from lakeshore.operators.ranking import top_with_ties
from lakeshore.operators.relational import except_distinct
from lakeshore.operators.windows import markers_at_or_after
from lakeshore.session import stable_output_dir
from lakeshore.sources.files import read_large_quoted_csv, register_table, write_parquet, write_quoted_csv
from lakeshore.sources.keyed import KeyedTable
from lakeshore.sources.tables import read_table

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def _events(spark, data_dir):
    return read_table(spark, data_dir, "listen_events")


def _songs(spark, data_dir):
    return read_table(spark, data_dir, "song_catalog")


def plays(events: DataFrame, known_users_only: bool = False) -> DataFrame:
    """Events with page exactly ``NextSong``; optionally only rows with a user id."""
    cond = F.col("page") == "NextSong"
    if known_users_only:
        cond = cond & (F.col("userId") != "")
    return events.where(cond)


def user_id_int(col: str = "userId") -> Column:
    """The text user id as an integer; blank or non-numeric ids become NULL."""
    return F.col(col).try_cast("int")


def full_name(first: str = "firstName", last: str = "lastName") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def _fact_select(df: DataFrame, start_time: Column, user_id: Column) -> DataFrame:
    return df.select(start_time.alias("start_time"), user_id.alias("user_id"), "level", "song_id", "artist_id",
                     F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def songs_dimension(songs: DataFrame) -> DataFrame:
    """One row per song id; the last song file read (greatest ``file_name``) wins."""
    cols = songs.select("song_id", "title", "artist_id", "year", "duration", "file_name")
    return latest_per_key(cols, ["song_id"], ["file_name"]).drop("file_name")


def artists_dimension(songs: DataFrame) -> DataFrame:
    """One row per artist id; the last song file read wins."""
    cols = songs.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
                        "file_name")
    return latest_per_key(cols, ["artist_id"], ["file_name"]).drop("file_name")


def users_latest(play_rows: DataFrame) -> DataFrame:
    """One row per user: attributes of the user's play with the greatest ``ts``."""
    cols = play_rows.select(user_id_int().alias("user_id"), F.col("firstName").alias("first_name"),
                            F.col("lastName").alias("last_name"), "gender", "level", "ts", "file_name",
                            "sessionId", "itemInSession")
    latest = latest_per_key(cols.where(F.col("user_id").isNotNull()), ["user_id"],
                            ["ts", "file_name", "sessionId", "itemInSession"])
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def time_dimension(start_times: DataFrame, weekday=weekday_monday0) -> DataFrame:
    """One row per distinct ``start_time`` with its calendar parts."""
    return start_times.select("start_time").distinct().select("start_time", *time_parts("start_time", weekday))


# ---------------------------------------------------------------------------
# Four songplays facts
# ---------------------------------------------------------------------------

def first_song_match(songs: DataFrame, keys: dict[str, str]) -> DataFrame:
    """The catalogue reduced to one row per match key (smallest ``song_id``), so a
    lookup join never fans out. ``keys`` maps catalogue column -> output name."""
    reduced = (songs.groupBy(*[F.col(c).alias(o) for c, o in keys.items()])
                    .agg(F.min(F.struct("song_id", "artist_id")).alias("_m")))
    return reduced.select(*keys.values(), F.col("_m.song_id").alias("song_id"),
                          F.col("_m.artist_id").alias("artist_id"))


def songplays_upsert(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play of a known user; song and artist from the first catalogue row with
    the same title, artist and exact length, else NULL; dense ids from 1."""
    lookup = first_song_match(songs, {"title": "song", "artist_name": "artist", "duration": "length"})
    matched = plays(events, known_users_only=True).join(lookup, ["song", "artist", "length"], "left")
    fact = _fact_select(matched, epoch_ms_to_timestamp("ts"), user_id_int())
    return with_dense_ids(fact, "songplay_id").select("songplay_id", *FACT_COLUMNS)


def played_at(events: DataFrame) -> Column:
    """The time of each event: ``ts`` as staged, or read from epoch milliseconds."""
    return F.col("ts") if dict(events.dtypes)["ts"] == "timestamp" else epoch_ms_to_timestamp("ts")


def songplays_warehouse(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays paired with every catalogue row of the same title and artist; distinct
    rows over the eight fact columns; unique (not consecutive) ids."""
    catalogue = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                             "song_id", "artist_id")
    paired = plays(events).join(catalogue, ["song", "artist"], "inner")
    fact = _fact_select(paired, played_at(events), user_id_int()).distinct()
    # Any distinct values will do here, so ids come from each row's partition and
    # position: no extra job, and a retried task numbers its rows within the same range.
    return with_unique_ids(fact, "songplay_id").select("songplay_id", *FACT_COLUMNS)


def songplays_lake(events: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per second in which a matched play starts; the row's columns come from
    one matched play (the smallest by value) and the smallest song id it matches."""
    lookup = first_song_match(songs, {"title": "song", "artist_name": "artist"})
    paired = plays(events).join(lookup, ["song", "artist"], "inner")
    rows = paired.select(epoch_ms_to_second("ts").alias("start_time"), F.col("userId").alias("user_id"),
                         "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))
    rest = [c for c in rows.columns if c != "start_time"]
    one = rows.groupBy("start_time").agg(F.min(F.struct(*rest)).alias("_r"))
    return one.select("start_time", F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                      *[F.col(f"_r.{c}").alias(c) for c in rest])


def songplays_hashed(events: DataFrame, songs: DataFrame, length_scale: int = 0) -> DataFrame:
    """All plays left-joined to the catalogue on title, artist and length rounded half
    up to ``length_scale`` decimals (whole seconds); several matches give several
    rows. The id is the MD5 of the session id and the second the play started."""
    catalogue = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                             F.round("duration", length_scale).alias("_len"), "song_id", "artist_id")
    p = plays(events).withColumn("_len", F.round("length", length_scale))
    joined = p.join(catalogue, ["song", "artist", "_len"], "left")
    fact = _fact_select(joined, F.date_trunc("second", played_at(events)), user_id_int())
    songplay_id = F.md5(F.concat(F.col("session_id").cast("string"),
                                 F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")))
    return fact.select(songplay_id.alias("songplay_id"), *FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Star jobs: build, write, return the fact
# ---------------------------------------------------------------------------

def _write_all(spark: SparkSession, tables: dict[str, DataFrame], root: str,
               partitions: dict[str, Sequence[str]] | None = None, prefix: str = "") -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        path = f"{root}/{name}"
        parts = tuple((partitions or {}).get(name, ()))
        write_parquet(df, path, mode="overwrite", partition_by=parts, many_folders="artist_id" in parts)
        if not parts:
            # Partitioned lake folders are read by path; listing every partition to
            # register them would cost a full directory walk per run.
            register_table(spark, f"{prefix}{name}", path)
        paths[name] = path
    return paths


def stage_files(spark: SparkSession, events: DataFrame, songs: DataFrame, root: str,
                prefix: str) -> tuple[DataFrame, DataFrame]:
    """Drop, create and fill the catalog's staging tables ``<prefix>staging_events``, with
    ``ts`` as a timestamp, and ``<prefix>staging_songs``."""
    typed = events.withColumn("ts", epoch_ms_to_timestamp("ts"))
    return (replace_table(spark, typed, f"{prefix}staging_events", f"{root}/staging_events"),
            replace_table(spark, songs, f"{prefix}staging_songs", f"{root}/staging_songs"))


def star_upsert(spark: SparkSession, events: DataFrame, songs: DataFrame, root: str) -> DataFrame:
    """Load songs then logs: upsert songs, artists, users and time; return songplays."""
    play_rows = plays(events, known_users_only=True)
    fact = songplays_upsert(events, songs)
    time_rows = time_dimension(play_rows.select(epoch_ms_to_timestamp("ts").alias("start_time")))
    tables = {"songs": songs_dimension(songs), "artists": artists_dimension(songs),
              "users": users_latest(play_rows), "time": time_rows, "songplays": fact}
    paths = _write_all(spark, tables, root, prefix="upsert_")
    return spark.read.parquet(paths["songplays"])


def star_warehouse(spark: SparkSession, events: DataFrame, songs: DataFrame, root: str) -> DataFrame:
    """Stage, then fill the star with set-based inserts; return songplays."""
    ev, so = stage_files(spark, events, songs, root, "warehouse_")
    fact = songplays_warehouse(ev, so)
    p = plays(ev)
    users = p.select(user_id_int().alias("user_id"), F.col("firstName").alias("first_name"),
                     F.col("lastName").alias("last_name"), "gender", "level").where(
        F.col("user_id").isNotNull()).distinct()
    song_rows = so.select("song_id", "title", "artist_id", "year", "duration").where(
        F.col("song_id").isNotNull()).distinct()
    artist_rows = so.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")
                            ).where(F.col("artist_id").isNotNull()).distinct()
    tables = {"songplays": fact, "users": users, "songs": song_rows, "artists": artist_rows}
    paths = _write_all(spark, tables, root, prefix="warehouse_")
    written = spark.read.parquet(paths["songplays"])
    time_path = f"{root}/time"
    write_parquet(time_dimension(written, weekday_sunday0), time_path)
    register_table(spark, "warehouse_time", time_path)
    loaded = {"staging_events": ev, "staging_songs": so}
    loaded.update({name: spark.read.parquet(p) for name, p in paths.items()})
    loaded["time"] = spark.read.parquet(time_path)
    for row in table_counts(loaded).collect():
        print(f"{row.table_name}: {row.row_count} rows")
    return written


def star_lake(spark: SparkSession, events: DataFrame, songs: DataFrame, root: str,
              song_partitions: Sequence[str] = ("year", "artist_id")) -> DataFrame:
    """Songs, artists, users, time and songplays as partitioned Parquet; return songplays."""
    song_rows = songs.select("song_id", "title", "artist_id", "year", "duration", "file_name")
    songs_one = latest_per_key(song_rows, ["song_id"], ["file_name"]).drop("file_name")
    artists = artists_dimension(songs)
    user_rows = events.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                              F.col("lastName").alias("last_name"), "gender", "level", "ts", "file_name")
    users = latest_per_key(user_rows, ["user_id"], ["ts", "file_name"]).drop("ts", "file_name")
    starts = events.select(epoch_ms_to_timestamp("ts").alias("start_time")).where(F.col("start_time").isNotNull())
    time_rows = time_dimension(starts, weekday=lambda c: F.dayofweek(c))
    fact = songplays_lake(events, songs)
    tables = {"songs": songs_one, "artists": artists, "users": users, "time": time_rows, "songplays": fact}
    parts = {"songs": song_partitions, "time": ("year", "month"), "songplays": ("year", "month")}
    paths = _write_all(spark, tables, root, parts, prefix="lake_")
    # With its schema declared, a lake without a single matched play reads as empty.
    return spark.read.schema(fact.schema).parquet(paths["songplays"]).select(fact.columns)


# Default gates of the hourly reload: every play has a start time and a session, and
# every song row has an id. Each test's first row must equal the expected values.
HOURLY_CHECKS = (
    ("SELECT COUNT(*) FROM hourly_songplays WHERE start_time IS NULL", [0]),
    ("SELECT COUNT(*) FROM hourly_songplays WHERE session_id IS NULL", [0]),
    ("SELECT COUNT(*) FROM hourly_songs WHERE song_id IS NULL", [0]),
)


def star_hourly(spark: SparkSession, events: DataFrame, songs: DataFrame, root: str,
                dimension_mode: str = "overwrite", checks=HOURLY_CHECKS) -> DataFrame:
    """Full reload: stage both sources, load the hashed fact and four dimensions,
    then stop the run at the first failing data-quality check.

    ``dimension_mode`` is ``overwrite`` (empty and reload) or ``append``.
    """
    if dimension_mode not in ("overwrite", "append"):
        raise ValueError("dimension_mode must be 'overwrite' or 'append'")
    ev, so = stage_files(spark, events, songs, root, "hourly_")
    fact_path = write_parquet(songplays_hashed(ev, so), f"{root}/songplays")
    fact = spark.read.parquet(fact_path)
    p = plays(ev)
    dims = {
        "users": p.select(user_id_int().alias("user_id"), F.col("firstName").alias("first_name"),
                          F.col("lastName").alias("last_name"), "gender", "level").distinct(),
        "songs": so.select("song_id", "title", "artist_id", "year", "duration").distinct(),
        "artists": so.select("artist_id", F.col("artist_name").alias("name"),
                             F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
                             F.col("artist_longitude").alias("longitude")).distinct(),
        "time": time_dimension(fact.where(F.col("start_time").isNotNull())),
    }
    register_table(spark, "hourly_songplays", fact_path)
    for name, df in dims.items():
        path = write_parquet(df, f"{root}/{name}", mode=dimension_mode)
        register_table(spark, f"hourly_{name}", path)
    for name in ("songplays", *dims):
        raise_on_failure(check_has_rows(spark.table(f"hourly_{name}"), f"hourly_{name}"))
    check_expected(spark, list(checks))
    return fact


# Each star job writes to a folder fixed by its name and input, so a rerun resets and
# replaces the previous run's tables instead of leaving copies behind.

def listening_star_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star loaded by row upserts; returns songplays with ids from 1."""
    return star_upsert(spark, _events(spark, data_dir), _songs(spark, data_dir),
                       stable_output_dir(spark, "star_upsert", data_dir))


def listening_star_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star loaded from staging with set-based inserts; returns songplays."""
    return star_warehouse(spark, _events(spark, data_dir), _songs(spark, data_dir),
                          stable_output_dir(spark, "star_warehouse", data_dir))


def listening_star_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star as partitioned Parquet; returns one songplay per second."""
    return star_lake(spark, _events(spark, data_dir), _songs(spark, data_dir),
                     stable_output_dir(spark, "star_lake", data_dir))


def listening_star_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly full reload with quality gates; returns the hashed songplays."""
    return star_hourly(spark, _events(spark, data_dir), _songs(spark, data_dir),
                       stable_output_dir(spark, "star_hourly", data_dir))


# ---------------------------------------------------------------------------
# Event files and query-shaped tables
# ---------------------------------------------------------------------------

CONSOLIDATED_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                        "location", "sessionId", "song", "userId"]
CONSOLIDATED_SCHEMA = ("artist STRING, firstName STRING, gender STRING, itemInSession INT, lastName STRING, "
                       "length DOUBLE, level STRING, location STRING, sessionId INT, song STRING, userId STRING")


def consolidate_event_files(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Events with an artist, eleven columns, as one all-quoted CSV; returns the file read back."""
    rows = events.where(F.col("artist").isNotNull() & (F.col("artist") != "")).select(*CONSOLIDATED_COLUMNS)
    write_quoted_csv(rows, path, single_file=True)
    return read_large_quoted_csv(spark, path, CONSOLIDATED_SCHEMA)


def consolidate_event_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an artist as one all-quoted CSV, read back."""
    return consolidate_event_files(spark, _events(spark, data_dir),
                                   stable_output_dir(spark, "event_datafile", data_dir))


def _played(events: DataFrame) -> DataFrame:
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def session_history(events: DataFrame) -> DataFrame:
    """Artist, song and length per (session, item); the latest file wins a repeated key."""
    rows = _played(events).select(F.col("sessionId").alias("session_id"),
                                  F.col("itemInSession").alias("item_in_session"), "artist", "song",
                                  F.col("length").cast("float").alias("length"), "file_name")
    return latest_per_key(rows, ["session_id", "item_in_session"], ["file_name"]).drop("file_name")


def session_playlist(events: DataFrame) -> DataFrame:
    """Songs per (user, session) in item order, with the user's full name."""
    rows = _played(events).select(user_id_int().alias("user_id"), F.col("sessionId").alias("session_id"),
                                  F.col("itemInSession").alias("item_in_session"), "artist", "song",
                                  full_name().alias("user_name"), "file_name")
    return latest_per_key(rows, ["user_id", "session_id", "item_in_session"], ["file_name"]).drop("file_name")


def song_listeners(events: DataFrame) -> DataFrame:
    """Every listener of a song, once each, with full name."""
    rows = _played(events).select("song", user_id_int().alias("user_id"), full_name().alias("user_name"),
                                  "file_name")
    return latest_per_key(rows, ["song", "user_id"], ["file_name"]).drop("file_name")


# Each table is stored for one question: a session's items, a user's session, a song's listeners.
SESSION_HISTORY = KeyedTable("session_history", ("session_id",), ("item_in_session",))
SESSION_PLAYLIST = KeyedTable("song_playlist_session", ("user_id", "session_id"), ("item_in_session",))
SONG_LISTENERS = KeyedTable("user_song_history", ("song",), ("user_id",))


def session_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist, song and length per (session, item), stored for lookups by session."""
    return SESSION_HISTORY.write(session_history(_events(spark, data_dir)),
                                 stable_output_dir(spark, "session_history", data_dir))


def session_playlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per (user, session) in play order with the user's name, stored for lookups."""
    return SESSION_PLAYLIST.write(session_playlist(_events(spark, data_dir)),
                                  stable_output_dir(spark, "song_playlist_session", data_dir))


def song_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of each song, stored for lookups by song."""
    return SONG_LISTENERS.write(song_listeners(_events(spark, data_dir)),
                                stable_output_dir(spark, "user_song_history", data_dir))


def largest_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of the song with most of them, looked up in the table stored by song."""
    table = song_listeners_job(spark, data_dir)
    most = table.where("song IS NOT NULL").groupBy("song").count().orderBy(F.desc("count"), "song").first()
    return SONG_LISTENERS.look_up(spark, {"song": most["song"]}) if most else table.limit(0)


LARGEST_AUDIENCE_SQL = """
WITH l AS (
  SELECT song, TRY_CAST(userId AS INTEGER) AS user_id, arg_max_null(firstName || ' ' || lastName, file_name) AS user_name
  FROM listen_events WHERE artist IS NOT NULL AND artist <> '' GROUP BY 1, 2
)
SELECT * FROM l WHERE song = (SELECT song FROM l WHERE song IS NOT NULL GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
"""


# ---------------------------------------------------------------------------
# Behaviour queries
# ---------------------------------------------------------------------------

def user_activity(events: DataFrame, user_id: str = "26") -> DataFrame:
    """Every event of one user, in ascending ``ts``."""
    return events.where(F.col("userId") == F.lit(user_id)).orderBy("ts")


USER_ACTIVITY_SQL = "SELECT * FROM listen_events WHERE userId = '26' ORDER BY ts"


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays per UTC hour of day."""
    return (plays(events).groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
                         .agg(F.count(F.lit(1)).alias("plays")))


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""


def anonymous_pages(events: DataFrame) -> DataFrame:
    """Per page: visits by logged-out visitors (blank user id), 0 when none."""
    return (events.where(F.col("page").isNotNull()).groupBy("page")
                  .agg(F.count_if(F.col("userId") == "").alias("blank_visits")))


ANONYMOUS_PAGES_SQL = """
SELECT page, count(*) FILTER (WHERE userId = '') AS blank_visits FROM listen_events
WHERE page IS NOT NULL GROUP BY page
"""


def anonymous_unvisited_pages(events: DataFrame) -> DataFrame:
    """Pages that logged-out visitors (blank user id) never reach: every page in the
    log minus the pages of blank-user rows, as a distributed set difference."""
    pages = events.where(F.col("page").isNotNull()).select("page")
    return except_distinct(pages, events.where(F.col("userId") == "").select("page"))


ANONYMOUS_UNVISITED_PAGES_SQL = """
SELECT DISTINCT page FROM listen_events WHERE page IS NOT NULL
EXCEPT SELECT page FROM listen_events WHERE userId = ''
"""


def users_by_gender(events: DataFrame) -> DataFrame:
    """Distinct users per recorded gender."""
    return (events.where((F.col("userId") != "") & F.col("gender").isNotNull())
                  .groupBy("gender").agg(F.count_distinct("userId").alias("users")))


USERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT userId) AS users FROM listen_events
WHERE userId <> '' AND gender IS NOT NULL GROUP BY gender
"""


def top_artist(events: DataFrame) -> DataFrame:
    """The most played artist or artists, ties all kept."""
    counts = events.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    return top_with_ties(counts, "plays")


TOP_ARTIST_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM listen_events WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""


def plays_between_markers(events: DataFrame, marker_page: str = "Home", frame: str = "range") -> DataFrame:
    """Mean plays per (user, period), periods cut at the marker page; periods with no
    play are left out. ``frame`` chooses ties by time (range) or by row position."""
    marked = markers_at_or_after(events, ["userId"], "ts", F.col("page") == marker_page, "period", frame=frame,
                                 tie_breakers=("sessionId", "itemInSession", "page"))
    per_period = (marked.groupBy("userId", "period")
                        .agg(F.count_if(F.col("page") == "NextSong").alias("n"))
                        .where(F.col("n") > 0))
    return per_period.agg(F.avg("n").alias("avg_plays"))


PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH p AS (
  SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM listen_events
), g AS (SELECT userId, period, count(*) FILTER (WHERE page = 'NextSong') AS n FROM p GROUP BY 1, 2)
SELECT avg(n) AS avg_plays FROM g WHERE n > 0
"""

PLAYS_BETWEEN_HOME_VISITS_ROWS_SQL = """
WITH p AS (
  SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, page DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM listen_events
), g AS (SELECT userId, period, count(*) FILTER (WHERE page = 'NextSong') AS n FROM p GROUP BY 1, 2)
SELECT avg(n) AS avg_plays FROM g WHERE n > 0
"""


def downgrade_phases(events: DataFrame) -> DataFrame:
    """Each event of a known user with the number of the user's downgrade submissions
    at or after it."""
    known = events.where(F.col("userId") != "")
    marked = markers_at_or_after(known, ["userId"], "ts", F.col("page") == "Submit Downgrade", "phase")
    return marked.select(F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"), "page", "level", "phase")


DOWNGRADE_PHASES_SQL = """
SELECT userId AS user_id, ts, sessionId AS session_id, itemInSession AS item_in_session, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
         OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM listen_events WHERE userId <> ''
"""


def plays_per_session(events: DataFrame) -> DataFrame:
    """Mean plays (rows with a song) per session, sessions without plays counting 0."""
    per_session = events.groupBy("sessionId").agg(F.count("song").alias("n"))
    return per_session.agg(F.avg("n").alias("avg_plays"))


PLAYS_PER_SESSION_SQL = """
SELECT avg(n) AS avg_plays FROM (SELECT sessionId, count(song) AS n FROM listen_events GROUP BY sessionId)
"""


def song_title_counts(events: DataFrame) -> DataFrame:
    """Plays per exact song text."""
    return events.where(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))


SONG_TITLE_COUNTS_SQL = "SELECT song, count(*) AS plays FROM listen_events WHERE song IS NOT NULL GROUP BY song"


def play_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays, plays matching the catalogue on title and artist, and the distinct songs
    and artists reached.

    Plays are first counted per (song, artist), so a hot song is one row before it
    meets the catalogue; the catalogue's keys are de-duplicated the same way.
    """
    per_key = plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    catalogue = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id",
                             "artist_id")
    cat_keys = catalogue.select("song", "artist").distinct().withColumn("_hit", F.lit(True))
    play_side = per_key.join(cat_keys, ["song", "artist"], "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).cast("long").alias("matched_plays"))
    reached = catalogue.join(per_key.select("song", "artist"), ["song", "artist"], "left_semi").agg(
        F.count_distinct("song_id").alias("matched_songs"), F.count_distinct("artist_id").alias("matched_artists"))
    # Two one-row aggregates stacked and folded into one row (no cartesian product).
    null = F.lit(None).cast("long")
    stacked = play_side.select("plays", "matched_plays", null.alias("matched_songs"), null.alias("matched_artists")
                               ).unionByName(reached.select(null.alias("plays"), null.alias("matched_plays"),
                                                            "matched_songs", "matched_artists"))
    return stacked.agg(*[F.max(c).alias(c) for c in ("plays", "matched_plays", "matched_songs", "matched_artists")])


PLAY_MATCH_RATE_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
m AS (SELECT DISTINCT s.song_id, s.artist_id FROM song_catalog s
      WHERE EXISTS (SELECT 1 FROM p WHERE p.song = s.title AND p.artist = s.artist_name))
SELECT (SELECT count(*) FROM p) AS plays,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM song_catalog s
                                             WHERE p.song = s.title AND p.artist = s.artist_name)) AS matched_plays,
       (SELECT count(DISTINCT song_id) FROM m) AS matched_songs,
       (SELECT count(DISTINCT artist_id) FROM m) AS matched_artists
"""


def play_length_summary(events: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of play lengths."""
    lengths = events.where(F.col("length").isNotNull())
    return lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"),
                       F.stddev_samp("length").alias("stddev"), F.min("length").alias("min_length"),
                       F.max("length").alias("max_length"))


PLAY_LENGTH_SUMMARY_SQL = """
SELECT count(*) AS n, avg(length) AS mean, stddev_samp(length) AS stddev, min(length) AS min_length,
       max(length) AS max_length FROM listen_events WHERE length IS NOT NULL
"""


def user_activity_job(spark, data_dir):
    """Every event of user 26 in time order."""
    return user_activity(_events(spark, data_dir))


def plays_by_hour_job(spark, data_dir):
    """Song plays per UTC hour of day."""
    return plays_by_hour(_events(spark, data_dir))


def anonymous_pages_job(spark, data_dir):
    """Visits by logged-out visitors per page, zero for pages they never reach."""
    return anonymous_pages(_events(spark, data_dir))


def anonymous_unvisited_pages_job(spark, data_dir):
    """Pages logged-out visitors never reach."""
    return anonymous_unvisited_pages(_events(spark, data_dir))


def users_by_gender_job(spark, data_dir):
    """Distinct users per recorded gender."""
    return users_by_gender(_events(spark, data_dir))


def top_artist_job(spark, data_dir):
    """The most played artist or artists."""
    return top_artist(_events(spark, data_dir))


def plays_between_home_visits_job(spark, data_dir):
    """Mean songs played between home-page visits, periods cut by time."""
    return plays_between_markers(_events(spark, data_dir), "Home", frame="range")


def plays_between_home_visits_rows_job(spark, data_dir):
    """Mean songs played between home-page visits, periods cut by row position."""
    return plays_between_markers(_events(spark, data_dir), "Home", frame="rows")


def downgrade_phases_job(spark, data_dir):
    """Each event of a known user with its phase relative to later downgrades."""
    return downgrade_phases(_events(spark, data_dir))


def plays_per_session_job(spark, data_dir):
    """Mean songs played per session."""
    return plays_per_session(_events(spark, data_dir))


def song_title_counts_job(spark, data_dir):
    """Plays per exact song text."""
    return song_title_counts(_events(spark, data_dir))


def play_match_rate_job(spark, data_dir):
    """How many plays, songs and artists resolve to the song catalogue."""
    return play_match_rate(_events(spark, data_dir), _songs(spark, data_dir))


def play_length_summary_job(spark, data_dir):
    """Count, mean, standard deviation, minimum and maximum of play lengths."""
    return play_length_summary(_events(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL statements of the fact and query-shaped tables (for comparison in tests)
# ---------------------------------------------------------------------------

LISTENING_STAR_HOURLY_SQL = """
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
s AS (SELECT title, artist_name, round(duration) AS len, song_id, artist_id FROM song_catalog)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(to_timestamp(floor(p.ts / 1000)), '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       to_timestamp(floor(p.ts / 1000)) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = s.len
"""

CONSOLIDATE_EVENT_FILES_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM listen_events WHERE artist IS NOT NULL AND artist <> ''
"""

SESSION_HISTORY_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       arg_max(artist, file_name) AS artist, arg_max(song, file_name) AS song,
       CAST(arg_max(length, file_name) AS FLOAT) AS length
FROM listen_events WHERE artist IS NOT NULL AND artist <> '' GROUP BY 1, 2
"""

SESSION_PLAYLIST_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       arg_max(artist, file_name) AS artist, arg_max(song, file_name) AS song,
       arg_max(firstName || ' ' || lastName, file_name) AS user_name
FROM listen_events WHERE artist IS NOT NULL AND artist <> '' GROUP BY 1, 2, 3
"""

SONG_LISTENERS_SQL = """
SELECT song, TRY_CAST(userId AS INTEGER) AS user_id, arg_max(firstName || ' ' || lastName, file_name) AS user_name
FROM listen_events WHERE artist IS NOT NULL AND artist <> '' GROUP BY 1, 2
"""


def level_changes(events: DataFrame) -> DataFrame:
    """Users seen both free and paid, with the UTC time of their first paid play (NULL if
    they played nothing while paid)."""
    paid_play = (F.col("page") == "NextSong") & (F.col("level") == "paid")
    seen = lambda level: F.coalesce(F.max(F.col("level") == level), F.lit(False))
    users = events.where(F.col("userId") != "").groupBy(F.col("userId").alias("user_id")).agg(
        seen("free").alias("free"), seen("paid").alias("paid"), F.min(F.when(paid_play, F.col("ts"))).alias("ts"))
    return users.where("free AND paid").select("user_id", F.timestamp_millis("ts").alias("first_paid_play"))


def level_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose level changes between free and paid."""
    return level_changes(read_table(spark, data_dir, "listen_events"))


ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def normalize_song_catalog(spark: SparkSession, songs: DataFrame, root: str) -> DataFrame:
    """Split the catalogue into an artist and a song table under ``root`` and join them again.

    Artists are one when all five artist columns agree, NULL agreeing with NULL. Repeated
    catalogue rows become one song. Raises ValueError unless the join gives back exactly
    the distinct catalogue rows.
    """
    rows = songs.distinct()
    artists = with_unique_ids(songs.select(ARTIST_COLUMNS).distinct(), "artist_key").select("artist_key", *ARTIST_COLUMNS)
    artists = replace_table(spark, artists, "catalog_artists", f"{root}/artists")
    same = [rows[c].eqNullSafe(artists[c]) for c in ARTIST_COLUMNS]
    own = [c for c in songs.columns if c not in ARTIST_COLUMNS]
    linked = rows.join(artists, same).select("artist_key", *own)
    linked = replace_table(spark, with_unique_ids(linked, "song_key"), "catalog_songs", f"{root}/songs")
    joined = linked.join(artists, "artist_key").select("artist_key", "song_key", *songs.columns)
    restored = joined.select(songs.columns)
    if not restored.exceptAll(rows).isEmpty() or not rows.exceptAll(restored).isEmpty():
        raise ValueError("The artist and song tables do not restore the catalogue.")
    return joined


def normalize_song_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song catalogue as artist and song tables, joined again."""
    return normalize_song_catalog(spark, _songs(spark, data_dir), stable_output_dir(spark, "song_catalog", data_dir))
