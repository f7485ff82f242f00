"""Keep the songplays fact current as log and song files arrive.

Two file streams (``readStream`` with declared schemas) feed ``foreachBatch``
handlers under ``trigger(availableNow=True)``: every new file is processed once,
and the streaming checkpoints let a stopped refresh resume without loss or double
counting. State lives in three stored tables under one root:

* ``plays``      - one row per play key (user, session, item, ts);
* ``song_match`` - per (title, artist) the smallest song id and its artist;
* ``users``      - per user the attributes of the latest play by ``ts``.

Each table has a settled part, with one row per key, and an added part, to which batches
only append; which row of a key counts is decided when the table is read. So a write that
fails cannot harm what is stored, a batch that runs again adds rows that change nothing,
and the cost of a batch depends on its own size alone. A read shuffles the added rows and
those settled rows whose keys they touch, not the whole history. Once the added part has
outgrown the settled one, both are rewritten as a new settled part in a folder of its own,
and one appended row makes that folder the current one. A stop before that row leaves the
old folder in force. Superseded folders stay, for readers that still use them.

The fact joins the plays to the song match at read time, so plays that arrived before
their song are matched as soon as the song arrives, and the result always equals a full
reload.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import epoch_ms_to_timestamp
from lakeshore.operators.dedup import latest_per_key
from lakeshore.sources.files import read_if_present
from lakeshore.sources.schemas import LOG_EVENT_SCHEMA, SONG_FILE_SCHEMA

PLAY_KEY = ["userId", "sessionId", "itemInSession", "ts"]
# What the fact takes from a play, and what decides between repeated ones.
FACT_SOURCES = [*PLAY_KEY, "song", "artist", "level", "location", "userAgent", "page", "file_name"]
SONG_KEY = ["title", "artist_name"]
USER_ORDER = ["ts", "file_name", "sessionId", "itemInSession"]
MATCH_SCHEMA = "title STRING, artist_name STRING, song_id STRING, artist_id STRING"
USER_SCHEMA = ("user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING, "
               "ts BIGINT, file_name STRING, sessionId INT, itemInSession INT")
CURRENT_SCHEMA = "number INT, folder STRING"


def known_plays(events: DataFrame) -> DataFrame:
    """Plays of known users."""
    return events.where((F.col("userId") != "") & (F.col("page") == "NextSong"))


def latest_plays(events: DataFrame) -> DataFrame:
    """Plays of known users, one row per play key: the one from the latest file."""
    return latest_per_key(known_plays(events), PLAY_KEY, ["file_name"])


def song_match(songs: DataFrame) -> DataFrame:
    """One row per (title, artist): the smallest song id and that row's artist id."""
    best = songs.groupBy("title", "artist_name").agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
    return best.select("title", "artist_name", F.col("m.song_id").alias("song_id"),
                       F.col("m.artist_id").alias("artist_id"))


def latest_users(users: DataFrame) -> DataFrame:
    """One row per user: the attributes of the latest play."""
    return latest_per_key(users, ["user_id"], USER_ORDER)


# Of each stored table: its schema, its key, and how the row of a key is chosen.
TABLES = {"plays": (LOG_EVENT_SCHEMA, PLAY_KEY, latest_plays),
          "song_match": (MATCH_SCHEMA, SONG_KEY, song_match),
          "users": (USER_SCHEMA, ["user_id"], latest_users)}


def settle_added(settled: DataFrame, added: DataFrame, key: list[str],
                 settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``settle`` over all rows, where ``settled`` has one row per key already: only its rows
    whose keys ``added`` touches are settled again. NULLs in a key are equal."""
    touched = added.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct()
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    again = settle(settled.join(touched, same, "left_semi").unionByName(added))
    return settled.join(touched, same, "left_anti").unionByName(again)


def songplays_fact(plays: DataFrame, match: DataFrame) -> DataFrame:
    """Plays (one row per play key) left-joined to the song match, as the fact."""
    joined = plays.join(match, (plays.song == match.title) & (plays.artist == match.artist_name), "left")
    songplay_id = F.md5(F.concat_ws("|", F.col("userId"), F.col("sessionId").cast("string"),
                                    F.col("itemInSession").cast("string"), F.col("ts").cast("string")))
    return joined.select(
        songplay_id.alias("songplay_id"), epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").try_cast("int").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        F.col("itemInSession").alias("item_in_session"))


class LogRefresher:
    """Incremental refresh of the listening fact from arriving log and song files."""

    def __init__(self, spark: SparkSession, events_dir: str, songs_dir: str, root: str,
                 source_format: str = "parquet", files_per_batch: int = 64, files_before_compaction: int = 1000):
        self.spark = spark
        self.events_dir = events_dir
        self.songs_dir = songs_dir
        self.root = root.rstrip("/")
        self.format = source_format
        self.files_per_batch = files_per_batch
        self.files_before_compaction = files_before_compaction
        self.number, self.folder = self._current()

    # -- stored tables ---------------------------------------------------------------
    def _current(self) -> tuple[int, str]:
        """Number and name of the folder in force, the one named last."""
        named = read_if_present(self.spark, f"{self.root}/current", CURRENT_SCHEMA)
        last = None if named is None else named.orderBy(F.desc("number")).first()
        return (last.number, last.folder) if last else (0, "first")

    def _append(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{self.folder}/{table}/added")

    def _part(self, table: str, part: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/{self.folder}/{table}/{part}", TABLES[table][0])

    def stored(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """A stored table with one row per key. With ``columns``, which must hold those that
        decide on the row of a key, only these are read and shuffled."""
        schema, key, settle = TABLES[table]
        settled, added = (part.select(*columns) if part is not None and columns else part
                          for part in (self._part(table, "settled"), self._part(table, "added")))
        if added is None:
            return self.spark.createDataFrame([], schema) if settled is None else settled
        return settle(added) if settled is None else settle_added(settled, added, key, settle)

    def _outgrown(self, table: str) -> bool:
        settled, added = (part.inputFiles() if part is not None else []
                          for part in (self._part(table, "settled"), self._part(table, "added")))
        return len(added) > max(self.files_before_compaction, len(settled))

    def compact(self) -> None:
        """Write every table with one row per key into a new folder and make it the current one."""
        folder = f"settled-{uuid.uuid4().hex[:12]}"
        for table in TABLES:
            self.stored(table).write.parquet(f"{self.root}/{folder}/{table}/settled")
        self._name_current(self.number + 1, folder)

    def _name_current(self, number: int, folder: str) -> None:
        self.spark.createDataFrame([(number, folder)], CURRENT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/current")
        self.number, self.folder = number, folder

    # -- batch handlers ----------------------------------------------------------------
    def _events_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Repeated plays are settled on reading, and a user's latest play is the same with them.
        plays = known_plays(batch)
        self._append(plays, "plays")
        users = plays.select(F.col("userId").try_cast("int").alias("user_id"), F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level", *USER_ORDER)
        self._append(latest_users(users.where(F.col("user_id").isNotNull())), "users")

    def _songs_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._append(song_match(batch), "song_match")

    def _run(self, directory: str, schema: str, handler, name: str) -> None:
        stream = (self.spark.readStream.schema(schema).format(self.format)
                  .option("maxFilesPerTrigger", self.files_per_batch).load(directory))
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def refresh(self) -> DataFrame:
        """Process every file not seen before, then return the current fact."""
        self._run(self.songs_dir, SONG_FILE_SCHEMA, self._songs_batch, "songs")
        self._run(self.events_dir, LOG_EVENT_SCHEMA, self._events_batch, "events")
        if any(self._outgrown(table) for table in TABLES):
            self.compact()
        return self.songplays()

    # -- the fact ----------------------------------------------------------------------
    def songplays(self) -> DataFrame:
        return songplays_fact(self.stored("plays", FACT_SOURCES), self.stored("song_match"))

    def users(self) -> DataFrame:
        return self.stored("users").select("user_id", "first_name", "last_name", "gender", "level")


def full_reload(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The same fact computed in one batch from all files (what a refresh must equal)."""
    return songplays_fact(latest_plays(events), song_match(songs))


REFRESH_NEW_LOG_FILES_SQL = """
WITH p AS (
  SELECT * FROM listen_events WHERE userId <> '' AND page = 'NextSong'
), latest AS (
  SELECT userId, sessionId, itemInSession, ts, max(file_name) AS file_name FROM p GROUP BY 1, 2, 3, 4
), one AS (
  SELECT p.userId, p.sessionId, p.itemInSession, p.ts, any_value(p.level) AS level, any_value(p.song) AS song,
         any_value(p.artist) AS artist, any_value(p.location) AS location, any_value(p.userAgent) AS userAgent
  FROM p JOIN latest l ON p.userId = l.userId AND p.sessionId = l.sessionId AND p.itemInSession = l.itemInSession
       AND p.ts = l.ts AND p.file_name = l.file_name
  GROUP BY 1, 2, 3, 4
), m AS (
  SELECT title, artist_name, min(song_id) AS song_id FROM song_catalog GROUP BY 1, 2
), ms AS (
  SELECT m.title, m.artist_name, m.song_id, min(s.artist_id) AS artist_id
  FROM m JOIN song_catalog s ON s.title = m.title AND s.artist_name = m.artist_name AND s.song_id = m.song_id
  GROUP BY 1, 2, 3
)
SELECT md5(one.userId || '|' || CAST(one.sessionId AS VARCHAR) || '|' || CAST(one.itemInSession AS VARCHAR) || '|'
           || CAST(one.ts AS VARCHAR)) AS songplay_id,
       make_timestamp(one.ts * 1000) AS start_time, TRY_CAST(one.userId AS INTEGER) AS user_id, one.level,
       ms.song_id, ms.artist_id, one.sessionId AS session_id, one.location, one.userAgent AS user_agent,
       one.itemInSession AS item_in_session
FROM one LEFT JOIN ms ON one.song = ms.title AND one.artist = ms.artist_name
"""


def refresh_new_log_files(spark: SparkSession, events_dir: str, songs_dir: str, root: str,
                          source_format: str = "parquet", files_per_batch: int = 64) -> DataFrame:
    """Run one refresh over the landing folders and return the current fact."""
    return LogRefresher(spark, events_dir, songs_dir, root, source_format, files_per_batch).refresh()
