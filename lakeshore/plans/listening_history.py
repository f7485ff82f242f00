"""Typed staging of the listening logs, users over time, and how songs are received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import epoch_ms_to_timestamp
from lakeshore.functions.values import required, whole_text_number
from lakeshore.operators.loading import replace_table
from lakeshore.operators.quality import DataQualityError
from lakeshore.plans.listening import plays
from lakeshore.session import stable_output_dir
from lakeshore.sources.staging import cleanse_strings
from lakeshore.sources.tables import read_table

TEXT_WIDTH = 256
DAY_MS = 86_400_000


def texts_staged(rows: DataFrame) -> DataFrame:
    """Blank texts become NULL and long ones are cut to the width of the staging columns."""
    return cleanse_strings(rows, dict.fromkeys(rows.columns, TEXT_WIDTH))


def staged_events(events: DataFrame, strict: bool = False) -> DataFrame:
    """Log events as the warehouse stages them: clean texts, a timestamp, an integer user id.

    A user id that is no whole number is NULL, or with ``strict`` stops the job.
    """
    user = whole_text_number(F.col("userId"))
    if strict:
        user = required(F.when(F.col("userId").rlike(r"\S"), F.col("userId")), user, "a whole number in column userId")
    typed = events.drop("file_name").withColumns({"ts": epoch_ms_to_timestamp("ts"), "userId": user})
    return texts_staged(typed)


def stage_listening_sources_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Replace both staging tables, ``staging_events`` and ``staging_songs``; return the events."""
    events = staged_events(read_table(spark, data_dir, "listen_events"), strict)
    songs = texts_staged(read_table(spark, data_dir, "song_catalog").drop("file_name"))
    replace_table(spark, songs, "staging_songs", stable_output_dir(spark, "staging_songs", data_dir))
    return replace_table(spark, events, "staging_events", stable_output_dir(spark, "staging_events", data_dir))


# --- users over time ------------------------------------------------------------------

STATE = ["firstName", "lastName", "gender", "level"]


def where_state_changes(states: DataFrame, *within: str) -> DataFrame:
    """The rows whose ``state`` differs from that of the row before, by ``ts`` within some columns."""
    before = F.lag("state").over(Window.partitionBy(*within).orderBy("ts"))
    return states.withColumn("_before", before).filter(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before")


def user_history(events: DataFrame) -> DataFrame:
    """A row per period in which a user's name, gender and level stayed the same.

    Of events at one moment the last counts. Each user's days are compared on their own
    first, so that of a very busy user only the changes meet in one task.
    """
    order = ["sessionId", "itemInSession", "level", "firstName", "lastName", "gender"]
    moments = events.filter("userId <> ''").groupBy("userId", "ts").agg(F.max(F.struct(*order)).alias("last"))
    states = moments.select("userId", "ts", F.struct(*[F.col(f"last.{c}") for c in STATE]).alias("state"),
                            F.floor(F.col("ts") / DAY_MS).alias("day"))
    changes = where_state_changes(where_state_changes(states, "userId", "day"), "userId")
    until = F.lead("ts").over(Window.partitionBy("userId").orderBy("ts"))
    return changes.select(F.col("userId").alias("user_id"), F.col("state.firstName").alias("first_name"),
                          F.col("state.lastName").alias("last_name"), F.col("state.gender"), F.col("state.level"),
                          epoch_ms_to_timestamp("ts").alias("valid_from"), epoch_ms_to_timestamp(until).alias("valid_to"))


def check_periods(events: DataFrame, history: DataFrame) -> None:
    """Raise ``DataQualityError`` if a play of a known user falls in no period or in several."""
    moments = plays(events, known_users_only=True).select("userId", epoch_ms_to_timestamp("ts").alias("at")).distinct()
    inside = (F.col("userId") == F.col("user_id")) & (F.col("at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    wrong = moments.join(history, inside, "left").groupBy("userId", "at").agg(F.count("user_id").alias("periods")).filter("periods <> 1")
    found = wrong.limit(1).collect()
    if found:
        raise DataQualityError(f"a play of user {found[0].userId} at {found[0]['at']} falls in {found[0].periods} periods")


def user_history_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users' history, replacing its earlier version, check it and return it."""
    events = read_table(spark, data_dir, "listen_events")
    history = replace_table(spark, user_history(events), "dim_user_history", stable_output_dir(spark, "dim_user_history", data_dir))
    check_periods(events, history)
    return history


# --- songs ----------------------------------------------------------------------------

REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def song_reactions(events: DataFrame) -> DataFrame:
    """Plays and reactions per song; a reaction counts for the song played before it in its session."""
    played = (F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull()
    rows = events.drop("file_name").filter(played | F.col("page").isin(*REACTIONS)).distinct()
    earlier = Window.partitionBy("userId", "sessionId").orderBy("itemInSession").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(played, F.struct("itemInSession", "ts", "artist", "song"))).over(earlier)
    credited = rows.withColumn("latest", latest).select(
        "page", *[F.when(played, F.col(c)).otherwise(F.col(f"latest.{c}")).alias(c) for c in ("artist", "song")])
    return credited.filter("song IS NOT NULL").groupBy("artist", "song").agg(
        F.count_if(F.col("page") == "NextSong").alias("plays"), *[F.count_if(F.col("page") == p).alias(n) for p, n in REACTIONS.items()])


def plain_name(text: Column) -> Column:
    """Letters, marks and numbers in lower case, single blanks between; NULL if there are none."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(""))


def catalog_name_anomalies(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played names that the catalogue does not have, and what is probably wrong with them.

    ``finding`` is ``spelling`` if a song of the catalogue has the same plain names, ``new
    song`` if only an artist has, and ``new artist`` otherwise.
    """
    known = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    pairs = plays(events).filter("artist IS NOT NULL AND song IS NOT NULL").groupBy("artist", "song").agg(F.count("*").alias("plays"))
    unknown = pairs.join(known, ["artist", "song"], "left_anti").withColumns({"_artist": plain_name(F.col("artist")), "_song": plain_name(F.col("song"))})
    plain = songs.select(plain_name(F.col("artist_name")).alias("_artist"), plain_name(F.col("title")).alias("_song"), "song_id", "artist_id")
    titles = plain.groupBy("_artist", "_song").agg(F.min(F.struct("song_id", "artist_id")).alias("same"))
    artists = plain.groupBy("_artist").agg(F.min("artist_id").alias("known_artist"))
    found = unknown.join(titles, ["_artist", "_song"], "left").join(artists, "_artist", "left")
    finding = F.when(F.col("same").isNotNull(), "spelling").when(F.col("known_artist").isNotNull(), "new song").otherwise("new artist")
    return found.select("artist", "song", "plays", finding.alias("finding"), F.col("same.song_id").alias("song_id"),
                        F.coalesce("same.artist_id", "known_artist").alias("artist_id"))


def song_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_reactions(read_table(spark, data_dir, "listen_events"))


def catalog_name_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_name_anomalies(read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog"))


SONG_REACTIONS_SQL = """
WITH rows AS (SELECT DISTINCT * EXCLUDE (file_name) FROM listen_events),
played AS (SELECT * FROM rows WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
reactions AS (SELECT row_number() OVER () AS id, * FROM rows WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
credited AS (
  SELECT r.page, p.artist, p.song FROM reactions r JOIN played p
    ON p.userId = r.userId AND p.sessionId = r.sessionId AND p.itemInSession < r.itemInSession
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.itemInSession DESC, p.ts DESC, p.artist DESC, p.song DESC) = 1)
SELECT artist, song, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM (SELECT page, artist, song FROM played UNION ALL SELECT * FROM credited) GROUP BY artist, song
"""

STAGE_LISTENING_SOURCES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN regexp_matches({c}, '[^ \\t\\n\\r\\f\\v]') THEN substr({c}, 1, 256) END AS {c}" if kind == "text" else kind
    for c, kind in [(c, "text") for c in ("artist", "auth", "firstName", "gender")] + [("", "itemInSession"), ("lastName", "text"), ("", "length")]
    + [(c, "text") for c in ("level", "location", "method", "page")] + [("", "registration"), ("", "sessionId"), ("song", "text"), ("", "status"),
       ("", "make_timestamp(ts * 1000) AS ts"), ("userAgent", "text"),
       ("", "CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN try_cast(userId AS INTEGER) END AS userId")]) + " FROM listen_events"

USER_HISTORY_SQL = """
WITH moments AS (
  SELECT userId, ts, firstName, lastName, gender, level FROM listen_events WHERE userId <> ''
  QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY sessionId DESC, itemInSession DESC, level DESC NULLS LAST,
                             firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) = 1),
changes AS (
  SELECT *, lag(ts) OVER w IS NULL OR (firstName, lastName, gender, level) IS DISTINCT FROM
         (lag(firstName) OVER w, lag(lastName) OVER w, lag(gender) OVER w, lag(level) OVER w) AS fresh
  FROM moments WINDOW w AS (PARTITION BY userId ORDER BY ts))
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to
FROM changes WHERE fresh
"""
