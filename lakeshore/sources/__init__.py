"""Declared schemas, readers and sinks."""

from lakeshore.sources.schemas import TABLE_SCHEMAS, LOG_EVENT_SCHEMA, SONG_FILE_SCHEMA
from lakeshore.sources.tables import read_table, load_tables

__all__ = ["TABLE_SCHEMAS", "LOG_EVENT_SCHEMA", "SONG_FILE_SCHEMA", "read_table", "load_tables"]
