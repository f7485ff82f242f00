"""Web-server access logs: parse raw lines into typed requests, then rank hosts,
paths and response sizes.

Parsing is two regular-expression passes per line, both built-in expressions: one
``rlike`` decides whether the line parses, one ``regexp_replace`` rewrites a parsed
line into its nine fields joined by a control character, which ``split`` then cuts.
A malformed line is kept with NULL fields and ``parsed`` false; no line fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import top_k
from lakeshore.sources.tables import read_table

# English month abbreviations as written in access-log times.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# host identd user [dd/MMM/yyyy:HH:mm:ss +zzzz] "method endpoint protocol" status size
ACCESS_LINE_PATTERN = (
    r"^(\S+) (\S+) (\S+) \[(\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r"\"(\S+) (\S+)\s*(\S*)\" (\d{3}) ([^\s\x{85}\x{2028}\x{2029}]+)"
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_SEP = "\n"  # no field of a line that parses holds one


def _split_fields(value):
    """The nine fields of a parsed line (one regular-expression rewrite, then a split)."""
    return F.split(F.regexp_replace(value, ACCESS_LINE_PATTERN + r"[\s\S]*",
                                    _SEP.join(f"${i}" for i in range(1, 10))), _SEP)


def _typed(staged: DataFrame, keep_size_text: bool) -> DataFrame:
    ok = F.col("parsed")
    part = [F.when(ok, F.get(F.col("_f"), i)) for i in range(9)]
    size_text = part[8]
    size = (F.when(size_text == "-", F.lit(0).cast("long"))
             .when(size_text.rlike(r"^\d+$"), size_text.try_cast("long")))
    return staged.select(
        "value",
        part[0].alias("host"), part[1].alias("identd"), part[2].alias("client_user"),
        F.try_to_timestamp(part[3], F.lit(ACCESS_TIME_FORMAT)).alias("time"),
        part[4].alias("method"), part[5].alias("endpoint"),
        F.when(part[6] != "", part[6]).alias("protocol"),
        part[7].cast("int").alias("status"), size.alias("size"), "parsed",
        *([size_text.alias("size_text")] if keep_size_text else []))


def parse_access_log(lines: DataFrame, column: str = "value", keep_size_text: bool = False) -> DataFrame:
    """One row per line: host, identd, client_user, time (UTC), method, endpoint,
    protocol (NULL when empty), status, size (``-`` is 0) and ``parsed``.
    ``keep_size_text`` adds the size field as written (``size_text``).

    Per line there is one regex test and one rewrite; every output column reads the
    split fields, so neither is repeated per column.
    """
    value = F.col(column)
    staged = lines.select(value.alias("value"),
                          F.coalesce(value.rlike(ACCESS_LINE_PATTERN), F.lit(False)).alias("parsed"),
                          _split_fields(value).alias("_f"))
    return _typed(staged, keep_size_text)


def requests(lines: DataFrame, column: str = "value", keep_size_text: bool = False) -> DataFrame:
    """The lines that parse, typed. The regex test is the filter itself, so the
    fields are only cut from lines that pass it."""
    value = F.col(column)
    passed = lines.where(value.rlike(ACCESS_LINE_PATTERN))
    staged = passed.select(value.alias("value"), F.lit(True).alias("parsed"), _split_fields(value).alias("_f"))
    return _typed(staged, keep_size_text)


def top_hosts(lines: DataFrame, k: int = 10) -> DataFrame:
    counts = requests(lines).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, F.desc("requests"), F.asc("host"))


def top_endpoints(lines: DataFrame, k: int = 10) -> DataFrame:
    counts = requests(lines).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, F.desc("requests"), F.asc("endpoint"))


def largest_responses(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` requests with the largest numeric size (a size of ``-`` or text is
    not a number and is left out).

    The numeric test is part of the ordering key and non-numbers are dropped after
    the top-k, so no filter is pushed under the parse to repeat its regexes.
    """
    rows = requests(lines, keep_size_text=True).withColumn(
        "_key", F.when(F.col("size_text") != "-", F.col("size")))
    best = top_k(rows, k, F.desc_nulls_last("_key"), F.asc("value"))
    return best.where(F.col("_key").isNotNull()).select("value", "host", "endpoint", "status", "size")


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``parse_access_log`` over the tables under ``data_dir``."""
    return parse_access_log(read_table(spark, data_dir, "access_lines"))


def top_hosts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_hosts`` over the tables under ``data_dir``."""
    return top_hosts(read_table(spark, data_dir, "access_lines"))


def top_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_endpoints`` over the tables under ``data_dir``."""
    return top_endpoints(read_table(spark, data_dir, "access_lines"))


def largest_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``largest_responses`` over the tables under ``data_dir``."""
    return largest_responses(read_table(spark, data_dir, "access_lines"))


_PARSED_SQL = """
WITH m AS (
  SELECT value, regexp_extract(value, '{p}', ['host', 'identd', 'client_user', 't', 'method', 'endpoint',
                                                'protocol', 'status', 'size']) AS g,
         regexp_matches(value, '{p}') AS parsed
  FROM access_lines
)
""".format(p=ACCESS_LINE_PATTERN.replace("'", "''"))

TOP_HOSTS_SQL = _PARSED_SQL + """
SELECT g.host AS host, count(*) AS requests FROM m WHERE parsed GROUP BY 1 ORDER BY requests DESC, host LIMIT 10
"""

TOP_ENDPOINTS_SQL = _PARSED_SQL + """
SELECT g.endpoint AS endpoint, count(*) AS requests FROM m WHERE parsed GROUP BY 1
ORDER BY requests DESC, endpoint LIMIT 10
"""

LARGEST_RESPONSES_SQL = _PARSED_SQL + """
SELECT value, g.host AS host, g.endpoint AS endpoint, CAST(g.status AS INTEGER) AS status,
       CAST(g.size AS BIGINT) AS size
FROM m WHERE parsed AND regexp_full_match(g.size, '[0-9]+')
ORDER BY size DESC, value LIMIT 10
"""

PARSE_ACCESS_LOG_SQL = _PARSED_SQL + """
SELECT value,
       CASE WHEN parsed THEN g.host END AS host, CASE WHEN parsed THEN g.identd END AS identd,
       CASE WHEN parsed THEN g.client_user END AS client_user,
       CASE WHEN parsed THEN try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') END AS time,
       CASE WHEN parsed THEN g.method END AS method, CASE WHEN parsed THEN g.endpoint END AS endpoint,
       CASE WHEN parsed AND g.protocol <> '' THEN g.protocol END AS protocol,
       CASE WHEN parsed THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN NOT parsed THEN NULL WHEN g.size = '-' THEN 0
            WHEN regexp_full_match(g.size, '[0-9]+') THEN TRY_CAST(g.size AS BIGINT) END AS size,
       coalesce(parsed, false) AS parsed
FROM m
"""
