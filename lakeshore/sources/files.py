"""Readers and sinks for raw files and lake tables.

Paths are any Hadoop file-system URI. Readers always take a declared schema for
pipelines (no inference pass); writers repartition by the partition columns first
so that each task writes whole partitions and the lake does not fill with small files.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeshore.session import local_path, new_output_dir


# --- readers ----------------------------------------------------------------------

def scan_json(spark: SparkSession, path: str, schema: str, recursive: bool = True,
              glob: str | None = None, with_file_name: str | None = None,
              multi_line: bool = False, strict: bool = False) -> DataFrame:
    """JSON files under ``path`` with a declared schema. With ``strict`` a document that does
    not fit it stops the job; otherwise what does not fit is NULL.

    ``with_file_name`` adds the source file's path (from the hidden ``_metadata``
    column), which keeps lineage for "latest file wins" rules.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if multi_line:
        reader = reader.option("multiLine", "true")
    if strict:
        reader = reader.option("mode", "FAILFAST")
    df = reader.json(path)
    if with_file_name:
        df = df.withColumn(with_file_name, F.col("_metadata.file_path"))
    return df


def scan_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
             null_value: str | None = None, date_format: str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Delimited files with a declared schema; doubled quotes inside fields are read back.

    ``multi_line`` allows line breaks inside quoted fields. Each file is then read by one
    task, while otherwise large files are split.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
              .option("escape", '"').option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write.

    With the declared ``schema``, a folder that a failed first write left without files
    reads as an empty table. Any other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of plain or compressed text files."""
    return spark.read.text(path)


# --- sinks ------------------------------------------------------------------------

def cluster_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition ``columns`` before a partitioned write.

    A rebalance, not a plain repartition: adaptive execution keeps rows of one
    partition value together but splits a value that outgrows the advisory partition
    size over several tasks, so one large month or one hot key does not end up in a
    single writer task. The split is deterministic, so retried tasks write the same rows.
    """
    return df.hint("rebalance", *columns)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = (), compression: str = "snappy",
                  only_present_partitions: bool = False, many_folders: bool = False) -> str:
    """Write Parquet, optionally in ``col=value`` folders; returns ``path``.

    With partition columns the rows are first clustered by them (see
    ``cluster_for_write``), so a partition folder gets few, large files. An overwrite
    replaces the whole table, or with ``only_present_partitions`` only the partitions
    present in ``df``.

    ``many_folders`` suits partition columns with very many values of few rows each. Creating
    the files is then most of the work, so folders are dealt evenly over the tasks, however
    little data they hold.
    """
    writer_df = cluster_for_write(df, partition_by) if partition_by else df
    if many_folders:
        writer_df = df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    writer = writer_df.write.mode(mode).option("compression", compression)
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


CSV_NULL = "\\N"


def _replace_in_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.regexp_replace(name, pattern, replacement) for name in texts})


def csv_texts(df: DataFrame) -> DataFrame:
    """Mark texts that look like the NULL mark with one more backslash, before they are written."""
    return _replace_in_texts(df, r"\A(\\+N)\z", r"\\$1")


def write_quoted_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a header line, every field quoted and inner quotes doubled.

    An empty string is written ``""`` and NULL ``\\N``. A text that looks like the NULL mark
    gets one more backslash, which ``read_quoted_csv`` takes off again.

    Each partition becomes one file. ``single_file`` gives exactly one. On a mounted file
    system all tasks write it together, each at its own place. Object stores and HDFS have no
    such writes; there one task streams the rows out.
    """
    out = csv_texts(df)
    if not single_file:
        _write_csv(out, path)
        return path
    spark = df.sparkSession
    _write_csv(spark.createDataFrame([], out.schema).coalesce(1), path)
    [(target, header_bytes)] = _stored_files(spark, path)
    if target.startswith("file:"):
        _fill_file(spark, out, local_path(target), header_bytes)
    else:
        _write_csv(out.repartition(1), path)
    return path


def _write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    (df.write.mode("overwrite").option("header", str(header).lower()).option("quoteAll", "true")
       .option("escape", '"').option("emptyValue", '""').option("nullValue", CSV_NULL)
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def _stored_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Full path and length of each file under ``path``; their content is not read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return sorted((f.path, f.length) for f in files.collect())


def _fill_file(spark: SparkSession, rows: DataFrame, target: str, position: int) -> None:
    """Write ``rows`` as CSV files of their own, then copy each to its place in ``target``."""
    parts = new_output_dir(spark, "csv_parts")
    _write_csv(rows, parts, header=False)
    places = []
    for part, length in _stored_files(spark, parts):
        places.append((local_path(part), position))
        position += length
    # The checksum that Spark stored beside the header no longer fits.
    folder, name = os.path.split(target)
    checksum = f"{folder}/.{name}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)

    def copy(place):
        part, start = place
        with open(part, "rb") as source, open(target, "r+b") as whole:
            whole.seek(start)
            shutil.copyfileobj(source, whole, 1 << 20)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    shutil.rmtree(local_path(parts))


def read_quoted_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """The rows that ``write_quoted_csv`` wrote, line breaks inside texts included."""
    stored = scan_csv(spark, path, schema, sep=sep, header=header, null_value=CSV_NULL, multi_line=True)
    return _without_marks(stored)


def _without_marks(stored: DataFrame) -> DataFrame:
    return _replace_in_texts(stored, r"\A\\(\\+N)\z", "$1")


def read_large_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The same rows as ``read_quoted_csv``, with large files divided among tasks.

    A line with an odd number of quotes begins or ends a record that spans lines. Without
    such lines every line is a record. Otherwise counting them tells which lines belong
    together, within each block of a file and, by the blocks' totals, across blocks.
    """
    options = {"escape": '"', "nullValue": CSV_NULL, "lineSep": "\n", "mode": "PERMISSIVE"}
    odd = F.length(F.regexp_replace("value", '[^"]+', "")) % 2
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", odd.alias("odd"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    if lines.where("odd = 1").isEmpty():
        return _without_marks(spark.read.schema(schema).options(header="true", **options).csv(path))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_order = Window.partitionBy("file", "block").orderBy("line")
    counted = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "*", (F.col("before") + F.sum("odd").over(in_order)).alias("n"), F.row_number().over(in_order).alias("row"))
    counted = counted.where("block > 0 OR row > 1")  # without the header
    spans = "odd = 1 OR n % 2 = 1"
    joined = counted.where(spans).groupBy("file", F.ceil(F.col("n") / 2)).agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    records = counted.where(f"NOT ({spans})").select("value").union(joined.select(F.array_join("lines.value", "\n")))
    return _without_marks(records.select(F.from_csv("value", schema, options).alias("r")).select("r.*"))


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet",
                   partitioned: bool = False) -> DataFrame:
    """Register files under ``path`` as catalog table ``name`` (replacing an older entry)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    table = spark.catalog.createTable(name, path=path, source=source)
    if partitioned:
        spark.catalog.recoverPartitions(name)
        table = spark.table(name)
    return table
