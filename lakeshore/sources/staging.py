"""Staging loads: typed copies of raw JSON, CSV and compressed text, with the
cleansing a warehouse loader applies on the way in.

* JSON maps to columns by name, or by a list of JSON paths read from each line;
* epoch milliseconds become timestamps;
* blank and empty strings become NULL and strings are cut to their column width;
* compressed files cannot be split, so after reading them the rows are spread over
  the cluster before the heavy work starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.values import strict_cast
from lakeshore.sources.files import CSV_NULL, read_quoted_csv, register_table, scan_csv


def stage_json_by_name(spark: SparkSession, path: str, schema: str,
                       epoch_ms_columns: Sequence[str] = ()) -> DataFrame:
    """JSON lines mapped to columns by name; ``epoch_ms_columns`` become timestamps."""
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
    return df.withColumns({c: F.timestamp_millis(F.col(c).cast("long")) for c in epoch_ms_columns})


def stage_json_by_paths(spark: SparkSession, path: str, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """JSON lines mapped by a path list: ``(column, json_path, type)`` per column, in
    order. Values that do not convert become NULL."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(*[F.get_json_object("value", jp).try_cast(t).alias(c) for c, jp, t in columns])


def cleanse_strings(df: DataFrame, widths: Mapping[str, int] | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Blank or empty strings become NULL (any white space, tabs included); strings
    longer than their width are cut. ``widths`` maps column -> maximum length."""
    widths = dict(widths or {})
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    out = {}
    for name in names:
        c = F.col(name)
        kept = F.when(c.rlike(r"\S"), c)
        if name in widths:
            kept = F.when(c.rlike(r"\S"), F.substring(c, 1, widths[name]))
        out[name] = kept
    return df.withColumns(out)


def stage_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header_lines: int = 1,
              null_value: str = CSV_NULL) -> DataFrame:
    """Delimited text files, plain or compressed, loaded by position into typed columns.

    The first ``header_lines`` lines of every file are skipped. ``null_value`` stands for NULL
    and an empty quoted field is empty text; quoted fields may hold the delimiter, doubled
    quotes and line breaks. A value that does not fit its column's type stops the job. Each
    file is read by one task.
    """
    fields = StructType.fromDDL(schema).fields
    texts = ", ".join(f"`{f.name}` STRING" for f in fields)
    if null_value == CSV_NULL:
        rows = read_quoted_csv(spark, path, texts, sep=sep, header=False)
    else:
        rows = scan_csv(spark, path, texts, sep=sep, header=False, null_value=null_value, multi_line=True)
    if header_lines:
        # A file's rows are numbered in order within one task; there is one first row per file.
        rows = rows.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.monotonically_increasing_id()})
        first = rows.groupBy("_file").agg(F.min("_row").alias("_first"))
        rows = rows.join(first, "_file").filter(F.col("_row") >= F.col("_first") + header_lines)
    return rows.select(*[strict_cast(F.col(f"`{f.name}`"), f.dataType.simpleString(), f.name).alias(f.name) for f in fields])


def stage_compressed_parts(spark: SparkSession, prefix: str, schema: str, sep: str = ";",
                           min_partitions: int | None = None) -> DataFrame:
    """All compressed parts under ``prefix`` (one task each, as gzip is not splittable),
    then spread over at least ``min_partitions`` partitions so one large file does
    not keep the rest of the job on a single core."""
    df = scan_csv(spark, prefix, schema, sep=sep, header=False)
    target = min_partitions or spark.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def convert_to_parquet(spark: SparkSession, csv_path: str, schema: str, dest: str, sep: str = ",",
                       compression: str = "zstd") -> DataFrame:
    """A compressed columnar copy of row-format CSV data."""
    scan_csv(spark, csv_path, schema, sep=sep).write.mode("overwrite").option("compression", compression).parquet(dest)
    return spark.read.parquet(dest)


def register_lake(spark: SparkSession, root: str, datasets: Mapping[str, bool]) -> dict[str, DataFrame]:
    """Register each dataset folder under ``root`` as a catalog table of the same name;
    the mapping says whether a dataset is partitioned (its partitions are discovered)."""
    return {name: register_table(spark, name, f"{root.rstrip('/')}/{name}", partitioned=partitioned)
            for name, partitioned in datasets.items()}
