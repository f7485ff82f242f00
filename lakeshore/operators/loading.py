"""Table loading and modelling on plain Parquet tables: reset, append with the
target's types, dimension loads by mode, replacement, defaults, layout, normal forms
and added columns.

Tables are folders of Parquet files, optionally registered in the catalog. Because
plain Parquet has no transactions, a load that must read and replace the same table
writes a new folder first and only then points the catalog at it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators.keys import with_dense_ids


def reset_tables(spark: SparkSession, tables: Mapping[str, tuple[str, str]]) -> dict[str, DataFrame]:
    """Drop and recreate empty typed tables: ``{name: (ddl_schema, path)}``.

    Each table is registered as an external Parquet table whose folder holds an
    empty file set with the declared schema.
    """
    out = {}
    for name, (schema, path) in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        out[name] = spark.catalog.createTable(name, path=path, source="parquet")
    return out


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Select the target's columns by name, cast to the target's types (safe casts:
    values that do not fit become NULL). Missing columns are NULL."""
    cols = []
    for field in target.fields:
        source = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(source.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_fact(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """``INSERT INTO table SELECT``: append rows coerced to the table's schema."""
    target = spark.table(table)
    conform(rows, target.schema).write.mode("append").insertInto(table)


DIMENSION_MODES = ("append", "overwrite")


def load_dimension(spark: SparkSession, rows: DataFrame, table: str, known: Sequence[str],
                   mode: str = "append") -> None:
    """Append to, or empty and reload, a dimension; unknown table names are refused."""
    if table not in known:
        raise ValueError(f"unknown dimension {table!r}; expected one of {list(known)}")
    if mode not in DIMENSION_MODES:
        raise ValueError(f"mode must be one of {DIMENSION_MODES}")
    target = spark.table(table)
    conform(rows, target.schema).write.mode(mode).insertInto(table, overwrite=(mode == "overwrite"))


def replace_table(spark: SparkSession, query: DataFrame, name: str, path: str) -> DataFrame:
    """``DROP TABLE IF EXISTS; CREATE TABLE AS``: materialise ``query`` at ``path`` and
    register it as ``name``. ``path`` must not be read by ``query``."""
    query.write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source="parquet")


def with_defaults(df: DataFrame, defaults: Mapping[str, object], loaded_at: object | None = None,
                  stamp_column: str = "last_update") -> DataFrame:
    """Fill omitted columns with defaults (and NULLs in them with the default), and
    stamp every row with the load time given by the caller."""
    out = df
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)) if name in df.columns else F.lit(value))
    if loaded_at is not None:
        out = out.withColumn(stamp_column, F.lit(loaded_at))
    return out


def write_bucketed(spark: SparkSession, df: DataFrame, name: str, path: str, key: Sequence[str],
                   buckets: int, sort: Sequence[str] = ()) -> DataFrame:
    """A distribution key and sort key: hash-bucket rows by ``key`` and sort inside each
    bucket. Two tables bucketed the same way on the join key join without a shuffle.
    Rows are dealt out by bucket first, so each bucket is one file."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    dealt = df.repartition(buckets, *key)
    writer = dealt.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, *key)
    if sort:
        writer = writer.sortBy(*sort)
    writer.saveAsTable(name)
    return spark.table(name)


def replicate(df: DataFrame) -> DataFrame:
    """A table copied to every task (``DISTSTYLE ALL``): a broadcast hint. Use it only
    for tables whose size is bounded, such as code lists and calendars."""
    return F.broadcast(df)


def normalize_repeating_group(df: DataFrame, keys: Sequence[str], array_col: str, value: str,
                              position: str = "position") -> DataFrame:
    """First normal form: one row per element of ``array_col`` with its 1-based position."""
    return df.select(*keys, F.posexplode(array_col).alias("_pos", value)).select(
        *keys, (F.col("_pos") + 1).alias(position), value)


def split_entity(df: DataFrame, attributes: Sequence[str], id_name: str) -> tuple[DataFrame, DataFrame]:
    """Third normal form step: the distinct ``attributes`` become an entity table with
    dense ids, and the input gets the id in their place. Joining the two back on
    ``id_name`` restores the input."""
    entity = with_dense_ids(df.select(*attributes).distinct(), id_name)
    renamed = entity.select(id_name, *[F.col(a).alias(f"_e_{a}") for a in attributes])
    cond = [F.col(a).eqNullSafe(F.col(f"_e_{a}")) for a in attributes]
    rest = [c for c in df.columns if c not in attributes]
    linked = df.join(renamed, cond, "inner").select(*rest, id_name)
    return entity.select(id_name, *attributes), linked


def denormalize(base: DataFrame, *joins: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Pre-join tables so later queries need one table: a chain of left joins."""
    out = base
    for other, on in joins:
        out = out.join(other, list(on), "left")
    return out


def add_column(spark: SparkSession, table: str, column: str, data_type: str) -> DataFrame:
    """``ALTER TABLE ... ADD COLUMN``: a new nullable column on a catalog table."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {data_type})")
    return spark.table(table)


def union_evolving(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stack rows whose column sets differ; missing columns are NULL."""
    return old.unionByName(new, allowMissingColumns=True)

