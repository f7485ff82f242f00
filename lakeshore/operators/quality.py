"""Data-quality checks and profiles.

Every check returns a small DataFrame ``(check, observed, expected, passed)`` with one
row per rule; ``raise_on_failure`` turns failed rows into an exception that stops a
load. Checks over one table are folded into a single aggregation pass (one scan),
and checks over several tables are unions of one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check", "observed", "expected", "passed"]


class DataQualityError(RuntimeError):
    """Raised when a check fails."""


def _report(observed: DataFrame, check: str, expected: int = 0) -> DataFrame:
    return observed.select(F.lit(check).alias("check"), F.col("observed").cast("long").alias("observed"),
                           F.lit(expected).cast("long").alias("expected"),
                           (F.col("observed") == F.lit(expected)).alias("passed"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` listing every failed check; return the report otherwise."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(f"{r['check']}: observed {r['observed']}, expected {r['expected']}" for r in failed)
        raise DataQualityError(detail)
    return report


def check_has_rows(df: DataFrame, name: str) -> DataFrame:
    """Fails on an empty table. ``observed`` is 1 when a row exists (an ``isEmpty`` probe
    reads at most one row, not the whole table)."""
    spark = df.sparkSession
    has = 0 if df.isEmpty() else 1
    return spark.createDataFrame([(f"has_rows:{name}", has, 1, has == 1)],
                                 "check string, observed bigint, expected bigint, passed boolean")


def check_expected(spark: SparkSession, tests: Sequence[tuple[str, Sequence[object]]]) -> int:
    """Run each SQL test and compare its first row with the expected values, in order.

    Stops at the first mismatch with ``DataQualityError``; an empty list of tests is
    an error too. Returns the number of tests that passed.
    """
    if not tests:
        raise DataQualityError("no data-quality tests were given")
    for i, (sql, expected) in enumerate(tests):
        first = spark.sql(sql).limit(1).collect()
        got = list(first[0]) if first else None
        if got != list(expected):
            raise DataQualityError(f"test {i} failed: {sql!r} returned {got}, expected {list(expected)}")
    return len(tests)


def not_null_checks(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``not_null:table.column`` - rows where the column is NULL (empty text is not NULL).

    All columns of one table are counted in a single aggregation."""
    frames = []
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    counted = {}
    for table, cols in by_table.items():
        row = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
        counted[table] = (row, cols)
    for table, column in columns:
        row, cols = counted[table]
        frames.append(_report(row.select(F.col(f"_{cols.index(column)}").alias("observed")),
                              f"not_null:{table}.{column}"))
    return _union(frames)


def unique_checks(tables: dict[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """``unique:table(cols)`` - distinct key values held by more than one row; keys with
    a NULL part are ignored. Counting per key is a partial-then-final aggregation."""
    frames = []
    for table, cols in keys:
        df = tables[table].select(*cols)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        repeated = df.groupBy(*cols).count().where(F.col("count") > 1)
        frames.append(_report(repeated.agg(F.count(F.lit(1)).alias("observed")),
                              f"unique:{table}({','.join(cols)})"))
    return _union(frames)


def reference_checks(tables: dict[str, DataFrame], refs: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """``references:child.col->parent.col`` - non-NULL child values with no parent row.

    The parent's distinct keys are anti-joined; Spark broadcasts them when small and
    shuffles both sides otherwise."""
    frames = []
    for child, ccol, parent, pcol in refs:
        values = tables[child].select(F.col(ccol).alias("_k")).where(F.col("_k").isNotNull())
        parents = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        orphans = values.join(parents, "_k", "left_anti")
        frames.append(_report(orphans.agg(F.count(F.lit(1)).alias("observed")),
                              f"references:{child}.{ccol}->{parent}.{pcol}"))
    return _union(frames)


def domain_checks(tables: dict[str, DataFrame], rules: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """``domain:name`` - non-NULL values that break ``rule`` (a predicate that is true
    for allowed values). Rules of one table share one aggregation (one scan)."""
    by_table: dict[str, list[int]] = {}
    for i, (_, table, _, _) in enumerate(rules):
        by_table.setdefault(table, []).append(i)
    counted = {}
    for table, idx in by_table.items():
        aggs = [F.count_if(F.col(rules[i][2]).isNotNull() & ~F.coalesce(rules[i][3], F.lit(False))).alias(f"_{i}")
                for i in idx]
        counted[table] = tables[table].agg(*aggs)
    frames = [_report(counted[table].select(F.col(f"_{i}").alias("observed")), f"domain:{name}")
              for i, (name, table, _, _) in enumerate(rules)]
    return _union(frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table (lower-case name)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.lower()).alias("table_name"), "row_count") for name, df in tables.items()])


def null_profile(df: DataFrame, drop_above_pct: int = 90) -> DataFrame:
    """NULL count and truncated percentage per column in one pass, most NULLs first;
    ``drop_candidate`` flags columns above the threshold."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    long = counts.selectExpr("_total", f"stack({len(df.columns)}, {stack}) AS (column_name, null_count)")
    pct = F.when(F.col("_total") > 0, F.floor(F.col("null_count") * 100 / F.col("_total"))).otherwise(F.lit(0))
    return (long.select("column_name", F.col("null_count").cast("long").alias("null_count"),
                        pct.cast("int").alias("null_pct"))
                .withColumn("drop_candidate", F.col("null_pct") > drop_above_pct)
                .orderBy(F.desc("null_count"), "column_name"))


def describe(df: DataFrame, column: str) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max of one column."""
    vals = df.where(F.col(column).isNotNull())
    return vals.agg(F.count(F.lit(1)).alias("n"), F.avg(column).alias("mean"),
                    F.stddev_samp(column).alias("stddev"), F.min(column).alias(f"min_{column}"),
                    F.max(column).alias(f"max_{column}"))


def value_profile(df: DataFrame, *columns: str) -> DataFrame:
    """Frequency of each combination of values, NULL being a value of its own."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))


def schema_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of every table: name, 1-based position and DDL type (lower case).

    Built from the schemas alone; no data is read."""
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")
