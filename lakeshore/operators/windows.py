"""Counting marker events at or after each row, per key, without one task per key.

The plain form is a window ``sum(marker) over (partition by key order by ts desc)``.
That puts every row of a key in one task, and one user can hold a large share of a
log. Here each key's time axis is cut into contiguous buckets sized from that key's
row count, so a bucket holds about ``rows_per_bucket`` rows however hot the key is.
The window runs per (key, bucket); the markers of later buckets come from a
per-(key, bucket) aggregate with one row per bucket. The result equals the plain
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_buckets(df: DataFrame, keys: Sequence[str], ts: str, rows_per_bucket: int) -> DataFrame:
    """Add ``_bucket``: contiguous ``ts`` ranges per key, each of about
    ``rows_per_bucket`` rows when the key's rows are spread evenly in time.

    Per-key statistics are one aggregate (one row per key); joining them back lets
    adaptive execution split a hot key's partition, as the statistics side has a
    single row for it.
    """
    stats = df.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"),
                                  F.count(F.lit(1)).alias("_n"))
    pieces = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / pieces)).cast("long")
    stats = stats.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_lo", width.alias("_width"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = df.join(stats, cond, "left")
    bucket = F.floor((F.col(ts) - F.col("_lo")) / F.col("_width")).cast("long")
    return joined.withColumn("_bucket", bucket).drop("_lo", "_width", *[f"_k_{k}" for k in keys])


def markers_at_or_after(df: DataFrame, keys: Sequence[str], ts: str, marker: Column, out: str,
                        frame: str = "range", tie_breakers: Sequence[str] = (),
                        rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``out``: the number of rows of the same ``keys`` whose ``marker`` is true and
    whose ``ts`` is at or after this row's.

    ``frame="range"`` counts rows with equal ``ts`` too (ties share a value).
    ``frame="rows"`` counts by row position in descending (``ts``, ``tie_breakers``)
    order, so among equal ``ts`` only rows placed before this one count.
    ``ts`` is numeric (for example epoch milliseconds).
    """
    if frame not in ("range", "rows"):
        raise ValueError("frame must be 'range' or 'rows'")
    bucketed = time_buckets(df, keys, ts, rows_per_bucket).withColumn(
        "_mark", F.coalesce(marker.cast("int"), F.lit(0)))
    # NULL-safe group columns: each key (and the bucket) as a non-NULL value plus a
    # NULL flag. The window and the join below partition on exactly these columns,
    # so the join reuses the window's partitioning and the rows are shuffled once.
    parts = [*keys, "_bucket"]
    groups = {}
    for i, c in enumerate(parts):
        groups[f"_g{i}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
        groups[f"_n{i}"] = F.col(c).isNull()
    group_cols = list(groups)
    # The explicit shuffle on every group column matters: an input already hashed by
    # the key alone (for example by the statistics join) would satisfy the window's
    # clustering, and a hot key would stay in one task.
    tagged = bucketed.withColumns(groups).repartition(*group_cols)
    key_cols = [c for c in group_cols if int(c[2:]) < len(keys)]
    per_bucket = tagged.groupBy(*group_cols, "_bucket").agg(F.sum("_mark").alias("_bucket_marks"))
    after = Window.partitionBy(*key_cols).orderBy(F.desc_nulls_last("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    later = per_bucket.select(*group_cols, F.coalesce(F.sum("_bucket_marks").over(after), F.lit(0)).alias("_later"))
    # Under a range frame rows with equal ``ts`` are peers; extra order columns would
    # split them, so tie-breakers apply to the rows frame only.
    extra = tie_breakers if frame == "rows" else ()
    order = [F.desc_nulls_last(ts), *[F.desc_nulls_last(c) for c in extra]]
    inside = Window.partitionBy(*group_cols).orderBy(*order)
    inside = (inside.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "range"
              else inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = tagged.withColumn("_inside", F.sum("_mark").over(inside))
    joined = counted.join(later, group_cols, "inner").drop(*group_cols)
    return joined.withColumn(out, (F.col("_inside") + F.col("_later")).cast("long")).drop(
        "_bucket", "_mark", "_inside", "_later")
