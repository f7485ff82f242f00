"""Tables stored for one question: all rows of a key, in a fixed order.

Rows are hashed into buckets by their key, and a lookup reads only the buckets of the key
it asks for. Their number follows the number of rows. A key that outgrows a bucket is
divided into parts, each hashed on its own, so no task writes or reads a hot key whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored beside the table's own columns: the number of parts of the row's key, and the
# hash of the key and the row's part, by which the rows are bucketed.
PARTS, PLACE = "key_parts", "key_place"


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table ``name`` that answers equality on all columns of ``key``, its rows
    ordered by ``clustering``."""

    name: str
    key: tuple[str, ...]
    clustering: tuple[str, ...]

    def write(self, df: DataFrame, path: str, bucket_rows: int = 1_000_000) -> DataFrame:
        """Store ``df`` under ``path``, replacing any earlier version, and return the table.

        A bucket holds about ``bucket_rows`` rows. Rows with a NULL in the key are stored
        and found like others.
        """
        spark = df.sparkSession
        df = df.persist()
        try:
            first = F.min(F.struct(*self.clustering)).alias("_first")
            sizes = df.groupBy(*self.key).agg(F.count(F.lit(1)).alias("_rows"), first)
            total, largest = sizes.agg(F.sum("_rows"), F.max("_rows")).first()
            rows = self._placed(df, sizes.where(F.col("_rows") > bucket_rows), bucket_rows, (largest or 0) > bucket_rows)
            buckets = max(1, -(-(total or 0) // bucket_rows))
            spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            (rows.repartition(buckets, PLACE).write.mode("overwrite").format("parquet").option("path", path)
                 .bucketBy(buckets, PLACE).sortBy(*self.key, *self.clustering).saveAsTable(self.name))
        finally:
            df.unpersist()
        return self.rows(spark)

    def _placed(self, df: DataFrame, hot: DataFrame, bucket_rows: int, any_hot: bool) -> DataFrame:
        if not any_hot:
            return df.withColumns({PARTS: F.lit(1), PLACE: self._place([F.col(c) for c in self.key], 0)})
        hot = hot.select(*[F.col(c).alias(f"_{c}") for c in self.key], "_first",
                         F.ceil(F.col("_rows") / bucket_rows).cast("int").alias("_parts"))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.key))
        # The first row of a key is always in part 0, where lookups learn the number of parts.
        spread = F.when(F.struct(*self.clustering).eqNullSafe(F.col("_first")), 0).otherwise(
            F.pmod(F.xxhash64(*self.clustering), F.col("_parts")).cast("int"))
        part = F.when(F.col("_parts").isNull(), 0).otherwise(spread)
        return df.join(hot, same, "left").select(
            *df.columns, F.coalesce("_parts", F.lit(1)).alias(PARTS),
            self._place([F.col(c) for c in self.key], part).alias(PLACE))

    @staticmethod
    def _place(key: list[Column], part: Column | int) -> Column:
        return F.xxhash64(*key, part if isinstance(part, Column) else F.lit(part))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The whole stored table."""
        return spark.table(self.name).drop(PARTS, PLACE)

    def look_up(self, spark: SparkSession, key: Mapping[str, object],
                prefix: Mapping[str, object] | None = None) -> DataFrame:
        """The rows of one key in clustering order, read from that key's buckets alone.

        ``key`` gives a value for each key column; ``prefix`` may narrow the leading
        clustering columns. Other columns are refused, as the table is not stored for them.
        """
        prefix = dict(prefix or {})
        if set(key) != set(self.key):
            raise ValueError(f"key must give exactly the columns {list(self.key)}")
        if list(prefix) != list(self.clustering[:len(prefix)]):
            raise ValueError(f"clustering filters must be a prefix of {list(self.clustering)}")
        table = spark.table(self.name)
        value = lambda c: F.lit({**key, **prefix}[c]).cast(table.schema[c].dataType)
        wanted = reduce(and_, (F.col(c).eqNullSafe(value(c)) for c in (*self.key, *prefix)))
        places = lambda parts: [self._place([value(c) for c in self.key], part) for part in range(parts)]
        of_key = reduce(and_, (F.col(c).eqNullSafe(value(c)) for c in self.key))
        found = table.where(F.col(PLACE).isin(places(1)) & of_key).select(PARTS).first()
        parts = found[PARTS] if found else 1
        return table.where(F.col(PLACE).isin(places(parts)) & wanted).drop(PARTS, PLACE).orderBy(*self.clustering)
