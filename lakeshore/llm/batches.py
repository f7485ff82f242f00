"""Run a Python function over the rows of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Rows and text bytes that one call of the function gets at most; a single longer
# text makes a slice of its own.
SLICE_ROWS = 1000
SLICE_BYTES = 1_000_000
BATCH_BYTES, BATCH_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no slice holds more than ``rows`` rows or about ``size`` bytes."""
    if not batch.num_rows:
        return
    per_row = max(1, batch.nbytes // batch.num_rows)
    step = max(1, min(rows, size // per_row))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def map_slices(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict | None]],
               rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a function of record batches to ``df``; it returns the new columns as a dict.

    ``make`` runs once per task and returns the function, so tables it needs are built
    once. Values may be lists, numpy arrays or Arrow arrays in the order of ``schema``.
    Each task holds several copies of the batch that Spark sends it, so the session's limit
    on a batch's bytes is lowered from Spark's default; a limit set by the user stays.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    if df.sparkSession.conf.get(BATCH_BYTES) == BATCH_DEFAULT:
        df.sparkSession.conf.set(BATCH_BYTES, str(2 * SLICE_BYTES))
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, rows):
                out = work(part)
                if out is not None:
                    columns = [v if isinstance(v, pa.Array) and v.type == f.type else pa.array(v, type=f.type)
                               for f, v in zip(target, out.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.mapInArrow(run, schema)
