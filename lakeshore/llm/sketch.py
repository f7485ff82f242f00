"""A bitmap of fixed size that tells tasks which keys cannot be in a large table.

It replaces no join: keys that pass may still be absent. It keeps most rows without a
partner from being moved. Its size does not follow the data; a table with very many keys
fills it, and then more rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
BUCKET = 1 << 15  # bits of one value of Spark's bitmap functions


def key_bitmap(rows: DataFrame, key: Column) -> np.ndarray:
    """Bits at the places of all values of ``key``, a well-mixed 64-bit hash; 16 MB."""
    place = F.pmod(key, F.lit(BITS)) + 1
    buckets = rows.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    # Moved before they are gathered, so no task holds more than its share of the bitmap.
    parts = buckets.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    out = np.zeros(BITS // 8, np.uint8)
    for part in parts:
        start = (part["bucket"] - 1) * BUCKET // 8
        out[start:start + BUCKET // 8] = np.frombuffer(part["bits"], np.uint8)
    return out


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (as uint64) may be in the bitmap's table; never false for one that is."""
    place = (keys & np.uint64(BITS - 1)).astype(np.int64)
    return bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
