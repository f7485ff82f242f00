"""Conversions that do not lose values in silence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def required(value: Column, converted: Column, what: str) -> Column:
    """``converted``, but a value that it lost stops the job with an error that shows the value."""
    error = F.raise_error(F.concat(F.lit(f"not {what}: "), value.cast("string")))
    return F.when(value.isNotNull() & converted.isNull(), error).otherwise(converted)


def strict_cast(value: Column, data_type: str, name: str) -> Column:
    """``value`` as ``data_type``; one that does not fit stops the job, whatever the session's ANSI setting."""
    return required(value, value.try_cast(data_type), f"a {data_type} in column {name}")


def whole_text_number(value: Column) -> Column:
    """A text of an optional sign and digits as a 32-bit integer; NULL for any other text or number."""
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("int"))
