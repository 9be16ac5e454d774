"""Date and time expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: _dt.datetime | _dt.date | str | None) -> Column:
    """The as-of instant as a ``timestamp_ntz`` literal; ``None`` means now.

    A column is passed through, so each row may carry its own as-of instant.
    """
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, _dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, _dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast(T.TimestampNTZType())


def days_since(ts: Column, as_of: Column) -> Column:
    """Whole days from ``ts`` to ``as_of``, floored (negative when later).

    Computed exactly in microseconds: 18:00 the day before gives 0 and 06:00
    the same day gives -1.
    """
    micros = F.timestamp_diff("MICROSECOND", ts, as_of)
    floored = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return (floored / F.lit(_MICROS_PER_DAY)).cast("int")


def hour_label(hour: Column | str) -> Column:
    """Hour of day as an unpadded label such as ``7:00`` or ``18:00``."""
    value = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(value.cast("string"), F.lit(":00"))
