"""Parsing of the sheet's text cells into typed values.

All parsers are strict and null-safe: a value that does not match one of the
accepted shapes, or names an impossible calendar date or time, becomes null.
They are built from regular expressions and casts, so the
whole parse stays inside whole-stage code generation and never raises under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.schema import SALES_TYPE

#: Accepted order-date shapes, tried in this order: ISO date, ISO date with
#: time, and month-first M/d/yyyy with one- or two-digit month and day.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

#: Time of day H:m:s, one or two digits per part, hour 0-23, minute and
#: second 0-59.
_TIME = r"^([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"

_EDGE_SPACE = r"^\s+|\s+$"


def order_ts_from_text(col: Column | str) -> Column:
    """Order-date text to ``timestamp_ntz``; null when it cannot be read.

    Surrounding white space is removed first.  The first accepted shape that
    matches the whole text and names a real date and time wins.  The shape
    is checked with a regular expression; the calendar (month lengths, leap
    years, hour ranges) is checked by the cast, which gives null for
    impossible values.
    """
    text = F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")
    iso = text.rlike(_ISO_DATE) | text.rlike(_ISO_DATETIME)
    us = text.rlike(_US_DATE)
    return (F.when(iso, text.try_cast(T.TimestampNTZType()))
            .when(us, F.regexp_replace(text, _US_DATE, "$3-$1-$2").try_cast(T.TimestampNTZType())))


def hour_from_text(col: Column | str) -> Column:
    """Time-of-day text ``H:m:s`` to its hour 0-23; null otherwise.

    The text is not trimmed.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_TIME), F.substring_index(text, ":", 1).cast("int"))


def sales_amount(col: Column | str) -> Column:
    """A floating sales amount as ``decimal(18,4)``; null and NaN give null."""
    value = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(value), value).try_cast(SALES_TYPE)
