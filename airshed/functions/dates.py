"""Date handling for bulletin and outbreak text dates.

The raw tables carry dates as free text.  One rule is used everywhere:

* surrounding white space is trimmed;
* ``d-m-yyyy`` with a one- or two-digit day and month and a four-digit year
  is accepted, else ``yyyy-mm-dd``;
* the calendar date must exist (``31-02-2025`` is rejected);
* anything else (``dd/mm/yyyy``, two-digit years, trailing text, empty text,
  NULL) gives NULL.

The rule is a pure column expression, so it stays inside whole-stage codegen
and costs one regular-expression test per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

DAY_FIRST = r"^\d{1,2}-\d{1,2}-\d{4}$"
ISO = r"^\d{4}-\d{2}-\d{2}$"
WHITESPACE = " \t\r\n\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, source_type: DataType | None = None) -> Column:
    """Parse a text date by the shared date rule; typed dates pass through."""
    c = _col(c)
    if isinstance(source_type, DateType):
        return c
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return c.cast("date")
    s = F.trim(c.cast("string"), F.lit(WHITESPACE))
    return F.when(s.rlike(DAY_FIRST), F.try_to_date(s, "d-M-yyyy")).when(
        s.rlike(ISO), F.try_to_date(s, "yyyy-MM-dd")
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def delay_days(reading_date: str | Column, received_at: str | Column) -> Column:
    """Days from a reading's date to the UTC date its line arrived."""
    return F.datediff(utc_date(received_at), _col(reading_date))


def day_type(d: str | Column) -> Column:
    """``Weekend`` for Saturday and Sunday, ``Weekday`` otherwise."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit("Weekend")).otherwise(
        F.lit("Weekday")
    )
