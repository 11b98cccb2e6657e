"""Date parsing and day arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws, with_value

ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"

MICROS_PER_DAY = 86_400_000_000


# Validation patterns; once one matches, every field sits at a fixed position.
_ISO_ANY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_history_instant(c: str | Column) -> Column:
    """UTC instant of a history date text, or null.

    Accepted after trimming: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and
    ``MM/dd/yyyy``; the value must name a real calendar day and time.  A date
    alone is midnight UTC.
    """
    return with_value(strip_ws(c), _instant)


def _instant(text: Column) -> Column:
    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    with_time = F.length(text) == 19
    iso = F.try_make_timestamp(
        field(1, 4), field(6, 2), field(9, 2),
        F.when(with_time, field(12, 2)).otherwise(F.lit(0)),
        F.when(with_time, field(15, 2)).otherwise(F.lit(0)),
        # Spark reads second 60 as the next minute; no export clock has one.
        F.when(with_time, F.nullif(field(18, 2), F.lit(60))).otherwise(F.lit(0)),
        F.lit("UTC"))
    us = F.try_make_timestamp(field(7, 4), field(1, 2), field(4, 2),
                              F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(text.rlike(_ISO_ANY), iso).when(text.rlike(_US), us)


def parse_iso_date(c: str | Column, trim: bool = True) -> Column:
    """Calendar date of a ``yyyy-MM-dd`` text naming a real day, else null."""
    text = strip_ws(c) if trim else col_(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) / 24 h) as an int, using elapsed time."""
    micros = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
