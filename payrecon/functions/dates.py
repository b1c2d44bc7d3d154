"""Lenient order-date parsing and the report's date label.

An ``AddedDate`` text is valid when the whole text has one of these forms, with
two-digit fields as shown, a real calendar date and a 24-hour time:

* ``yyyy-MM-dd HH:mm:ss``
* ``yyyy-MM-ddTHH:mm:ss``
* ``yyyy-MM-dd`` (midnight)
* ``dd/MM/yyyy HH:mm`` (day first, seconds 0)

The value is a local time without zone (``timestamp_ntz``).  One regular
expression per family of forms checks the shape; the fields are then taken by
position, the calendar is checked with integer arithmetic (month lengths, leap
years), and only valid fields are assembled into a timestamp.  The result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
DAY_FIRST_SHAPE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"

#: Title of the report; the date label follows it.
TITLE_PREFIX = "ASM WISE PG BUSINESS WITH MERCHANT COUNT "


def _int(text: Column, pos: int, length: int) -> Column:
    # the shape test has already guaranteed digits at these positions
    return F.substring(text, pos, length).try_cast("int")


def _real_date(year: Column, month: Column, day: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    return (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= month_days)


def _assemble(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    valid = _real_date(year, month, day) & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def lenient_timestamp(raw: Column | str) -> Column:
    """The local timestamp of a valid date text, or null.

    The shape test is one regular expression per family of forms; fields are
    then taken by position, which the shape fixes.
    """
    text = (F.col(raw) if isinstance(raw, str) else raw).cast("string")
    has_time = F.length(text) > 10
    zero = F.lit(0)
    iso = _assemble(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
        F.when(has_time, _int(text, 12, 2)).otherwise(zero),
        F.when(has_time, _int(text, 15, 2)).otherwise(zero),
        F.when(has_time, _int(text, 18, 2)).otherwise(zero),
    )
    day_first = _assemble(
        _int(text, 7, 4), _int(text, 4, 2), _int(text, 1, 2), _int(text, 12, 2), _int(text, 15, 2), zero,
    )
    return (
        F.when(text.rlike(ISO_SHAPE), iso)
        .when(text.rlike(DAY_FIRST_SHAPE), day_first)
        .cast("timestamp_ntz")
    )


def date_label(col: Column | str) -> Column:
    """Two-digit day, upper-case English month and year, such as ``05 MAR 2026``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.date_format(c, "dd MMM yyyy"))


def title(label: Column) -> Column:
    return F.concat(F.lit(TITLE_PREFIX), label)
