"""Lenient money parsing.

Exports carry amounts as text. A text is a valid amount when, after removing
leading and trailing spaces, it is an optional sign followed by digits with at
most one decimal point, and its value rounded to cents fits ``decimal(18,2)``.
Everything else (blank, thousands commas, words, ``NaN``, ``1.2.3``, exponents)
is unreadable and counts as zero, while the row itself is kept.

Parsing goes straight from text to decimal, never through a double, so ``NaN``
and ``inf`` cannot leak into sums and cents stay exact.  Columns that hold numbers
already are rounded to cents as they are; a number that doesn't fit, or isn't
finite, is unreadable.  All of it is built from
JVM-side expressions and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Type of a single amount.
AMOUNT_TYPE = DecimalType(18, 2)
#: Type of a sum of amounts (Spark widens a decimal(18,2) sum by ten digits).
TOTAL_TYPE = DecimalType(28, 2)

# Sign, then digits with at most one point and at least one digit in all.
# \A and \z anchor the whole text, so a trailing newline does not pass.
AMOUNT_SHAPE = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


# Spark's names of the types whose values are numbers already.
NUMBER_TYPES = r"^(tinyint|smallint|int|bigint|float|double|decimal)"


def amount_or_null(raw: Column | str) -> Column:
    """The amount of a number or valid text, rounded half away from zero to cents; null otherwise."""
    col = F.col(raw) if isinstance(raw, str) else raw
    text = F.trim(col.cast("string"))
    # the type is known when Spark plans the query, so only one of the two branches ever runs
    return F.when(F.typeof(col).rlike(NUMBER_TYPES), col.try_cast(AMOUNT_TYPE)).when(
        text.rlike(AMOUNT_SHAPE), text.try_cast(AMOUNT_TYPE)
    )


def lenient_amount(raw: Column | str) -> Column:
    """The amount of a text, or 0.00 when the text is null or unreadable."""
    return F.coalesce(amount_or_null(raw), F.lit(0).cast(AMOUNT_TYPE))


def amount_is_valid(raw: Column | str) -> Column:
    """True when the text is a readable amount; false for null and junk."""
    return amount_or_null(raw).isNotNull()


def as_total(col: Column | str) -> Column:
    """Cast a sum of amounts to the report's money type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(TOTAL_TYPE)


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL_TYPE)
