"""Expressions that turn raw CSV text fields into typed values.

Raw sales files carry every field as text. A field equal to one of the
missing-value tokens is NULL; any other field must parse or the line is bad.
Parsing uses anchored regular expressions plus try_ casts, so a bad value
gives NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.expressions import col_of

# Text values that a CSV loader reads as missing (the pandas default NA set).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Patterns of the accepted text forms; they cover the whole text, a line break at its end included.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MICROSECONDS_PATTERN = TIMESTAMP_PATTERN.replace(r"\z", r"(\.[0-9]{1,6})?\z")


def null_if_missing(c: str | Column) -> Column:
    """NULL when the text is NULL or a missing-value token, else the text unchanged."""
    v = col_of(c)
    return F.when(v.isNull() | v.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)


def parse_bigint(text: Column) -> Column:
    """Integer text to BIGINT; NULL when it is not an integer or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Decimal text (sign, digits, one point, exponent) to DOUBLE, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_timestamp_ntz(text: Column, microseconds: bool = False) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to a zone-less timestamp; NULL unless it is a real time.

    With microseconds a fraction of up to six digits may follow.

    The parts are range-checked and assembled with try_make_timestamp_ntz, so
    the result never depends on the session time zone and a day such as
    2024-12-32 or a second of 60 gives NULL.
    """
    ok = text.rlike(MICROSECONDS_PATTERN if microseconds else TIMESTAMP_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    hh, mi, ss = part(12, 2), part(15, 2), F.substring(text, 18, 9).try_cast("decimal(16,6)")
    in_range = (hh <= 23) & (mi <= 59) & (ss < 60)
    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), hh, mi, ss
    )
    return F.when(ok & in_range, ts)
