"""Text-to-value parsing that never throws.

Landed files carry numbers and dates as text with junk mixed in. Each parser
checks the exact shape of the text with a regular expression first and only
then casts, so text that Spark's lenient casts would accept (edge spaces,
``NaN``, ``1e3``, a date followed by a time) still becomes NULL. All of it is
plain Catalyst expressions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Shapes of accepted text. They end with \z, as $ would also accept a line break at the end.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Exact type used for money held as text with a few decimal places.
MONEY_DECIMAL = DecimalType(18, 6)
# Exact type for unit prices; wide enough for a barcode that was landed in the price column.
PRICE_DECIMAL = DecimalType(22, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: Column | str, type_name: str = "int") -> Column:
    """Optional minus and digits as an integer, else NULL ('2.0', '' and overflow are NULL)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def double_from_text(c: Column | str) -> Column:
    """Plain decimal notation (optional minus, digits, optional point and digits) as a DOUBLE."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def decimal_from_text(c: Column | str, dtype: DecimalType = MONEY_DECIMAL) -> Column:
    """Plain decimal notation as an exact decimal."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def iso_date(c: Column | str) -> Column:
    """'YYYY-M-D' (one- or two-digit month and day) forming a real calendar date, else NULL."""
    c = _col(c)
    year = F.regexp_extract(c, ISO_DATE_TEXT, 1)
    month = F.lpad(F.regexp_extract(c, ISO_DATE_TEXT, 2), 2, "0")
    day = F.lpad(F.regexp_extract(c, ISO_DATE_TEXT, 3), 2, "0")
    normal = F.concat_ws("-", year, month, day)
    return F.when(c.rlike(ISO_DATE_TEXT), normal.try_cast("date"))


def iso_date_midnight(c: Column | str) -> Column:
    """As :func:`iso_date`, as a TIMESTAMP_NTZ at midnight."""
    return iso_date(c).cast("timestamp_ntz")


def iso_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with optional fractional seconds as TIMESTAMP_NTZ, else NULL.

    Fractions beyond microseconds are truncated, as Spark keeps microseconds.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def timestamp_from_formats(c: Column | str, formats: list[str]) -> Column:
    """The first of ``formats`` that parses the text, as TIMESTAMP_NTZ; NULL if none does.

    Texts are read as UTC and counted from the epoch, so hours that the
    session's time zone skips or repeats come out as written.
    """
    utc = F.concat(_col(c), F.lit(" +0000"))
    instant = F.coalesce(*[F.try_to_timestamp(utc, F.lit(f"{f} Z")) for f in formats])
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (59 seconds is 0)."""
    return F.timestamp_diff("MINUTE", start, end)
