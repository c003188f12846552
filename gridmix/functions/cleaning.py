"""Cleaning raw report cells with built-in expressions.

Cells arrive as text. These expressions turn dashes, thousands separators,
junk and odd date and time spellings into numbers and wall-clock timestamps;
every conversion uses a ``try_`` form, so bad text becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full-width hyphen-minus (U+FF0D) that reports write for a zero reading.
FULLWIDTH_DASH = "－"

# Spark also casts "12d", "1f" and "Infinity" to numbers, which no report means.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Day 0 of Excel's serial date numbering.
EXCEL_EPOCH = "1899-12-30"


def dash_to_zero(c: Column) -> Column:
    """A cell holding only the full-width dash reads as 0."""
    return F.when(c == F.lit(FULLWIDTH_DASH), F.lit("0")).otherwise(c)


def strip_thousands(c: Column) -> Column:
    """Removes every comma, so ``"-1,200"`` reads as -1200."""
    return F.regexp_replace(c, ",", "")


def to_number(c: Column) -> Column:
    """Text to DOUBLE; blanks and anything but a plain decimal number become NULL."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def truncate_reading(c: Column) -> Column:
    """Truncates toward zero (12.7 gives 12, -12.7 gives -12), staying DOUBLE."""
    return F.signum(c) * F.floor(F.abs(c))


def is_integer_text(c: Column) -> Column:
    """True when the cell is an optionally signed integer; blank or absent cells are not."""
    return F.coalesce(c.rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def hour_label(c: Column) -> Column:
    """``13時`` becomes ``13:00``."""
    return F.regexp_replace(c, "時$", ":00")


def excel_serial_date(c: Column) -> Column:
    """An Excel serial day number (``45383``) as a DATE."""
    serial = c.try_cast("double")
    days = F.when(serial.isNotNull() & (serial == F.floor(serial)), serial.cast("int"))
    return F.date_add(F.lit(EXCEL_EPOCH).cast("date"), days)


def repair_yearless_date(c: Column, path: Column, date_format: str = "y/M/d",
                         fiscal_start_month: int | None = None) -> Column:
    """Dates written ``M月D日`` take their year from the four characters before ``.csv``.

    With ``fiscal_start_month`` (for files covering a fiscal year, e.g. 4 for
    April to March), months before it belong to the following calendar year.
    """
    year = F.regexp_extract(path, r"(.{4})\.csv$", 1)
    month = F.regexp_extract(c, r"^(\d{1,2})月", 1)
    day = F.regexp_extract(c, r"月(\d{1,2})日$", 1)
    if fiscal_start_month is not None:
        later = month.cast("int") < F.lit(int(fiscal_start_month))
        year = F.when(later, (year.cast("int") + 1).cast("string")).otherwise(year)
    rebuilt = F.try_to_date(F.concat_ws("/", year, month, day), "y/M/d")
    return F.when(c.contains("日"), rebuilt).otherwise(F.try_to_date(c, date_format))


def grid_timestamp(day: Column, time_text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ from a DATE and ``H:MM`` text; NULL when either is invalid."""
    hour = F.regexp_extract(time_text, r"^\s*(\d{1,2}):(\d{2})\s*$", 1)
    minute = F.regexp_extract(time_text, r"^\s*(\d{1,2}):(\d{2})\s*$", 2)
    ok = day.isNotNull() & (hour != "")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day), hour.cast("int"), minute.cast("int"), F.lit(0)
        ),
    )
