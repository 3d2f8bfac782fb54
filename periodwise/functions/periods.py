"""Column expressions for period labels.

Two label formats occur: the share-count page shows short month labels such as
``Mar24``; the statement documents use year-month labels such as ``2024-03``.
Both parse to the first day of the month, and anything that does not match
exactly becomes NULL so that ``max`` ignores it.  Everything here is a built-in
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first; a label's month number is its position + 1.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Two-digit years from this value up belong to the 1900s (69 -> 1969), below it to the 2000s (68 -> 2068).
TWO_DIGIT_YEAR_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove white space (blanks, tabs, newlines, other Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def month_label_to_date(c: Column | str) -> Column:
    """``Mar24`` -> 2024-03-01.  Case-insensitive month, exactly two year digits, trimmed first."""
    s = F.upper(trim_blanks(c))
    m = F.regexp_extract(s, r"^([A-Z]{3})([0-9]{2})$", 1)
    yy = F.regexp_extract(s, r"^([A-Z]{3})([0-9]{2})$", 2)
    # position of the abbreviation in "JANFEB...DEC" is 1, 4, 7, ...; anything else is not a month
    pos = F.instr(F.lit("".join(MONTH_ABBREVIATIONS)), m)
    month = F.when((m != "") & (pos % 3 == 1), ((pos - 1) / 3 + 1).cast("int"))
    year_2 = yy.cast("int")
    year = F.when(year_2 >= TWO_DIGIT_YEAR_PIVOT, year_2 + 1900).otherwise(year_2 + 2000)
    return F.when(month.isNotNull() & (yy != ""), F.make_date(year, month, F.lit(1)))


def year_month_to_date(c: Column | str) -> Column:
    """``2024-03`` -> 2024-03-01.  Four-digit year, ``-``, month 01-12, trimmed first."""
    s = trim_blanks(c)
    pattern = r"^([0-9]{4})-(0[1-9]|1[0-2])$"
    year = F.regexp_extract(s, pattern, 1)
    month = F.regexp_extract(s, pattern, 2)
    return F.when(year != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def months_between_months(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later`` (both first-of-month dates)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM")
