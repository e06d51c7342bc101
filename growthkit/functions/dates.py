"""Date expressions: day-first parsing of messy text, months, weeks, epochs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted after normalisation: day-month-year with a 4- or 2-digit year.
FULL_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
SHORT_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$"
# Two-digit years below this pivot are read as 20yy, the rest as 19yy.
CENTURY_PIVOT = 70


def day_first_norm(text: Column) -> Column:
    """Trim, keep the part before the first space, turn '.' and '/' into '-'.

    NULL stays NULL.  ``'  7.3.2025 09:30 '`` becomes ``'7-3-2025'``.
    """
    return F.translate(F.substring_index(F.trim(text), " ", 1), "./", "--")


def day_first_date(norm: Column) -> Column:
    """Parse a normalised ``d-m-yyyy`` or ``d-m-yy`` text as a date.

    Two-digit years 00-69 mean 20yy and 70-99 mean 19yy.  Every other shape,
    and impossible dates such as 31-02-2025, give NULL.
    """
    yy = F.substring_index(norm, "-", -1)
    century = F.when(yy.cast("int") < CENTURY_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    widened = F.concat(F.substring_index(norm, "-", 2), F.lit("-"), century, yy)
    return (
        F.when(norm.rlike(FULL_YEAR), F.try_to_date(norm, "d-M-yyyy"))
        .when(norm.rlike(SHORT_YEAR), F.try_to_date(widened, "d-M-yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def calendar_month_offset(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (31 Jan -> 1 Feb is 1)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def week_monday(ts: Column) -> Column:
    """The Monday on or before the timestamp's date."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def epoch_micros_to_ts(micros: Column) -> Column:
    """Epoch microseconds (UTC) as a timestamp."""
    return F.timestamp_micros(micros)
