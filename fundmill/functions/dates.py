"""Reporting date range and calendar period expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bounds for an open-ended date range. A series has one row per day, so its length is
# capped at the 40,178 days in this range; per-series windows and arrays rely on that bound.
MIN_REPORT_DATE = date(1990, 1, 1)
MAX_REPORT_DATE = date(2100, 1, 1)


def is_in_report_range(date_col: str = "ref_date") -> Column:
    """Check whether a date is in the reporting range, which excludes placeholders such as 1900-01-01."""
    return F.col(date_col).between(MIN_REPORT_DATE, MAX_REPORT_DATE)


def month_start(date_col: Column | str = "ref_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_key(date_col: Column | str = "ref_date") -> Column:
    """Return the date's month as a yyyyMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_index(date_col: Column | str = "ref_date") -> Column:
    """Return a sequential month number for range frames; consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(date_col: Column | str = "ref_date") -> Column:
    """Format the date's month as a yyyy-MM string."""
    return F.date_format(date_col, "yyyy-MM")
