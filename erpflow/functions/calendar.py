"""Month keys and day gaps used by the monthly tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def next_month_start(month: Column) -> Column:
    return F.add_months(month, 1)


def days_to_next_month(month: Column, latest: Column) -> Column:
    """Calendar days from the day of `latest` to the first day of the next month."""
    return F.datediff(next_month_start(month), F.to_date(latest))


def fractional_days(start: Column, end: Column) -> Column:
    """(end - start) in days with fraction; negative when end precedes start."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(86400.0)
