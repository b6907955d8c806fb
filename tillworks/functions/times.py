"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first convert their input to the session time zone,
which shifts timestamps that fall in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds with microsecond precision, negative if ``end_col`` is before ``start_col``."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)")


def whole_days_between(start_col: str, end_col: str) -> Column:
    """Return the number of elapsed 24-hour days, floored to an integer."""
    return floor(floor(seconds_between(start_col, end_col)) / SECONDS_PER_DAY).cast(
        "int"
    )


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(col(timestamp_col).cast("date"), "month")


def year_month(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyyMM``, such as ``202312``."""
    return lpad(
        (year(timestamp_col) * 100 + month(timestamp_col)).cast("string"), 6, "0"
    )
