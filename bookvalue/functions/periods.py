"""Calendar periods in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    month,
    trunc,
    unix_seconds,
)

from bookvalue.functions.numeric import ColumnOrName

_SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Return the first day of the timestamp's UTC ``week`` (Monday), ``month`` or ``quarter``."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_days), unit)


def half_year_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC half-year (1 January or 1 July)."""
    month_start = period_start(timestamp, "month")
    return add_months(month_start, -((month(month_start) - 1) % 6))
