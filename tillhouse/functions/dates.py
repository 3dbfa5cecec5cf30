"""Date and time expressions. Timestamps are read in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel used as the month on annual rollup rows, and as the year on all-time rollup rows.
PERIOD_ROLLUP_KEY = 0

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _truncate_epoch_micros(timestamp_col: str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(unit_micros))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_truncate_epoch_micros(timestamp_col, _MICROS_PER_HOUR))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    days = F.call_function(
        "div",
        _truncate_epoch_micros(timestamp_col, _MICROS_PER_DAY),
        F.lit(_MICROS_PER_DAY),
    )
    return F.date_from_unix_date(days.cast("int"))


def sale_year() -> Column:
    """Return the calendar year of ``sale_date``."""
    return F.year("sale_date").alias("year")


def sale_month() -> Column:
    """Return the calendar month of ``sale_date``, 1 to 12."""
    return F.month("sale_date").alias("month")
