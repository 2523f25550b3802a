"""Baseball era predicates, and date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

from batledger.functions.columns import ColumnOrName, as_column

# The first season in which sacrifice flies were recorded separately from sacrifice bunts.
FIRST_MODERN_SEASON = 1954

MICROS_PER_DAY = 86_400 * 1_000_000


def is_modern_era(yearid: ColumnOrName = "yearid") -> Column:
    """Return true for seasons whose on-base formula includes sacrifice flies."""
    return as_column(yearid) >= FIRST_MODERN_SEASON


def is_early_era(yearid: ColumnOrName = "yearid") -> Column:
    """Return true for seasons before sacrifice flies were recorded."""
    return as_column(yearid) < FIRST_MODERN_SEASON


def decade(yearid: ColumnOrName = "yearid") -> Column:
    """Round the year down to a multiple of ten."""
    return as_column(yearid) - pmod(yearid, lit(10))


def utc_day_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    micros = unix_micros(timestamp)
    return ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return trunc(date_from_unix_date(utc_day_number(timestamp)), "week")
