"""Date, time and distance band expressions derived from the integer columns of a flight record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MINUTES = 24 * 60
DISTANCE_BAND_MILES = 250


def flight_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``; null if any part is null or the date is invalid."""
    midnight = F.try_make_timestamp_ntz(
        "year", "month", "day", F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(F.col("year").between(1, 9999), midnight.cast("date"))


def scheduled_minute() -> Column:
    """Return the scheduled departure in epoch minutes; null for an invalid date or time. 2400 means end of day."""
    hhmm = F.col("scheduled_departure")
    epoch_minute = (
        F.unix_date(flight_date()).cast("long") * DAY_MINUTES
        + departure_hour() * 60
        + hhmm % 100
    )
    return F.when(hhmm.between(0, 2400) & (hhmm % 100 < 60), epoch_minute)


def month_index() -> Column:
    """Combine ``year`` and ``month`` into a sequential month index; null unless the month is 1 to 12."""
    return F.when(
        F.col("month").between(1, 12),
        F.col("year").cast("long") * 12 + F.col("month") - 1,
    )


def departure_hour() -> Column:
    """Extract the hour from ``scheduled_departure`` (HHMM). Out-of-range hours are kept so bad data stays visible."""
    return F.floor(F.col("scheduled_departure") / 100)


def distance_band() -> Column:
    return F.floor(F.col("distance") / DISTANCE_BAND_MILES)
