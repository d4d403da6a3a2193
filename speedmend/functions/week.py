"""Divide the week into 672 15-minute bins of local time. Bin 0 starts on Sunday at 00:00; bins do not wrap around.

Expressions without an argument read the `binid` column of the DataFrame they are applied to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
HOURS_PER_DAY = 24
SLOTS_PER_DAY = HOURS_PER_DAY * SLOTS_PER_HOUR
WEEK_BINS = 7 * SLOTS_PER_DAY
WEEK = range(WEEK_BINS)
WORKDAYS = range(SLOTS_PER_DAY, 6 * SLOTS_PER_DAY)

_UNIX_EPOCH_BIN = 4 * SLOTS_PER_DAY  # 1970-01-01 was a Thursday.


def week_bin(local_seconds: Column) -> Column:
    """Return the week bin for a local time given in seconds since 1970."""
    return F.pmod(
        F.floor(local_seconds / (60 * SLOT_MINUTES)) + _UNIX_EPOCH_BIN, WEEK_BINS
    ).cast("int")


def in_bins(bins: range) -> Column:
    """Check whether the bin is in the range, using a predicate that can be pushed down to Parquet scans."""
    return F.expr(f"binid >= {bins.start} AND binid < {bins.stop}")


def slot() -> Column:
    """Return the 15-minute slot of the day (0-95), named `epoch` in outputs."""
    return F.expr(f"binid % {SLOTS_PER_DAY}")


def hour_of_day() -> Column:
    """Return the hour of the day (0-23)."""
    return F.expr(f"int(binid % {SLOTS_PER_DAY} div {SLOTS_PER_HOUR})")


def hour_of_day_type() -> Column:
    """Return the hour of the day, encoded as 0-23 on weekdays and 24-47 on weekends."""
    return hour_of_day() + F.when(in_bins(WORKDAYS), 0).otherwise(HOURS_PER_DAY)


def hour_of_week() -> Column:
    """Return the hour of the week (0-167)."""
    return F.expr(f"int(binid div {SLOTS_PER_HOUR})")


def day_type() -> Column:
    """Return 'weekday' for Monday to Friday and 'weekend' otherwise, named `dws` in outputs."""
    return F.when(in_bins(WORKDAYS), "weekday").otherwise("weekend")


def iso_weekday() -> Column:
    """Return the ISO weekday as a string, from '1' for Monday to '7' for Sunday."""
    return F.expr(f"string((binid div {SLOTS_PER_DAY} + 6) % 7 + 1)")


def calendar_columns() -> dict[str, Column]:
    """Return the calendar columns derived from `binid`, for use with `DataFrame.withColumns`."""
    return {"weekday": iso_weekday(), "dws": day_type(), "epoch": slot()}
