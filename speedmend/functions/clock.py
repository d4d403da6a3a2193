"""Convert UTC minutes to dates and local times, independently of the session time zone.

Expressions without a column argument read an observation's `minute` column (minutes since the Unix epoch).
"""

import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def unix_seconds() -> Column:
    """Return seconds since the Unix epoch as a 64-bit integer to avoid overflow in 2038."""
    return F.expr("bigint(minute) * 60")


def utc_day() -> Column:
    """Return the UTC date as days since the Unix epoch."""
    return F.expr(f"int(floor(minute / {MINUTES_PER_DAY}))")


def delivery_delay() -> Column:
    """Return the days from the UTC date to `delivery_date`, negative when the sender's clock runs ahead."""
    return F.unix_date("delivery_date") - utc_day()


def seconds_to_timestamp_ntz(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp without time zone."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(seconds / (60 * MINUTES_PER_DAY)).cast("int"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    return F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


@cache
def _zone_names() -> frozenset[str]:
    return frozenset(zoneinfo.available_timezones())


def is_zone_name(name: Column) -> Column:
    """Check whether `name` exactly matches an IANA time zone supported by Spark. Never returns null.

    Spark alone would also accept offsets and ambiguous abbreviations such as 'IST'.
    """
    is_iana_zone = F.array_contains(
        F.split(F.lit(" ".join(sorted(_zone_names()))), " "), name
    )
    timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return is_iana_zone & F.try_make_timestamp(*timestamp_parts, name).isNotNull()


def local_seconds(common_zones: Sequence[str] = ()) -> Column:
    """Return the local time in the row's `time_zone_info` as seconds since 1970, accounting for daylight saving.

    Spark re-parses a time zone column for every row, which costs several times as much as the conversion
    itself. Each of the `common_zones` therefore gets a CASE branch with a literal zone. All other zones
    use the fallback branch, which is equally accurate.
    """
    conversion_sql = (
        "from_utc_timestamp(timestamp_seconds(bigint(minute) * 60), {})".format
    )
    branches = [
        f"WHEN '{zone}' THEN {conversion_sql(repr(zone))}"
        for zone in common_zones
        if zone in _zone_names()
    ]
    fallback_sql = conversion_sql("time_zone_info")
    local_time_sql = (
        f"CASE time_zone_info {' '.join(branches)} ELSE {fallback_sql} END"
        if branches
        else fallback_sql
    )
    return F.unix_seconds(F.expr(local_time_sql))
