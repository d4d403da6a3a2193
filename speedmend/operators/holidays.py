"""Match local dates against the regional holiday calendar."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.functions.clock import parse_date_prefix
from speedmend.operators.lookup import broadcast_if_small

REGION_DAY = ["holiday_region_id", "local_date"]


def with_calendar_date(holidays: DataFrame) -> DataFrame:
    """Parse `holidaydate` into `calendar_date`, which is null if parsing fails."""
    return holidays.withColumn("calendar_date", parse_date_prefix(F.col("holidaydate")))


def build_holiday_calendar(
    holidays: DataFrame, years: Iterable[int | str] | None = None
) -> DataFrame:
    """Return the distinct holidays per region, skipping rows without a type, a region or a valid date."""
    calendar = (
        with_calendar_date(holidays)
        .where(
            "holidaytypeid IS NOT NULL AND holidayregionid IS NOT NULL AND calendar_date IS NOT NULL"
        )
        .selectExpr(
            "holidayregionid AS holiday_region_id", "calendar_date AS local_date"
        )
    )
    if years is not None:
        calendar = calendar.where(
            F.year("local_date").isin([int(year) for year in years])
        )
    return broadcast_if_small(calendar).distinct()


def mark_holidays(dated: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `on_holiday` to rows with a region and a local date. A null region has no holidays."""
    marked = dated.join(
        calendar.withColumn("on_holiday", F.lit(True)), REGION_DAY, "left"
    )
    return marked.fillna({"on_holiday": False})


def drop_holidays(dated: DataFrame, calendar: DataFrame) -> DataFrame:
    """Drop rows whose local date is a holiday in their region."""
    return dated.join(calendar, REGION_DAY, "left_anti")
