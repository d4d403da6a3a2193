"""Look up each segment's location attributes: process group, country, time zone and holiday region."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.functions import clock, week
from speedmend.functions.rows import prevent_inlining
from speedmend.operators.lookup import Lookup, broadcast_if_small

# More branches than this would make the generated code too long for the JVM to compile.
_MAX_TIMEZONE_BRANCHES = 32


def get_segment_attributes(road_segments: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns deduplicated by `segid`, so duplicate map rows cannot fan out a join.

    If duplicates conflict, each column takes its maximum value, regardless of row order.
    """
    by_id = road_segments.groupBy(F.col("roadsegmentid").alias("segid"))
    return by_id.agg(*[F.max(column).alias(column) for column in columns])


@dataclass(frozen=True)
class RoadNetwork:
    """The map's road segments and the process groups that they belong to."""

    road_segments: DataFrame
    process_groups: DataFrame

    @cached_property
    def _groups(self) -> DataFrame:
        has_zone = clock.is_zone_name(F.col("time_zone_info")).alias("has_zone")
        groups = self.process_groups.select(
            "pg_id", "country_code", "holiday_region_id", "time_zone_info", has_zone
        )
        return broadcast_if_small(groups)

    @cached_property
    def _common_zones(self) -> list[str]:
        zone_counts = self._groups.where("has_zone").groupBy("time_zone_info").count()
        top_zones = zone_counts.orderBy(F.desc("count"), "time_zone_info").take(
            _MAX_TIMEZONE_BRANCHES
        )
        return [row.time_zone_info for row in top_zones]

    @cached_property
    def _segments(self) -> DataFrame:
        return get_segment_attributes(
            self.road_segments, "frc", "process_group_id"
        ).withColumn("listed", F.lit(True))

    def _with_group(self, segments: DataFrame) -> DataFrame:
        return segments.join(
            self._groups, F.expr("process_group_id = pg_id"), "left"
        ).drop("process_group_id")

    def with_place(self, segments: DataFrame) -> DataFrame:
        """Add `frc` and the process group columns to input with few rows per `segid`. Missing values are null.

        `listed` is true if the segment exists in the map, and `has_zone` if its group's time zone is valid.
        """
        return self._with_group(segments.join(self._segments, "segid", "left"))

    @cached_property
    def zoned(self) -> Lookup:
        """A lookup of location attributes for segments with a valid time zone, for joining to observations."""
        valid_segments = self._with_group(self._segments).where("has_zone")
        return Lookup.of(valid_segments.drop("listed", "has_zone"), ["segid"])

    def with_local_time(self, df: DataFrame) -> DataFrame:
        """Add `local_seconds`, `local_date` and `binid`, derived from `minute` and `time_zone_info`.

        The time zone must be valid or null. All three columns are null if either input is null.
        """
        seconds = F.col("local_seconds")
        localized = df.withColumn(
            "local_seconds", prevent_inlining(clock.local_seconds(self._common_zones))
        )
        return localized.withColumns(
            {
                "local_date": clock.seconds_to_date(seconds),
                "binid": week.week_bin(seconds),
            }
        )

    def localize(self, observations: DataFrame) -> DataFrame:
        """Add local time and location columns, dropping observations with no local time. Supports streaming input."""
        return self.with_local_time(
            self.zoned.join_skewed(observations.where("minute IS NOT NULL"))
        )
