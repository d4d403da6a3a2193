"""Registry of streaming jobs by name, with each job's source table and static table dependencies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from speedmend.operators.holidays import build_holiday_calendar
from speedmend.sources.schemas import TABLES
from speedmend.sources.tables import Tables
from speedmend.streaming.bin_summaries import BinSummaryStream
from speedmend.streaming.deviations import DeviationStream
from speedmend.streaming.distinct_observations import DistinctObservationStream
from speedmend.streaming.feeds import Inbox
from speedmend.streaming.job import StreamJob
from speedmend.streaming.profile_screening import ProfileScreeningStream
from speedmend.streaming.slowdowns import SlowdownStream


@dataclass(frozen=True)
class StreamSpec:
    """A job definition. `build` creates the job from a stream of `table`, the job directory and the static tables."""

    build: Callable[[DataFrame, str, Tables], StreamJob]
    table: str = "speed_observations"

    def inbox(self, spark: SparkSession, folder: str) -> Inbox:
        """Return an inbox at `folder` with the schema of this job's source table."""
        return Inbox(spark, folder, TABLES[self.table])


STREAMS = {
    "bin-summaries": StreamSpec(
        lambda df, folder, tables: BinSummaryStream(
            df, folder, tables.network, build_holiday_calendar(tables.holidays)
        )
    ),
    "deviations": StreamSpec(
        lambda df, folder, tables: DeviationStream(
            df, folder, tables.network, tables.profiles
        )
    ),
    "distinct": StreamSpec(lambda df, folder, _: DistinctObservationStream(df, folder)),
    "screening": StreamSpec(
        lambda df, folder, _: ProfileScreeningStream(df, folder), "weekly_profiles"
    ),
    "slowdowns": StreamSpec(
        lambda df, folder, tables: SlowdownStream(df, folder, tables.road_segments)
    ),
}
