"""Queries that read and write delivered text files, tilegroup partitions and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from speedmend.operators.holidays import build_holiday_calendar, with_calendar_date
from speedmend.plans.filing import file_by_tilegroup
from speedmend.plans.incremental import IncrementalSummaries, list_delivery_months
from speedmend.plans.landing import LandingZone
from speedmend.plans.segment_releases import SegmentTable
from speedmend.settings import MAP_TILEGROUPS
from speedmend.sources.delimited import read_delimited, write_lines
from speedmend.sources.schemas import LINE_LAYOUTS
from speedmend.sources.tables import Tables
from speedmend.sources.tilegroups import TilegroupSelection
from speedmend.workspace import new_folder


def _load_archived(
    tables: Tables, table_name: str, compression: str | None = None
) -> DataFrame:
    """Restore text files from a table of archived lines, then load them as a regular delivery."""
    folder = new_folder(tables.spark, table_name)
    write_lines(tables.stored(table_name), folder, compression)
    return read_delimited(tables.spark, folder, LINE_LAYOUTS[table_name])


def load_process_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Load the well-formed lines of the delivered process group file."""
    return _load_archived(Tables(spark, folder), "process_group_lines")


def load_road_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the well-formed lines of the delivered road segment files."""
    return _load_archived(Tables(spark, folder), "segment_lines")


def load_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the well-formed lines of the gzipped holiday calendar and parse their dates."""
    return with_calendar_date(
        _load_archived(Tables(spark, folder), "holiday_lines", "gzip")
    )


def scan_partition_range(
    spark: SparkSession, folder: str, tilegroups: TilegroupSelection = MAP_TILEGROUPS
) -> DataFrame:
    """Write the profiles partitioned by tilegroup and read back a range, pruning the other partitions."""
    partitioned_table = file_by_tilegroup(
        Tables(spark, folder), "weekly_profiles", new_folder(spark, "inputs")
    )
    return partitioned_table.read(tilegroups)


def land_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write all observations partitioned by tilegroup, quarantine the invalid ones and return a summary."""
    landing_zone = LandingZone(spark, new_folder(spark, "landing"))
    landing_zone.land(Tables(spark, folder).stored("speed_observations"))
    return landing_zone.report()


def merge_segment_release(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current segments, upsert the next release and return each segment with its merge action."""
    tables = Tables(spark, folder)
    segments = SegmentTable(spark, new_folder(spark, "segments"))
    segments.create(tables.road_segments)
    segments.merge("next", tables.stored("segment_lines"))
    return segments.last_actions()


def incremental_bin_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Build trimmed bin summaries for all segments incrementally, one delivery month at a time."""
    tables = Tables(spark, folder)
    calendar = build_holiday_calendar(tables.holidays)
    summaries = IncrementalSummaries(
        spark, new_folder(spark, "summaries"), tables.network, calendar
    )
    summaries.add_months(
        tables.observations, *list_delivery_months(tables.observations)
    )
    return summaries.read()
