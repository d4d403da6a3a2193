"""Queries that pack profiles, fill their gaps, or rebuild them from observations."""

from pyspark.sql import DataFrame, SparkSession

from speedmend.operators.holidays import drop_holidays, build_holiday_calendar
from speedmend.operators.summaries import build_observed_profiles
from speedmend.operators.trimming import trim_high_outliers
from speedmend.operators.weeks import fill_gaps, pack_weeks
from speedmend.sources.tables import Tables
from speedmend.sources.tilegroups import TilegroupFolders
from speedmend.workspace import new_folder


def _export_and_read(
    rows: DataFrame, name: str, sort_cols: list[str], grouped: bool = False
) -> DataFrame:
    export = TilegroupFolders(
        rows.sparkSession, new_folder(rows.sparkSession, name), rows.schema, sort_cols
    )
    export.write(rows, grouped=grouped)
    return export.read()


def pack_weekly_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return one row per segment with its 672 speeds in bin order, partitioned by tilegroup."""
    return _export_and_read(
        pack_weeks(Tables(spark, folder).profiles), "packed", ["segid"]
    )


def fill_profile_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each profile to all 672 bins by interpolating missing speeds."""
    return fill_gaps(Tables(spark, folder).profiles)


def rebuild_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and export each segment's profile from its trimmed, non-holiday observations."""
    tables = Tables(spark, folder)
    trimmed = trim_high_outliers(tables.observations, places=tables.network.zoned.rows)
    localized = tables.network.with_local_time(
        trimmed.where("minute IS NOT NULL AND kph > 0")
    )
    non_holiday = drop_holidays(localized, build_holiday_calendar(tables.holidays))
    return _export_and_read(
        build_observed_profiles(non_holiday),
        "rebuilt",
        ["segid", "binid"],
        grouped=True,
    )
