"""Data quality audits and summary reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from speedmend.operators.holidays import build_holiday_calendar
from speedmend.reports import audits, contradictions, releases, sketches, traffic
from speedmend.sources.schemas import LINE_LAYOUTS
from speedmend.sources.tables import Tables
from speedmend.workspace import new_folder


def check_reference_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the delivered text files against their declared layouts and count the lines that loading would drop."""
    tables = Tables(spark, folder)
    return audits.count_line_layouts(
        {name: (tables.stored(name), layout) for name, layout in LINE_LAYOUTS.items()}
    )


def audit_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing bins, extra bins and invalid values for each profile."""
    return audits.profile_health(Tables(spark, folder).profiles)


def audit_segment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Report each segment's first referential integrity failure that would exclude it from the correction."""
    tables = Tables(spark, folder)
    return audits.segment_links(tables.profiles, tables.observations, tables.network)


def audit_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Report outages, late rows and duplicate rows in the observation feed, by tilegroup and day."""
    return audits.delivery_health(Tables(spark, folder).observations)


def audit_holiday_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a holiday calendar exists for each process group and observed year."""
    tables = Tables(spark, folder)
    localized = tables.network.localize(tables.observations)
    return audits.audit_holiday_calendar(
        localized, build_holiday_calendar(tables.holidays)
    )


def speeds_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Find profiles with speeds far above the posted limit."""
    tables = Tables(spark, folder)
    return audits.find_segments_over_limit(tables.profiles, tables.road_segments)


def path_consistency_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find profile bins that are outliers among the segments on the same travel path, and suggest a speed for each."""
    tables = Tables(spark, folder)
    return contradictions.find_path_outliers(tables.profiles, tables.road_segments)


def tilegroup_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Report how segments moved between tilegroups since the previous map release."""
    tables = Tables(spark, folder)
    return releases.count_tilegroup_flows(
        tables.read("previous_profiles"), tables.profiles
    )


def release_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's speeds and spikes with the previous map release."""
    tables = Tables(spark, folder)
    return releases.compute_profile_drift(
        tables.read("previous_profiles"), tables.profiles
    )


def holiday_speed_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of holidays on speeds, by region, day type and hour."""
    tables = Tables(spark, folder)
    localized = tables.network.localize(tables.observations)
    return traffic.compute_holiday_effect(
        localized, build_holiday_calendar(tables.holidays)
    )


def unusual_traffic_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's daily speed index, flagging anomalous days and listed holidays."""
    tables = Tables(spark, folder)
    localized = tables.network.localize(tables.observations)
    return traffic.compute_daily_speed_index(
        localized, tables.profiles, build_holiday_calendar(tables.holidays)
    )


def approx_speed_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly speed sketches, then merge them to estimate speed percentiles by road class and hour."""
    tables = Tables(spark, folder)
    sketch_path = new_folder(spark, "sketches")
    monthly_sketches = sketches.build_monthly_speed_sketches(
        tables.network.localize(tables.observations)
    )
    monthly_sketches.write.parquet(sketch_path, partitionBy="delivery_month")
    return sketches.estimate_speed_percentiles(
        spark.read.schema(monthly_sketches.schema).parquet(sketch_path)
    )


def approx_network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of observed segments and segment quarter-hours, by tilegroup, month and overall."""
    return sketches.estimate_network_coverage(Tables(spark, folder).observations)
