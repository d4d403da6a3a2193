"""Queries for the individual stages of the correction pipeline, in execution order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.functions import clock, week
from speedmend.functions.speeds import to_mph
from speedmend.keys import BIN, SEGMENT
from speedmend.operators import screening
from speedmend.operators.blending import peer_averages
from speedmend.operators.holidays import drop_holidays, build_holiday_calendar
from speedmend.operators.smoothing import with_adaptive_speed
from speedmend.operators.summaries import compute_harmonic_sums
from speedmend.operators.trimming import trim_high_outliers
from speedmend.plans.correction import Correction
from speedmend.plans.steps import CORRECTIONS
from speedmend.reports.flags import explain_replacements
from speedmend.sources.tables import Tables


def variability_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find time slots where a segment's Monday to Friday profile speeds exceed the variability threshold."""
    return screening.find_variable_slots(Tables(spark, folder).profiles)


def quantile_ratio_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find segments with profile speeds far above their own 85th percentile."""
    return screening.find_spiky_segments(Tables(spark, folder).profiles)


def candidate_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate segment with its screening flags and, if `linked` to the map, its location."""
    tables = Tables(spark, folder)
    candidates = tables.network.with_place(screening.find_candidates(tables.profiles))
    location_cols = ["frc", "time_zone_info", "country_code", "holiday_region_id"]
    return candidates.selectExpr(
        *SEGMENT,
        "by_variability",
        "by_ratio",
        "pg_id IS NOT NULL AS linked",
        *location_cols,
    )


def localize_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations that have a local time, with their speed in mph and local week bin."""
    tables = Tables(spark, folder)
    return tables.network.localize(tables.observations).select(
        *SEGMENT,
        clock.unix_seconds().alias("unix_seconds"),
        to_mph().alias("speed_mph"),
        clock.seconds_to_timestamp_ntz(F.col("local_seconds")).alias("local_time"),
        "local_date",
        *[column.alias(name) for name, column in week.calendar_columns().items()],
        "binid",
        "country_code",
    )


def exclude_holidays_of_years(
    spark: SparkSession, folder: str, years: Sequence[int] | None = (2024,)
) -> DataFrame:
    """Filter out observations made on regional holidays in `years`, or in any year if `years` is None."""
    tables = Tables(spark, folder)
    df = drop_holidays(
        tables.network.localize(tables.observations),
        build_holiday_calendar(tables.holidays, years),
    )
    return df.select(*SEGMENT, "minute", "kph", "local_date")


def trim_high_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out observations far above their segment's 85th percentile (`thresh`), returning speeds in mph."""
    trimmed = trim_high_outliers(Tables(spark, folder).observations)
    return trimmed.select(
        *SEGMENT,
        "minute",
        to_mph().alias("speed_mph"),
        to_mph("p85_kph").alias("thresh"),
    )


def adaptive_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each segment's observed bin speeds over windows that widen until they hold enough observations."""
    tables = Tables(spark, folder)
    return with_adaptive_speed(
        compute_harmonic_sums(tables.network.localize(tables.observations))
    ).drop("speed")


def anomaly_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed candidate bin joined to its profile row, with the rule inputs and resulting flag."""
    return Correction(Tables(spark, folder).inputs()).flagged.selectExpr(
        *BIN,
        "cnts",
        "profile_speed",
        "try_divide(profile_speed, limz) AS ratio",
        "stdev",
        "stdev_smooth",
        "rule",
        "flags",
    )


def peer_time_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average smoothed speeds by tilegroup, day type and time of day, as the fallback for very noisy bins."""
    return peer_averages(Correction(Tables(spark, folder).inputs()).assessed)


def replacement_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each anomalous bin with the rules it triggered and its replacement speed before blending."""
    return explain_replacements(Correction(Tables(spark, folder).inputs()).with_peers)


def flag_dilation_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run steps 1 and 2, including flag dilation and replacement blending, without writing their outputs."""
    return Correction(Tables(spark, folder).inputs()).corrections.select(
        CORRECTIONS.names
    )
