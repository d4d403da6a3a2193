"""Approximate observation statistics based on compact, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.clock import utc_day
from speedmend.keys import SEGMENT

_KLL_SIZE = 800  # About 0.4% rank error, using roughly 20 kB
_THETA_BITS = 13  # About 1.1% standard error on distinct counts, using 64 kB
_PERCENTILES = (15, 50, 85)
_CLASS_AND_HOUR = ["frc", "dws", "local_hour"]


def build_monthly_speed_sketches(localized: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of positive speeds per road class, day type, hour and delivery month."""
    group_cols = {
        "dws": week.day_type(),
        "local_hour": week.hour_of_day(),
        "delivery_month": F.trunc("delivery_date", "month"),
    }
    return (
        localized.where("kph > 0")
        .withColumns(group_cols)
        .groupBy(*_CLASS_AND_HOUR, "delivery_month")
        .agg(
            F.count("*").alias("observations"),
            F.kll_sketch_agg_bigint("kph", _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_speed_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate the 15th, 50th and 85th percentiles per road class, day type and hour."""
    merged = sketches.groupBy(_CLASS_AND_HOUR).agg(
        F.sum("observations").alias("observations"),
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    percentile_cols = {
        f"p{percentile}_kph": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        ).cast("double")
        for percentile in _PERCENTILES
    }
    return merged.withColumns(percentile_cols).drop("sketch")


def estimate_network_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct observed segments and segment quarter-hours by tilegroup, UTC month and overall.

    Segments recur across months, so their sketches are merged. A segment quarter-hour belongs to exactly one
    tilegroup and month, so those estimates are summed. Both estimates depend only on the distinct values.
    """
    month = F.trunc(F.date_from_unix_date(utc_day()), "month").alias("utc_month")
    quarter_hour = F.floor(F.col("minute") / week.SLOT_MINUTES)
    monthly_coverage = (
        observations.where("segid IS NOT NULL AND minute IS NOT NULL")
        .groupBy("tilegroup", month)
        .agg(
            F.count("*").alias("observations"),
            F.theta_sketch_agg(F.xxhash64(*SEGMENT), _THETA_BITS).alias("segments"),
            F.theta_sketch_agg(F.xxhash64(*SEGMENT, quarter_hour), _THETA_BITS).alias(
                "quarter_hours"
            ),
        )
        .withColumn("quarter_hours", F.theta_sketch_estimate("quarter_hours"))
    )
    return monthly_coverage.cube("tilegroup", "utc_month").agg(
        F.sum("observations").alias("observations"),
        F.theta_sketch_estimate(F.theta_union_agg("segments", _THETA_BITS)).alias(
            "segments"
        ),
        F.sum("quarter_hours").alias("quarter_hours"),
    )
