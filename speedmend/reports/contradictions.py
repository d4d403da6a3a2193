"""Anomalies that profile screening misses: bins inconsistent with observed traffic or neighbouring segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import ratio_exceeds, reference_speed, to_mph
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.network import get_segment_attributes
from speedmend.workspace import materialize

_PATH_COLUMN = "projected_travel_path"


def find_traffic_mismatches(
    final_profiles: DataFrame,
    traffic: DataFrame,
    candidates: Lookup,
    max_ratio: float = 1.25,
    min_days: int = 3,
) -> DataFrame:
    """Find bins where traffic deviates by more than `max_ratio` in one direction on most observed days.

    At least `min_days` days must deviate. The daily speed is the harmonic mean of the localized `traffic`.
    Each bin occurs on one day per week, and that day counts once regardless of traffic volume.
    """

    def count_days_if(predicate) -> Column:
        return F.size(F.filter("speeds", predicate))

    faster_days = count_days_if(lambda speed: ratio_exceeds(speed, "mph", max_ratio))
    slower_days = count_days_if(lambda speed: ratio_exceeds("mph", speed, max_ratio))
    day_count = F.size("speeds")
    middle_speeds = [
        F.get("speeds", F.shiftright(day_count - offset, 1)) for offset in (1, 0)
    ]
    mismatches = (
        traffic.groupBy(*BIN, "local_date")
        .agg((F.count("*") / F.sum(1 / to_mph())).alias("speed"))
        .repartition(*BIN)
        .groupBy(BIN)
        .agg(F.sort_array(F.collect_list("speed")).alias("speeds"))
        .where(day_count >= min_days)
        .join(
            final_profiles.where("mph > 0").select(*BIN, "mph", "flags").hint("merge"),
            BIN,
        )
        .withColumn("days_against", F.greatest(faster_days, slower_days))
        .where(
            (F.col("days_against") >= min_days)
            & (2 * F.col("days_against") > day_count)
        )
    )
    return (
        candidates.select("by_ratio")
        .join(mismatches, "left")
        .select(
            *BIN,
            "mph",
            "flags",
            F.isnotnull("by_ratio").alias("candidate"),
            F.when(faster_days > slower_days, "faster")
            .otherwise("slower")
            .alias("direction"),
            day_count.alias("days"),
            "days_against",
            (sum(middle_speeds) / 2).alias("observed_mph"),
        )
    )


def find_path_outliers(
    profiles: DataFrame,
    road_segments: DataFrame,
    max_ratio: float = 1.25,
    min_segments: int = 3,
) -> DataFrame:
    """Find bins that deviate by more than `max_ratio` from the `expected_mph` derived from their travel path.

    Speeds are normalized by each segment's reference speed. A path's normalized speed in a bin is the median
    across its segments. A segment ID that appears in several tilegroups uses only the lowest tilegroup.
    """
    paths = get_segment_attributes(road_segments, _PATH_COLUMN).where(
        F.isnotnull(_PATH_COLUMN)
    )
    segid_window = Window.partitionBy("segid")
    path_profiles = materialize(
        profiles.where(week.in_bins(week.WEEK) & (F.col("mph") > 0))
        .select(*BIN, "mph")
        .join(paths.hint("merge"), "segid")
        .withColumn("lowest", F.min("tilegroup").over(segid_window))
        .where("tilegroup = lowest")
        .select(
            *BIN,
            _PATH_COLUMN,
            "mph",
            reference_speed("mph").over(segid_window).alias("p85"),
        )
    )
    path_medians = (
        path_profiles.groupBy(_PATH_COLUMN, "binid", F.expr("mph / p85 AS level"))
        .count()
        .repartition(_PATH_COLUMN, "binid")
        .groupBy(_PATH_COLUMN, "binid")
        .agg(
            F.sum("count").cast("int").alias("members"),
            F.percentile("level", 0.5, F.col("count")).alias("level"),
        )
        .where(F.col("members") >= min_segments)
    )
    is_high = ratio_exceeds("mph", "expected_mph", max_ratio)
    is_low = ratio_exceeds("expected_mph", "mph", max_ratio)
    return (
        path_profiles.join(path_medians.hint("merge"), [_PATH_COLUMN, "binid"])
        .select(
            *SEGMENT,
            "binid",
            _PATH_COLUMN,
            "members",
            "mph",
            F.expr("level * p85 AS expected_mph"),
        )
        .withColumn("direction", F.when(is_high, "high").when(is_low, "low"))
        .where(is_high | is_low)
    )
