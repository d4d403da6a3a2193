"""Data quality checks to run before a correction, covering invalid inputs and silent data loss."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedmend.functions import week
from speedmend.functions.clock import delivery_delay
from speedmend.functions.speeds import (
    is_positive_finite,
    ratio_exceeds,
    reference_speed,
)
from speedmend.keys import SEGMENT
from speedmend.operators.holidays import mark_holidays
from speedmend.operators.network import RoadNetwork, get_segment_attributes
from speedmend.sources.delimited import parse_lines


def _count_bins_if(condition: Column) -> Column:
    return F.count_if(condition).cast("int")


def profile_health(profiles: DataFrame) -> DataFrame:
    """Count missing, extra and invalid bins per segment. `sound` marks a complete, valid weekly profile."""
    in_week = week.in_bins(week.WEEK)
    populated_bins = F.sort_array(
        F.collect_list(F.when(in_week & F.isnotnull("mph"), F.col("binid")))
    )
    gaps = F.zip_with(
        F.array_prepend(populated_bins, -1),
        F.array_append(populated_bins, week.WEEK_BINS),
        lambda lo, hi: hi - lo - 1,
    )
    has_invalid_counts = F.expr("points < 0 OR weekcount < 0 OR weekcount > points")
    return (
        profiles.groupBy(SEGMENT)
        .agg(
            _count_bins_if(in_week).alias("week_bins"),
            _count_bins_if(~in_week).alias("extra_bins"),
            _count_bins_if(in_week & F.isnull("mph")).alias("null_speeds"),
            _count_bins_if(in_week & (F.col("mph") <= 0)).alias("bad_speeds"),
            _count_bins_if(in_week & has_invalid_counts).alias("bad_counts"),
            F.array_max(gaps).alias("longest_gap"),
        )
        .withColumn(
            "sound", F.expr("longest_gap = 0 AND bad_speeds = 0 AND bad_counts = 0")
        )
    )


def segment_links(
    profiles: DataFrame, observations: DataFrame, network: RoadNetwork
) -> DataFrame:
    """Check referential integrity for each profiled or observed segment. `status` names the first failed check."""
    profiled = profiles.selectExpr(*SEGMENT, "true AS is_profile")
    observed = observations.where("segid IS NOT NULL").selectExpr(
        *SEGMENT, "false AS is_profile"
    )
    is_profile = F.col("is_profile")
    status = (
        F.when(F.col("profile_rows") == 0, "no_profile")
        .when(F.isnull("listed"), "unlisted")
        .when(F.isnull("pg_id"), "no_group")
        .when(~F.col("has_zone"), "no_zone")
        .when(F.col("observations") == 0, "no_observations")
        .otherwise("ok")
    )
    tilegroups_per_id = F.count("*").over(Window.partitionBy("segid")).cast("int")
    return (
        profiled.union(observed)
        .groupBy(SEGMENT)
        .agg(
            F.count_if(is_profile).alias("profile_rows"),
            F.count_if(~is_profile).alias("observations"),
        )
        .transform(network.with_place)
        .withColumns({"id_tilegroups": tilegroups_per_id, "status": status})
        .select(*SEGMENT, "profile_rows", "observations", "id_tilegroups", "status")
    )


def delivery_health(observations: DataFrame) -> DataFrame:
    """Count incomplete, late, premature and duplicate rows and preceding missed days per tilegroup and delivery date.

    Every occurrence of a complete row after the first is a duplicate, so only each distinct row's earliest
    delivery date is needed. This lets partial aggregation collapse duplicates before the shuffle.
    """
    delivery_keys = ["tilegroup", "delivery_date"]
    is_complete = F.expr("segid IS NOT NULL AND minute IS NOT NULL AND kph IS NOT NULL")
    daily_counts = observations.groupBy(delivery_keys).agg(
        F.count("*").alias("observations"),
        F.count_if(~is_complete).alias("incomplete"),
        F.count_if(delivery_delay() > 1).alias("late"),
        F.count_if(delivery_delay() < 0).alias("premature"),
    )
    first_seen_counts = (
        observations.where(is_complete)
        .groupBy(*SEGMENT, "minute", "kph")
        .agg(F.min("delivery_date").alias("delivery_date"))
        .groupBy(delivery_keys)
        .agg(F.count("*").alias("firsts"))
    )
    previous_date = F.lag("delivery_date").over(
        Window.partitionBy("tilegroup").orderBy("delivery_date")
    )
    return (
        daily_counts.join(first_seen_counts.hint("merge"), delivery_keys, "left")
        .withColumn(
            "repeats", F.expr("observations - incomplete - coalesce(firsts, 0)")
        )
        .withColumn("silent_days", F.datediff("delivery_date", previous_date) - 1)
        .drop("firsts")
    )


def audit_holiday_calendar(localized: DataFrame, calendar: DataFrame) -> DataFrame:
    """Check whether the regional calendar lists any holiday for each process group and observed year."""
    year = F.year("local_date").alias("local_year")
    holiday_counts = calendar.groupBy("holiday_region_id", year).agg(
        F.count("*").cast("int").alias("listed_dates")
    )
    return (
        mark_holidays(localized, calendar)
        .groupBy("pg_id", year, "holiday_region_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("on_holiday").alias("on_holidays"),
        )
        .join(holiday_counts, ["holiday_region_id", "local_year"], "left")
        .fillna({"listed_dates": 0})
        .select(
            "pg_id",
            "local_year",
            "holiday_region_id",
            "observations",
            "listed_dates",
            "on_holidays",
        )
        .withColumn("covered", F.col("listed_dates") > 0)
    )


def count_line_layouts(
    sources: Mapping[str, tuple[DataFrame, StructType]],
) -> DataFrame:
    """Count total and malformed lines by source, file and field count. Malformed lines would be dropped on load."""
    parsed_dfs = [
        parse_lines(lines, schema).select(
            F.lit(source).alias("source"),
            "file_name",
            "field_count",
            F.lit(len(schema)).alias("expected_fields"),
            F.when(~F.col("well_formed"), F.col("line_id")).alias("bad_line"),
        )
        for source, (lines, schema) in sources.items()
    ]
    return (
        reduce(DataFrame.union, parsed_dfs)
        .groupBy("source", "file_name", "field_count", "expected_fields")
        .agg(
            F.count("*").alias("line_count"),
            F.count("bad_line").alias("malformed"),
            F.min("bad_line").alias("first_bad_line"),
        )
    )


def find_segments_over_limit(
    profiles: DataFrame, road_segments: DataFrame, max_ratio: float = 1.25
) -> DataFrame:
    """Find segments with week bins above `max_ratio` times the speed limit. Screening misses uniformly high speeds."""
    limits = get_segment_attributes(road_segments, "frc", "speed_limit").where(
        is_positive_finite("speed_limit")
    )
    return (
        profiles.where(week.in_bins(week.WEEK) & F.isnotnull("mph"))
        .groupBy(*SEGMENT, "mph")
        .agg(F.count("*").alias("bins"))
        .join(limits.hint("merge"), "segid")
        .groupBy(*SEGMENT, "frc", "speed_limit")
        .agg(
            F.sum("bins").cast("int").alias("bins"),
            F.sum(F.when(ratio_exceeds("mph", "speed_limit", max_ratio), F.col("bins")))
            .cast("int")
            .alias("bins_over"),
            F.max("mph").alias("max_mph"),
            reference_speed("mph", "bins").alias("p85"),
        )
        .where("bins_over > 0")
        .withColumn("mostly_over", F.expr("2 * bins_over > bins"))
    )
