"""Reports on how the correction changed the profiles. `final_profiles` is the output of `apply_changes`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import is_positive_finite, round_mph
from speedmend.keys import SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.network import get_segment_attributes
from speedmend.operators.screening import screen_profiles
from speedmend.settings import DEFAULTS, ScreeningThresholds


def rank_most_changed_segments(corrections: DataFrame, places: int = 20) -> DataFrame:
    """Return the top `places` segments per country by total published speed change, with their most changed bin.

    Spark applies the limit within each task first, so a large country is never shuffled in full to one task.
    """
    abs_change = F.abs("change")
    severity = F.struct(abs_change, -F.col("binid"))
    rank_window = Window.partitionBy("country_code").orderBy(
        F.desc("total_change"), *SEGMENT
    )
    return (
        corrections.where("flags > 0")
        .withColumn(
            "change", round_mph("merged_speed").cast("bigint") - F.col("profile_speed")
        )
        .where("change != 0")
        .groupBy("country_code", *SEGMENT)
        .agg(
            F.count("*").cast("int").alias("changed_bins"),
            F.sum(abs_change).alias("total_change"),
            F.max_by("binid", severity).alias("worst_bin"),
            F.max_by("change", severity).alias("worst_change"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "country_code",
            "place",
            *SEGMENT,
            "changed_bins",
            "total_change",
            "worst_bin",
            "worst_change",
        )
    )


def rescreen(
    candidates: DataFrame,
    final_profiles: DataFrame,
    thresholds: ScreeningThresholds = DEFAULTS.screen,
) -> DataFrame:
    """Compare each candidate's screening scores before and after correction and report whether it now passes."""
    scores_before = candidates.selectExpr(
        *SEGMENT, "max_sd AS sd_before", "max_ratio AS ratio_before"
    )
    return scores_before.join(
        screen_profiles(final_profiles, thresholds), SEGMENT
    ).selectExpr(
        *SEGMENT,
        "sd_before",
        "max_sd AS sd_after",
        "ratio_before",
        "max_ratio AS ratio_after",
        "IF(suspect, 'remains', 'cleared') AS outcome",
    )


def compute_edge_jumps(final_profiles: DataFrame) -> DataFrame:
    """Summarize each segment's speed jumps between adjacent bins where either is flagged, pre- and post-correction."""
    segment_window = Window.partitionBy(SEGMENT).orderBy("binid")
    lead_cols = {
        f"next_{name}": F.lead(name).over(segment_window)
        for name in ("binid", "stored_mph", "mph", "flags")
    }
    return (
        final_profiles.where(week.in_bins(week.WEEK) & F.isnotnull("stored_mph"))
        .withColumns(lead_cols)
        .where("next_binid = binid + 1 AND (flags > 0 OR next_flags > 0)")
        .selectExpr(
            *SEGMENT,
            "abs(bigint(next_stored_mph) - stored_mph) AS before",
            "abs(bigint(next_mph) - mph) AS after",
        )
        .groupBy(SEGMENT)
        .agg(
            F.count("*").cast("int").alias("pairs"),
            F.max("before").alias("max_before"),
            F.max("after").alias("max_after"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
            F.count_if(F.expr("after > before")).cast("int").alias("rougher_pairs"),
        )
    )


def compute_travel_times(
    final_profiles: DataFrame, road_segments: DataFrame
) -> DataFrame:
    """Compute travel time in minutes per path and week bin, using both stored and final speeds.

    Only segments where both speeds are positive are included. `complete` indicates whether they cover the path.
    """
    path_col = "projected_travel_path"
    lengths = get_segment_attributes(road_segments, path_col, "length_miles")
    path_segments = Lookup.of(
        lengths.where(F.isnotnull(path_col) & is_positive_finite("length_miles")),
        ["segid"],
    )
    speeds = (
        final_profiles.where(
            week.in_bins(week.WEEK) & F.expr("stored_mph > 0 AND mph > 0")
        )
        .groupBy("segid", "binid")
        .agg(
            F.min_by("stored_mph", "tilegroup").alias("before"),
            F.min_by("mph", "tilegroup").alias("after"),
        )
    )
    return (
        path_segments.join(speeds)
        .groupBy(path_col, "binid")
        .agg(
            F.count("*").cast("int").alias("segments"),
            F.sum("length_miles").alias("miles"),
            F.sum(F.expr("60 * length_miles / before")).alias("minutes_before"),
            F.sum(F.expr("60 * length_miles / after")).alias("minutes_after"),
        )
        .join(
            path_segments.rows.groupBy(path_col).agg(F.count("*").alias("members")),
            path_col,
        )
        .withColumn("complete", F.expr("segments = members"))
        .drop("members")
    )
