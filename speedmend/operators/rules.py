"""Apply the flagging rules to each observed bin of a suspect profile.

`flags` is 3 for a very noisy bin, 2 for a noisy bin, 1 for a spike, 4 for a valid bin near any of those
and 0 otherwise. Distance is measured in rows, so a neighbour window spans bins with no observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import null_as_false, ratio_exceeds
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.packing import join_bins
from speedmend.operators.road_classes import by_road_class
from speedmend.operators.smoothing import compute_adaptive_speeds
from speedmend.settings import DEFAULTS, FlaggingRules, Settings

SOUND, SPIKE, NOISY, VERY_NOISY, NEIGHBOUR = FLAGS = range(5)


def neighbor_window(
    radius: int, partition_cols: Sequence[str] = tuple(SEGMENT)
) -> WindowSpec:
    """Return a window ordered by bin that covers the current row and `radius` rows on each side."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("binid")
        .rowsBetween(-radius, radius)
    )


def join_profile_bins(
    sums: DataFrame,
    targets: DataFrame,
    include_unobserved: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join `profile_speed`, `stdev`, `limz` and any `road_class` to observed bins, marking matches as `in_profile`.

    Unmatched bins are kept because they contribute to smoothing their neighbours. `include_unobserved` adds the
    remaining week bins with `cnts` 0. Otherwise the result is partitioned by segment, into `num_partitions` if given.
    """
    optional_cols = {"road_class"} & set(targets.columns)
    profile_df = targets.where(week.in_bins(week.WEEK)).selectExpr(
        *BIN,
        "speedmph AS profile_speed",
        "stdev",
        "limz",
        "true AS in_profile",
        *optional_cols
    )
    if include_unobserved:
        return sums.join(profile_df.hint("merge"), BIN, "full").fillna({"cnts": 0})
    return join_bins(sums, profile_df, "left", num_partitions)


def rolling_max_stdev(
    radius: int, partition_cols: Sequence[str] = tuple(SEGMENT)
) -> Column:
    """Return the maximum standard deviation within `radius` rows, named `stdev_smooth` in the outputs."""
    return F.max("stdev").over(neighbor_window(radius, partition_cols))


def is_noisy(sd_limit: Column | float, min_points: int) -> Column:
    """Check whether a bin's `stdev_smooth` exceeds `sd_limit` and it has fewer than `min_points` observations."""
    return null_as_false(
        (F.col("stdev_smooth") > sd_limit) & (F.col("cnts") < min_points)
    )


def rule_conditions(rules: FlaggingRules) -> dict[int, Column]:
    """Return each rule's condition, keyed by flag. Conditions evaluate to false on null input."""
    return {
        SPIKE: null_as_false(ratio_exceeds("profile_speed", "limz", rules.spike_ratio)),
        NOISY: is_noisy(rules.noisy_sd, rules.noisy_points),
        VERY_NOISY: is_noisy(rules.very_noisy_sd, rules.very_noisy_points),
    }


def highest_matching_rule(rules: FlaggingRules) -> Column:
    """Return the highest flag among the rules a bin matches, or 0 if none match."""
    return F.greatest(
        F.lit(SOUND),
        *[F.when(condition, flag) for flag, condition in rule_conditions(rules).items()]
    )


def propagate_flags(window: WindowSpec) -> Column:
    """Return the bin's `rule`, or `NEIGHBOUR` if it matches no rule but another bin in the window does."""
    rule = F.col("rule")
    return F.when(
        (rule == SOUND) & (F.max(rule).over(window) > SOUND), NEIGHBOUR
    ).otherwise(rule)


def _with_rule(joined_df: DataFrame, settings: Settings) -> DataFrame:
    return (
        joined_df.where("in_profile")
        .drop("in_profile")
        .withColumn(
            "stdev_smooth",
            by_road_class(
                settings,
                lambda class_settings: rolling_max_stdev(class_settings.noise_rows),
            ),
        )
        .withColumn(
            "rule",
            by_road_class(
                settings,
                lambda class_settings: highest_matching_rule(class_settings.rules),
            ),
        )
    )


def flag_bins(
    sums: DataFrame, targets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the harmonic sums that match a target bin, with the rule inputs, `rule` and `flags` added."""
    assessed_df = _with_rule(
        join_profile_bins(sums, targets, settings.assess_unobserved), settings
    )
    return assessed_df.withColumn(
        "flags",
        by_road_class(
            settings,
            lambda class_settings: propagate_flags(
                neighbor_window(class_settings.blend_rows)
            ),
        ),
    )


def assess_bins(
    sums: DataFrame, targets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the same bins as `flag_bins`, with `rule` and `speed_sm`, the segment's smoothed observed speed.

    Smoothing and rule evaluation share a single shuffle by segment.
    """
    windows = list(
        dict.fromkeys(class_settings.window for class_settings in settings.variants())
    )
    smoothed_df = compute_adaptive_speeds(
        join_profile_bins(sums, targets, settings.assess_unobserved), windows
    )
    if len(windows) > 1:
        format_window_filter = (
            "min_points = {0.min_points} AND max_radius = {0.max_radius}".format
        )
        smoothed_df = smoothed_df.where(
            by_road_class(
                settings,
                lambda class_settings: F.expr(
                    format_window_filter(class_settings.window)
                ),
            )
        )
    return _with_rule(
        smoothed_df.drop("min_points", "max_radius", "radius", "window_cnts"), settings
    )
