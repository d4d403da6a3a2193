"""Detect segments with anomalous weekly profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import exceeds, null_as_false, reference_speed
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.road_classes import by_road_class
from speedmend.settings import DEFAULTS, ScreeningThresholds, Settings

_SUSPECT_CONDITION = "by_variability OR by_ratio"


def compute_slot_variability(
    profiles: DataFrame, thresholds: ScreeningThresholds = DEFAULTS.screen
) -> DataFrame:
    """Compute the sample standard deviation of Monday to Friday speeds for each segment and time slot."""
    stddev = F.stddev_samp("mph")
    if thresholds.lone_speed_is_variable:
        stddev = F.coalesce(stddev, F.lit(float("inf")))
    return (
        profiles.where(week.in_bins(week.WORKDAYS) & F.isnotnull("mph"))
        .groupBy(*SEGMENT, week.slot().alias("epoch"))
        .agg(stddev.alias("sd_mph"), F.count("*").cast("int").alias("day_count"))
    )


def find_variable_slots(
    profiles: DataFrame, thresholds: ScreeningThresholds = DEFAULTS.screen
) -> DataFrame:
    """Return the time slots where a segment's standard deviation across workdays exceeds the limit."""
    return compute_slot_variability(profiles, thresholds).where(
        exceeds(F.col("sd_mph"), thresholds.sd_limit)
    )


def _group_bins_by_speed(profiles: DataFrame) -> DataFrame:
    """Count bins per segment and speed. A profile has only a few dozen distinct speeds, so little data is shuffled."""
    return profiles.groupBy(*SEGMENT, "mph").agg(
        F.count("*").alias("bins"),
        F.count_if(F.col("binid") < week.WEEK_BINS).alias("week_bins"),
        F.min("binid").alias("first_bin"),
    )


def find_spiky_segments(
    profiles: DataFrame, thresholds: ScreeningThresholds = DEFAULTS.screen
) -> DataFrame:
    """Return segments with speeds far above their reference speed `thresh`, along with their peak bin."""
    return (
        _group_bins_by_speed(profiles)
        .withColumn(
            "thresh", reference_speed("mph", "bins").over(Window.partitionBy(SEGMENT))
        )
        .withColumn("ratio", F.try_divide("mph", "thresh"))
        .where(exceeds(F.col("ratio"), thresholds.ratio_limit))
        .groupBy(SEGMENT)
        .agg(
            F.max("thresh").alias("thresh"),
            F.max("ratio").alias("max_thresh"),
            F.max_by("first_bin", "ratio").alias("peak_bin"),
            F.sum("bins").cast("int").alias("spike_bins"),
        )
    )


def compute_screening_scores(profiles: DataFrame) -> DataFrame:
    """Compute each segment's screening scores: `max_sd` and `max_ratio` (null if undefined), and `lone_speed`.

    The ratio covers all `bins`, including the extra day. `limz`, used later by the spike rule, is the reference
    speed of the week bins only. Both screens share one scan, aggregated by speed for the percentiles and by
    hour of day for the standard deviations, with a separate aggregate for each of the hour's four slots.
    """
    workday_hour = F.when(
        week.in_bins(week.WORKDAYS) & F.isnotnull("mph"), week.hour_of_day()
    )
    slot_speeds = [
        F.expr(
            f"IF(hour IS NOT NULL AND binid % {week.SLOTS_PER_HOUR} = {slot}, mph, NULL)"
        )
        for slot in range(week.SLOTS_PER_HOUR)
    ]
    grouping_sets = F.array(
        F.struct(
            F.lit(True).alias("of_speed"),
            F.col("mph").alias("speed"),
            F.lit(None).cast("int").alias("hour"),
        ),
        F.struct(
            F.lit(False).alias("of_speed"),
            F.lit(None).cast("int").alias("speed"),
            workday_hour.alias("hour"),
        ),
    )
    p85 = reference_speed("speed", "bins")
    # If the reference speed is negative, the minimum speed has the largest ratio.
    max_ratio = F.greatest(
        F.try_divide(F.max("speed"), p85), F.try_divide(F.min("speed"), p85)
    )
    return (
        profiles.select(*BIN, "mph", F.inline(grouping_sets))
        .where("of_speed OR hour IS NOT NULL")
        .groupBy(*SEGMENT, "of_speed", "speed", "hour")
        .agg(
            F.count("*").alias("bins"),
            F.count_if(F.col("binid") < week.WEEK_BINS).alias("week_bins"),
            F.greatest(*map(F.stddev_samp, slot_speeds)).alias("sd_mph"),
            F.greatest(*[F.count(slot_speed) == 1 for slot_speed in slot_speeds]).alias(
                "lone_speed"
            ),
        )
        .repartition(*SEGMENT)
        .groupBy(SEGMENT)
        .agg(
            F.sum(F.when(F.col("of_speed"), F.col("bins"))).cast("int").alias("bins"),
            max_ratio.alias("max_ratio"),
            reference_speed("speed", "week_bins").alias("limz"),
            F.max("sd_mph").alias("max_sd"),
            F.bool_or("lone_speed").alias("lone_speed"),
        )
    )


def screening_conditions(thresholds: ScreeningThresholds) -> dict[str, Column]:
    """Return non-null `by_variability` and `by_ratio` conditions on screening scores. Thresholds may be columns."""
    has_single_sample_slot = F.col("lone_speed") & F.lit(
        thresholds.lone_speed_is_variable
    )
    return {
        "by_variability": null_as_false(
            exceeds(F.col("max_sd"), thresholds.sd_limit) | has_single_sample_slot
        ),
        "by_ratio": null_as_false(exceeds(F.col("max_ratio"), thresholds.ratio_limit)),
    }


def screen_profiles(
    profiles: DataFrame, thresholds: ScreeningThresholds = DEFAULTS.screen
) -> DataFrame:
    """Return every segment with its scores, the result of each screen and an overall `suspect` flag."""
    return (
        compute_screening_scores(profiles)
        .withColumns(screening_conditions(thresholds))
        .withColumn("suspect", F.expr(_SUSPECT_CONDITION))
    )


def filter_suspects_by_road_class(scores: DataFrame, settings: Settings) -> DataFrame:
    """Add screening results to `compute_screening_scores` rows using `road_class` thresholds, and keep the suspects."""
    conditions = {
        name: by_road_class(
            settings,
            lambda class_settings, name=name: screening_conditions(
                class_settings.screen
            )[name],
        )
        for name in screening_conditions(settings.screen)
    }
    return scores.withColumns(conditions).where(_SUSPECT_CONDITION)


def find_candidates(
    profiles: DataFrame, thresholds: ScreeningThresholds = DEFAULTS.screen
) -> DataFrame:
    """Return one row per suspect segment, with its scores and screening results."""
    return screen_profiles(profiles, thresholds).where("suspect").drop("suspect")


def get_candidate_bins(
    profiles: DataFrame, candidates: Lookup, *extra_cols: str
) -> DataFrame:
    """Return the correction targets: the candidates' week bins with their reference speed and `extra_cols`."""
    week_bins_df = candidates.select("limz", *extra_cols).join_few(
        profiles.where(F.col("binid") < week.WEEK_BINS)
    )
    return week_bins_df.selectExpr(
        *BIN,
        "mph AS speedmph",
        "points",
        "stddev AS stdev",
        "weekcount",
        "limz",
        *extra_cols,
    )
