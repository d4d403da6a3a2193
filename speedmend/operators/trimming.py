"""Remove outlier observations far above their segment's reference speed.

Speeds are integer kph, so a segment has at most a few hundred distinct values. All percentiles are computed from
counts per speed, which are aggregated map-side, so no task processes all rows of a high-volume segment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions.speeds import (
    REFERENCE_QUANTILE,
    exceeds,
    ratio_exceeds,
    reference_speed,
    to_mph,
)
from speedmend.keys import SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.settings import DEFAULTS, Settings
from speedmend.workspace import materialize


def filter_measured(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null segment and speed."""
    return observations.where("segid IS NOT NULL AND kph IS NOT NULL")


def count_by_speed(observations: DataFrame) -> DataFrame:
    """Count observations (`cnts`) per segment and speed."""
    return (
        filter_measured(observations)
        .groupBy(*SEGMENT, "kph")
        .agg(F.count("*").alias("cnts"))
    )


def compute_reference_speeds(speed_counts: DataFrame) -> DataFrame:
    """Compute each segment's exact reference speed `p85_kph` and number of `observations` from counts per speed."""
    aggs = reference_speed("kph", "cnts").alias("p85_kph"), F.sum("cnts").alias(
        "observations"
    )
    return speed_counts.repartition(*SEGMENT).groupBy(SEGMENT).agg(*aggs)


def trim_ratio_of_segment(settings: Settings) -> Column:
    """Return the trim ratio of the lowest speed band whose limit exceeds `p85_kph`, or the default ratio."""
    band_ratios = [
        F.when(exceeds(F.lit(mph), to_mph("p85_kph")), ratio)
        for mph, ratio in sorted(settings.slow_road_trims)
    ]
    return F.coalesce(*band_ratios, F.lit(settings.trim_ratio)).cast("double")


def is_within_trim_limit(ratio: Column | float = DEFAULTS.trim_ratio) -> Column:
    """Check whether `kph` is at most `ratio` times `p85_kph`. Null if `p85_kph` is zero, so a filter drops the row."""
    return ~ratio_exceeds("kph", "p85_kph", ratio)


def trim_high_outliers(
    observations: DataFrame,
    ratio: float = DEFAULTS.trim_ratio,
    places: DataFrame | None = None,
) -> DataFrame:
    """Return the observations within the trim limit, each with its segment's pre-trim `p85_kph`.

    If `places` (one row per `segid`) is given, the same join filters to its segments and adds its columns.
    """
    thresholds = materialize(compute_reference_speeds(count_by_speed(observations)))
    lookup_df = thresholds.drop("observations")
    lookup = (
        Lookup.of_kept(lookup_df, SEGMENT)
        if places is None
        else Lookup.of(lookup_df.join(places, "segid"), SEGMENT)
    )
    return lookup.join_skewed(filter_measured(observations), loads=thresholds).where(
        is_within_trim_limit(ratio)
    )


def _with_cumulative_count(speed_counts: DataFrame) -> DataFrame:
    """Add `at_or_below`, the number of the segment's observations up to and including each speed."""
    return speed_counts.withColumn(
        "at_or_below", F.sum("cnts").over(Window.partitionBy(SEGMENT).orderBy("kph"))
    )


def compute_discrete_thresholds(
    observations: DataFrame, ratio: float = DEFAULTS.trim_ratio
) -> DataFrame:
    """Compute each segment's discrete 85th percentile speed and the number of observations within its trim limit.

    Uses a single scan, with memory proportional to the number of distinct speeds. A quantile sketch would use
    similar memory, introduce rank error and require a second scan for the counts.
    """
    segment_window = Window.partitionBy(SEGMENT)
    reaches_quantile = (
        F.col("at_or_below") / F.col("observations") >= REFERENCE_QUANTILE
    )
    return (
        _with_cumulative_count(count_by_speed(observations.where("kph > 0")))
        .withColumn("observations", F.sum("cnts").over(segment_window))
        .withColumn(
            "p85_kph",
            F.min(F.when(reaches_quantile, F.col("kph"))).over(segment_window),
        )
        .groupBy(*SEGMENT, "observations", "p85_kph")
        .agg(
            F.sum(
                F.when(
                    F.col("kph") <= ratio * F.col("p85_kph"), F.col("cnts")
                ).otherwise(0)
            ).alias("kept")
        )
    )


def _interpolate_p85(histogram: Column) -> Column:
    """Interpolate the reference speed from a cumulative histogram, an ascending array of (kph, at_or_below)."""
    position = REFERENCE_QUANTILE * (F.element_at(histogram, -1).at_or_below - 1)

    def speed_at(index: Column) -> Column:
        return F.filter(histogram, lambda bucket: bucket.at_or_below > index)[0].kph

    lower = speed_at(F.floor(position))
    upper = speed_at(F.ceil(position))
    return lower + (position - F.floor(position)) * (upper - lower)


def trim_iteratively(
    observations: DataFrame, ratio: float = DEFAULTS.trim_ratio
) -> DataFrame:
    """Trim each segment's positive speeds until convergence and return summary statistics.

    Outliers inflate the percentile used to detect them, so a single pass can miss some. The iteration runs on a
    cumulative histogram held in one row per segment. Every pass before convergence removes at least one distinct
    speed, so one iteration per distinct speed is always enough.
    """
    if ratio < 1:
        raise ValueError("a ratio below 1 would trim every observation away")

    def build_state(histogram: Column, num_trims: Column) -> Column:
        return F.struct(
            histogram.alias("ladder"),
            _interpolate_p85(histogram).alias("p85"),
            num_trims.alias("trims"),
        )

    def trim_once(acc: Column, _: Column) -> Column:
        remaining = F.filter(
            acc.ladder, lambda bucket: ~ratio_exceeds(bucket.kph, acc.p85, ratio)
        )
        next_state = F.transform(
            F.array(remaining), lambda histogram: build_state(histogram, acc.trims + 1)
        )[0]
        has_outliers = ratio_exceeds(F.element_at(acc.ladder, -1).kph, acc.p85, ratio)
        return F.when(has_outliers, next_state).otherwise(acc)

    histogram = F.col("ladder")
    histograms_df = (
        _with_cumulative_count(count_by_speed(observations.where("kph > 0")))
        .groupBy(SEGMENT)
        .agg(
            F.sort_array(F.collect_list(F.struct("kph", "at_or_below"))).alias("ladder")
        )
    )
    last_bucket = F.element_at("end.ladder", -1)
    return histograms_df.withColumn(
        "end", F.aggregate(histogram, build_state(histogram, F.lit(0)), trim_once)
    ).select(
        *SEGMENT,
        F.element_at(histogram, -1).at_or_below.alias("observations"),
        last_bucket.at_or_below.alias("kept"),
        F.col("end.trims").alias("rounds"),
        _interpolate_p85(histogram).alias("first_p85"),
        F.col("end.p85").alias("final_p85"),
        last_bucket.kph.alias("max_kph"),
    )
