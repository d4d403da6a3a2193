"""Aggregate observations into local-time week bins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import MPH_PER_KPH, pace, to_mph
from speedmend.keys import BIN, SEGMENT


def harmonic_sum_aggs(condition: Column | None = None) -> list[Column]:
    """Return the aggregates `cnts` (row count) and `speed` (sum of paces), optionally filtered by `condition`.

    Both are additive, and cnts / speed is the harmonic mean in mph.
    """
    if condition is None:
        return [F.count("*").alias("cnts"), F.sum(pace()).alias("speed")]
    return [
        F.count_if(condition).alias("cnts"),
        F.sum(F.when(condition, pace())).alias("speed"),
    ]


def compute_harmonic_sums(localized_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute harmonic sums per segment and week bin. `extra_cols` names segment-level columns to keep."""
    return (
        localized_df.where("kph IS NOT NULL")
        .groupBy(*BIN, *extra_cols)
        .agg(*harmonic_sum_aggs())
    )


def build_source_summaries(
    observations: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Build the harmonic sums in the schema that step 1 passes to step 2.

    `speed_sm` and `flags` get their initial values: unsmoothed and unflagged. `in_ranges` range partitions the
    sums by segment for writing, before the added columns double the row width.
    """
    initial_values = {"speed_sm": F.col("speed"), "flags": F.lit(0)}
    sums = compute_harmonic_sums(observations, "country_code")
    return (sums.repartitionByRange(*SEGMENT) if in_ranges else sums).withColumns(
        week.calendar_columns() | initial_values
    )


def build_observed_profiles(observations: DataFrame) -> DataFrame:
    """Build weekly profiles with the stored profiles' metrics from localized observations with positive speeds.

    Only counts per date and speed are shuffled, which are far smaller than partial means and standard deviations.
    The result is range partitioned by bin, so it can be written by tilegroup without another shuffle.
    """
    date_window = (
        Window.partitionBy(BIN)
        .orderBy("local_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Shift by one of the bin's own speeds to keep the squares small, and exactly zero when all speeds are equal.
    offset = F.col("offset")
    cnts = F.col("cnts")
    points = F.sum("cnts")
    sum_of_squares = (
        F.sum(cnts * offset * offset)
        - F.sum(cnts * offset) * F.sum(cnts * offset) / points
    )
    return (
        observations.where("kph > 0")
        .groupBy(*BIN, "local_date", "kph")
        .agg(F.count("*").alias("cnts"))
        .repartitionByRange(*BIN)
        .select(
            "*",
            (F.col("kph") - F.first("kph").over(date_window))
            .cast("double")
            .alias("offset"),
            F.dense_rank().over(date_window).alias("date_no"),
        )
        .groupBy(BIN)
        .agg(
            (points / F.sum(cnts / to_mph())).alias("mph"),
            points.alias("points"),
            (F.sqrt(F.try_divide(sum_of_squares, points - 1)) * MPH_PER_KPH).alias(
                "stddev"
            ),
            F.max("date_no").alias("weekcount"),
        )
    )
