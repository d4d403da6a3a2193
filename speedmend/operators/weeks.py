"""Pack weekly profiles into one row per segment, unpack them and fill their gaps.

A profile has one row per bin and only week bins are collected, so no array exceeds 672 elements.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.keys import BIN, SEGMENT


def dense_speeds(bins: range = week.WEEK) -> Column:
    """Aggregate a segment's rows, which must be within `bins`, into a dense `mph` array with null for missing bins."""
    all_bins = F.sequence(F.lit(bins[0]), F.lit(bins[-1]))
    present_bins = F.collect_list(F.struct("binid", "mph"))
    missing_bins = F.transform(
        F.array_except(all_bins, present_bins.binid),
        lambda binid: F.struct(
            binid.alias("binid"), F.lit(None).cast("int").alias("mph")
        ),
    )
    return F.sort_array(F.concat(present_bins, missing_bins)).mph


def pack_weeks(profiles: DataFrame) -> DataFrame:
    """Return one row per segment with its 672 `speeds` in bin order, `known_bins` and `total_points`."""
    return (
        profiles.where(week.in_bins(week.WEEK))
        .groupBy(SEGMENT)
        .agg(
            dense_speeds().alias("speeds"),
            F.count("mph").cast("int").alias("known_bins"),
            F.zeroifnull(F.sum("points")).alias("total_points"),
        )
    )


def unpack_weeks(packed_df: DataFrame) -> DataFrame:
    """Explode packed weeks into one row per non-null speed."""
    return packed_df.select(
        *SEGMENT, F.posexplode("speeds").alias("binid", "mph")
    ).where("mph IS NOT NULL")


def fill_gaps(profiles: DataFrame) -> DataFrame:
    """Return all 672 bins for each segment with at least one speed, along with the `origin` of each value.

    Gaps are linearly 'interpolated', and the first and last 'stored' speeds are 'extended' to the week
    boundaries. Each known bin is exploded over the gap after it, which avoids joining to a full grid of bins.
    """
    bin_window = Window.partitionBy(SEGMENT).orderBy("binid")
    known_df = profiles.where(week.in_bins(week.WEEK) & F.isnotnull("mph")).select(
        *SEGMENT,
        F.col("binid").alias("known_bin"),
        F.col("mph").cast("double").alias("known_mph"),
        F.lag("binid").over(bin_window).isNull().alias("is_first"),
        F.lead("binid").over(bin_window).alias("next_bin"),
        F.lead("mph").over(bin_window).alias("next_mph"),
    )
    bin_range = F.expr(
        f"sequence(IF(is_first, 0, known_bin), coalesce(next_bin, {week.WEEK_BINS}) - 1)"
    )
    in_gap = F.expr("binid > known_bin AND next_bin IS NOT NULL")
    interpolated_mph = F.expr(
        "known_mph + (next_mph - known_mph) * (binid - known_bin) / (next_bin - known_bin)"
    )
    origin = (
        F.when(F.expr("binid = known_bin"), "stored")
        .when(in_gap, "interpolated")
        .otherwise("extended")
    )
    return known_df.withColumn("binid", F.explode(bin_range)).select(
        *BIN,
        F.when(in_gap, interpolated_mph).otherwise(F.col("known_mph")).alias("mph"),
        origin.alias("origin"),
    )
