"""Predict a speed for every week bin of every observed segment using partial pooling.

Log speed is modelled as the sum of a segment intercept (`level`), the daily pattern of its road class, and
segment-specific hour and bin effects. Each effect is the mean residual from the preceding terms, shrunk
towards zero where observations are sparse. A bin with many observations therefore approaches its own mean,
while an unobserved bin falls back to its hour and road class effects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import MPH_PER_KPH, to_mph
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.road_classes import road_class_key
from speedmend.workspace import materialize

# Sample size at which an effect is shrunk by half: segment bins for the pattern, observations for the other two.
_PATTERN_PRIOR = 5
_HOUR_PRIOR = 6
_BIN_PRIOR = 12

_PATTERN_KEY = ["road_class", "dws", "epoch"]


def _segment_levels(bins: DataFrame) -> DataFrame:
    return bins.groupBy(*SEGMENT, road_class_key().alias("road_class")).agg(
        (F.sum("kph_sum") * MPH_PER_KPH / F.sum("cnts")).alias("baseline_mph"),
        (F.sum("logs") / F.sum("cnts")).alias("level"),
    )


def _road_class_patterns(bins_with_levels: DataFrame) -> DataFrame:
    """Estimate road class patterns, weighting observed bins equally so the busiest segment does not dominate."""
    pattern = F.sum(F.expr("logs / cnts - level")) / (F.count("*") + _PATTERN_PRIOR)
    return bins_with_levels.groupBy(_PATTERN_KEY).agg(pattern.alias("pattern"))


def _segment_effects(bins_with_patterns: DataFrame) -> DataFrame:
    """Return one row per segment, with maps of the effects for its observed `hours` and `bins`."""
    hour_window = Window.partitionBy(*SEGMENT, "hour")
    return (
        bins_with_patterns.repartition(*SEGMENT)
        .withColumns(
            {
                "hour": week.hour_of_day_type(),
                "rest": F.expr("logs - cnts * (level + pattern)"),
            }
        )
        .withColumn(
            "of_hour",
            F.sum("rest").over(hour_window)
            / (F.sum("cnts").over(hour_window) + _HOUR_PRIOR),
        )
        .withColumn(
            "of_bin", F.expr(f"(rest - cnts * of_hour) / (cnts + {_BIN_PRIOR})")
        )
        .groupBy(*SEGMENT, "road_class")
        .agg(
            F.max("baseline_mph").alias("baseline_mph"),
            F.max("level").alias("level"),
            F.map_from_entries(F.collect_set(F.struct("hour", "of_hour"))).alias(
                "hours"
            ),
            F.map_from_entries(
                F.collect_list(F.struct("binid", F.struct("cnts", "of_bin")))
            ).alias("bins"),
        )
    )


def predict_week(train_df: DataFrame) -> DataFrame:
    """Return `predicted_mph` for all 672 bins of each segment, given localized observations with positive speeds.

    `baseline_mph` is the segment's mean speed, which a useful prediction must outperform. The model is fitted
    on the observed bins; the full weeks are generated last and are not shuffled by segment.
    """
    agg_exprs = [
        F.count("*").alias("cnts"),
        F.sum("kph").alias("kph_sum"),
        F.sum(F.log(to_mph())).alias("logs"),
    ]
    bins = materialize(train_df.groupBy(*BIN, "frc").agg(*agg_exprs))
    bins_with_levels = (
        Lookup.of(_segment_levels(bins), SEGMENT)
        .join(bins)
        .withColumns(week.calendar_columns())
    )
    patterns = Lookup.of(_road_class_patterns(bins_with_levels), _PATTERN_KEY)
    week_bins = (
        _segment_effects(patterns.join_skewed(bins_with_levels))
        .withColumn("binid", F.explode(F.sequence(F.lit(0), F.lit(week.WEEK_BINS - 1))))
        .withColumns(week.calendar_columns())
        .withColumn("of_hour", F.try_element_at("hours", week.hour_of_day_type()))
        .withColumn("own", F.try_element_at("bins", F.col("binid")))
    )
    return patterns.join_skewed(week_bins.drop("hours", "bins"), "left").selectExpr(
        *BIN,
        "zeroifnull(own.cnts) AS train_cnts",
        "baseline_mph",
        "exp(level + zeroifnull(pattern) + zeroifnull(of_hour) + zeroifnull(own.of_bin)) AS predicted_mph",
    )
