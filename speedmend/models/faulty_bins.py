"""Detect faulty profile bins with a logistic regression trained on analyst labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import REFERENCE_QUANTILE, is_positive_finite
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.network import get_segment_attributes
from speedmend.operators.packing import (
    index_bins,
    join_bins,
    match_bins,
    pack_segments,
    unpack_segments,
)
from speedmend.operators.reviews import get_latest_reviews
from speedmend.workspace import materialize

# Log ratios of a bin's metrics to its segment's baselines, which are comparable across roads.
_CONTRASTS = {
    "to_hour": "log_speed - element_at(hourly_speeds, int(array_position(hours, hour)))",
    "to_reference": "log_speed - reference_speed",
    "to_map": "log_speed - map_speed",
    "noise": "log_spread - usual_spread",
    "support": "log_points - usual_points",
}


def _log_speed(mph: Column | str) -> Column:
    return F.log(F.greatest(mph, F.lit(1)))


def _with_log_metrics(bins: DataFrame) -> DataFrame:
    """Add each bin's weekday or weekend hour and its log-transformed metrics."""
    return bins.select(
        "*",
        week.hour_of_day_type().alias("hour"),
        _log_speed("mph").alias("log_speed"),
        F.when(is_positive_finite("stddev"), F.log1p("stddev")).alias("log_spread"),
        F.log1p("points").alias("log_points"),
    )


def _quantile(values: Column, q: float) -> Column:
    return F.get(F.sort_array(values), (F.size(values) * q).cast("int"))


def _segment_baselines(bins: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Compute baseline metrics per segment, including the median speed for each of up to 48 hours."""
    avg_speeds = get_segment_attributes(road_segments, "avg_speed").where(
        is_positive_finite("avg_speed")
    )
    hourly = F.collect_list(F.struct("hour", "log_speed"))
    return (
        bins.groupBy(*SEGMENT, "hour")
        .agg(
            _log_speed(_quantile(F.collect_list("mph"), 0.5)).alias("log_speed"),
            F.avg("log_spread").alias("log_spread"),
            F.avg("log_points").alias("log_points"),
        )
        .groupBy(SEGMENT)
        .agg(
            hourly.hour.alias("hours"),
            hourly.log_speed.alias("hourly_speeds"),
            _quantile(hourly.log_speed, REFERENCE_QUANTILE).alias("reference_speed"),
            F.avg("log_spread").alias("usual_spread"),
            F.avg("log_points").alias("usual_points"),
        )
        .join(
            avg_speeds.select("segid", F.log("avg_speed").alias("map_speed")),
            "segid",
            "left",
        )
    )


def _with_contrasts(bins_with_baselines: DataFrame) -> DataFrame:
    contrasts = [f"{contrast} AS {name}" for name, contrast in _CONTRASTS.items()]
    return _with_log_metrics(bins_with_baselines).selectExpr(
        *BIN, "subset", "is_faulty", *contrasts
    )


def _features() -> list[Column]:
    """Split each contrast into positive and negative parts capped at 1, since faults occur in both directions."""
    return [
        F.expr(f"least(greatest({sign}{name}, 0), 1)")
        for name in _CONTRASTS
        for sign in "+-"
    ]


def _fit_score_expression(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, or the smoothed fault rate if only one class is present."""
    total_count, faulty_count = train_df.agg(
        F.count("*"), F.count_if("is_faulty")
    ).first()
    if faulty_count in (0, total_count):
        return F.lit((faulty_count + 1) / (total_count + 2))
    labelled = train_df.select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.col("is_faulty").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4).fit(labelled)
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _features())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_bins(
    profiles: DataFrame, road_segments: DataFrame, reviews: DataFrame, test_from: date
) -> DataFrame:
    """Return the label, `subset` and fault probability of every week bin with a non-null speed.

    The model is trained only on reviews before `test_from`; the rest are held out for evaluation.
    Labels and baselines are joined to packed segment rows to avoid shuffling individual bins.
    """
    subset = (
        F.when(F.col("reviewed_at").cast("date") < test_from, "train")
        .otherwise("test")
        .alias("subset")
    )
    labels = materialize(get_latest_reviews(reviews).select(*BIN, subset, "is_faulty"))
    bins = profiles.where(week.in_bins(week.WEEK) & F.isnotnull("mph")).select(
        *BIN, "mph", "stddev", "points"
    )
    packed = pack_segments(bins)
    baselines = materialize(
        _segment_baselines(_with_log_metrics(unpack_segments(packed)), road_segments)
    ).hint("merge")
    train_df = join_bins(labels.where("subset = 'train'"), bins).join(
        baselines, SEGMENT
    )
    score = _fit_score_expression(materialize(_with_contrasts(train_df)))
    joined = packed.join(baselines, SEGMENT).join(
        index_bins(labels).hint("merge"), SEGMENT, "left"
    )
    features_df = _with_contrasts(match_bins(unpack_segments(joined), "left")).fillna(
        {"subset": "unlabeled"}
    )
    return features_df.select(*BIN, "subset", "is_faulty", score.alias("score"))
