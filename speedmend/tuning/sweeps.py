"""Parameter sweeps that evaluate individual correction stages under alternative settings.

Each sweep reduces its input once to the data the stage needs, then evaluates every variant on that result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions.rows import Variant, explode_variants, parameter_grid
from speedmend.functions.speeds import (
    null_as_false,
    pace,
    ratio_exceeds,
    reference_speed,
    to_mph,
)
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.reviews import get_latest_reviews
from speedmend.operators.rules import is_noisy
from speedmend.operators.screening import compute_screening_scores, screening_conditions
from speedmend.operators.smoothing import compute_adaptive_speeds
from speedmend.operators.trimming import count_by_speed, is_within_trim_limit
from speedmend.settings import (
    DEFAULTS,
    FlaggingRules,
    ScreeningThresholds,
    SmoothingWindow,
)

_BAND_MPH = 10


def _ratio() -> Column:
    return F.col("ratio_pct") / 100


def _fill_missing_variants(
    results: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Left join the variants to the results so that every variant has a row, even for empty input."""
    variants_df = results.sparkSession.range(1, numPartitions=1).select(
        explode_variants(variants)
    )
    return variants_df.join(results, variants_df.columns, "left")


def _count_by_variant(
    df: DataFrame, variants: Sequence[Variant], counts: Mapping[str, Column]
) -> DataFrame:
    """Compute the named count aggregations for each variant, replacing nulls with zero."""
    grouped = df.select("*", explode_variants(variants)).groupBy(*variants[0])
    return _fill_missing_variants(
        grouped.agg(*[count.alias(name) for name, count in counts.items()]), variants
    ).fillna(0)


def sweep_trim(
    observations: DataFrame, ratio_pcts: Sequence[int] = (110, 125, 150, 175, 200)
) -> DataFrame:
    """Summarize the positive-speed observations retained by each trim ratio, per segment reference speed band."""
    kept_count = F.when(is_within_trim_limit(_ratio()), F.col("cnts")).otherwise(0)
    band = (F.floor(to_mph("p85_kph") / _BAND_MPH) * _BAND_MPH).cast("int")
    segments = (
        count_by_speed(observations.where("kph > 0"))
        .withColumn(
            "p85_kph", reference_speed("kph", "cnts").over(Window.partitionBy(SEGMENT))
        )
        .select(
            "*",
            band.alias("speed_band"),
            explode_variants(parameter_grid(ratio_pct=ratio_pcts)),
        )
        .groupBy(*SEGMENT, "speed_band", "ratio_pct")
        .agg(
            F.sum("cnts").alias("cnts"),
            F.sum(kept_count).alias("kept"),
            F.sum(kept_count * pace()).alias("paces"),
        )
    )
    return segments.groupBy("speed_band", "ratio_pct").agg(
        F.count("*").alias("segments"),
        F.sum("cnts").alias("observations"),
        F.sum("kept").alias("kept"),
        F.try_divide(F.sum("kept"), F.sum("paces")).alias("harmonic_mph"),
    )


def sweep_screens(
    profiles: DataFrame,
    observations: DataFrame,
    sd_limits: Sequence[int] = (6, 8, 10, 12, 15),
    ratio_pcts: Sequence[int] = (115, 125, 135, 150, 200),
) -> DataFrame:
    """Count the segments and observations that step 1 would select for each pair of screening thresholds."""
    observation_counts = observations.groupBy(SEGMENT).agg(F.count("*").alias("cnts"))
    is_variable, is_spiky = screening_conditions(
        ScreeningThresholds(F.col("sd_limit"), _ratio())
    ).values()
    counts = {
        "variable_only": F.count_if(is_variable & ~is_spiky),
        "spiky_only": F.count_if(is_spiky & ~is_variable),
        "both_screens": F.count_if(is_variable & is_spiky),
        "candidates": F.count_if(is_variable | is_spiky),
        "observations": F.sum(F.when(is_variable | is_spiky, F.col("cnts"))),
    }
    segments = compute_screening_scores(profiles).join(
        observation_counts.hint("merge"), SEGMENT, "left"
    )
    return _count_by_variant(
        segments, parameter_grid(sd_limit=sd_limits, ratio_pct=ratio_pcts), counts
    )


def sweep_rules(
    flagged: DataFrame,
    profiles: DataFrame,
    reviews: DataFrame,
    sd_limits: Sequence[int] = (6, 8, 10, 12, 15),
    ratio_pcts: Sequence[int] = (115, 125, 150),
    rules: FlaggingRules = DEFAULTS.rules,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each rule variant against analyst reviews.

    The very noisy threshold is twice the noisy threshold, `sd_limit`. Reviewed bins that step 2 does not assess
    count as not flagged, matching the pipeline's behaviour.
    """
    review_lookup = Lookup.of(get_latest_reviews(reviews).drop("reviewed_at"), BIN)
    reviewed = review_lookup.join(profiles.select(BIN)).join(
        review_lookup.join(flagged, "left_semi"), BIN, "left"
    )
    is_faulty = F.col("is_faulty")
    is_flagged = (
        is_noisy(2 * F.col("sd_limit"), rules.very_noisy_points)
        | is_noisy(F.col("sd_limit"), rules.noisy_points)
        | null_as_false(ratio_exceeds("profile_speed", "limz", _ratio()))
    )
    counts = {
        "true_pos": F.count_if(is_flagged & is_faulty),
        "false_pos": F.count_if(is_flagged & ~is_faulty),
        "false_neg": F.count_if(~is_flagged & is_faulty),
        "true_neg": F.count_if(~is_flagged & ~is_faulty),
    }
    return _count_by_variant(
        reviewed, parameter_grid(sd_limit=sd_limits, ratio_pct=ratio_pcts), counts
    ).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS rule_precision",
        "try_divide(true_pos, true_pos + false_neg) AS rule_recall",
    )


def sweep_windows(
    summaries: DataFrame,
    min_points: Sequence[int] = (12, 24, 48),
    max_radii: Sequence[int] = (8, 44),
) -> DataFrame:
    """Compute each smoothing window's leave-one-out error when predicting a bin's speed from its neighbours."""
    variants = parameter_grid(min_points=min_points, max_radius=max_radii)
    valid_bins = summaries.where("speed > 0").select(*BIN, "cnts", "speed")
    has_prediction = F.isnotnull("speed_sm")
    weighted_error_sum = F.sum(F.expr("abs(speed_sm - cnts / speed) * cnts"))
    scores = (
        compute_adaptive_speeds(
            valid_bins,
            [SmoothingWindow(**variant) for variant in variants],
            leave_out_own=True,
        )
        .groupBy("min_points", "max_radius")
        .agg(
            F.count("*").alias("bins"),
            F.count_if(has_prediction).alias("predicted"),
            F.avg(F.when(has_prediction, F.col("radius"))).alias("mean_radius"),
            (weighted_error_sum / F.sum(F.when(has_prediction, F.col("cnts")))).alias(
                "mae"
            ),
        )
    )
    return _fill_missing_variants(scores, variants).fillna(0, ["bins", "predicted"])
