"""Reports on gaps in correction coverage: dropped observations and spikes in unobserved bins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedmend.functions.speeds import exceeds, null_as_false
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.holidays import mark_holidays
from speedmend.operators.trimming import is_within_trim_limit
from speedmend.plans.correction import Correction
from speedmend.settings import DEFAULTS


def count_dropped_observations(correction: Correction) -> DataFrame:
    """Count observations per tilegroup by the first step 1 filter that drops them, or as `kept` if none does."""
    outcomes = {
        "not_candidate": F.isnull("by_ratio"),
        "no_local_time": F.isnull("local_seconds"),
        "no_speed": F.isnull("kph"),
        "on_holiday": F.col("on_holiday"),
        "trimmed": ~null_as_false(is_within_trim_limit(F.col("own_trim"))),
        "kept": F.lit(True),
    }
    outcome_index = F.coalesce(
        *[F.when(condition, index) for index, condition in enumerate(outcomes.values())]
    )
    return (
        correction.candidates.join_skewed(correction.inputs.observations, "left")
        .withColumn(
            "time_zone_info", F.when(F.col("has_zone"), F.col("time_zone_info"))
        )
        .transform(correction.inputs.network.with_local_time)
        .transform(mark_holidays, correction.calendar)
        .select("tilegroup", outcome_index.alias("fate"))
        .groupBy("tilegroup")
        .agg(
            F.count("*").alias("observations"),
            *[
                F.count_if(F.col("fate") == index).alias(name)
                for index, name in enumerate(outcomes)
            ],
        )
    )


def find_unobserved_spikes(
    targets: DataFrame,
    summaries: DataFrame,
    spike_ratio: float = DEFAULTS.rules.spike_ratio,
) -> DataFrame:
    """Find spikes in bins with no summary, along with the segment's nearest bin that has a usable summary."""
    ratios = targets.select(
        *BIN, "speedmph", F.try_divide("speedmph", "limz").alias("ratio")
    )
    observed = summaries.selectExpr(
        *BIN, "IF(speed > 0, struct(binid, cnts / speed AS mph), NULL) AS usable"
    )
    # Summary rows have a null ratio, so they sort immediately before a spike in the same bin.
    asc_window = Window.partitionBy(SEGMENT).orderBy(
        "binid", F.asc_nulls_first("ratio")
    )
    desc_window = Window.partitionBy(SEGMENT).orderBy(F.desc("binid"))
    neighbour_cols = {
        "is_observed": null_as_false(F.lag("binid").over(asc_window) == F.col("binid")),
        "earlier": F.last("usable", ignorenulls=True).over(asc_window),
        "later": F.last("usable", ignorenulls=True).over(desc_window),
    }
    nearest = F.expr(
        "IF(earlier IS NULL OR later.binid - binid < binid - earlier.binid, later, earlier)"
    )
    return (
        ratios.where(exceeds(F.col("ratio"), spike_ratio))
        .unionByName(observed, allowMissingColumns=True)
        .withColumns(neighbour_cols)
        .where("ratio IS NOT NULL AND NOT is_observed")
        .select(
            *BIN,
            "speedmph",
            "ratio",
            nearest.binid.alias("nearest_bin"),
            nearest.mph.alias("nearest_mph"),
        )
    )
