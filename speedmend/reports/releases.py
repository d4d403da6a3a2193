"""Reports that compare profiles between two map releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.functions.speeds import ratio_exceeds, reference_speed
from speedmend.keys import SEGMENT
from speedmend.operators.weeks import dense_speeds
from speedmend.settings import DEFAULTS


def count_tilegroup_flows(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count the segment IDs in each previous tilegroup that stayed, moved (by destination) or were retired."""
    old_segments = previous.selectExpr("segid", "tilegroup AS old_tilegroup").distinct()
    new_segments = current.selectExpr("segid", "tilegroup AS new_tilegroup").distinct()
    change_type = (
        F.when(F.isnull("new_tilegroup"), "retired")
        .when(F.col("new_tilegroup") == F.col("old_tilegroup"), "stayed")
        .otherwise("moved")
    )
    tilegroup_sizes = old_segments.groupBy("old_tilegroup").agg(
        F.count("*").alias("old_segments")
    )
    return (
        old_segments.join(new_segments.hint("merge"), "segid", "left")
        .groupBy("old_tilegroup", "new_tilegroup")
        .agg(change_type.alias("kind"), F.count("*").alias("segments"))
        .join(tilegroup_sizes, "old_tilegroup")
        .withColumn("share", F.col("segments") / F.col("old_segments"))
        .drop("old_segments")
    )


def _weeks_by_id(profiles: DataFrame, release: str) -> DataFrame:
    """Return each segment ID's positive speeds and reference speed from the lowest tilegroup that has any."""
    return (
        profiles.where(week.in_bins(week.WEEK) & (F.col("mph") > 0))
        .groupBy(SEGMENT)
        .agg(dense_speeds().alias("speeds"), reference_speed("mph").alias("p85"))
        .groupBy("segid")
        .agg(
            F.min_by("speeds", "tilegroup").alias(release),
            F.min_by("p85", "tilegroup").alias(f"{release}_p85"),
        )
    )


def compute_profile_drift(
    previous: DataFrame,
    current: DataFrame,
    spike_ratio: float = DEFAULTS.rules.spike_ratio,
) -> DataFrame:
    """Summarize speed drift and new, resolved and persistent spikes per segment ID over bins in both releases.

    The join key is the segment ID alone, since tilegroups change. Each side is packed into one row per ID first.
    """
    was_spike = ratio_exceeds("old", "old_p85", spike_ratio)
    is_spike = ratio_exceeds("new", "new_p85", spike_ratio)
    abs_change = F.abs(F.col("new") - F.col("old"))
    return (
        _weeks_by_id(previous, "old")
        .join(_weeks_by_id(current, "new").hint("merge"), "segid")
        .select("segid", "old_p85", "new_p85", F.inline(F.arrays_zip("old", "new")))
        .where("old IS NOT NULL AND new IS NOT NULL")
        .groupBy("segid")
        .agg(
            F.count("*").cast("int").alias("shared_bins"),
            F.avg("old").alias("old_mph"),
            F.avg("new").alias("new_mph"),
            F.avg(abs_change).alias("mean_change"),
            F.max(abs_change).alias("max_change"),
            F.count_if(was_spike & is_spike).cast("int").alias("lasting_spikes"),
            F.count_if(~was_spike & is_spike).cast("int").alias("new_spikes"),
            F.count_if(was_spike & ~is_spike).cast("int").alias("gone_spikes"),
        )
    )
