"""Merge corrections into the full profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.functions.speeds import round_mph
from speedmend.keys import SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.packing import pack_segments, unpack_segments
from speedmend.operators.rules import SOUND


def build_changes_lookup(corrections: DataFrame) -> Lookup:
    """Build a compact lookup of flagged bins in the profile's data types, with one row per segment (up to 672 bins)."""
    change = F.struct("binid", round_mph("merged_speed").alias("mph"), "flags")
    packed = (
        corrections.where(F.col("flags") != SOUND)
        .groupBy(SEGMENT)
        .agg(F.collect_list(change).alias("new"))
        .selectExpr(
            *SEGMENT,
            "new.binid AS flagged_bins",
            "new.mph AS new_mph",
            "new.flags AS new_flags"
        )
    )
    return Lookup.of(packed, SEGMENT)


def _join_changes(profiles: DataFrame, changes: Lookup) -> DataFrame:
    index = (F.array_position("flagged_bins", F.col("binid")) - 1).cast("int")
    output_columns = {
        "stored_mph": F.col("mph"),
        "mph": F.coalesce(F.get("new_mph", index), "mph"),
        "flags": F.coalesce(F.get("new_flags", index), F.lit(SOUND)),
    }
    return (
        changes.join(profiles, "left")
        .withColumns(output_columns)
        .drop("flagged_bins", "new_mph", "new_flags")
    )


def apply_changes(profiles: DataFrame, changes: Lookup) -> DataFrame:
    """Return every profile row with its final `mph`, its `flags` and its original speed as `stored_mph`.

    Unflagged bins keep their speed, as do flagged bins with no replacement. Unchanged segments go from scan to
    output without a shuffle, and input that is clustered by tilegroup stays clustered.
    """
    if changes.fits_broadcast:
        return _join_changes(profiles, changes)
    changed = pack_segments(
        _join_changes(changes.key_filter.passing(profiles), changes)
    ).repartitionByRange(*SEGMENT)
    unchanged = changes.key_filter.failing(profiles).withColumns(
        {"stored_mph": F.col("mph"), "flags": F.lit(SOUND)}
    )
    return unpack_segments(changed).unionByName(unchanged)
