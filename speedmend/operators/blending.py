"""Select a replacement speed for each faulty bin and blend it with neighboring bins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.functions import week
from speedmend.keys import SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.packing import pack_segments, unpack_segments
from speedmend.operators.road_classes import by_road_class
from speedmend.operators.rules import (
    SOUND,
    VERY_NOISY,
    neighbor_window,
    propagate_flags,
)
from speedmend.settings import DEFAULTS, Settings
from speedmend.workspace import materialize

PEER_KEY = ("tilegroup", "dws", "epoch")


def peer_averages(assessed: DataFrame, peers: Sequence[str] = PEER_KEY) -> DataFrame:
    """Compute each peer group's fallback speed `speed_epc` as the unweighted mean of its smoothed speeds.

    Bins without observations add no independent information and are excluded from the mean.
    """
    return (
        assessed.withColumns(week.calendar_columns())
        .groupBy(*peers)
        .agg(
            F.count("*").alias("bins"),
            F.count_distinct("segid").alias("segments"),
            F.avg(F.when(F.col("cnts") > 0, F.col("speed_sm"))).alias("speed_epc"),
        )
    )


def _peer_speed_lookup(
    assessed: DataFrame, peers: Sequence[str] = PEER_KEY, name: str = "speed_epc"
) -> Lookup:
    return Lookup.of(
        peer_averages(assessed, peers).select(*peers, F.col("speed_epc").alias(name)),
        peers,
    )


def with_peer_speed(
    assessed: DataFrame,
    peers: Sequence[str] = PEER_KEY,
    name: str = "speed_epc",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the calendar columns and each bin's fallback speed, computed from `among` or a second scan of `assessed`.

    The mean is aggregated and joined back because a window would concentrate a large tilegroup in a few tasks.
    """
    lookup = _peer_speed_lookup(assessed if among is None else among, peers, name)
    return lookup.join_skewed(assessed.withColumns(week.calendar_columns()))


def range_partition_with_peer_speed(assessed: DataFrame) -> DataFrame:
    """Return the `with_peer_speed` result range-partitioned by segment for blending, computing `assessed` once.

    Bins are materialized as packed rows and stay packed during the shuffle if the peer speeds can be broadcast.
    """
    packed = materialize(pack_segments(assessed))
    lookup = _peer_speed_lookup(unpack_segments(packed))
    if lookup.fits_broadcast:
        return lookup.join(
            unpack_segments(packed.repartitionByRange(*SEGMENT)).withColumns(
                week.calendar_columns()
            )
        )
    return lookup.join_skewed(
        unpack_segments(packed).withColumns(week.calendar_columns())
    ).repartitionByRange(*SEGMENT)


def pre_blend_speed(peer_speed_col: str = "speed_epc") -> Column:
    """Select the profile speed for valid bins, the peer speed for very noisy ones, else the smoothed observed speed."""
    rule = F.col("rule")
    return (
        F.when(rule == SOUND, F.col("profile_speed"))
        .when(rule == VERY_NOISY, F.col(peer_speed_col))
        .otherwise(F.col("speed_sm"))
    )


def blend_speeds(bins: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `flags`, the moving average `speed_smooth` of the selected speeds, and the resulting `merged_speed`.

    Expects bins with peer speeds. Only flagged bins use the moving average. `speed` is converted from the sum
    of the bin's paces to their mean, in hours per mile.
    """
    smoothed = {
        "speed_smooth": by_road_class(
            settings,
            lambda cfg: F.avg(pre_blend_speed()).over(neighbor_window(cfg.blend_rows)),
        ),
        "flags": by_road_class(
            settings, lambda cfg: propagate_flags(neighbor_window(cfg.blend_rows))
        ),
    }
    merged = F.when(F.col("flags") == SOUND, F.col("profile_speed")).otherwise(
        F.col("speed_smooth")
    )
    mean_pace = F.try_divide("speed", "cnts")
    return bins.withColumns(smoothed).withColumns(
        {"merged_speed": merged, "speed": mean_pace}
    )
