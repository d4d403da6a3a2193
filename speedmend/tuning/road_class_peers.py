"""A variant of step 2 that derives the fallback speed from roads of the same class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.keys import BIN
from speedmend.operators.blending import PEER_KEY, pre_blend_speed, with_peer_speed
from speedmend.operators.road_classes import road_class_key
from speedmend.operators.rules import SOUND, neighbor_window, propagate_flags
from speedmend.plans.correction import Correction
from speedmend.workspace import materialize


def compare_peer_groups(correction: Correction) -> DataFrame:
    """Return each flagged bin's default `merged_speed` and its `class_speed`, based on peers of the same road class.

    When peers span the whole tilegroup, a motorway's fallback speed is biased toward that of nearby streets.
    """
    blend_window = neighbor_window(correction.settings.blend_rows)
    return (
        materialize(correction.assessed)
        .withColumn("road_class", road_class_key())
        .transform(with_peer_speed)
        .transform(with_peer_speed, [*PEER_KEY, "road_class"], "class_epc")
        .select(
            *BIN,
            "frc",
            propagate_flags(blend_window).alias("flags"),
            "profile_speed",
            F.avg(pre_blend_speed()).over(blend_window).alias("merged_speed"),
            F.avg(pre_blend_speed("class_epc")).over(blend_window).alias("class_speed"),
        )
        .where(F.col("flags") != SOUND)
    )
