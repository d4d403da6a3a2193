"""The correction pipeline as DataFrames, from inputs to final profiles, without writing outputs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.keys import BIN, SEGMENT
from speedmend.operators.blending import blend_speeds, range_partition_with_peer_speed
from speedmend.operators.finalizing import apply_changes, build_changes_lookup
from speedmend.operators.holidays import drop_holidays, build_holiday_calendar
from speedmend.operators.lookup import Lookup
from speedmend.operators.road_classes import by_road_class, road_class_key
from speedmend.operators.rules import assess_bins, flag_bins
from speedmend.operators.screening import (
    get_candidate_bins,
    compute_screening_scores,
    filter_suspects_by_road_class,
)
from speedmend.operators.summaries import compute_harmonic_sums
from speedmend.operators.trimming import (
    filter_measured,
    compute_reference_speeds,
    count_by_speed,
    trim_ratio_of_segment,
    is_within_trim_limit,
)
from speedmend.settings import DEFAULTS, Settings
from speedmend.sources.tables import Inputs
from speedmend.workspace import materialize


def correct_bins(
    sums: DataFrame, targets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run step 2 on step 1's outputs, returning each bin present in both with its flags, new speed and diagnostics.

    Blending range partitions by segment, so the result can be written by tilegroup without another shuffle.
    """
    assessed_df = assess_bins(
        sums.select(*BIN, "country_code", "speed", "cnts"), targets, settings
    )
    return blend_speeds(range_partition_with_peer_speed(assessed_df), settings)


@dataclass(frozen=True)
class Correction:
    """Lazily evaluated stages of a correction run over all input tilegroups."""

    inputs: Inputs
    settings: Settings = DEFAULTS

    @cached_property
    def suspects(self) -> Lookup:
        """Segments that fail screening, with their scores and location attributes where available."""
        scores = self.inputs.network.with_place(
            compute_screening_scores(self.inputs.profiles)
        )
        classified_df = scores.withColumn(
            "road_class", F.when(F.col("listed"), road_class_key())
        )
        return Lookup.of(
            filter_suspects_by_road_class(classified_df, self.settings), SEGMENT
        )

    @cached_property
    def _relevant(self) -> DataFrame:
        """Measured observations, prefiltered at scan time to drop nearly all rows of non-suspect segments."""
        return self.suspects.narrow(filter_measured(self.inputs.observations))

    @cached_property
    def _observed(self) -> DataFrame:
        """Suspects and any other segments in `_relevant`, with their number of `observations`."""
        reference_speeds = compute_reference_speeds(count_by_speed(self._relevant))
        joined_df = self.suspects.rows.join(
            reference_speeds.hint("merge"), SEGMENT, "full"
        )
        return materialize(
            joined_df.withColumn(
                "own_trim", by_road_class(self.settings, trim_ratio_of_segment)
            )
        )

    @cached_property
    def candidates(self) -> Lookup:
        """Suspects with their observed `p85_kph`, where available, and their trim ratio `own_trim`."""
        return Lookup.of_kept(
            self._observed.where("by_ratio IS NOT NULL").drop("observations"), SEGMENT
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """Holiday calendar for the configured years."""
        return build_holiday_calendar(self.inputs.holidays, self.settings.holiday_years)

    @cached_property
    def targets(self) -> DataFrame:
        """Step 1: the candidates' weekly profile bins."""
        return get_candidate_bins(self.inputs.profiles, self.suspects, "road_class")

    @cached_property
    def kept_observations(self) -> DataFrame:
        """Candidate observations in local time, excluding holidays and high outliers."""
        timestamped_df = self._relevant.where("minute IS NOT NULL")
        enriched_df = self.candidates.where("has_zone").join_skewed(
            timestamped_df, loads=self._observed
        )
        trimmed_df = enriched_df.where(is_within_trim_limit(F.col("own_trim")))
        return drop_holidays(
            self.inputs.network.with_local_time(trimmed_df), self.calendar
        )

    @cached_property
    def sums(self) -> DataFrame:
        """Step 1: harmonic sums of the filtered observations by week bin."""
        return compute_harmonic_sums(self.kept_observations)

    @cached_property
    def flagged(self) -> DataFrame:
        """Observed target bins with their flags. Cheaper to compute than `corrections`."""
        return flag_bins(self.sums, self.targets, self.settings)

    @cached_property
    def assessed(self) -> DataFrame:
        """Observed target bins with their rule, smoothed speed, country and road class."""
        assessed_df = assess_bins(self.sums, self.targets, self.settings)
        return self.suspects.select("country_code", "frc").join(assessed_df)

    @cached_property
    def with_peers(self) -> DataFrame:
        """Assessed bins with the fallback speed from their peers."""
        return range_partition_with_peer_speed(self.assessed)

    @cached_property
    def corrections(self) -> DataFrame:
        """Step 2: assessed bins with their flags and blended replacement speeds."""
        return blend_speeds(self.with_peers, self.settings)

    @cached_property
    def changes(self) -> Lookup:
        """Lookup of the changes to apply to the profiles."""
        return build_changes_lookup(self.corrections)

    @cached_property
    def final_profiles(self) -> DataFrame:
        """Step 3: every profile row with its final `mph`, its `flags` and its `stored_mph`."""
        return apply_changes(self.inputs.profiles, self.changes)

    @cached_property
    def final_candidate_profiles(self) -> DataFrame:
        """`final_profiles` restricted to candidates, the only segments that can change."""
        return apply_changes(
            self.suspects.join_few(self.inputs.profiles, "left_semi"), self.changes
        )
