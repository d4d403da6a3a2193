"""Reports on a correction run with the default settings."""

from pyspark.sql import DataFrame, SparkSession

from speedmend.plans.correction import Correction
from speedmend.reports import blind_spots, contradictions, flags, impact
from speedmend.sources.tables import Tables


def _build_correction(spark: SparkSession, folder: str) -> Correction:
    return Correction(Tables(spark, folder).inputs())


def flag_rates_by_road_class(spark: SparkSession, folder: str) -> DataFrame:
    """Report flag rates and speed changes by country and road class, with subtotals."""
    return flags.rates_by_road_class(_build_correction(spark, folder).corrections)


def flags_by_week_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Report flag rates by week bin, with counts of bins left unassessed for lack of observations."""
    correction = _build_correction(spark, folder)
    return flags.flag_rates_by_week_bin(correction.targets, correction.flagged)


def correction_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each run of consecutive corrected bins into one row."""
    return flags.find_repair_episodes(_build_correction(spark, folder).corrections)


def sample_bins_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of assessed bins for analyst review, stratified by country and flag."""
    return flags.stratified_sample(_build_correction(spark, folder).corrections)


def largest_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 segments with the largest total absolute speed change in each country."""
    return impact.rank_most_changed_segments(
        _build_correction(spark, folder).corrections
    )


def rescreen_final_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report which candidate segments pass screening after correction."""
    correction = _build_correction(spark, folder)
    return impact.rescreen(
        correction.suspects.rows, correction.final_candidate_profiles
    )


def correction_edge_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Measure speed jumps around corrected bins to check whether blending left discontinuities."""
    return impact.compute_edge_jumps(
        _build_correction(spark, folder).final_candidate_profiles
    )


def path_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute travel times per path and week bin, before and after correction."""
    correction = _build_correction(spark, folder)
    return impact.compute_travel_times(
        correction.final_profiles, correction.inputs.network.road_segments
    )


def observation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the observations dropped at each stage of step 1 and those that reach the summaries."""
    return blind_spots.count_dropped_observations(_build_correction(spark, folder))


def uncorrected_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find spikes that step 2 skips because their bin has no observations after filtering."""
    correction = _build_correction(spark, folder)
    return blind_spots.find_unobserved_spikes(correction.targets, correction.sums)


def contradicted_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Find published profile bins that consistently deviate from observed speeds, including on non-candidates."""
    correction = _build_correction(spark, folder)
    traffic = correction.inputs.ordinary_traffic()
    return contradictions.find_traffic_mismatches(
        correction.final_profiles, traffic, correction.suspects
    )
