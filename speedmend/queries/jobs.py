"""Run the correction steps as jobs that write their outputs; each query returns the written data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.functions.speeds import to_mph
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.plans import steps
from speedmend.plans.filing import file_by_tilegroup, stage_inputs
from speedmend.plans.publication import PublishedProfile, compare_flagged_bins
from speedmend.settings import MAP_TILEGROUPS, Settings
from speedmend.sources.tables import Tables
from speedmend.sources.tilegroups import TilegroupSelection
from speedmend.workspace import new_folder


def _new_scratch(spark: SparkSession) -> steps.Scratch:
    return steps.Scratch(spark, new_folder(spark, "scratch"))


def _with_int_counts(df: DataFrame) -> DataFrame:
    return df.withColumn("cnts", F.col("cnts").cast("int"))


def extract_candidate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return step 1's profile output: each candidate segment's weekly profile and reference speed."""
    profiles = file_by_tilegroup(
        Tables(spark, folder), "weekly_profiles", new_folder(spark, "inputs")
    )
    scratch = _new_scratch(spark)
    steps.extract_targets(profiles, scratch)
    return scratch.targets.read().drop("road_class")


def summarize_candidate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return step 1's observation output: the candidate segments' harmonic sums by local week bin."""
    scratch = _new_scratch(spark)
    steps.summarize(
        stage_inputs(Tables(spark, folder), new_folder(spark, "inputs")), scratch
    )
    return _with_int_counts(scratch.summaries.read())


def correct_candidate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Run step 2 on step 1's stored output and return each observed candidate bin, flagged and corrected."""
    scratch = _new_scratch(spark)
    steps.summarize(Tables(spark, folder), scratch)
    steps.correct(scratch)
    return _with_int_counts(scratch.corrections.read())


def finalize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Run step 3 on the stored corrections and return every profile row with its final speed and flags."""
    scratch = _new_scratch(spark)
    steps.run_steps(Tables(spark, folder), scratch)
    return scratch.final_profiles.read()


def correct_tilegroup_range(
    spark: SparkSession, folder: str, tilegroups: TilegroupSelection = MAP_TILEGROUPS
) -> DataFrame:
    """Run all three steps from tilegroup partitions and text files, and return each step's output counts."""
    locations = stage_inputs(
        Tables(spark, folder), new_folder(spark, "inputs"), as_text=True
    )
    return steps.run_all(locations, _new_scratch(spark), tilegroups)


def rerun_tilegroups(
    spark: SparkSession, folder: str, tilegroups: TilegroupSelection = MAP_TILEGROUPS
) -> DataFrame:
    """Run the pipeline with 2023 holidays only, rerun `tilegroups` with all holidays, and return the stored bins."""
    tables = Tables(spark, folder)
    initial_run = _new_scratch(spark)
    steps.run_steps(tables, initial_run, settings=Settings(holiday_years=(2023,)))
    rerun = steps.Scratch(spark, initial_run.folder, overwrite=True)
    steps.run_steps(tables, rerun, tilegroups)
    return rerun.with_run_no(
        rerun.published_corrections().select(
            *BIN, "cnts", "merged_speed", "flags", "mph"
        )
    )


def size_output_files(
    spark: SparkSession, folder: str, rows_per_file: int = 10_000
) -> DataFrame:
    """Run the pipeline with a row limit per file, and report the file layout by output and tilegroup."""
    limits = dict.fromkeys(steps.OUTPUTS, rows_per_file)
    scratch = steps.Scratch(spark, new_folder(spark, "scratch"), rows_per_file=limits)
    steps.run_steps(Tables(spark, folder), scratch)
    layouts = {
        "target_corrections": scratch.targets.file_layout(),
        "source_corrections": scratch.summaries.file_layout(),
        "corrected_values_verbose": scratch.corrections.file_layout(),
        "final_profile": scratch.final_profiles.file_layout("segmentid"),
    }
    return reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("dataset"), "*") for name, df in layouts.items()],
    )


def correct_with_slow_road_trim(
    spark: SparkSession,
    folder: str,
    trims: tuple[tuple[float, float], ...] = ((30, 1.75), (45, 1.5)),
) -> DataFrame:
    """Run the pipeline with looser trims below 30 and 45 mph, and return each evaluated bin with its trim percentage."""
    scratch = _new_scratch(spark)
    candidates = steps.run_steps(
        Tables(spark, folder), scratch, settings=Settings(slow_road_trims=trims)
    )
    trim_pct = F.round(100 * F.col("own_trim")).cast("int").alias("trim_pct")
    trim_lookup = Lookup.of_kept(
        candidates.select(*SEGMENT, to_mph("p85_kph").alias("ref_mph"), trim_pct),
        SEGMENT,
    )
    corrections = trim_lookup.join(scratch.published_corrections())
    return corrections.select(
        *BIN,
        "ref_mph",
        "trim_pct",
        "cnts",
        "profile_speed",
        "merged_speed",
        "flags",
        "mph",
    )


def recorrect_late_deliveries(
    spark: SparkSession, folder: str, first_published: date = date(2024, 4, 14)
) -> DataFrame:
    """Publish from deliveries through `first_published`, update with the later ones and compare the flagged bins."""
    inputs = Tables(spark, folder).inputs()
    profile = PublishedProfile(spark, new_folder(spark, "published"))
    profile.update(inputs.observed(F.col("delivery_date") <= first_published))
    initial_snapshot = profile.read()
    affected_tilegroups = profile.update(inputs, delivered_after=first_published)
    return compare_flagged_bins(initial_snapshot, profile.read(), affected_tilegroups)
