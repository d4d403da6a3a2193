"""Streaming jobs, backfilled from the stored tables in several batches with a restart after each."""

from pyspark.sql import DataFrame, SparkSession

from speedmend.sources.tables import Tables
from speedmend.streaming.backfill import backfill
from speedmend.streaming.catalog import STREAMS
from speedmend.workspace import new_folder

_ARRIVAL_ORDER = {"speed_observations": "delivery_date", "weekly_profiles": "binid"}


def _run_backfill(tables: Tables, job: str) -> DataFrame:
    spec = STREAMS[job]
    job_dir = new_folder(tables.spark, job)
    inbox = spec.inbox(tables.spark, f"{job_dir}/inbox")
    history = tables.stored(spec.table)
    return backfill(
        inbox,
        history,
        _ARRIVAL_ORDER[spec.table],
        lambda df: spec.build(df, job_dir, tables),
    ).read()


def stream_bin_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all observations and return the final harmonic sums per segment and week bin."""
    return _run_backfill(Tables(spark, folder), "bin-summaries")


def stream_profile_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the profiles a few days of the week at a time and return the candidate segments."""
    return _run_backfill(Tables(spark, folder), "screening")


def stream_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the observation stream, dropping incomplete records and those not delivered on time."""
    return _run_backfill(Tables(spark, folder), "distinct")


def stream_profile_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for 15-minute windows in which observed speeds deviate from the segment's profile."""
    return _run_backfill(Tables(spark, folder), "deviations")


def stream_slowdown_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect slowdown episodes, including those still open at the end of the stream."""
    return _run_backfill(Tables(spark, folder), "slowdowns")
