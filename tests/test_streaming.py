"""Test the streaming jobs across micro-batches, restarts and batch replays."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from speedmend.operators.holidays import build_holiday_calendar
from speedmend.queries import streams_sql
from speedmend.sources import schemas
from speedmend.sources.journal import Journal
from speedmend.sources.tables import Tables
from speedmend.streaming.backfill import split_by_range
from speedmend.streaming.bin_summaries import BinSummaryStream
from speedmend.streaming.catalog import STREAMS
from speedmend.streaming.deviations import DeviationStream
from speedmend.streaming.distinct_observations import DistinctObservationStream
from speedmend.streaming.feeds import Inbox
from speedmend.streaming.job import StreamJob
from speedmend.streaming.profile_screening import ProfileScreeningStream
from speedmend.streaming.slowdowns import SlowdownStream
from tests.event_log import executions
from tests.frames import (
    make_arrow_table,
    minute_to_date,
    make_df,
    to_epoch_minute,
    network,
    make_profile,
    collect_sorted,
    values,
)
from tests.oracle import assert_matches_sql

NOON = to_epoch_minute("2024-01-02 12:00")
DAY = 1440


class StreamingJobHarness:
    """Deliver records to an inbox and restart the job from the same checkpoint for each delivery."""

    def __init__(
        self,
        folder: Path,
        job: Callable[..., StreamJob],
        schema: StructType = schemas.OBSERVATIONS,
    ):
        self.inbox = Inbox(SparkSession.active(), f"{folder}/inbox", schema)
        self.job = lambda: job(self.inbox.stream(), f"{folder}/job")

    def process(self, *records: tuple) -> DataFrame:
        self.inbox.deliver(make_df(self.inbox.schema, records))
        job = self.job()
        job.catch_up()
        return job.read()

    def crash_after_storing(self, *records: tuple) -> None:
        """Fail after the batch is written but before the checkpoint commit, so that a restart replays it."""
        original_record = Journal.record

        def record_and_fail(*args, **kwargs) -> None:
            original_record(*args, **kwargs)
            raise InterruptedError("stopped on purpose")

        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            monkeypatch.setattr(Journal, "record", record_and_fail)
            self.process(*records)


def make_observation(
    minutes_after_noon: int, kph: int | None, delay_days: int = 0
) -> tuple:
    return (
        1,
        1,
        NOON + minutes_after_noon,
        kph,
        minute_to_date(NOON + minutes_after_noon, delay_days),
    )


def test_bin_summaries_process_batches_exactly_once_including_late_data(tmp_path):
    calendar = build_holiday_calendar(make_df(schemas.HOLIDAYS, [(1, 1, "2024-01-01")]))
    harness = StreamingJobHarness(
        tmp_path, partial(BinSummaryStream, network=network("UTC"), calendar=calendar)
    )
    harness.crash_after_storing(
        make_observation(1, 0),
        make_observation(1, 0),
        make_observation(2, None),
        make_observation(-DAY, 0),
    )
    assert collect_sorted(
        harness.process(make_observation(-70 * DAY, 0, delay_days=71))
    ) == [(1, 1, 240, 3, 30, NOON + 1)]


def test_screening_removes_suspect_segment_cleared_by_later_bins(tmp_path):
    harness = StreamingJobHarness(tmp_path, ProfileScreeningStream, schemas.PROFILES)
    harness.crash_after_storing(
        *[(1, 1, binid, 40) for binid in range(10)], (1, 1, 10, 60), (1, 2, 96, 40)
    )
    assert collect_sorted(harness.job().read(), "segid", "bins", "max_ratio") == [
        (1, 11, 1.5)
    ]
    suspects_df = harness.process(
        *[(1, 1, binid, 60) for binid in range(11, 20)],
        (1, 2, 192, 70),
        (1, 2, 5, None),
    )
    assert collect_sorted(suspects_df, "segid", "bins") == [(2, 3)]


def test_deduplicates_across_batches_without_data_loss_from_future_timestamps(tmp_path):
    harness = StreamingJobHarness(tmp_path, DistinctObservationStream)
    harness.crash_after_storing(
        make_observation(0, 50),
        make_observation(0, 50),
        make_observation(0, None),
        make_observation(7000 * DAY, 50, delay_days=-7000),
    )
    harness.process(make_observation(6 * DAY, -1))
    deduplicated_df = harness.process(
        make_observation(0, 50, delay_days=7),
        make_observation(0, 51, delay_days=7),
        make_observation(-DAY, 52, delay_days=8),
    )
    assert collect_sorted(deduplicated_df, f"minute - {NOON}", "kph") == [
        (0, 50),
        (0, 51),
        (6 * DAY, -1),
    ]
    assert values(harness.job().diverted(), "reason") == [
        "incomplete",
        "late",
        "premature",
    ]


def test_observations_one_week_late_raise_and_retract_alerts(tmp_path):
    profiles_df = make_profile(dict.fromkeys(range(672), 50))
    harness = StreamingJobHarness(
        tmp_path, partial(DeviationStream, network=network("UTC"), profiles=profiles_df)
    )
    midnight = -DAY // 2
    harness.crash_after_storing(
        *[make_observation(midnight, 60)] * 3,
        *[make_observation(15, 120)] * 2,
        make_observation(99 * DAY, 80, delay_days=-99),
    )
    alerts_df = harness.process(make_observation(midnight + 8 * DAY - 1, 80))
    assert collect_sorted(alerts_df, "binid", "cnts", "direction") == [
        (192, 3, "slower")
    ]
    harness.process(make_observation(7 * DAY, 80))
    alerts_df = harness.process(
        *[make_observation(midnight + 14, 90, delay_days=7)] * 3,
        make_observation(29, 120, delay_days=7),
    )
    assert collect_sorted(alerts_df, "binid", "cnts", "direction") == [
        (241, 3, "faster")
    ]


def test_late_observation_merges_two_slowdown_episodes(tmp_path):
    road_segments_df = make_df(
        schemas.ROAD_SEGMENTS, [{"roadsegmentid": 1, "avg_speed": 40.0}] * 2
    )
    harness = StreamingJobHarness(
        tmp_path, partial(SlowdownStream, road_segments=road_segments_df)
    )
    columns = [
        f"start_minute - {NOON}",
        f"end_minute - {NOON}",
        "observations",
        "min_kph",
        "mean_kph",
    ]
    episodes_df = harness.process(
        *[make_observation(minute, 14) for minute in (0, 5, 5, 25, 26, 27, 38)],
        make_observation(3, 90),
        make_observation(15, -1),
    )
    assert collect_sorted(episodes_df, *columns) == [
        (0, 5, 3, 14, 14),
        (25, 27, 3, 14, 14),
    ]
    harness.crash_after_storing(make_observation(15, 0, delay_days=7))
    assert collect_sorted(
        harness.process(make_observation(30, 0, delay_days=8)), *columns
    ) == [(0, 27, 7, 0, 12)]


@pytest.mark.parametrize("max_batch_bytes", [1, None])
@pytest.mark.parametrize("name", ["deviations", "slowdowns"])
def test_backlog_partitioned_by_segment_matches_sql_regardless_of_batch_size(
    spark, odd_folder, tmp_path, name, max_batch_bytes
):
    tables = Tables(spark, odd_folder)
    inbox = Inbox(spark, f"{tmp_path}/inbox", schemas.OBSERVATIONS, max_batch_bytes)
    inbox.deliver(tables.stored("speed_observations").repartition(4, "segmentid"))
    job = STREAMS[name].build(inbox.stream(), f"{tmp_path}/job", tables)
    job.catch_up()
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == (
        4 if max_batch_bytes else 1
    )
    reference_sql = {
        "deviations": streams_sql.DEVIATION_ALERTS,
        "slowdowns": streams_sql.SLOWDOWN_EPISODES,
    }[name]
    assert_matches_sql(job.read(), reference_sql, odd_folder)


@pytest.mark.parametrize("name", ["deviations", "slowdowns"])
def test_daily_batch_io_does_not_grow_after_tenth_batch(spark, tmp_path, name):
    road_segments_df = make_df(
        schemas.ROAD_SEGMENTS, [{"roadsegmentid": 1, "avg_speed": 40.0}]
    )
    job_factories = {
        "deviations": partial(
            DeviationStream,
            network=network("UTC"),
            profiles=make_profile(dict.fromkeys(range(672), 50)),
        ),
        "slowdowns": partial(SlowdownStream, road_segments=road_segments_df),
    }
    (tmp_path / "inbox").mkdir()
    job = StreamingJobHarness(tmp_path, job_factories[name]).job()
    io_counts = []
    query = job.start(partitions=1, processingTime="0 seconds")
    try:
        for day in range(40):
            rows = [
                *[make_observation(day * DAY, 10)] * 3,
                make_observation((day - 7) * DAY, 10, delay_days=7),
            ]
            pq.write_table(
                make_arrow_table(schemas.OBSERVATIONS, rows), tmp_path / "arriving"
            )
            with executions(tmp_path / f"log-{day}") as metrics:
                (tmp_path / "arriving").rename(tmp_path / f"inbox/{day}.parquet")
                query.processAllAvailable()
            io_counts.append((metrics.rows_read, metrics.rows_written))
    finally:
        query.stop()
    assert all(
        0 < actual <= baseline
        for batch_counts in io_counts[10:]
        for actual, baseline in zip(batch_counts, io_counts[9])
    )
    assert job.read().count() == 40


def test_job_uses_requested_partition_count_and_preserves_session_config(
    spark, tmp_path
):
    harness = StreamingJobHarness(tmp_path, ProfileScreeningStream, schemas.PROFILES)
    original_conf = spark.conf.getAll
    harness.inbox.deliver(make_df(schemas.PROFILES, [(1, 1, 0, 40)]))
    harness.job().catch_up(partitions=2)
    assert sorted(
        path.name for path in tmp_path.glob("job/checkpoint/state/0/[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.getAll == original_conf


def test_staged_delivery_is_not_processed_until_released(tmp_path):
    harness = StreamingJobHarness(tmp_path, DistinctObservationStream)
    staged = harness.inbox.stage(
        make_df(schemas.OBSERVATIONS, [make_observation(0, 50)])
    )
    assert values(harness.process(make_observation(0, 60)), "kph") == [60]
    harness.inbox.release(staged)
    assert values(harness.process(), "kph") == [50, 60]


@pytest.mark.parametrize(
    ("days", "sizes"), [(0, [0]), (1, [1]), (2, [1, 1]), (10, [3, 3, 4])]
)
def test_split_by_range_returns_all_rows_in_order(days, sizes):
    dates = [minute_to_date(NOON, day_offset) for day_offset in range(days)]
    chunks = [
        values(chunk_df, "day")
        for chunk_df in split_by_range(
            make_df("day date", [(day,) for day in dates]), "day", 3
        )
    ]
    assert [len(chunk) for chunk in chunks] == sizes
    assert sum(chunks, []) == dates
