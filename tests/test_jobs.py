"""Test idempotency, failure recovery and incremental runs of jobs that write output."""

import math
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from speedmend.operators.holidays import build_holiday_calendar
from speedmend.operators.network import RoadNetwork
from speedmend.plans.incremental import IncrementalSummaries, list_delivery_months
from speedmend.plans.landing import LandingZone
from speedmend.plans.publication import PublishedProfile
from speedmend.plans.segment_releases import SegmentTable
from speedmend.queries import jobs, jobs_sql, loading_sql
from speedmend.settings import Settings
from speedmend.sources.tables import Tables, with_segid
from speedmend.sources.tilegroups import TilegroupFolders
from tests.event_log import executions
from tests.frames import setting, get_file_mtimes, collect_sorted, values
from tests.oracle import assert_matches_sql, assert_same_rows


@pytest.fixture
def tables(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


def get_partition_file_mtimes(folder: Path, *tilegroups: int) -> dict[Path, int]:
    partition_names = {f"tilegroup={tilegroup:05d}" for tilegroup in tilegroups}
    return {
        path: mtime
        for path, mtime in get_file_mtimes(folder).items()
        if path.parent.name in partition_names
    }


def test_output_respects_row_limit_with_bounded_file_count(spark, tables):
    file_stats = jobs.size_output_files(
        spark, tables.folder, rows_per_file=700
    ).collect()
    assert len({row.dataset for row in file_stats}) == 4
    assert (
        sum(row.stored_rows for row in file_stats if row.dataset == "final_profile")
        == tables.profiles.count()
    )
    for row in file_stats:
        assert 0 < row.smallest_file <= row.largest_file <= 700
        assert (
            row.files * row.smallest_file
            <= row.stored_rows
            <= row.files * row.largest_file
        )
        assert row.files <= 2 * math.ceil(row.stored_rows / 700)


def test_large_tilegroup_is_written_by_multiple_tasks_within_row_limit(spark, tmp_path):
    df = spark.range(4_100_000, numPartitions=50).selectExpr(
        "1L AS tilegroup", "id div 672 AS segid"
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        TilegroupFolders(
            spark, str(tmp_path), df.schema, ["segid"], rows_per_file=900_000
        ).write(df)
    paths = list(tmp_path.glob("*/*.parquet"))
    row_counts = [pq.read_metadata(path).num_rows for path in paths]
    assert (
        sum(row_counts) == 4_100_000
        and max(row_counts) <= 900_000
        and len(row_counts) <= 10
    )
    assert len({path.name.split("-")[1] for path in paths}) > 1


def test_late_deliveries_republish_only_affected_tilegroups(spark, tables, tmp_path):
    inputs = tables.inputs()
    published = PublishedProfile(spark, str(tmp_path))
    published.update(inputs.observed(F.col("delivery_date") <= date(2024, 4, 14)))
    initial_mtimes = get_file_mtimes(tmp_path)

    assert published.update(inputs) == [1, 154]
    updated_mtimes = get_file_mtimes(tmp_path)
    assert initial_mtimes.items() < updated_mtimes.items()
    rewritten = {
        path.parent.name
        for path in updated_mtimes.keys() - initial_mtimes.keys()
        if path.suffix == ".parquet"
    }
    assert rewritten == {"tilegroup=00001", "tilegroup=00154"}
    assert_matches_sql(published.read(), jobs_sql.FINAL_PROFILES, tables.folder)

    assert published.update(inputs) == []
    assert get_file_mtimes(tmp_path) == updated_mtimes


def test_changed_settings_republish_tilegroup(spark, tables, tmp_path):
    inputs = tables.inputs([37])
    PublishedProfile(spark, str(tmp_path)).update(inputs)
    unblended = PublishedProfile(spark, str(tmp_path), Settings(blend_rows=0))
    assert unblended.update(inputs) == [37]
    assert set(values(unblended.read(), "flags")) == {0, 1, 2, 3}


@pytest.mark.parametrize("changed", ["profiles", "holidays", "network"])
def test_changed_inputs_republish_tilegroups(spark, tables, tmp_path, changed):
    inputs = tables.inputs([7, 37])
    published = PublishedProfile(spark, str(tmp_path))
    published.update(inputs)
    overrides = {
        "profiles": inputs.profiles.withColumn(
            "mph", F.expr("IF(tilegroup = 7, mph + 10, mph)")
        ),
        "holidays": inputs.holidays.limit(0),
        "network": RoadNetwork(
            tables.road_segments.where("roadsegmentid != 101"),
            inputs.network.process_groups,
        ),
    }
    republished = published.update(replace(inputs, **{changed: overrides[changed]}))
    assert republished == ([7] if changed == "profiles" else [7, 37])


def test_retired_tilegroup_is_removed_only_by_whole_network_update(
    spark, tables, tmp_path
):
    published = PublishedProfile(spark, str(tmp_path))
    remaining_inputs = tables.inputs([37])
    published.update(tables.inputs([7, 37]))
    assert published.update(remaining_inputs) == []
    assert set(values(published.read(), "tilegroup")) == {7, 37}
    assert published.update(remaining_inputs, whole_network=True) == [7]
    assert set(values(published.read(), "tilegroup")) == {37}
    assert published.update(tables.inputs([7, 37]), whole_network=True) == [7]


def test_publishing_skips_unchanged_observations_but_detects_backfilled_files(
    spark, tables, tmp_path
):
    zone = LandingZone(spark, f"{tmp_path}/landed")
    published = PublishedProfile(spark, f"{tmp_path}/published")
    source_df = tables.stored("speed_observations")

    def publish() -> list[int]:
        observations_df = with_segid(zone.accepted.read([37, 154]))
        return published.update(
            replace(tables.inputs([37, 154]), observations=observations_df)
        )

    zone.land(source_df)
    assert publish() == [37, 154]
    with executions(tmp_path / "log") as execution_summary:
        assert publish() == []
    assert (
        execution_summary.nodes("^FileScan.*landed")
        and execution_summary.scanned("landed") == 0
    )
    zone.land(
        source_df.where("tilegroup = 37 AND month(delivery_date) = 1"), part="addendum"
    )
    assert publish() == [37]

    old_file = next(tmp_path.glob("landed/observations/tilegroup=00154/*.parquet"))
    shutil.copy2(old_file, old_file.with_name("with-its-old-time.parquet"))
    assert publish() == [154]


def test_publishing_detects_previously_filtered_rows(spark, tables, tmp_path):
    inputs = tables.inputs([7, 37])
    published = PublishedProfile(spark, str(tmp_path))
    published.update(inputs.observed(F.expr("tilegroup = 7 OR minute % 2 = 0")))
    assert published.update(inputs) == [37]


def test_landing_is_idempotent(spark, tables, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    source_df = tables.stored("speed_observations")
    for batch_df in (
        source_df.where("tilegroup != 37 AND month(delivery_date) != 1"),
        source_df,
        source_df,
    ):
        zone.land(batch_df)
    assert_matches_sql(zone.report(), loading_sql.LANDED_OBSERVATIONS, tables.folder)
    assert collect_sorted(
        zone.accepted.read().union(zone.quarantine.read().drop("status")).drop("part")
    ) == collect_sorted(source_df)


def test_appending_to_landed_delivery_requires_part_name(spark, tables, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    source_df = tables.stored("speed_observations")
    first_half_df, second_half_df = (
        source_df.where(f"pmod(hash(minute), 2) = {bucket}") for bucket in (0, 1)
    )
    zone.land(first_half_df)
    initial_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="further part"):
        zone.land(second_half_df)
    assert get_file_mtimes(tmp_path) == initial_mtimes
    for _ in range(2):
        zone.land(second_half_df, part="evening")
    assert_matches_sql(zone.report(), loading_sql.LANDED_OBSERVATIONS, tables.folder)


def test_segment_release_merge_is_atomic_and_idempotent(spark, tables, tmp_path):
    segment_table = SegmentTable(spark, str(tmp_path))
    lines_df = tables.stored("segment_lines")
    segment_table.create(tables.road_segments)
    failing_df = lines_df.withColumn(
        "raw_line", F.expr("IF(line_id = 3, raise_error('lost'), raw_line)")
    )
    with pytest.raises(PySparkException, match="lost"):
        segment_table.merge("next", failing_df)
    assert_same_rows(
        segment_table.read().toArrow(), tables.road_segments.distinct().toArrow()
    )

    segment_table.merge("next", lines_df)
    merged = segment_table.read().toArrow()
    segment_table.merge("next", lines_df)
    assert_same_rows(segment_table.read().toArrow(), merged)
    assert set(values(segment_table.last_actions(), "action")) == {
        "absent",
        "unchanged",
    }
    assert values(segment_table.rejected_lines(), "reason") == ["malformed"] * 7 + [
        "no_id"
    ]


def test_months_are_counted_once_in_any_order_without_rereading_history(
    spark, tables, tmp_path
):
    summaries = IncrementalSummaries(
        spark, str(tmp_path), tables.network, build_holiday_calendar(tables.holidays)
    )
    first_month, second_month, *later_months = list_delivery_months(tables.observations)
    summaries.add_months(tables.observations, *reversed(later_months), second_month)
    summaries.add_months(
        tables.observations.where(F.col("delivery_date") < later_months[0]),
        first_month,
        second_month,
    )
    assert_matches_sql(
        summaries.read(), loading_sql.TRIMMED_BIN_SUMMARIES, tables.folder
    )
    for table_name in ("by_bin", "by_speed"):
        keys_df = summaries.state(table_name).drop("cnts")
        assert keys_df.count() == keys_df.distinct().count()


def test_partial_month_accepts_new_days_but_rejects_changed_days(
    spark, tables, tmp_path
):
    january = date(2024, 1, 1)
    calendar_df = build_holiday_calendar(tables.holidays)
    single_batch, multi_batch = (
        IncrementalSummaries(spark, f"{tmp_path}/{n}", tables.network, calendar_df)
        for n in (1, 2)
    )
    single_batch.add_months(tables.observations, january)
    multi_batch.add_months(
        tables.observations.where("day(delivery_date) <= 9"), january
    )
    multi_batch.add_months(tables.observations, january)
    with pytest.raises(FileExistsError, match="2024-01"):
        multi_batch.add_months(tables.observations.where("kph > 50"), january)
    assert_same_rows(multi_batch.read().toArrow(), single_batch.read().toArrow())
