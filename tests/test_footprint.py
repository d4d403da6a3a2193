"""Test the shuffle, write and memory footprint of jobs."""

import re

import pyarrow.parquet as pq
import pytest
from speedmend.operators import packing
from speedmend.operators.screening import compute_screening_scores
from speedmend.operators.summaries import build_source_summaries
from speedmend.queries import loading, models, profiles, streams
from speedmend.sources.tables import Tables
from tests.event_log import executions
from tests.frames import network, observed, get_query_plan


@pytest.fixture(scope="module")
def tables(spark, sample_folder) -> Tables:
    return Tables(spark, sample_folder)


def test_bin_scoring_shuffles_only_packed_weeks(
    spark, odd_folder, no_broadcasts, tmp_path
):
    with executions(tmp_path / "log") as execution_summary:
        models.learn_faulty_bins(spark, odd_folder).toArrow()
    assert execution_summary.scanned(
        "weekly_profiles"
    ) and not execution_summary.raw_shuffles("weekly_profiles")


def test_incremental_summaries_limit_write_amplification(spark, tables, tmp_path):
    with executions(tmp_path / "log") as execution_summary:
        loading.incremental_bin_summaries(spark, tables.folder)
    assert 0 < execution_summary.rows_written < 2.5 * tables.observations.count()


def test_curve_fitting_uses_no_python_workers(spark, odd_folder):
    assert "Python" not in get_query_plan(models.fit_daily_curves(spark, odd_folder))


def test_rebuilt_profiles_are_written_without_extra_shuffle(
    spark, odd_folder, tmp_path
):
    with executions(tmp_path / "log") as execution_summary:
        profiles.rebuild_profiles(spark, odd_folder)
    assert len(execution_summary.nodes("^Exchange.*binid")) == 2


def test_summary_output_columns_are_derived_after_last_shuffle():
    plan = get_query_plan(
        build_source_summaries(
            network("UTC").localize(observed([50, 60])), in_ranges=True
        )
    )
    shuffled_columns = "".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert "rangepartitioning" in plan and "cnts" in shuffled_columns
    assert not re.search("weekday|dws|epoch|speed_sm", shuffled_columns)


def test_quarter_hour_shuffle_partitions_scale_with_input_size(
    spark, tables, monkeypatch, tmp_path
):
    monkeypatch.setattr(packing, "_ROWS_PER_TASK", 3_000)
    with executions(tmp_path / "log") as execution_summary:
        streams.stream_profile_deviations(spark, tables.folder)
    pattern = r"^Exchange hashpartitioning.*minute#\w+, (\d+)\)"
    partition_counts = [
        int(re.search(pattern, node["simpleString"])[1])
        for node in execution_summary.nodes(pattern)
    ]
    assert max(partition_counts) >= tables.observations.count() / 4 / 3_000 > 8


def test_screening_shuffles_hours_instead_of_slots(tables, tmp_path):
    with executions(tmp_path / "log") as execution_summary:
        segment_count = compute_screening_scores(tables.profiles).toArrow().num_rows
    assert 0 < execution_summary.shuffled("segid") < 120 * segment_count


def test_despiking_uses_no_python_workers(spark, odd_folder):
    assert "Python" not in get_query_plan(
        models.despike_until_stable(spark, odd_folder)
    )
