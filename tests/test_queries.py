"""Test every query that can be expressed in SQL against its reference SQL in DuckDB."""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from speedmend.queries import (
    audits,
    audits_sql,
    jobs,
    jobs_sql,
    loading,
    loading_sql,
    models,
    outcomes,
    outcomes_sql,
    profiles,
    profiles_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from tests.event_log import Executed, executions
from tests.frames import get_query_plan, setting
from tests.oracle import assert_matches_sql, assert_same_rows, run_sql

SQL_BY_QUERY = {
    loading.load_process_groups: loading_sql.LOADED_PROCESS_GROUPS,
    loading.load_road_segments: loading_sql.LOADED_ROAD_SEGMENTS,
    loading.load_holidays: loading_sql.LOADED_HOLIDAYS,
    loading.scan_partition_range: loading_sql.PROFILES_IN_RANGE,
    loading.land_observations: loading_sql.LANDED_OBSERVATIONS,
    loading.merge_segment_release: loading_sql.MERGED_SEGMENTS,
    loading.incremental_bin_summaries: loading_sql.TRIMMED_BIN_SUMMARIES,
    jobs.extract_candidate_profiles: jobs_sql.CANDIDATE_PROFILES,
    jobs.summarize_candidate_observations: jobs_sql.CANDIDATE_SUMMARIES,
    jobs.correct_candidate_profiles: jobs_sql.CORRECTED_CANDIDATES,
    jobs.finalize_profiles: jobs_sql.FINAL_PROFILES,
    jobs.correct_tilegroup_range: jobs_sql.STORED_TOTALS,
    jobs.rerun_tilegroups: jobs_sql.PARTLY_RERUN_BINS,
    jobs.correct_with_slow_road_trim: jobs_sql.SLOW_ROAD_CORRECTIONS,
    jobs.recorrect_late_deliveries: jobs_sql.RECORRECTED_BINS,
    stages.variability_screen: stages_sql.VARIABLE_SLOTS,
    stages.quantile_ratio_screen: stages_sql.SPIKY_SEGMENTS,
    stages.candidate_segments: stages_sql.CANDIDATE_SEGMENTS,
    stages.localize_observations: stages_sql.LOCALIZED_OBSERVATIONS,
    stages.exclude_holidays_of_years: stages_sql.OBSERVATIONS_OFF_HOLIDAYS,
    stages.trim_high_observations: stages_sql.TRIMMED_OBSERVATIONS,
    stages.adaptive_moving_average: stages_sql.ADAPTIVE_MOVING_AVERAGE,
    stages.anomaly_rules: stages_sql.FLAGGED_BINS,
    stages.peer_time_average: stages_sql.PEER_AVERAGES,
    stages.replacement_values: stages_sql.REPLACEMENT_VALUES,
    stages.flag_dilation_merge: stages_sql.BLENDED_BINS,
    profiles.pack_weekly_profiles: profiles_sql.PACKED_WEEKS,
    profiles.fill_profile_gaps: profiles_sql.FILLED_PROFILES,
    profiles.rebuild_profiles: profiles_sql.REBUILT_PROFILES,
    audits.check_reference_layouts: audits_sql.LINE_LAYOUT_COUNTS,
    audits.audit_profiles: audits_sql.PROFILE_HEALTH,
    audits.audit_segment_links: audits_sql.SEGMENT_LINKS,
    audits.audit_deliveries: audits_sql.DELIVERY_HEALTH,
    audits.audit_holiday_coverage: audits_sql.HOLIDAY_COVERAGE,
    audits.speeds_over_limit: audits_sql.SPEEDS_OVER_LIMIT,
    audits.path_consistency_screen: audits_sql.PATH_OUTLIER_BINS,
    audits.tilegroup_moves: audits_sql.TILEGROUP_FLOWS,
    audits.release_drift: audits_sql.PROFILE_DRIFT,
    audits.holiday_speed_effect: audits_sql.HOLIDAY_EFFECT,
    audits.unusual_traffic_days: audits_sql.DAILY_SPEED_INDEX,
    outcomes.flag_rates_by_road_class: outcomes_sql.FLAG_RATES_BY_ROAD_CLASS,
    outcomes.flags_by_week_bin: outcomes_sql.FLAGS_BY_WEEK_BIN,
    outcomes.correction_episodes: outcomes_sql.REPAIR_EPISODES,
    outcomes.largest_corrections: outcomes_sql.MOST_CHANGED_SEGMENTS,
    outcomes.rescreen_final_profiles: outcomes_sql.RESCREENED_SEGMENTS,
    outcomes.correction_edge_jumps: outcomes_sql.EDGE_JUMPS,
    outcomes.path_travel_times: outcomes_sql.PATH_TRAVEL_TIMES,
    outcomes.observation_funnel: outcomes_sql.OBSERVATION_OUTCOMES,
    outcomes.uncorrected_spikes: outcomes_sql.UNOBSERVED_SPIKES,
    outcomes.contradicted_bins: outcomes_sql.CONTRADICTED_BINS,
    streams.stream_bin_summaries: streams_sql.RUNNING_BIN_SUMMARIES,
    streams.stream_profile_screening: streams_sql.SUSPECT_SCORES,
    streams.stream_distinct_observations: streams_sql.DISTINCT_OBSERVATIONS,
    streams.stream_profile_deviations: streams_sql.DEVIATION_ALERTS,
    streams.stream_slowdown_episodes: streams_sql.SLOWDOWN_EPISODES,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def odd_run(
    request, spark, odd_folder, tmp_path_factory
) -> tuple[dict[Callable, Future], Executed]:
    """Run the selected queries and return their result futures and a combined execution summary.

    The queries run concurrently because jobs this small would otherwise leave cores idle.
    """
    dependent_tests = [
        test for test in request.session.items if "odd_run" in test.fixturenames
    ]
    queries = [
        test.callspec.params["query"]
        for test in dependent_tests
        if hasattr(test, "callspec")
    ] or SQL_BY_QUERY
    with executions(
        tmp_path_factory.mktemp("odd_run") / "log"
    ) as execution_summary, ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, odd_folder).toArrow(), query
            )
            for query in queries
        }
    return futures, execution_summary


@parametrize_queries(*SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data(odd_run, odd_folder, query):
    futures, _ = odd_run
    actual = futures[query].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(SQL_BY_QUERY[query], odd_folder))


def test_queries_use_no_cartesian_joins_or_python_udfs(odd_run):
    _, execution_summary = odd_run
    assert execution_summary.nodes("^FileScan")
    assert not execution_summary.nodes(
        "^(CartesianProduct|BroadcastNestedLoopJoin|(Batch|Arrow)EvalPython)"
    )


@parametrize_queries(
    loading.load_process_groups,
    loading.load_holidays,
    loading.merge_segment_release,
    jobs.correct_candidate_profiles,
    jobs.correct_tilegroup_range,
    stages.adaptive_moving_average,
    stages.localize_observations,
)
def test_matches_sql_on_sample_data(spark, sample_folder, query):
    assert (
        assert_matches_sql(
            query(spark, sample_folder), SQL_BY_QUERY[query], sample_folder
        )
        > 0
    )


@parametrize_queries(
    jobs.correct_tilegroup_range,
    outcomes.observation_funnel,
    profiles.rebuild_profiles,
    streams.stream_profile_deviations,
)
def test_matches_sql_without_broadcast_joins(spark, odd_folder, no_broadcasts, query):
    assert_matches_sql(query(spark, odd_folder), SQL_BY_QUERY[query], odd_folder)


@parametrize_queries(stages.flag_dilation_merge, loading.load_road_segments)
def test_matches_sql_without_ansi_mode_and_adaptive_execution(spark, odd_folder, query):
    with setting("spark.sql.ansi.enabled", "false"), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        assert_matches_sql(query(spark, odd_folder), SQL_BY_QUERY[query], odd_folder)


@parametrize_queries(
    models.cluster_profile_shapes,
    models.low_rank_anomaly_scores,
    models.similar_donor_segments,
    models.learn_faulty_bins,
    models.learn_replacement_speeds,
)
def test_models_handle_empty_input(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_variability_screen_pushes_down_weekday_filter_and_prunes_columns(
    spark, odd_folder
):
    plan = get_query_plan(stages.variability_screen(spark, odd_folder))
    assert "GreaterThanOrEqual(binid,96), LessThan(binid,576)" in plan
    assert (
        "ReadSchema: struct<tilegroup:bigint,segmentid:bigint,binid:int,mph:int>"
        in plan
    )


@parametrize_queries(
    stages.localize_observations,
    stages.exclude_holidays_of_years,
    stages.trim_high_observations,
)
def test_small_lookup_join_does_not_shuffle_observations(spark, odd_folder, query):
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(query(spark, odd_folder))
    shuffled_columns = "".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert "SortMergeJoin" not in plan and "kph" not in shuffled_columns
