"""Test sketch estimates and stratified samples against exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from speedmend.keys import BIN, SEGMENT
from speedmend.queries import audits, outcomes
from speedmend.reports import sketches
from speedmend.reports.flags import stratified_sample
from tests.frames import collect_sorted
from tests.oracle import query_to_pandas


def assert_rank_within(
    speeds: pd.Series, value: float, quantile: float, tolerance: float
) -> None:
    assert (speeds < value).mean() <= quantile + tolerance
    assert (speeds <= value).mean() >= quantile - tolerance


def test_percentiles_from_stored_sketches_are_within_rank_tolerance(spark, odd_folder):
    keys = ["frc", "dws", "local_hour"]
    actual = (
        audits.approx_speed_distributions(spark, odd_folder)
        .fillna({"frc": -1})
        .toPandas()
        .set_index(keys)
    )
    speeds_sql = "SELECT coalesce(frc, -1) AS frc, dws, epoch // 4 AS local_hour, kph FROM localized WHERE kph > 0"
    groups = query_to_pandas(speeds_sql, odd_folder).groupby(keys).kph
    assert len(actual) == len(groups)
    for group_key, speeds in groups:
        observation_count, *percentiles = actual.loc[group_key]
        assert observation_count == len(speeds) and percentiles == sorted(percentiles)
        for value, quantile in zip(percentiles, (0.15, 0.5, 0.85)):
            assert_rank_within(speeds, value, quantile, 0.02)


def test_speed_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    row_count = 300_000
    localized_df = spark.range(1, row_count + 1).selectExpr(
        "int(id) AS kph",
        "1 AS frc",
        "0 AS binid",
        "date_from_unix_date(int(id div 2000)) AS delivery_date",
    )
    sketches_df = sketches.build_monthly_speed_sketches(localized_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 32_000
    [estimates] = collect_sorted(
        sketches.estimate_speed_percentiles(sketches_df),
        "p15_kph",
        "p50_kph",
        "p85_kph",
    )
    np.testing.assert_allclose(
        np.array(estimates) / row_count, [0.15, 0.5, 0.85], atol=0.02
    )


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_network_coverage_approximates_exact_distinct_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_sql = """
        SELECT tilegroup, utc_month, count(*) AS observations, count(DISTINCT (tilegroup, segid)) AS segments,
            count(DISTINCT (tilegroup, segid, floor(minute / 15))) AS quarter_hours
        FROM (SELECT *, date_trunc('month', epoch_ms(minute::BIGINT * 60000))::DATE AS utc_month FROM observations)
        WHERE segid IS NOT NULL AND minute IS NOT NULL GROUP BY CUBE (tilegroup, utc_month)
    """
    actual = audits.approx_network_coverage(spark, folder).toArrow().to_pandas()
    joined = actual.merge(
        query_to_pandas(exact_sql, folder),
        "outer",
        ["tilegroup", "utc_month"],
        suffixes=("", "_exact"),
    )
    assert (joined.observations == joined.observations_exact).all()
    for column in ("segments", "quarter_hours"):
        np.testing.assert_allclose(joined[column], joined[f"{column}_exact"], rtol=0.05)


def test_network_coverage_ignores_duplicate_rows(spark):
    unique_df = spark.range(100_000).selectExpr(
        "id % 2 AS tilegroup", "id AS segid", "int(id) AS minute"
    )
    columns = ["tilegroup", "utc_month", "segments", "quarter_hours"]
    duplicated_df = unique_df.union(unique_df.where("segid % 3 = 0")).repartition(5)
    assert collect_sorted(
        sketches.estimate_network_coverage(duplicated_df), *columns
    ) == collect_sorted(sketches.estimate_network_coverage(unique_df), *columns)


def test_sample_draws_uniformly_from_every_stratum(spark, odd_folder):
    strata_columns = ["country_code", "flags"]
    population = (
        query_to_pandas("FROM corrections", odd_folder)
        .fillna({"country_code": "none"})
        .groupby(strata_columns)
    )
    sample = (
        outcomes.sample_bins_for_review(spark, odd_folder)
        .fillna("none")
        .toPandas()
        .groupby(strata_columns)
    )
    assert sample.groups.keys() == population.groups.keys()
    for stratum, rows in population:
        sampled_rows = sample.get_group(stratum)
        assert sorted(sampled_rows.draw_no) == list(range(1, min(100, len(rows)) + 1))
        assert set(sampled_rows.stratum_rows) == {len(rows)}
        joined = sampled_rows.merge(rows, on=BIN, validate="one_to_one")
        assert len(joined) == len(sampled_rows)
        np.testing.assert_allclose(joined.merged_speed_x, joined.merged_speed_y)
        for sort_keys in [BIN, ["binid", *SEGMENT]] if len(rows) > 100 else []:
            assert (
                25
                <= len(
                    rows.sort_values(sort_keys)
                    .head(len(rows) // 2)
                    .merge(sampled_rows, on=BIN)
                )
                <= 75
            )


def test_sample_is_independent_of_partitioning_and_row_order(spark):
    corrections_df = spark.range(2000).selectExpr(
        "1 AS tilegroup",
        "id div 672 AS segid",
        "id % 672 AS binid",
        "'XA' AS country_code",
        "id % 2 AS flags",
        "50 AS profile_speed",
        "50D AS merged_speed",
    )
    reordered_df = corrections_df.repartition(3).sortWithinPartitions(F.desc("binid"))
    assert collect_sorted(stratified_sample(corrections_df)) == collect_sorted(
        stratified_sample(reordered_df)
    )
