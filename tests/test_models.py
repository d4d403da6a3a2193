"""Test models against brute-force implementations and evaluate trained models on held-out data."""

from datetime import date
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from speedmend.keys import BIN, SEGMENT
from speedmend.models.daily_curves import fit_curves
from speedmend.models.despiking import despike
from speedmend.models.faulty_bins import score_bins
from speedmend.models.median_polish import find_median_polish_outliers
from speedmend.models.shapes import cluster_shapes, pca_reconstruction_error
from speedmend.queries import models
from speedmend.queries.shared_sql import with_stages
from speedmend.queries.tuning_sql import LATEST_REVIEWS
from speedmend.sources.tables import Tables
from tests.frames import make_profile, collect_sorted, values
from tests.oracle import (
    assert_matches_sql,
    assert_same_rows,
    compute_hourly_means,
    query_to_pandas,
)

REGULAR_TRAFFIC_SQL = "SELECT *, local_date < '2024-03-03' AS is_training FROM localized WHERE kph > 0 AND NOT on_holiday"


def assert_rows(result_df, expected: list[tuple]) -> None:
    actual = result_df.toArrow()
    assert expected
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            [dict(zip(result_df.columns, row)) for row in expected], actual.schema
        ),
    )


def compute_normalized_profiles(
    folder: str, index_expr: str, length: int
) -> pd.DataFrame:
    vectors = compute_hourly_means(folder, index_expr, length)
    return vectors.div(vectors.mean(axis=1), axis=0)


def find_spike_indices(speeds: list[float]) -> list[int]:
    p85 = np.quantile(speeds, 0.85)
    return [index for index, speed in enumerate(speeds) if round(speed / p85, 9) > 1.25]


def test_despiking_matches_python_reference(spark, odd_folder):
    valid_bins = query_to_pandas(
        "FROM profiles WHERE binid BETWEEN 0 AND 671 AND mph > 0", odd_folder
    )
    expected = []
    for segment, bins in valid_bins.sort_values("binid").groupby(SEGMENT):
        speeds, history = bins.mph.astype(float).tolist(), []
        while len(history) < 20 and (spikes := find_spike_indices(speeds)):
            history.append(spikes)
            speeds = [
                fmean(speeds[max(i - 3, 0) : i + 4]) if i in spikes else speed
                for i, speed in enumerate(speeds)
            ]
        convergence = (len(history), not find_spike_indices(speeds))
        for index, row in enumerate(bins.itertuples()):
            if replacement_count := sum(index in spikes for spikes in history):
                expected.append(
                    (
                        *segment,
                        row.binid,
                        row.mph,
                        speeds[index],
                        replacement_count,
                        *convergence,
                    )
                )
    assert_rows(models.despike_until_stable(spark, odd_folder), expected)


def test_despiking_reports_non_convergence_after_max_rounds():
    plateau_df = make_profile(
        dict.fromkeys(range(672), 30) | dict.fromkeys(range(300, 340), 90)
    )
    assert set(
        collect_sorted(despike(plateau_df, max_rounds=2), "rounds", "settled")
    ) == {(2, False)}


def test_median_polish_matches_pandas(spark, odd_folder):
    cells = query_to_pandas(
        "FROM profiles WHERE binid BETWEEN 96 AND 575 AND mph IS NOT NULL", odd_folder
    )
    cells = cells.assign(
        residual=cells.mph.astype(float), slot=cells.binid % 96, day=cells.binid // 96
    )
    for effect in ["slot", "day"] * 10:
        cells["residual"] -= cells.groupby([*SEGMENT, effect]).residual.transform(
            "median"
        )
    outliers = cells[cells.residual.abs() > 10].assign(
        fitted=cells.mph - cells.residual
    )
    expected = list(
        outliers[[*BIN, "mph", "fitted", "residual"]].itertuples(index=False)
    )
    assert_rows(models.day_slot_median_polish(spark, odd_folder), expected)


def test_median_polish_flags_isolated_outlier_but_not_daily_rush_hour():
    speeds_by_bin = {binid: 20 if binid % 96 == 32 else 50 for binid in range(672)} | {
        200: 75
    }
    assert collect_sorted(find_median_polish_outliers(make_profile(speeds_by_bin))) == [
        (1, 1, 200, 75, 50.0, 25.0)
    ]


def test_daily_curves_match_least_squares_on_unaggregated_observations(
    spark, odd_folder
):
    def build_design_matrix(slots: np.ndarray) -> np.ndarray:
        fourier_terms = [
            trig_fn(2 * np.pi * k * slots / 96)
            for k in range(1, 5)
            for trig_fn in (np.sin, np.cos)
        ]
        return np.column_stack([np.ones(len(slots)), *fourier_terms])

    expected = []
    for curve_key, group in query_to_pandas(REGULAR_TRAFFIC_SQL, odd_folder).groupby(
        [*SEGMENT, "dws"]
    ):
        if (group.epoch // 4).nunique() >= 20:
            fitted = (
                build_design_matrix(np.arange(96))
                @ np.linalg.lstsq(build_design_matrix(group.epoch.to_numpy()), group.v)[
                    0
                ]
            )
            expected += [
                (*curve_key, slot, len(group), mph) for slot, mph in enumerate(fitted)
            ]
    assert_rows(models.fit_daily_curves(spark, odd_folder), expected)


def test_fit_curves_rejects_fewer_hours_than_terms():
    with pytest.raises(ValueError, match="hours"):
        fit_curves(make_profile({}), harmonics=4, min_hours=8)


def test_low_rank_scores_match_numpy_svd(spark, odd_folder):
    shapes = compute_normalized_profiles(odd_folder, "binid // 4", 168)
    centred = (shapes - shapes.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False)[2][:4]
    actual = (
        models.low_rank_anomaly_scores(spark, odd_folder)
        .toPandas()
        .set_index(SEGMENT)
        .sort_index()
    )
    assert actual.index.equals(shapes.index)
    np.testing.assert_allclose(
        actual.deviation, np.linalg.norm(centred, axis=1), atol=1e-6
    )
    np.testing.assert_allclose(
        actual.score,
        np.linalg.norm(centred - centred @ components.T @ components, axis=1),
        atol=1e-6,
    )


def test_scaled_profiles_share_cluster_and_have_zero_anomaly_score():
    slow_df, fast_df = (
        make_profile({binid: scale * (20 + binid % 7) for binid in range(672)}, scale)
        for scale in (1, 2)
    )
    assert (
        collect_sorted(
            pca_reconstruction_error(slow_df.union(fast_df)), "deviation", "score"
        )
        == [(0, 0)] * 2
    )
    assert (
        collect_sorted(
            cluster_shapes(slow_df.union(fast_df)), "cluster_size", "round(distance, 9)"
        )
        == [(2, 0)] * 2
    )


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_clusters_are_compact_and_stable(spark, request, tables):
    folder = request.getfixturevalue(tables)
    shapes = compute_normalized_profiles(
        folder, "binid % 96 // 4 + 24 * (binid BETWEEN 96 AND 575)::INT", 48
    )
    actual = (
        models.cluster_profile_shapes(spark, folder)
        .toPandas()
        .set_index(SEGMENT)
        .sort_index()
    )
    assert (
        actual.index.equals(shapes.index)
        and len(actual) >= {"odd_folder": 20, "sample_folder": 100}[tables]
    )
    assert actual.cluster_id.between(0, 5).all()
    assert (
        actual.cluster_size == actual.groupby("cluster_id").cluster_id.transform("size")
    ).all()
    centroids = shapes.groupby(actual.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        shapes.to_numpy() - centroids.loc[actual.cluster_id].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum() / 2


def test_faulty_bin_classifier_meets_auc_threshold_on_held_out_data(
    spark, sample_folder
):
    held_out = (
        models.learn_faulty_bins(spark, sample_folder)
        .where("subset = 'test'")
        .toPandas()
    )
    positive_scores, negative_scores = (
        held_out.score[held_out.is_faulty == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


def test_every_bin_with_speed_gets_its_label_and_probability(spark, odd_folder):
    scored_df = models.learn_faulty_bins(spark, odd_folder)
    expected_sql = f"""
        SELECT tilegroup, segid, binid, is_faulty, true AS score,
            CASE WHEN is_faulty IS NULL THEN 'unlabeled' WHEN reviewed_at < '2024-05-13' THEN 'train' ELSE 'test' END
                AS subset
        FROM profiles LEFT JOIN ({LATEST_REVIEWS}) USING (tilegroup, segid, binid)
        WHERE binid BETWEEN 0 AND 671 AND mph IS NOT NULL
    """
    assert_matches_sql(
        scored_df.withColumn("score", F.col("score").between(0, 1)),
        with_stages(expected_sql),
        odd_folder,
    )


def test_held_out_labels_do_not_leak_into_scores(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    split_date = date(2024, 5, 13)
    reviews_df = tables.read("bin_reviews")
    flipped_df = reviews_df.withColumn(
        "is_faulty", F.expr(f"is_faulty = (date(reviewed_at) < '{split_date}')")
    )
    original_scores, flipped_scores = (
        values(
            score_bins(tables.profiles, tables.road_segments, labels_df, split_date),
            "score",
        )
        for labels_df in (reviews_df, flipped_df)
    )
    np.testing.assert_allclose(original_scores, flipped_scores, atol=1e-9)


def test_replacement_speeds_outperform_segment_mean_on_held_out_weeks(
    spark, sample_folder
):
    held_out = query_to_pandas(REGULAR_TRAFFIC_SQL, sample_folder).query(
        "not is_training"
    )
    joined = held_out.merge(
        models.learn_replacement_speeds(spark, sample_folder).toArrow().to_pandas(),
        on=BIN,
    )
    assert len(joined) >= 1000
    assert (joined.v - joined.predicted_mph).abs().mean() <= 0.9 * (
        joined.v - joined.baseline_mph
    ).abs().mean()


def test_replacement_speeds_cover_all_bins_of_every_training_segment(spark, odd_folder):
    expected = []
    for segment, group in (
        query_to_pandas(REGULAR_TRAFFIC_SQL, odd_folder)
        .query("is_training")
        .groupby(SEGMENT)
    ):
        counts, mean = np.bincount(group.binid, minlength=672), group.v.mean()
        expected += [
            (*segment, binid, count, mean, True) for binid, count in enumerate(counts)
        ]
    is_valid = F.expr("predicted_mph > 0 AND predicted_mph < double('inf')")
    assert_rows(
        models.learn_replacement_speeds(spark, odd_folder).withColumn(
            "predicted_mph", is_valid
        ),
        expected,
    )
