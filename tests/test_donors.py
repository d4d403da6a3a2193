"""Test the nearest-neighbor search for donor segments against a brute-force search."""

import numpy as np
import pandas as pd
import pytest

from speedmend.keys import SEGMENT
from speedmend.models.donors import DonorSearch, nearest_donors
from speedmend.queries.models import similar_donor_segments
from tests.frames import make_df, collect_sorted
from tests.oracle import compute_hourly_means, query_to_pandas

VECTORS_SCHEMA = "tilegroup bigint, segid bigint, suspect boolean, vector array<double>"


def validate_and_score_neighbors(
    neighbors_pdf: pd.DataFrame,
    vectors: dict[tuple, np.ndarray],
    query_segments: set,
    max_distance_ratio: float,
) -> float:
    """Validate neighbors and return the fraction within `max_distance_ratio` times the optimal distance for their rank."""
    neighbors_by_query = dict(list(neighbors_pdf.sort_values("place").groupby(SEGMENT)))
    assert neighbors_by_query.keys() == query_segments & vectors.keys()
    within_tolerance = []
    for query_segment, neighbors in neighbors_by_query.items():
        eligible_donors = [
            donor
            for donor in vectors.keys() - query_segments
            if donor[1] != query_segment[1]
        ]
        distances = {
            donor: np.linalg.norm(vectors[donor] - vectors[query_segment])
            for donor in eligible_donors
        }
        donors = list(zip(neighbors.donor_tilegroup, neighbors.donor_segid))
        assert list(neighbors.place) == [1, 2, 3, 4, 5]
        assert donors == sorted(
            set(donors), key=lambda donor: (round(distances[donor], 9), donor)
        )
        np.testing.assert_allclose(
            neighbors.distance, [distances[donor] for donor in donors], atol=1e-9
        )
        within_tolerance.extend(
            neighbors.distance
            <= max_distance_ratio * np.sort(list(distances.values()))[:5] + 1e-9
        )
    return np.mean(within_tolerance)


def test_finds_exact_nearest_donors_in_small_network(spark, odd_folder):
    means = compute_hourly_means(
        odd_folder, "binid % 96 // 4 + 24 * (binid BETWEEN 96 AND 575)::INT", 48
    )
    query_segments = set(
        query_to_pandas("FROM candidates", odd_folder).itertuples(
            index=False, name=None
        )
    )
    neighbors_pdf = similar_donor_segments(spark, odd_folder).toPandas()
    assert (
        validate_and_score_neighbors(
            neighbors_pdf,
            dict(zip(means.index, means.to_numpy())),
            query_segments,
            1 + 1e-9,
        )
        == 1
    )


def test_search_stays_accurate_with_multilevel_cell_splits_and_duplicate_vectors():
    rng = np.random.default_rng(3)
    hours = np.arange(48)
    points = rng.uniform(20, 70, (1500, 1)) + rng.uniform(0, 9, (1500, 1)) * np.sin(
        hours
    )
    points += rng.normal(0, 0.5, points.shape)
    points[1000:] = points[1000]
    vectors = {(segid % 3, segid // 2): point for segid, point in enumerate(points)}
    query_segments = set(list(vectors)[::7])
    vectors_df = make_df(
        VECTORS_SCHEMA,
        [
            (*segment, segment in query_segments, point)
            for segment, point in vectors.items()
        ],
    )
    neighbors_pdf = nearest_donors(
        vectors_df, DonorSearch(cell_size=32, fanout=6)
    ).toPandas()
    assert (
        validate_and_score_neighbors(neighbors_pdf, vectors, query_segments, 1.2)
        >= 0.98
    )


def test_returns_all_donors_with_different_segid_when_fewer_than_requested():
    vectors_df = make_df(
        VECTORS_SCHEMA,
        [
            (1, 1, True, [0.0]),
            (2, 1, False, [0.0]),
            (2, 3, False, [4.0]),
            (1, 4, False, [-4.0]),
        ],
    )
    assert collect_sorted(nearest_donors(vectors_df)) == [
        (1, 1, 1, 1, 4, 4.0),
        (1, 1, 2, 2, 3, 4.0),
    ]


def test_search_config_rejects_too_few_probes():
    with pytest.raises(ValueError, match="probes"):
        DonorSearch(donors=5, probes=2)
