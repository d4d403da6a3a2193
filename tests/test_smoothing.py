"""Test the adaptive moving average against a brute-force search over all radii."""

from random import Random

import numpy as np
import pytest

from speedmend.operators.smoothing import compute_adaptive_speeds, with_adaptive_speed
from speedmend.settings import SmoothingWindow
from tests.frames import make_df, collect_sorted

SUMS_SCHEMA = "tilegroup bigint, segid bigint, binid int, cnts bigint, speed double"


def approx_smoothing_result(
    radius: int, window_cnts: int, speed_sm: float | None
) -> tuple:
    return radius, window_cnts, speed_sm and pytest.approx(speed_sm, rel=1e-12)


@pytest.mark.parametrize(
    ("bins", "first_bins_window"),
    [
        pytest.param(
            {100: (24, 0.5), 101: (9, 9)}, (0, 24, 48), id="enough in the bin itself"
        ),
        pytest.param(
            {100: (1, 1), 98: (23, 1), 102: (6, 1), 103: (9, 9)},
            (2, 30, 10),
            id="both sides in full",
        ),
        pytest.param(
            {100: (1, 1), 144: (3, 1), 145: (99, 1)}, (44, 4, 2), id="never enough"
        ),
        pytest.param({0: (2, 1), 671: (99, 1)}, (44, 2, 2), id="no wrap at the start"),
        pytest.param({671: (2, 1), 0: (99, 1)}, (44, 2, 2), id="no wrap at the end"),
        pytest.param(
            {100: (99, -1), 101: (99, 0), 103: (30, 2)},
            (3, 30, 15),
            id="only positive paces count",
        ),
        pytest.param(
            {100: (99, -1), 101: (5, None)}, (44, 0, None), id="nothing contributes"
        ),
        pytest.param(
            {600: (30, 0.3), 1: (10**13, 3e11 + 0.1)},
            (0, 30, 100),
            id="after an enormously busy bin",
        ),
    ],
)
def test_with_adaptive_speed(bins, first_bins_window):
    smoothed_df = with_adaptive_speed(
        make_df(SUMS_SCHEMA, [(1, 1, binid, *sums) for binid, sums in bins.items()])
    )
    [actual] = collect_sorted(
        smoothed_df.where(f"binid = {next(iter(bins))}"),
        "radius",
        "window_cnts",
        "speed_sm",
    )
    assert actual == approx_smoothing_result(*first_bins_window)


@pytest.mark.parametrize("leave_out_own", [False, True])
def test_adaptive_speeds_match_brute_force_on_random_data(leave_out_own):
    rng = Random(5)
    sums = [
        (1, size, binid, rng.choice([1, 1, 2, 5, 30]), rng.uniform(-0.1, 1))
        for size in (1, 3, 20, 150, 672)
        for binid in rng.sample(range(672), size)
    ]
    windows = [
        SmoothingWindow(),
        SmoothingWindow(1, 0),
        SmoothingWindow(48, 7),
        SmoothingWindow(500, 700),
    ]
    smoothed_rows = compute_adaptive_speeds(
        make_df(SUMS_SCHEMA, sums).repartition(3), windows, leave_out_own=leave_out_own
    ).collect()
    assert len(smoothed_rows) == len(sums) * len(windows)
    _, segids, binids, counts, paces = np.array(sums).T
    for row in smoothed_rows:
        distances = np.abs(binids - row.binid).astype(int)
        valid_mask = (segids == row.segid) & (paces > 0) & (distances >= leave_out_own)
        cumulative_counts = np.bincount(
            distances[valid_mask], counts[valid_mask], row.max_radius + 1
        ).cumsum()
        radius = min(np.searchsorted(cumulative_counts, row.min_points), row.max_radius)
        speed = (
            cumulative_counts[radius] / paces[valid_mask & (distances <= radius)].sum()
            if cumulative_counts[radius]
            else None
        )
        assert (row.radius, row.window_cnts, row.speed_sm) == approx_smoothing_result(
            radius, cumulative_counts[radius], speed
        )


def test_smoothing_window_requires_positive_min_points():
    with pytest.raises(ValueError, match="min_points"):
        SmoothingWindow(min_points=0)
