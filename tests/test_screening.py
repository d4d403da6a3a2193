"""Test the variability and ratio screens at and around their thresholds."""

import pytest

from speedmend.keys import SEGMENT
from speedmend.operators import screening
from speedmend.operators.lookup import Lookup
from speedmend.settings import ScreeningThresholds
from tests.frames import make_profile, collect_sorted, values

FLAT_WEEKLY_PROFILE = dict.fromkeys(range(672), 40)


@pytest.mark.parametrize(
    ("speeds", "variable"),
    [
        pytest.param({96: 30, 192: 40, 288: 50}, [], id="exactly on the limit"),
        pytest.param(
            {97: 29, 193: 40, 481: 51, 289: None}, [(1, 11.0, 3)], id="above the limit"
        ),
        pytest.param(
            {0: 5, 96: 40, 192: 40, 576: 90, 672: 90}, [], id="weekend and extra day"
        ),
        pytest.param({96: 90}, [], id="a single workday"),
    ],
)
def test_find_variable_slots(speeds, variable):
    assert (
        collect_sorted(
            screening.find_variable_slots(make_profile(speeds)),
            "epoch",
            "sd_mph",
            "day_count",
        )
        == variable
    )


def test_single_speed_is_flagged_as_variable_when_configured():
    candidates_df = screening.find_candidates(
        make_profile({96: 90}), ScreeningThresholds(lone_speed_is_variable=True)
    )
    assert collect_sorted(candidates_df, "by_variability", "by_ratio") == [
        (True, False)
    ]


@pytest.mark.parametrize(
    ("speeds", "spiky"),
    [
        pytest.param(FLAT_WEEKLY_PROFILE | {9: 50}, [], id="exactly on the limit"),
        pytest.param(
            FLAT_WEEKLY_PROFILE | {3: 51, 700: 60, 9: 60},
            [(40, 1.5, 9, 3)],
            id="the first of equal peaks",
        ),
        pytest.param(
            dict.fromkeys(range(50), 0) | {9: 60}, [], id="zero reference speed"
        ),
        pytest.param(
            dict.fromkeys(range(50), -4) | {9: -8},
            [(-4, 2, 9, 1)],
            id="negative reference speed",
        ),
        pytest.param({1: None}, [], id="no speeds"),
    ],
)
def test_find_spiky_segments(speeds, spiky):
    assert (
        collect_sorted(
            screening.find_spiky_segments(make_profile(speeds)),
            "thresh",
            "max_thresh",
            "peak_bin",
            "spike_bins",
        )
        == spiky
    )


def test_same_segid_is_screened_separately_per_tilegroup():
    profiles_df = make_profile({96: 20, 192: 20}, tilegroup=1).union(
        make_profile({96: 70, 192: 70}, tilegroup=2)
    )
    assert values(screening.screen_profiles(profiles_df), "suspect") == [False, False]


def test_extra_day_is_screened_but_excluded_from_correction_and_limz():
    profiles_df = make_profile(
        {0: 10, 1: 30, 2: None} | dict.fromkeys(range(672, 700), 50) | {700: 99}
    )
    candidate_bins_df = screening.get_candidate_bins(
        profiles_df, Lookup.of(screening.find_candidates(profiles_df), SEGMENT)
    )
    assert collect_sorted(candidate_bins_df, "binid", "speedmph", "limz") == [
        (0, 10, 27),
        (1, 30, 27),
        (2, None, 27),
    ]
