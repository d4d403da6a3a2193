"""Test correction rules, peers, blending and the final merge against hand-computed bin values."""

from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame

from speedmend.operators.finalizing import apply_changes, build_changes_lookup
from speedmend.operators.weeks import fill_gaps, pack_weeks, unpack_weeks
from tests.frames import by_bin, make_df, make_profile, collect_sorted

CORRECTIONS_SCHEMA = (
    "tilegroup bigint, segid bigint, binid int, merged_speed double, flags int"
)


@dataclass
class ProfileBin:
    """A profile bin and its observation statistics, with a reference speed of 40 mph."""

    binid: int = 100
    speedmph: int | None = 40
    stdev: float | None = 1.0
    cnts: int = 50
    observed_mph: float = 32.0
    segid: int = 1
    tilegroup: int = 1
    limz: float | None = 40.0


def test_apply_changes_rounds_half_away_from_zero_and_preserves_other_rows():
    corrections = [
        (0, 30.5, 1),
        (1, 30.4999999999, 4),
        (2, -2.5, 2),
        (3, None, 3),
        (4, 99.0, 0),
        (5, 20.0, 4),
        (6, 9.0, 1),
    ]
    changes_lookup = build_changes_lookup(
        make_df(CORRECTIONS_SCHEMA, [(1, 1, *row) for row in corrections])
    )
    profiles_df = make_profile(
        dict.fromkeys([0, 1, 2, 3, 4, 700], 50) | {5: None}
    ).union(make_profile({0: 50}, tilegroup=2))
    final_df = apply_changes(profiles_df, changes_lookup)
    columns = ["tilegroup", "binid", "mph", "flags"]
    assert collect_sorted(final_df, *columns) == [
        (1, 0, 31, 1),
        (1, 1, 31, 4),
        (1, 2, -3, 2),
        (1, 3, 50, 3),
        (1, 4, 50, 0),
        (1, 5, 20, 4),
        (1, 700, 50, 0),
        (2, 0, 50, 0),
    ]
    assert collect_sorted(
        apply_changes(final_df, changes_lookup), *columns
    ) == collect_sorted(final_df, *columns)


def test_pack_and_unpack_weeks_round_trip_non_null_speeds():
    packed_df = pack_weeks(make_profile({671: -1, 0: 0, 300: None, 5: 55, 672: 60}))
    assert collect_sorted(packed_df, "size(speeds)", "known_bins", "total_points") == [
        (672, 3, 0)
    ]
    assert collect_sorted(unpack_weeks(packed_df), "binid", "mph") == [
        (0, 0),
        (5, 55),
        (671, -1),
    ]


def test_fill_gaps_interpolates_and_extends_boundary_values():
    filled_df = fill_gaps(make_profile({1: 10, 2: None, 4: 40, 700: 99}))
    assert by_bin(filled_df, "mph") == [10, 10, 20, 30, *[40] * 668]
    assert by_bin(filled_df, "origin") == [
        "extended",
        "stored",
        *["interpolated"] * 2,
        "stored",
        *["extended"] * 667,
    ]
