"""Test that segment packing is lossless and that packed joins match regular joins."""

import pytest
from pyspark.sql import DataFrame

from speedmend.keys import BIN
from speedmend.operators.packing import repartition_by_segment, join_bins
from tests.frames import make_df, collect_sorted


@pytest.fixture
def side() -> DataFrame:
    """Return edge-case rows with nulls, zeros, extreme values, duplicate bins and null keys."""
    return make_df(
        "tilegroup bigint, segid bigint, binid int, mph int, cnts bigint, stdev double, name string, sound boolean",
        [
            (1, 1, 671, 2**31 - 1, -(2**63), float("inf"), "", False),
            (1, 1, 0, 0, 0, 0.0, "0", True),
            (1, 1, 256, -(2**31), 2**63 - 1, -1.5, "é", None),
            (1, 1, 0, None, None, None, None, None),
            (1, 1, 0, None, None, None, None, None),
            (1, 1, -1, -1, 255),
            (1, 1, None, 128, -129),
            (1, None, 0, 127),
            (2, 1, 5, 256),
        ],
    )


def test_packing_round_trip_preserves_schema_and_rows(side):
    assert repartition_by_segment(side).dtypes == side.dtypes
    assert collect_sorted(
        repartition_by_segment(side.repartition(3))
    ) == collect_sorted(side)


@pytest.mark.parametrize(
    ("how", "tasks"), [("inner", None), ("left", None), ("left", 3)]
)
def test_packed_join_matches_regular_join(side, how, tasks):
    keys = [(1, 1, binid) for binid in (-1, 0, 0, 5, 256, 671, None)] + [
        (1, None, 0),
        (2, 1, 5),
        (3, 1, 0),
    ]
    left_df = make_df("tilegroup bigint, segid bigint, binid int", keys)
    assert collect_sorted(join_bins(left_df, side, how, tasks)) == collect_sorted(
        left_df.join(side, BIN, how)
    )
