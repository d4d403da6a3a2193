"""Test time zone conversion, holiday filtering, outlier trimming and aggregation of observations into week bins."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from speedmend.functions import clock, week
from speedmend.operators import trimming
from speedmend.operators.holidays import drop_holidays, build_holiday_calendar
from speedmend.operators.summaries import compute_harmonic_sums, build_observed_profiles
from speedmend.sources import schemas
from tests.frames import (
    make_df,
    to_epoch_minute,
    network,
    observed,
    collect_sorted,
    values,
)

OBSERVATIONS_SCHEMA = "segid bigint, minute int"


@pytest.mark.parametrize(
    ("zone", "utc", "local", "binid", "weekday", "dws"),
    [
        ("America/New_York", "2024-03-10 06:59", "2024-03-10 01:59", 7, "7", "weekend"),
        (
            "America/New_York",
            "2024-03-10 07:00",
            "2024-03-10 03:00",
            12,
            "7",
            "weekend",
        ),
        ("Europe/Berlin", "2023-10-29 00:30", "2023-10-29 02:30", 10, "7", "weekend"),
        ("Europe/Berlin", "2023-10-29 01:30", "2023-10-29 02:30", 10, "7", "weekend"),
        ("Asia/Kathmandu", "2024-01-06 18:14", "2024-01-06 23:59", 671, "6", "weekend"),
        ("Asia/Kathmandu", "2024-01-06 18:15", "2024-01-07 00:00", 0, "7", "weekend"),
        ("Europe/London", "2043-07-05 23:00", "2043-07-06 00:00", 96, "1", "weekday"),
        ("UTC", "1969-12-31 23:59", "1969-12-31 23:59", 383, "3", "weekday"),
    ],
)
def test_local_time_and_bin(zone, utc, local, binid, weekday, dws):
    localized_df = network(zone).localize(observed([50], at=utc))
    result_df = localized_df.withColumns(
        week.calendar_columns()
        | {"time": clock.seconds_to_timestamp_ntz(F.col("local_seconds"))}
    )
    expected_time = datetime.fromisoformat(local)
    assert collect_sorted(
        result_df, "time", "local_date", "binid", "weekday", "dws"
    ) == [(expected_time, expected_time.date(), binid, weekday, dws)]


def test_localize_applies_correct_offsets_across_many_time_zones():
    zones = [f"Etc/GMT{hours:+d}" for hours in range(-14, 13)]
    zones += [
        f"Europe/{city}"
        for city in (
            "Athens",
            "Dublin",
            "Lisbon",
            "Oslo",
            "Paris",
            "Rome",
            "Sofia",
            "Zurich",
        )
    ]
    minute = to_epoch_minute("2024-07-01 12:00")
    localized_df = network(*zones).localize(
        make_df(
            OBSERVATIONS_SCHEMA, [(segid, minute) for segid in range(1, len(zones) + 1)]
        )
    )
    offsets = {
        zone: datetime.fromtimestamp(60 * minute, ZoneInfo(zone))
        .utcoffset()
        .total_seconds()
        for zone in zones
    }
    assert (
        dict(
            collect_sorted(
                localized_df, "time_zone_info", "local_seconds - 60 * minute"
            )
        )
        == offsets
    )


def test_localize_requires_exact_zone_name_and_non_null_minute():
    road_network = network(
        "Europe/Berlin",
        "europe/berlin",
        " Europe/Berlin",
        "IST",
        "+01:00",
        "Zone/Unassigned",
        None,
    )
    observations_df = make_df(
        OBSERVATIONS_SCHEMA,
        [*[(segid, 0) for segid in range(1, 10)], (1, None), (None, 0)],
    )
    assert collect_sorted(
        road_network.localize(observations_df), "segid", "minute"
    ) == [(1, 0)]


def test_holiday_calendar_deduplicates_dates_and_drops_invalid_rows():
    valid_rows = [
        (1, 1, "2024-01-01"),
        (2, 1, "2024-01-01 00:00:00.000"),
        (1, 1, "2023-12-25"),
    ]
    invalid_rows = [
        (None, 1, "2024-02-01"),
        (1, None, "2024-02-02"),
        (1, 1, "2024-02-30"),
        (1, 1, "2024-2-3"),
        (1, 1, None),
    ]
    holidays_df = make_df(schemas.HOLIDAYS, valid_rows + invalid_rows)
    assert collect_sorted(build_holiday_calendar(holidays_df)) == [
        (1, date(2023, 12, 25)),
        (1, date(2024, 1, 1)),
    ]
    assert collect_sorted(build_holiday_calendar(holidays_df, ["2023"])) == [
        (1, date(2023, 12, 25))
    ]


def test_drop_holidays_matches_on_local_date_and_region():
    minutes = [
        to_epoch_minute(utc)
        for utc in (
            "2024-01-01 04:59",
            "2024-01-01 05:00",
            "2024-01-02 04:59",
            "2024-01-02 05:00",
        )
    ]
    observations_df = make_df(
        OBSERVATIONS_SCHEMA, [(segid, minute) for segid in (1, 2) for minute in minutes]
    )
    calendar_df = build_holiday_calendar(
        make_df(schemas.HOLIDAYS, [(1, 1, "2024-01-01")])
    )
    non_holiday_df = drop_holidays(
        network("America/New_York", "America/New_York").localize(observations_df),
        calendar_df,
    )
    assert collect_sorted(non_holiday_df, "segid", "minute") == [
        (1, minutes[0]),
        (1, minutes[3]),
        *[(2, minute) for minute in minutes],
    ]


@pytest.mark.parametrize(
    ("speeds", "kept"),
    [
        pytest.param(
            [40] * 20 + [50, 51, -1, None],
            [-1, *[40] * 20, 50],
            id="exactly on the limit stays",
        ),
        pytest.param([0] * 20 + [30], [], id="zero reference speed"),
        pytest.param([200], [200], id="a single observation"),
    ],
)
def test_trim_high_outliers(speeds, kept):
    assert values(trimming.trim_high_outliers(observed(speeds)), "kph") == kept


def test_iterative_trim_removes_masked_outliers():
    result_df = trimming.trim_iteratively(observed([40] * 16 + [60, 60, 100, 100, 0]))
    assert collect_sorted(
        result_df, "observations", "kept", "rounds", "first_p85", "final_p85", "max_kph"
    ) == [(20, 16, 2, 60, 40, 40)]


def test_harmonic_sums_are_finite_for_zero_speed():
    [(cnts, speed)] = collect_sorted(
        compute_harmonic_sums(network("UTC").localize(observed([100, 0, None]))),
        "cnts",
        "speed",
    )
    assert (cnts, speed) == (2, pytest.approx(1 / 62.2371 + 10))


def test_observed_profile_reports_harmonic_mean_and_week_count():
    two_tuesdays_df = observed([30, 0]).union(observed([60, 60], at="2024-01-09 12:14"))
    [profile_row] = collect_sorted(
        build_observed_profiles(network("UTC").localize(two_tuesdays_df))
    )
    assert profile_row == pytest.approx(
        (1, 1, 240, 45 * 0.621371, 3, 300**0.5 * 0.621371, 2)
    )
