"""A small road network dataset covering data quality issues. All data, including corrupt lines, is synthetic."""

import math
from collections.abc import Iterator, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from speedmend.sources.schemas import TABLES
from tests.frames import Record, make_arrow_table, minute_to_date, to_epoch_minute

TILEGROUPS = (1, 37, 154, 155, 123456)
HOT_SEGMENT = (1, 100)
_MAX_INT32 = 2**31 - 1

# Segment IDs 100 and 102 each appear in two tilegroups.
_REGULAR_SEGMENTS = [(TILEGROUPS[segid % 5], segid) for segid in range(100, 130)] + [
    (37, 100),
    (1, 102),
]
_EDGE_CASE_PROFILES = {
    (1, 200): dict.fromkeys(range(672)),
    (1, 201): dict.fromkeys(range(672), 0) | {100: 90},
    (37, 202): dict.fromkeys(range(672), -8) | {5: -40, 6: 3},
    (37, 203): {300: 50},
    (154, 204): dict.fromkeys(range(672, 768), 40) | {700: 99},
    (154, 205): dict.fromkeys(range(672), 40) | {7: 50},
    (155, 206): dict.fromkeys(range(-1, 672), 40)
    | {0: _MAX_INT32, 1: -_MAX_INT32, 671: 80},
    (7, 207): dict.fromkeys(range(672), 30),
    (8, 208): dict.fromkeys(range(672), 30) | {200: 70},
}
_EDGE_CASE_SPEEDS = {
    (1, 201): [0],
    (37, 202): [-1, -1, -1, -5],
    (37, 203): [None],
    (155, 206): [*range(60, 80), _MAX_INT32, -_MAX_INT32],
    (9, 100): [50, 55],
    (1, 999): [50],
    (1, None): [50],
}
_REGIONS = [
    (1, "XA", "America/New_York"),
    (2, "XB", "Europe/Berlin"),
    (None, None, "Asia/Kathmandu"),
    (9, "xa ", "Australia/Lord_Howe"),
    (1, "XA", "Japan"),
    (2, "XB", "UTC"),
    (1, "XA", "America/St_Johns"),
    (2, "XC", "europe/berlin"),
    (2, "XC", "IST"),
    (2, "XC", None),
]
_PROCESS_GROUP_BY_SEGID = {121: 7, 122: 8, 123: 9, 124: None, 125: 4711}


def _get_baseline_mph(segid: int, binid: int) -> float:
    rush_hour_factor = (
        math.exp(-(((binid % 96 - 30 - 20 * (segid % 3)) / 8) ** 2))
        if 96 <= binid < 576
        else 0
    )
    return (25 + segid % 7 * 7) * (1 - 0.3 * rush_hour_factor)


def _generate_profiles(rng: Random, segments: list[tuple[int, int]]) -> Iterator[tuple]:
    for tilegroup, segid in segments:
        inject_errors, noise_start_bin = segid % 4 != 3, rng.randrange(600)
        for binid in range(768 if segid % 6 == 0 else 672):
            mph = _get_baseline_mph(segid, binid) + rng.gauss(0, 1)
            stddev = rng.choice([2.0, 3.5, 5.0, 10.0, None])
            if inject_errors and rng.random() < 0.02:
                mph *= rng.uniform(1.3, 3)
            if inject_errors and noise_start_bin <= binid < noise_start_bin + 60:
                stddev = rng.choice(
                    [4.0, 4.0, 12.0, 12.0, 20.0, 25.0, math.nan, math.inf, None, None]
                )
            if segid % 9 or rng.random() < 0.4:
                counts = [
                    rng.choice([-1, 0, 5, 20, 40, None]) if inject_errors else 20
                    for _ in range(2)
                ]
                speed = None if inject_errors and rng.random() < 0.02 else round(mph)
                yield tilegroup, segid, binid, speed, counts[0], stddev, counts[1]
    for segment, speeds in _EDGE_CASE_PROFILES.items():
        yield from (
            (*segment, binid, mph, None, 15.0 * (binid % 50 == 0), None)
            for binid, mph in speeds.items()
        )


def _generate_observation_burst(
    rng: Random, tilegroup: int, segid: int | None
) -> Iterator[tuple]:
    """Yield a few speed observations for a 15-minute window, occasionally simulating congestion."""
    start_minute = rng.randrange(
        to_epoch_minute("2023-10-15"), to_epoch_minute("2024-04-01")
    )
    congestion_factor = 0.25 if rng.random() < 0.1 else 1
    for _ in range(rng.randint(1, 6)):
        minute = start_minute + rng.randrange(15)
        delay_days = rng.choice(
            [0] * 10 + [1, 1, 2, 7, 8, -1] + [60, 365, 366] * (tilegroup in (1, 154))
        )
        if (tilegroup, segid) in _EDGE_CASE_SPEEDS:
            kph = rng.choice(_EDGE_CASE_SPEEDS[tilegroup, segid])
        else:
            typical_kph = round(
                _get_baseline_mph(segid, 0) * 1.6 * congestion_factor + rng.gauss(0, 3)
            )
            kph = rng.choice(
                [typical_kph] * 40
                + [2 * typical_kph, 2 * typical_kph, 3 * typical_kph, 0, -1, None]
            )
        reported_minute = rng.choice(
            [minute] * 200 + [None, minute + 1024 * 10080, minute - 1024 * 10080, -7]
        )
        yield from [
            (tilegroup, segid, reported_minute, kph, minute_to_date(minute, delay_days))
        ] * rng.choice([1] * 20 + [2])


def _generate_observations(rng: Random) -> Iterator[tuple]:
    for segment in [*_REGULAR_SEGMENTS, *_EDGE_CASE_SPEEDS]:
        for _ in range(2000 if segment == HOT_SEGMENT else rng.choice([8, 60, 300])):
            yield from _generate_observation_burst(rng, *segment)
    yield from [
        (*HOT_SEGMENT, to_epoch_minute("2024-02-01 08:00"), 60, date(2024, 2, 1))
    ] * 3000


def _generate_road_segments() -> Iterator[tuple]:
    for segid in [*range(100, 129), *range(200, 209), 300]:
        invalid_values = [None, 0.0, -1.0, math.nan, math.inf]
        length_factor, speed_factor, limit_factor = (
            invalid_values[(segid + offset) % 17] if (segid + offset) % 17 < 5 else 1
            for offset in (0, 8, 12)
        )
        row = (
            segid,
            segid // 4 if segid % 11 else None,
            length_factor and length_factor * segid / 200,
            speed_factor and speed_factor * _get_baseline_mph(segid, 0),
            4.0,
            segid % 4 or None,
            _PROCESS_GROUP_BY_SEGID.get(segid, segid % 7),
            limit_factor and limit_factor * 40.0,
            " Süd\t" if segid % 2 else "north",
        )
        yield from [row] * (1 if segid % 5 else 3)


def _generate_holidays() -> Iterator[tuple]:
    yield from [
        (1, 1, "2023-12-25"),
        (2, 1, "2023-12-25"),
        (1, 1, "2024-01-01"),
        (1, 1, "2024-01-01"),
    ]
    yield from ((3, 2, f"2024-03-{day} 00:00:00.000") for day in range(10, 20))
    yield from [
        (None, 1, "2024-02-01"),
        (1, None, "2024-02-02"),
        (1, 1, None),
        (1, 77, "2024-02-03"),
    ]
    yield from (
        (1, 2, date_str)
        for date_str in [
            "",
            "2024-02-30",
            "2024-2-4",
            " 2024-02-05",
            "06.02.2024",
            "2023-11-01x",
        ]
    )


def _generate_reviews(rng: Random) -> Iterator[tuple]:
    for review_id in range(1500):
        reviewed_at = datetime(2024, 5, 10) + timedelta(days=rng.randrange(6))
        verdict = rng.choice([True, False, False, None])
        yield review_id, *rng.choice(_REGULAR_SEGMENTS[:12]), rng.randrange(
            0, 800, 3
        ), verdict, reviewed_at


def _to_tsv_rows(*lines: str | None) -> list[tuple]:
    """Build (line number, file name, text) rows, replacing each '|' with a tab."""
    return [
        (line_number, f"file_{line_number % 2}", line and line.replace("|", "\t"))
        for line_number, line in enumerate(lines)
    ]


def tables() -> dict[str, list[Record]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = Random(7)
    remapped_segments = [
        (154 if segid % 3 == 0 else tilegroup, segid)
        for tilegroup, segid in _REGULAR_SEGMENTS[:10]
    ]
    region_columns = ["pg_id", "holiday_region_id", "country_code", "time_zone_info"]
    return {
        "weekly_profiles": list(_generate_profiles(rng, _REGULAR_SEGMENTS)),
        "previous_profiles": list(
            _generate_profiles(rng, [*remapped_segments, (155, 100), (1, 150)])
        ),
        "speed_observations": list(_generate_observations(rng)),
        "road_segments": list(_generate_road_segments()),
        "process_groups": [
            dict(zip(region_columns, (pg_id, *region)))
            for pg_id, region in enumerate(_REGIONS)
        ],
        "holidays": list(_generate_holidays()),
        "bin_reviews": list(_generate_reviews(rng)),
        "segment_lines": _to_tsv_rows(
            "roadsegmentid|path|miles|avg|sd|frc|group|limit|region",
            "100|25|0.50|39|4||2|4e1|north",
            "101|1|1.0|1.0|1.0|1|1|1.0|first",
            "101|+2| .5 |5.|-1E-2|2|||Öst ",
            "400||||||||",
            "|1|1.0|1.0|1.0|1|1|1.0|no id",
            "401|1|1,5|1.0|1.0|1|1|1.0|decimal comma",
            "402|1|1d|1.0|1.0|1|1|1.0|suffix",
            "403|1|1.0|1.0|1.0|2147483648|1|1.0|class too large",
            "404|1|1.0|1.0|1.0|1|1|1.0|ten|fields",
            "",
            None,
        ),
        "process_group_lines": _to_tsv_rows(
            *["1|环路|-5|1|1|1|XA|America/New_York|east"] * 2,
            "||||||||",
            " 2|padded id|1|1|1|1|XB|UTC|west",
            "3|half hours|5.5|0|1|1|XB|UTC|west",
            "4 spaces 1 1 1 1 XB UTC west",
        ),
        "holiday_lines": _to_tsv_rows(
            *["1|1|2024-01-01"] * 2,
            "1|1|2024-02-30",
            "|| 2024-01-01 ",
            "-1|+2|2024-03-10 00:00:00.000",
            "9223372036854775808|1|2024-01-01",
            "1|1",
        ),
    }


def write_tables(folder: Path, rows_by_table: Mapping[str, list[Record]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=5000,
        )
    return str(folder)
