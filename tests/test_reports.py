"""Test the reports and parameter sweeps against hand-computed results, including ties, nulls and boundary values."""

from datetime import date, datetime
from types import SimpleNamespace

from pytest import approx

from speedmend.functions.speeds import MPH_PER_KPH
from speedmend.keys import SEGMENT
from speedmend.operators.holidays import build_holiday_calendar
from speedmend.operators.lookup import Lookup
from speedmend.operators.network import RoadNetwork
from speedmend.operators.screening import find_candidates
from speedmend.plans.correction import Correction
from speedmend.reports import (
    audits,
    blind_spots,
    contradictions,
    flags,
    impact,
    releases,
    traffic,
)
from speedmend.settings import Settings
from speedmend.sources import schemas
from speedmend.sources.tables import Inputs, with_segid
from speedmend.tuning import sweeps
from speedmend.tuning.road_class_peers import compare_peer_groups
from tests.frames import (
    minute_to_date,
    make_df,
    to_epoch_minute,
    network,
    observed,
    make_profile,
    collect_sorted,
)

BIN_KEY_SCHEMA = "tilegroup bigint, segid bigint, binid int"
CORRECTIONS_SCHEMA = f"{BIN_KEY_SCHEMA}, flags int, profile_speed int, merged_speed double, country_code string, frc int"
FINAL_SCHEMA = f"{BIN_KEY_SCHEMA}, stored_mph int, mph int, flags int"
LOCALIZED_SCHEMA = f"{BIN_KEY_SCHEMA}, local_date date, kph int, holiday_region_id bigint, pg_id bigint"
ASSESSED_SCHEMA = f"{BIN_KEY_SCHEMA}, rule int, profile_speed int, cnts bigint, speed_sm double, frc int"
NOON = to_epoch_minute("2024-01-02 12:00")
NEW_YEAR, MONDAY, NEXT_MONDAY, LAST_MONDAY = (
    date(2024, 1, day) for day in (1, 8, 15, 22)
)
CONSTANT_PROFILE = dict.fromkeys(range(20), 40)


def create_new_year_calendar():
    return build_holiday_calendar(make_df(schemas.HOLIDAYS, [(1, 1, "2024-01-01")] * 2))


def create_road_segments_df(*rows: dict):
    """Create road segments with the given attributes and sequential IDs from 1, duplicating each row."""
    return make_df(
        schemas.ROAD_SEGMENTS,
        [{"roadsegmentid": segid} | row for segid, row in enumerate(rows, 1)] * 2,
    )


def test_profile_health():
    rows = [
        (1, 1, 0, 40, 5, 1.0, 6),
        (1, 1, 100, None),
        (1, 1, 600, 0, -1),
        (1, 1, 700, -5, -1),
    ]
    profiles_df = with_segid(make_df(schemas.PROFILES, rows)).union(
        make_profile(dict.fromkeys(range(672), 40), segid=2)
    )
    assert collect_sorted(audits.profile_health(profiles_df)) == [
        (1, 1, 3, 1, 1, 1, 2, 599, False),
        (1, 2, 672, 0, 0, 0, 0, 0, True),
    ]


def test_segment_links():
    base_network = network("UTC", "UTC", "utc")
    ungrouped_df = make_df(
        schemas.ROAD_SEGMENTS, [{"roadsegmentid": 4, "process_group_id": 99}]
    )
    profiles_df = with_segid(
        make_df(
            schemas.PROFILES, [*[(1, segid, 0) for segid in range(1, 6)], (2, 1, 0)]
        )
    )
    observations_df = (
        observed([50, None])
        .union(observed([50], segid=6))
        .union(observed([50], segid=None))
    )
    full_network = RoadNetwork(
        base_network.road_segments.union(ungrouped_df), base_network.process_groups
    )
    assert collect_sorted(
        audits.segment_links(profiles_df, observations_df, full_network)
    ) == [
        (1, 1, 1, 2, 2, "ok"),
        (1, 2, 1, 0, 1, "no_observations"),
        (1, 3, 1, 0, 1, "no_zone"),
        (1, 4, 1, 0, 1, "no_group"),
        (1, 5, 1, 0, 1, "unlisted"),
        (1, 6, 0, 1, 1, "no_profile"),
        (2, 1, 1, 0, 2, "no_observations"),
    ]


def test_delivery_health():
    deliveries = [(50, 1), (50, 1), (None, 1), (None, 1), (50, 4), (60, 4), (70, -1)]
    observations_df = with_segid(
        make_df(
            schemas.OBSERVATIONS,
            [
                (1, 1, NOON, kph, minute_to_date(NOON, delay_days))
                for kph, delay_days in deliveries
            ],
        )
    )
    assert collect_sorted(
        audits.delivery_health(observations_df).drop("tilegroup")
    ) == [
        (date(2024, 1, 1), 1, 0, 0, 1, 0, None),
        (date(2024, 1, 3), 4, 2, 0, 0, 1, 1),
        (date(2024, 1, 6), 2, 0, 2, 0, 1, 2),
    ]


def test_audit_holiday_calendar():
    days = [(NEW_YEAR, 1), (MONDAY, 1), (date(2023, 1, 1), 1), (NEW_YEAR, None)]
    localized_df = make_df(
        LOCALIZED_SCHEMA,
        [(1, 1, 0, day, 50, region, region or 2) for day, region in days],
    )
    coverage = collect_sorted(
        audits.audit_holiday_calendar(localized_df, create_new_year_calendar())
    )
    assert coverage == [
        (1, 2023, 1, 1, 0, 0, False),
        (1, 2024, 1, 2, 1, 1, True),
        (2, 2024, None, 1, 0, 0, False),
    ]


def test_count_line_layouts():
    # Synthetic lines, three of them deliberately malformed.
    lines = ["1\t2\tx", "one\t2\tx", "\t\t", "1,5\t2\tx", "1\t2"]
    lines_df = make_df(
        schemas.LINES, [(line_id, "f", text) for line_id, text in enumerate(lines)]
    )
    layouts_df = audits.count_line_layouts({"days": (lines_df, schemas.HOLIDAYS)})
    assert collect_sorted(layouts_df) == [
        ("days", "f", 2, 3, 1, 1, 4),
        ("days", "f", 3, 3, 4, 2, 1),
    ]


def test_find_segments_over_limit():
    profiles_df = make_profile({0: 40, 1: 50, 2: 51, 3: 71, 4: None, 700: 99}).union(
        make_profile({0: 99}, segid=2)
    )
    over_limit_df = audits.find_segments_over_limit(
        profiles_df,
        create_road_segments_df({"speed_limit": 40.0}, {"speed_limit": -1.0}),
    )
    assert collect_sorted(over_limit_df) == [
        (1, 1, None, 40, 4, 2, 71, approx(62), False)
    ]


def test_count_dropped_observations():
    profiles_df = make_profile(CONSTANT_PROFILE | {9: 80}).union(
        make_profile(CONSTANT_PROFILE | {9: 80}, segid=2)
    )
    observations_df = observed([40] * 20 + [50, 51, None]).union(
        observed([99], at="2024-01-01 12:00")
    )
    observations_df = (
        observations_df.union(observed([None], segid=2))
        .union(observed([50], segid=3))
        .union(observed([50], segid=None))
    )
    inputs = Inputs(
        profiles_df,
        observations_df,
        network("UTC", None, "UTC"),
        make_df(schemas.HOLIDAYS, [(1, 1, "2024-01-01")]),
    )
    assert collect_sorted(
        blind_spots.count_dropped_observations(Correction(inputs))
    ) == [(1, 27, 2, 1, 1, 1, 1, 21)]


def test_find_unobserved_spikes():
    speeds = [(1, 10, 60), (1, 11, 60), (1, 20, 50), (2, 5, 80)]
    targets_df = make_df(
        f"{BIN_KEY_SCHEMA}, speedmph int, limz double",
        [(1, *row, 40.0) for row in speeds],
    )
    sums_df = make_df(
        f"{BIN_KEY_SCHEMA}, cnts bigint, speed double",
        [(1, 1, 8, 2, 0.1), (1, 1, 11, 1, -2.0), (1, 1, 12, 3, 0.1)],
    )
    spikes_df = blind_spots.find_unobserved_spikes(targets_df, sums_df)
    assert collect_sorted(spikes_df) == [
        (1, 1, 10, 60, 1.5, 8, 20),
        (1, 2, 5, 80, 2, None, None),
    ]


def test_rank_most_changed_segments():
    changes = [
        (1, 0, 1, 45.0),
        (1, 1, 4, 54.5),
        (1, 2, 0, 99.0),
        (2, 0, 2, 60.0),
        (3, 0, 1, 49.0),
        (3, 1, 1, None),
    ]
    corrections_df = make_df(
        CORRECTIONS_SCHEMA,
        [
            (1, segid, binid, flag, 50, merged_speed)
            for segid, binid, flag, merged_speed in changes
        ],
    )
    ranked_df = impact.rank_most_changed_segments(corrections_df, places=2)
    assert collect_sorted(ranked_df) == [
        (None, 1, 1, 1, 2, 10, 0, -5),
        (None, 2, 1, 2, 1, 10, 0, 10),
    ]


def test_rescreen():
    original_df = make_profile(CONSTANT_PROFILE | {9: 80}).union(
        make_profile(CONSTANT_PROFILE | {9: 80}, segid=2)
    )
    corrected_df = make_profile(CONSTANT_PROFILE | {9: 50}).union(
        make_profile(CONSTANT_PROFILE | {9: 60}, segid=2)
    )
    outcomes = collect_sorted(
        impact.rescreen(find_candidates(original_df), corrected_df)
    )
    assert outcomes == [
        (1, 1, None, None, 2, 1.25, "cleared"),
        (1, 2, None, None, 2, 1.5, "remains"),
    ]


def test_compute_edge_jumps():
    bins = [(0, 10, 10, 0), (1, 40, 40, 0), (2, 80, 44, 1), (3, 80, 50, 4)]
    bins += [(4, None, None, 0), (5, 9, 30, 1), (7, 9, 9, 0)]
    assert collect_sorted(
        impact.compute_edge_jumps(make_df(FINAL_SCHEMA, [(1, 1, *row) for row in bins]))
    ) == [(1, 1, 2, 40, 6, 20, 5, 1)]


def test_compute_travel_times():
    rows = [
        (1, 1, 0, 30, 60),
        (2, 1, 0, 5, 5),
        (1, 2, 0, 60, 60),
        (1, 1, 1, 0, 60),
        (1, 2, 1, 40, 30),
        (1, 3, 0, 9, 9),
    ]
    path_segments = [
        {"projected_travel_path": 7, "length_miles": miles} for miles in (1.0, 2.0, 0.0)
    ]
    travel_times_df = impact.compute_travel_times(
        make_df(FINAL_SCHEMA, rows), create_road_segments_df(*path_segments)
    )
    assert collect_sorted(travel_times_df) == [
        (7, 0, 2, 3, 4, 3, True),
        (7, 1, 1, 2, 3, 4, False),
    ]


def test_count_tilegroup_flows():
    old_df = make_df(
        BIN_KEY_SCHEMA, [(1, 1, 0), (1, 1, 1), (1, 2, 0), (1, 3, 0), (1, 4, 0)]
    )
    flows_df = releases.count_tilegroup_flows(
        old_df, make_df(BIN_KEY_SCHEMA, [(1, 1, 0), (2, 1, 0), (2, 2, 0), (2, 9, 0)])
    )
    assert collect_sorted(flows_df) == [
        (1, None, "retired", 2, 0.5),
        (1, 1, "stayed", 1, 0.25),
        (1, 2, "moved", 2, 0.5),
    ]


def test_compute_profile_drift():
    old_df = make_profile(dict.fromkeys(range(41), 40) | {0: 80, 1: 60, 3: 50}).union(
        make_profile({0: 1}, tilegroup=5)
    )
    new_df = make_profile(
        dict.fromkeys(range(41), 40) | {0: 80, 2: 70, 40: 0}, tilegroup=2
    )
    assert collect_sorted(releases.compute_profile_drift(old_df, new_df)) == [
        (1, 40, 41.75, 41.75, 1.5, 30, 1, 1, 1)
    ]


def test_compute_holiday_effect():
    observations = [
        (96, NEW_YEAR, 90),
        (96, NEW_YEAR, 60),
        (96, MONDAY, 40),
        (96, NEXT_MONDAY, 60),
        (96, MONDAY, 0),
    ]
    localized_df = make_df(
        LOCALIZED_SCHEMA,
        [(1, 1, *row, 1) for row in [*observations, (97, NEW_YEAR, 10)]],
    )
    expected = (
        1,
        "weekday",
        0,
        2,
        1,
        approx(75 * MPH_PER_KPH),
        approx(50 * MPH_PER_KPH),
        approx(1.5),
    )
    assert collect_sorted(
        traffic.compute_holiday_effect(localized_df, create_new_year_calendar())
    ) == [expected]


def test_compute_daily_speed_index():
    observations = [(NEW_YEAR, 111), (MONDAY, 100), (NEXT_MONDAY, 90)] * 2 + [
        (LAST_MONDAY, 5)
    ]
    localized_df = make_df(
        LOCALIZED_SCHEMA, [(1, 1, 96, *row, 1) for row in observations]
    )
    daily_index_df = traffic.compute_daily_speed_index(
        localized_df,
        make_profile({96: 100}),
        create_new_year_calendar(),
        min_observations=2,
    )
    baseline = approx(MPH_PER_KPH)
    expected = [
        (NEW_YEAR, baseline, True, True),
        (MONDAY, baseline, False, False),
        (NEXT_MONDAY, baseline, False, False),
    ]
    assert (
        collect_sorted(daily_index_df, "local_date", "usual_index", "unusual", "listed")
        == expected
    )


def test_explain_replacements():
    bins = [
        (0, 3, 60, 23, 21.0),
        (1, 1, 60, 24, 20.0),
        (2, 2, None, 23, 11.0),
        (3, 0, 50, 1, None),
    ]
    rows = [(1, 1, *row[:4], 35.0, None, row[4], 40.0, 30.0) for row in bins]
    with_peers_df = make_df(
        f"{ASSESSED_SCHEMA}, stdev_smooth double, limz double, speed_epc double", rows
    )
    explained_df = flags.explain_replacements(with_peers_df)
    expected = [
        (0, True, True, True, 30),
        (1, True, False, False, 35),
        (2, False, True, False, 35),
    ]
    assert (
        collect_sorted(
            explained_df, "binid", "rule_1", "rule_2", "rule_3", "replacement"
        )
        == expected
    )


def test_rates_by_road_class():
    rows = [(1, 1, 0, 1, 50, 40.0, "XA", 1), (1, 1, 1, 0, 50, 50.0, "XA", 1)]
    rows += [(1, 2, 0, 4, 50, 54.0), (1, 2, 1, 3, None, 9.0)]
    assert collect_sorted(
        flags.rates_by_road_class(make_df(CORRECTIONS_SCHEMA, rows))
    ) == [
        (0, None, None, 1, 2, 0, 0, 1, 1, 1, 4),
        (0, "XA", 1, 1, 2, 1, 0, 0, 0, 0.5, 10),
        (1, None, None, 1, 2, 0, 0, 1, 1, 1, 4),
        (1, "XA", None, 1, 2, 1, 0, 0, 0, 0.5, 10),
        (2, None, None, 2, 4, 1, 0, 1, 1, 0.75, 7),
    ]


def test_flag_rates_by_week_bin():
    targets_df = make_df(
        BIN_KEY_SCHEMA, [(1, 1, 97), (1, 2, 97), (1, 3, 97), (1, 1, -1)]
    )
    rates_df = flags.flag_rates_by_week_bin(
        targets_df, make_df(CORRECTIONS_SCHEMA, [(1, 1, 97, 0), (1, 2, 97, 4)])
    )
    assert rates_df.count() == 672
    expected = [
        (0, "7", 0, 0, 0, 0, 0, 0, 0, 0, None),
        (97, "1", 1, 3, 1, 1, 0, 0, 0, 1, 0.5),
    ]
    assert collect_sorted(rates_df.where("binid IN (0, 97)")) == expected


def test_find_repair_episodes():
    bins = [
        (0, 4, 40, 42.0),
        (5, 2, None, 44.0),
        (6, 1, 80, 46.0),
        (7, 0, 40, 40.0),
        (8, 4, 30, None),
    ]
    episodes_df = flags.find_repair_episodes(
        make_df(CORRECTIONS_SCHEMA, [(1, 1, *row) for row in bins])
    )
    assert collect_sorted(episodes_df) == [
        (1, 1, 0, 6, 3, 2, 2, 60, 44),
        (1, 1, 8, 8, 1, 0, None, 30, None),
    ]


def test_sweep_trim():
    sweep_df = sweeps.sweep_trim(
        observed([40] * 20 + [50, 51, 0, None]), ratio_pcts=(110, 125)
    )
    baseline_mph, fast_mph = (kph * MPH_PER_KPH + 0.1 for kph in (40, 50))
    harmonic_mean_mph = 21 / (20 / baseline_mph + 1 / fast_mph)
    assert collect_sorted(sweep_df) == [
        (20, 110, 1, 22, 20, approx(baseline_mph)),
        (20, 125, 1, 22, 21, approx(harmonic_mean_mph)),
    ]


def test_sweep_screens():
    profiles_df = make_profile(CONSTANT_PROFILE | {96: 30, 192: 40, 288: 50}).union(
        make_profile(CONSTANT_PROFILE | {9: 60}, segid=2)
    )
    sweep_df = sweeps.sweep_screens(
        profiles_df, observed([50, None]), sd_limits=(8, 10), ratio_pcts=(115, 150)
    )
    expected = [
        (8, 115, 0, 1, 1, 2, 2),
        (8, 150, 1, 0, 0, 1, 2),
        (10, 115, 0, 2, 0, 2, 2),
        (10, 150, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted(sweep_df) == expected


def test_sweep_rules():
    bins = [(0, 50, 99, 0.0), (1, 40, 23, 9.0), (2, 40, 24, 9.0)]
    assessed_df = make_df(
        f"{BIN_KEY_SCHEMA}, profile_speed int, cnts bigint, stdev_smooth double",
        [(1, 1, *row) for row in bins],
    )
    labels = [
        (0, False),
        (0, True),
        (1, False),
        (2, False),
        (2, None),
        (3, True),
        (99, True),
    ]
    reviews = [
        (review_id, 1, 1, *label, datetime(2024, 5, 1))
        for review_id, label in enumerate(labels)
    ]
    reviews_df = with_segid(make_df(schemas.BIN_REVIEWS, reviews))
    sweep_df = sweeps.sweep_rules(
        assessed_df.selectExpr("*", "40d AS limz"),
        make_profile(CONSTANT_PROFILE),
        reviews_df,
        (8, 10),
        (115, 125),
    )
    assert collect_sorted(sweep_df) == [
        (8, 115, 1, 1, 1, 1, 0.5, 0.5),
        (8, 125, 0, 1, 2, 1, 0, 0),
        (10, 115, 1, 0, 1, 2, 1, 0.5),
        (10, 125, 0, 0, 2, 2, None, 0),
    ]


def test_sweep_windows():
    sums = [
        (1, 1, 0, 2, 0.1),
        (1, 1, 1, 3, 0.1),
        (1, 1, 2, 9, -1.0),
        (1, 1, 3, 1, 0.1),
        (1, 1, 50, 1, 0.1),
    ]
    sweep_df = sweeps.sweep_windows(
        make_df(f"{BIN_KEY_SCHEMA}, cnts bigint, speed double", sums),
        min_points=(2,),
        max_radii=(1, 2),
    )
    assert collect_sorted(sweep_df) == [
        (2, 1, 4, 2, 1, approx(10)),
        (2, 2, 4, 3, approx(4 / 3), approx(70 / 6)),
    ]


def test_compare_peer_groups():
    peers = [(1, 3, 60.0, 1), (2, 0, 70.0, 1), (3, 3, 20.0, None), (4, 0, 10.0, None)]
    assessed_df = make_df(
        ASSESSED_SCHEMA,
        [
            (1, segid, 100, rule, 90, 1, speed_sm, frc)
            for segid, rule, speed_sm, frc in peers
        ],
    )
    comparison_df = compare_peer_groups(
        SimpleNamespace(assessed=assessed_df, settings=Settings())
    )
    assert collect_sorted(comparison_df, "segid", "merged_speed", "class_speed") == [
        (1, 40, 65),
        (3, 40, 15),
    ]


def test_find_traffic_mismatches():
    speeds_by_bin = {
        0: [100, 100, 100, 60],
        1: [100, 100, 100, 10, 10, 10],
        2: [10, 10],
        3: [10, 20, 30, 60],
        4: [10] * 3,
    }
    observations = [
        (1, 1, binid, minute_to_date(NOON, 7 * week), kph)
        for binid, speeds in speeds_by_bin.items()
        for week, kph in enumerate(speeds)
    ]
    final_df = make_df(
        FINAL_SCHEMA,
        [(1, 1, binid, None, 40 if binid < 4 else 0, 0) for binid in speeds_by_bin],
    )
    candidates = Lookup.of(find_candidates(make_profile(CONSTANT_PROFILE)), SEGMENT)
    assert collect_sorted(
        contradictions.find_traffic_mismatches(
            final_df, make_df(LOCALIZED_SCHEMA, observations), candidates
        )
    ) == [
        (1, 1, 0, 40, 0, False, "faster", 4, 3, approx(100 * MPH_PER_KPH)),
        (1, 1, 3, 40, 0, False, "slower", 4, 3, approx(25 * MPH_PER_KPH)),
    ]


def test_find_path_outliers():
    segment_df = make_profile(
        CONSTANT_PROFILE | {0: 50, 1: 51, 2: 31, 3: 32, 30: 99}
    ).union(make_profile({5: 9, 6: 90}, tilegroup=2))
    path_peers_df = make_profile(dict.fromkeys(range(31), 20), segid=2).union(
        make_profile(dict.fromkeys(range(20), 70), 3, tilegroup=9)
    )
    outliers_df = contradictions.find_path_outliers(
        segment_df.union(path_peers_df),
        create_road_segments_df(*[{"projected_travel_path": 7}] * 3),
    )
    assert collect_sorted(outliers_df) == [
        (1, 1, 1, 7, 3, 51, 40, "high"),
        (1, 1, 2, 7, 3, 31, 40, "low"),
    ]
