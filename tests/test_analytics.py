"""Test the vessel analytics rules on tracks small enough to verify by hand."""

import pytest

from tests.building import (
    DEFAULT_MMSI,
    time_at,
    frame,
    make_position_json,
    positions,
    make_profile,
    profiles,
    report,
    create_dataframe,
    values,
)
from wakeline.analytics import audits, dark, dark_context, ports, tankers, tracks
from wakeline.analytics.profiles import find_identity_groups, build_profile_versions
from wakeline.functions.clock import DAY, HOUR
from wakeline.settings import DarkRule, StorageRule
from wakeline.sources import schemas

EAST = (10.0, 21.0)
WEST = (10.0, 19.0)
AT_SEA = (10.0, 20.0)


@pytest.fixture
def zones(spark):
    return create_dataframe(
        spark,
        schemas.PORT_ZONES,
        [(1, "EAST", 9, 20.5, 11, 21), (2, "WEST", 9, 19, 11, 19.5)],
    )


def make_track(mmsi, seconds, position=AT_SEA, sog=0.0):
    return [report(mmsi, second, *position, sog) for second in seconds]


def test_dark_event_starts_from_first_duplicate_in_log_order(spark):
    rows = make_track(DEFAULT_MMSI, [9000, 0, 600, 2400, 2400]) + [
        report(DEFAULT_MMSI, 3400, 1.0, 2.0, None, kafka_partition=0, kafka_offset=9),
        report(DEFAULT_MMSI, 3400, 3.0, 4.0, 5.0, kafka_partition=1, kafka_offset=1),
    ]
    (event,) = dark.dark_events(
        positions(spark, rows), last_known=dark.LAST_KNOWN_COLUMNS
    ).collect()
    assert (event.dark_start, event.dark_end, event.gap_minutes) == (
        time_at(3400),
        time_at(9000),
        93.3,
    )
    assert (event.last_latitude, event.last_longitude, event.last_sog) == (
        1.0,
        2.0,
        None,
    )
    assert (event.normal_gap_seconds, event.confidence) == (1000.0, 1.0)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (DarkRule(), [(1801, 1000.0, 0.4503), (3 * DAY, 1000.0, 1.0)]),
        (DarkRule(estimate_cadence=True), [(1801, 200.0, 1.0), (3 * DAY, 200.0, 1.0)]),
        (
            DarkRule(100, 20.0),
            [
                (200, 100.0, 0.1),
                (1800, 100.0, 0.9),
                (1801, 100.0, 0.9005),
                (3 * DAY, 100.0, 1.0),
            ],
        ),
        (DarkRule(2 * DAY, 288.0), [(3 * DAY, 1800.0, 0.5)]),
    ],
)
def test_dark_rules_across_midnight(spark, rule, expected):
    rows = make_track(
        DEFAULT_MMSI, [-2000, -1800, 0, 1801, 1801 + 3 * DAY]
    ) + make_track(DEFAULT_MMSI + 1, [5])
    events_df = dark.dark_events(positions(spark, rows), rule)
    assert (
        values(events_df, "gap_seconds", "normal_gap_seconds", "confidence") == expected
    )


def test_reporting_gaps_handle_day_skewed_by_duplicates(cramped):
    duplicates = [
        report(DEFAULT_MMSI, second, sog=float(i))
        for i in range(15)
        for second in (DAY, 2 * DAY - 1)
    ]
    gaps_df = tracks.compute_reporting_gaps(
        positions(
            cramped, duplicates[::-1] + make_track(DEFAULT_MMSI, [0, 5 * DAY], sog=None)
        )
    )
    assert values(gaps_df, "prev_time", "gap_seconds", "prev_sog") == [
        (time_at(0), DAY, None),
        (time_at(DAY), DAY - 1, 0.0),
        (time_at(2 * DAY - 1), 3 * DAY + 1, 0.0),
    ]


def test_gap_classification_prefers_benign_explanations(spark, zones):
    reference_track = make_track(1, [*range(0, 4 * HOUR + 1, 300), 6 * HOUR])
    other_tracks = (
        make_track(2, [0, HOUR], EAST)
        + make_track(3, [0, HOUR], (50.0, 50.0))
        + make_track(4, [HOUR, 6 * HOUR])
    )
    gaps_df = dark_context.classify_dark_gaps(
        positions(spark, reference_track + other_tracks), zones
    )
    assert values(gaps_df, "mmsi", "outage_seconds", "explanation") == [
        (1, 2 * HOUR, "feed outage"),
        (2, 0, "in port"),
        (3, 0, "dead zone"),
        (4, 2 * HOUR, "unexplained"),
    ]


def test_outage_does_not_mark_high_coverage_cell_as_dead_zone(spark, zones):
    reference_track = make_track(1, [*range(0, 2 * HOUR, 300), 9 * HOUR])
    gaps_df = dark_context.classify_dark_gaps(
        positions(spark, reference_track + make_track(2, [0, 9 * HOUR])), zones
    )
    assert values(gaps_df, "mmsi", "coverage", "explanation") == [
        (1, None, "feed outage"),
        (2, 1.0, "unexplained"),
    ]


def test_floating_storage_thresholds_apply_before_rounding(spark):
    times = [0, 900, 1800, 2700, 3600]
    tracks_by_mmsi = {
        1: make_track(1, times, sog=1.0),
        2: make_track(2, [1, *times[1:]]),
        3: make_track(3, [0, 0, *times[2:]]),
        4: make_track(4, times, sog=1.001),
        5: make_track(5, times, sog=None),
        6: make_track(6, times) + make_track(6, [5], (10.033334, 20.0)),
        7: make_track(7, times),
    }
    positions_df = positions(
        spark, [row for rows in tracks_by_mmsi.values() for row in rows]
    )
    profiles_df = profiles(
        spark,
        [make_profile(mmsi, ship_type=80) for mmsi in range(1, 7)]
        + [make_profile(1, 9, ship_type=70)],
    )

    def get_flagged_mmsis(rule):
        return values(
            tankers.floating_storage(positions_df, profiles_df, rule).filter(
                "is_floating_storage"
            ),
            "mmsi",
        )

    assert get_flagged_mmsis(StorageRule()) == [1]
    assert get_flagged_mmsis(
        StorageRule(radius_nm=2.1, min_span_hours=0.9, max_avg_sog=1.001, min_points=4)
    ) == [1, 2, 3, 4, 6]


def test_port_calls_and_derived_tables(spark, zones):
    rows = (
        make_track(DEFAULT_MMSI, [-HOUR, 0, 2 * DAY], WEST)
        + make_track(DEFAULT_MMSI, [3 * DAY])
        + make_track(DEFAULT_MMSI, [4 * DAY, 5 * DAY], EAST)
    )
    transit_track = make_track(2, [0, HOUR], WEST, sog=0.5)
    short_stop_track = make_track(3, [0, 1799], WEST)
    calls_df = ports.port_calls(
        positions(spark, rows + transit_track + short_stop_track), zones
    ).cache()
    assert values(calls_df, "arrived_at", "port_name", "reports", "is_open") == [
        (time_at(-HOUR), "WEST", 3, False),
        (time_at(4 * DAY), "EAST", 2, True),
    ]
    assert values(ports.build_voyages(calls_df), "from_port", "to_port", "seconds") == [
        ("WEST", "EAST", 2 * DAY)
    ]
    traffic_df = ports.compute_daily_port_traffic(calls_df, positions(spark, rows))
    expected_west_counts = [
        (1, 0, 1),
        (0, 0, 1),
        (0, 0, 1),
        (0, 1, 0),
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert values(traffic_df, *traffic_df.columns) == [
        ("EAST", time_at(4 * DAY).date(), 1, 0, 1),
        ("EAST", time_at(5 * DAY).date(), 0, 0, 1),
        *(
            ("WEST", time_at(day * DAY).date(), *counts)
            for day, counts in enumerate(expected_west_counts, start=-1)
        ),
    ]
    profile_rows = [
        make_profile(DEFAULT_MMSI, time, ship_type=80, max_draught=draught)
        for time, draught in [(-DAY, 8), (0, 1), (3 * DAY, 15)]
    ]
    cargo_moves_df = ports.count_tanker_cargo_moves(
        calls_df, profiles(spark, profile_rows)
    )
    assert values(cargo_moves_df, *cargo_moves_df.columns) == [("WEST", 1, 1, 0, 0, 1)]
    calls_df.unpersist()


def test_draught_change_is_attributed_to_at_most_one_port_call(spark, zones):
    stops = [(WEST, [0, HOUR]), (EAST, [3 * HOUR, 4 * HOUR]), (AT_SEA, [5 * HOUR])]
    rows = [
        row
        for mmsi in (1, 2)
        for position, times in stops
        for row in make_track(mmsi, times, position)
    ]
    draught_reports = [
        (1, -1, 8),
        (1, 5 * HOUR, 15),
        (2, -1, 8),
        (2, 2 * HOUR, 15),
        (2, 5 * HOUR, 15),
    ]
    profiles_df = profiles(
        spark,
        [
            make_profile(mmsi, time, ship_type=80, max_draught=draught)
            for mmsi, time, draught in draught_reports
        ],
    )
    cargo_moves_df = ports.count_tanker_cargo_moves(
        ports.port_calls(positions(spark, rows), zones), profiles_df
    )
    assert values(
        cargo_moves_df, "port_name", "tanker_calls", "loadings", "unknown"
    ) == [("EAST", 2, 0, 1), ("WEST", 2, 1, 1)]


def test_voyage_log_with_idle_time_position_jump_and_reporting_gap(spark):
    zones = create_dataframe(
        spark, schemas.PORT_ZONES, [(1, "SOUTH", 0, 0, 1, 1), (2, "NORTH", 3, 0, 4, 1)]
    )
    points = [
        (0, 1, 0),
        (1800, 1, 0),
        (3600, 1.5, 0),
        (4200, 1.5, 0.4),
        (4800, 1.5, None),
        (4801, 60, 9),
    ]
    points += [(4802, 1.5, 9), (6000, 1.25, 9), (DAY, 3, 0), (DAY + 1800, 3, 0)]
    rows = [
        report(DEFAULT_MMSI, second, latitude, 0.5, sog)
        for second, latitude, sog in points
    ]
    (voyage,) = ports.build_voyage_log(positions(spark, rows), zones).collect()
    assert voyage[:5] == (DEFAULT_MMSI, "SOUTH", "NORTH", time_at(1800), time_at(DAY))
    assert voyage[5:] == pytest.approx((120, 2, 150, DAY - 6000, 600))


def test_loitering_spans_midnight_but_not_reporting_gap_or_null_speed(spark, zones):
    times = range(-HOUR, HOUR + 1, 1800)
    rows = (
        make_track(1, times)
        + make_track(2, times, EAST)
        + make_track(3, [*times[:-1], HOUR + 1])
    )
    rows += make_track(4, times) + make_track(4, [1], sog=None)
    episodes_df = ports.loitering_episodes(positions(spark, rows), zones)
    assert values(episodes_df, "mmsi", "started_at", "ended_at", "reports") == [
        (1, time_at(-HOUR), time_at(HOUR), 5)
    ]


def test_position_jump_is_excluded_from_distance(spark):
    rows = [
        report(DEFAULT_MMSI, second, latitude, 0.0)
        for second, latitude in [(0, 1), (1800, 1.1), (1801, 50), (9001, 50.5)]
    ]
    (activity,) = tracks.compute_daily_activity(positions(spark, rows)).collect()
    assert (
        activity.legs,
        activity.jumps,
        activity.tracked_seconds,
        activity.dark_seconds,
    ) == (3, 1, 1801, 7200)
    assert activity.sailed_nm == pytest.approx(36)


def test_multi_day_gap_is_prorated_across_days(spark):
    rows = [
        report(DEFAULT_MMSI, second, latitude, 0.0)
        for second, latitude in [(-600, 0), (0, 0), (3 * DAY, 3)]
    ]
    activity_df = tracks.compute_daily_activity(positions(spark, [*rows, report(1, 5)]))
    assert values(
        activity_df,
        "mmsi",
        "day",
        "legs",
        "tracked_seconds",
        "dark_seconds",
        "sailed_nm",
    ) == [
        (1, time_at(0).date(), 0, 0, 0, 0),
        (DEFAULT_MMSI, time_at(-DAY).date(), 0, 600, 0, 0),
        (DEFAULT_MMSI, time_at(0).date(), 1, 0, DAY, pytest.approx(60)),
        (DEFAULT_MMSI, time_at(DAY).date(), 0, 0, DAY, pytest.approx(60)),
        (DEFAULT_MMSI, time_at(2 * DAY).date(), 0, 0, DAY, pytest.approx(60)),
        (DEFAULT_MMSI, time_at(3 * DAY).date(), 1, 0, 0, 0),
    ]


def test_reverting_to_previous_profile_creates_new_version(spark):
    names = {0: "A", DAY: "A", DAY + 1: None, 3 * DAY: None, 4 * DAY: "A"}
    history_df = build_profile_versions(
        profiles(
            spark,
            [
                make_profile(DEFAULT_MMSI, second, ship_name=name)
                for second, name in names.items()
            ],
        )
    )
    assert values(
        history_df, "version_no", "ship_name", "valid_from", "valid_to", "broadcasts"
    ) == [
        (1, "A", time_at(0), time_at(DAY + 1), 2),
        (2, None, time_at(DAY + 1), time_at(4 * DAY), 2),
        (3, "A", time_at(4 * DAY), None, 1),
    ]


def test_only_valid_imo_numbers_link_vessels(spark):
    mmsi_imo_pairs = [(5, 10), (3, 10), (3, 11), (9, 11), (1, 0), (2, 0), (None, 10)]
    groups_df = find_identity_groups(
        profiles(spark, [make_profile(mmsi, imo=imo) for mmsi, imo in mmsi_imo_pairs])
    )
    assert values(groups_df, *groups_df.columns) == [
        (1, 1, 1, 0),
        (2, 2, 1, 0),
        (3, 3, 3, 2),
        (5, 3, 3, 2),
        (9, 3, 3, 2),
    ]


def test_late_report_is_lost_unless_duplicate_arrived_on_time(spark):
    batches = {1: [3 * HOUR, 0], 2: [0, HOUR, HOUR + 1]}
    rows = [
        frame(
            make_position_json(DEFAULT_MMSI, second),
            bronze_ingest_ts=time_at(ingest_time),
        )
        for ingest_time in batches
        for second in batches[ingest_time]
    ]
    late_df = audits.find_late_reports(
        create_dataframe(spark, schemas.BRONZE_FRAMES, rows)
    )
    assert values(late_df, "event_time", "seconds_late", "is_lost") == [
        (time_at(0), HOUR, False),
        (time_at(HOUR), 0, True),
    ]
