"""Boundary-value tests for queries, using small captures with hand-computed expected results.

All messages are synthetic.
"""

import json

import pytest

from tests.building import (
    DEFAULT_MMSI,
    time_at,
    frame,
    append_parquet_file,
    make_position_json,
    make_profile,
    make_profile_json,
    report,
)
from tests.comparing import assert_same_rows, checks_started
from tests.hostile import SCHEMAS
from wakeline.functions.clock import DAY, HOUR
from wakeline.queries.catalog import all_queries

STRAIT = "Singapore & Malacca"
OPEN_WATER = "Open water / transit"
QUARTER_HOUR_OFFSETS = range(0, HOUR + 1, 900)
KEYED_PAYLOAD = make_position_json(DEFAULT_MMSI, 0)


def make_tanker_profiles(*mmsis):
    return [make_profile(mmsi, ship_type=80) for mmsi in mmsis]


def make_track(mmsi, seconds, *coordinates, **overrides):
    return [report(mmsi, second, *coordinates, **overrides) for second in seconds]


def make_bronze_rows(*payloads):
    return [frame(payload) for payload in payloads]


def make_nested_json(depth):
    return (
        json.dumps({"a": json.loads(make_nested_json(depth - 1))}) if depth else "true"
    )


# An idle tanker in the strait, an over-speed vessel with a dark gap, and a vessel just under the speed threshold.
FLEET = {
    "position_history": [
        *make_track(1, QUARTER_HOUR_OFFSETS, 1.0, 103.0, sog=0.0),
        *make_track(2, [0, 1801], 1.0, 104.0, sog=30.05),
        *make_track(3, [0, 1800], 51.0, 3.0, sog=30.04),
    ],
    "static_history": [
        make_profile(1, ship_type=80, destination_raw="b"),
        make_profile(2, 0, ship_type=80, destination_raw="B"),
        make_profile(2, 1, ship_type=30, destination_raw="n/a"),
        make_profile(3, ship_type=30, destination_raw="a"),
    ],
    "bronze_frames": make_bronze_rows(
        make_position_json(7, 0), make_position_json(7, 0), KEYED_PAYLOAD, "?"
    ),
}

# Maps each query name to its non-empty input tables and expected rows.
CASES = {
    "subscription_coverage": (
        {
            "feed_subscriptions": [
                (1, "0,0,1,1; ;1,1,2,2", None),
                (2, "0,0,1,1", []),
                (3, "1,0,1,1", None),
                (4, "-90,-180,90,180", ["ShipStaticData", "ShipStaticData"]),
            ],
            "bronze_frames": make_bronze_rows(
                *(make_position_json(mmsi, 0, 1, 1) for mmsi in (7, 7, None)),
                make_position_json(8, 0, 2.001, 2),
                make_profile_json(9, 0),
            ),
        },
        [
            (1, True, 2, 3, 1),
            (2, True, 1, 0, 0),
            (3, False, None, None, None),
            (4, True, 1, 1, 1),
        ],
    ),
    "offset_gaps": (
        {
            "bronze_frames": [
                frame(
                    "?",
                    kafka_partition=partition,
                    kafka_offset=offset,
                    kafka_timestamp=time_at(offset),
                )
                for partition, offset in [
                    (0, 5),
                    (0, 7),
                    (0, 7),
                    (0, 63),
                    (0, 64),
                    (1, 66),
                ]
            ]
        },
        [(0, 6, 6, 1, time_at(5), time_at(7)), (0, 8, 62, 55, time_at(7), time_at(63))],
    ),
    "duplicate_reports": (
        {
            "position_history": [report(1, 0)] * 2
            + [report(2, 0, sog=None), report(2, 0, sog=0.0), report(2, 1)]
            + [report(3, 0, sog=None, cog=1.0), report(3, 0, sog=None, cog=2.0)]
        },
        [
            (1, time_at(0), 2, 1, False),
            (2, time_at(0), 2, 2, True),
            (3, time_at(0), 2, 2, False),
        ],
    ),
    "frame_reconciliation": (
        {
            "bronze_frames": make_bronze_rows(
                *(
                    make_position_json(DEFAULT_MMSI, 0, sog=sog)
                    for sog in (102.3, None, 0, 102.31)
                ),
                '{"MessageType": "positionreport"}',
                "{}",
                None,
            )
        },
        [
            ("position", 1),
            ("duplicate", 2),
            ("quarantined", 1),
            ("static", 0),
            ("other_type", 1),
            ("unreadable", 2),
        ],
    ),
    "ingest_latency": (
        {
            "bronze_frames": [frame("?", edge_ingest_ts="2025-03-08T00:00:01+00:00")]
            * 3
            + [
                frame("?", edge_ingest_ts=f"2025-03-07T23:59:59.{digits}+00:00")
                for digits in ("5", "9", "999999")
            ]
            + [
                frame(
                    "?",
                    kafka_timestamp=time_at(HOUR),
                    bronze_ingest_ts=time_at(HOUR + 2),
                    edge_ingest_ts="soon",
                )
            ]
        },
        [
            (time_at(0), 4, 4, 1, 500_000, 500_000, 0),
            (time_at(HOUR), 1, 0, None, None, None, 2_000_000),
        ],
    ),
    "heavy_senders": (
        {
            "bronze_frames": make_bronze_rows(
                *(
                    make_position_json(mmsi, 0)
                    for mmsi in [*[1] * 6, *[2] * 3, None, *range(9, 1000)]
                )
            )
        },
        [(1, 6, 1000)],
    ),
    "frames_by_key": (
        {"bronze_frames": make_bronze_rows(KEYED_PAYLOAD, KEYED_PAYLOAD, "é", None)},
        [(str(DEFAULT_MMSI), 2, 2 * len(KEYED_PAYLOAD)), (None, 1, 2)],
    ),
    "frame_schema_drift": (
        {
            "bronze_frames": make_bronze_rows(
                '{"MetaData": {"MMSI": "7", "latitude": null, "none": {}}, "x.y": 1, "x": {"y": 2.5e9}}',
                '{"MetaData": {"MMSI": 7.5}, "x": [{"y": 1}]}',
                '{"MessageType": 3',
                "[1]",
                make_nested_json(9),
            )
        },
        [
            ("MetaData.MMSI", "string", 1, time_at(0), time_at(0), "wrong type"),
            ("MetaData.MMSI", "number", 1, time_at(0), time_at(0), "ok"),
            ("MetaData.latitude", "null", 1, time_at(0), time_at(0), "ok"),
            ("x.y", "number", 1, time_at(0), time_at(0), "undeclared"),
            ("x", "array", 1, time_at(0), time_at(0), "undeclared"),
            (".".join("a" * 9), "boolean", 1, time_at(0), time_at(0), "undeclared"),
        ],
    ),
    "feed_outages": (
        {
            "position_history": make_track(1, [0, 1201])
            + make_track(2, [600, 600])
            + make_track(3, [5000])
        },
        [
            (time_at(600), time_at(1201), 601, 1),
            (time_at(1201), time_at(5000), 3799, 0),
        ],
    ),
    "dark_draught_changes": (
        {
            "position_history": make_track(1, [0, 1801, 3601])
            + make_track(2, [0, 1801]),
            "static_history": [
                *(
                    make_profile(1, time, ship_type=89, max_draught=draught)
                    for time, draught in [(0, 9), (1, 1), (1801, 0), (DAY, 8)]
                ),
                *(
                    make_profile(2, time, ship_type=90, max_draught=draught)
                    for time, draught in [(0, 9), (1801, 8)]
                ),
            ],
        },
        [(1, time_at(0), time_at(1801), 9.0, 8.0, "discharged")],
    ),
    "dark_rendezvous": (
        {
            "position_history": [
                *make_track(1, [0, DAY], 0.0, 179.99),
                *make_track(2, [HOUR, 9 * HOUR, 17 * HOUR], 0.0, -179.98),
                *make_track(3, [DAY - 1800, 2 * DAY], 0.0, 179.99),
                *make_track(4, [0, DAY], 0.0, 179.95),
                *make_track(5, [0, DAY], 0.01, 179.99),
            ],
            "static_history": make_tanker_profiles(1, 2, 3, 4, 5),
            "port_zones": [(1, "QUAY", 0.01, 179, 1, 180)],
        },
        [
            (1, time_at(0), time_at(DAY), 1, 2, time_at(HOUR), 8 * HOUR),
            (2, time_at(HOUR), time_at(9 * HOUR), 1, 1, time_at(0), 8 * HOUR),
            (2, time_at(9 * HOUR), time_at(17 * HOUR), 1, 1, time_at(0), 8 * HOUR),
        ],
    ),
    "silent_vessels": (
        {
            "position_history": [
                report(1, 0, sog=None),
                report(1, 0, sog=1.0),
                report(2, 1),
                report(3, 1801),
            ],
            "static_history": [make_profile(1, DAY, ship_type=79)],
        },
        [(1, time_at(0), 10.0, 20.0, None, 1801, False)],
    ),
    "dark_hotspots": (
        {
            "position_history": make_track(1, [0, 1800, 3601], -0.01, 0.25)
            + make_track(1, [9000, 9001])
            + [report(2, 0)]
        },
        [(-1, 1, 3, 2, 1, 7200, 2 / 3)],
    ),
    "tanker_flow_by_region": (
        {
            "position_history": [
                report(mmsi, HOUR - 1, 2.0, 105.4) for mmsi in (1, 2, 3, 3)
            ]
            + [report(1, 0, 2.00001, 105.4), report(2, HOUR, 0.4, 102.8)],
            "static_history": make_tanker_profiles(1),
        },
        [
            (STRAIT, time_at(0), 3, 1, 0.333),
            (OPEN_WATER, time_at(0), 1, 1, 1.0),
            (STRAIT, time_at(HOUR), 1, 0, 0.0),
        ],
    ),
    "floating_storage_daily": (
        {
            "position_history": [
                report(1, day * DAY + time, sog=1.0)
                for day in (0, 1, 3)
                for time in QUARTER_HOUR_OFFSETS
            ]
            + [report(2, DAY - 1 + time, sog=0.0) for time in QUARTER_HOUR_OFFSETS],
            "static_history": make_tanker_profiles(1, 2),
        },
        [
            (time_at(0).date(), 2, 1, 1),
            (time_at(DAY).date(), 2, 1, 0),
            (time_at(3 * DAY).date(), 1, 1, 1),
        ],
    ),
    "traffic_density": (
        {
            "position_history": [
                report(1, time, -0.01, 0.0625, sog)
                for time, sog in [(0, 3), (0, 9), (1, 102.3)]
            ]
            + [report(2, DAY - 1, -0.0625, 0.1, 0.0), report(2, DAY, 0.0, 0.0, None)],
            "static_history": make_tanker_profiles(1),
        },
        [
            (time_at(0).date(), -1, 1, 3, 2, 1, 1.5),
            (time_at(DAY).date(), 0, 0, 1, 1, 0, None),
        ],
    ),
    "anchorage_discovery": (
        {
            "position_history": [
                report(mmsi, cell, cell / 16, -cell / 16, sog)
                for cell, vessels, sog in [
                    (0, (1, 2), 0.49),
                    (1, (2, 3), 0.0),
                    (2, (1, 2), 0.5),
                    (3, (4, 5), 0.0),
                ]
                for mmsi in vessels
            ]
        },
        [(0, 0, 2, 0, 0, 2, 3), (1, -1, 2, 0, 0, 2, 3), (3, -3, 2, 3, -3, 1, 2)],
    ),
    "destination_accuracy": (
        {
            "position_history": [
                row
                for mmsi in range(1, 5)
                for row in make_track(mmsi, [0, 1800], sog=0.0)
            ],
            "static_history": [
                make_profile(mmsi, time, destination_raw=destination)
                for mmsi, time, destination in [
                    (1, -1, "q-y"),
                    (2, -1, "far"),
                    (3, -2, "QUAY"),
                    (3, -1, "n/a"),
                    (4, 0, "QUAY"),
                ]
            ],
            "destination_aliases": [("Q Y", "QUAY")],
            "port_zones": [(1, "QUAY", 10, 20, 11, 21)],
        },
        [("QUAY", 4, 2, 1, 0.5)],
    ),
    "operational_brief": (
        FLEET,
        [(STRAIT, 2, 15.1, "Fishing", 2, 1, "B", 2, "A", 1, 1, 1)],
    ),
    "anomaly_triage": (
        FLEET,
        [
            (1, "HIGH", "Dark-vessel events", 1),
            (2, "WATCH", "Idle tankers (floating storage)", 1),
            (3, "WATCH", "Over-speed outliers", 1),
            (4, "INFO", "Quarantined bad records", 2),
        ],
    ),
    "gold_vessel_watchlist": (
        FLEET
        | {
            "static_history": [
                *FLEET["static_history"],
                make_profile(2, imo=5),
                make_profile(9, imo=5),
            ]
        },
        [
            (1, "Unknown", True, 0, 0, 0, 0, 0, 0, 0, 0, True, 1),
            (2, "Unknown", True, 1, 1801, 0, 0, 0, 0, 0, 1, False, 2),
            (3, "Unknown", False, 0, 0, 0, 0, 0, 0, 0, 0, False, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_by_hand(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("boundaries")

    def run_query(name):
        for table, schema in SCHEMAS.items():
            append_parquet_file(
                root / name / f"{table}.parquet", schema, CASES[name][0].get(table, [])
            )
        return all_queries()[name].run(spark, str(root / name)).collect()

    with checks_started(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(worked_by_hand, name):
    assert_same_rows(worked_by_hand[name].result(), CASES[name][1])
