"""Generators for a small adversarial capture. All data, including the corrupted frames, is synthetic.

Values fall on thresholds, bounding box edges, midnight, the poles and the antimeridian. One skewed MMSI accounts
for a third of the rows, many with identical timestamps, and some timestamps predate the Unix epoch.
"""

import json
import random
from datetime import datetime

from tests.building import (
    START_TIME,
    time_at,
    frame,
    append_parquet_file,
    make_position_json,
    make_profile,
    make_profile_json,
    record,
    report,
)
from wakeline.sources import schemas

SCHEMAS = {
    "position_history": schemas.POSITION_HISTORY,
    "static_history": schemas.STATIC_HISTORY,
    "bronze_frames": schemas.BRONZE_FRAMES,
    "log_records": schemas.LOG_RECORDS,
    "mid_countries": schemas.MID_COUNTRIES,
    "destination_aliases": schemas.DESTINATION_ALIASES,
    "port_zones": schemas.PORT_ZONES,
    "feed_subscriptions": schemas.FEED_SUBSCRIPTIONS,
}

_NAN, _INFINITY = float("nan"), float("inf")
_DAY = 86400
_EPOCH_OFFSET_SECONDS = int((datetime(1970, 1, 1) - START_TIME).total_seconds())

_SKEWED_MMSI = 200000000
_SHIP_MMSIS = [
    prefix * 1_000_000 + suffix
    for prefix in (244, 245, 563, 700)
    for suffix in range(9)
] + [799999999]
_STATION_MMSIS = [
    *_SHIP_MMSIS,
    0,
    -244000001,
    2440001,
    111000001,
    800000000,
    2440000010,
]

# Tankers berthed 0.2 miles apart: in a line across the antimeridian and in a ring around the South Pole.
_BERTHS = [(-40.0, lon) for lon in (179.989, 179.9935, 179.998, -179.9975, -179.993)]
_BERTHS += [(-89.9965, float(lon)) for lon in range(-180, 180, 60)]
_BERTH_BY_MMSI = dict(enumerate(_BERTHS, start=636000000))

_LOCATIONS = [
    (1.25, 103.75),
    (2.0, 105.4),
    (51.0, 3.0),
    (26.8, -96.2),
    (-20.0, 180.0),
    (90.0, 0.0),
    (0.0, -0.001),
]
_LOW_SPEEDS = [0.0, 0.0, 0.1, 0.3, 0.45, 0.5, 0.95]
_SPEEDS = [*_LOW_SPEEDS, None, 1.0, 2.95, 3.0, 12.345, 30.04, 30.05, 102.3]
_SHORT_INTERVALS = [1, 59, 300, 599, 600, 600, 601, 1799, 1800]
_LONG_INTERVALS = [1801, 1803, 3600, 7200, _DAY, 3 * _DAY]
_SHIP_TYPES = [None, -3, 0, 30, 36, 45, 52, 59, 60, 70, 74, 79, 80, 80, 84, 89, 90, 180]
_DESTINATIONS = [
    None,
    "",
    " ",
    "n/a",
    "for-order",
    "NL-RTM",
    ">nl rtm<",
    "NLRTN",
    "Straße",
    "É",
    "A",
    "HUB",
    "x" * 300,
]
_INVALID_BOXES = [
    None,
    "",
    " ; ",
    "1,2,3",
    "1,2,3,4,5",
    "1,2,1,4",
    "0,0,91,1",
    "0,0,1,1;north,0,1,1",
]

_STATIC_TABLES = {
    "mid_countries": [
        ("_comment", "no MID"),
        ("111", "Air"),
        ("244", "Île"),
        ("245", "Île"),
        ("563", "Lion"),
    ],
    "destination_aliases": [
        ("_comment", "no alias"),
        ("NL RTM", "DELTA"),
        ("NLRTM", "DELTA"),
        ("DELTA", "HUB"),
        ("STRASSE", "HUB"),
        ("AB", "HUB"),
        ("N A", "HUB"),
    ],
    "port_zones": [
        (7, "HUB", 1.2, 103.7, 1.3, 103.8),
        (3, "QUAY", 1.25, 103.75, 1.251, 103.751),
        (4, "DELTA", 50.9, 2.9, 51.0, 3.1),
        (5, "DELTA", 51.0, 2.9, 51.1, 3.1),
        (6, "EDGE", -21.0, 179.0, -19.0, 180.0),
        (8, "INVERTED", 27.0, -96.0, 26.0, -97.0),
        (-1, "CAP", 89.0, -200.0, 95.0, 200.0),
    ],
    "feed_subscriptions": [
        (1, "-90,-180,90,180", None),
        (
            2,
            " 1.25 , 103.75 ,2,105.4; ;1,103,2,106",
            ["PositionReport", "PositionReport", None],
        ),
        (3, "-20,179,0,180", ["Notice"]),
        (4, "0,0,1,1", []),
        *(
            (subscription_id, boxes, None)
            for subscription_id, boxes in enumerate(_INVALID_BOXES, start=5)
        ),
    ],
}


def write_adversarial_capture(output_dir, seed=7):
    """Write all tables to ``output_dir``. Large tables are shuffled, contain duplicates and span several files."""
    rng = random.Random(seed)
    bronze = _build_log_rows(rng, _generate_payloads(rng, 1500, _DAY), 0, frame)
    overlapping = [
        record(row["raw_payload"], **{**row, "headers": None}) for row in bronze[-40:]
    ]
    tables = {
        "position_history": _add_duplicates(
            rng, _generate_positions(rng) + _generate_encounter_reports()
        ),
        "static_history": _add_duplicates(
            rng,
            _generate_profiles(rng)
            + [make_profile(mmsi, ship_type=80) for mmsi in _BERTH_BY_MMSI],
        ),
        "bronze_frames": _add_duplicates(rng, bronze[:-30] + bronze[-20:]),
        "log_records": overlapping
        + _build_log_rows(
            rng, _generate_payloads(rng, 600, _DAY + 30_000), 2**40, record
        ),
    }
    for name, rows in (tables | _STATIC_TABLES).items():
        for part in range(3):
            append_parquet_file(
                output_dir / f"{name}.parquet", SCHEMAS[name], rows[part::3]
            )


def write_empty_capture(output_dir):
    """Write an empty version of every table to ``output_dir``."""
    for name, schema in SCHEMAS.items():
        append_parquet_file(output_dir / f"{name}.parquet", schema, [])


def _random_point_near(rng, location):
    latitude = min(
        90.0, round(location[0] + rng.choice([0, 0.00005, -0.00005, 0.001, -0.002]), 6)
    )
    longitude = round(
        location[1] + rng.choice([0, 0.00005, -0.00005, 0.002, -0.002]), 6
    )
    if location[0] == 90:
        longitude = float(rng.randrange(-180, 181, 45))
    return latitude, round(longitude - 360, 6) if longitude > 180 else longitude


def _generate_positions(rng):
    def make_report(mmsi, seconds, location, speeds):
        course = rng.choice([None, _NAN, _INFINITY, 1e12, -0.5, 0.5, 359.5, 360.0])
        extra_fields = {
            "cog": course,
            "nav_status": rng.choice([None, 0, 5]),
            "kafka_partition": rng.randrange(3),
        }
        return report(
            mmsi,
            seconds,
            *_random_point_near(rng, location),
            rng.choice(speeds),
            **extra_fields,
        )

    rows = []
    for index, mmsi in enumerate(_STATION_MMSIS):
        seconds = (
            _EPOCH_OFFSET_SECONDS - 9000
            if index % 10 == 9
            else -rng.randrange(0, 9000, 600)
        )
        location = _LOCATIONS[index % len(_LOCATIONS)]
        for _ in range(rng.choice([1, 1, 3, 6])):
            speeds = rng.choice(
                [_LOW_SPEEDS, _LOW_SPEEDS, _LOW_SPEEDS, _SPEEDS, [None]]
            )
            for _ in range(rng.choice([1, 5, 20, 30])):
                rows += [
                    make_report(mmsi, seconds, location, speeds)
                    for _ in range(1 if rng.random() < 0.9 else 3)
                ]
                seconds += rng.choice(
                    _SHORT_INTERVALS if rng.random() < 0.93 else _LONG_INTERVALS
                )
            location = rng.choice(_LOCATIONS)
    for _ in range(len(rows) // 2):
        seconds = rng.choice(
            [
                _DAY - 1,
                _DAY,
                rng.randrange(_DAY - 900, _DAY + 900),
                rng.randrange(2 * _DAY),
            ]
        )
        rows.append(make_report(_SKEWED_MMSI, seconds, rng.choice(_LOCATIONS), _SPEEDS))
    return rows


def _generate_encounter_reports():
    stationary = [
        report(mmsi, slot * 600, *berth, sog=0.2)
        for mmsi, berth in _BERTH_BY_MMSI.items()
        for slot in range(7)
    ]
    return stationary + [report(mmsi, _DAY) for mmsi in _BERTH_BY_MMSI if mmsi % 4]


def _generate_profiles(rng):
    rows = []
    for mmsi in [None, *_STATION_MMSIS[2:], 563999999, *[_SKEWED_MMSI] * 20]:
        attributes = {
            "ship_name": "TEST SHIP",
            "imo": rng.randrange(-10, 120),
            "ship_type": rng.choice(_SHIP_TYPES),
        }
        seconds = rng.choice([-2 * _DAY, -9000, -9000, _EPOCH_OFFSET_SECONDS - 9000])
        for _ in range(rng.choice([1, 12, 25])):
            changes = {
                "ship_name": rng.choice([None, "", "Test Ship "]),
                "imo": rng.choice([None, 0, 0, rng.randrange(120)]),
                "ship_type": rng.choice(_SHIP_TYPES),
                "destination_raw": rng.choice(_DESTINATIONS),
                "max_draught": rng.choice(
                    [None, _NAN, _INFINITY, -1.0, 0.0, 7.5, 9.0, 14.2]
                ),
            }
            attributes |= {
                name: value for name, value in changes.items() if rng.random() < 0.2
            }
            lineage = {
                "silver_processed_ts": time_at(rng.randrange(3)),
                "kafka_partition": rng.randrange(3),
            }
            rows.append(
                make_profile(
                    mmsi,
                    seconds if rng.random() < 0.95 else None,
                    **attributes,
                    **lineage,
                )
            )
            seconds += rng.choice([0, 0, 600, 600, 1800, 3600, _DAY])
    return rows


def _generate_payloads(rng, count, start_seconds):
    payloads = []
    for index in range(count):
        mmsi = rng.choice(
            [
                _SKEWED_MMSI,
                rng.choice(_SHIP_MMSIS),
                rng.choice([*_STATION_MMSIS, None, "244000001", ""]),
            ]
        )
        seconds = (
            start_seconds
            + index // 10 * 200
            - rng.choice([0] * 12 + [7000, 7200, 7400, 10_800, _DAY])
        )
        if rng.random() < 0.03:
            seconds = rng.choice(
                [None, _EPOCH_OFFSET_SECONDS - 5, _EPOCH_OFFSET_SECONDS, _DAY, 0]
            )
        location = _random_point_near(rng, rng.choice(_LOCATIONS))
        if rng.random() < 0.1:
            location = rng.choice(
                [(91, 0), (0, 181), (0, 0), (None, 3), (3, "east"), (-90, -180), (0, 1)]
            )
        if rng.random() < 0.75:
            speed = rng.choice([*_SPEEDS, -0.1, 102.4, "fast", [1]])
            payload = make_position_json(
                mmsi,
                seconds,
                *location,
                speed,
                Cog=12,
                TrueHeading=rng.choice([511, 1.5, 2**31]),
            )
        else:
            attributes = {
                "Type": rng.choice(_SHIP_TYPES),
                "Destination": rng.choice(_DESTINATIONS),
            }
            payload = make_profile_json(
                mmsi,
                seconds,
                Name=rng.choice([None, "", 'A "B"\n']),
                ImoNumber=2**63,
                **attributes,
            )
        payloads.append(
            _corrupt_payload(rng, payload) if rng.random() < 0.12 else payload
        )
    return payloads


def _corrupt_payload(rng, payload):
    reordered = dict(reversed(json.loads(payload).items()))
    return rng.choice(
        [
            None,
            "",
            "null",
            "17",
            f"[{payload}]",
            payload[: rng.randrange(len(payload))],
            payload[:-1],
            payload.replace('"MessageType": "', '"MessageType": "x'),
            payload.replace('"MessageType"', '"messagetype"'),
            payload.replace('"MessageType": "Ship', '"MessageType": "\\u0053hip'),
            payload.replace("2025-03", "2025-13"),
            json.dumps(reordered, indent=1),
            json.dumps(reordered | {"Message": [1], "MessageType": "Notice"}),
            json.dumps(reordered | {"MetaData": 5}),
        ]
    )


def _build_log_rows(rng, payloads, start_offset, row_factory):
    """Build one row per payload with ``row_factory``, spread over three Kafka partitions with offset gaps."""
    offsets = [start_offset, start_offset + 2**18 - 100, start_offset + 2**33]
    rows = []
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += (
            1 if rng.random() < 0.99 else rng.choice([2, 64, 65, 2**19])
        )
        kafka_ts = time_at(_DAY + index * 20, milliseconds=rng.choice([0, 1, 999]))
        received_ts = time_at(
            _DAY + index * 20,
            microseconds=rng.choice([0, 7, -1, -65_536, -rng.randrange(10**7)]),
        )
        ingest_ts = rng.choice(
            [f"{received_ts.isoformat()}+00:00"] * 8
            + [None, "soon", "2025-02-30T00:00:00+00:00"]
        )
        header = {
            "header_key": "ingest_ts",
            "header_value": ingest_ts and ingest_ts.encode(),
        }
        extra_header = {
            "header_key": rng.choice(["ingest_ts", "INGEST_TS", None]),
            "header_value": b"other",
        }
        kafka_fields = {
            "kafka_partition": partition,
            "kafka_offset": offsets[partition],
            "kafka_timestamp": kafka_ts,
        }
        ingest_fields = {
            "bronze_ingest_ts": time_at(_DAY, hours=index // 180 + 1),
            "edge_ingest_ts": ingest_ts,
        }
        headers = rng.choice(
            [None, [], [header], [header, extra_header], [extra_header, header]]
        )
        rows.append(
            row_factory(payload, **kafka_fields, **ingest_fields, headers=headers)
        )
    return rows


def _add_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * 70
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
