"""Unit tests for the column functions, using hand-picked inputs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.building import START_TIME, create_dataframe
from wakeline.analytics.dark import confidence
from wakeline.functions import clock, geo, vessels
from wakeline.functions.columns import exact_mean, percent, round_half_up, safe_ratio
from wakeline.functions.destinations import clean_destination, is_valid_destination
from wakeline.functions.frames import parse_event_time, parse_receiver_time
from wakeline.functions.quality import rejection_reason
from wakeline.settings import DarkRule, StorageRule


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against ``cases``, which maps inputs (tuples if multi-column) to expected results."""
    inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
    results = [
        row[0]
        for row in create_dataframe(spark, schema, inputs).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_mid_is_extracted_only_from_ship_mmsis(spark):
    ship_cases = {200000000: "200", 477995000: "477", 799999999: "799"}
    non_ship_cases = dict.fromkeys(
        [None, -477995000, 4779950, 199999999, 800000000, 4779950001]
    )
    assert_expression_results(
        spark, "x bigint", vessels.ship_mid("x"), ship_cases | non_ship_cases
    )


def test_tanker_codes(spark):
    assert_expression_results(
        spark,
        "x int",
        vessels.is_tanker_type("x"),
        {79: False, 80: True, 89: True, 90: False},
    )


def test_classify_vessel_handles_known_and_unknown_codes(spark):
    known_cases = {
        30: "Fishing",
        37: "Pleasure / sailing",
        52: "Tug & tow",
        53: "Service / port craft",
        69: "Passenger",
    }
    unknown_cases = dict.fromkeys([None, -80, 0, 38, 59, 90, 800], "Unknown / other")
    assert_expression_results(
        spark, "x int", vessels.classify_vessel("x"), known_cases | unknown_cases
    )


def test_classify_product_uses_hazard_digit(spark):
    cases = {
        None: "Unspecified cargo",
        0: "Unspecified cargo",
        -1: "Non-cargo (service · fishing · other)",
        74: "Hazardous dry cargo",
        75: "Containers & general cargo",
        84: "Chemicals & hazardous liquids",
        85: "Crude oil & petroleum products",
    }
    assert_expression_results(spark, "x int", vessels.classify_product("x"), cases)


def test_destination_cleaning(spark):
    cases = {
        None: None,
        "\t nl-rtm >>": "NL RTM",
        "Große   Werft": "GROSSE WERFT",
        "Sète": "S TE",
        "???": "",
    }
    assert_expression_results(spark, "x string", clean_destination("x"), cases)


def test_placeholder_destinations_are_invalid(spark):
    cases = {
        "n.a.": False,
        "For Order": False,
        "-": False,
        "for orders": True,
        "nile": True,
        None: None,
    }
    assert_expression_results(
        spark, "x string", is_valid_destination(clean_destination("x")), cases
    )


def test_rejection_reason_is_first_failed_check(spark):
    mmsi = 244000001
    cases = {
        (mmsi, START_TIME, 90.0, -180.0, 102.3): None,
        (mmsi, START_TIME, 0.0, 0.1, None): None,
        (None, None, 91.0, 181.0, -1.0): "INVALID_MMSI",
        (mmsi, None, 91.0, 181.0, -1.0): "BAD_EVENT_TIME",
        (mmsi, START_TIME, None, 181.0, -1.0): "BAD_LAT",
        (mmsi, START_TIME, float("nan"), 1.0, 1.0): "BAD_LAT",
        (mmsi, START_TIME, 0.0, 181.0, -1.0): "BAD_LON",
        (mmsi, START_TIME, -0.0, 0.0, -1.0): "NULL_ISLAND",
        (mmsi, START_TIME, 1.0, 1.0, -0.1): "IMPLAUSIBLE_SOG",
        (mmsi, START_TIME, 1.0, 1.0, 102.4): "IMPLAUSIBLE_SOG",
    }
    schema = "mmsi bigint, event_time timestamp_ntz, latitude double, longitude double, sog double"
    assert_expression_results(spark, schema, rejection_reason(), cases)


def test_parse_event_time_accepts_only_valid_timestamps(spark):
    # The second timestamp falls in a DST gap in the session time zone.
    valid_cases = {
        "2024-02-29 23:59:59.999999999 +0000 UTC": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "2025-02-29 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09T01:00:00",
        " 2025-03-09 01:00:00",
    ]
    assert_expression_results(
        spark,
        "x string",
        parse_event_time("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_receiver_time_preserves_microseconds(spark):
    cases = {
        "2025-03-09T02:30:00.5+00:00": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-09T02:30:00+00:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00+01:00": None,
        "2025-03-09": None,
    }
    assert_expression_results(spark, "x string", parse_receiver_time("x"), cases)


def test_truncate_to_hour_ignores_session_timezone_and_floors_before_epoch(spark):
    cases = {
        datetime(2025, 3, 9, 2, 59, 59, 999_999): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 23),
    }
    assert_expression_results(
        spark, "x timestamp_ntz", clock.truncate_to_hour("x"), cases
    )


def test_time_conversions_ignore_session_timezone_and_floor_before_epoch(spark):
    cases = {
        datetime(2025, 3, 9, 2, 59, 59): 1_741_489_199,
        datetime(1969, 12, 31, 23, 59, 59): -1,
    }
    assert_expression_results(spark, "x timestamp_ntz", clock.epoch_seconds("x"), cases)
    assert_expression_results(
        spark,
        "x timestamp_ntz",
        clock.slot_number("x", 600),
        {ts: seconds // 600 for ts, seconds in cases.items()},
    )
    assert_expression_results(
        spark,
        "x timestamp_ntz",
        clock.from_instant(clock.to_instant("x")),
        {ts: ts for ts in cases},
    )


def test_timestamp_formatting(spark):
    ts = datetime(2025, 3, 9, 2, 0, 59, 250_000)
    assert_expression_results(
        spark, "x timestamp_ntz", clock.format_minute("x"), {ts: "2025-03-09 02:00"}
    )
    assert_expression_results(
        spark, "x timestamp_ntz", clock.format_hour_label("x"), {ts: "03-09 02:00"}
    )
    assert_expression_results(
        spark,
        "x timestamp_ntz",
        clock.format_iso_timestamp("x"),
        {ts: "2025-03-09T02:00:59.25Z", None: None},
    )


def test_distance_uses_shortest_great_circle_path(spark):
    expected_nm = {
        (0, 179.5, 0, -179.5): 60,
        (89, 0, 89, 180): 120,
        (10, 20, -10, -160): 10_800,
        (5, 5, 5, 5): 0,
    }
    cases = {
        endpoints: pytest.approx(distance, abs=1e-3)
        for endpoints, distance in expected_nm.items()
    }
    assert_expression_results(
        spark, "a double, b double, c double, d double", geo.distance_nm(*"abcd"), cases
    )


def test_box_diagonal_scales_width_by_latitude(spark):
    expected_nm = {
        (7, 7, 7, 7): 0,
        (7, 7, 9, 7): 120,
        (60, 0, 60, 2): 60,
        (58.5, 0, 61.5, 8): 300,
    }
    cases = {box: pytest.approx(diagonal) for box, diagonal in expected_nm.items()}
    assert_expression_results(
        spark,
        "a double, b double, c double, d double",
        geo.box_diagonal_nm(*map(col, "abcd")),
        cases,
    )


def test_region_bounds_are_inclusive(spark):
    cases = {
        (24.2, 58.2): "Strait of Hormuz",
        (24.1999, 58.2): geo.OPEN_WATER,
        (None, 58.2): geo.OPEN_WATER,
    }
    assert_expression_results(
        spark, "a double, b double", geo.lookup_region("a", "b"), cases
    )


def test_parse_boxes_accepts_valid_input():
    assert geo.parse_boxes(" -1, .5,+2,3. ;; 4,5,6,7;") == [
        geo.BoundingBox(-1, 0.5, 2, 3),
        geo.BoundingBox(4, 5, 6, 7),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ; ",
        "1,2,3",
        "1,2,3,4,5",
        "a,b,c,d",
        "nan,0,1,1",
        "0,0,91,1",
        "0,-181,1,1",
        "1,0,1,1",
        "0,0,1,1;2",
    ],
)
def test_parse_boxes_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        geo.parse_boxes(text)


def test_confidence_increases_with_gap_and_is_capped_at_one(spark):
    cases = {
        (0, 600.0): 0.0,
        (1803, 1000.0): 0.4508,
        (2400, 600.0): 1.0,
        (10**12, 600.0): 1.0,
        (3, 0.0): 0.75,
    }
    assert_expression_results(
        spark, "a bigint, b double", confidence("a", "b", 4.0), cases
    )


def test_ratios_and_percentages(spark):
    assert_expression_results(
        spark, "a bigint, b bigint", safe_ratio("a", "b"), {(0, 0): 0.0, (1, 4): 0.25}
    )
    assert_expression_results(
        spark, "a bigint, b bigint", percent("a", "b"), {(23, 80): 28.8, (1, 2000): 0.1}
    )


def test_exact_mean_rounds_half_up_without_float_error(spark):
    speeds_df = create_dataframe(spark, "x double", [(0.1,), (4.6,), (None,)])
    assert (0.1 + 4.6) / 2 < 2.35
    assert speeds_df.agg(round_half_up(exact_mean("x"), 1)).first()[0] == 2.4


@pytest.mark.parametrize(
    "build",
    [lambda: DarkRule(0), lambda: DarkRule(60, 0), lambda: StorageRule(radius_nm=-1)],
)
def test_rules_reject_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
