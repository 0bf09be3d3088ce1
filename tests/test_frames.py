"""Tests for decoding and publishing frames. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, collect_list, count, count_distinct

from tests.building import (
    DEFAULT_MMSI,
    time_at,
    frames,
    lookups,
    make_position_json,
    make_profile_json,
    record,
    create_dataframe,
    values,
)
from wakeline.analytics.frames import (
    decode,
    get_rejected_reports,
    to_bronze,
    to_log_records,
    to_silver_profiles,
    get_valid_reports,
)
from wakeline.analytics.geofence import filter_frames_in_boxes
from wakeline.functions.frames import FRAME_FIELDS
from wakeline.plans.publish import publish_to_folder
from wakeline.sources.schemas import LOG_RECORDS


def decode_payloads(spark, payloads):
    return (
        decode(frames(spark, payloads), list(FRAME_FIELDS))
        .orderBy("kafka_offset")
        .select(*FRAME_FIELDS)
        .collect()
    )


def test_truncated_and_non_object_payloads_decode_to_nulls(spark):
    valid_payload = make_position_json(DEFAULT_MMSI, 0)
    mistyped_payload = make_position_json("quoted", 0, sog="fast")
    truncated = [
        payload[:length]
        for payload in (valid_payload, mistyped_payload)
        for length in range(len(payload))
    ]
    payloads = [
        None,
        "plain words",
        "7",
        '"text"',
        "null",
        "[]",
        f"[{valid_payload}]",
        *truncated,
    ]
    rows = decode_payloads(spark, payloads)
    assert len(rows) == len(payloads)
    assert {value for row in rows for value in row} == {None}


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_values = ["7", "", "NaN", True, [1, [2]], {"Cog": 9, "deep": {"Sog": 1}}]
    baseline, *mistyped_rows = decode_payloads(
        spark,
        [
            make_position_json(DEFAULT_MMSI, 0, sog=sog, Cog=3)
            for sog in [None, *invalid_values]
        ],
    )
    assert (
        baseline.mmsi,
        baseline.event_time,
        baseline.longitude,
        baseline.sog,
        baseline.cog,
    ) == (DEFAULT_MMSI, time_at(), 20.0, None, 3.0)
    assert mistyped_rows == [baseline] * len(invalid_values)


def test_integer_fields_are_null_on_fraction_or_overflow(spark):
    rows = decode_payloads(
        spark,
        [
            make_profile_json(DEFAULT_MMSI, 0, Type=number, ImoNumber=number)
            for number in (7.5, 2**31, 2**63)
        ],
    )
    assert [(row.ship_type, row.imo) for row in rows] == [
        (None, None),
        (None, 2**31),
        (None, None),
    ]
    assert {row.mmsi for row in rows} == {DEFAULT_MMSI}


def test_decode_ignores_formatting_key_order_and_extra_fields(spark):
    payload = make_profile_json(DEFAULT_MMSI, 0, Name=' Ø "x" ', Type=80)
    reordered = {
        "mmsi": 1,
        "Extra": [{}],
        **dict(reversed(json.loads(payload).items())),
    }
    original_row, reordered_row = decode_payloads(
        spark, [payload, json.dumps(reordered, indent=2, ensure_ascii=False)]
    )
    assert original_row == reordered_row
    assert original_row.static_name == ' Ø "x" '


def test_profiles_are_enriched_with_name_destination_and_flag(spark):
    payloads = [
        make_profile_json(DEFAULT_MMSI, 0, Name="", Destination="nl/rtm"),
        make_profile_json(700000001, 0, Destination="Pier 9!"),
        make_profile_json(2440001, 0, Name="BUOY", Destination="none").replace(
            ': "ShipS', ': "\\u0053hipS'
        ),
    ]
    silver_df = to_silver_profiles(frames(spark, payloads), lookups(spark))
    assert values(silver_df, "mid", "flag_country", "ship_name", "destination") == [
        (None, "Unknown", "BUOY", None),
        ("244", "Lowland", "", "ROTTERDAM"),
        ("700", "Unknown", "TEST SHIP  ", "PIER 9"),
    ]


def test_message_type_supports_unicode_escapes(spark):
    escaped_payloads = [
        make_position_json(mmsi, 0).replace("Position", "\\u0050osition")
        for mmsi in (DEFAULT_MMSI, 7)
    ]
    frames_df = frames(
        spark,
        [*escaped_payloads, make_profile_json(DEFAULT_MMSI, 0, Name="PositionReport")],
    )
    assert values(get_valid_reports(frames_df), "mmsi") == [DEFAULT_MMSI]
    assert values(get_rejected_reports(frames_df), "mmsi") == [7]


def test_bronze_uses_first_ingest_ts_header(spark):
    header_cases = [
        None,
        [],
        [("Ingest_Ts", b"a")],
        [("ingest_ts", None), ("ingest_ts", b"b")],
        [("relay", b"c"), ("ingest_ts", b"d"), ("ingest_ts", b"e")],
    ]
    bronze_df = to_bronze(
        create_dataframe(
            spark,
            LOG_RECORDS,
            [record("é {", headers=headers) for headers in header_cases],
        )
    )
    assert [
        ingest_ts
        for _, ingest_ts in values(bronze_df, "kafka_offset", "edge_ingest_ts")
    ] == [None, None, None, None, "d"]
    assert set(values(bronze_df, "raw_payload")) == {"é {"}


def test_message_key_is_unvalidated_mmsi(spark):
    expected_keys = {
        make_position_json(7, 0): "7",
        make_position_json("x y", 0): "x y",
        make_position_json("", 0): None,
        "[": None,
    }
    records_df = to_log_records(frames(spark, [*expected_keys, None]))
    assert (
        dict(
            records_df.select(
                col("value").cast("string"), col("key").cast("string")
            ).collect()
        )
        == expected_keys
    )


def test_publish_partitions_by_key_and_distributes_null_keys(spark, tmp_path):
    payloads = [make_position_json(DEFAULT_MMSI + i % 5, i) for i in range(40)] + [
        "?"
    ] * 40
    records_df = publish_to_folder(
        frames(spark, payloads).repartition(4), str(tmp_path / "log"), partitions=3
    )
    partition_count = count_distinct("kafka_partition").alias("partitions")
    key_stats_df = records_df.groupBy("msg_key").agg(
        partition_count, count("*").alias("n")
    )
    assert values(key_stats_df, "partitions", "n") == [(1, 8)] * 5 + [(3, 40)]
    for _, offsets in (
        records_df.groupBy("kafka_partition")
        .agg(collect_list("kafka_offset"))
        .collect()
    ):
        assert sorted(offsets) == list(range(len(offsets)))


def test_overlapping_boxes_do_not_duplicate_frames(spark):
    payloads = [
        make_position_json(DEFAULT_MMSI, 0, 1, 1),
        make_position_json(DEFAULT_MMSI, 1, 2, 2),
        make_position_json(DEFAULT_MMSI, 2, None, 1),
    ]
    assert values(
        filter_frames_in_boxes(frames(spark, payloads), "0,0,1,1;1,1,1.5,3"),
        "event_time",
    ) == [time_at(0)]
    with pytest.raises(ValueError):
        filter_frames_in_boxes(frames(spark, payloads), "")
