"""Tests for bronze and silver stream recovery after restarts, crashes and checkpoint loss."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    DEFAULT_MMSI,
    time_at,
    frames,
    append_parquet_file,
    lookups,
    make_position_json,
    make_profile_json,
    record,
    values,
)
from tests.faults import Crash, crashing_after
from wakeline.functions.clock import HOUR
from wakeline.plans import maintenance
from wakeline.sources.schemas import LOG_RECORDS
from wakeline.sources.tables import stream_log
from wakeline.streaming import bronze, silver
from wakeline.streaming.runner import await_streams


@pytest.fixture
def ingest(lake, tmp_path):
    """Append records with the given offsets to the log, ingest them, and return the offsets in bronze."""

    def run(*offsets):
        append_parquet_file(
            tmp_path / "log",
            LOG_RECORDS,
            [record("the same body", kafka_offset=offset) for offset in offsets],
        )
        await_streams(
            bronze.start_ingest(stream_log(lake.spark, str(tmp_path / "log")), lake)
        )
        return values(lake.bronze.read(), "kafka_offset")

    return run


@pytest.fixture
def refine(lake):
    """Append a report per (second, speed) to bronze, run the positions stream, and return silver's times and speeds."""

    def run(*reports, lateness="2 hours"):
        if reports:
            lake.bronze.append(
                frames(
                    lake.spark,
                    [
                        make_position_json(DEFAULT_MMSI, second, sog=sog)
                        for second, sog in reports
                    ],
                )
            )
        await_streams(
            silver.start_positions(lake, lookups(lake.spark).countries, lateness)
        )
        return values(lake.positions.read(), "event_time", "sog")

    return run


def test_bronze_write_is_idempotent_after_crash_before_checkpoint(ingest, lake):
    assert ingest(1, 2) == [1, 2]
    with crashing_after(lake.bronze, "append"), pytest.raises(StreamingQueryException):
        ingest(3)
    assert ingest(4) == [1, 2, 3, 4]


def test_bronze_recovers_when_records_expire_before_batch_replay(
    ingest, lake, tmp_path
):
    with crashing_after(lake.bronze, "commits"), pytest.raises(StreamingQueryException):
        ingest(1, 2)
    (expired_file,) = (tmp_path / "log").iterdir()
    expired_file.unlink()
    assert ingest(3) == [3]


def test_bronze_recovers_from_checkpoint_loss_without_duplicates(
    ingest, lake, monkeypatch
):
    ingest(5, 7)
    monkeypatch.setattr(
        lake, "checkpoint", lambda stream: lake.path(f"new-checkpoints/{stream}")
    )
    assert ingest(4, 6, 8) == [4, 5, 6, 7, 8]
    assert ingest() == [4, 5, 6, 7, 8]
    assert bronze.summarize(lake).first().asDict() == {"rows": 5, "duplicate_groups": 0}


def test_positions_preserve_dedup_state_and_watermark_across_restart(refine):
    assert refine((3 * HOUR, 1), (0, 2), (3 * HOUR, 3)) == [
        (time_at(0), 2),
        (time_at(3 * HOUR), 1),
    ]
    after_restart = refine((3 * HOUR, 4), (0, 5), (HOUR, 6), (HOUR + 1, 7))
    assert after_restart == [
        (time_at(0), 2),
        (time_at(HOUR + 1), 7),
        (time_at(3 * HOUR), 1),
    ]
    assert refine() == after_restart


def test_positions_deduplicate_against_replayed_batch(refine, lake):
    with crashing_after(lake.positions, "append"), pytest.raises(
        StreamingQueryException
    ):
        refine((0, 1))
    assert refine((0, 2), (1, 3)) == [(time_at(0), 1), (time_at(1), 3)]


def test_lateness_limit_bounds_dedup_state_per_batch(lake):
    original, key_counts = silver.remembered, []

    def record_key_count(*args):
        key_counts.append((keys := original(*args)).count())
        return keys

    for batch_index in range(3):
        minutes = range(100 * batch_index + 100)
        lake.bronze.append(
            frames(
                lake.spark,
                [make_position_json(DEFAULT_MMSI, minute * 60) for minute in minutes],
            )
        )
        with patch.object(silver, "remembered", record_key_count):
            await_streams(
                query := silver.start_positions(
                    lake, lookups(lake.spark).countries, "10 minutes"
                )
            )
        assert [progress["stateOperators"] for progress in query.recentProgress] == [[]]
    assert lake.positions.read().count() == 300
    assert key_counts == [10, 10]


def test_merge_backfills_dropped_reports_and_stream_does_not_duplicate_them(
    refine, lake
):
    refine((HOUR, 1), lateness="1 minute")
    assert refine((0, 2), lateness="1 minute") == [(time_at(HOUR), 1)]
    lake.bronze.append(
        frames(lake.spark, [make_position_json(DEFAULT_MMSI, HOUR + 1, sog=3)])
    )

    def merge():
        inserted = maintenance.merge_reports(
            lake.positions, lake.bronze.read(), lookups(lake.spark).countries
        )
        return values(inserted, "sog", "flag_country", "is_backfill")

    assert merge() == [(2, "Lowland", True), (3, "Lowland", False)]
    assert merge() == []
    assert refine(lateness="1 minute") == [
        (time_at(0), 2),
        (time_at(HOUR), 1),
        (time_at(HOUR + 1), 3),
    ]


def test_streams_resume_after_silver_rebuild(lake):
    def append_batch(second):
        payloads = [
            make_position_json(DEFAULT_MMSI, second),
            make_position_json(7, second),
            make_profile_json(DEFAULT_MMSI, second),
            "?",
        ]
        lake.bronze.append(frames(lake.spark, payloads))

    append_batch(0)
    maintenance.rebuild_silver(lake, lookups(lake.spark))
    append_batch(1)
    await_streams(silver.start_all(lake, lookups(lake.spark)))
    assert silver.summarize(lake).first() == (2, 2, 2, 0.5, 0)


def test_stream_skips_duplicate_check_after_catching_up_with_another_writer(
    ingest, lake
):
    lake.bronze.append(frames(lake.spark, ["stored by another writer"]))
    with patch.object(
        lake.bronze, "lacking", wraps=lake.bronze.lacking
    ) as duplicate_check:
        assert [len(ingest(offset)) for offset in range(4)] == [2, 3, 4, 5]
    assert duplicate_check.call_count == 2


def test_ingest_fails_on_null_offset(ingest):
    with pytest.raises(StreamingQueryException, match="lacks its partition or offset"):
        ingest(None)


def test_silver_tables_track_progress_independently(lake):
    payloads = [
        make_position_json(DEFAULT_MMSI, 0),
        make_position_json(DEFAULT_MMSI, 9 * HOUR),
        make_position_json(7, 0),
        make_profile_json(DEFAULT_MMSI, 0),
    ]
    lake.bronze.append(frames(lake.spark, payloads))
    with patch.object(lake.quarantine, "append", side_effect=Crash), pytest.raises(
        StreamingQueryException
    ):
        await_streams(silver.start_all(lake, lookups(lake.spark)))
    assert silver.summarize(lake).first()[:3] == (2, 0, 1)

    await_streams(silver.start_all(lake, lookups(lake.spark)))
    assert silver.summarize(lake).first()[:3] == (2, 1, 1)
    assert +silver.totals(lake)[1] == {
        "frames": 4,
        "positions_added": 2,
        "quarantined": 1,
        "profiles": 1,
    }


def test_stream_failure_stops_other_streams(lake):
    lake.bronze.append(frames(lake.spark, [make_position_json(7, 0)]))
    with crashing_after(lake.quarantine, "append"), pytest.raises(
        StreamingQueryException
    ):
        await_streams(
            silver.start_ship_static(lake, lookups(lake.spark), "1 hour"),
            silver.start_quarantine(lake, "1 hour"),
        )
    assert lake.spark.streams.active == []
