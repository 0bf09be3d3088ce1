"""Tests that streaming tables converge to the batch result regardless of arrival order, batching or crashes."""

import itertools
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import DEFAULT_MMSI, time_at, positions, report, values
from tests.comparing import assert_matches_sql
from tests.faults import Crash, crashing_after
from tests.hostile import SCHEMAS
from wakeline.analytics.frames import to_bronze
from wakeline.analytics.tracks import map_positions_to_regions
from wakeline.functions.clock import DAY
from wakeline.queries import live
from wakeline.sources.capture import Capture
from wakeline.sources.tables import KeyedTable, stream_parquet
from wakeline.streaming import monitors
from wakeline.streaming.ledgers import CrossingLedger, DarkGapLedger

MONITORS = {
    "dark_alerts": ("position_history", live.STREAM_DARK_ALERTS_SQL),
    "region_crossings": ("position_history", live.STREAM_REGION_CROSSINGS_SQL),
    "tanker_flow": ("bronze_frames", live.STREAM_TANKER_FLOW_SQL),
    "feed_quality": ("log_records", live.STREAM_QUALITY_MONITOR_SQL),
    "fleet_state": ("log_records", live.STREAM_FLEET_STATE_SQL),
}


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_matches_batch_result_after_out_of_order_input_and_crash(
    lake, tmp_path, hostile_capture, name
):
    source_table, reference_sql = MONITORS[name]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_file(file):
        shutil.copy(file, input_dir)
        stream_df = stream_parquet(lake.spark, str(input_dir), SCHEMAS[source_table])
        inputs = [to_bronze(stream_df) if source_table == "log_records" else stream_df]
        if name == "tanker_flow":
            inputs.append(Capture(lake.spark, hostile_capture).profiles())
        return getattr(monitors, name)(*inputs, lake).drained()

    first_file, second_file, third_file = sorted(
        Path(hostile_capture, f"{source_table}.parquet").iterdir()
    )
    process_file(first_file)
    with crashing_after(KeyedTable, "upsert"), pytest.raises(StreamingQueryException):
        process_file(second_file)
    assert_matches_sql(process_file(third_file), reference_sql, hostile_capture)


def test_late_report_splits_stored_gap_idempotently(lake):
    ledger = DarkGapLedger(lake)

    def apply_batch(*seconds):
        changes_df = ledger.apply(
            positions(lake.spark, [report(DEFAULT_MMSI, second) for second in seconds])
        )
        return values(changes_df, "dark_start", "dark_end", "withdrawn")

    assert apply_batch(0, 1000, 2000, 3000, 4 * DAY) == [
        (time_at(3000), time_at(4 * DAY), False)
    ]
    assert apply_batch(4 * DAY - 1800) == [
        (time_at(3000), time_at(4 * DAY - 1800), False),
        (time_at(3000), time_at(4 * DAY), True),
    ]
    assert apply_batch(4 * DAY - 1800) == []
    assert values(ledger.read(), "dark_start", "dark_end") == [
        (time_at(3000), time_at(4 * DAY - 1800))
    ]


def test_stored_gaps_match_full_recompute_after_each_batch(lake):
    rng = random.Random(3)
    ledger = DarkGapLedger(lake)
    seen = set()
    for batch_size in (200, 400, 0, 800):
        batch = [
            (rng.randrange(150), rng.randrange(-12, 12) * 900 + rng.randrange(2))
            for _ in range(batch_size)
        ]
        ledger.apply(positions(lake.spark, itertools.starmap(report, batch)))
        seen.update(batch)
        pairs = itertools.pairwise(sorted(seen))
        expected = [
            (mmsi, time_at(start), time_at(end))
            for (mmsi, start), (next_mmsi, end) in pairs
            if mmsi == next_mmsi and end - start > 1800
        ]
        assert values(ledger.read(), "mmsi", "dark_start", "dark_end") == expected


def test_duplicate_with_earlier_offset_retracts_crossings_after_crash(lake):
    ledger = CrossingLedger(lake)
    track = [
        report(DEFAULT_MMSI, 0),
        report(DEFAULT_MMSI, DAY, 51.0, 3.0),
        report(DEFAULT_MMSI, 2 * DAY),
    ]
    ledger.apply(map_positions_to_regions(positions(lake.spark, track)))
    assert ledger.read().count() == 2
    correction_df = map_positions_to_regions(
        positions(lake.spark, [report(DEFAULT_MMSI, DAY, kafka_offset=0)])
    )
    with crashing_after(KeyedTable, "upsert", calls=2), pytest.raises(Crash):
        ledger.apply(correction_df)
    ledger.apply(correction_df)
    assert ledger.read().count() == 0
