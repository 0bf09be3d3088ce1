"""Test that multi-step jobs share table scans and produce the same rows as running each step on its own.

All vessels and messages here are synthetic test data.
"""

import pytest
from pyspark.sql.functions import udf

from tests.building import (
    DEFAULT_MMSI,
    frames,
    lookups,
    make_position_json,
    positions,
    make_profile,
    make_profile_json,
    profiles,
    report,
    create_dataframe,
    values,
)
from tests.comparing import assert_same_rows
from tests.faults import crashing_after
from wakeline.analytics import dark, ports, tankers, tracks
from wakeline.functions.clock import DAY, HOUR
from wakeline.plans import gold
from wakeline.plans.refresh import Refresh, StageError
from wakeline.plans.watchlist import write_watchlist
from wakeline.settings import DarkRule
from wakeline.sources import schemas
from wakeline.sources.lake import Lake


class RowReadCounter:
    """Count the rows that Spark reads from DataFrames instrumented with ``on``."""

    def __init__(self, spark):
        self.rows = accumulator = spark.sparkContext.accumulator(0)
        self._tick = udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()

    def on(self, df):
        return df.filter(self._tick())

    def on_table(self, table):
        original_read = table.read
        table.read = lambda: self.on(original_read())
        return self


def make_edge_case_reports():
    """Build reports covering hour and day boundaries, a skewed day, exact and conflicting duplicates, and nulls."""
    boundaries = [
        report(1, second)
        for second in (-1, 0, 1800, 3599, 3600, 5401, DAY - 1, DAY, DAY + 3 * HOUR)
    ]
    skewed = [report(2, second // 2 * 400, sog=float(second)) for second in range(40)]
    nulls = [
        report(None, 0),
        report(None, DAY),
        report(1, 0, event_time=None),
        report(2, DAY, None, None, None),
    ]
    return [
        *boundaries,
        *boundaries[:3],
        *skewed,
        *nulls,
        report(3, 0, event_time=None),
    ]


def assert_table_matches(actual, expected):
    assert_same_rows(actual.select(*expected.columns).collect(), expected.collect())


def test_refresh_stages_share_table_scans(lake):
    bronze_frames = frames(
        lake.spark,
        [
            make_position_json(DEFAULT_MMSI, 0),
            make_position_json(DEFAULT_MMSI, HOUR),
            make_profile_json(DEFAULT_MMSI, 0, Type=80),
        ],
    )
    lake.bronze.append(bronze_frames.union(bronze_frames))
    counters = [
        RowReadCounter(lake.spark).on_table(table)
        for table in (lake.bronze, lake.positions, lake.ship_static)
    ]
    with crashing_after(gold, "write_tanker_indicators"), pytest.raises(
        StageError, match="after write_tanker"
    ):
        Refresh(lake, None, lookups(lake.spark), known_duplicate_offsets=3).run()
    # Expected scans: bronze for blocks and duplicates; positions for the summary, slots, cadence and
    # floating storage; profiles for the summary and tanker list.
    assert [
        counter.rows.value / row_count
        for counter, row_count in zip(counters, (6, 2, 2))
    ] == [2, 4, 2]


@pytest.mark.parametrize("threshold", [1799, 2 * HOUR])
def test_shared_slots_preserve_results_across_thresholds(cramped, tmp_path, threshold):
    lake = Lake(cramped, str(tmp_path))
    rule = DarkRule(threshold)
    countries = lookups(cramped).countries
    reports = positions(cramped, make_edge_case_reports())
    vessel_profiles = profiles(cramped, [make_profile(1, ship_type=80)])
    slots = dark.materialize_report_slots(reports, rule)
    events = gold.write_dark_events(lake, reports, countries, rule, slots)
    gold.write_tanker_indicators(lake, reports, vessel_profiles, countries, slots=slots)
    assert_table_matches(
        events, dark.dark_events(reports, rule, dark.LAST_KNOWN_COLUMNS)
    )
    assert_table_matches(
        lake.tanker_flow.read(), tankers.compute_hourly_flow(reports, vessel_profiles)
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_reports(), []], ids=["awkward", "empty"]
)
def test_stage_gold_scans_positions_three_times_and_profiles_once(lake, rows):
    reports = positions(lake.spark, rows)
    vessel_profiles = profiles(lake.spark, [make_profile(1, ship_type=80)])
    report_counter = RowReadCounter(lake.spark)
    profile_counter = RowReadCounter(lake.spark)
    staged = gold.stage_gold(
        lake,
        report_counter.on(reports),
        profile_counter.on(vessel_profiles),
        lookups(lake.spark).countries,
    )
    assert (report_counter.rows.value, profile_counter.rows.value) == (3 * len(rows), 1)

    events, flow, storage = gold.publish(staged)
    assert_table_matches(
        events, dark.dark_events(reports, last_known=dark.LAST_KNOWN_COLUMNS)
    )
    assert_table_matches(flow, tankers.compute_hourly_flow(reports, vessel_profiles))
    assert_table_matches(storage, tankers.floating_storage(reports, vessel_profiles))


def test_watchlist_scans_positions_five_times(lake):
    # A port call that spans a reporting gap, then two slow drifts at sea: one across midnight, and one
    # after another gap that is too short to count as loitering.
    in_port = [report(4, DAY + hours * HOUR, 1.5, 1.5, 0.0) for hours in (-6, -1.5)]
    drifting = [
        report(4, DAY + hours * HOUR, 2.1, 1.5, 1.0)
        for hours in (-1, -0.5, 0, 0.5, 1, 2, 2.5, 3)
    ]
    jumping = [report(5, DAY - 1), report(5, DAY, latitude=40.0)]
    rows = [*make_edge_case_reports(), *in_port, *drifting, *drifting, *jumping]
    reports = positions(lake.spark, rows)
    vessel_profiles = profiles(lake.spark, [make_profile(1, ship_type=80)])
    zones = create_dataframe(
        lake.spark, schemas.PORT_ZONES, [(1, "HARBOUR", 1.0, 1.0, 2.0, 2.0)]
    )
    counter = RowReadCounter(lake.spark)
    vessels = write_watchlist(
        lake, counter.on(reports), vessel_profiles, zones, lookups(lake.spark).countries
    )
    assert counter.rows.value == 5 * len(rows)

    actual = values(
        vessels, "mmsi", "port_calls", "loitering_episodes", "position_jumps"
    )
    assert actual == [
        (None, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 1),
        (3, 0, 0, 0),
        (4, 1, 1, 0),
        (5, 0, 0, 1),
    ]
    # The leg ending at vessel 2's report with null coordinates counts as a jump, even outside the watchlist.
    assert values(tracks.position_jumps(reports), "mmsi") == [2, 5]
    assert_table_matches(lake.port_calls.read(), ports.port_calls(reports, zones))
    assert_table_matches(
        lake.loitering_episodes.read(), ports.loitering_episodes(reports, zones)
    )
