"""The vessel behaviour job, which builds the gold event tables and a watchlist of per-vessel risk indicators."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, zeroifnull

from wakeline.analytics import dark, encounters, ports, tankers, tracks
from wakeline.analytics.profiles import find_identity_groups, with_draughts
from wakeline.functions.clock import utc_now
from wakeline.operators.picking import union_by_name
from wakeline.plans import gold
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.scratch import materialize
from wakeline.settings import (
    DEFAULT_DARK_RULE,
    DEFAULT_STORAGE_RULE,
    DarkRule,
    StorageRule,
)
from wakeline.sources.lake import Lake
from wakeline.sources.tables import SnapshotTable, SnapshotVersion

_METRIC_COLUMNS = (
    "dark_events",
    "dark_seconds",
    "port_calls",
    "loitering_episodes",
    "position_jumps",
    "dark_draught_changes",
    "encounter_partners",
    "linked_identities",
)
_NON_RISK_COLUMNS = ("dark_seconds", "port_calls")


def write_watchlist(
    lake: Lake,
    positions: DataFrame,
    profiles: DataFrame,
    zones: DataFrame,
    countries: DataFrame,
    dark_rule: DarkRule = DEFAULT_DARK_RULE,
    storage_rule: StorageRule = DEFAULT_STORAGE_RULE,
) -> DataFrame:
    """Overwrite the dark events, port calls, loitering episodes and watchlist, and return the written watchlist.

    The watchlist is aggregated from the staged event tables. Nothing is published until all four are staged.
    """

    def stage_table(table: SnapshotTable, df: DataFrame) -> SnapshotVersion:
        return table.stage(df.withColumn("gold_computed_ts", utc_now()))

    def stage_stays() -> tuple[SnapshotVersion, SnapshotVersion]:
        stays = ports.materialize_stays(positions, zones, vessel_days)
        return (
            stage_table(
                lake.port_calls, ports.port_calls(positions, zones, stays=stays)
            ),
            stage_table(
                lake.loitering_episodes,
                ports.loitering_episodes(positions, zones, stays=stays),
            ),
        )

    known_tankers = tankers.materialize_tankers(profiles)
    slots = dark.materialize_report_slots(positions, dark_rule)
    vessel_days = materialize(dark.aggregate_vessel_days(slots))
    (
        events_version,
        (calls_version, episodes_version),
        tanker_indicators,
        identity_groups,
    ) = run_concurrently(
        lake.spark,
        lambda: gold.stage_dark_events(lake, positions, countries, dark_rule, slots),
        stage_stays,
        lambda: _tanker_indicators(
            tankers.materialize_tanker_reports(positions, known_tankers),
            known_tankers,
            storage_rule,
        ),
        lambda: find_identity_groups(profiles),
    )
    tanker_gaps = tankers.filter_tankers(
        events_version.read().select("mmsi", "dark_start", "dark_end"), known_tankers
    )
    dark_draught_changes = with_draughts(
        tanker_gaps, "dark_start", "dark_end", profiles
    ).dropna(subset="direction")
    indicators = union_by_name(
        _to_indicator_rows(vessel_days, "days_heard"),
        _to_indicator_rows(known_tankers, "is_tanker"),
        _to_indicator_rows(
            events_version.read(),
            "dark_events",
            col("gap_seconds").alias("dark_seconds"),
        ),
        _to_indicator_rows(calls_version.read(), "port_calls"),
        _to_indicator_rows(episodes_version.read(), "loitering_episodes"),
        _to_indicator_rows(
            tracks.position_jumps(positions, vessel_days), "position_jumps"
        ),
        _to_indicator_rows(dark_draught_changes, "dark_draught_changes"),
        identity_groups.select(
            "mmsi", (col("group_size") - 1).alias("linked_identities")
        ),
        tanker_indicators,
    )
    watchlist_version = lake.watchlist.stage(
        gold.with_flag_and_run_timestamp(_aggregate_by_vessel(indicators), countries)
    )
    gold.publish(
        {
            lake.dark_events: events_version,
            lake.port_calls: calls_version,
            lake.loitering_episodes: episodes_version,
        }
    )
    return lake.watchlist.publish(watchlist_version)


def _to_indicator_rows(df: DataFrame, name: str, *extra_columns: Column) -> DataFrame:
    return df.select("mmsi", lit(1).alias(name), *extra_columns)


def _tanker_indicators(
    reports: DataFrame, known_tankers: DataFrame, rule: StorageRule
) -> DataFrame:
    partners = encounters.find_tanker_encounters(reports, known_tankers).select(
        explode(array("mmsi_a", "mmsi_b")).alias("mmsi")
    )
    storage_candidates = tankers.floating_storage(reports, known_tankers, rule).filter(
        "is_floating_storage"
    )
    return union_by_name(
        _to_indicator_rows(partners, "encounter_partners"),
        _to_indicator_rows(storage_candidates, "is_floating_storage"),
    )


def _aggregate_by_vessel(indicators: DataFrame) -> DataFrame:
    """Aggregate all indicators per vessel in a single group-by, avoiding a join for each indicator type."""
    is_tanker, is_storage = (
        (count(name) > 0).alias(name) for name in ("is_tanker", "is_floating_storage")
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS)
    vessels = indicators.groupBy("mmsi").agg(
        count("days_heard").alias("days_heard"), is_tanker, *totals, is_storage
    )
    risk_signals = [
        col("is_floating_storage"),
        *(col(name) > 0 for name in _METRIC_COLUMNS if name not in _NON_RISK_COLUMNS),
    ]
    signal_count = reduce(operator.add, (signal.cast("int") for signal in risk_signals))
    return (
        vessels.filter("days_heard > 0")
        .drop("days_heard")
        .withColumn("signals", signal_count)
    )
