"""Streaming monitors that maintain live tables. Final results are independent of batching, order and restarts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.analytics import tankers
from wakeline.analytics.audits import compute_windowed_quality
from wakeline.analytics.fleet import get_latest_messages
from wakeline.analytics.frames import get_valid_reports
from wakeline.analytics.tracks import map_positions_to_regions
from wakeline.operators.joins import lookup_join, materialize_unless_small
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule
from wakeline.sources.lake import Lake
from wakeline.sources.schemas import REPORT_KEY
from wakeline.sources.tables import KeyedTable
from wakeline.streaming.ledgers import CrossingLedger, DarkGapLedger
from wakeline.streaming.runner import idempotent_batch_writer, start, await_streams


class Monitor(NamedTuple):
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        await_streams(self.query)
        return self.read()


def dark_alerts(
    positions: DataFrame,
    lake: Lake,
    rule: DarkRule = DEFAULT_DARK_RULE,
    every: str | None = None,
) -> Monitor:
    """Emit an alert when a vessel reappears after a reporting gap; retract or split it if late reports fill the gap."""
    ledger = DarkGapLedger(lake, rule)
    query = start(
        positions.select(*REPORT_KEY),
        lake.checkpoint("dark_alerts"),
        idempotent_batch_writer(ledger.apply),
        every,
    )
    return Monitor(query, ledger.read)


def region_crossings(
    positions: DataFrame, lake: Lake, every: str | None = None
) -> Monitor:
    """Track vessels entering and leaving the monitored regions, correcting the results as late reports arrive."""
    ledger = CrossingLedger(lake)
    query = start(
        map_positions_to_regions(positions),
        lake.checkpoint("region_crossings"),
        idempotent_batch_writer(ledger.apply),
        every,
    )
    return Monitor(query, ledger.read)


def tanker_flow(
    frames: DataFrame, profiles: DataFrame, lake: Lake, every: str | None = None
) -> Monitor:
    """Maintain exact hourly vessel and tanker counts, using the tankers listed in ``profiles`` at startup.

    A report counts toward its event-time hour however late it arrives, so no hour can ever be evicted.
    Hourly vessel presence is therefore stored in a table partitioned by day rather than in streaming
    state, and each micro-batch recomputes only the affected hours.
    """
    known_tankers = materialize_unless_small(tankers.get_tankers(profiles))
    presence_table = lake.hourly_presence
    flow_table = lake.live_flow

    def update_hourly_counts(reports: DataFrame) -> None:
        batch_presence = presence_table.append(tankers.hourly_presence(reports))
        affected_presence = lookup_join(
            presence_table.read_days_of(batch_presence),
            batch_presence.select("hour").distinct(),
            ["hour"],
            "left_semi",
        )
        flow_table.upsert(
            tankers.aggregate_flow(affected_presence.distinct(), known_tankers)
        )

    reports = get_valid_reports(frames).select("mmsi", "event_time")
    return Monitor(
        start(
            reports,
            lake.checkpoint("tanker_flow"),
            idempotent_batch_writer(update_hourly_counts),
            every,
        ),
        flow_table.read,
    )


def feed_quality(frames: DataFrame, lake: Lake, every: str | None = None) -> Monitor:
    """Maintain counts of unreadable and rejected frames per 15-minute window of log time."""
    return _start_aggregate_sink(
        compute_windowed_quality(frames),
        lake.feed_quality,
        lake.checkpoint("feed_quality"),
        every,
    )


def fleet_state(frames: DataFrame, lake: Lake, every: str | None = None) -> Monitor:
    """Maintain the latest position and profile for each vessel. Streaming state holds one row per station."""
    return _start_aggregate_sink(
        get_latest_messages(frames),
        lake.fleet_state,
        lake.checkpoint("fleet_state"),
        every,
    )


def _start_aggregate_sink(
    totals: DataFrame, table: KeyedTable, checkpoint: str, every: str | None
) -> Monitor:
    """Upsert a streaming aggregation into a table. Replaying a batch is idempotent, as it writes the same totals."""
    return Monitor(
        start(
            totals, checkpoint, idempotent_batch_writer(table.upsert), every, "update"
        ),
        table.read,
    )
