"""Queries on reporting gaps and dark events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wakeline.analytics import dark, dark_context, tracks
from wakeline.analytics.enrichment import with_flag
from wakeline.analytics.frames import get_valid_reports
from wakeline.plans import gold
from wakeline.plans.summaries import log_and_validate_summary
from wakeline.queries import sql
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule
from wakeline.sources.capture import Capture
from wakeline.streaming.ledgers import DarkGapLedger

_CADENCE = f"""{sql.GAPS},
cadence AS (
    SELECT mmsi, count(*) FILTER (gap_seconds <= 1800) AS ordinary_gaps,
           count(*) FILTER (gap_seconds > 1800) AS dark_gaps,
           coalesce(median(gap_seconds) FILTER (gap_seconds <= 1800), 1800)::DOUBLE AS normal_gap_seconds
    FROM reports LEFT JOIN gaps USING (mmsi, event_time) GROUP BY mmsi)"""

_EVENTS = f"""{_CADENCE},
events AS (
    SELECT mmsi, {sql.flag_country()} AS flag_country, dark_start, dark_end, gap_seconds,
           {sql.ratio("gap_seconds", "60", 1)} AS gap_minutes,
           prev_latitude AS last_latitude, prev_longitude AS last_longitude, prev_sog AS last_sog, normal_gap_seconds,
           least(1, {sql.ratio("gap_seconds", "(4 * normal_gap_seconds)::BIGINT", 4)}) AS confidence
    FROM dark JOIN cadence USING (mmsi))"""

_OUTAGES = f"""
outages AS (
    SELECT lag(event_time) OVER (ORDER BY event_time) AS outage_start, event_time AS outage_end,
           {sql.seconds_between("outage_start", "outage_end")} AS outage_seconds
    FROM position_history QUALIFY outage_seconds > 600)"""

_COVERAGE = f"""{sql.GAPS},
heard AS (SELECT DISTINCT {sql.grid_cell(4)}, floor(epoch(event_time) / 600) AS slot FROM reports),
silences AS (
    SELECT mmsi, dark_start, dark_end, {sql.grid_cell(4, "prev_latitude", "prev_longitude")},
           floor(epoch(dark_start) / 600) AS start_slot, floor(epoch(dark_end) / 600) AS end_slot
    FROM dark),
covered AS (
    SELECT mmsi, dark_start, dark_end, s.cell_lat, s.cell_lon, (end_slot - start_slot - 1)::BIGINT AS slots,
           count(slot) AS heard_slots, count(slot) / any_value(end_slot - start_slot - 1) AS coverage
    FROM silences s LEFT JOIN heard h
      ON h.cell_lat = s.cell_lat AND h.cell_lon = s.cell_lon AND slot > start_slot AND slot < end_slot
    GROUP BY ALL)"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gaps between each vessel's consecutive reports.

    Returns one row per report, excluding each vessel's first, with the position and speed at the start of the gap.
    """
    return tracks.compute_reporting_gaps(Capture(spark, data_dir).positions())


REPORTING_GAPS_SQL = f"""
WITH {sql.GAPS}
SELECT mmsi, event_time, prev_time, prev_latitude, prev_longitude, prev_sog, gap_seconds FROM gaps
"""


def normal_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's baseline reporting interval as the exact median of its gaps of up to 30 minutes.

    Returns one row per vessel. Vessels with no such gap default to 30 minutes, the most lenient baseline.
    """
    return dark.compute_baseline_cadence(Capture(spark, data_dir).positions())


NORMAL_CADENCE_SQL = f"WITH {_CADENCE} SELECT * FROM cadence"


def normal_cadence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's baseline reporting interval with a bounded-memory approximate median.

    Returns one row per vessel with a gap of up to 30 minutes. The estimate is one of the vessel's observed gaps,
    with a relative rank error of at most 1/10,000.
    """
    return dark.estimate_baseline_cadence(Capture(spark, data_dir).positions())


def gold_dark_events(
    spark: SparkSession, data_dir: str, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Detect and score dark events (gaps over 30 minutes by default) and write the gold table.

    Returns the table, with one row per closed gap and the last position before it. ``confidence`` is relative to
    the vessel's baseline cadence, so the same gap scores higher for a vessel that normally reports more often.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    events = gold.write_dark_events(
        lake, capture.positions(), capture.countries(), rule
    )
    log_and_validate_summary("gold_dark_events", gold.summarize_dark_events(lake))
    return events.drop("gold_computed_ts")


GOLD_DARK_EVENTS_SQL = f"WITH {_EVENTS} SELECT * FROM events"


def dark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dark events into event and vessel counts, mean confidence and maximum duration.

    Always returns one row. If there are no events, the counts are 0 and the other columns are null.
    """
    return dark.summarize(dark.dark_events(Capture(spark, data_dir).positions()))


DARK_SUMMARY_SQL = f"""
WITH {_EVENTS}
SELECT count(*) AS dark_events, count(DISTINCT mmsi) AS vessels, {sql.mean("confidence", 3)} AS avg_confidence,
       max(gap_minutes) AS max_gap_minutes
FROM events
"""


def top_dark_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 dark events for the dashboard.

    Events are ranked by confidence, then duration, both descending. Timestamps are strings with minute precision.
    """
    capture = Capture(spark, data_dir)
    return dark.get_top_dark_events(
        with_flag(dark.dark_events(capture.positions()), capture.countries())
    )


TOP_DARK_EVENTS_SQL = f"""
WITH {_EVENTS}
SELECT row_number() OVER (ORDER BY confidence DESC, gap_minutes DESC, mmsi, e.dark_start)::INT AS row_rank,
       mmsi, flag_country, strftime(e.dark_start, '%Y-%m-%d %H:%M') AS dark_start,
       strftime(e.dark_end, '%Y-%m-%d %H:%M') AS dark_end, gap_minutes, confidence
FROM events e QUALIFY row_rank <= 12
"""


def dark_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dark events from history, apply bronze as an incremental load, and return added and removed events.

    A late-arriving report splits a stored gap: the original is removed and any sub-gaps still over the threshold
    are added. The resulting stored events match a full recompute.
    """
    capture = Capture(spark, data_dir)
    ledger = DarkGapLedger(capture.empty_lake())
    ledger.apply(capture.positions())
    changes = ledger.apply(get_valid_reports(capture.frames()))
    return changes.withColumn(
        "change", when(col("withdrawn"), "removed").otherwise("added")
    ).drop("withdrawn")


DARK_EVENTS_INCREMENTAL_SQL = f"""
WITH {sql.FRAMES},
earlier AS (WITH {sql.GAPS} SELECT mmsi, dark_start, dark_end, gap_seconds FROM dark),
later AS (
    WITH {sql.gaps("(FROM position_history UNION ALL BY NAME FROM valid)")}
    SELECT mmsi, dark_start, dark_end, gap_seconds FROM dark)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide outages, which cause false-positive dark events.

    Returns one row per outage over 10 minutes, with the number of vessels that reported both before and after it.
    """
    return dark_context.feed_outages(Capture(spark, data_dir).positions())


FEED_OUTAGES_SQL = f"""
WITH {_OUTAGES},
lives AS (SELECT min(event_time) AS first_seen, max(event_time) AS last_seen FROM position_history GROUP BY mmsi)
SELECT *, (SELECT count(*) FROM lives WHERE first_seen <= outage_start AND last_seen >= outage_end) AS vessels_spanning
FROM outages
"""


def dark_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure receiver coverage during each dark event to distinguish intentional gaps from dead zones.

    Returns one row per dark event. ``coverage`` is the fraction of its full 10-minute slots with any report from
    the quarter-degree cell where it started.
    """
    return dark_context.compute_gap_coverage(Capture(spark, data_dir).positions())


DARK_EVENT_COVERAGE_SQL = f"WITH {_COVERAGE} SELECT * FROM covered"


def dark_event_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dark event as a feed outage, a port stay, a dead zone or unexplained.

    Returns one row per dark event with its supporting metrics. Unexplained events warrant further investigation.
    """
    capture = Capture(spark, data_dir)
    return dark_context.classify_dark_gaps(capture.positions(), capture.port_zones())


DARK_EVENT_EXPLANATIONS_SQL = f"""
WITH {_COVERAGE}, {_OUTAGES},
evidence AS (
    SELECT mmsi, dark_start, dark_end, gap_seconds,
           (SELECT coalesce(sum(o.outage_seconds), 0)::BIGINT FROM outages o
            WHERE outage_start >= dark_start AND outage_end <= dark_end) AS outage_seconds,
           {sql.port("prev_latitude", "prev_longitude")} AS port_name,
           heard_slots / nullif((SELECT count(DISTINCT slot) FROM heard WHERE slot > floor(epoch(dark_start) / 600)
                                 AND slot < floor(epoch(dark_end) / 600)), 0) AS coverage
    FROM dark JOIN covered USING (mmsi, dark_start, dark_end))
SELECT *, CASE WHEN gap_seconds - outage_seconds <= 1800 THEN 'feed outage' WHEN port_name IS NOT NULL THEN 'in port'
               WHEN coverage < 0.5 THEN 'dead zone' ELSE 'unexplained' END AS explanation
FROM evidence
"""


def dark_draught_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tankers whose draught changed across a dark event, which suggests an unobserved cargo transfer.

    Returns one row per matching event. Draughts reported during the gap are ignored.
    """
    capture = Capture(spark, data_dir)
    return dark_context.find_draught_changes(capture.positions(), capture.profiles())


DARK_DRAUGHT_CHANGES_SQL = f"""
WITH {sql.GAPS}, {sql.TANKERS}, {sql.DRAUGHTS}
SELECT d.mmsi, dark_start, dark_end, b.last_draught AS draught_before, a.first_draught AS draught_after,
       CASE WHEN draught_after > draught_before THEN 'loaded' ELSE 'discharged' END AS direction
FROM (FROM dark SEMI JOIN tanker_list USING (mmsi)) d
ASOF JOIN draughts b ON b.mmsi = d.mmsi AND dark_start >= b.event_time
ASOF JOIN draughts a ON a.mmsi = d.mmsi AND dark_end <= a.event_time
WHERE draught_before <> draught_after
"""


def silent_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels that went dark and have not resumed reporting, with their last known position.

    These gaps are still open, so they are not yet dark events. Durations are measured to the latest event time
    in the dataset, so the result does not depend on when the query runs.
    """
    capture = Capture(spark, data_dir)
    return dark_context.silent_vessels(capture.positions(), capture.profiles())


SILENT_VESSELS_SQL = f"""
WITH {sql.GAPS}, {sql.TANKERS}
SELECT mmsi, event_time AS last_seen, latitude AS last_latitude, longitude AS last_longitude, sog AS last_sog,
       {sql.seconds_between("event_time", "max(event_time) OVER ()")} AS silent_seconds, t.mmsi IS NOT NULL AS is_tanker
FROM reports LEFT JOIN tanker_list t USING (mmsi)
QUALIFY event_time = max(event_time) OVER (PARTITION BY mmsi) AND silent_seconds > 1800
"""


def dark_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dark events by quarter-degree grid cell.

    Returns one row per cell where a dark event started. ``dark_rate`` normalizes by traffic so that busy cells
    do not dominate on volume alone.
    """
    return dark_context.find_dark_hotspots(Capture(spark, data_dir).positions())


DARK_HOTSPOTS_SQL = f"""
WITH {sql.GAPS}
SELECT {sql.grid_cell(4, "prev_latitude", "prev_longitude")}, count(*) AS gaps,
       count(*) FILTER (gap_seconds > 1800) AS dark_events,
       count(DISTINCT mmsi) FILTER (gap_seconds > 1800) AS dark_vessels,
       sum(gap_seconds) FILTER (gap_seconds > 1800)::BIGINT AS dark_seconds, dark_events / count(*) AS dark_rate
FROM gaps GROUP BY cell_lat, cell_lon HAVING dark_events > 0
"""
