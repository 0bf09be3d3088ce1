"""Queries that load and maintain the silver tables and resume their streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, when

from wakeline.analytics.frames import to_bronze, get_valid_reports
from wakeline.plans import maintenance
from wakeline.plans.compaction import DEFAULT_FILE_BYTES, compact_positions
from wakeline.plans.summaries import log_and_validate_summary
from wakeline.queries import sql
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_LATENESS
from wakeline.sources.capture import Capture
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY
from wakeline.streaming import silver
from wakeline.streaming.runner import await_streams


def silver_positions(
    spark: SparkSession, data_dir: str, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Stream valid position reports from bronze, deduplicated by vessel and second and enriched with flag state.

    Returns the positions table. The capture is processed as a single backlog, so the ``lateness`` watermark
    drops nothing in this run; it bounds the state retained for the next run.
    """
    capture = Capture(spark, data_dir)
    lake = capture.lake_over_frames()
    await_streams(silver.start_positions(lake, capture.countries(), lateness))
    return lake.positions.read().drop("silver_processed_ts")


SILVER_POSITIONS_SQL = f"""
WITH {sql.FRAMES}, {sql.gaps("valid")}
SELECT {sql.SHIP_MID} AS mid, mmsi, ship_name, event_time, latitude, longitude, sog, cog, true_heading, nav_status,
       kafka_partition, kafka_offset, bronze_ingest_ts, {sql.flag_country()} AS flag_country
FROM reports
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream position reports that fail a quality check into quarantine with a reason code.

    Returns the quarantine table. Rejected reports are stored unmodified, including duplicates, so that errors
    can be traced.
    """
    lake = Capture(spark, data_dir).lake_over_frames()
    await_streams(silver.start_quarantine(lake))
    return lake.quarantine.read().drop("silver_processed_ts")


SILVER_QUARANTINE_SQL = f"""
WITH {sql.FRAMES}
SELECT mmsi, event_time, latitude, longitude, sog, reason_code, kafka_partition, kafka_offset
FROM checked WHERE reason_code IS NOT NULL
"""


def silver_ship_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ship profile messages into a table with normalized destinations and flag states.

    Returns the table, with one row per profile frame. Profiles are neither validated nor deduplicated.
    """
    capture = Capture(spark, data_dir)
    lake = capture.lake_over_frames()
    await_streams(silver.start_ship_static(lake, capture.lookups()))
    return lake.ship_static.read().drop("silver_processed_ts")


SILVER_SHIP_STATIC_SQL = f"""
WITH {sql.FRAMES}
SELECT {sql.SHIP_MID} AS mid, mmsi, coalesce(static_name, ship_name) AS ship_name, imo, ship_type, destination_raw,
       max_draught, event_time, kafka_partition, kafka_offset, bronze_ingest_ts, destination,
       CASE WHEN {sql.SHIP_MID} IS NULL THEN 'Unknown' ELSE {sql.flag_country()} END AS flag_country
FROM {sql.with_destination(sql.PROFILE_FRAMES)}
"""


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three silver streams, validate the tables and report their row counts and the quarantine rate.

    Returns one row, computed from the written tables. Raises if any stream fails or duplicate reports were stored.
    """
    capture = Capture(spark, data_dir)
    lake = capture.lake_over_frames()
    await_streams(silver.start_all(lake, capture.lookups()))
    summary = materialize(silver.summarize(lake))
    log_and_validate_summary("silver_refine", summary)
    return summary


SILVER_REFINE_SQL = f"""
WITH {sql.FRAMES},
sizes AS (
    SELECT (SELECT count(DISTINCT (mmsi, event_time)) FROM valid) AS positions,
           (SELECT count(reason_code) FROM checked) AS quarantine,
           (SELECT count(*) FROM {sql.PROFILE_FRAMES}) AS ship_static)
SELECT *, coalesce({sql.ratio("quarantine", "positions + quarantine", 4)}, 0) AS quarantine_rate,
       0::BIGINT AS duplicate_groups
FROM sizes
"""


def silver_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the position stream over bronze, append the log's frames, and restart it from its checkpoint.

    ``run_no`` identifies the run that wrote each report. The second run restores the first run's deduplication
    state and watermark, so it drops duplicates and late reports.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    countries = capture.countries()

    lake.bronze.append(capture.frames())
    await_streams(silver.start_positions(lake, countries))
    first_run_commits = lake.positions.commits()

    lake.bronze.append(to_bronze(capture.log()))
    await_streams(silver.start_positions(lake, countries))
    run_no = when(col("commit").isin(first_run_commits), 1).otherwise(2)
    return lake.positions.scan().select(
        *REPORT_KEY, "flag_country", run_no.alias("run_no")
    )


_BOTH_RUNS = """(
    SELECT raw_payload, 1 AS run FROM bronze_frames UNION ALL SELECT decode(msg_value), 2 FROM log_records)"""

SILVER_RESUME_SQL = f"""
WITH {sql.frames(_BOTH_RUNS)}
SELECT mmsi, event_time, {sql.flag_country()} AS flag_country, min(run) AS run_no
FROM valid
WHERE run = 1 OR coalesce(event_time > (SELECT max(event_time) FROM valid WHERE run = 1) - INTERVAL 2 HOUR, true)
GROUP BY mmsi, event_time
"""


def positions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the positions table from all of bronze in one batch, including late reports.

    Returns the table, keeping the first valid frame in log order for each vessel and second.
    """
    capture = Capture(spark, data_dir)
    positions = maintenance.backfill_positions(
        capture.lake_over_frames(), capture.countries()
    )
    return positions.drop("silver_processed_ts")


POSITIONS_BACKFILL_SQL = SILVER_POSITIONS_SQL


def positions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid bronze reports into a position history table and return the inserted rows.

    Only new ``(mmsi, event_time)`` keys are inserted, so the merge is idempotent. ``is_backfill`` marks reports
    older than the vessel's latest stored report, which may change results already derived from the track.
    """
    capture = Capture(spark, data_dir)
    history = capture.empty_history()
    history.append(capture.positions())
    inserted = maintenance.merge_reports(history, capture.frames())
    return inserted.select(
        *REPORT_KEY, "latitude", "longitude", "sog", *LOG_POSITION, "is_backfill"
    )


POSITIONS_MERGE_SQL = f"""
WITH {sql.FRAMES}, {sql.gaps("valid")}
SELECT mmsi, event_time, latitude, longitude, sog, kafka_partition, kafka_offset,
       coalesce(event_time < newest, false) AS is_backfill
FROM reports ANTI JOIN position_history USING (mmsi, event_time)
LEFT JOIN (SELECT mmsi, max(event_time) AS newest FROM position_history GROUP BY mmsi) USING (mmsi)
"""


def vessel_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each vessel's latest position from the history, then upsert the valid bronze reports.

    Returns one row per vessel, with the ``action`` taken by the bronze upsert. Only a strictly later report
    replaces the stored one.
    """
    capture = Capture(spark, data_dir)
    state = capture.empty_lake().vessel_state
    maintenance.upsert_vessel_state(state, capture.positions())
    return maintenance.upsert_vessel_state(state, get_valid_reports(capture.frames()))


VESSEL_STATE_UPSERT_SQL = f"""
WITH {sql.FRAMES}
SELECT mmsi, event_time, latitude, longitude, sog,
       CASE WHEN is_held THEN 'unchanged' WHEN bool_or(is_held) OVER (PARTITION BY mmsi) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, true AS is_held FROM position_history UNION ALL BY NAME SELECT *, false AS is_held FROM valid)
QUALIFY row_number() OVER (
    PARTITION BY mmsi ORDER BY event_time DESC, is_held DESC, kafka_partition, kafka_offset) = 1
"""


def positions_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Write the position history as separate files per load, then compact it into a few sorted files per day.

    Returns one row per day, with data statistics and file statistics before and after compaction. No rows are
    changed, added or dropped.
    """
    capture = Capture(spark, data_dir)
    history = capture.empty_history()
    load_id = concat(
        lit("load-"),
        regexp_replace(col("bronze_ingest_ts").cast("string"), "[^0-9]", ""),
    )
    history.create_from(capture.positions(), load_id)
    return compact_positions(history, file_bytes)


# Covers only the ``positions_compaction`` columns that do not depend on file layout.
POSITION_DAYS_SQL = """
SELECT event_time::DATE AS day, count(*) AS row_count, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT bronze_ingest_ts) AS loads, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM position_history GROUP BY day
"""
