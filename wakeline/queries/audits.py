"""Queries that audit the feed and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import audits, drift
from wakeline.analytics.frames import get_rejected_reports
from wakeline.queries import sql
from wakeline.sources.capture import Capture


def duplicate_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit exactly-once delivery: list the duplicate (partition, offset) pairs in bronze.

    Returns no rows for a healthy table. The same payload at a new offset is a resend, not a duplicate.
    """
    return audits.find_duplicate_offsets(Capture(spark, data_dir).frames())


DUPLICATE_OFFSETS_SQL = """
SELECT kafka_partition, kafka_offset, count(*) AS copies FROM bronze_frames GROUP BY ALL HAVING copies > 1
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records lost between the log and bronze by detecting gaps in each partition's offsets.

    Returns one row per missing range. The Kafka timestamps on either side show when the loss occurred.
    """
    return audits.offset_gaps(Capture(spark, data_dir).frames())


OFFSET_GAPS_SQL = """
SELECT kafka_partition, lag(kafka_offset) OVER log + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_records,
       lag(kafka_timestamp) OVER log AS time_before, kafka_timestamp AS time_after
FROM bronze_frames WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_records > 0
"""


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate (mmsi, event_time) keys in the position history, and whether their rows conflict.

    More ``copies`` than ``log_positions`` means that a record was stored twice. ``conflicting`` means that the
    duplicates differ in position or speed, e.g. when vessels share an MMSI.
    """
    return audits.duplicate_reports(Capture(spark, data_dir).positions())


DUPLICATE_REPORTS_SQL = """
SELECT mmsi, event_time, count(*) AS copies, count(DISTINCT (kafka_partition, kafka_offset)) AS log_positions,
       count(DISTINCT (latitude, longitude, sog)) > 1 AS conflicting
FROM position_history GROUP BY mmsi, event_time HAVING copies > 1
"""


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected position reports by their first failing quality check.

    Returns one row per observed reason, most frequent first. The counts sum to the quarantine table's row count.
    """
    return audits.quarantine_reasons(
        get_rejected_reports(Capture(spark, data_dir).frames())
    )


QUARANTINE_REASONS_SQL = f"""
WITH {sql.FRAMES}
SELECT row_number() OVER (ORDER BY count(*) DESC, reason_code)::INT AS row_rank, reason_code, count(*) AS reports
FROM checked WHERE reason_code IS NOT NULL GROUP BY reason_code
"""


def frame_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver by counting frames per destination or exclusion reason.

    Always returns six outcomes whose counts sum to the bronze row count, so every frame is accounted for.
    """
    return audits.reconcile_frame_counts(Capture(spark, data_dir).frames())


FRAME_RECONCILIATION_SQL = f"""
WITH {sql.FRAMES}
SELECT 'position' AS outcome, count(DISTINCT (mmsi, event_time)) AS frames FROM valid
UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT (mmsi, event_time)) FROM valid
UNION ALL SELECT 'quarantined', count(reason_code) FROM checked
UNION ALL SELECT 'static', count(*) FROM {sql.PROFILE_FRAMES}
UNION ALL SELECT 'other_type', count(*) FROM frames WHERE message_type NOT IN ('PositionReport', 'ShipStaticData')
UNION ALL SELECT 'unreadable', count(*) FROM frames WHERE message_type IS NULL
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingest latency from the receiver to the log and from the log to bronze.

    Latencies are in microseconds and percentiles are exact. A negative latency means the receiver's clock is
    ahead. Frames without a parseable receive timestamp contribute only to the load latency.
    """
    return audits.ingest_latency(Capture(spark, data_dir).frames())


INGEST_LATENCY_SQL = """
WITH records AS (
    SELECT date_trunc('hour', kafka_timestamp) AS hour,
           epoch_us(bronze_ingest_ts) - epoch_us(kafka_timestamp) AS load_micros,
           epoch_us(kafka_timestamp) - epoch_us(
               try_strptime(edge_ingest_ts, ['%Y-%m-%dT%H:%M:%S.%f+00:00', '%Y-%m-%dT%H:%M:%S+00:00'])) AS delay
    FROM (SELECT DISTINCT * FROM bronze_frames))
SELECT hour, count(*) AS frames, count(delay) AS timed_frames,
       list(delay ORDER BY delay NULLS LAST)[(50 * timed_frames + 99) // 100] AS p50_micros,
       list(delay ORDER BY delay NULLS LAST)[(95 * timed_frames + 99) // 100] AS p95_micros,
       max(delay) AS max_micros, max(load_micros) AS max_load_micros
FROM records GROUP BY hour
"""


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid reports that the 2-hour watermark drops when bronze is processed batch by batch.

    Returns one row per dropped record. ``is_lost`` marks reports with no on-time duplicate, which
    ``wakeline merge-late`` can backfill.
    """
    return audits.find_late_reports(Capture(spark, data_dir).frames())


LATE_REPORTS_SQL = f"""
WITH {sql.FRAMES},
timed AS (
    SELECT DISTINCT kafka_partition, kafka_offset, mmsi, event_time,
           (SELECT max(e.event_time) FROM valid e WHERE e.bronze_ingest_ts < v.bronze_ingest_ts)
               - INTERVAL 2 HOUR AS cutoff
    FROM valid v)
SELECT *, {sql.seconds_between("event_time", "cutoff")} AS seconds_late,
       bool_and(coalesce(event_time <= cutoff, false)) OVER (PARTITION BY mmsi, event_time) AS is_lost
FROM timed QUALIFY event_time <= cutoff
"""


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and latest timestamps of each layer. A missing bronze table is treated as empty.

    Returns one row each for bronze, the position history and the profile history. A timestamp that lags
    behind the others indicates a stalled stage.
    """
    capture = Capture(spark, data_dir)
    layers = {
        "bronze_frames": capture.bronze().read(),
        "position_history": capture.positions(),
        "static_history": capture.profiles(),
    }
    return audits.compute_freshness(layers)


LAYER_FRESHNESS_SQL = """
SELECT 'position_history' AS layer, count(*) AS row_count, max(event_time) AS latest_event_time,
       max(bronze_ingest_ts) AS latest_bronze_ingest, max(silver_processed_ts) AS latest_silver_processed
FROM position_history
UNION ALL
SELECT 'static_history', count(*), max(event_time), max(bronze_ingest_ts), max(silver_processed_ts)
FROM static_history
UNION ALL
SELECT 'bronze_frames', count(*), NULL, max(bronze_ingest_ts), NULL FROM bronze_frames
"""


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that send over 0.5% of all frames, causing partition skew in the log.

    Frames of any type are counted if they have an MMSI. ``frames`` and ``total_frames`` are exact.
    """
    return audits.heavy_senders(Capture(spark, data_dir).frames())


HEAVY_SENDERS_SQL = f"""
WITH {sql.FRAMES}
SELECT mmsi, count(*) AS frames, sum(count(*)) OVER ()::BIGINT AS total_frames
FROM frames WHERE mmsi IS NOT NULL GROUP BY mmsi QUALIFY 200 * count(*) > total_frames
"""


def frames_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames and payload bytes per message key, to help size and balance the log's partitions.

    Returns one row per key that publishing would assign, plus a null-key row for all frames without a key.
    """
    return audits.compute_load_by_key(Capture(spark, data_dir).frames())


FRAMES_BY_KEY_SQL = f"""
SELECT {sql.MESSAGE_KEY} AS msg_key, count(*) AS frames, sum(strlen(raw_payload))::BIGINT AS payload_bytes
FROM bronze_frames WHERE raw_payload IS NOT NULL GROUP BY msg_key
"""


def frame_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing every field in the raw feed with the silver schema.

    Returns one row per path and JSON type, with status ok, undeclared or wrong type. Arrays are not traversed.
    """
    return drift.profile_payload_fields(Capture(spark, data_dir).frames())


FRAME_SCHEMA_DRIFT_SQL = """
WITH RECURSIVE members AS (
    SELECT row_number() OVER () AS frame, kafka_timestamp, NULL::VARCHAR AS path, raw_payload::JSON AS content
    FROM bronze_frames WHERE json_valid(raw_payload)
    UNION ALL
    SELECT frame, kafka_timestamp, concat_ws('.', m.path, e.key), coalesce(e.value, 'null')
    FROM (FROM members WHERE json_type(content) = 'OBJECT') m, json_each(content) e),
fields AS (
    SELECT *, CASE WHEN json_type(content) IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(json_type(content))
                   WHEN json_type(content) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
           CASE WHEN path IN ('MessageType', 'MetaData.ShipName', 'MetaData.time_utc', 'Message.ShipStaticData.Name',
                              'Message.ShipStaticData.Destination') THEN 'string'
                WHEN path SIMILAR TO 'MetaData[.](MMSI|latitude|longitude)'
                  OR path SIMILAR TO 'Message[.]ShipStaticData[.](Type|ImoNumber|MaximumStaticDraught)'
                  OR path SIMILAR TO 'Message[.]PositionReport[.](Latitude|Longitude|Sog|Cog|TrueHeading)'
                  OR path = 'Message.PositionReport.NavigationalStatus' THEN 'number' END AS declared
    FROM members WHERE path IS NOT NULL AND json_type(content) <> 'OBJECT')
SELECT path, json_type, count(DISTINCT frame) AS frames, min(kafka_timestamp) AS first_seen,
       max(kafka_timestamp) AS last_seen,
       CASE WHEN declared IS NULL THEN 'undeclared' WHEN json_type IN (declared, 'null') THEN 'ok'
            ELSE 'wrong type' END AS status
FROM fields GROUP BY path, json_type, declared
"""
