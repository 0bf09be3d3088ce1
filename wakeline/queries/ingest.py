"""Ingestion queries: frame publishing, bronze loading, decoding and geofencing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_entries

from wakeline.analytics import frames, geofence
from wakeline.plans.publish import publish_to_folder
from wakeline.plans.summaries import log_and_validate_summary
from wakeline.queries import sql
from wakeline.runtime.scratch import scratch_path
from wakeline.sources.capture import Capture
from wakeline.sources.schemas import LOG_POSITION
from wakeline.streaming import bronze
from wakeline.streaming.runner import await_streams

# The Singapore Strait and the approaches to Rotterdam.
WATCH_BOXES = "1.05,103.5,1.45,104.1;51.0,3.0,52.0,4.5"


def frame_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored frames as log records keyed by MMSI and return the records decoded as strings.

    Returns one row per bronze row with a non-null payload, even if malformed. Keying by MMSI keeps a vessel's
    messages in one partition. The payload is unchanged, and the receive timestamp is sent as a header.
    """
    records = publish_to_folder(
        Capture(spark, data_dir).frames(), scratch_path(spark, "log")
    )
    return records.select(
        "source_partition",
        "source_offset",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        map_from_entries("headers")[frames.RECEIVE_TIME_HEADER]
        .cast("string")
        .alias("ingest_ts"),
    )


FRAME_PUBLISH_SQL = f"""
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, {sql.MESSAGE_KEY} AS msg_key,
       raw_payload AS msg_value, edge_ingest_ts AS ingest_ts
FROM bronze_frames WHERE raw_payload IS NOT NULL
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message log into a new bronze table exactly once, without parsing payloads.

    Returns the table, with one row per log record. Bronze stays raw so that downstream tables can be rebuilt
    from it. Fails if any (partition, offset) pair is duplicated.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    await_streams(bronze.start_ingest(capture.log_stream(), lake))
    log_and_validate_summary("bronze_ingest", bronze.summarize(lake))
    return lake.bronze.read().drop("bronze_ingest_ts")


BRONZE_INGEST_SQL = """
SELECT decode(msg_value) AS raw_payload, topic, kafka_partition, kafka_offset, kafka_timestamp,
       decode([h.header_value FOR h IN headers IF h.header_key = 'ingest_ts'][1]) AS edge_ingest_ts
FROM log_records
"""


def bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion into a bronze table with no checkpoint, and count appended and skipped records.

    The table is seeded with the capture's frames. Incoming records are deduplicated by partition and offset, not
    payload, and existing rows are not rewritten. Returns one row per log partition.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    bronze_before = lake.bronze.append(capture.frames())
    await_streams(bronze.start_ingest(capture.log_stream(), lake))
    return bronze.catch_up_report(capture.log(), bronze_before, lake.bronze.read())


BRONZE_RESUME_SQL = """
WITH fates AS (
    SELECT kafka_partition, kafka_offset, 'stored' AS fate FROM bronze_frames
    UNION ALL
    SELECT kafka_partition, kafka_offset, 'appended'
    FROM log_records ANTI JOIN bronze_frames USING (kafka_partition, kafka_offset)
    UNION ALL
    SELECT kafka_partition, kafka_offset, 'skipped'
    FROM log_records SEMI JOIN bronze_frames USING (kafka_partition, kafka_offset))
SELECT kafka_partition, count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'appended') AS appended, count(*) FILTER (fate = 'skipped') AS skipped,
       rows_before + appended AS rows_after, max(kafka_offset) AS last_offset
FROM fates GROUP BY kafka_partition
"""


def parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw frames into typed columns, using null for unparseable values.

    Returns one row per bronze row. A type mismatch nulls only that field; a truncated payload nulls all its fields.
    """
    decoded = frames.decode(Capture(spark, data_dir).frames(), frames.SILVER_FIELDS)
    return decoded.select(*LOG_POSITION, *frames.SILVER_FIELDS)


PARSE_FRAMES_SQL = f"""
WITH {sql.FRAMES}
SELECT kafka_partition, kafka_offset, message_type, mmsi, ship_name, event_time, latitude, longitude, sog, cog,
       true_heading, nav_status, static_name, destination_raw, ship_type, imo, max_draught
FROM frames
"""


def geofence_filter(
    spark: SparkSession, data_dir: str, boxes: str = WATCH_BOXES
) -> DataFrame:
    """Filter to position and profile frames sent from inside any of the given bounding boxes.

    ``boxes`` is a ``;``-separated list of ``minLat,minLon,maxLat,maxLon``. Invalid input raises ``ValueError``.
    Frames are not otherwise validated, and a frame matching several boxes is returned once.
    """
    return geofence.filter_frames_in_boxes(Capture(spark, data_dir).frames(), boxes)


GEOFENCE_FILTER_SQL = f"""
WITH {sql.FRAMES}
SELECT kafka_partition, kafka_offset, message_type, mmsi, event_time,
       station_latitude AS latitude, station_longitude AS longitude
FROM frames
WHERE message_type IN ('PositionReport', 'ShipStaticData')
  AND (station_latitude BETWEEN 1.05 AND 1.45 AND station_longitude BETWEEN 103.5 AND 104.1
    OR station_latitude BETWEEN 51.0 AND 52.0 AND station_longitude BETWEEN 3.0 AND 4.5)
"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each subscription's bounding boxes and count the matching frames and vessels.

    Returns one row per subscription. If any box is invalid, the subscription is invalid and its counts are null.
    """
    capture = Capture(spark, data_dir)
    return geofence.subscription_coverage(capture.subscriptions(), capture.frames())


SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {sql.FRAMES},
boxes AS (
    SELECT subscription_id, coalesce(message_types, ['PositionReport', 'ShipStaticData']) AS wanted,
           [TRY_CAST(trim(number) AS DOUBLE) FOR number IN string_split(piece, ',')] AS b
    FROM (SELECT *, unnest(string_split(boxes, ';')) AS piece FROM feed_subscriptions) WHERE trim(piece) <> ''),
sound AS (
    SELECT subscription_id, count(*)::INT AS box_count FROM boxes GROUP BY subscription_id
    HAVING bool_and(coalesce(len(b) = 4 AND -90 <= b[1] AND b[1] < b[3] AND b[3] <= 90
                             AND -180 <= b[2] AND b[2] < b[4] AND b[4] <= 180, false))),
received AS (
    SELECT subscription_id, count(DISTINCT row_id) AS frames, count(DISTINCT mmsi) AS vessels
    FROM boxes JOIN (SELECT *, row_number() OVER () AS row_id FROM frames)
      ON station_latitude BETWEEN b[1] AND b[3] AND station_longitude BETWEEN b[2] AND b[4]
    WHERE list_contains(wanted, message_type) GROUP BY subscription_id)
SELECT subscription_id, box_count IS NOT NULL AS is_valid, box_count,
       CASE WHEN is_valid THEN coalesce(r.frames, 0) END AS frames,
       CASE WHEN is_valid THEN coalesce(r.vessels, 0) END AS vessels
FROM feed_subscriptions LEFT JOIN sound USING (subscription_id) LEFT JOIN received r USING (subscription_id)
"""
