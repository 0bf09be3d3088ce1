"""Queries that process all available stream input into a live table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.frames import to_bronze
from wakeline.queries import sql
from wakeline.sources.capture import Capture
from wakeline.streaming import monitors


def stream_dark_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a dark vessel resumes reporting, and correct it when late reports arrive.

    Returns the alerts remaining after all input is processed: one per gap longer than 30 minutes.
    """
    capture = Capture(spark, data_dir)
    return monitors.dark_alerts(
        capture.position_stream(), capture.empty_lake()
    ).drained()


STREAM_DARK_ALERTS_SQL = (
    f"WITH {sql.GAPS} SELECT mmsi, dark_start, dark_end, gap_seconds FROM dark"
)


def stream_region_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vessels entering and leaving the monitored regions from the position stream.

    Returns one row per report whose region differs from that of the vessel's previous report. A late
    report corrects the adjacent crossings.
    """
    capture = Capture(spark, data_dir)
    return monitors.region_crossings(
        capture.position_stream(), capture.empty_lake()
    ).drained()


STREAM_REGION_CROSSINGS_SQL = f"""
WITH {sql.GAPS}
SELECT mmsi, event_time AS crossed_at, prev_time AS previous_time,
       {sql.region("prev_latitude", "prev_longitude")} AS from_region,
       {sql.region("latitude", "longitude")} AS to_region
FROM gaps WHERE from_region <> to_region
"""


def stream_tanker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly vessel and tanker counts from the bronze stream.

    Returns one row per hour with a valid report, regardless of lateness. Tankers are identified from the
    profile history.
    """
    capture = Capture(spark, data_dir)
    return monitors.tanker_flow(
        capture.bronze().stream(), capture.profiles(), capture.empty_lake()
    ).drained()


STREAM_TANKER_FLOW_SQL = f"WITH {sql.FRAMES}, {sql.TANKERS} {sql.hourly_flow('valid')}"


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the share of malformed and rejected frames in the live log per 15-minute window.

    Windows use the Kafka timestamp because malformed frames have no event time. The denominator of
    ``rejected_share`` includes only position frames.
    """
    capture = Capture(spark, data_dir)
    return monitors.feed_quality(
        to_bronze(capture.log_stream()), capture.empty_lake()
    ).drained()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.frames(sql.LOG_AS_FRAMES)}
SELECT time_bucket(INTERVAL 15 MINUTE, f.kafka_timestamp) AS window_start, count(*) AS frames,
       count(*) - count(f.message_type) AS unreadable, count(c.message_type) AS position_frames,
       count(reason_code) AS rejected, coalesce(rejected / nullif(position_frames, 0), 0) AS rejected_share
FROM frames f LEFT JOIN checked c USING (kafka_partition, kafka_offset) GROUP BY window_start
"""


def stream_fleet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vessel's latest position and profile from the live log's mixed message types.

    Returns one row per vessel with a valid report. Profiles and positions may arrive in any order.
    """
    capture = Capture(spark, data_dir)
    return monitors.fleet_state(
        to_bronze(capture.log_stream()), capture.empty_lake()
    ).drained()


STREAM_FLEET_STATE_SQL = f"""
WITH {sql.frames(sql.LOG_AS_FRAMES)}
SELECT * FROM (
    SELECT DISTINCT ON (mmsi) mmsi, event_time, latitude, longitude, sog FROM valid
    ORDER BY event_time DESC, kafka_partition, kafka_offset)
LEFT JOIN (
    SELECT DISTINCT ON (mmsi) mmsi, ship_type, destination_raw FROM {sql.PROFILE_FRAMES}
    ORDER BY event_time DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) USING (mmsi)
"""
