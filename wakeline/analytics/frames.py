"""Convert between log records, raw frames and typed rows. Supports streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)

from wakeline.analytics.enrichment import with_destination, with_flag
from wakeline.functions.clock import utc_now
from wakeline.functions.frames import (
    FRAME_FIELDS,
    POSITION_REPORT,
    SHIP_PROFILE,
    JsonField,
    parse_event_time,
    parse_frame,
)
from wakeline.functions.quality import VALIDATED_FIELDS, rejection_reason
from wakeline.functions.vessels import ship_mid
from wakeline.sources.lookups import Lookups
from wakeline.sources.schemas import LOG_POSITION

RECEIVE_TIME_HEADER = "ingest_ts"
REPORT_DETAIL_FIELDS = ("ship_name", "cog", "true_heading", "nav_status")
PROFILE_FIELDS = ("static_name", "destination_raw", "ship_type", "imo", "max_draught")
SILVER_FIELDS = tuple(name for name in FRAME_FIELDS if not name.startswith("station_"))


def to_bronze(log_records: DataFrame) -> DataFrame:
    """Convert log records to bronze rows with the raw payload, partition, offset and receive timestamp.

    A missing partition or offset fails the job: it means the source is not a log, and the record could not
    be written exactly once.
    """
    missing_position_error = raise_error("a log record lacks its partition or offset")
    timestamp_headers = F.filter(
        "headers", lambda header: header["header_key"] == RECEIVE_TIME_HEADER
    )
    return log_records.select(
        col("msg_value").cast("string").alias("raw_payload"),
        "topic",
        *(coalesce(name, missing_position_error).alias(name) for name in LOG_POSITION),
        "kafka_timestamp",
        get(timestamp_headers, 0)["header_value"]
        .cast("string")
        .alias("edge_ingest_ts"),
        utc_now().alias("bronze_ingest_ts"),
    )


def to_log_records(frames: DataFrame) -> DataFrame:
    """Convert frames to log records in the Kafka connector's schema, keyed by the unvalidated MMSI."""
    mmsi_field = JsonField(FRAME_FIELDS["mmsi"].path, "string")
    key = nullif(col(f"frame.{mmsi_field.path}"), lit(""))
    header = struct(
        lit(RECEIVE_TIME_HEADER).alias("key"),
        col("edge_ingest_ts").cast("binary").alias("value"),
    )
    return (
        frames.filter(col("raw_payload").isNotNull())
        .withColumn("frame", parse_frame("raw_payload", [mmsi_field]))
        .select(
            key.cast("binary").alias("key"),
            col("raw_payload").cast("binary").alias("value"),
            array(header).alias("headers"),
            col("kafka_partition").alias("source_partition"),
            col("kafka_offset").alias("source_offset"),
        )
    )


def decode(frames: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``raw_payload`` with the requested ``FRAME_FIELDS``. Unparseable values become null.

    Already decoded frames are returned unchanged, so several jobs can share one parse.
    """
    if "raw_payload" not in frames.columns:
        return frames

    def extract_field(name: str) -> Column:
        raw = col(f"frame.{FRAME_FIELDS[name].path}")
        return parse_event_time(raw) if name == "event_time" else raw

    parsed = frames.withColumn(
        "frame", parse_frame("raw_payload", [FRAME_FIELDS[name] for name in fields])
    )
    return parsed.withColumns({name: extract_field(name) for name in fields}).drop(
        "raw_payload", "frame"
    )


def validate_frames(frames: DataFrame, *extra_fields: str) -> DataFrame:
    """Return all frames with their ``message_type``, the validated fields and the quality check results.

    ``is_valid`` marks the position reports that pass; those that fail have a ``reason_code``.
    """
    is_report = col("message_type").eqNullSafe(POSITION_REPORT)
    return (
        decode(frames, ["message_type", *VALIDATED_FIELDS, *extra_fields])
        .withColumn("reason_code", when(is_report, rejection_reason()))
        .withColumn("is_valid", is_report & col("reason_code").isNull())
    )


def get_valid_reports(frames: DataFrame, *extra_fields: str) -> DataFrame:
    """Return the position reports that pass every quality check, including duplicates."""
    candidates = validate_frames(
        _prefilter_by_message_type(frames, POSITION_REPORT), *extra_fields
    )
    return candidates.filter("is_valid").drop("message_type", "reason_code", "is_valid")


def get_rejected_reports(frames: DataFrame) -> DataFrame:
    """Return invalid position reports, uncorrected, with the first failed check as ``reason_code``."""
    rejected = validate_frames(
        _prefilter_by_message_type(frames, POSITION_REPORT)
    ).filter(col("reason_code").isNotNull())
    return rejected.select(*VALIDATED_FIELDS, "reason_code", *LOG_POSITION)


def to_silver_positions(reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the MID, flag state and processing timestamp to valid reports for the silver positions table."""
    return with_processed_timestamp(
        with_flag(reports.withColumn("mid", ship_mid("mmsi")), countries, "mid")
    )


def to_silver_profiles(frames: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode ship profile messages, without validation, and add their flag state and normalized destination."""
    profiles = (
        decode(
            _prefilter_by_message_type(frames, SHIP_PROFILE),
            ["message_type", "mmsi", "ship_name", "event_time", *PROFILE_FIELDS],
        )
        .filter(col("message_type") == SHIP_PROFILE)
        .withColumns(
            {"mid": ship_mid("mmsi"), "ship_name": coalesce("static_name", "ship_name")}
        )
    )
    return with_processed_timestamp(
        with_flag(with_destination(profiles, lookups.aliases), lookups.countries, "mid")
    )


def with_processed_timestamp(df: DataFrame) -> DataFrame:
    """Add the current UTC time as ``silver_processed_ts``."""
    return df.withColumn("silver_processed_ts", utc_now())


def _prefilter_by_message_type(frames: DataFrame, message_type: str) -> DataFrame:
    """Keep frames that may be of ``message_type``, using a substring match that is much cheaper than parsing.

    Payloads with a Unicode escape are also kept, since that is the only other way to encode the type name.
    """
    if "raw_payload" not in frames.columns:
        return frames
    return frames.filter(
        col("raw_payload").contains(message_type) | col("raw_payload").contains("\\u")
    )
