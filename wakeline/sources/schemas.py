"""Table schemas as DDL strings. All timestamp columns are ``timestamp_ntz`` values in UTC."""

LOG_POSITION = ("kafka_partition", "kafka_offset")
REPORT_KEY = ("mmsi", "event_time")

_KAFKA_METADATA_FIELDS = "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz"
_LINEAGE_FIELDS = (
    "kafka_partition int, kafka_offset bigint, bronze_ingest_ts timestamp_ntz"
)
_PROCESSED_TS_FIELD = "silver_processed_ts timestamp_ntz"
_REPORT_FIELDS = (
    "mmsi bigint, ship_name string, event_time timestamp_ntz, latitude double, longitude double, "
    "sog double, cog double, true_heading int, nav_status int"
)
_PROFILE_FIELDS = (
    "mmsi bigint, ship_name string, imo bigint, ship_type int, destination_raw string, "
    "max_draught double, event_time timestamp_ntz"
)

LOG_RECORDS = (
    f"msg_key binary, msg_value binary, {_KAFKA_METADATA_FIELDS}, "
    "headers array<struct<header_key: string, header_value: binary>>"
)
BRONZE_FRAMES = f"raw_payload string, {_KAFKA_METADATA_FIELDS}, edge_ingest_ts string, bronze_ingest_ts timestamp_ntz"

POSITIONS = f"mid string, {_REPORT_FIELDS}, {_LINEAGE_FIELDS}, flag_country string, {_PROCESSED_TS_FIELD}"
SHIP_STATIC = f"mid string, {_PROFILE_FIELDS}, {_LINEAGE_FIELDS}, destination string, flag_country string, {_PROCESSED_TS_FIELD}"
QUARANTINE = (
    "mmsi bigint, event_time timestamp_ntz, latitude double, longitude double, sog double, "
    f"reason_code string, kafka_partition int, kafka_offset bigint, {_PROCESSED_TS_FIELD}"
)

VESSEL_STATE = "mmsi bigint, event_time timestamp_ntz, latitude double, longitude double, sog double"
FLEET_STATE = f"{VESSEL_STATE}, ship_type int, destination_raw string"
HOURLY_PRESENCE = "hour timestamp_ntz, mmsi bigint"
HOURLY_FLOW = "hour timestamp_ntz, vessels bigint, tankers bigint, tanker_share double"
FEED_QUALITY = (
    "window_start timestamp_ntz, frames bigint, unreadable bigint, position_frames bigint, rejected bigint, "
    "rejected_share double"
)
REFRESHES = (
    "run_no int, frames bigint, cutoff timestamp_ntz, dropped_late bigint, positions_added bigint, duplicates bigint, "
    "quarantined bigint, profiles bigint, ignored bigint, dark_events bigint, gap_threshold_s double"
)

POSITION_HISTORY = f"{_REPORT_FIELDS}, {_LINEAGE_FIELDS}, {_PROCESSED_TS_FIELD}"
STATIC_HISTORY = f"{_PROFILE_FIELDS}, {_LINEAGE_FIELDS}, {_PROCESSED_TS_FIELD}"

MID_COUNTRIES = "mid string, flag_country string"
DESTINATION_ALIASES = "dest_clean string, destination string"
PORT_ZONES = "zone_id bigint, port_name string, min_lat double, min_lon double, max_lat double, max_lon double"
FEED_SUBSCRIPTIONS = "subscription_id bigint, boxes string, message_types array<string>"
