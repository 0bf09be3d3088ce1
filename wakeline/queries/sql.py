"""Shared parts of the DuckDB statements that stand beside the queries.

Each statement says in the plainest way what its query returns, with no regard for scale, and the
tests compare the two. They spell out their own constants so that a slip in the library shows.
"""

# The JSON types that may fill a column of each SQL type.
_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def rounded(value: str, digits: int) -> str:
    """A double rounded by its decimal digits, halves away from zero."""
    return f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20)), {digits})::VARCHAR::DOUBLE"


def ratio(part: str, whole: str, digits: int) -> str:
    """A quotient of non-negative integers, rounded half up without floating point; null for a zero whole."""
    return f"(((2 * {10**digits} * ({part})::HUGEINT + ({whole})) // nullif(2 * ({whole}), 0)) / {10**digits})"


def mean(value: str, digits: int) -> str:
    """Aggregate: the exact mean of non-negative numbers with up to 12 decimals, rounded half up."""
    return ratio(
        f"sum(round({value} * 1e12)::HUGEINT)",
        f"count({value})::HUGEINT * {10**12}",
        digits,
    )


def seconds_between(start: str, end: str) -> str:
    """The seconds between two times."""
    return f"date_diff('second', {start}, {end})"


def date_series(first: str, last: str) -> str:
    """A row for each day from that of one time to that of another."""
    return f"unnest(generate_series({first}::DATE, {last}::DATE, INTERVAL 1 DAY))::DATE"


def flag_country(mmsi: str = "mmsi") -> str:
    """The flag state for a station number."""
    listed = f"SELECT c.flag_country FROM mid_countries c WHERE c.mid = left({mmsi}::VARCHAR, 3)"
    return f"coalesce(CASE WHEN {mmsi} BETWEEN 100000000 AND 999999999 THEN ({listed}) END, 'Unknown')"


def region(latitude: str, longitude: str) -> str:
    """The monitored region of a position."""
    return f"""CASE
        WHEN {latitude} BETWEEN 0.4 AND 2.0 AND {longitude} BETWEEN 102.8 AND 105.4 THEN 'Singapore & Malacca'
        WHEN {latitude} BETWEEN 50.6 AND 52.8 AND {longitude} BETWEEN 2.0 AND 5.2 THEN 'Rotterdam & North Sea'
        WHEN {latitude} BETWEEN 26.8 AND 30.4 AND {longitude} BETWEEN -96.2 AND -92.6 THEN 'Houston & US Gulf'
        WHEN {latitude} BETWEEN 24.2 AND 27.8 AND {longitude} BETWEEN 53.6 AND 58.2 THEN 'Strait of Hormuz'
        ELSE 'Open water / transit' END"""


def grid_cell(
    per_degree: int, latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """The columns ``cell_lat`` and ``cell_lon``."""
    return f"floor({per_degree} * {latitude})::INT AS cell_lat, floor({per_degree} * {longitude})::INT AS cell_lon"


def distance_nm(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Great-circle nautical miles."""
    return f"""60 * degrees(2 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


def port(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """The port of the lowest zone that holds a position."""
    return f"""(SELECT arg_min(port_name, zone_id) FROM port_zones
        WHERE {latitude} BETWEEN min_lat AND max_lat AND {longitude} BETWEEN min_lon AND max_lon)"""


def with_destination(table: str) -> str:
    """A table with ``dest_clean``, ``destination`` and ``is_alias`` for its ``destination_raw``."""
    is_place = "dest_clean NOT IN ('', 'UNKNOWN', 'NA', 'N A', 'NIL', 'NONE', 'ORDER', 'ORDERS', 'FOR ORDER')"
    # DuckDB maps case one letter at a time, which leaves the sharp s a single letter.
    cleaned = "trim(regexp_replace(upper(replace(destination_raw, 'ß', 'SS')), '[^A-Z0-9]+', ' ', 'g'))"
    return f"""(
        SELECT t.*, CASE WHEN {is_place} THEN coalesce(a.destination, dest_clean) END AS destination,
               {is_place} AND a.destination IS NOT NULL AS is_alias
        FROM (SELECT *, {cleaned} AS dest_clean FROM {table}) t LEFT JOIN destination_aliases a USING (dest_clean))"""


def top_labels_by_vessel_count(table: str, label: str, limit: int | None = None) -> str:
    """The labels with the most distinct vessels, ranked, with their percent of the largest."""
    cut = f"QUALIFY row_rank <= {limit}" if limit else ""
    return f"""
        SELECT row_number() OVER (ORDER BY vessels DESC, {label})::INT AS row_rank, {label}, vessels,
               {ratio("100 * vessels", "max(vessels) OVER ()", 1)} AS pct_of_max
        FROM (SELECT {label}, count(DISTINCT mmsi) AS vessels FROM {table} GROUP BY {label})
        {cut}"""


def hourly_flow(table: str, *places: str) -> str:
    """Hourly distinct vessels and tankers. Needs ``TANKERS``."""
    return f"""
        SELECT *, {ratio("tankers", "vessels", 3)} AS tanker_share
        FROM (SELECT {"".join(f"{place}, " for place in places)}date_trunc('hour', event_time) AS hour,
                     count(DISTINCT mmsi) AS vessels, count(DISTINCT t.mmsi) AS tankers
              FROM {table} LEFT JOIN tanker_list t USING (mmsi) GROUP BY ALL)"""


def _extract_json_field(path: str, sql_type: str) -> str:
    fits = f"json_type(doc, '$.{path}') IN ({_JSON_TYPES[sql_type]})"
    return f"CASE WHEN {fits} THEN TRY_CAST(json_extract_string(doc, '$.{path}') AS {sql_type}) END"


def frames(source: str = "bronze_frames") -> str:
    """The tables ``frames``, decoded; ``checked``, its position reports with a reason code; and ``valid``."""
    return f"""
    frames AS (
        SELECT * EXCLUDE (doc, clock),
            {_extract_json_field("MessageType", "VARCHAR")} AS message_type,
            {_extract_json_field("MetaData.MMSI", "BIGINT")} AS mmsi,
            {_extract_json_field("MetaData.ShipName", "VARCHAR")} AS ship_name,
            {_extract_json_field("MetaData.latitude", "DOUBLE")} AS station_latitude,
            {_extract_json_field("MetaData.longitude", "DOUBLE")} AS station_longitude,
            CASE WHEN clock SIMILAR TO '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d'
                 THEN try_strptime(clock, '%Y-%m-%d %H:%M:%S') END AS event_time,
            {_extract_json_field("Message.PositionReport.Latitude", "DOUBLE")} AS latitude,
            {_extract_json_field("Message.PositionReport.Longitude", "DOUBLE")} AS longitude,
            {_extract_json_field("Message.PositionReport.Sog", "DOUBLE")} AS sog,
            {_extract_json_field("Message.PositionReport.Cog", "DOUBLE")} AS cog,
            {_extract_json_field("Message.PositionReport.TrueHeading", "INTEGER")} AS true_heading,
            {_extract_json_field("Message.PositionReport.NavigationalStatus", "INTEGER")} AS nav_status,
            {_extract_json_field("Message.ShipStaticData.Name", "VARCHAR")} AS static_name,
            {_extract_json_field("Message.ShipStaticData.Destination", "VARCHAR")} AS destination_raw,
            {_extract_json_field("Message.ShipStaticData.Type", "INTEGER")} AS ship_type,
            {_extract_json_field("Message.ShipStaticData.ImoNumber", "BIGINT")} AS imo,
            {_extract_json_field("Message.ShipStaticData.MaximumStaticDraught", "DOUBLE")} AS max_draught
        FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS doc,
                     left(json_extract_string(doc, '$.MetaData.time_utc'), 19) AS clock
              FROM {source})),
    checked AS (
        SELECT *, CASE
            WHEN mmsi IS NULL OR mmsi NOT BETWEEN 200000000 AND 799999999 THEN 'INVALID_MMSI'
            WHEN event_time IS NULL THEN 'BAD_EVENT_TIME'
            WHEN latitude IS NULL OR abs(latitude) > 90 THEN 'BAD_LAT'
            WHEN longitude IS NULL OR abs(longitude) > 180 THEN 'BAD_LON'
            WHEN latitude = 0 AND longitude = 0 THEN 'NULL_ISLAND'
            WHEN sog < 0 OR sog > 102.3 THEN 'IMPLAUSIBLE_SOG' END AS reason_code
        FROM frames WHERE message_type = 'PositionReport'),
    valid AS (SELECT * FROM checked WHERE reason_code IS NULL)"""


def gaps(source: str = "position_history") -> str:
    """The tables ``reports``, one for each vessel second; ``gaps`` between them; and ``dark`` gaps."""
    return f"""
    reports AS (
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY mmsi, event_time ORDER BY kafka_partition, kafka_offset) = 1),
    gaps AS (
        SELECT *, lag(event_time) OVER track AS prev_time, lag(latitude) OVER track AS prev_latitude,
               lag(longitude) OVER track AS prev_longitude, lag(sog) OVER track AS prev_sog,
               {seconds_between("prev_time", "event_time")} AS gap_seconds
        FROM reports WINDOW track AS (PARTITION BY mmsi ORDER BY event_time)
        QUALIFY prev_time IS NOT NULL),
    dark AS (SELECT *, prev_time AS dark_start, event_time AS dark_end FROM gaps WHERE gap_seconds > 1800)"""


def tanker_list(source: str = "static_history") -> str:
    """The table ``tanker_list``."""
    return f"tanker_list AS (SELECT DISTINCT mmsi FROM {source} WHERE ship_type BETWEEN 80 AND 89 AND mmsi IS NOT NULL)"


FRAMES = frames()
GAPS = gaps()
TANKERS = tanker_list()
LOG_AS_FRAMES = "(SELECT *, decode(msg_value) AS raw_payload FROM log_records)"
PROFILE_FRAMES = "(SELECT * FROM frames WHERE message_type = 'ShipStaticData')"
MESSAGE_KEY = "nullif(json_extract_string(CASE WHEN json_valid(raw_payload) THEN raw_payload END, '$.MetaData.MMSI'), '')"
SHIP_MID = (
    "CASE WHEN mmsi BETWEEN 200000000 AND 799999999 THEN left(mmsi::VARCHAR, 3) END"
)
LATEST_PROFILE_ORDER = "event_time DESC NULLS LAST, silver_processed_ts DESC, kafka_partition DESC, kafka_offset DESC"

_SPREAD_NM = """60 * sqrt(pow(max(latitude) - min(latitude), 2)
    + pow((max(longitude) - min(longitude)) * cos(radians((min(latitude) + max(latitude)) / 2)), 2))"""
_SPAN_SECONDS = seconds_between("min(event_time)", "max(event_time)")
IS_FLOATING_STORAGE = f"""coalesce(count(*) >= 5 AND {_SPAN_SECONDS} >= 3600 AND {_SPREAD_NM} <= 2
    AND sum(sog::DECIMAL(18, 12)) <= count(sog), false)"""

# Needs GAPS and TANKERS.
STORAGE = f"""
    storage AS (
        SELECT mmsi, min(event_time) AS first_seen, max(event_time) AS last_seen,
               {ratio(_SPAN_SECONDS, "3600", 2)} AS span_hours, (min(latitude) + max(latitude)) / 2 AS center_lat,
               {rounded(_SPREAD_NM, 3)} AS spread_nm, {mean("sog", 2)} AS avg_sog, count(*) AS n_points,
               {IS_FLOATING_STORAGE} AS is_floating_storage
        FROM reports JOIN tanker_list USING (mmsi) GROUP BY mmsi)"""

BROADCASTS = f"""
    broadcasts AS (
        SELECT DISTINCT ON (mmsi, event_time) * FROM static_history
        WHERE mmsi IS NOT NULL AND event_time IS NOT NULL ORDER BY {LATEST_PROFILE_ORDER})"""

DRAUGHTS = """
    draughts AS (
        SELECT mmsi, event_time, first(max_draught ORDER BY kafka_partition, kafka_offset) AS first_draught,
               last(max_draught ORDER BY kafka_partition, kafka_offset) AS last_draught
        FROM static_history WHERE event_time IS NOT NULL AND max_draught > 0 AND isfinite(max_draught) GROUP BY ALL)"""
