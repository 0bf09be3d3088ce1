"""Vessel movement queries: position jumps, traffic, anchorages, loitering, port calls and voyages."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import ports, replay, tracks, traffic
from wakeline.queries import sql
from wakeline.sources.capture import Capture

_LEGS = f"""{sql.GAPS},
legs AS (
    SELECT *, {sql.distance_nm("prev_latitude", "prev_longitude", "latitude", "longitude")} AS distance_nm,
           distance_nm * 3600 / gap_seconds AS implied_knots, distance_nm > 1 AND implied_knots > 102.3 AS is_jump
    FROM gaps)"""

_LOCATED = f"""{sql.GAPS},
located AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY event_time DESC) AS age, {sql.port()} AS port_name
    FROM reports)"""

_CALLS = f"""{_LOCATED},
calls AS (
    SELECT mmsi, port_name, min(event_time) AS arrived_at, max(event_time) AS departed_at,
           {sql.seconds_between("arrived_at", "departed_at")} AS dwell_seconds, count(*) AS reports, min(age) = 1 AS is_open
    FROM (SELECT *, age + row_number() OVER (PARTITION BY mmsi, port_name ORDER BY event_time) AS stay FROM located)
    WHERE port_name IS NOT NULL GROUP BY mmsi, port_name, stay HAVING dwell_seconds >= 1800 AND min(sog) < 0.5)"""

_VOYAGES = f"""{_CALLS},
voyages AS (
    SELECT mmsi, port_name AS from_port, lead(port_name) OVER itinerary AS to_port, departed_at,
           lead(calls.arrived_at) OVER itinerary AS arrived_at
    FROM calls WINDOW itinerary AS (PARTITION BY mmsi ORDER BY departed_at) QUALIFY from_port <> to_port)"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible jumps between consecutive reports, which indicate bad data or a shared MMSI.

    Returns one row per leg over 1 nautical mile whose implied speed exceeds the reportable maximum of 102.3 knots.
    """
    return tracks.position_jumps(Capture(spark, data_dir).positions())


POSITION_JUMPS_SQL = f"""
WITH {_LEGS} SELECT mmsi, prev_time, event_time, distance_nm, implied_knots FROM legs WHERE is_jump
"""


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance sailed, tracked time, dark time and position jumps per vessel and day.

    Returns one row per day from a vessel's first report to its last, including days with no reports. Legs are
    split at midnight.
    """
    return tracks.compute_daily_activity(Capture(spark, data_dir).positions())


VESSEL_DAILY_ACTIVITY_SQL = f"""
WITH {_LEGS},
days AS (SELECT mmsi, {sql.date_series("min(event_time)", "max(event_time)")} AS day FROM reports GROUP BY mmsi),
pieces AS (
    SELECT d.*, is_jump, distance_nm, gap_seconds, event_time::DATE = day AS ends_today,
           {sql.seconds_between("greatest(prev_time, day)", "least(event_time, day + 1)")} AS duration
    FROM days d LEFT JOIN legs l ON l.mmsi = d.mmsi AND day BETWEEN prev_time::DATE AND event_time::DATE)
SELECT mmsi, day, count(*) FILTER (ends_today) AS legs, count(*) FILTER (ends_today AND is_jump) AS jumps,
       coalesce(sum(distance_nm * duration / gap_seconds) FILTER (NOT is_jump), 0) AS sailed_nm,
       coalesce(sum(duration) FILTER (gap_seconds <= 1800), 0)::BIGINT AS tracked_seconds,
       coalesce(sum(duration) FILTER (gap_seconds > 1800), 0)::BIGINT AS dark_seconds
FROM pieces GROUP BY mmsi, day
"""


def shared_mmsi_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports of an MMSI shared by several vessels into physically plausible tracks.

    Returns one row per report. In event-time order, each report is assigned to the nearest reachable track or
    starts a new one.
    """
    return replay.assign_track_numbers(Capture(spark, data_dir).positions())


def track_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the reports needed to reconstruct it within 0.1 nautical miles.

    Returns one row per retained report. Tracks are segmented at gaps longer than 30 minutes, and both endpoints
    of each segment are retained.
    """
    return replay.simplify_tracks(Capture(spark, data_dir).positions())


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily heat map of vessels, tankers and speed on a 1/16-degree grid.

    Returns one row per day and cell with a report. Speeds reported as "not available" are excluded from the mean.
    """
    capture = Capture(spark, data_dir)
    return traffic.compute_traffic_density(capture.positions(), capture.profiles())


TRAFFIC_DENSITY_SQL = f"""
WITH {sql.GAPS}, {sql.TANKERS}
SELECT event_time::DATE AS day, {sql.grid_cell(16)}, count(*) AS reports, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT t.mmsi) AS tankers, avg(nullif(sog, 102.3)) AS avg_sog
FROM reports LEFT JOIN tanker_list t USING (mmsi) GROUP BY ALL
"""


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per vessel class, for setting overspeed thresholds.

    Returns one row per class, based on reports sent under way. Each quantile is an observed speed, with a rank
    error of at most 0.1% of the report count.
    """
    capture = Capture(spark, data_dir)
    return traffic.estimate_speed_quantiles(capture.positions(), capture.profiles())


def anchorage_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover anchorages and berth areas from stationary vessel positions, without a port list.

    Returns one row per 1/16-degree cell with at least two stationary vessels, along with its area (the
    connected component of adjacent cells).
    """
    return traffic.find_anchorages(Capture(spark, data_dir).positions())


ANCHORAGE_DISCOVERY_SQL = f"""
WITH RECURSIVE {sql.GAPS},
resting AS (SELECT DISTINCT {sql.grid_cell(16)}, mmsi FROM reports WHERE sog < 0.5),
busy AS (SELECT cell_lat, cell_lon, count(*) AS vessels FROM resting GROUP BY ALL HAVING vessels >= 2),
reached AS (
    SELECT *, cell_lat AS y, cell_lon AS x FROM busy
    UNION
    SELECT r.cell_lat, r.cell_lon, r.vessels, b.cell_lat, b.cell_lon
    FROM reached r JOIN busy b ON abs(b.cell_lat - y) <= 1 AND abs(b.cell_lon - x) <= 1)
SELECT r.cell_lat, r.cell_lon, vessels, min(y) AS area_lat, min([y, x])[2] AS area_lon,
       count(DISTINCT (y, x)) AS area_cells, count(DISTINCT mmsi) AS area_vessels
FROM reached r JOIN resting s ON s.cell_lat = y AND s.cell_lon = x GROUP BY r.cell_lat, r.cell_lon, vessels
"""


def loitering_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vessels loitering at low speed outside ports for at least two hours.

    Returns one row per continuous period below 3 knots. A gap longer than 30 minutes ends the episode.
    """
    capture = Capture(spark, data_dir)
    return ports.loitering_episodes(capture.positions(), capture.port_zones())


LOITERING_EPISODES_SQL = f"""
WITH {_LOCATED},
slow AS (
    SELECT *, lag(age) OVER track = age + 1 AND {sql.seconds_between("lag(event_time) OVER track", "event_time")} <= 1800
              AS continues
    FROM located WHERE sog < 3 AND port_name IS NULL WINDOW track AS (PARTITION BY mmsi ORDER BY event_time))
SELECT mmsi, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reports,
       arg_min(latitude, event_time) AS start_latitude, arg_min(longitude, event_time) AS start_longitude,
       avg(sog) AS avg_sog
FROM (SELECT *, sum((continues IS NOT TRUE)::INT) OVER (PARTITION BY mmsi ORDER BY event_time) AS episode FROM slow)
GROUP BY mmsi, episode HAVING {sql.seconds_between("started_at", "ended_at")} >= 7200
"""


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer port calls from tracks, with the vessel, port, arrival time and departure time.

    Returns one row per stay of at least 30 minutes during which the vessel stopped, which excludes transits.
    ``is_open`` marks calls where the vessel has not since reported from outside the port.
    """
    capture = Capture(spark, data_dir)
    return ports.port_calls(capture.positions(), capture.port_zones())


PORT_CALLS_SQL = f"WITH {_CALLS} SELECT * FROM calls"


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trade corridors by aggregating the voyages between each pair of ports.

    Returns one row per observed origin-destination pair. A voyage runs from one call's departure to the next
    call's arrival.
    """
    return ports.compute_trade_corridors(
        port_calls(spark, data_dir), Capture(spark, data_dir).profiles()
    )


PORT_FLOWS_SQL = f"""
WITH {_CALLS}, {sql.TANKERS},
voyages AS (
    SELECT mmsi, port_name AS from_port, lead(port_name) OVER itinerary AS to_port,
           {sql.seconds_between("departed_at", "lead(arrived_at) OVER itinerary")} AS duration
    FROM calls WINDOW itinerary AS (PARTITION BY mmsi ORDER BY arrived_at) QUALIFY from_port <> to_port)
SELECT from_port, to_port, count(*) AS voyages, count(DISTINCT mmsi) AS vessels, count(t.mmsi) AS tanker_voyages,
       median(duration)::DOUBLE AS median_seconds
FROM voyages LEFT JOIN tanker_list t USING (mmsi) GROUP BY from_port, to_port
"""


def voyage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct port-to-port voyages with sailed and direct distance, dark time and waiting time.

    Returns one row per voyage. Sailed distance excludes position jumps. Waiting time is time spent stationary
    outside all ports.
    """
    capture = Capture(spark, data_dir)
    return ports.build_voyage_log(capture.positions(), capture.port_zones())


VOYAGE_LOG_SQL = f"""
WITH {_VOYAGES},
sailed AS (
    WITH {_LEGS}
    SELECT *, sog < 0.5 AND prev_sog < 0.5 AND {sql.port()} IS NULL
              AND {sql.port("prev_latitude", "prev_longitude")} IS NULL AS waits FROM legs)
SELECT v.*, sum(CASE WHEN l.event_time = arrived_at
                THEN {sql.distance_nm("r.latitude", "r.longitude", "l.latitude", "l.longitude")} END) AS direct_nm,
       count(*) FILTER (is_jump) AS jumps, coalesce(sum(distance_nm) FILTER (NOT is_jump), 0) AS sailed_nm,
       coalesce(sum(gap_seconds) FILTER (gap_seconds > 1800), 0)::BIGINT AS dark_seconds,
       coalesce(sum(gap_seconds) FILTER (gap_seconds <= 1800 AND waits), 0)::BIGINT AS waiting_seconds
FROM voyages v JOIN reports r ON r.mmsi = v.mmsi AND r.event_time = departed_at
JOIN sailed l ON l.mmsi = v.mmsi AND l.event_time > departed_at AND l.event_time <= arrived_at GROUP BY ALL
"""

# Covers only the ``arrival_time_model`` columns that do not depend on the trained model.
REMAINING_TIMES_SQL = f"""
WITH {_VOYAGES}
SELECT mmsi, event_time, to_port, {sql.seconds_between("event_time", "arrived_at")} AS remaining_seconds
FROM voyages JOIN reports USING (mmsi) WHERE event_time > departed_at AND event_time < arrived_at
"""


def port_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each port's daily arrivals, departures and vessels in port at the end of the day.

    Returns one row per port and day, starting from its first call. A rising in-port count indicates congestion.
    """
    return ports.compute_daily_port_traffic(
        port_calls(spark, data_dir), Capture(spark, data_dir).positions()
    )


PORT_DAILY_TRAFFIC_SQL = f"""
WITH {_CALLS},
stays AS (
    SELECT port_name, arrived_at::DATE AS came, CASE WHEN NOT is_open THEN departed_at::DATE END AS went FROM calls),
days AS (
    SELECT port_name, {sql.date_series("min(came)", "(SELECT max(event_time) FROM reports)")} AS day
    FROM stays GROUP BY port_name)
SELECT port_name, day, count(*) FILTER (came = day) AS arrivals, count(*) FILTER (went = day) AS departures,
       count(*) FILTER (came <= day AND (went IS NULL OR went > day)) AS vessels_in_port
FROM days JOIN stays USING (port_name) GROUP BY port_name, day
"""


def tanker_port_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exporting from importing ports by the change in tanker draught across each call.

    Returns one row per port with a completed tanker call. A call counts as unknown unless the tanker reported
    its draught on both the inbound and outbound passages.
    """
    return ports.count_tanker_cargo_moves(
        port_calls(spark, data_dir), Capture(spark, data_dir).profiles()
    )


TANKER_PORT_CARGO_SQL = f"""
WITH {_CALLS}, {sql.TANKERS}, {sql.DRAUGHTS},
moves AS (
    SELECT port_name, CASE WHEN NOT EXISTS (
               FROM calls o WHERE o.mmsi = c.mmsi AND o.arrived_at <> c.arrived_at
                              AND o.departed_at > b.event_time AND o.arrived_at < a.event_time)
           THEN a.first_draught - b.last_draught END AS change
    FROM (FROM calls SEMI JOIN tanker_list USING (mmsi) WHERE NOT is_open) c
    ASOF LEFT JOIN draughts b ON b.mmsi = c.mmsi AND arrived_at >= b.event_time
    ASOF LEFT JOIN draughts a ON a.mmsi = c.mmsi AND departed_at <= a.event_time)
SELECT port_name, count(*) AS tanker_calls, count(*) FILTER (change > 0) AS loadings,
       count(*) FILTER (change < 0) AS discharges, count(*) - count(change) AS unknown,
       loadings - discharges AS net_loadings
FROM moves GROUP BY port_name
"""


def destination_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often vessels arriving at each port had declared it as their destination.

    Returns one row per port with a call. ``match_rate`` indicates how reliable declared destinations are there.
    """
    capture = Capture(spark, data_dir)
    return ports.destination_accuracy(
        port_calls(spark, data_dir), capture.profiles(), capture.aliases()
    )


DESTINATION_ACCURACY_SQL = f"""
WITH {_CALLS}, {sql.BROADCASTS},
arrivals AS (
    SELECT port_name, destination_raw
    FROM calls c ASOF LEFT JOIN broadcasts b ON c.mmsi = b.mmsi AND arrived_at > b.event_time)
SELECT port_name, count(*) AS calls, count(destination) AS declared,
       count(*) FILTER (destination = port_name) AS matched, matched / nullif(declared, 0) AS match_rate
FROM {sql.with_destination("arrivals")} GROUP BY port_name
"""
