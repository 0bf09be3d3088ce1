"""Tanker queries: flow, floating storage and encounters."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import encounters, tankers
from wakeline.analytics.enrichment import with_flag
from wakeline.plans import gold
from wakeline.queries import sql
from wakeline.settings import DEFAULT_STORAGE_RULE, StorageRule
from wakeline.sources.capture import Capture

_STORAGE = f"{sql.GAPS}, {sql.TANKERS}, {sql.STORAGE}"
_FLOW = sql.hourly_flow("position_history")

_ENCOUNTERS = f"""
fixes AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS slot FROM reports JOIN tanker_list USING (mmsi)
    QUALIFY row_number() OVER (PARTITION BY mmsi, slot ORDER BY event_time) = 1 AND sog < 1),
encounters AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS slots, min(slot) AS first_slot, max(slot) AS last_slot
    FROM fixes a JOIN fixes b USING (slot)
    WHERE a.mmsi < b.mmsi AND {sql.distance_nm("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.25
    GROUP BY ALL HAVING slots >= 6)"""


def tanker_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vessels that have ever reported a tanker ship type.

    A single matching profile is enough, so a vessel stays in the list even if its type later changes.
    """
    return tankers.get_tankers(Capture(spark, data_dir).profiles())


TANKER_SET_SQL = """
SELECT mmsi, max(ship_type) AS ship_type FROM static_history
WHERE mmsi IS NOT NULL AND ship_type BETWEEN 80 AND 89 GROUP BY mmsi
"""


def tanker_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_tanker`` flag to every position report.

    Returns one row per history row, including duplicates. Vessels without a profile are treated as non-tankers.
    """
    capture = Capture(spark, data_dir)
    reports = capture.positions().select(
        "mmsi", "event_time", "latitude", "longitude", "sog"
    )
    return tankers.label_tanker_reports(reports, capture.profiles())


TANKER_LABEL_SQL = f"""
WITH {sql.TANKERS}
SELECT mmsi, event_time, latitude, longitude, sog, mmsi IN (FROM tanker_list) AS is_tanker FROM position_history
"""


def gold_tanker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vessels and tankers per hour and write the gold table.

    Returns the table, with one row per hour that has a report. Tanker flow is a proxy for oil and gas in transit.
    """
    capture = Capture(spark, data_dir)
    return gold.write_tanker_flow(
        capture.empty_lake(), capture.positions(), capture.profiles()
    )


GOLD_TANKER_FLOW_SQL = f"WITH {sql.TANKERS} {_FLOW}"


def flow_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tanker flow of the 12 most recent hours for the dashboard.

    The latest hour ranks first, and hours with no reports are skipped.
    """
    capture = Capture(spark, data_dir)
    return tankers.get_recent_flow(
        tankers.compute_hourly_flow(capture.positions(), capture.profiles())
    )


FLOW_RECENT_SQL = f"""
WITH {sql.TANKERS}
SELECT row_number() OVER (ORDER BY hour DESC)::INT AS row_rank, strftime(hour, '%m-%d %H:00') AS hour_label,
       vessels, tankers, tanker_share
FROM ({_FLOW}) QUALIFY row_rank <= 12
"""


def tanker_flow_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly tanker flow by chokepoint region.

    Returns one row per region and hour with a report. A vessel is counted in every region it reported from.
    """
    capture = Capture(spark, data_dir)
    return tankers.compute_regional_flow(capture.positions(), capture.profiles())


TANKER_FLOW_BY_REGION_SQL = f"""
WITH {sql.GAPS}, {sql.TANKERS} {sql.hourly_flow("reports", sql.region("latitude", "longitude") + " AS region")}
"""


def tanker_flow_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct vessels and tankers per hour and trailing day.

    Returns one row per hour with a report. Exact hourly distinct counts are not additive because a vessel can
    appear in many hours; sketches can be merged, with an error of about 1%.
    """
    capture = Capture(spark, data_dir)
    sketches = gold.write_flow_sketches(
        capture.empty_lake(), capture.positions(), capture.profiles()
    )
    return tankers.estimate_flow(sketches)


def gold_floating_storage(
    spark: SparkSession, data_dir: str, rule: StorageRule = DEFAULT_STORAGE_RULE
) -> DataFrame:
    """Flag floating storage from each tanker's position spread, time span and speed, and write the gold table.

    Returns the table, with one row per tanker that has reports. Stationary tankers may be holding unsold cargo,
    a sign of oversupply.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    storage = gold.write_floating_storage(
        lake, capture.positions(), capture.profiles(), capture.countries(), rule
    )
    return storage.drop("gold_computed_ts")


GOLD_FLOATING_STORAGE_SQL = f"WITH {_STORAGE} SELECT mmsi, {sql.flag_country()} AS flag_country, * EXCLUDE mmsi FROM storage"


def floating_storage_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 floating-storage candidates.

    Flagged tankers rank first, ordered by ascending position spread. Unflagged tankers fill any remaining rows.
    """
    capture = Capture(spark, data_dir)
    storage = tankers.floating_storage(capture.positions(), capture.profiles())
    return tankers.get_top_storage_candidates(with_flag(storage, capture.countries()))


FLOATING_STORAGE_TOP_SQL = f"""
WITH {_STORAGE}
SELECT row_number() OVER (ORDER BY is_floating_storage DESC, spread_nm, mmsi)::INT AS row_rank, mmsi,
       {sql.flag_country()} AS flag_country, span_hours, spread_nm, avg_sog, n_points, is_floating_storage
FROM storage QUALIFY row_rank <= 10
"""


def floating_storage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate floating storage per day, so that an idle tanker is counted even if it sailed on earlier days.

    Returns one row per day with a tanker report. ``newly_storing`` counts flagged tankers that were not flagged
    the previous day.
    """
    capture = Capture(spark, data_dir)
    return tankers.compute_daily_storage(capture.positions(), capture.profiles())


FLOATING_STORAGE_DAILY_SQL = f"""
WITH {sql.GAPS}, {sql.TANKERS},
days AS (
    SELECT mmsi, event_time::DATE AS day, {sql.IS_FLOATING_STORAGE} AS stores
    FROM reports JOIN tanker_list USING (mmsi) GROUP BY mmsi, day)
SELECT d.day, count(*) AS tankers, count(*) FILTER (d.stores) AS storing,
       count(*) FILTER (d.stores AND eve.stores IS NOT TRUE) AS newly_storing
FROM days d LEFT JOIN days eve ON eve.mmsi = d.mmsi AND eve.day = d.day - 1 GROUP BY d.day
"""


def gold_tanker_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow and floating-storage tables in one run, and report the commodity indicators.

    Always returns one row. ``distinct_tankers`` includes tankers with no position reports, and
    ``avg_tanker_share`` is the unweighted mean of the hourly shares.
    """
    capture = Capture(spark, data_dir)
    lake = capture.empty_lake()
    return gold.write_tanker_indicators(
        lake, capture.positions(), capture.profiles(), capture.countries()
    )


GOLD_TANKER_INDICATORS_SQL = f"""
WITH {_STORAGE}
SELECT (SELECT count(*) FROM tanker_list) AS distinct_tankers,
       (SELECT count(*) FROM storage) AS tankers_with_positions,
       (SELECT count(*) FROM reports JOIN tanker_list USING (mmsi)) AS tanker_positions,
       (SELECT count(*) FROM storage WHERE is_floating_storage) AS floating_storage_candidates,
       count(*) AS flow_hours, {sql.mean("tanker_share", 3)} AS avg_tanker_share
FROM ({_FLOW})
"""


def tanker_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tanker pairs in close proximity at near-zero speed, which may indicate a ship-to-ship transfer.

    Returns one row per pair that was within 0.25 nautical miles and below 1 knot in at least six 10-minute slots.
    """
    capture = Capture(spark, data_dir)
    return encounters.find_tanker_encounters(capture.positions(), capture.profiles())


TANKER_ENCOUNTERS_SQL = (
    f"WITH {sql.GAPS}, {sql.TANKERS}, {_ENCOUNTERS} SELECT * FROM encounters"
)


def storage_contact_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tankers connected to floating-storage candidates in the encounter graph.

    Returns one row per candidate and per tanker reachable at any depth, with the shortest path length in
    ``hops`` and the source candidate.
    """
    capture = Capture(spark, data_dir)
    profiles = capture.profiles()
    positions = tankers.materialize_tanker_reports(capture.positions(), profiles)
    storage = tankers.floating_storage(positions, profiles)
    return encounters.find_contact_chains(
        storage, encounters.find_tanker_encounters(positions, profiles)
    )


STORAGE_CONTACT_CHAINS_SQL = f"""
WITH RECURSIVE {_STORAGE}, {_ENCOUNTERS},
links AS (SELECT mmsi_a AS here, mmsi_b AS there FROM encounters UNION ALL SELECT mmsi_b, mmsi_a FROM encounters),
walks AS (
    SELECT mmsi, 0 AS hops, mmsi AS source_mmsi FROM storage WHERE is_floating_storage
    UNION ALL
    SELECT there, hops + 1, min(source_mmsi) FROM walks JOIN links ON here = mmsi
    WHERE hops < (SELECT count(DISTINCT here) FROM links) GROUP BY there, hops)
SELECT DISTINCT ON (mmsi) * FROM walks ORDER BY hops
"""


def dark_rendezvous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby tankers with overlapping dark events, which may indicate a covert transfer.

    Returns one row per dark event that began outside ports, within 2 nautical miles of another tanker's dark
    event, and overlapped it by more than 30 minutes. Each row includes the partner with the longest overlap.
    """
    capture = Capture(spark, data_dir)
    return encounters.dark_rendezvous(
        capture.positions(), capture.profiles(), capture.port_zones()
    )


DARK_RENDEZVOUS_SQL = f"""
WITH {sql.GAPS}, {sql.TANKERS},
at_sea AS (FROM dark JOIN tanker_list USING (mmsi) WHERE {sql.port("prev_latitude", "prev_longitude")} IS NULL),
matches AS (
    SELECT a.mmsi, a.dark_start, a.dark_end, b.mmsi AS partner_mmsi, b.dark_start AS partner_dark_start,
           {sql.seconds_between("greatest(a.dark_start, b.dark_start)", "least(a.dark_end, b.dark_end)")} AS overlap_seconds
    FROM at_sea a JOIN at_sea b ON a.mmsi <> b.mmsi
    WHERE overlap_seconds > 1800
      AND {sql.distance_nm("a.prev_latitude", "a.prev_longitude", "b.prev_latitude", "b.prev_longitude")} <= 2)
SELECT mmsi, dark_start, dark_end, count(DISTINCT partner_mmsi) OVER (PARTITION BY mmsi, dark_start) AS partners,
       partner_mmsi, partner_dark_start, overlap_seconds
FROM matches QUALIFY row_number() OVER (
    PARTITION BY mmsi, dark_start ORDER BY overlap_seconds DESC, partner_mmsi, partner_dark_start) = 1
"""
