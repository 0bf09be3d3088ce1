"""Queries for current fleet state and dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import dashboard, fleet
from wakeline.analytics.dark import find_dark_gaps
from wakeline.analytics.enrichment import with_destination, with_flag
from wakeline.analytics.frames import get_rejected_reports
from wakeline.analytics.tankers import floating_storage
from wakeline.queries import sql
from wakeline.sources.capture import Capture

_CLASSES = """
    CASE WHEN ship_type // 10 = 8 THEN 'Tanker (oil · gas · chemical)'
         WHEN ship_type // 10 = 7 THEN 'Cargo (container · bulk)'
         WHEN ship_type // 10 = 6 THEN 'Passenger'
         WHEN ship_type // 10 = 4 THEN 'High-speed craft'
         WHEN ship_type = 30 THEN 'Fishing'
         WHEN ship_type IN (31, 32, 52) THEN 'Tug & tow'
         WHEN ship_type BETWEEN 33 AND 35 OR ship_type BETWEEN 50 AND 58 THEN 'Service / port craft'
         WHEN ship_type IN (36, 37) THEN 'Pleasure / sailing'
         ELSE 'Unknown / other' END AS category,
    CASE WHEN ship_type BETWEEN 81 AND 84 THEN 'Chemicals & hazardous liquids'
         WHEN ship_type // 10 = 8 THEN 'Crude oil & petroleum products'
         WHEN ship_type BETWEEN 71 AND 74 THEN 'Hazardous dry cargo'
         WHEN ship_type // 10 = 7 THEN 'Containers & general cargo'
         WHEN ship_type // 10 = 6 THEN 'Passengers (no freight)'
         WHEN ship_type <> 0 THEN 'Non-cargo (service · fishing · other)'
         ELSE 'Unspecified cargo' END AS product"""

_FLEET = f"""
newest_reports AS (
    SELECT DISTINCT ON (mmsi) * FROM position_history ORDER BY event_time DESC, kafka_partition, kafka_offset),
newest_profiles AS (
    SELECT DISTINCT ON (mmsi) * FROM static_history WHERE mmsi IS NOT NULL ORDER BY {sql.LATEST_PROFILE_ORDER}),
placed AS (
    SELECT mmsi, {sql.flag_country()} AS flag_country, event_time, {sql.rounded("latitude", 4)} AS lat,
           {sql.rounded("longitude", 4)} AS lon, {sql.rounded("sog", 1)} AS sog,
           TRY_CAST({sql.rounded("cog", 0)} AS INT) AS cog, nav_status
    FROM newest_reports),
declared AS (SELECT mmsi, ship_name, ship_type, destination FROM {sql.with_destination("newest_profiles")}),
classed AS (SELECT *, {_CLASSES} FROM declared),
fleet AS (SELECT *, {_CLASSES}, {sql.region("lat", "lon")} AS region FROM placed LEFT JOIN declared USING (mmsi)),
speeders AS (SELECT * FROM fleet WHERE sog > 30 AND sog <= 102.3)"""

_CONGESTION = f"""
SELECT *, {sql.ratio("100 * idle", "vessels", 1)} AS idle_pct, {sql.ratio("100 * moving", "vessels", 1)} AS moving_pct,
       CASE WHEN avg_sog < 3 THEN 'Congested / anchorage' WHEN avg_sog < 8 THEN 'Mixed transit'
            ELSE 'Free-flowing' END AS reading
FROM (SELECT list_position(['Singapore & Malacca', 'Rotterdam & North Sea', 'Houston & US Gulf', 'Strait of Hormuz'],
                           region) AS region_order,
             region, count(*) AS vessels, coalesce({sql.mean("sog", 1)}, 0) AS avg_sog,
             count(*) FILTER (sog < 0.5) AS idle, count(*) FILTER (sog >= 0.5) AS moving
      FROM fleet WHERE region <> 'Open water / transit' GROUP BY region)"""


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's latest position, rounded for display.

    All values come from the same report, so a null speed is not forward-filled from an earlier one.
    """
    capture = Capture(spark, data_dir)
    vessels = with_flag(
        fleet.get_current_positions(capture.positions()), capture.countries()
    )
    return vessels.select(
        "mmsi", "flag_country", "event_time", "lat", "lon", "sog", "cog", "nav_status"
    )


LATEST_POSITION_SQL = f"WITH {_FLEET} SELECT * FROM placed"


def latest_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's latest profile, with its vessel class and inferred cargo.

    Ships do not broadcast a manifest, so ``product`` is inferred from the ship type code alone.
    """
    capture = Capture(spark, data_dir)
    vessels = with_destination(
        fleet.get_current_profiles(capture.profiles()), capture.aliases()
    )
    return vessels.select(
        "mmsi", "ship_name", "ship_type", "destination", "category", "product"
    )


LATEST_STATIC_SQL = f"WITH {_FLEET} SELECT * FROM classed"


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vessel's latest position to its latest profile and add its current region.

    Returns one row per vessel with a position. Feeds the dashboard's map and regional panels.
    """
    capture = Capture(spark, data_dir)
    return fleet.build_fleet_snapshot(
        capture.positions(), capture.profiles(), capture.lookups()
    )


FLEET_SNAPSHOT_SQL = (
    f"WITH {_FLEET} SELECT * EXCLUDE (nav_status, ship_type) FROM fleet"
)


def live_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live map data for the 320 vessels that reported most recently.

    Nulls are replaced with 0 in numeric columns and an empty string in string columns.
    """
    return dashboard.build_live_map(fleet_snapshot(spark, data_dir))


LIVE_MAP_POSITIONS_SQL = f"""
WITH {_FLEET}
SELECT row_number() OVER (ORDER BY event_time DESC, mmsi)::INT AS row_rank, mmsi, lat, lon, coalesce(sog, 0) AS sog,
       coalesce(cog, 0) AS cog, flag_country, category, product, coalesce(ship_name, '') AS name,
       coalesce(destination, '') AS destination
FROM fleet QUALIFY row_rank <= 320
"""


def vessel_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessels by class, with bar sizes scaled to the largest count.

    Each vessel is counted once using its latest profile, even if it has no position reports.
    """
    return dashboard.build_bar_chart_data(
        fleet.get_current_classes(Capture(spark, data_dir).profiles()), "category"
    )


VESSEL_CATEGORIES_SQL = (
    f"WITH {_FLEET} {sql.top_labels_by_vessel_count('classed', 'category')}"
)


def cargo_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessels by inferred cargo class, with bar sizes scaled to the largest count.

    Each vessel is counted once using its latest profile, even if it has no position reports.
    """
    return dashboard.build_bar_chart_data(
        fleet.get_current_classes(Capture(spark, data_dir).profiles()), "product"
    )


CARGO_PRODUCTS_SQL = (
    f"WITH {_FLEET} {sql.top_labels_by_vessel_count('classed', 'product')}"
)


def top_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 flag states by distinct vessel count.

    Counting vessels rather than reports keeps frequently reporting harbour craft from skewing the ranking.
    """
    capture = Capture(spark, data_dir)
    return dashboard.top_flags(
        with_flag(capture.positions().select("mmsi").distinct(), capture.countries())
    )


TOP_FLAGS_SQL = (
    f"WITH {_FLEET} {sql.top_labels_by_vessel_count('placed', 'flag_country', 10)}"
)


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 declared destinations by distinct vessel count.

    Aliases of the same port are grouped together. A vessel counts toward every destination it has declared.
    """
    capture = Capture(spark, data_dir)
    return dashboard.top_destinations(capture.profiles(), capture.aliases())


TOP_DESTINATIONS_SQL = f"""
WITH named AS (FROM {sql.with_destination("static_history")} WHERE mmsi IS NOT NULL AND destination IS NOT NULL)
{sql.top_labels_by_vessel_count("named", "destination", 10)}
"""


def region_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count idle and moving vessels in each monitored region and classify its congestion level.

    Returns one row per region containing a vessel's latest position. ``reading`` is derived from mean speed.
    """
    return dashboard.region_congestion(
        fleet.get_current_positions(Capture(spark, data_dir).positions())
    )


REGION_CONGESTION_SQL = f"WITH {_FLEET} {_CONGESTION}"


def product_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current vessel counts by cargo class and region.

    Returns one row per class, largest first. Every vessel with a position is counted in exactly one cell.
    """
    capture = Capture(spark, data_dir)
    return dashboard.pivot_products_by_region(
        fleet.get_current_fleet(capture.positions(), capture.profiles())
    )


PRODUCT_BY_REGION_SQL = f"""
WITH {_FLEET}
SELECT row_number() OVER (ORDER BY count(*) DESC, product)::INT AS row_rank, product,
       count(*) FILTER (region LIKE 'Singapore%') AS singapore, count(*) FILTER (region LIKE 'Rotterdam%') AS rotterdam,
       count(*) FILTER (region LIKE 'Houston%') AS houston, count(*) FILTER (region LIKE '%Hormuz') AS hormuz,
       count(*) FILTER (region LIKE 'Open water%') AS open_water, count(*) AS total
FROM fleet GROUP BY product
"""


def overspeed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessels whose latest speed is implausibly high and return the eight fastest.

    Speeds over 30 knots indicate a fast craft or a faulty sensor. ``overspeed_count`` is the total before the limit.
    """
    capture = Capture(spark, data_dir)
    positions = capture.positions()
    vessels = with_flag(
        fleet.get_current_fleet(positions, capture.profiles()), capture.countries()
    )
    total = dashboard.count_overspeed_vessels(fleet.get_current_positions(positions))
    return dashboard.get_top_overspeed_vessels(vessels).withColumn(
        "overspeed_count", total.scalar()
    )


OVERSPEED_SQL = f"""
WITH {_FLEET}
SELECT row_number() OVER (ORDER BY sog DESC, mmsi)::INT AS row_rank, mmsi, flag_country, category, sog,
       coalesce(ship_name, '') AS name, count(*) OVER () AS overspeed_count
FROM speeders QUALIFY row_rank <= 8
"""


def operational_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the busiest region, top vessel class, top destinations and anomaly counts.

    Values match the dashboard panels. Top-ranked fields are null when there is no entry at that rank.
    """
    capture = Capture(spark, data_dir)
    positions = capture.positions()
    profiles = capture.profiles()
    return dashboard.operational_brief(
        fleet=fleet.get_current_positions(positions),
        categories=vessel_categories(spark, data_dir),
        destinations=top_destinations(spark, data_dir),
        dark_events=find_dark_gaps(positions),
        storage=floating_storage(positions, profiles),
    )


OPERATIONAL_BRIEF_SQL = f"""
WITH {_FLEET}, {sql.GAPS}, {sql.TANKERS}, {sql.STORAGE},
busiest AS (FROM ({_CONGESTION}) ORDER BY vessels DESC, region_order LIMIT 1),
categories AS ({sql.top_labels_by_vessel_count("classed", "category")}),
destinations AS ({TOP_DESTINATIONS_SQL})
SELECT (SELECT region FROM busiest) AS busiest_region,
       (SELECT vessels FROM busiest) AS region_vessels,
       (SELECT avg_sog FROM busiest) AS region_avg_sog,
       (SELECT category FROM categories WHERE row_rank = 1) AS leading_category,
       (SELECT vessels FROM categories WHERE row_rank = 1) AS category_vessels,
       (SELECT count(*) FROM classed WHERE category LIKE 'Tanker%') AS tanker_vessels,
       (SELECT destination FROM destinations WHERE row_rank = 1) AS top_destination,
       (SELECT vessels FROM destinations WHERE row_rank = 1) AS destination_vessels,
       (SELECT destination FROM destinations WHERE row_rank = 2) AS second_destination,
       (SELECT count(*) FROM dark) AS dark_events,
       (SELECT count(*) FROM storage WHERE is_floating_storage) AS storage_candidates,
       (SELECT count(*) FROM speeders) AS overspeed_count
"""


def anomaly_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and severity of each anomaly type for triage.

    Always returns four rows: dark events, idle tankers, over-speed outliers and quarantined reports.
    """
    capture = Capture(spark, data_dir)
    positions = capture.positions()
    return dashboard.anomaly_triage(
        dark_events=find_dark_gaps(positions),
        storage=floating_storage(positions, capture.profiles()),
        fleet=fleet.get_current_positions(positions),
        rejected=get_rejected_reports(capture.frames()),
    )


ANOMALY_TRIAGE_SQL = f"""
WITH {_FLEET}, {sql.GAPS}, {sql.TANKERS}, {sql.STORAGE}, {sql.FRAMES}
SELECT 1 AS row_rank, 'HIGH' AS severity, 'Dark-vessel events' AS label, count(*) AS findings FROM dark
UNION ALL SELECT 2, 'WATCH', 'Idle tankers (floating storage)', count(*) FROM storage WHERE is_floating_storage
UNION ALL SELECT 3, 'WATCH', 'Over-speed outliers', count(*) FROM speeders
UNION ALL SELECT 4, 'INFO', 'Quarantined bad records', count(reason_code) FROM checked
"""
