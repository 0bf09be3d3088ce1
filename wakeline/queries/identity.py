"""Queries on vessel identity and static data: flags, destinations, profiles and shared IMO numbers."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import enrichment, profiles
from wakeline.queries import sql
from wakeline.sources.capture import Capture


def vessel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the flag state of each reporting station, distinguishing ships from other station types.

    Returns one row per MMSI in the position or static history. Shore stations, aircraft and buoys have a null ``mid``.
    """
    capture = Capture(spark, data_dir)
    return enrichment.resolve_station_flags(
        capture.positions(), capture.profiles(), capture.countries()
    )


VESSEL_FLAGS_SQL = f"""
SELECT mmsi, mid, coalesce(flag_country, 'Unknown') AS flag_country
FROM (SELECT mmsi, {sql.SHIP_MID} AS mid FROM (SELECT mmsi FROM position_history UNION SELECT mmsi FROM static_history))
LEFT JOIN mid_countries USING (mid) WHERE mmsi IS NOT NULL
"""


def destination_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text destinations to canonical port names, falling back to the cleaned text.

    Returns one row per distinct raw value. Placeholders such as FOR ORDER map to null.
    """
    capture = Capture(spark, data_dir)
    return enrichment.count_destination_spellings(capture.profiles(), capture.aliases())


DESTINATION_NORMALIZE_SQL = f"""
SELECT destination_raw, dest_clean, destination, is_alias, count(*) AS reports
FROM {sql.with_destination("static_history")} WHERE destination_raw IS NOT NULL GROUP BY ALL
"""


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additions to the alias table by fuzzy matching unmapped destinations to the nearest known alias.

    Returns one row per cleaned destination that is neither an alias nor a placeholder, with its vessel count.
    The suggestion is null if no alias is within a Levenshtein distance of 2.
    """
    capture = Capture(spark, data_dir)
    return enrichment.suggest_aliases(capture.profiles(), capture.aliases())


ALIAS_SUGGESTIONS_SQL = f"""
WITH unlisted AS (
    SELECT dest_clean, count(DISTINCT mmsi) AS vessels FROM {sql.with_destination("static_history")}
    WHERE destination IS NOT NULL AND NOT is_alias GROUP BY dest_clean)
SELECT u.*, a.dest_clean AS nearest_alias, levenshtein(u.dest_clean, a.dest_clean)::INT AS distance,
       a.destination AS suggested_port
FROM unlisted u LEFT JOIN destination_aliases a
  ON levenshtein(u.dest_clean, a.dest_clean) <= 2 AND NOT starts_with(a.dest_clean, '_')
QUALIFY row_number() OVER (PARTITION BY u.dest_clean ORDER BY distance, nearest_alias) = 1
"""


def positions_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position with the vessel's profile using an as-of join on event time.

    Returns one row per report. Only profiles sent at or before the report are matched, which prevents look-ahead.
    """
    capture = Capture(spark, data_dir)
    return profiles.join_profiles_as_of(capture.positions(), capture.profiles())


POSITIONS_WITH_PROFILE_SQL = f"""
WITH {sql.GAPS}, {sql.BROADCASTS}
SELECT r.mmsi, r.event_time, latitude, longitude, b.event_time AS profile_time, ship_type, destination_raw, max_draught
FROM reports r ASOF LEFT JOIN broadcasts b ON r.mmsi = b.mmsi AND r.event_time >= b.event_time
"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated profile broadcasts into an SCD Type 2 history.

    A new version starts whenever the name, IMO number, type, destination or draught changes. The current version
    has a null ``valid_to``.
    """
    return profiles.build_profile_versions(Capture(spark, data_dir).profiles())


PROFILE_HISTORY_SQL = f"""
WITH {sql.BROADCASTS},
compared AS (
    SELECT *, (ship_name, imo, ship_type, destination_raw, max_draught) AS declared,
           declared IS DISTINCT FROM lag(declared) OVER (PARTITION BY mmsi ORDER BY event_time) AS is_change
    FROM broadcasts),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY mmsi ORDER BY event_time)::INT AS version_no FROM compared)
SELECT mmsi, version_no, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to,
       ship_name, imo, ship_type, destination_raw, max_draught, count(*) AS broadcasts
FROM numbered GROUP BY mmsi, version_no, ship_name, imo, ship_type, destination_raw, max_draught
"""


def vessel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group MMSIs linked by shared IMO numbers to track reflagged ships and spoofed identities.

    Returns one row per MMSI with a profile. Each group is a connected component, identified by its lowest MMSI.
    """
    return profiles.find_identity_groups(Capture(spark, data_dir).profiles())


VESSEL_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE claims AS (SELECT DISTINCT mmsi, imo FROM static_history WHERE mmsi IS NOT NULL AND imo > 0),
links AS (SELECT DISTINCT a.mmsi AS here, b.mmsi AS there FROM claims a JOIN claims b USING (imo)),
reached AS (
    SELECT mmsi, mmsi AS member FROM static_history WHERE mmsi IS NOT NULL
    UNION SELECT mmsi, there FROM reached JOIN links ON here = member)
SELECT r.mmsi, min(member) AS group_mmsi, count(DISTINCT member) AS group_size, count(DISTINCT imo) AS group_hulls
FROM reached r LEFT JOIN claims c ON c.mmsi = member GROUP BY r.mmsi
"""
