"""Current fleet state: the latest position and profile of each vessel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from wakeline.analytics.enrichment import with_destination, with_flag
from wakeline.analytics.frames import validate_frames
from wakeline.analytics.profiles import get_latest_profiles
from wakeline.analytics.tracks import get_latest_reports, recency_order
from wakeline.functions.columns import ColumnOrName
from wakeline.functions.frames import SHIP_PROFILE
from wakeline.functions.geo import lookup_region
from wakeline.functions.vessels import classify_vessel, classify_product
from wakeline.sources.lookups import Lookups
from wakeline.sources.schemas import LOG_POSITION

_PROFILE_COLUMNS = ("ship_name", "ship_type", "destination_raw")


def get_current_positions(positions: DataFrame) -> DataFrame:
    """Return each vessel's latest report, rounded for display, with the ``region`` of the rounded position."""
    return (
        get_latest_reports(
            positions, "latitude", "longitude", "sog", "cog", "nav_status"
        )
        .select(
            "mmsi",
            "event_time",
            F.round("latitude", 4).alias("lat"),
            F.round("longitude", 4).alias("lon"),
            F.round("sog", 1).alias("sog"),
            F.round("cog").try_cast("int").alias("cog"),
            "nav_status",
        )
        .withColumn("region", lookup_region("lat", "lon"))
    )


def get_current_profiles(profiles: DataFrame) -> DataFrame:
    """Return each vessel's latest name, ship type and raw destination, with its ``category`` and ``product``."""
    return with_vessel_class(get_latest_profiles(profiles, *_PROFILE_COLUMNS))


def get_current_classes(profiles: DataFrame) -> DataFrame:
    """Return each vessel's ``category`` and ``product`` without reading the profile text columns."""
    return with_vessel_class(get_latest_profiles(profiles, "ship_type"))


def with_vessel_class(vessels: DataFrame) -> DataFrame:
    """Add ``category`` and ``product``, derived from ``ship_type``."""
    return vessels.withColumns(
        {
            "category": classify_vessel("ship_type"),
            "product": classify_product("ship_type"),
        }
    )


def get_current_fleet(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join current positions to current profiles. Vessels without a profile are classified as unknown.

    ``profiles`` may also be the output of ``get_current_profiles``, so that several panels can reuse it.
    """
    latest_profiles = (
        profiles if "category" in profiles.columns else get_current_profiles(profiles)
    )
    return with_vessel_class(
        get_current_positions(positions).join(latest_profiles, "mmsi", "left")
    )


def build_fleet_snapshot(
    positions: DataFrame, profiles: DataFrame, lookups: Lookups
) -> DataFrame:
    """Enrich the output of ``get_current_fleet`` with flag states and normalized destinations."""
    fleet = with_destination(
        with_flag(get_current_fleet(positions, profiles), lookups.countries),
        lookups.aliases,
    )
    position_cols = ("event_time", "lat", "lon", "sog", "cog")
    return fleet.select(
        "mmsi",
        "flag_country",
        *position_cols,
        "ship_name",
        "destination",
        "category",
        "product",
        "region"
    )


def get_latest_messages(frames: DataFrame) -> DataFrame:
    """Return each vessel's latest valid report and latest profile, using one streaming-compatible aggregation."""
    is_report = col("is_valid")
    is_profile = col("message_type") == SHIP_PROFILE
    profile_cols = ("ship_type", "destination_raw")

    def latest_if(
        condition: Column, order_by: list[ColumnOrName], *columns: str
    ) -> Column:
        return max_by(struct(*columns), when(condition, struct(*order_by)))

    return (
        validate_frames(frames, *profile_cols)
        .filter(is_report | is_profile)
        .groupBy("mmsi")
        .agg(
            latest_if(
                is_report, recency_order(), "event_time", "latitude", "longitude", "sog"
            ).alias("report"),
            latest_if(is_profile, ["event_time", *LOG_POSITION], *profile_cols).alias(
                "profile"
            ),
        )
        .filter(col("report").isNotNull())
        .select("mmsi", "report.*", "profile.*")
    )
