"""Port calls, voyages between ports, and offshore loitering."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from wakeline.analytics.enrichment import with_destination
from wakeline.analytics.profiles import deduplicate_profiles, with_draughts
from wakeline.analytics.tankers import with_tanker_label
from wakeline.analytics.tracks import VESSEL_DAY_KEYS, build_daily_tracks, legs
from wakeline.functions.clock import (
    HOUR,
    MINUTE,
    to_event_date,
    date_sequence,
    seconds_between,
)
from wakeline.functions.columns import sum_if
from wakeline.functions.geo import BOX_FIELDS, distance_nm, grid_cell, in_box
from wakeline.functions.vessels import IDLE_BELOW_KNOTS
from wakeline.operators.joins import as_of_join, grid_index, lookup_join
from wakeline.operators.quantiles import exact_median
from wakeline.operators.sequences import find_long_runs
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule

_CELLS_PER_DEGREE = 2
_MIN_PORT_CALL_SECONDS = 30 * MINUTE
_LOITER_BELOW_KNOTS = 3.0
_LOITER_SECONDS = 2 * HOUR
_LOITER_GAP_SECONDS = 30 * MINUTE


def with_port(
    df: DataFrame,
    zones: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Add the ``port_name`` of the lowest-numbered zone containing each row's position, or null at sea."""
    index = grid_index(
        zones.select("zone_id", "port_name", *BOX_FIELDS), _CELLS_PER_DEGREE
    )
    gridded = df.select("*", *grid_cell(lat_col, lon_col, _CELLS_PER_DEGREE))
    matching_zones = F.filter("boxes", lambda box: in_box(box, lat_col, lon_col))
    port_name = get(matching_zones, 0)["port_name"].alias("port_name")
    return lookup_join(gridded, index, ["cell_lat", "cell_lon"]).select(
        *df.columns, port_name
    )


def materialize_stays(
    positions: DataFrame, zones: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Materialize the runs for ``port_calls`` and ``loitering_episodes`` at default thresholds, sorting tracks once.

    A report cannot be both in port and slow at sea, so one label column covers both. Stays at sea have a null
    ``port_name``. See ``build_daily_tracks`` for ``days``.
    """
    stay_label = when(
        col("port_name").isNotNull() | _is_slow_at_sea(_LOITER_BELOW_KNOTS),
        struct("port_name"),
    )
    reports = _get_reports_with_port(positions, zones, days).withColumn(
        "place", stay_label
    )
    is_at_sea = col("place.port_name").isNull()
    min_seconds = when(is_at_sea, _LOITER_SECONDS).otherwise(_MIN_PORT_CALL_SECONDS)
    stays = find_long_runs(
        reports, "place", min_seconds, when(is_at_sea, _LOITER_GAP_SECONDS)
    )
    return materialize(stays.select("*", "place.port_name").drop("place"))


def port_calls(
    positions: DataFrame,
    zones: DataFrame,
    min_seconds: int = _MIN_PORT_CALL_SECONDS,
    stays: DataFrame | None = None,
) -> DataFrame:
    """Return stays in a single port that last at least ``min_seconds`` and during which the vessel stopped.

    If ``stays`` from ``materialize_stays`` is given, the other arguments are ignored.
    """
    if stays is None:
        stays = find_long_runs(
            _get_reports_with_port(positions, zones), "port_name", min_seconds
        )
    return stays.filter(
        col("port_name").isNotNull() & (col("min_sog") < IDLE_BELOW_KNOTS)
    ).select(
        "mmsi",
        "port_name",
        col("started_at").alias("arrived_at"),
        col("ended_at").alias("departed_at"),
        seconds_between("started_at", "ended_at").alias("dwell_seconds"),
        "reports",
        "is_open",
    )


def loitering_episodes(
    positions: DataFrame,
    zones: DataFrame,
    below_knots: float = _LOITER_BELOW_KNOTS,
    min_seconds: int = _LOITER_SECONDS,
    max_gap_seconds: int = _LOITER_GAP_SECONDS,
    stays: DataFrame | None = None,
) -> DataFrame:
    """Return extended periods in which a vessel continuously reported a low speed outside all ports.

    If ``stays`` from ``materialize_stays`` is given, the other arguments are ignored.
    """
    if stays is None:
        reports = _get_reports_with_port(positions, zones).withColumn(
            "loiters", when(_is_slow_at_sea(below_knots), True)
        )
        episodes = find_long_runs(reports, "loiters", min_seconds, max_gap_seconds)
    else:
        episodes = stays.filter(col("port_name").isNull())
    return episodes.select(
        "mmsi",
        "started_at",
        "ended_at",
        "reports",
        "start_latitude",
        "start_longitude",
        (col("sog_sum") / col("reports")).alias("avg_sog"),
    )


def build_voyages(calls: DataFrame) -> DataFrame:
    """Build one voyage per pair of consecutive ``port_calls`` in different ports, with its duration in ``seconds``."""
    call_pairs = calls.select(
        "mmsi",
        lag("port_name").over(_port_call_window()).alias("from_port"),
        col("port_name").alias("to_port"),
        lag("departed_at").over(_port_call_window()).alias("departed_at"),
        "arrived_at",
    )
    return call_pairs.filter("from_port != to_port").withColumn(
        "seconds", seconds_between("departed_at", "arrived_at")
    )


def join_to_voyages(df: DataFrame, calls: DataFrame) -> DataFrame:
    """Inner join rows to their voyage on ``departed_at < event_time <= arrived_at``. Requires a ``day`` column."""
    days = date_sequence(to_event_date("departed_at"), to_event_date("arrived_at"))
    is_under_way = (col("event_time") > col("departed_at")) & (
        col("event_time") <= col("arrived_at")
    )
    return df.join(
        build_voyages(calls).withColumn("day", explode(days)), list(VESSEL_DAY_KEYS)
    ).filter(is_under_way)


def build_voyage_log(
    positions: DataFrame, zones: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Compute each voyage's sailed and direct distances, and the time spent dark and waiting offshore."""
    voyage_legs = join_to_voyages(legs(positions, "sog"), port_calls(positions, zones))
    voyage_legs = with_port(
        voyage_legs, zones, "prev_latitude", "prev_longitude"
    ).withColumnRenamed("port_name", "prev_port")

    is_dark = col("gap_seconds") > rule.gap_threshold_seconds
    is_idle = (col("prev_sog") < IDLE_BELOW_KNOTS) & (col("sog") < IDLE_BELOW_KNOTS)
    is_waiting = ~is_dark & is_idle & coalesce("prev_port", "port_name").isNull()
    start_coords = (
        min_by(name, "event_time") for name in ("prev_latitude", "prev_longitude")
    )
    end_coords = (max_by(name, "event_time") for name in ("latitude", "longitude"))
    return (
        with_port(voyage_legs, zones)
        .groupBy("mmsi", "from_port", "to_port", "departed_at", "arrived_at")
        .agg(
            distance_nm(*start_coords, *end_coords).alias("direct_nm"),
            count_if("is_jump").alias("jumps"),
            sum_if(~col("is_jump"), "distance_nm").alias("sailed_nm"),
            sum_if(is_dark, "gap_seconds").alias("dark_seconds"),
            sum_if(is_waiting, "gap_seconds").alias("waiting_seconds"),
        )
    )


def compute_trade_corridors(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute voyage counts, vessel counts and the exact median transit time per origin-destination pair."""
    corridor_keys = ["from_port", "to_port"]
    voyages = materialize(with_tanker_label(build_voyages(calls), profiles))
    traffic = voyages.groupBy(*corridor_keys).agg(
        count("*").alias("voyages"),
        count_distinct("mmsi").alias("vessels"),
        count_if("is_tanker").alias("tanker_voyages"),
    )
    return traffic.join(
        exact_median(voyages, corridor_keys, "seconds", "median_seconds"), corridor_keys
    )


def compute_daily_port_traffic(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute daily arrivals, departures and end-of-day occupancy for each port.

    Days run from the port's first call to the latest date in ``positions``. Open calls do not count as
    departures. Occupancy is the cumulative sum of arrivals minus departures.
    """
    departure_day = when(~col("is_open"), to_event_date("departed_at"))
    movements = stack(
        lit(2), to_event_date("arrived_at"), lit(1), departure_day, lit(-1)
    ).alias("moved", "change")
    port_window = Window.partitionBy("port_name").orderBy("moved")
    last_day = positions.agg(to_event_date(F.max("event_time"))).scalar()
    has_movements = (col("day") == col("moved")).cast("long")
    return (
        calls.select("port_name", movements)
        .dropna(subset="moved")
        .groupBy("port_name", "moved")
        .agg(
            count_if(col("change") > 0).alias("arrivals"),
            count_if(col("change") < 0).alias("departures"),
            F.sum(F.sum("change")).over(port_window).alias("vessels_in_port"),
            date_sub(lead("moved").over(port_window), 1).alias("quiet_until"),
        )
        .withColumn("quiet_until", coalesce("quiet_until", last_day))
        .withColumn("day", explode(date_sequence("moved", "quiet_until")))
        .withColumns(
            {name: col(name) * has_movements for name in ("arrivals", "departures")}
        )
        .select("port_name", "day", "arrivals", "departures", "vessels_in_port")
    )


def count_tanker_cargo_moves(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count completed tanker calls per port, and the loadings and discharges inferred from draught changes.

    The two draughts must come from the passages just before and just after the call, so that no change is
    attributed to two calls. A call missing either is ``unknown``. ``net_loadings`` is positive for an exporting port.
    """
    passage_bounds = {
        "sailed_since": lag("departed_at").over(_port_call_window()),
        "sailed_until": lead("arrived_at").over(_port_call_window()),
    }
    completed = (
        with_tanker_label(calls, profiles)
        .filter("is_tanker")
        .withColumns(passage_bounds)
        .filter(~col("is_open"))
    )
    stays = completed.select(
        "mmsi", "port_name", "arrived_at", "departed_at", *passage_bounds
    )
    before = col("declared_before")
    after = col("declared_after")
    is_known = (before >= coalesce("sailed_since", before)) & (
        after <= coalesce("sailed_until", after)
    )
    return (
        with_draughts(stays, "arrived_at", "departed_at", profiles)
        .groupBy("port_name")
        .agg(
            count("*").alias("tanker_calls"),
            count_if(is_known & (col("direction") == "loaded")).alias("loadings"),
            count_if(is_known & (col("direction") == "discharged")).alias("discharges"),
            count_if(~is_known.eqNullSafe(True)).alias("unknown"),
        )
        .withColumn("net_loadings", col("loadings") - col("discharges"))
    )


def destination_accuracy(
    calls: DataFrame, profiles: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count, per port, the calls with a destination in the last profile before arrival, and how many match the port."""
    arrivals = materialize(calls.select("mmsi", "port_name", "arrived_at"))
    declarations = deduplicate_profiles(profiles, "destination_raw")
    joined = as_of_join(
        arrivals, "arrived_at", declarations, ["destination_raw"], strict=True
    )
    return (
        with_destination(joined, aliases)
        .groupBy("port_name")
        .agg(
            count("*").alias("calls"),
            count("destination").alias("declared"),
            count_if(col("destination") == col("port_name")).alias("matched"),
        )
        .withColumn("match_rate", try_divide("matched", "declared"))
    )


def _port_call_window() -> WindowSpec:
    # Calls last at least 30 minutes and never overlap, so partitions stay small however often a vessel reports.
    return Window.partitionBy("mmsi").orderBy("arrived_at")


def _is_slow_at_sea(below_knots: float) -> Column:
    return (col("sog") < below_knots) & col("port_name").isNull()


def _get_reports_with_port(
    positions: DataFrame, zones: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    return with_port(
        build_daily_tracks(positions, "latitude", "longitude", "sog", days=days), zones
    )
