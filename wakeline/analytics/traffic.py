"""Traffic patterns: density, anchorages and speed distribution by vessel class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    percentile_approx,
    shiftright,
    struct,
    try_divide,
)

from wakeline.analytics.profiles import get_latest_profiles
from wakeline.analytics.tankers import with_tanker_label
from wakeline.analytics.tracks import build_daily_tracks, deduplicate_reports
from wakeline.functions.geo import grid_cell
from wakeline.functions.vessels import IDLE_BELOW_KNOTS, classify_vessel, measured_speed
from wakeline.operators.graph import with_component
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize

_CELLS_PER_DEGREE = 16
_CELL_KEYS = ["cell_lat", "cell_lon"]
_SPEED_QUANTILES = {"p50_sog": 0.5, "p95_sog": 0.95, "p99_sog": 0.99}
_QUANTILE_ACCURACY = 10_000


def compute_traffic_density(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute report, vessel and tanker counts and mean speed per day and 1/16-degree grid cell."""
    speed = measured_speed("sog")
    vessel_cell_stats = (
        build_daily_tracks(positions, "latitude", "longitude", "sog")
        .groupBy("day", *grid_cell("latitude", "longitude", _CELLS_PER_DEGREE), "mmsi")
        .agg(
            count("*").alias("reports"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
        )
    )
    return (
        with_tanker_label(vessel_cell_stats, profiles)
        .groupBy("day", *_CELL_KEYS)
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("vessels"),
            count_if("is_tanker").alias("tankers"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_sog"),
        )
    )


def estimate_speed_quantiles(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute approximate speed quantiles and the maximum speed under way for each vessel class."""
    enriched_positions = lookup_join(
        positions, get_latest_profiles(profiles, "ship_type"), ["mmsi"]
    )
    quantiles = percentile_approx(
        "sog", list(_SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_reports(enriched_positions, "sog", "ship_type")
        .filter(measured_speed("sog") >= IDLE_BELOW_KNOTS)
        .groupBy(classify_vessel("ship_type").alias("category"))
        .agg(
            count("*").alias("reports"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_SPEED_QUANTILES)
            ),
            F.max("sog").alias("max_sog"),
        )
    )


def find_anchorages(positions: DataFrame, min_vessels: int = 2) -> DataFrame:
    """Find 1/16-degree grid cells with at least ``min_vessels`` idle vessels and group adjacent cells into areas."""
    idle_vessel_cells = materialize(
        deduplicate_reports(positions, "latitude", "longitude", "sog")
        .filter(col("sog") < IDLE_BELOW_KNOTS)
        .select(*grid_cell("latitude", "longitude", _CELLS_PER_DEGREE), "mmsi")
        .distinct()
    )
    dense_cells = (
        idle_vessel_cells.groupBy(*_CELL_KEYS)
        .agg(count("*").alias("vessels"))
        .filter(col("vessels") >= min_vessels)
    )
    dense_cells = dense_cells.withColumn("square", _tile_id())
    cells = materialize(
        with_component(dense_cells, "square", _build_tile_adjacency(dense_cells))
    )

    min_cell = F.min(struct(*_CELL_KEYS))
    areas = cells.groupBy("component").agg(
        min_cell["cell_lat"].alias("area_lat"),
        min_cell["cell_lon"].alias("area_lon"),
        count("*").alias("area_cells"),
    )
    vessels_by_area = lookup_join(
        idle_vessel_cells, cells, _CELL_KEYS, "inner"
    ).groupBy("component")
    areas = areas.join(
        vessels_by_area.agg(count_distinct("mmsi").alias("area_vessels")), "component"
    )
    return cells.join(areas, "component").drop("component", "square")


def _tile_id() -> Column:
    """Return the ID of a cell's 2x2 tile. All cells in a tile are adjacent, so they can share one graph vertex."""
    row_stride = 360 * _CELLS_PER_DEGREE
    return shiftright("cell_lat", 1) * row_stride + shiftright("cell_lon", 1)


def _build_tile_adjacency(cells: DataFrame) -> DataFrame:
    """Build a tile edge for each pair of cells sharing a side or corner. Forward-only offsets find each pair once."""
    offsets = ((0, 1), (1, -1), (1, 0), (1, 1))
    neighbours = array(
        *(
            struct(col("cell_lat") + d_lat, col("cell_lon") + d_lon)
            for d_lat, d_lon in offsets
        )
    )
    candidates = cells.select(
        col("square").alias("a"), inline(neighbours).alias(*_CELL_KEYS)
    )
    return candidates.join(cells, _CELL_KEYS).select("a", col("square").alias("b"))
