"""Anomaly scores for each vessel-day, relative to the routes and speeds of the vessel's class.

The model counts the distinct vessels of each class seen in each quarter-degree cell, and in each
speed band within that cell. Counting vessels rather than reports stops a high-volume sender from
skewing the baseline, and each vessel is scored only against other vessels (leave-one-out).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    ln,
    struct,
    when,
    zeroifnull,
)

from wakeline.analytics.profiles import get_latest_profiles
from wakeline.analytics.tracks import build_daily_tracks
from wakeline.functions.columns import first_match
from wakeline.functions.geo import grid_cell
from wakeline.functions.vessels import SOG_NOT_AVAILABLE, classify_vessel
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize

_CELLS_PER_DEGREE = 4
_CELL_KEY = ["cell_lat", "cell_lon"]
_CONTEXT_KEY = ["category", *_CELL_KEY, "band"]
# Exclusive upper bounds of the speed bands, in knots.
_SPEED_BANDS = (0.5, 3, 8, 13, 18, 24, 32, 45, SOG_NOT_AVAILABLE)
_NO_SPEED = -1


def score_vessel_days(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per vessel and day with route and speed anomaly scores.

    ``route_score`` and ``speed_score`` are the mean surprisal of the day's reports, -ln(fraction of peers
    with the same behavior): 0 when all peers match, and about 4.6 when one in a hundred does.
    ``anomaly_score`` is their sum. A brief deviation barely affects a mean, so ``peak_score`` is that sum
    for the day's most anomalous report, located by ``cell_lat`` and ``cell_lon``.
    """
    report_counts = materialize(_sightings(positions, profiles))

    def weighted_mean(score_col: str) -> Column:
        weight = when(col(score_col).isNotNull(), col("reports"))
        return zeroifnull(F.sum(weight * col(score_col)) / F.sum(weight))

    peak = F.max(
        struct(
            F.round(col("route") + zeroifnull("speed"), 9).alias("peak_score"),
            *_CELL_KEY,
        )
    )
    return (
        lookup_join(
            report_counts, _compute_surprisal(report_counts), _CONTEXT_KEY, "inner"
        )
        .groupBy("mmsi", "day", "category")
        .agg(
            F.sum("reports").alias("reports"),
            weighted_mean("route").alias("route_score"),
            weighted_mean("speed").alias("speed_score"),
            (weighted_mean("route") + weighted_mean("speed")).alias("anomaly_score"),
            *(peak[name].alias(name) for name in ("peak_score", *_CELL_KEY)),
        )
    )


def _sightings(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count ``reports`` per vessel, day and context (vessel class, grid cell and speed band)."""
    band = first_match(
        ((col("sog") < upper, index) for index, upper in enumerate(_SPEED_BANDS)),
        _NO_SPEED,
    )
    cell_cols = grid_cell("latitude", "longitude", _CELLS_PER_DEGREE)
    report_counts = (
        build_daily_tracks(positions, "latitude", "longitude", "sog")
        .groupBy("mmsi", "day", *cell_cols, band.alias("band"))
        .agg(count("*").alias("reports"))
    )
    with_ship_type = report_counts.join(
        get_latest_profiles(profiles, "ship_type"), "mmsi", "left"
    )
    return with_ship_type.withColumn("category", classify_vessel("ship_type")).drop(
        "ship_type"
    )


def _compute_surprisal(report_counts: DataFrame) -> DataFrame:
    """Compute the ``route`` and ``speed`` surprisal for a vessel observed in each context.

    To smooth estimates for classes with few peers, one pseudo-observation is added from a broader population:
    all classes for the route, and the same class across all cells for the speed.
    """

    def count_vessels(output_col: str, *keys: str) -> DataFrame:
        return report_counts.groupBy(*keys).agg(
            count_distinct("mmsi").alias(output_col)
        )

    def peer_fraction(count_col: str, total_col: str, prior: Column | float) -> Column:
        return (col(count_col) - 1 + prior) / col(total_col)

    # With nine classes and ten bands, each cell and the broadcast table have at most 90 rows.
    class_counts = count_vessels("class_in_band", "category", "band").join(
        count_vessels("class", "category"), "category"
    )
    counts = (
        count_vessels("alike", *_CONTEXT_KEY)
        .join(
            count_vessels("class_in_cell", "category", *_CELL_KEY),
            ["category", *_CELL_KEY],
        )
        .join(count_vessels("all_in_cell", *_CELL_KEY), _CELL_KEY)
        .join(broadcast(class_counts), ["category", "band"])
        .withColumn("all", count_vessels("all").scalar())
    )

    p_route = peer_fraction(
        "class_in_cell", "class", peer_fraction("all_in_cell", "all", 0.5)
    )
    p_speed = peer_fraction(
        "alike", "class_in_cell", peer_fraction("class_in_band", "class", 0.5)
    )
    return counts.select(
        *_CONTEXT_KEY,
        (-ln(p_route)).alias("route"),
        when(col("band") != _NO_SPEED, -ln(p_speed)).alias("speed"),
    )
