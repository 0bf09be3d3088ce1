"""Vessel tracks: reports deduplicated to one per second, and metrics between consecutive reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    max_by,
    struct,
    unix_date,
)

from wakeline.functions.clock import (
    DAY,
    HOUR,
    to_event_date,
    date_sequence,
    epoch_seconds,
    seconds_between,
)
from wakeline.functions.columns import ColumnOrName, sum_if
from wakeline.functions.geo import distance_nm, lookup_region
from wakeline.functions.vessels import SOG_NOT_AVAILABLE
from wakeline.operators.picking import highest_per_key, lowest_per_key, union_by_name
from wakeline.operators.skew import hot_keys_from_counts, find_hot_keys, split
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY

VESSEL_DAY_KEYS = ("mmsi", "day")
POSITION_NOISE_NM = 1.0


def deduplicate_reports(positions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per vessel and second, taking ``columns`` from the first occurrence in the log."""
    # Spark sorts fastest with a high-cardinality leading key, so avoid leading with a skewed MMSI.
    reports = lowest_per_key(positions, ["event_time", "mmsi"], LOG_POSITION, columns)
    return reports.select(*REPORT_KEY, *columns)


def recency_order() -> list[ColumnOrName]:
    """Return sort keys that rank the latest report highest, breaking ties by earliest log position."""
    return ["event_time", *map(bitwise_not, LOG_POSITION)]


def get_latest_reports(positions: DataFrame, *columns: str) -> DataFrame:
    """Return ``mmsi``, ``event_time`` and ``columns`` from each vessel's latest report."""
    return highest_per_key(
        positions, ["mmsi"], recency_order(), ["event_time", *columns]
    )


def build_daily_tracks(
    positions: DataFrame, *columns: str, days: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated reports with a ``day`` column, partitioned by vessel-day and sorted by time.

    Windows over a vessel-day then need no further shuffle. ``positions`` is scanned more than once, unless ``days``
    provides each vessel-day's row ``count`` and none is a hot key.
    """
    dated_positions = positions.withColumn("day", to_event_date("event_time"))
    hot_keys = (
        find_hot_keys(dated_positions, VESSEL_DAY_KEYS)
        if days is None
        else hot_keys_from_counts(days, VESSEL_DAY_KEYS)
    )
    return _deduplicate_by_vessel_day(
        _deduplicate_skewed_days(dated_positions, hot_keys, columns), columns
    )


def pair_consecutive_reports(
    positions: DataFrame, *columns: str, days: DataFrame | None = None
) -> DataFrame:
    """Return each report after a vessel's first, with ``day``, ``prev_time``, ``prev_<column>`` and ``gap_seconds``.

    Tracks are sorted per vessel-day, and each day is seeded with a copy of the vessel's last report before that day.
    A single pass finds those reports and the hot keys, unless ``days`` provides ``last`` and ``count`` per vessel-day.
    """
    dated_positions = positions.withColumn("day", to_event_date("event_time"))
    if days is None:
        last_report = max_by(
            struct("event_time", *columns), struct(*recency_order())
        ).alias("last")
        days = materialize(
            dated_positions.groupBy(*VESSEL_DAY_KEYS).agg(
                last_report, count("*").alias("count")
            )
        )
    next_day = lead("day").over(Window.partitionBy("mmsi").orderBy("day"))
    seed_reports = days.select("mmsi", next_day.alias("day"), "last.*").dropna(
        subset="day"
    )
    day_window = Window.partitionBy(*VESSEL_DAY_KEYS).orderBy("event_time")
    lag_columns = {"prev_time": "event_time"} | {
        f"prev_{name}": name for name in columns
    }
    return (
        _deduplicate_by_vessel_day(
            union_by_name(
                _deduplicate_skewed_days(
                    dated_positions,
                    hot_keys_from_counts(days, VESSEL_DAY_KEYS),
                    columns,
                ),
                seed_reports,
            ),
            columns,
        )
        .withColumns(
            {alias: lag(name).over(day_window) for alias, name in lag_columns.items()}
        )
        .dropna(subset="prev_time")
        .withColumn("gap_seconds", seconds_between("prev_time", "event_time"))
    )


def compute_reporting_gaps(positions: DataFrame) -> DataFrame:
    """Return each gap between a vessel's reports, with its position and speed at the start of the gap."""
    pairs = pair_consecutive_reports(positions, "latitude", "longitude", "sog")
    return pairs.select(
        *REPORT_KEY,
        "prev_time",
        "prev_latitude",
        "prev_longitude",
        "prev_sog",
        "gap_seconds",
    )


def legs(
    positions: DataFrame, *columns: str, days: DataFrame | None = None
) -> DataFrame:
    """Pair consecutive positions and any extra ``columns``, adding ``distance_nm`` and ``implied_knots``.

    ``is_jump`` flags legs with an impossible implied speed. Legs of up to one nautical mile are never flagged,
    because position noise over a few seconds also implies unrealistic speeds.
    """
    return (
        pair_consecutive_reports(
            positions, "latitude", "longitude", *columns, days=days
        )
        .withColumn(
            "distance_nm",
            distance_nm("prev_latitude", "prev_longitude", "latitude", "longitude"),
        )
        .withColumn("implied_knots", col("distance_nm") / (col("gap_seconds") / HOUR))
        .withColumn(
            "is_jump",
            (col("distance_nm") > POSITION_NOISE_NM)
            & (col("implied_knots") > SOG_NOT_AVAILABLE),
        )
    )


def position_jumps(positions: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Return legs with impossible speeds, which indicate position errors or an MMSI shared by several vessels."""
    jumps = legs(positions, days=days).filter("is_jump")
    return jumps.select(
        "mmsi", "prev_time", "event_time", "distance_nm", "implied_knots"
    )


def compute_daily_activity(
    positions: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Compute distance sailed, tracked time and dark time for each day from a vessel's first report to its last.

    Legs are split at midnight and their distance is prorated by time. Each leg counts towards ``legs`` and ``jumps``
    on the day it ends. Jumps add no distance; a day with a high proportion of them suggests a shared MMSI.
    """
    day_start = unix_date("day").cast("long") * DAY
    overlap_seconds = least(epoch_seconds("event_time"), day_start + DAY) - greatest(
        epoch_seconds("prev_time"), day_start
    )
    daily_segments = legs(positions).withColumn(
        "day", explode(date_sequence(to_event_date("prev_time"), "day"))
    )
    first_days = positions.groupBy("mmsi").agg(
        to_event_date(F.min("event_time")).alias("day")
    )

    is_end_day = col("day") == to_event_date("event_time")
    is_dark = col("gap_seconds") > rule.gap_threshold_seconds
    return (
        union_by_name(daily_segments, first_days)
        .groupBy(*VESSEL_DAY_KEYS)
        .agg(
            count_if(is_end_day).alias("legs"),
            count_if(is_end_day & col("is_jump")).alias("jumps"),
            sum_if(
                ~col("is_jump"),
                col("distance_nm") * (overlap_seconds / col("gap_seconds")),
            ).alias("sailed_nm"),
            sum_if(~is_dark, overlap_seconds).alias("tracked_seconds"),
            sum_if(is_dark, overlap_seconds).alias("dark_seconds"),
        )
    )


def map_positions_to_regions(positions: DataFrame) -> DataFrame:
    """Map each row's coordinates to a ``region``, keeping its vessel, event time and log position."""
    return positions.select(
        *REPORT_KEY,
        *LOG_POSITION,
        lookup_region("latitude", "longitude").alias("region"),
    )


def region_crossings(sightings: DataFrame) -> DataFrame:
    """Find region changes between a vessel's consecutive reports in ``map_positions_to_regions`` output."""
    return (
        pair_consecutive_reports(sightings, "region")
        .filter(col("region") != col("prev_region"))
        .select(
            "mmsi",
            col("event_time").alias("crossed_at"),
            col("prev_time").alias("previous_time"),
            col("prev_region").alias("from_region"),
            col("region").alias("to_region"),
        )
    )


def _deduplicate_skewed_days(
    dated_positions: DataFrame, hot_keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate skewed vessel-days so that none is too large for a single task.

    Only hot keys incur this extra deduplication. It uses partial aggregation in each task, shuffles
    by second, and leaves at most 86,400 rows per hot vessel-day.
    """
    value_columns = [*LOG_POSITION, *columns]
    skewed_rows, regular_rows = split(
        dated_positions.select(*REPORT_KEY, "day", *value_columns), hot_keys
    )
    return regular_rows.unionByName(
        lowest_per_key(
            skewed_rows, ["event_time", *VESSEL_DAY_KEYS], LOG_POSITION, value_columns
        )
    )


def _deduplicate_by_vessel_day(
    dated_positions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return lowest_per_key(
        dated_positions.repartition(*VESSEL_DAY_KEYS),
        [*VESSEL_DAY_KEYS, "event_time"],
        LOG_POSITION,
        columns,
    )
