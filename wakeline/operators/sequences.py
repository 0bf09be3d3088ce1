"""Operators on ordered sequences, such as a vessel's track, that never sort a whole sequence in one task.

Each sequence is partitioned into bounded segments that are sorted independently, then merged at
the segment boundaries. Tracks are segmented by day: at one report per second, a segment has
at most 86,400 rows, regardless of how many messages a vessel sends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lead, lit, min_by

from wakeline.functions.clock import seconds_between


def consecutive_pairs(
    df: DataFrame, key_col: str, order_col: str, segment: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the previous row's ``order_col`` and ``columns`` as ``prev_<name>``, dropping the first row per key.

    ``df`` must be unique on (``key_col``, ``order_col``), and ``segment`` must be non-decreasing in ``order_col``.
    """
    lag_cols = [order_col, *columns]

    def build_lag_exprs(window: WindowSpec) -> dict[str, Column]:
        return {f"prev_{name}": lag(name).over(window) for name in lag_cols}

    has_previous = col(f"prev_{order_col}").isNotNull()
    segment_window = Window.partitionBy(key_col, "segment").orderBy(order_col)
    within_segments = (
        df.select(key_col, *lag_cols, segment.alias("segment"))
        .withColumns(
            {
                **build_lag_exprs(segment_window),
                "closes": lead(order_col).over(segment_window).isNull(),
            }
        )
        .withColumn("opens", ~has_previous)
    )
    across_segments = (
        within_segments.filter(col("opens") | col("closes"))
        .withColumns(build_lag_exprs(Window.partitionBy(key_col).orderBy(order_col)))
        .filter("opens")
    )
    return (
        within_segments.unionByName(across_segments)
        .filter(has_previous)
        .drop("segment", "opens", "closes")
    )


def find_long_runs(
    reports: DataFrame,
    label_col: str,
    min_seconds: int | Column,
    max_gap_seconds: int | Column | None = None,
) -> DataFrame:
    """Find each vessel's maximal runs of reports that share a non-null label and last at least ``min_seconds``.

    ``reports`` has one row per (``mmsi``, ``event_time``), with ``day``, ``latitude``, ``longitude``
    and ``sog``. A gap longer than ``max_gap_seconds`` also ends a run. The result has ``mmsi``, the
    label, ``started_at``, ``ended_at``, ``reports``, ``start_latitude``, ``start_longitude``,
    ``min_sog``, ``sog_sum`` and ``is_open``, which flags the run containing the vessel's latest report.
    Either threshold may be an expression over ``label_col``; a null ``max_gap_seconds`` disables the gap check.

    Runs that touch neither end of a day are complete, so short ones are filtered out early. The cross-day merge
    sees only long runs and each day's first and last run, even if the label changes with every report.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        same_label = col(label_col).eqNullSafe(lag(label_col).over(window))
        if max_gap_seconds is None:
            return same_label
        max_gap = lit(max_gap_seconds)
        return same_label & (
            max_gap.isNull()
            | (seconds_between(lag(end_col).over(window), start_col) <= max_gap)
        )

    def assign_run_id(window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return count_if(~col("continues").eqNullSafe(True)).over(cumulative_window)

    is_long_run = col(label_col).isNotNull() & (
        seconds_between("started_at", "ended_at") >= min_seconds
    )

    day_window = Window.partitionBy("mmsi", "day").orderBy("event_time")
    daily_runs = (
        reports.withColumns(
            {
                "continues": continues_run(day_window, "event_time", "event_time"),
                "opens_day": lag("event_time").over(day_window).isNull(),
                "closes_day": lead("event_time").over(day_window).isNull(),
            }
        )
        .withColumn("run", assign_run_id(day_window))
        .groupBy("mmsi", "day", "run", label_col)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("reports"),
            min_by("latitude", "event_time").alias("start_latitude"),
            min_by("longitude", "event_time").alias("start_longitude"),
            F.min("sog").alias("min_sog"),
            F.sum("sog").alias("sog_sum"),
            bool_or("opens_day").alias("opens_day"),
            bool_or("closes_day").alias("closes_day"),
        )
        .filter(is_long_run | col("opens_day") | col("closes_day"))
    )

    track_window = Window.partitionBy("mmsi").orderBy("started_at")
    return (
        daily_runs.withColumns(
            {
                "continues": col("opens_day")
                & continues_run(track_window, "started_at", "ended_at"),
                "is_open": lead("started_at").over(track_window).isNull(),
            }
        )
        .withColumn("run", assign_run_id(track_window))
        .groupBy("mmsi", "run", label_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
            min_by("start_latitude", "started_at").alias("start_latitude"),
            min_by("start_longitude", "started_at").alias("start_longitude"),
            F.min("min_sog").alias("min_sog"),
            F.sum("sog_sum").alias("sog_sum"),
            bool_or("is_open").alias("is_open"),
        )
        .filter(is_long_run)
        .drop("run")
    )
