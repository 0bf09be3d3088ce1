"""Skew-aware joins: lookup joins, a spatial grid index for bounding boxes, and as-of joins."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
)

from wakeline.functions.clock import DAY, epoch_seconds
from wakeline.functions.columns import ColumnOrName
from wakeline.operators.picking import union_by_name
from wakeline.operators.skew import find_hot_keys, split
from wakeline.runtime.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.wakeline.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Up to this estimated size, recomputing a lookup is cheaper than materializing it.
_SMALL_TABLE_BYTES = 10 * 1024 * 1024


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    hand_kept: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that is unique on ``join_keys``; ``how`` is left, inner, left_semi or left_anti.

    The lookup is broadcast if it fits the byte and row limits. Otherwise, hot keys use a broadcast join
    against just their lookup rows, and the remaining keys use a shuffle join.
    Spark's built-in skew handling is not enough here: it skips a join that directly follows an aggregation.

    This fallback scans ``facts`` more than once, so prefer a plain join when there are few facts per key.
    Set ``hand_kept`` for a manually maintained lookup. It does not grow with the data, so a small one skips the row count.
    """
    join_keys = list(join_keys)
    lookup = materialize_unless_small(lookup)
    if _fits_broadcast(lookup, hand_kept):
        return facts.join(broadcast(lookup), join_keys, how)
    # Force a sort-merge join, or Spark could still auto-broadcast based on byte size alone.
    lookup = lookup.hint("merge")
    if facts.isStreaming:
        return facts.join(lookup, join_keys, how)

    hot_keys = materialize(find_hot_keys(facts, join_keys))
    if hot_keys.isEmpty():
        return facts.join(lookup, join_keys, how)
    split_facts = split(facts, hot_keys)
    hot_joined = split_facts.hot.join(
        broadcast(split(lookup, hot_keys).hot), join_keys, how
    )
    return hot_joined.unionByName(split_facts.balanced.join(lookup, join_keys, how))


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is estimated to be small or is already a plain file scan.

    Spark estimates an aggregate's size from its input, so a vessel list aggregated from terabytes
    has to be written out before Spark can tell that it is only a few megabytes.
    """
    is_file_scan = _optimized_plan(df).children().isEmpty() and bool(df.inputFiles())
    return (
        df
        if size_in_bytes(df) <= _SMALL_TABLE_BYTES or is_file_scan
        else materialize(df)
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return the total file size for a stored table, or Spark's size estimate otherwise."""
    return int(_optimized_plan(df).stats().sizeInBytes())


def grid_index(boxes: DataFrame, cells_per_degree: float, *key_cols: str) -> DataFrame:
    """Build a spatial index with a sorted array of overlapping ``boxes`` per grid cell and optional ``key_cols``.

    Match positions to boxes with a ``lookup_join`` on the cell. The index is materialized because
    Spark cannot estimate how many cells a large box explodes into.
    """

    def explode_cells(min_col: str, max_col: str, limit: float) -> Column:
        lower, upper = (
            greatest(least(name, lit(limit)), lit(-limit))
            for name in (min_col, max_col)
        )
        return explode(
            sequence(
                floor(lower * cells_per_degree), floor(upper * cells_per_degree)
            ).cast("array<int>")
        )

    return materialize(
        boxes.withColumn("cell_lat", explode_cells("min_lat", "max_lat", 90.0))
        .withColumn("cell_lon", explode_cells("min_lon", "max_lon", 180.0))
        .groupBy(*key_cols, "cell_lat", "cell_lon")
        .agg(
            sort_array(collect_set(struct(*boxes.drop(*key_cols).columns))).alias(
                "boxes"
            )
        )
    )


def as_of_join(
    probes: DataFrame,
    time_col: str,
    versions: DataFrame,
    columns: Sequence[ColumnOrName],
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each probe row to the ``columns`` of its vessel's latest version at or before ``time_col``.

    ``forward`` matches the earliest version at or after that time instead, and ``strict`` excludes matches
    in the same second. Unmatched rows get nulls. Both inputs must have at most one row per
    ``mmsi`` and second; versions are timestamped by ``event_time``.

    Probes and versions are unioned and sorted within each vessel-day. Each day is seeded with the version
    carried forward from earlier days, which is computed from one aggregated row per vessel-day.
    """
    direction = -1 if forward else 1

    def to_timeline(df: DataFrame, sort_time: Column, payload: Column) -> DataFrame:
        return df.select(
            "mmsi",
            floor(sort_time / DAY).alias("day"),
            sort_time.alias("tick"),
            payload,
        )

    probe_events = to_timeline(
        probes,
        epoch_seconds(time_col) * direction - int(strict),
        struct("*").alias("probe"),
    )
    version_events = to_timeline(
        versions,
        epoch_seconds("event_time") * direction,
        struct(*columns).alias("version"),
    )

    prior_days_window = (
        Window.partitionBy("mmsi")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_of_day_versions = (
        union_by_name(version_events, probe_events.select("mmsi", "day").distinct())
        .groupBy("mmsi", "day")
        .agg(max_by("version", "tick").alias("version"))
        .withColumn(
            "version", last("version", ignorenulls=True).over(prior_days_window)
        )
    )

    is_probe = col("probe").isNotNull()
    intraday_window = (
        Window.partitionBy("mmsi", "day")
        .orderBy(asc_nulls_first("tick"), is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(start_of_day_versions, version_events, probe_events)
        .withColumn("version", last("version", ignorenulls=True).over(intraday_window))
        .filter(is_probe)
        .select("probe.*", "version.*")
    )


def _fits_broadcast(df: DataFrame, hand_kept: bool) -> bool:
    """Check a ``materialize_unless_small`` result against the broadcast limits. A row limit of 0 always fails."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    size_bytes = size_in_bytes(df)
    if max_rows <= 0 or size_bytes > _MAX_BROADCAST_BYTES:
        return False
    # A few megabytes of Parquet can hold tens of millions of keys. A single task counts them from the file footers.
    return (hand_kept and size_bytes <= _SMALL_TABLE_BYTES) or df.coalesce(
        1
    ).count() <= max_rows


def _optimized_plan(df: DataFrame) -> JavaObject:
    # PySpark can print a plan's statistics, but has no public API to return them.
    return df._jdf.queryExecution().optimizedPlan()
