"""Commodity indicators derived from tanker activity: traffic flow and floating storage.

A tanker is any vessel that has ever reported a tanker ship type.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    make_dt_interval,
    sequence,
    when,
    zeroifnull,
)

from wakeline.analytics.tracks import build_daily_tracks, deduplicate_reports
from wakeline.functions.clock import (
    HOUR,
    to_event_date,
    format_hour_label,
    seconds_between,
    slot_number,
    slot_start,
)
from wakeline.functions.columns import ColumnOrName, exact_mean, round_half_up
from wakeline.functions.geo import box_diagonal_nm, lookup_region
from wakeline.functions.vessels import is_tanker_type
from wakeline.operators.joins import lookup_join
from wakeline.operators.picking import combine_summaries, top_n_rows
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_STORAGE_RULE, StorageRule
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
_SKETCH_PRECISION = 14


def get_tankers(profiles: DataFrame) -> DataFrame:
    """Return each tanker's ``mmsi`` and the highest tanker ``ship_type`` it has reported."""
    tanker_profiles = profiles.filter(
        col("mmsi").isNotNull() & is_tanker_type("ship_type")
    )
    return tanker_profiles.groupBy("mmsi").agg(F.max("ship_type").alias("ship_type"))


def materialize_tankers(profiles: DataFrame) -> DataFrame:
    """Materialize the tanker MMSIs with an ``is_tanker`` flag. The result can be passed as ``profiles`` below."""
    return materialize(_get_tanker_labels(profiles))


def label_tanker_reports(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a non-null ``is_tanker`` flag to reports, which may be skewed by vessel."""
    return lookup_join(positions, _get_tanker_labels(profiles), ["mmsi"]).fillna(
        {"is_tanker": False}
    )


def with_tanker_label(aggregates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like ``label_tanker_reports``, for aggregates without hot keys. Spark chooses the join strategy by size."""
    return aggregates.join(_get_tanker_labels(profiles), "mmsi", "left").fillna(
        {"is_tanker": False}
    )


def filter_tankers(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return only tanker rows, flagged ``is_tanker``. The lookup is skipped if that column already exists."""
    if "is_tanker" in df.columns:
        return df.filter("is_tanker")
    tanker_mmsis = _get_tanker_labels(profiles).select("mmsi")
    return lookup_join(df, tanker_mmsis, ["mmsi"], "left_semi").withColumn(
        "is_tanker", lit(True)
    )


def materialize_tanker_reports(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Materialize tanker position reports so that downstream jobs do not each scan all positions."""
    reports = positions.select(
        *REPORT_KEY, *LOG_POSITION, "latitude", "longitude", "sog"
    )
    return materialize(filter_tankers(reports, profiles))


def hourly_presence(positions: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Return the distinct combinations of ``hour``, ``mmsi`` and any ``extra_keys`` that have a report."""
    presence = positions.select(
        *extra_keys, slot_number("event_time", HOUR).alias("hour"), "mmsi"
    ).distinct()
    return presence.withColumn("hour", slot_start("hour", HOUR))


def aggregate_flow(presence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate ``hourly_presence`` output into ``vessels``, ``tankers`` and ``tanker_share``."""
    return (
        with_tanker_label(presence, profiles)
        .groupBy(*presence.drop("mmsi").columns)
        .agg(count("*").alias("vessels"), count_if("is_tanker").alias("tankers"))
        .withColumn("tanker_share", F.round(col("tankers") / col("vessels"), 3))
    )


def compute_hourly_flow(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count distinct vessels and tankers per hour."""
    return aggregate_flow(hourly_presence(positions), profiles)


def compute_regional_flow(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count distinct vessels and tankers per region and hour."""
    reports = build_daily_tracks(positions, "latitude", "longitude")
    presence = hourly_presence(
        reports, "day", lookup_region("latitude", "longitude").alias("region")
    )
    return aggregate_flow(presence.drop("day"), profiles)


def get_recent_flow(flow: DataFrame, hours: int = 12) -> DataFrame:
    """Return the latest hours of ``compute_hourly_flow`` output, formatted for display."""
    latest = top_n_rows(flow, hours, ["hour"])
    return latest.select(
        "row_rank",
        format_hour_label("hour").alias("hour_label"),
        "vessels",
        "tankers",
        "tanker_share",
    )


def flow_sketches(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute hourly report counts and HyperLogLog sketches of vessels and tankers.

    Sketches are mergeable, so distinct counts for longer periods can be estimated without rescanning reports.
    """
    tanker_mmsi = when(col("is_tanker"), col("mmsi"))
    return (
        label_tanker_reports(positions, profiles)
        .groupBy(slot_number("event_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("mmsi", _SKETCH_PRECISION).alias("vessel_sketch"),
            hll_sketch_agg(tanker_mmsi, _SKETCH_PRECISION).alias("tanker_sketch"),
        )
        .withColumn("hour", slot_start("hour", HOUR))
    )


def estimate_flow(sketches: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Estimate distinct vessels and tankers per hour and over a trailing window from ``flow_sketches`` output."""
    is_current_hour = col("age") == 0
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(trailing_hours - 1)))
    )
    hourly_aggs, trailing_aggs = [], []
    for name, sketch in (("vessels", "vessel_sketch"), ("tankers", "tanker_sketch")):
        hourly_aggs.append(
            F.max(when(is_current_hour, hll_sketch_estimate(sketch))).alias(name)
        )
        trailing_aggs.append(
            hll_sketch_estimate(hll_union_agg(sketch)).alias(
                f"{name}_{trailing_hours}h"
            )
        )
    return (
        exploded.groupBy((col("hour") + make_dt_interval(hours="age")).alias("hour"))
        .agg(
            F.max(when(is_current_hour, col("reports"))).alias("reports"),
            *hourly_aggs,
            *trailing_aggs,
        )
        .dropna(subset="reports")
    )


def floating_storage(
    positions: DataFrame, profiles: DataFrame, rule: StorageRule = DEFAULT_STORAGE_RULE
) -> DataFrame:
    """Compute each tanker's overall position spread, time span and mean speed, and flag likely floating storage."""
    return _compute_storage_metrics(positions, profiles, rule).select(
        "mmsi",
        "first_seen",
        "last_seen",
        round_half_up("span_hours", 2).alias("span_hours"),
        "center_lat",
        round_half_up("spread_nm", 3).alias("spread_nm"),
        round_half_up("avg_sog", 2).alias("avg_sog"),
        "n_points",
        "is_floating_storage",
    )


def get_top_storage_candidates(storage: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``floating_storage`` rows: flagged first, then by smallest spread. Requires ``flag_country``."""
    top = top_n_rows(storage, limit, ["is_floating_storage"], ["spread_nm", "mmsi"])
    metric_columns = (
        "span_hours",
        "spread_nm",
        "avg_sog",
        "n_points",
        "is_floating_storage",
    )
    return top.select("row_rank", "mmsi", "flag_country", *metric_columns)


def compute_daily_storage(
    positions: DataFrame, profiles: DataFrame, rule: StorageRule = DEFAULT_STORAGE_RULE
) -> DataFrame:
    """Count tankers per day: all reporting, those flagged as storage from that day's reports, and those newly flagged."""
    is_storage = col("is_floating_storage")
    prev_storage_day = lag(when(is_storage, col("day"))).over(
        Window.partitionBy("mmsi").orderBy("day")
    )
    return (
        _compute_storage_metrics(
            positions, profiles, rule, to_event_date("event_time").alias("day")
        )
        .withColumn(
            "is_new", is_storage & ~prev_storage_day.eqNullSafe(date_sub("day", 1))
        )
        .groupBy("day")
        .agg(
            count("*").alias("tankers"),
            count_if(is_storage).alias("storing"),
            count_if("is_new").alias("newly_storing"),
        )
    )


def compute_indicators(flow: DataFrame, storage: DataFrame) -> DataFrame:
    """Summarize ``compute_hourly_flow`` and ``floating_storage`` output in a single row."""
    return combine_summaries(
        storage.agg(
            count("*").alias("tankers_with_positions"),
            zeroifnull(F.sum("n_points")).alias("tanker_positions"),
            count_if("is_floating_storage").alias("floating_storage_candidates"),
        ),
        flow.agg(
            count("*").alias("flow_hours"),
            round_half_up(exact_mean("tanker_share"), 3).alias("avg_tanker_share"),
        ),
    )


def _get_tanker_labels(profiles: DataFrame) -> DataFrame:
    if profiles.columns == ["mmsi", "is_tanker"]:
        return profiles
    return get_tankers(profiles).select("mmsi", lit(True).alias("is_tanker"))


def _compute_storage_metrics(
    positions: DataFrame,
    profiles: DataFrame,
    rule: StorageRule,
    *period_keys: ColumnOrName,
) -> DataFrame:
    """Compute unrounded metrics grouped by tanker and any ``period_keys``, and apply the storage rule."""
    south = F.min("latitude")
    west = F.min("longitude")
    north = F.max("latitude")
    east = F.max("longitude")
    is_storage = (
        (col("n_points") >= rule.min_points)
        & (col("span_hours") >= rule.min_span_hours)
        & (col("spread_nm") <= rule.radius_nm)
        & (col("avg_sog") <= lit(rule.max_avg_sog).cast("decimal(21, 12)"))
    )
    return (
        deduplicate_reports(
            filter_tankers(positions, profiles), "latitude", "longitude", "sog"
        )
        .groupBy("mmsi", *period_keys)
        .agg(
            count("*").alias("n_points"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            ((south + north) / 2).alias("center_lat"),
            box_diagonal_nm(south, west, north, east).alias("spread_nm"),
            exact_mean("sog").alias("avg_sog"),
        )
        .withColumn("span_hours", seconds_between("first_seen", "last_seen") / HOUR)
        .withColumn("is_floating_storage", is_storage.eqNullSafe(True))
    )
