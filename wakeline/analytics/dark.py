"""Detect dark events: reporting gaps that are long relative to a vessel's baseline cadence.

A dark event is a lead, not proof of intent. Dead zones and feed outages also cause gaps;
``dark_context`` helps to distinguish them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    when,
)

from wakeline.analytics.tracks import VESSEL_DAY_KEYS, recency_order
from wakeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_event_date,
    epoch_seconds,
    format_minute,
    seconds_between,
    slot_number,
)
from wakeline.functions.columns import ColumnOrName, column, exact_mean, round_half_up
from wakeline.operators.picking import union_by_name, top_n_rows
from wakeline.operators.skew import hot_keys_from_counts, find_hot_keys, split
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule

LAST_KNOWN_COLUMNS = ("latitude", "longitude", "sog")
_MEDIAN_ACCURACY = 20_000


def aggregate_report_slots(
    positions: DataFrame, rule: DarkRule, *extra_aggs: Column
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and ``extra_aggs`` per vessel and time slot.

    Slots are as long as the gap threshold, so no dark gap fits inside one and intermediate reports can be
    ignored. Map-side aggregation reduces even a high-volume vessel to 48 rows per day at the default threshold.
    """
    slots = positions.groupBy(
        "mmsi", slot_number("event_time", rule.gap_threshold_seconds).alias("slot")
    )
    time_bounds = F.min("event_time").alias("first_time"), F.max("event_time").alias(
        "last_time"
    )
    return slots.agg(*time_bounds, *extra_aggs).drop("slot")


def materialize_report_slots(
    positions: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Materialize ``aggregate_report_slots`` with a row ``count`` and the ``last`` report's ``LAST_KNOWN_COLUMNS``.

    The slot length is rounded down to a divisor of one hour. Besides dark gaps, the result then also gives each
    vessel's active hours and the hot vessel-day keys, each of which would otherwise need a full scan of positions.
    """
    slot_seconds = max(
        n
        for n in range(1, HOUR + 1)
        if HOUR % n == 0 and n <= rule.gap_threshold_seconds
    )
    extra_aggs = _latest_report_struct(LAST_KNOWN_COLUMNS), count("*").alias("count")
    return materialize(
        aggregate_report_slots(
            positions, replace(rule, gap_threshold_seconds=slot_seconds), *extra_aggs
        )
    )


def aggregate_vessel_days(slots: DataFrame) -> DataFrame:
    """Roll up ``materialize_report_slots`` output to the ``last`` report and row ``count`` per vessel-day."""
    last_report = max_by(
        struct(col("last_time").alias("event_time"), "last.*"), "last_time"
    )
    vessel_days = slots.groupBy("mmsi", to_event_date("first_time").alias("day"))
    return vessel_days.agg(last_report.alias("last"), F.sum("count").alias("count"))


def find_dark_gaps(
    positions: DataFrame,
    rule: DarkRule = DEFAULT_DARK_RULE,
    last_known: Sequence[str] = (),
    slots: DataFrame | None = None,
) -> DataFrame:
    """Return ``mmsi``, ``dark_start``, ``dark_end`` and ``gap_seconds`` for every gap above the threshold.

    The ``last_known`` columns of the report at ``dark_start`` are included as ``last_<name>``.
    If ``slots`` from ``materialize_report_slots`` is provided, ``positions`` is not scanned.
    """
    if slots is None:
        extra_aggs = [_latest_report_struct(last_known)] if last_known else []
        slots = aggregate_report_slots(positions, rule, *extra_aggs)
    next_report_time = lead("first_time").over(
        Window.partitionBy("mmsi").orderBy("first_time")
    )
    return (
        slots.withColumn("dark_end", next_report_time)
        .select(
            "mmsi",
            col("last_time").alias("dark_start"),
            "dark_end",
            seconds_between("last_time", "dark_end").alias("gap_seconds"),
            *(col(f"last.{name}").alias(f"last_{name}") for name in last_known),
        )
        .filter(col("gap_seconds") > rule.gap_threshold_seconds)
    )


def compute_remaining_gaps(
    gaps: DataFrame, slots: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Return the parts of ``gaps`` that remain after subtracting ``slots`` from ``aggregate_report_slots``.

    ``gaps`` holds each vessel's dark gaps plus two open-ended intervals: one with a null ``dark_start`` ending at
    its first report, and one with a null ``dark_end`` starting at its last. A sweep line processes the gap
    boundaries and slots in time order.
    """
    endpoints = stack(lit(2), "dark_end", lit(1), "dark_start", lit(-1)).alias(
        "first_time", "step"
    )
    boundaries = (
        gaps.select("mmsi", endpoints)
        .dropna(subset="first_time")
        .withColumn("last_time", col("first_time"))
    )

    vessel_window = Window.partitionBy("mmsi").orderBy("first_time", desc("step"))
    cumulative_window = vessel_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = union_by_name(boundaries, slots.withColumn("step", lit(0))).withColumns(
        {
            "is_first": row_number().over(vessel_window) == 1,
            "was_silent": F.sum("step").over(cumulative_window) == 0,
            "heard_until": F.max("last_time").over(cumulative_window),
            "heard_again": lead("first_time").over(vessel_window),
        }
    )

    is_within_threshold = (
        seconds_between("heard_until", "heard_again") <= rule.gap_threshold_seconds
    ).eqNullSafe(True)
    gap_before = lit(None), "first_time", "is_first"
    gap_after = "heard_until", "heard_again", col("was_silent") & ~is_within_threshold
    candidates = stack(lit(2), *gap_before, *gap_after).alias(
        "dark_start", "dark_end", "is_silence"
    )
    return timeline.select("mmsi", candidates).filter("is_silence").drop("is_silence")


def compute_baseline_cadence(
    positions: DataFrame,
    rule: DarkRule = DEFAULT_DARK_RULE,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Compute each vessel's normal and dark gap counts and its median normal gap.

    The exact median keeps one counter per distinct gap length, so the threshold bounds its memory use.
    Vessels with no normal gaps default to the threshold. Pass the vessel-day ``hot_keys`` if already computed.
    """
    normal_gap_count = count("ordinary_gap")
    median = _approx_median_gap() if rule.estimate_cadence else F.median("ordinary_gap")
    return (
        _compute_normal_gaps(positions, rule, hot_keys)
        .groupBy("mmsi")
        .agg(
            normal_gap_count.alias("ordinary_gaps"),
            (count("*") - 1 - normal_gap_count).alias("dark_gaps"),
            coalesce(median, lit(rule.gap_threshold_seconds))
            .cast("double")
            .alias("normal_gap_seconds"),
        )
    )


def estimate_baseline_cadence(
    positions: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Approximate the lower median of each vessel's normal gaps, with memory bounded regardless of the threshold."""
    gaps = (
        _compute_normal_gaps(positions, rule)
        .dropna(subset="ordinary_gap")
        .groupBy("mmsi")
    )
    return gaps.agg(
        count("*").alias("ordinary_gaps"),
        _approx_median_gap().alias("normal_gap_seconds"),
    )


def confidence(
    gap_seconds: ColumnOrName, normal_gap_seconds: ColumnOrName, multiplier: float
) -> Column:
    """Score from 0 to 1 how unusual a gap is relative to the vessel's baseline cadence."""
    full_confidence_seconds = greatest(normal_gap_seconds, lit(1.0)) * multiplier
    return F.round(least(column(gap_seconds) / full_confidence_seconds, lit(1.0)), 4)


def dark_events(
    positions: DataFrame,
    rule: DarkRule = DEFAULT_DARK_RULE,
    last_known: Sequence[str] = (),
    slots: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``find_dark_gaps`` output with ``gap_minutes``, the vessel's ``normal_gap_seconds`` and ``confidence``.

    If ``slots`` from ``materialize_report_slots`` is provided, ``positions`` is scanned only for the cadence.
    """
    hot_keys = (
        None
        if slots is None
        else hot_keys_from_counts(aggregate_vessel_days(slots), VESSEL_DAY_KEYS)
    )
    cadence = compute_baseline_cadence(positions, rule, hot_keys).select(
        "mmsi", "normal_gap_seconds"
    )
    scores = {
        "gap_minutes": F.round(col("gap_seconds") / MINUTE, 1),
        "confidence": confidence(
            "gap_seconds", "normal_gap_seconds", rule.cadence_multiplier
        ),
    }
    return (
        find_dark_gaps(positions, rule, last_known, slots)
        .join(cadence, "mmsi")
        .withColumns(scores)
    )


def summarize(events: DataFrame) -> DataFrame:
    """Return one row with the dark event count, distinct vessel count, mean confidence and longest gap."""
    return events.agg(
        count("*").alias("dark_events"),
        count_distinct("mmsi").alias("vessels"),
        round_half_up(exact_mean("confidence"), 3).alias("avg_confidence"),
        F.max("gap_minutes").alias("max_gap_minutes"),
    )


def get_top_dark_events(events: DataFrame, limit: int = 12) -> DataFrame:
    """Return the top dark events by confidence, then duration, formatted for display. Requires ``flag_country``."""
    top_events = top_n_rows(
        events, limit, ["confidence", "gap_minutes"], ["mmsi", "dark_start"]
    )
    formatted_times = (
        format_minute(name).alias(name) for name in ("dark_start", "dark_end")
    )
    return top_events.select(
        "row_rank",
        "mmsi",
        "flag_country",
        *formatted_times,
        "gap_minutes",
        "confidence",
    )


def _approx_median_gap() -> Column:
    return percentile_approx("ordinary_gap", 0.5, _MEDIAN_ACCURACY)


def _latest_report_struct(columns: Sequence[str]) -> Column:
    return max_by(struct(*columns), struct(*recency_order())).alias("last")


def _compute_normal_gaps(
    positions: DataFrame, rule: DarkRule, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct (vessel, second) with the ``ordinary_gap`` since the previous report.

    The gap is null for a vessel's first report and when it exceeds the threshold.

    Each vessel-day is shuffled as a set of seconds. A normal gap is at most one threshold long, so each day
    overlaps the previous one by that much (as negative seconds) and needs no merging across day boundaries.
    A hot key would receive a partial set from every task, so its seconds are deduplicated across tasks first
    and each reaches the aggregation only once.
    """
    threshold = rule.gap_threshold_seconds
    segment_seconds = max(DAY, threshold)
    second = col("second")
    gap = (col("second") - col("previous")).cast("long")
    report_times = positions.select(
        "mmsi",
        epoch_seconds("event_time").alias("second"),
        to_event_date("event_time").alias("day"),
    )
    skewed_rows, non_skewed_rows = split(
        report_times,
        find_hot_keys(report_times, VESSEL_DAY_KEYS) if hot_keys is None else hot_keys,
    )
    return (
        non_skewed_rows.unionByName(skewed_rows.distinct())
        .withColumn(
            "segment",
            explode(
                sequence(
                    floor(second / segment_seconds),
                    floor((second + threshold) / segment_seconds),
                )
            ),
        )
        .groupBy("mmsi", "segment")
        .agg(
            sort_array(
                collect_set((second - col("segment") * segment_seconds).cast("int"))
            ).alias("second")
        )
        .withColumn("previous", array_prepend("second", lit(None)))
        .select("mmsi", inline(arrays_zip("second", "previous")))
        .filter(second >= 0)
        .select("mmsi", when(gap <= threshold, gap).alias("ordinary_gap"))
    )
