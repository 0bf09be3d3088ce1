"""Context for dark gaps: feed outages, dead zones, hotspots, draught changes and vessels that are still dark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    rank,
    sequence,
    shiftright,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.analytics.dark import LAST_KNOWN_COLUMNS, find_dark_gaps
from wakeline.analytics.ports import with_port
from wakeline.analytics.profiles import with_draughts
from wakeline.analytics.tankers import filter_tankers, with_tanker_label
from wakeline.analytics.tracks import (
    deduplicate_reports,
    get_latest_reports,
    pair_consecutive_reports,
)
from wakeline.functions.clock import MINUTE, seconds_between, slot_number
from wakeline.functions.columns import first_match
from wakeline.functions.geo import grid_cell
from wakeline.operators.joins import lookup_join, materialize_unless_small
from wakeline.operators.picking import union_by_name
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule

_GAP_KEYS = ("mmsi", "dark_start", "dark_end")
_LAST_POSITION_COLUMNS = ("last_latitude", "last_longitude")
_CELL_KEYS = ("cell_lat", "cell_lon")
_CELLS_PER_DEGREE = 4
_SLOT_SECONDS = 10 * MINUTE


def feed_outages(positions: DataFrame, min_seconds: int = 10 * MINUTE) -> DataFrame:
    """Return the periods longer than ``min_seconds`` with no reports from any vessel.

    ``vessels_spanning`` counts the vessels that reported both before and after an outage. It is a running sum
    (+1 at a vessel's first report, -1 at its last), which avoids joining vessels to outages.
    """
    report_times = positions.select(
        slot_number("event_time", min_seconds).alias("slot"), "event_time"
    )
    vessel_time_ranges = positions.groupBy("mmsi").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    first_slot = slot_number("first", min_seconds)
    last_slot = slot_number("last", min_seconds)
    vessel_count_deltas = vessel_time_ranges.select(
        stack(lit(2), first_slot, lit(1), last_slot, lit(-1)).alias("slot", "change")
    )

    # No outage fits inside a slot. The unpartitioned window has one row per slot, so it scales with time, not volume.
    slot_window = Window.orderBy("slot")
    return (
        union_by_name(report_times, vessel_count_deltas)
        .groupBy("slot")
        .agg(
            F.max("event_time").alias("outage_start"),
            lead(F.min("event_time")).over(slot_window).alias("outage_end"),
            F.sum(F.sum("change")).over(slot_window).alias("vessels_spanning"),
        )
        .withColumn("outage_seconds", seconds_between("outage_start", "outage_end"))
        .filter(col("outage_seconds") > min_seconds)
        .select("outage_start", "outage_end", "outage_seconds", "vessels_spanning")
    )


def compute_gap_coverage(positions: DataFrame) -> DataFrame:
    """Compute the fraction of each dark gap's 10-minute slots with any report in the grid cell where it began.

    High coverage suggests the transponder was switched off; low coverage suggests a dead zone.
    """
    gaps = find_dark_gaps(positions, last_known=("latitude", "longitude"))
    return _with_coverage(gaps, positions).select(
        *_GAP_KEYS, *_CELL_KEYS, "slots", "heard_slots", "coverage"
    )


def classify_dark_gaps(
    positions: DataFrame, zones: DataFrame, min_coverage: float = 0.5
) -> DataFrame:
    """Label each dark gap with the most benign matching ``explanation`` and the supporting evidence.

    In priority order: feed outage (the gap would not be dark without its ``outage_seconds``), in port (where
    transponders are often off), then dead zone (low ``coverage``). All other gaps are unexplained.

    Coverage counts only slots in which the feed was up, because an outage says nothing about local reception.
    """
    gaps = with_port(
        find_dark_gaps(positions, last_known=("latitude", "longitude")),
        zones,
        *_LAST_POSITION_COLUMNS,
    )
    gaps = materialize(_with_coverage(gaps, positions))
    # An outage contains no reports, so it is either entirely inside a vessel's gap or entirely outside it.
    feed_stats = materialize(_compute_cumulative_feed_stats(positions))
    for boundary in ("dark_start", "dark_end"):
        boundary_stats = feed_stats.toDF(
            "slot", f"lost_by_{boundary}", f"up_by_{boundary}"
        )
        gaps = lookup_join(
            gaps.withColumn("slot", _slot_index(boundary)), boundary_stats, ["slot"]
        )
    uptime_slots = col("up_by_dark_end") - col("up_by_dark_start") - 1
    gaps = gaps.withColumn("coverage", try_divide("heard_slots", uptime_slots))
    outage_seconds = col("lost_by_dark_end") - col("lost_by_dark_start")
    explanations = (
        (
            col("gap_seconds") - outage_seconds
            <= DEFAULT_DARK_RULE.gap_threshold_seconds,
            "feed outage",
        ),
        (col("port_name").isNotNull(), "in port"),
        (col("coverage") < min_coverage, "dead zone"),
    )
    return gaps.select(
        *_GAP_KEYS,
        "gap_seconds",
        outage_seconds.alias("outage_seconds"),
        "port_name",
        "coverage",
        first_match(explanations, "unexplained").alias("explanation"),
    )


def find_draught_changes(
    positions: DataFrame, profiles: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Return tanker dark gaps across which the declared draught changed, indicating an unobserved cargo transfer."""
    gaps = find_dark_gaps(filter_tankers(positions, profiles), rule).select(*_GAP_KEYS)
    changes = with_draughts(gaps, "dark_start", "dark_end", profiles).dropna(
        subset="direction"
    )
    return changes.select(*_GAP_KEYS, "draught_before", "draught_after", "direction")


def silent_vessels(
    positions: DataFrame, profiles: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Return the vessels that are still dark as of the latest event time in ``positions``."""
    max_event_time = positions.agg(F.max("event_time")).scalar()
    silent_vessels = (
        get_latest_reports(positions, *LAST_KNOWN_COLUMNS)
        .toDF("mmsi", "last_seen", *(f"last_{name}" for name in LAST_KNOWN_COLUMNS))
        .withColumn("silent_seconds", seconds_between("last_seen", max_event_time))
        .filter(col("silent_seconds") > rule.gap_threshold_seconds)
    )
    return with_tanker_label(silent_vessels, profiles)


def find_dark_hotspots(
    positions: DataFrame, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Return quarter-degree cells where vessels go dark, with dark gaps as a fraction of all gaps starting there."""
    is_dark = col("gap_seconds") > rule.gap_threshold_seconds
    return (
        pair_consecutive_reports(positions, "latitude", "longitude")
        .groupBy(*grid_cell("prev_latitude", "prev_longitude", _CELLS_PER_DEGREE))
        .agg(
            count("*").alias("gaps"),
            count_if(is_dark).alias("dark_events"),
            count_distinct(when(is_dark, col("mmsi"))).alias("dark_vessels"),
            F.sum(when(is_dark, col("gap_seconds"))).alias("dark_seconds"),
        )
        .filter("dark_events > 0")
        .withColumn("dark_rate", col("dark_events") / col("gaps"))
    )


def _with_coverage(gaps: DataFrame, positions: DataFrame) -> DataFrame:
    """Replace each gap's last position with its grid cell and add ``slots``, ``heard_slots`` and ``coverage``.

    Cell activity is packed into 64-bit words, one bit per slot, so a gap needs one bitmask per word it overlaps.
    """
    cell_bitmaps = (
        deduplicate_reports(positions, "latitude", "longitude")
        .select(
            *grid_cell("latitude", "longitude", _CELLS_PER_DEGREE),
            _slot_index("event_time").alias("slot"),
        )
        .groupBy(*_CELL_KEYS, shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("heard"))
    )
    gaps = materialize_unless_small(
        gaps.select(
            *gaps.drop(*_LAST_POSITION_COLUMNS).columns,
            *grid_cell(*_LAST_POSITION_COLUMNS, _CELLS_PER_DEGREE),
        )
    )
    first_slot = _slot_index("dark_start") + 1
    last_slot = _slot_index("dark_end") - 1
    word_start = col("word") * 64
    gap_words = (
        gaps.withColumn(
            "word",
            explode(sequence(shiftright(first_slot, 6), shiftright(last_slot, 6))),
        )
        .withColumn("low", greatest(first_slot - word_start, lit(0)).cast("int"))
        .withColumn("high", least(last_slot - word_start, lit(63)).cast("int"))
    )
    covered_slot_count = expr(
        "bit_count(heard & shiftleft(-1L, low) & shiftrightunsigned(-1L, 63 - high))"
    )
    return (
        lookup_join(gap_words, cell_bitmaps, [*_CELL_KEYS, "word"])
        .groupBy(*gaps.columns)
        .agg(
            (last_slot - first_slot + 1).alias("slots"),
            zeroifnull(F.sum(covered_slot_count)).alias("heard_slots"),
        )
        .withColumn("coverage", col("heard_slots") / col("slots"))
    )


def _compute_cumulative_feed_stats(positions: DataFrame) -> DataFrame:
    """Compute running totals of outage seconds and active slots for each slot with a report.

    The result size depends on the time range, not the data volume.
    """
    slot_window = Window.orderBy("slot")
    gap_seconds = seconds_between(
        lag(F.max("event_time")).over(slot_window), F.min("event_time")
    )
    outage_seconds = (
        when(gap_seconds > _SLOT_SECONDS, gap_seconds).otherwise(0).alias("outage")
    )
    slots = (
        positions.withColumn("slot", _slot_index("event_time"))
        .groupBy("slot")
        .agg(outage_seconds)
    )
    return slots.select(
        "slot",
        F.sum("outage").over(slot_window).alias("seconds"),
        rank().over(slot_window).alias("up"),
    )


def _slot_index(time_column: str) -> Column:
    return slot_number(time_column, _SLOT_SECONDS)
