"""Detect tanker encounters (possible ship-to-ship transfers) and trace the resulting contact chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
)

from wakeline.analytics.dark import find_dark_gaps
from wakeline.analytics.ports import with_port
from wakeline.analytics.tankers import filter_tankers
from wakeline.functions.clock import (
    HOUR,
    MINUTE,
    seconds_between,
    slot_number,
    slot_start,
)
from wakeline.operators.graph import nearest_sources
from wakeline.operators.picking import lowest_per_key
from wakeline.operators.proximity import find_nearby_pairs
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule
from wakeline.sources.schemas import LOG_POSITION

_SLOT_SECONDS = 10 * MINUTE
_WATCH_SECONDS = 6 * HOUR


def find_tanker_encounters(
    positions: DataFrame,
    profiles: DataFrame,
    radius_nm: float = 0.25,
    below_knots: float = 1.0,
    min_slots: int = 6,
) -> DataFrame:
    """Find pairs of tankers that were close and nearly stationary in at least ``min_slots`` 10-minute slots.

    A tanker's position in a slot is taken from its first report in that slot.
    """
    reports = filter_tankers(positions, profiles).withColumn(
        "slot", slot_number("event_time", _SLOT_SECONDS)
    )
    slot_positions = lowest_per_key(
        reports,
        ["mmsi", "slot"],
        ["event_time", *LOG_POSITION],
        ["latitude", "longitude", "sog"],
    )
    stationary = materialize(
        slot_positions.filter(col("sog") < below_knots).drop("sog")
    )
    return (
        find_nearby_pairs(stationary, radius_nm)
        .groupBy("mmsi_a", "mmsi_b")
        .agg(
            count("*").alias("slots"),
            slot_start(F.min("slot"), _SLOT_SECONDS).alias("first_slot"),
            slot_start(F.max("slot"), _SLOT_SECONDS).alias("last_slot"),
        )
        .filter(col("slots") >= min_slots)
    )


def dark_rendezvous(
    positions: DataFrame,
    profiles: DataFrame,
    zones: DataFrame,
    radius_nm: float = 2.0,
    rule: DarkRule = DEFAULT_DARK_RULE,
) -> DataFrame:
    """Find tanker dark gaps at sea that began within ``radius_nm`` of another's, each with its longest overlap.

    The overlap must exceed the gap threshold. Each gap is exploded into every six-hour bucket it spans.
    To avoid duplicates, a pair is counted only in the bucket where its overlap starts.
    """
    gaps = find_dark_gaps(
        filter_tankers(positions, profiles), rule, ("latitude", "longitude")
    )
    time_buckets = sequence(
        *(slot_number(bound, _WATCH_SECONDS) for bound in ("dark_start", "dark_end"))
    )
    gaps_at_sea = with_port(gaps, zones, "last_latitude", "last_longitude").filter(
        col("port_name").isNull()
    )
    gap_positions = gaps_at_sea.select(
        explode(time_buckets).alias("slot"),
        struct("mmsi", "dark_start", "dark_end").alias("gap"),
        *(col(f"last_{name}").alias(name) for name in ("latitude", "longitude")),
    )

    start = greatest("gap_a.dark_start", "gap_b.dark_start")
    end = least("gap_a.dark_end", "gap_b.dark_end")
    overlap = seconds_between(start, end)
    best_match = F.min(struct((-col("overlap")).alias("shortness"), "partner"))
    return (
        find_nearby_pairs(materialize(gap_positions), radius_nm, key="gap")
        .filter(
            (overlap > rule.gap_threshold_seconds)
            & (col("slot") == slot_number(start, _WATCH_SECONDS))
        )
        .select(
            stack(lit(2), "gap_a", "gap_b", "gap_b", "gap_a").alias("own", "partner"),
            overlap.alias("overlap"),
        )
        .groupBy("own.mmsi", "own.dark_start", "own.dark_end")
        .agg(
            count_distinct("partner.mmsi").alias("partners"),
            best_match["partner"]["mmsi"].alias("partner_mmsi"),
            best_match["partner"]["dark_start"].alias("partner_dark_start"),
            F.max("overlap").alias("overlap_seconds"),
        )
    )


def find_contact_chains(storage: DataFrame, encounters: DataFrame) -> DataFrame:
    """Find tankers reachable via ``encounters`` from a floating storage tanker, with the nearest source and hop count."""
    sources = storage.filter("is_floating_storage").select(col("mmsi").alias("node"))
    edges = encounters.select(col("mmsi_a").alias("a"), col("mmsi_b").alias("b"))
    return (
        nearest_sources(sources, edges)
        .select("node", "hops", "source")
        .toDF("mmsi", "hops", "source_mmsi")
    )
