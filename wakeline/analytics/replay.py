"""Prepare tracks for display and storage: separate vessels that share an MMSI and simplify trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wakeline.analytics.dark import find_dark_gaps
from wakeline.analytics.tracks import (
    POSITION_NOISE_NM,
    build_daily_tracks,
    deduplicate_reports,
    position_jumps,
)
from wakeline.functions.vessels import SOG_NOT_AVAILABLE
from wakeline.operators.joins import as_of_join, lookup_join
from wakeline.operators.trajectories import assign_tracks, thin_tracks
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule


def assign_track_numbers(positions: DataFrame) -> DataFrame:
    """Assign a ``track_no`` to each distinct report so that no track of an MMSI contains an impossible jump.

    Only MMSIs with a position jump are processed report by report. All others are assigned track 1.
    """
    mmsis_with_jumps = materialize(position_jumps(positions).select("mmsi").distinct())
    multi_track, single_track = (
        deduplicate_reports(
            lookup_join(positions, mmsis_with_jumps, ["mmsi"], join_type),
            "latitude",
            "longitude",
        )
        for join_type in ("left_semi", "left_anti")
    )
    return assign_tracks(multi_track, SOG_NOT_AVAILABLE, POSITION_NOISE_NM).unionByName(
        single_track.withColumn("track_no", lit(1))
    )


def simplify_tracks(
    positions: DataFrame, tolerance_nm: float = 0.1, rule: DarkRule = DEFAULT_DARK_RULE
) -> DataFrame:
    """Reduce each track to the reports needed to reconstruct it within ``tolerance_nm``.

    Both endpoints of every dark gap are kept. ``segment_start`` is the end of the most recent dark gap,
    or the time of the vessel's first report if there is none.
    """
    tracks = build_daily_tracks(positions, "latitude", "longitude")
    simplified = materialize(
        thin_tracks(tracks, tolerance_nm, rule.gap_threshold_seconds)
    )
    first_seen = simplified.groupBy("mmsi").agg(F.min("event_time").alias("event_time"))
    segment_starts = materialize(
        first_seen.union(find_dark_gaps(positions, rule).select("mmsi", "dark_end"))
    )
    return as_of_join(
        simplified,
        "event_time",
        segment_starts,
        [col("event_time").alias("segment_start")],
    )
