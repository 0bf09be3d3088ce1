"""Ship profile history: latest records, as-of joins, versioning, and identity resolution by IMO number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from wakeline.analytics.tracks import VESSEL_DAY_KEYS, deduplicate_reports
from wakeline.functions.clock import to_event_date
from wakeline.operators.graph import with_component
from wakeline.operators.joins import as_of_join, lookup_join
from wakeline.operators.picking import highest_per_key, lowest_per_key
from wakeline.runtime.scratch import materialize
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY

_ARRIVAL_ORDER = ("silver_processed_ts", *LOG_POSITION)
_PROFILE_COLUMNS = ("ship_name", "imo", "ship_type", "destination_raw", "max_draught")


def get_latest_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return ``mmsi`` and ``columns`` from each vessel's latest profile. Nulls are not filled from older profiles."""
    return highest_per_key(
        profiles.dropna(subset="mmsi"),
        ["mmsi"],
        ["event_time", *_ARRIVAL_ORDER],
        columns,
    )


def deduplicate_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate profiles by vessel and event time, keeping ``columns`` from the last one to arrive."""
    return highest_per_key(
        profiles.dropna(subset=list(REPORT_KEY)),
        ["event_time", "mmsi"],
        _ARRIVAL_ORDER,
        columns,
    )


def join_profiles_as_of(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each report to the profile in effect at its event time, with nulls before the vessel's first profile."""
    profile_cols = ("ship_type", "destination_raw", "max_draught")
    reports = deduplicate_reports(positions, "latitude", "longitude")
    output_cols = [col("event_time").alias("profile_time"), *profile_cols]
    return as_of_join(
        reports,
        "event_time",
        deduplicate_profiles(profiles, *profile_cols),
        output_cols,
    )


def with_draughts(
    periods: DataFrame, start_col: str, end_col: str, profiles: DataFrame
) -> DataFrame:
    """Add the vessel's last declared draught at or before ``start_col`` and its first at or after ``end_col``.

    The values are ``draught_before`` and ``draught_after``, with timestamps ``declared_before`` and
    ``declared_after``. The lookups have no time limit and return null if there is no match.
    ``direction`` is ``loaded`` if the draught increased, ``discharged`` if it decreased, and null otherwise.
    """
    periods = materialize(periods)
    draught = col("max_draught")
    valid_profiles = profiles.dropna(subset=list(REPORT_KEY)).filter(
        (draught > 0) & (draught < float("inf"))
    )
    valid_profiles = lookup_join(
        valid_profiles, periods.select("mmsi").distinct(), ["mmsi"], "left_semi"
    )
    last_per_second = highest_per_key(
        valid_profiles, REPORT_KEY, LOG_POSITION, ["max_draught"]
    )
    first_per_second = lowest_per_key(
        valid_profiles, REPORT_KEY, LOG_POSITION, ["max_draught"]
    )

    def alias_draught_cols(suffix: str) -> list[Column]:
        return [
            draught.alias(f"draught_{suffix}"),
            col("event_time").alias(f"declared_{suffix}"),
        ]

    periods = materialize(
        as_of_join(periods, start_col, last_per_second, alias_draught_cols("before"))
    )
    periods = as_of_join(
        periods, end_col, first_per_second, alias_draught_cols("after"), forward=True
    )
    before = col("draught_before")
    after = col("draught_after")
    return periods.withColumn(
        "direction", when(after > before, "loaded").when(after < before, "discharged")
    )


def build_profile_versions(profiles: DataFrame) -> DataFrame:
    """Collapse consecutive identical profiles into numbered versions, each valid until the next (SCD Type 2).

    Runs are computed per vessel-day. A daily summary then supplies the version offset and the next day's
    first broadcast time, which avoids sorting a vessel's full history.
    """
    runs = materialize(_compute_daily_runs(profiles))
    vessel_window = Window.partitionBy("mmsi").orderBy("day")
    continues_previous_run = col("opening").eqNullSafe(
        lag("closing").over(vessel_window)
    )
    daily_summary = (
        runs.groupBy(*VESSEL_DAY_KEYS)
        .agg(
            F.min("event_time").alias("first_time"),
            min_by("declared", "event_time").alias("opening"),
            max_by("declared", "event_time").alias("closing"),
            count("*").alias("runs"),
        )
        .withColumn("new_versions", col("runs") - continues_previous_run.cast("int"))
        .select(
            *VESSEL_DAY_KEYS,
            (F.sum("new_versions").over(vessel_window) - col("runs")).alias(
                "numbered_before"
            ),
            lead("first_time").over(vessel_window).alias("next_day_time"),
        )
    )

    version_no = (
        (col("numbered_before") + col("number_in_day")).cast("int").alias("version_no")
    )
    return (
        runs.join(daily_summary, list(VESSEL_DAY_KEYS))
        .select("*", "declared.*")
        .groupBy("mmsi", version_no, *_PROFILE_COLUMNS)
        .agg(
            F.min("event_time").alias("valid_from"),
            max_by(coalesce("next_time", "next_day_time"), "event_time").alias(
                "valid_to"
            ),
            F.sum("broadcasts").alias("broadcasts"),
        )
        .select(
            "mmsi",
            "version_no",
            "valid_from",
            "valid_to",
            *_PROFILE_COLUMNS,
            "broadcasts",
        )
    )


def find_identity_groups(profiles: DataFrame) -> DataFrame:
    """Assign each MMSI to a connected component of MMSIs that share IMO numbers, directly or transitively."""
    valid_imo = when(col("imo") > 0, col("imo")).alias("imo")
    mmsi_imo_pairs = materialize(
        profiles.dropna(subset="mmsi").select("mmsi", valid_imo).distinct()
    )
    # Linking each MMSI to the lowest one with the same IMO number connects them without generating all pairs.
    min_mmsi_per_imo = (
        mmsi_imo_pairs.dropna().groupBy("imo").agg(F.min("mmsi").alias("b"))
    )
    edges = lookup_join(
        mmsi_imo_pairs.dropna(), min_mmsi_per_imo, ["imo"], "inner"
    ).withColumnRenamed("mmsi", "a")

    members = materialize(with_component(mmsi_imo_pairs, "mmsi", edges))
    group_stats = members.groupBy("component").agg(
        F.min("mmsi").alias("group_mmsi"),
        count_distinct("mmsi").alias("group_size"),
        count_distinct("imo").alias("group_hulls"),
    )
    return lookup_join(
        members.select("mmsi", "component").distinct(), group_stats, ["component"]
    ).drop("component")


def _compute_daily_runs(profiles: DataFrame) -> DataFrame:
    """Return the first broadcast of each run per vessel-day, with the run's number, length and next run's start."""
    day_window = Window.partitionBy(*VESSEL_DAY_KEYS).orderBy("event_time")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deduplicate_profiles(profiles, *_PROFILE_COLUMNS)
        .select(
            *REPORT_KEY,
            to_event_date("event_time").alias("day"),
            struct(*_PROFILE_COLUMNS).alias("declared"),
        )
        .select(
            "*",
            lag("declared").over(day_window).alias("previous"),
            (
                count("*").over(full_day_window) - row_number().over(day_window) + 1
            ).alias("remaining"),
        )
        .filter(~col("declared").eqNullSafe(col("previous")))
        .select(
            *VESSEL_DAY_KEYS,
            "event_time",
            "declared",
            row_number().over(day_window).alias("number_in_day"),
            (col("remaining") - lead("remaining", default=0).over(day_window)).alias(
                "broadcasts"
            ),
            lead("event_time").over(day_window).alias("next_time"),
        )
    )
