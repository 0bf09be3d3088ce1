"""Jobs that build the gold analytics tables. Each run recomputes and overwrites them, so reruns are idempotent.

Jobs that use the same positions and dark rule can share the ``slots`` from ``dark.materialize_report_slots``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from wakeline.analytics import dark, tankers
from wakeline.analytics.enrichment import with_flag
from wakeline.functions.clock import utc_now
from wakeline.operators.picking import combine_summaries
from wakeline.runtime.concurrency import run_concurrently
from wakeline.settings import (
    DEFAULT_DARK_RULE,
    DEFAULT_STORAGE_RULE,
    DarkRule,
    StorageRule,
)
from wakeline.sources.lake import Lake
from wakeline.sources.tables import SnapshotTable, SnapshotVersion

StagedVersions = dict[SnapshotTable, SnapshotVersion]


def write_dark_events(
    lake: Lake,
    positions: DataFrame,
    countries: DataFrame,
    rule: DarkRule = DEFAULT_DARK_RULE,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the dark_events table and return the written rows."""
    return lake.dark_events.publish(
        stage_dark_events(lake, positions, countries, rule, slots)
    )


def stage_dark_events(
    lake: Lake,
    positions: DataFrame,
    countries: DataFrame,
    rule: DarkRule,
    slots: DataFrame | None = None,
) -> SnapshotVersion:
    """Stage an unpublished version of the dark_events table, with the gap threshold in its metadata."""
    events = dark.dark_events(positions, rule, dark.LAST_KNOWN_COLUMNS, slots).select(
        "mmsi",
        "dark_start",
        "dark_end",
        "gap_seconds",
        "gap_minutes",
        *(f"last_{name}" for name in dark.LAST_KNOWN_COLUMNS),
        "normal_gap_seconds",
        "confidence",
    )
    return lake.dark_events.stage(
        with_flag_and_run_timestamp(events, countries),
        gap_threshold_s=rule.gap_threshold_seconds,
    )


def summarize_dark_events(lake: Lake) -> DataFrame:
    """Return a one-row summary of the stored dark events, with the ``gap_threshold_s`` used to detect them."""
    events_version = lake.dark_events.current()
    return dark.summarize(events_version.read()).select(
        "*", _gap_threshold_column(events_version)
    )


def write_tanker_flow(
    lake: Lake, positions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Overwrite the tanker_flow table and return the written rows."""
    return lake.tanker_flow.overwrite(tankers.compute_hourly_flow(positions, profiles))


def write_floating_storage(
    lake: Lake,
    positions: DataFrame,
    profiles: DataFrame,
    countries: DataFrame,
    rule: StorageRule = DEFAULT_STORAGE_RULE,
) -> DataFrame:
    """Overwrite the floating_storage table and return the written rows."""
    storage = tankers.floating_storage(positions, profiles, rule)
    return lake.floating_storage.overwrite(
        with_flag_and_run_timestamp(storage, countries)
    )


def write_tanker_indicators(
    lake: Lake,
    positions: DataFrame,
    profiles: DataFrame,
    countries: DataFrame,
    rule: StorageRule = DEFAULT_STORAGE_RULE,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Overwrite both tanker tables and return one row of indicators computed from them."""
    known_tankers = tankers.materialize_tankers(profiles)
    flow, storage = publish(
        _stage_tanker_tables(lake, positions, known_tankers, countries, rule, slots)
    )
    return combine_summaries(
        known_tankers.agg(count("*").alias("distinct_tankers")),
        tankers.compute_indicators(flow, storage),
    )


def stage_gold(
    lake: Lake,
    positions: DataFrame,
    profiles: DataFrame,
    countries: DataFrame,
    dark_rule: DarkRule = DEFAULT_DARK_RULE,
    storage_rule: StorageRule = DEFAULT_STORAGE_RULE,
) -> StagedVersions:
    """Stage complete new versions of the dark-event and tanker tables. Readers still see the published versions."""
    slots, known_tankers = run_concurrently(
        lake.spark,
        lambda: dark.materialize_report_slots(positions, dark_rule),
        lambda: tankers.materialize_tankers(profiles),
    )
    events_version, tanker_versions = run_concurrently(
        lake.spark,
        lambda: stage_dark_events(lake, positions, countries, dark_rule, slots),
        lambda: _stage_tanker_tables(
            lake, positions, known_tankers, countries, storage_rule, slots
        ),
    )
    return {lake.dark_events: events_version, **tanker_versions}


def publish(staged: StagedVersions) -> list[DataFrame]:
    """Publish staged versions, atomically per table. If interrupted, the next run rebuilds all of the tables."""
    return [table.publish(version) for table, version in staged.items()]


def rebuild_gold(
    lake: Lake,
    countries: DataFrame,
    dark_rule: DarkRule = DEFAULT_DARK_RULE,
    storage_rule: StorageRule = DEFAULT_STORAGE_RULE,
) -> None:
    """Rebuild the dark-event and tanker tables from silver, publishing only if all three are staged successfully."""
    publish(
        stage_gold(
            lake,
            lake.positions.read(),
            lake.ship_static.read(),
            countries,
            dark_rule,
            storage_rule,
        )
    )


def summarize_gold(lake: Lake) -> DataFrame:
    """Return a one-row summary of the currently published gold tables."""
    events_version = lake.dark_events.current()
    return combine_summaries(
        events_version.read().agg(
            count("*").alias("dark_events"),
            count_distinct("mmsi").alias("vessels_affected"),
            zeroifnull(F.sum("gap_seconds")).alias("dark_seconds"),
            _gap_threshold_column(events_version),
        ),
        lake.tanker_flow.read().agg(count("*").alias("flow_hours")),
        lake.floating_storage.read().agg(
            count("*").alias("tankers_with_positions"),
            count_if("is_floating_storage").alias("floating_storage_candidates"),
        ),
    )


def write_flow_sketches(
    lake: Lake, positions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Overwrite the hourly vessel and tanker sketches and return the written rows."""
    return lake.flow_sketches.overwrite(tankers.flow_sketches(positions, profiles))


def with_flag_and_run_timestamp(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``flag_country`` after ``mmsi``, and the run timestamp as the last column."""
    other_columns = rows.drop("mmsi").columns
    return with_flag(rows, countries).select(
        "mmsi", "flag_country", *other_columns, utc_now().alias("gold_computed_ts")
    )


def _stage_tanker_tables(
    lake: Lake,
    positions: DataFrame,
    known_tankers: DataFrame,
    countries: DataFrame,
    rule: StorageRule,
    slots: DataFrame | None,
) -> StagedVersions:
    def stage_storage() -> SnapshotVersion:
        storage = tankers.floating_storage(positions, known_tankers, rule)
        return lake.floating_storage.stage(
            with_flag_and_run_timestamp(storage, countries)
        )

    observations = (
        positions
        if slots is None
        else slots.select("mmsi", col("first_time").alias("event_time"))
    )
    staged = run_concurrently(
        lake.spark,
        lambda: lake.tanker_flow.stage(
            tankers.compute_hourly_flow(observations, known_tankers)
        ),
        stage_storage,
    )
    return dict(zip((lake.tanker_flow, lake.floating_storage), staged))


def _gap_threshold_column(events_version: SnapshotVersion) -> Column:
    return lit(float(events_version.description["gap_threshold_s"])).alias(
        "gap_threshold_s"
    )
