"""Backfill, rebuild and merge jobs for the silver tables. Each is safe to interrupt and rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wakeline.analytics import frames as decoding
from wakeline.analytics.tracks import deduplicate_reports, get_latest_reports
from wakeline.operators.joins import lookup_join
from wakeline.plans.summaries import log_and_validate_summary
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.scratch import materialize
from wakeline.sources.lake import Lake
from wakeline.sources.lookups import Lookups
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY
from wakeline.sources.tables import AppendTable, KeyedTable

_FIX_COLUMNS = ("latitude", "longitude", "sog")


def backfill_positions(lake: Lake, countries: DataFrame) -> DataFrame:
    """Rebuild the positions table from all of bronze, validate it and return it.

    Unlike the stream, this keeps late reports, and deduplication does not depend on batch boundaries.
    Existing rows are replaced only after the new ones are fully written and pass the duplicate check.
    """
    return _replace_positions(lake, lake.bronze.read(), countries)


def rebuild_silver(lake: Lake, lookups: Lookups) -> None:
    """Rebuild all three silver tables from bronze, e.g. after changing the quality checks or lookup tables."""
    raw_frames = lake.bronze.read().select(
        "raw_payload", *LOG_POSITION, "bronze_ingest_ts"
    )
    frames = materialize(decoding.decode(raw_frames, decoding.SILVER_FIELDS))
    run_concurrently(
        lake.spark,
        lambda: _replace_positions(lake, frames, lookups.countries),
        lambda: lake.quarantine.overwrite(
            decoding.with_processed_timestamp(decoding.get_rejected_reports(frames))
        ),
        lambda: lake.ship_static.overwrite(
            decoding.to_silver_profiles(frames, lookups)
        ),
    )


def merge_reports(
    table: AppendTable, frames: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Insert the valid reports in ``frames`` that are missing from a positions table, and return them.

    Existing rows are never modified, and days before the earliest new report are not scanned. In the
    result, ``is_backfill`` marks reports older than their vessel's latest existing report. Pass
    ``countries`` if the table includes flag states.
    """
    reports = _deduplicate_valid_reports(frames)
    if countries is not None:
        reports = decoding.to_silver_positions(reports, countries)
    reports = materialize(decoding.with_processed_timestamp(reports))
    previous_commits = table.commits()
    inserted = table.append(table.lacking(reports))

    existing = table.read_since_start_of(inserted, previous_commits)
    latest_existing = existing.groupBy("mmsi").agg(
        F.max("event_time").alias("newest_held")
    )
    is_backfill = (col("newest_held") > col("event_time")).eqNullSafe(True)
    return lookup_join(inserted, latest_existing, ["mmsi"]).select(
        *inserted.columns, is_backfill.alias("is_backfill")
    )


def upsert_vessel_state(state: KeyedTable, positions: DataFrame) -> DataFrame:
    """Upsert the latest position for each vessel. Late reports never overwrite newer state.

    Returns the full updated table with each row's ``action``: inserted, updated or unchanged.
    """
    existing = state.read().select("mmsi", col("event_time").alias("held_time"))
    is_insert = col("held_time").isNull()
    is_update = col("event_time") > col("held_time")
    state.upsert(
        get_latest_reports(positions, *_FIX_COLUMNS)
        .join(existing, "mmsi", "left")
        .filter(is_insert | is_update)
    )

    action = (
        when(is_insert, "inserted").when(is_update, "updated").otherwise("unchanged")
    )
    return (
        state.read()
        .join(existing, "mmsi", "left")
        .select(*REPORT_KEY, *_FIX_COLUMNS, action.alias("action"))
    )


def _replace_positions(
    lake: Lake, frames: DataFrame, countries: DataFrame
) -> DataFrame:
    with lake.positions.replacing(
        decoding.to_silver_positions(_deduplicate_valid_reports(frames), countries)
    ) as staged:
        duplicates = staged.groupBy(*REPORT_KEY).count().filter("count > 1")
        log_and_validate_summary(
            "positions_backfill", duplicates.agg(count("*").alias("duplicate_groups"))
        )
    return lake.positions.read()


def _deduplicate_valid_reports(frames: DataFrame) -> DataFrame:
    detail_fields = decoding.REPORT_DETAIL_FIELDS
    reports = decoding.get_valid_reports(frames, *detail_fields)
    return deduplicate_reports(
        reports, *_FIX_COLUMNS, *detail_fields, *LOG_POSITION, "bronze_ingest_ts"
    )
