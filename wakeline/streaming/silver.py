"""Silver layer: transform bronze frames into positions, quarantined reports and ship profiles.

The streams are stateless, so memory use does not grow with the backlog. Each micro-batch is deduplicated by a
batch aggregation, which can spill to disk, and then anti-joined against the stored reports newer than the cutoff.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.analytics import frames
from wakeline.analytics.audits import quarantine_rate
from wakeline.analytics.tracks import deduplicate_reports
from wakeline.operators.picking import combine_summaries
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.files import Location
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_LATENESS, parse_lateness_seconds
from wakeline.sources.lake import Lake
from wakeline.sources.lookups import Lookups
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY
from wakeline.sources.tables import AppendTable
from wakeline.streaming.runner import BatchCommit, start, start_appending, get_writer_id

# Processing outcomes. Each frame has exactly one.
OUTCOMES = (
    "dropped_late",
    "positions_added",
    "duplicates",
    "quarantined",
    "profiles",
    "ignored",
)

_CARRIED = ("raw_payload", *LOG_POSITION, "bronze_ingest_ts")
_REPORTED = (
    "latitude",
    "longitude",
    "sog",
    *frames.REPORT_DETAIL_FIELDS,
    *LOG_POSITION,
    "bronze_ingest_ts",
)


def cutoff(positions: AppendTable, lateness: str = DEFAULT_LATENESS) -> str | None:
    """Return the inclusive late-data cutoff as a string: the latest stored event time minus ``lateness``.

    Return None if no reports are stored.
    """
    allowed_lateness = make_dt_interval(secs=lit(parse_lateness_seconds(lateness)))
    if not (commits := positions.commits()):
        return None
    return (
        positions.read_last_day(commits)
        .agg((F.max("event_time") - allowed_lateness).cast("string"))
        .first()[0]
    )


def remembered(positions: AppendTable, commits: list[str], too_late: str) -> DataFrame:
    """Return the stored report keys newer than the ``too_late`` cutoff, used to deduplicate an incoming batch."""
    return (
        positions.read_from_day(too_late.split()[0], commits)
        .filter(~_is_late(too_late))
        .select(*REPORT_KEY)
    )


def start_positions(
    lake: Lake,
    countries: DataFrame,
    lateness: str = DEFAULT_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Stream valid reports into the positions table, keeping the first arrival in log order per vessel and second.

    Reports at or before the ``cutoff`` are dropped. ``plans.maintenance.merge_reports`` backfills them later.
    """
    checkpoint = lake.checkpoint("position_reports")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        commit = BatchCommit(lake.positions, checkpoint, batch_id)
        _append_positions(
            lake, commit, batch, countries, cutoff(lake.positions, lateness)
        )

    return start(lake.bronze.stream().select(*_CARRIED), checkpoint, write_batch, every)


def start_quarantine(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Stream the reports that fail a quality check into the quarantine table."""
    return start_appending(
        _get_quarantine_rows(lake.bronze.stream()),
        lake.quarantine,
        lake.checkpoint("quarantine"),
        every,
    )


def start_ship_static(
    lake: Lake, lookups: Lookups, every: str | None = None
) -> StreamingQuery:
    """Stream ship profile messages into the ship_static table."""
    profiles = frames.to_silver_profiles(lake.bronze.stream(), lookups)
    return start_appending(
        profiles, lake.ship_static, lake.checkpoint("ship_static"), every
    )


def start_all(
    lake: Lake,
    lookups: Lookups,
    lateness: str = DEFAULT_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Populate all three silver tables as the per-table streams do, but read and parse each frame only once.

    Each table tracks its own progress. If one write fails, the others still commit the batch, and a restart writes
    only what is missing. The stream also records cumulative frame counts by outcome; see ``totals``.
    """
    checkpoint = lake.checkpoint("silver")
    progress_file = Location(lake.spark, f"{checkpoint}/totals.json")
    get_writer_id(lake.spark, checkpoint)
    lake.bronze.create()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        progress = {
            "begun": None,
            "counted": None,
            "totals": {},
        } | progress_file.read_json()
        if progress["counted"] == batch_id:
            return
        if progress["begun"] != batch_id:
            # Persist the cutoff so a replay does not recompute it from positions committed by the first attempt.
            progress_file.write_json(
                progress := progress
                | {"begun": batch_id, "cutoff": cutoff(lake.positions, lateness)}
            )
        running_totals = Counter(progress["totals"])
        running_totals.update(
            _refine(lake, lookups, batch, progress["cutoff"], checkpoint, batch_id)
        )
        progress_file.write_json(
            progress | {"counted": batch_id, "totals": running_totals}
        )

    return start(lake.bronze.stream().select(*_CARRIED), checkpoint, write_batch, every)


def totals(lake: Lake) -> tuple[str, Counter]:
    """Return the ``start_all`` stream's writer ID and its ``frames`` and ``OUTCOMES`` counts since checkpoint creation."""
    checkpoint = lake.checkpoint("silver")
    progress = Location(lake.spark, f"{checkpoint}/totals.json").read_json()
    return get_writer_id(lake.spark, checkpoint), Counter(progress.get("totals"))


def summarize(lake: Lake) -> DataFrame:
    """Return one row with the silver table row counts, the quarantine rate and ``duplicate_groups``, which must be 0."""
    key_counts = lake.positions.read().groupBy(*REPORT_KEY).count()
    counts = combine_summaries(
        key_counts.agg(
            zeroifnull(F.sum("count")).alias("positions"),
            count_if(col("count") > 1).alias("duplicate_groups"),
        ),
        lake.quarantine.read().agg(count("*").alias("quarantine")),
        lake.ship_static.read().agg(count("*").alias("ship_static")),
    )
    rate = quarantine_rate("positions", "quarantine").alias("quarantine_rate")
    return counts.select(
        "positions", "quarantine", "ship_static", rate, "duplicate_groups"
    )


def _refine(
    lake: Lake,
    lookups: Lookups,
    batch: DataFrame,
    too_late: str | None,
    checkpoint: str,
    batch_id: int,
) -> dict[str, int]:
    """Write one micro-batch to the three silver tables and return its frame counts by outcome."""
    decoded = materialize(frames.decode(batch, frames.SILVER_FIELDS))
    is_valid = col("is_valid")
    frame_counts = frames.validate_frames(decoded).agg(
        count("*"), count_if(is_valid), count_if(is_valid & _is_late(too_late))
    )

    def create_commit(table: AppendTable) -> BatchCommit:
        return BatchCommit(table, checkpoint, batch_id)

    n_added, n_quarantined, n_profiles, (n_frames, n_valid, n_late) = run_concurrently(
        lake.spark,
        lambda: _append_positions(
            lake, create_commit(lake.positions), decoded, lookups.countries, too_late
        ).count(),
        lambda: create_commit(lake.quarantine)
        .append_unseen(_get_quarantine_rows(decoded))
        .count(),
        lambda: create_commit(lake.ship_static)
        .append_unseen(frames.to_silver_profiles(decoded, lookups))
        .count(),
        frame_counts.first,
    )
    counts = (
        n_late,
        n_added,
        n_valid - n_late - n_added,
        n_quarantined,
        n_profiles,
        n_frames - n_valid - n_quarantined - n_profiles,
    )
    return {"frames": n_frames, **dict(zip(OUTCOMES, counts))}


def _append_positions(
    lake: Lake,
    commit: BatchCommit,
    batch: DataFrame,
    countries: DataFrame,
    too_late: str | None,
) -> DataFrame:
    def get_new_positions() -> DataFrame:
        on_time_reports = frames.get_valid_reports(
            batch, *frames.REPORT_DETAIL_FIELDS
        ).filter(~_is_late(too_late))
        reports = deduplicate_reports(on_time_reports, *_REPORTED)
        if too_late:
            # Both sides are unique on the join key, and this key order reuses the deduplication shuffle.
            stored_keys = remembered(lake.positions, commit.earlier, too_late).hint(
                "merge"
            )
            reports = reports.join(stored_keys, ["event_time", "mmsi"], "left_anti")
        return frames.to_silver_positions(reports, countries)

    return commit.append(get_new_positions)


def _get_quarantine_rows(batch: DataFrame) -> DataFrame:
    return frames.with_processed_timestamp(frames.get_rejected_reports(batch))


def _is_late(too_late: str | None) -> Column:
    return (
        col("event_time") <= lit(too_late).cast("timestamp_ntz")
        if too_late
        else lit(False)
    )
