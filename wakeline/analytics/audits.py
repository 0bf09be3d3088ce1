"""Data quality audits of the feed and tables: duplicate, missing, rejected, late and dropped records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    nvl2,
    shiftright,
    when,
    zeroifnull,
)

from wakeline.analytics.frames import (
    decode,
    validate_frames,
    to_log_records,
    get_valid_reports,
)
from wakeline.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    truncate_to_hour,
    micros_between,
    seconds_between,
)
from wakeline.functions.columns import ColumnOrName, column, first_match, safe_ratio
from wakeline.functions.frames import POSITION_REPORT, SHIP_PROFILE, parse_receiver_time
from wakeline.operators.joins import lookup_join, materialize_unless_small
from wakeline.operators.picking import union_by_name, top_n_rows
from wakeline.operators.quantiles import order_statistics, percentile_rank
from wakeline.operators.sequences import consecutive_pairs
from wakeline.runtime.scratch import materialize
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY

_BLOCK_KEYS = ["kafka_partition", "block"]
_FRESHNESS_COLUMNS = {
    "latest_event_time": "event_time",
    "latest_bronze_ingest": "bronze_ingest_ts",
    "latest_silver_processed": "silver_processed_ts",
}


def summarize_offset_blocks(frames: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and a duplicate flag (``has_copies``) for each block of 64 offsets."""
    blocks = _with_offset_block(frames.select(*LOG_POSITION)).groupBy(*_BLOCK_KEYS)
    return blocks.agg(
        count("*").alias("rows"),
        (count("*") > _count_distinct_offsets()).alias("has_copies"),
    )


def find_duplicate_offsets(
    frames: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Return duplicate (partition, offset) pairs with their number of ``copies``.

    Pass the output of ``summarize_offset_blocks`` as ``blocks`` to avoid recomputing it.
    """
    records = _with_offset_block(frames.select(*LOG_POSITION))
    blocks = summarize_offset_blocks(frames) if blocks is None else blocks
    candidates = lookup_join(
        records,
        blocks.filter("has_copies").select(*_BLOCK_KEYS),
        _BLOCK_KEYS,
        "left_semi",
    )
    return (
        candidates.groupBy(*LOG_POSITION)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def offset_gaps(frames: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each log partition, with the timestamps before and after each gap."""
    offset = col("kafka_offset")
    timestamp = col("kafka_timestamp")
    boundary_columns = ["first", "last", "first_time", "last_time"]
    records = _with_offset_block(frames.select(*LOG_POSITION, timestamp))
    blocks = materialize_unless_small(
        records.groupBy(*_BLOCK_KEYS)
        .agg(
            F.min(offset),
            F.max(offset),
            min_by(timestamp, offset),
            max_by(timestamp, offset),
            _count_distinct_offsets(),
        )
        .toDF(*_BLOCK_KEYS, *boundary_columns, "offsets")
    )
    is_contiguous = col("last") - col("first") + 1 == col("offsets")
    gap_block_records = lookup_join(
        records,
        blocks.filter(~is_contiguous).select(*_BLOCK_KEYS),
        _BLOCK_KEYS,
        "left_semi",
    )
    single_offset_ranges = gap_block_records.distinct().select(
        "kafka_partition", offset, offset, timestamp, timestamp
    )
    offset_ranges = (
        blocks.filter(is_contiguous)
        .select("kafka_partition", *boundary_columns)
        .union(single_offset_ranges)
    )
    return (
        consecutive_pairs(
            offset_ranges,
            "kafka_partition",
            "first",
            shiftright("first", 18),
            boundary_columns[1:],
        )
        .select(
            "kafka_partition",
            (col("prev_last") + 1).alias("first_missing"),
            (col("first") - 1).alias("last_missing"),
            (col("first") - col("prev_last") - 1).alias("missing_records"),
            col("prev_last_time").alias("time_before"),
            col("first_time").alias("time_after"),
        )
        .filter("missing_records > 0")
    )


def duplicate_reports(positions: DataFrame) -> DataFrame:
    """Return duplicate report keys (vessel, second) and flag those with conflicting values.

    Duplicates are detected on the key columns first, so only their rows are shuffled in full.
    """
    value_columns = ("latitude", "longitude", "sog")
    duplicate_keys = (
        positions.groupBy(*REPORT_KEY).count().filter("count > 1").drop("count")
    )
    duplicate_rows = lookup_join(positions, duplicate_keys, REPORT_KEY, "left_semi")

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return is_partially_null | ~F.min(name).eqNullSafe(F.max(name))

    return (
        duplicate_rows.groupBy(*REPORT_KEY, *LOG_POSITION, *value_columns)
        .count()
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("log_positions"),
            greatest(*map(has_conflict, value_columns)).alias("conflicting"),
        )
    )


def quarantine_reasons(rejected: DataFrame) -> DataFrame:
    """Count rejected reports per reason code and rank the reasons by count."""
    counts = rejected.groupBy("reason_code").agg(count("*").alias("reports"))
    return top_n_rows(counts, None, ["reports"], ["reason_code"])


def quarantine_rate(
    position_count: ColumnOrName, quarantined_count: ColumnOrName
) -> Column:
    """Compute the fraction of position reports that were quarantined from two row-count columns."""
    return F.round(
        safe_ratio(
            quarantined_count, column(position_count) + column(quarantined_count)
        ),
        4,
    )


def reconcile_frame_counts(frames: DataFrame) -> DataFrame:
    """Count frames by silver destination or exclusion reason. The six counts sum to the total frame count."""
    message_type = col("message_type")
    is_valid = col("is_valid")
    category_conditions = {
        "valid": is_valid,
        "quarantined": message_type == POSITION_REPORT,
        "static": message_type == SHIP_PROFILE,
        "other_type": message_type.isNotNull(),
        "unreadable": message_type.isNull(),
    }
    category = first_match(
        (condition, name) for name, condition in category_conditions.items()
    ).alias("fate")
    group_counts = (
        validate_frames(frames)
        .groupBy(category, *(when(is_valid, col(name)) for name in REPORT_KEY))
        .count()
    )

    totals = {
        name: zeroifnull(F.sum(when(col("fate") == name, col("count"))))
        for name in category_conditions
    }
    position_count = count_if(col("fate") == "valid")
    outcomes = {
        "position": position_count,
        "duplicate": totals.pop("valid") - position_count,
        **totals,
    }
    outcome_counts = group_counts.agg(
        *(total.alias(name) for name, total in outcomes.items())
    )
    return outcome_counts.unpivot([], list(outcomes), "outcome", "frames")


def compute_windowed_quality(
    frames: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Count unparseable and rejected frames per tumbling window of log time. Supports streaming DataFrames."""
    return (
        validate_frames(frames)
        .groupBy(
            floor_timestamp("kafka_timestamp", window_seconds).alias("window_start")
        )
        .agg(
            count("*").alias("frames"),
            count_if(col("message_type").isNull()).alias("unreadable"),
            count_if(col("message_type") == POSITION_REPORT).alias("position_frames"),
            count("reason_code").alias("rejected"),
        )
        .withColumn("rejected_share", safe_ratio("rejected", "position_frames"))
    )


def ingest_latency(frames: DataFrame) -> DataFrame:
    """Compute exact receiver-to-log and log-to-bronze latency statistics for each hour of log time."""
    records = frames.select(
        *LOG_POSITION,
        truncate_to_hour("kafka_timestamp").alias("hour"),
        micros_between(parse_receiver_time("edge_ingest_ts"), "kafka_timestamp").alias(
            "delay"
        ),
        micros_between("kafka_timestamp", "bronze_ingest_ts").alias("load"),
    ).distinct()
    latency_counts = materialize(
        records.groupBy("hour", "delay").agg(
            count("*").alias("count"), F.max("load").alias("load")
        )
    )
    percentiles = {"p50_micros": percentile_rank(50), "p95_micros": percentile_rank(95)}
    return (
        latency_counts.groupBy("hour")
        .agg(
            F.sum("count").alias("frames"),
            F.sum(nvl2("delay", "count", lit(0))).alias("timed_frames"),
            F.max("delay").alias("max_micros"),
            F.max("load").alias("max_load_micros"),
        )
        .join(
            order_statistics(latency_counts, ["hour"], "delay", percentiles),
            "hour",
            "left",
        )
        .select(
            "hour",
            "frames",
            "timed_frames",
            *percentiles,
            "max_micros",
            "max_load_micros",
        )
    )


def find_late_reports(frames: DataFrame, lateness_seconds: int = 2 * HOUR) -> DataFrame:
    """Return the valid reports that the watermark drops when bronze is processed one ingest batch at a time.

    ``is_lost`` is true when no on-time report exists for the same vessel and second.
    """
    reports = materialize(
        get_valid_reports(frames).select(*LOG_POSITION, *REPORT_KEY, "bronze_ingest_ts")
    )
    watermark = col("newest_before") - make_dt_interval(secs=lit(lateness_seconds))
    with_watermark = lookup_join(
        reports, _compute_load_watermarks(reports), ["bronze_ingest_ts"]
    ).withColumn("cutoff", watermark)
    is_late = (col("event_time") <= col("cutoff")).eqNullSafe(True)
    late_reports = materialize(with_watermark.filter(is_late).distinct())
    on_time_matches = lookup_join(
        with_watermark.filter(~is_late),
        late_reports.select(*REPORT_KEY).distinct(),
        REPORT_KEY,
        "left_semi",
    )
    return late_reports.join(
        on_time_matches.groupBy(*REPORT_KEY).count(), list(REPORT_KEY), "left"
    ).select(
        *LOG_POSITION,
        *REPORT_KEY,
        "cutoff",
        seconds_between("event_time", "cutoff").alias("seconds_late"),
        col("count").isNull().alias("is_lost"),
    )


def compute_freshness(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and latest timestamps, with null for timestamp columns it does not have."""

    def get_latest_timestamp(table: DataFrame, time_column: str) -> Column:
        return (
            F.max(time_column)
            if time_column in table.columns
            else lit(None).cast("timestamp_ntz")
        )

    def summarize_layer(layer: str, table: DataFrame) -> DataFrame:
        timestamps = (
            get_latest_timestamp(table, time_column).alias(name)
            for name, time_column in _FRESHNESS_COLUMNS.items()
        )
        return table.agg(
            lit(layer).alias("layer"), count("*").alias("row_count"), *timestamps
        )

    return union_by_name(
        *(summarize_layer(layer, table) for layer, table in layers.items())
    )


def heavy_senders(frames: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return the stations that send more than ``1 / share_denominator`` of all frames with an MMSI.

    Counts are exact. Map-side aggregation by station keeps the shuffle so small that an
    approximate sketch would bring no benefit.
    """
    counts = (
        decode(frames, ["mmsi"])
        .dropna(subset="mmsi")
        .groupBy("mmsi")
        .agg(count("*").alias("frames"))
    )
    with_total = counts.withColumn("total_frames", counts.agg(F.sum("frames")).scalar())
    return with_total.filter(col("frames") * share_denominator > col("total_frames"))


def compute_load_by_key(frames: DataFrame) -> DataFrame:
    """Compute the log volume (``frames`` and ``payload_bytes``) per ``msg_key``. Null keys share one row."""
    return (
        to_log_records(frames)
        .groupBy(col("key").cast("string").alias("msg_key"))
        .agg(count("*").alias("frames"), F.sum(length("value")).alias("payload_bytes"))
    )


def _compute_load_watermarks(reports: DataFrame) -> DataFrame:
    """For each ingest batch, return the maximum event time across all earlier batches.

    The running maximum is computed within each hour and across hours, so the unpartitioned window
    processes only one row per hour.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    batches = reports.groupBy("bronze_ingest_ts").agg(
        F.max("event_time").alias("newest")
    )
    batches = batches.withColumn("hour", truncate_to_hour("bronze_ingest_ts"))
    prior_hours_max = batches.groupBy("hour").agg(
        F.max(F.max("newest"))
        .over(preceding_rows(Window.orderBy("hour")))
        .alias("carried")
    )
    within_hour_max = F.max("newest").over(
        preceding_rows(Window.partitionBy("hour").orderBy("bronze_ingest_ts"))
    )
    return batches.join(prior_hours_max, "hour").select(
        "bronze_ingest_ts", greatest("carried", within_hour_max).alias("newest_before")
    )


def _with_offset_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", shiftright("kafka_offset", 6))


def _count_distinct_offsets() -> Column:
    """Return an aggregate that counts the distinct offsets in a block using a 64-bit bitmap.

    Audits check whole blocks first and shuffle individual records only for the few blocks that fail.
    """
    return expr("bit_count(bit_or(shiftleft(1L, int(kafka_offset & 63))))")
