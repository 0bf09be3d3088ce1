"""Compact a positions table's small files into a few sorted files per date partition."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pmod, xxhash64

from wakeline.operators.joins import lookup_join
from wakeline.operators.skew import find_hot_keys, split
from wakeline.runtime.scratch import materialize
from wakeline.sources.schemas import REPORT_KEY
from wakeline.sources.tables import COMMIT_COLUMN, DATE, AppendTable

DEFAULT_FILE_BYTES = 128 * 1024 * 1024
_COMPACTED = "compacted"
# The first pass estimates output size from the small files; the second uses the size the first actually wrote.
_PASSES = 2


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows. The original files are left in place."""


def compact_positions(
    table: AppendTable, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact fragmented date partitions into files of about ``file_bytes``, sorted by vessel and time.

    Rows are unchanged, and already compacted partitions are skipped. The job is safe to interrupt and rerun.
    Returns one row of statistics per day, computed from the table after compaction.
    """
    if file_bytes < 1:
        raise ValueError("the target file size must be positive")
    initial_stats = materialize(_get_folder_stats(table))
    current_stats = initial_stats
    for _ in range(_PASSES):
        if not _rewrite_fragmented_days(table, current_stats.collect(), file_bytes):
            break
        current_stats = materialize(_get_folder_stats(table))

    grouped_by_day = table.scan().groupBy(DATE)
    daily_stats = grouped_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("mmsi").alias("vessels"),
        count_distinct("bronze_ingest_ts").alias("loads"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    files_before = initial_stats.groupBy(DATE).agg(F.sum("files").alias("files_before"))
    files_after = current_stats.groupBy(DATE).agg(
        F.sum("files").alias("files_after"), F.sum("bytes").alias("bytes_after")
    )
    return (
        daily_stats.join(files_before, DATE)
        .join(files_after, DATE)
        .withColumnRenamed(DATE, "day")
    )


def _get_folder_stats(table: AppendTable) -> DataFrame:
    """Return ``files`` and ``bytes`` per commit and day: one row per partition directory, which Spark lists anyway."""
    table.create()
    files = (
        table.scan()
        .select(COMMIT_COLUMN, DATE, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(COMMIT_COLUMN, DATE).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _rewrite_fragmented_days(
    table: AppendTable, folders: list[tuple[str, date, int, int]], file_bytes: int
) -> bool:
    """Rewrite days that have uncompacted commits or too many files, and return whether any were rewritten."""
    files_by_day = Counter()
    bytes_by_day = Counter()
    days_by_commit = defaultdict(set)
    for commit, day, n_files, size_bytes in folders:
        files_by_day[day] += n_files
        bytes_by_day[day] += size_bytes
        days_by_commit[commit].add(day)
    days_to_compact = {
        day
        for commit, days in days_by_commit.items()
        if not commit.startswith(_COMPACTED)
        for day in days
    }
    days_to_compact |= {
        day
        for day in files_by_day
        if files_by_day[day] > 1 + 2 * bytes_by_day[day] / file_bytes
    }
    if not days_to_compact:
        return False

    replaced_paths = []
    for commit, days in days_by_commit.items():
        commit_dir = f"{COMMIT_COLUMN}={commit}"
        replaced_paths += (
            [commit_dir]
            if days <= days_to_compact
            else [f"{commit_dir}/{DATE}={day}" for day in days & days_to_compact]
        )
    source_df = table.scan(
        [commit for commit, days in days_by_commit.items() if days & days_to_compact]
    ).filter(col(DATE).isin(sorted(days_to_compact)))
    target_file_counts = {
        day: math.ceil(bytes_by_day[day] / file_bytes) for day in days_to_compact
    }
    with table.replacing(
        _in_files(source_df, target_file_counts), _COMPACTED, replaced_paths
    ) as compacted_df:
        checksum = count("*"), F.sum(_row_hash(table.columns).cast("decimal(38, 0)"))
        if compacted_df.agg(*checksum).first() != source_df.agg(*checksum).first():
            raise CompactionError(
                f"the rewritten days of {table.path} differ from the stored ones"
            )
    return True


def _in_files(rows: DataFrame, target_file_counts: dict[date, int]) -> DataFrame:
    """Repartition into one sorted partition per output file. Each vessel-day stays in one file unless it is a hot key."""
    file_layout = zip(
        target_file_counts,
        target_file_counts.values(),
        accumulate(target_file_counts.values(), initial=0),
    )
    file_layout = rows.sparkSession.createDataFrame(
        file_layout, f"{DATE} date, n_files int, first_file int"
    )
    hot_df, balanced_df = split(rows, find_hot_keys(rows, ["mmsi", DATE]))
    hashed_df = balanced_df.withColumn("lot", xxhash64("mmsi")).unionByName(
        hot_df.withColumn("lot", xxhash64("*"))
    )
    partition_id = (col("first_file") + pmod("lot", "n_files")).cast("int")
    partitioned_df = lookup_join(hashed_df, file_layout, [DATE]).repartitionById(
        sum(target_file_counts.values()), partition_id
    )
    return partitioned_df.sortWithinPartitions(DATE, *REPORT_KEY)


def _row_hash(columns: list[str]) -> Column:
    """Hash ``columns`` together with their null flags, because Spark's hash functions skip nulls."""
    return xxhash64(*columns, *(col(name).isNull() for name in columns))
