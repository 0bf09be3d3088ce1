"""Replay stored frames to a message log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    spark_partition_id,
    xxhash64,
)

from wakeline.analytics.frames import to_log_records
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize
from wakeline.sources.kafka import KafkaLog, as_log_records

DEFAULT_PARTITIONS = 4
_SOURCE_COLUMNS = ("source_partition", "source_offset")


def publish_to_folder(
    frames: DataFrame,
    path: str,
    partitions: int = DEFAULT_PARTITIONS,
    topic: str = "frames",
) -> DataFrame:
    """Write frames to a new file-based log for ingestion, and return the records with their source partition and offset.

    Records are hash-partitioned by key, and those without a key are distributed evenly. Payloads are
    not shuffled: like a producer, each task writes its own files to the log partitions, so a hot key
    that skews one partition does not overload a single task.
    """
    if partitions < 1:
        raise ValueError("a log needs at least one partition")
    partition_hash = nvl2("key", xxhash64("key"), xxhash64(*_SOURCE_COLUMNS))
    partition = pmod(partition_hash, lit(partitions)).cast("int")
    messages = _with_offsets(to_log_records(frames).withColumn("partition", partition))
    messages = messages.withColumns(
        {"topic": lit(topic), "timestamp": current_timestamp()}
    )
    records = as_log_records(messages, *_SOURCE_COLUMNS, "partition")
    records.write.partitionBy("partition").parquet(path)
    return (
        frames.sparkSession.read.schema(records.schema).parquet(path).drop("partition")
    )


def publish_to_kafka(frames: DataFrame, log: KafkaLog) -> None:
    """Send frames to a Kafka topic with at-least-once delivery."""
    log.send(to_log_records(frames))


def _with_offsets(records: DataFrame) -> DataFrame:
    """Assign zero-based offsets per log partition. Rows are numbered locally; only per-task aggregates are shuffled."""
    id_columns = {"task": spark_partition_id(), "number": monotonically_increasing_id()}
    numbered = materialize(
        records.sortWithinPartitions("partition", *_SOURCE_COLUMNS).withColumns(
            id_columns
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("partition").orderBy("task")
    )
    offset_shifts = numbered.groupBy("partition", "task").agg(
        (running_count - 1 - F.max("number")).alias("shift")
    )
    return lookup_join(numbered, offset_shifts, ["partition", "task"]).withColumn(
        "offset", col("number") + col("shift")
    )
