"""Bronze layer: exactly-once ingestion of raw, unmodified log records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wakeline.analytics.audits import find_duplicate_offsets, summarize_offset_blocks
from wakeline.analytics.frames import to_bronze
from wakeline.operators.picking import combine_summaries, union_by_name
from wakeline.runtime.scratch import materialize
from wakeline.sources.lake import Lake
from wakeline.streaming.runner import start_appending


def start_ingest(
    log_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream log records into bronze.

    If the checkpoint is lost, the stream replays the log from the start and skips records already ingested.
    """
    return start_appending(
        to_bronze(log_df), lake.bronze, lake.checkpoint("bronze"), trigger_interval
    )


def summarize(lake: Lake) -> DataFrame:
    """Return a one-row summary of bronze: ``rows`` and ``duplicate_groups`` by partition and offset (must be 0)."""
    bronze_df = lake.bronze.read()
    offset_blocks_df = materialize(summarize_offset_blocks(bronze_df))
    return combine_summaries(
        offset_blocks_df.agg(zeroifnull(F.sum("rows")).alias("rows")),
        find_duplicate_offsets(bronze_df, offset_blocks_df).agg(
            count("*").alias("duplicate_groups")
        ),
    )


def catch_up_report(
    log_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Report appended and skipped records per Kafka partition, comparing bronze before and after ingesting the log."""
    inputs = {"log": log_df, "before": before_df, "after": after_df}
    tagged_dfs = (
        df.select("kafka_partition", "kafka_offset", lit(side).alias("side"))
        for side, df in inputs.items()
    )
    rows_in_log, rows_before, rows_after = (
        count_if(col("side") == side) for side in inputs
    )
    rows_appended = rows_after - rows_before
    return (
        union_by_name(*tagged_dfs)
        .groupBy("kafka_partition")
        .agg(
            rows_before.alias("rows_before"),
            rows_appended.alias("appended"),
            (rows_in_log - rows_appended).alias("skipped"),
            rows_after.alias("rows_after"),
            F.max(when(col("side") == "after", col("kafka_offset"))).alias(
                "last_offset"
            ),
        )
    )
