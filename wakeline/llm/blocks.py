"""Corpus storage in compressed blocks of whole documents, for multi-pass algorithms.

A document is addressed by its block number and row index. The address is unique regardless of document ids and
stable across task retries. Blocks are split by size, so a frequent id or text cannot cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import text_batch_slices
from wakeline.runtime.scratch import materialize

_BLOCK_SCHEMA = pa.schema([("size", pa.int64()), ("documents", pa.binary())])


class Block(NamedTuple):
    """The deduplicated rows of one block, with each row's occurrence count in ``copies``."""

    number: int
    doc_ids: pa.Array
    texts: pa.Array
    copies: pa.Array


def store_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize one row per block: its ``block`` number, uncompressed ``size`` and serialized ``documents``."""
    docs_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    serialized_df = docs_df.mapInArrow(
        partial(_serialize_blocks, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )
    return materialize(serialized_df.withColumn("block", monotonically_increasing_id()))


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each block and cast its output to ``schema``."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from func(_deserialize_block(batch, row_idx)).cast(
                    schema
                ).to_batches()

    return blocks_df.mapInArrow(process_batches, from_arrow_schema(schema))


def group_by_shard(messages_df: DataFrame, n_partitions: int) -> GroupedData:
    """Group by the int ``shard`` column. Shards are equally sized, so partition them round-robin, not by hash."""
    return messages_df.repartitionById(n_partitions, col("shard")).groupBy("shard")


def cogroup_blocks(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    n_partitions: int,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup blocks and messages on ``block``, and apply ``func`` to each block and its messages, if any."""

    def process_group(block_table: pa.Table, messages: pa.Table) -> pa.Table:
        return func(_deserialize_block(block_table, 0), messages).cast(schema)

    blocks_df, messages_df = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks_df, messages_df)
    )
    return blocks_df.cogroup(messages_df).applyInArrow(
        process_group, from_arrow_schema(schema)
    )


def _serialize_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"], block_bytes):
            grouped = pa.table(batch[row_slice]).group_by(
                ["doc_id", "text"], use_threads=False
            )
            documents = grouped.aggregate([([], "count_all")])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
                writer.write_table(documents.combine_chunks())
            yield pa.record_batch(
                [[documents.nbytes], [sink.getvalue().to_pybytes()]], _BLOCK_SCHEMA
            )


def _deserialize_block(blocks: pa.Table | pa.RecordBatch, row_idx: int) -> Block:
    documents = pa.ipc.open_stream(
        blocks["documents"][row_idx].as_py()
    ).read_next_batch()
    return Block(blocks["block"][row_idx].as_py(), *documents.columns)
