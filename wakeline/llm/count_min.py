"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

Distinguishing unique from repeated keys takes several cells per key, which makes the sketch too large to broadcast.
It is sharded instead, with all cells of a key in the same shard. Each block emits a sparse partial sketch.
Each shard merges its partial sketches and reports to each block which of its keys may occur more than once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import mix_bits
from wakeline.llm.blocks import group_by_shard, map_blocks
from wakeline.llm.parcels import RecordPartitioner, make_records, deserialize_records

_DEPTH = 3
_CELLS_PER_KEY = 2
# A key's slot determines its cell in every row of its shard.
_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "<u4")])
_SKETCH_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int64()), ("counts", pa.binary())]
)
_SLOT_BITS = np.uint64(32)
_MAX_COUNT = 2**32 - 1


def estimate_counts(
    blocks_df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    n_shards: int,
    n_partitions: int,
) -> DataFrame:
    """Sketch the 64-bit keys of all texts and return the messages used to build each block's ``CountEstimates``."""
    sketches_df = map_blocks(
        blocks_df,
        lambda block: build_block_sketch(
            block.number, extract_keys(block.texts), n_shards
        ),
        _SKETCH_SCHEMA,
    )
    return group_by_shard(sketches_df, n_partitions).applyInArrow(
        merge_shard, from_arrow_schema(_SKETCH_SCHEMA)
    )


def build_block_sketch(block_id: int, keys: np.ndarray, n_shards: int) -> pa.Table:
    """Build a block's partial sketch, with one row per shard holding the occupied slots and their counts."""
    addresses, counts = np.unique(_places(keys, n_shards), return_counts=True)
    partitioner = RecordPartitioner(addresses >> _SLOT_BITS)
    payloads = partitioner.of_records(
        make_records(_COUNT_DTYPE, slot=addresses, count=counts)
    )
    return pa.table(
        [partitioner.addresses, np.full(len(payloads), block_id), payloads],
        schema=_SKETCH_SCHEMA,
    )


def merge_shard(parts: pa.Table) -> pa.Table:
    """Merge one shard's partial sketches and return, per block, the slots with an estimated count above 1."""
    counts, sizes = deserialize_records(parts["counts"], _COUNT_DTYPE)
    width_bits = (_CELLS_PER_KEY * len(counts)).bit_length()
    hashes = counts["slot"].astype(np.uint64)
    weights = counts["count"].astype(float)
    estimates = np.full(len(counts), float(_MAX_COUNT))
    for _ in range(_DEPTH):
        hashes = mix_bits(hashes)
        cells = (hashes >> np.uint64(64 - width_bits)).view(np.int64)
        np.minimum(estimates, np.bincount(cells, weights)[cells], out=estimates)

    is_repeated = estimates > 1
    partitioner = RecordPartitioner(
        parts["block"].to_numpy().repeat(sizes)[is_repeated]
    )
    payloads = partitioner.of_records(
        make_records(
            _COUNT_DTYPE, slot=counts["slot"][is_repeated], count=estimates[is_repeated]
        )
    )
    return pa.table(
        [pa.repeat(parts["shard"][0], len(payloads)), partitioner.addresses, payloads],
        schema=_SKETCH_SCHEMA,
    )


class CountEstimates:
    """Estimated corpus-wide counts for one block's keys. Counts are never underestimated."""

    def __init__(self, messages: pa.Table, n_shards: int) -> None:
        counts, sizes = deserialize_records(messages["counts"], _COUNT_DTYPE)
        shards = messages["shard"].to_numpy().astype(np.uint64).repeat(sizes)
        self._repeated = pa.array(shards << _SLOT_BITS | counts["slot"])
        self._counts = np.append(counts["count"], 1)
        self._n_shards = n_shards

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._counts[
            pc.index_in(_places(keys, self._n_shards), self._repeated)
            .fill_null(-1)
            .to_numpy()
        ]


def _places(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash each key to an address with its shard in the upper 32 bits and its slot in the lower 32 bits."""
    hashes = mix_bits(keys)
    shards = (hashes >> _SLOT_BITS) * np.uint64(n_shards) >> _SLOT_BITS
    return shards << _SLOT_BITS | hashes.astype(np.uint32)
