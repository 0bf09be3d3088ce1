"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are partitioned into segments and queries into batches, both of bounded size. Each task searches one
segment for one batch, so neither side is broadcast and a task emits at most k rows per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from wakeline.llm.block_max import NO_SCORE, BlockIndex
from wakeline.runtime.scratch import materialize

_COMPONENTS_PER_PARTITION = 1 << 22
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_DOUBLE = float(np.finfo(float).max)


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    block_size: int = 32,
    segment_rows: int = 16_384,
    batch_rows: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantized
    to the integer ``floor(scale * x)``. The score is the exact inner product, clamped to the range of a long. Ties
    go to the smaller id, and rows with the query's own id are excluded from its matches.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may differ in
    length or be empty: missing components are 0. Duplicate vectors and queries are not deduplicated.
    Returns no rows if either input is empty.
    """
    if min(k, block_size, segment_rows, batch_rows) < 1:
        raise ValueError("k and the sizes must be positive")
    vectors = _materialize_valid_rows(vectors)
    queries = _materialize_valid_rows(queries)
    n_segments = _required_partitions(vectors, segment_rows)
    n_batches = _required_partitions(queries, batch_rows)

    keyed_vectors = vectors.select(
        "*",
        _hash_partition_id(n_segments).alias("segment"),
        _explode_partition_ids(n_batches).alias("batch"),
    )
    keyed_queries = queries.select(
        "*",
        _explode_partition_ids(n_segments).alias("segment"),
        _hash_partition_id(n_batches).alias("batch"),
    )
    matches = (
        keyed_vectors.groupBy("segment", "batch")
        .cogroup(keyed_queries.groupBy("segment", "batch"))
        .applyInArrow(
            partial(_search_segment, k, scale, block_size),
            "row long, query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _materialize_valid_rows(df: DataFrame) -> DataFrame:
    """Drop invalid rows and add a ``row`` id, materializing the result to keep ids stable across task retries."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= _MAX_DOUBLE)
    )
    df = df.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite
    )
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _required_partitions(df: DataFrame, rows_per_partition: int) -> int:
    """Return a partition count that bounds both rows and components per partition, which matters for long vectors."""
    n_rows, n_components = df.agg(
        count("*"), zeroifnull(F.sum(size("embedding")))
    ).first()
    return max(
        1,
        math.ceil(n_rows / rows_per_partition),
        math.ceil(n_components / _COMPONENTS_PER_PARTITION),
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(F.hash("row"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _search_segment(
    k: int, scale: float, block_size: int, segment: pa.Table, batch: pa.Table
) -> pa.Table:
    scores = ids = np.empty((0, k), np.int64)
    query_ids = batch["vec_id"].to_numpy()
    if len(segment) and len(batch):
        documents, queries = _integer_matrices(
            segment["embedding"], batch["embedding"], scale
        )
        scores, ids = BlockIndex(
            segment["vec_id"].to_numpy(), documents, block_size
        ).search(query_ids, queries, k)
    query_idx, match_idx = np.nonzero(scores != NO_SCORE)
    columns = [
        batch["row"].to_numpy()[query_idx],
        query_ids[query_idx],
        ids[query_idx, match_idx],
        scores[query_idx, match_idx],
    ]
    return pa.table(columns, names=["row", "query_id", "vec_id", "score"])


def _integer_matrices(
    documents: pa.ChunkedArray, queries: pa.ChunkedArray, scale: float
) -> list[np.ndarray]:
    """Quantize both inputs over their shared dimensions, using a dtype that keeps inner products exact."""
    n_dims = max(
        1,
        min(
            pc.max(pc.list_value_length(vectors)).as_py()
            for vectors in (documents, queries)
        ),
    )
    matrices = []
    for vectors in (documents, queries):
        vectors = pc.list_slice(vectors, 0, n_dims)
        matrix = np.zeros((len(vectors), n_dims))
        matrix[
            np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = pc.list_flatten(vectors).to_numpy()
        with np.errstate(over="ignore"):
            matrices.append(np.nan_to_num(np.floor(matrix * scale)))
    if (
        n_dims * math.prod(int(np.abs(matrix).max()) for matrix in matrices)
        < _MAX_EXACT_DOUBLE_INT
    ):
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
