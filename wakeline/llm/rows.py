"""Helpers for transforming caller-supplied DataFrames without column name collisions."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.arrays import text_batch_slices
from wakeline.operators.joins import size_in_bytes

MAX_ID = 2**63 - 1
_ROW_GROUP_BYTES = 128 << 20
_TASK_BYTES = 1 << 20


def id_sort_key(column: str) -> Column:
    """Return an id column as a sort and join key, mapping nulls to ``MAX_ID`` so they sort last."""
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, fields)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if its file layout would leave three quarters of the tasks idle.

    Spark cannot split a Parquet row group, and processing text costs far more than shuffling it. A table with
    enough files, or with several row groups per file, is returned unchanged, so a large corpus is never shuffled here.
    """
    size = size_in_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(cores, size // _TASK_BYTES)
    needs_repartition = (
        4 * size < n_tasks * _ROW_GROUP_BYTES and 4 * len(df.inputFiles()) <= n_tasks
    )
    return df.repartition(n_tasks) if needs_repartition else df


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on batches of about 1 MB of text, along with any additional columns."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[rows] for column in columns))
            for rows in text_batch_slices(columns[0])
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and evaluating it twice.
    return arrow_udf(
        apply_in_batches, from_arrow_type(return_type)
    ).asNondeterministic()
