"""Select and combine rows: deduplication by key, top-N rankings, unions and single-row summaries."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    first,
    posexplode,
    struct,
    when,
)

from wakeline.functions.columns import ColumnOrName


def lowest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Return the key and ``columns`` of the first row per key, sorted by ``order_by`` with nulls first.

    Uses an aggregation rather than a window, so each task keeps only one row per key before the shuffle.
    """
    return _one_per_key(F.min, df, key_cols, order_by, columns)


def highest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Like ``lowest_per_key``, but return the last row per key."""
    return _one_per_key(F.max, df, key_cols, order_by, columns)


def top_n_array(
    df: DataFrame,
    limit: int | None,
    desc_cols: Sequence[str],
    asc_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a single row whose ``top`` array holds the first ``limit`` rows, sorted by ``desc_cols`` descending.

    Ties are broken by ``asc_cols`` ascending. Each task emits only its local top ``limit`` rows. Pass ``None``
    as the limit only for inherently small inputs, such as one row per label of a fixed list.
    """

    def compare(left: Column, right: Column) -> Column:
        left_key = struct(
            *(right[name] for name in desc_cols), *(left[name] for name in asc_cols)
        )
        right_key = struct(
            *(left[name] for name in desc_cols), *(right[name] for name in asc_cols)
        )
        return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)

    top_rows = (
        df
        if limit is None
        else df.orderBy(*map(desc, desc_cols), *asc_cols).limit(limit)
    )
    return top_rows.agg(array_sort(collect_list(struct("*")), compare).alias("top"))


def top_n_rows(
    df: DataFrame,
    limit: int | None,
    desc_cols: Sequence[str],
    asc_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_n_array`` entries as rows, with a 1-based ``row_rank`` as the first column."""
    return explode_with_rank(top_n_array(df, limit, desc_cols, asc_cols))


def explode_with_rank(top_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode a ``top_n_array`` result, adding a 1-based ``row_rank`` and any ``extra_cols`` for each ``entry``."""
    entries = top_df.select("top", posexplode("top").alias("place", "entry"))
    return entries.select((col("place") + 1).alias("row_rank"), "entry.*", *extra_cols)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into exactly one row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def _one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    if not columns:
        return df.select(*key_cols).distinct()
    sort_names = {expr for expr in order_by if isinstance(expr, str)}
    sort_fields = (
        expr if isinstance(expr, str) else expr.alias(f"term_{i}")
        for i, expr in enumerate(order_by)
    )
    row_struct = struct(
        *sort_fields, *(name for name in columns if name not in sort_names)
    )
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(row_struct).alias("picked"))
        .select(*key_cols, *(f"picked.{name}" for name in columns))
    )
