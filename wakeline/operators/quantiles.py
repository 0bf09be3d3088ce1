"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exists,
    lit,
    shiftright,
    when,
)

_BUCKET_BITS = 16


def order_statistics(
    counts: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    rank_funcs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the integer values at the given ranks within each group.

    ``counts`` has one row per group and ``value_col``, with its ``count``; null values are ignored.
    ``rank_funcs`` maps each output column name to a function from group size to 1-based rank.

    To avoid sorting whole groups, a coarse histogram locates the bucket containing each rank. Only
    those buckets, of at most 65,536 distinct values each, are sorted.
    """
    bucketed = counts.filter(col(value_col).isNotNull()).select(
        *key_cols,
        value_col,
        "count",
        shiftright(value_col, _BUCKET_BITS).alias("bucket")
    )
    target_ranks = {
        name: rank_func(col("size")) for name, rank_func in rank_funcs.items()
    }

    def contains_rank(rank: Column, preceding_count: Column) -> Column:
        return (rank > preceding_count) & (rank <= preceding_count + col("count"))

    group_window = Window.partitionBy(*key_cols)
    target_buckets = (
        bucketed.groupBy(*key_cols, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bucket")) - col("count")
        )
        .withColumn("size", F.sum("count").over(group_window))
        .filter(
            exists(
                array(*target_ranks.values()),
                lambda rank: contains_rank(rank, col("below")),
            )
        )
        .drop("count")
    )
    bucket_window = Window.partitionBy(*key_cols, "bucket").orderBy(value_col)
    agg_exprs = (
        F.max(when(contains_rank(rank, col("before")), col(value_col)))
        for rank in target_ranks.values()
    )
    return (
        bucketed.join(target_buckets, [*key_cols, "bucket"])
        .withColumn(
            "before", col("below") + F.sum("count").over(bucket_window) - col("count")
        )
        .groupBy(*key_cols)
        .agg(*(expr.alias(name) for name, expr in zip(target_ranks, agg_exprs)))
    )


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return the rank function for a nearest-rank percentile: ceil(size * percent / 100) in integer arithmetic."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def exact_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of an integer column per group, averaging the two middle values for an even count."""
    middle_ranks = {
        "lower": percentile_rank(50),
        "upper": lambda size: shiftright(size, 1) + 1,
    }
    middle_values = order_statistics(
        df.groupBy(*key_cols, value_col).count(), key_cols, value_col, middle_ranks
    )
    return middle_values.select(
        *key_cols, ((col("lower") + col("upper")) / 2).alias(output_col)
    )
