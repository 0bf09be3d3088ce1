"""Detect hot keys and split skewed data so that hot and balanced keys can be processed separately."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

HOT_KEY_SETTING = "spark.wakeline.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 100_000


class SkewSplit(NamedTuple):
    """Rows split by whether their key is hot. Each row is in exactly one of the two DataFrames."""

    hot: DataFrame
    balanced: DataFrame


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds ``spark.wakeline.hotKeyRows``.

    The result is capped at the 100,000 most frequent keys, so it can always be broadcast. Any key
    beyond the cap has less than 1/100,000 of all rows and is treated as balanced.
    """
    return hot_keys_from_counts(df.groupBy(*key_cols).count(), key_cols)


def hot_keys_from_counts(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like ``find_hot_keys``, but use a precomputed ``count`` per key."""
    threshold = int(
        counts.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    hot_key_counts = counts.filter(col("count") > threshold)
    return (
        hot_key_counts.orderBy(desc("count"), *key_cols)
        .limit(_MAX_HOT_KEYS)
        .select(*key_cols)
    )


def split(df: DataFrame, hot_keys: DataFrame) -> SkewSplit:
    """Split ``df`` into the rows that match ``hot_keys`` and the rest, without a shuffle.

    If ``hot_keys`` is empty at runtime, AQE prunes the hot branch from the plan.
    """
    broadcast_keys = broadcast(
        hot_keys.toDF(*(f"hot_{name}" for name in hot_keys.columns))
    )
    join_condition = [
        col(name).eqNullSafe(broadcast_keys[f"hot_{name}"]) for name in hot_keys.columns
    ]
    return SkewSplit(
        df.join(broadcast_keys, join_condition, "left_semi"),
        df.join(broadcast_keys, join_condition, "left_anti"),
    )
