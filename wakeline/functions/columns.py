"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) pair."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        otherwise
    )


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of ``total``, to one decimal place. Dividing last keeps rounding ties exact."""
    return F.round(column(value) * 100 / column(total), 1)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the decimal mean of doubles below 1,000, such as speeds and ratios.

    A floating-point sum depends on row order, which can change the result once the mean is rounded
    or compared with a threshold. A decimal sum is deterministic across clusters.
    """
    return try_divide(F.sum(column(value).cast("decimal(21, 18)")), count(value))


def round_half_up(value: ColumnOrName, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimal places and cast to double."""
    return F.round(value, scale).cast("double")


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, column(value))))
