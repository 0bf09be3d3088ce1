"""Normalization of free-text destinations entered by crews."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper

from wakeline.functions.columns import ColumnOrName, column

# Cleaned values that mean "no destination".
PLACEHOLDERS = (
    "",
    "UNKNOWN",
    "NA",
    "N A",
    "NIL",
    "NONE",
    "ORDER",
    "ORDERS",
    "FOR ORDER",
)


def clean_destination(text: ColumnOrName) -> Column:
    """Normalize text to uppercase alphanumeric words (A-Z, 0-9) separated by single spaces."""
    return trim(regexp_replace(upper(text), "[^A-Z0-9]+", " "))


def is_valid_destination(destination: ColumnOrName) -> Column:
    """Check that a cleaned destination is not a placeholder. Returns null for null input."""
    return ~column(destination).isin(*PLACEHOLDERS)
