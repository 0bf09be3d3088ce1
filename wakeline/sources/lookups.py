"""Manually maintained lookup tables: MID to flag state, and destination alias to port."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json
from pyspark.sql.types import StructType

from wakeline.sources import schemas


class Lookups(NamedTuple):
    """The flag state and destination alias lookup tables used for enrichment."""

    countries: DataFrame
    aliases: DataFrame


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``mid`` to ``flag_country`` lookup table, excluding comment entries."""
    return _read_lookup(spark, path, schemas.MID_COUNTRIES).filter(
        col("mid").rlike("^[0-9]{3}$")
    )


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``dest_clean`` to ``destination`` lookup table, excluding comment entries."""
    return _read_lookup(spark, path, schemas.DESTINATION_ALIASES).filter(
        ~col("dest_clean").startswith("_")
    )


def _read_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a two-column lookup table from Parquet, or from a ``.json`` file containing one key-value object."""
    if not path.endswith(".json"):
        return spark.read.schema(schema).parquet(path)
    entries = from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    column_names = StructType.fromDDL(schema).names
    return spark.read.text(path, wholetext=True).select(
        explode(entries).alias(*column_names)
    )
