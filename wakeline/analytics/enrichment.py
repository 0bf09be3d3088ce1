"""Add flag states and ports from manually maintained lookup tables, and help maintain those tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from wakeline.functions.destinations import clean_destination, is_valid_destination
from wakeline.functions.vessels import mmsi_prefix, ship_mid
from wakeline.operators.joins import lookup_join
from wakeline.operators.picking import lowest_per_key
from wakeline.operators.proximity import edit_distance_join
from wakeline.runtime.scratch import materialize

UNKNOWN_FLAG = "Unknown"


def with_flag(
    df: DataFrame, countries: DataFrame, mid_col: str | None = None
) -> DataFrame:
    """Add ``flag_country``, joining on ``mid_col`` if given and on the ``mmsi`` prefix otherwise."""
    keyed = df.withColumn("flag_key", col(mid_col) if mid_col else mmsi_prefix("mmsi"))
    joined = lookup_join(
        keyed,
        countries.withColumnRenamed("mid", "flag_key"),
        ["flag_key"],
        hand_kept=True,
    )
    return joined.drop("flag_key").fillna({"flag_country": UNKNOWN_FLAG})


def with_destination(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``dest_clean``, ``destination`` and ``is_alias``, derived from ``destination_raw``.

    Known aliases resolve to their port and placeholders to null. Other values fall back to the cleaned text.
    """
    cleaned = df.withColumn("dest_clean", clean_destination("destination_raw"))
    ports = aliases.withColumnRenamed("destination", "listed_port")
    joined = lookup_join(cleaned, ports, ["dest_clean"], hand_kept=True)
    is_valid = is_valid_destination("dest_clean")
    return joined.withColumns(
        {
            "destination": when(is_valid, coalesce("listed_port", "dest_clean")),
            "is_alias": col("listed_port").isNotNull() & is_valid,
        }
    ).drop("listed_port")


def resolve_station_flags(
    positions: DataFrame, profiles: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each distinct station, with its MID and flag state if it is a ship."""
    stations = (
        positions.select("mmsi").union(profiles.select("mmsi")).dropna().distinct()
    )
    return with_flag(stations.withColumn("mid", ship_mid("mmsi")), countries, "mid")


def count_destination_spellings(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count reports per raw destination string and add its normalized destination."""
    raw_counts = (
        profiles.dropna(subset="destination_raw")
        .groupBy("destination_raw")
        .agg(count("*").alias("reports"))
    )
    resolved = with_destination(raw_counts, aliases)
    return resolved.select(
        "destination_raw", "dest_clean", "destination", "is_alias", "reports"
    )


def suggest_aliases(
    profiles: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return cleaned destinations missing from ``aliases``, with the closest alias within ``max_edits``, if any."""
    resolved = with_destination(
        profiles.select("mmsi", "destination_raw").distinct(), aliases
    )
    unmatched = materialize(
        resolved.filter(col("destination").isNotNull() & ~col("is_alias"))
        .groupBy(col("dest_clean").alias("text"))
        .agg(count_distinct("mmsi").alias("vessels"))
    )
    vocabulary = aliases.withColumnRenamed("dest_clean", "word")
    order_cols = ["distance", "word"]
    best_matches = lowest_per_key(
        edit_distance_join(unmatched, vocabulary, max_edits),
        ["text"],
        order_cols,
        order_cols,
    )
    return unmatched.join(
        lookup_join(best_matches, vocabulary, ["word"]), "text", "left"
    ).select(
        col("text").alias("dest_clean"),
        "vessels",
        col("word").alias("nearest_alias"),
        "distance",
        col("destination").alias("suggested_port"),
    )
