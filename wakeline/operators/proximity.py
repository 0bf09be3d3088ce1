"""Spatial proximity and fuzzy string joins that avoid a full cross join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    collect_set,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    substring,
    xxhash64,
)

from wakeline.functions.geo import NM_PER_DEGREE, unit_vector
from wakeline.operators.joins import lookup_join, materialize_unless_small

_CELL_KEY = ["slot", "band", "sector"]


def find_nearby_pairs(
    fixes: DataFrame, radius_nm: float, rows_per_shard: int = 500, key: str = "mmsi"
) -> DataFrame:
    """Return pairs of fixes in the same slot within ``radius_nm``, as ``slot``, ``<key>_a`` and a greater ``<key>_b``.

    ``fixes`` must have one row per ``slot`` and ``key``, with ``latitude`` and ``longitude``. It is
    scanned several times, so it should be cheap to recompute.

    The grid has latitude bands one radius high, each divided into as many sectors as fit at a minimum width of
    two radii. This also works at the poles and across the antimeridian. Each fix is indexed in one cell and probes
    the roughly four cells that its search radius overlaps in its own band and the next band north. Cells with more
    than ``rows_per_shard`` fixes are salted into shards and probes are replicated to every shard, which spreads
    a dense anchorage across tasks without losing pairs.
    """
    # Pad the radius slightly so that floating-point error at a cell boundary cannot drop a pair.
    radius_deg = radius_nm / NM_PER_DEGREE * (1 + 1e-6)
    longitude = col("longitude")
    own_band = floor(col("latitude") / radius_deg)

    def get_sector(lon: Column) -> Column:
        return floor((lon + 180) / 360 * col("sectors"))

    indexed_fixes = _with_sectors(fixes.withColumn("band", own_band), radius_deg)
    indexed_fixes = indexed_fixes.withColumn(
        "sector", pmod(get_sector(longitude), "sectors")
    )

    west_sector = get_sector(longitude - col("lon_reach"))
    east_sector = get_sector(longitude + col("lon_reach"))
    probes = (
        _with_sectors(
            fixes.withColumn("band", explode(array(own_band, own_band + 1))), radius_deg
        )
        .withColumn(
            "sector",
            explode(
                sequence(
                    west_sector, least(east_sector, west_sector + col("sectors") - 1)
                )
            ),
        )
        .withColumn("sector", pmod("sector", "sectors"))
    )

    required_shards = ceil(count("*") / rows_per_shard).alias("shards")
    hot_cells = materialize_unless_small(
        indexed_fixes.groupBy(*_CELL_KEY).agg(required_shards).filter("shards > 1")
    )
    shard_count = coalesce("shards", lit(1))

    def prepare_join_side(
        df: DataFrame, shard: Column, *extra_cols: Column
    ) -> DataFrame:
        sharded = lookup_join(df, hot_cells, _CELL_KEY).select(
            *_CELL_KEY,
            shard.alias("shard"),
            key,
            *unit_vector("latitude", "longitude"),
            *extra_cols,
        )
        # Join cost depends on the number of pairs rather than input size, so AQE must not coalesce partitions.
        return sharded.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_CELL_KEY,
            "shard",
        )

    index_side = prepare_join_side(indexed_fixes, pmod(xxhash64(key), shard_count))
    from_south = (col("band") > own_band).alias("from_south")
    probe_side = prepare_join_side(
        probes, explode(sequence(lit(0), shard_count - 1)), from_south
    )

    # Chord length is monotonic in great-circle distance and needs no per-pair trigonometry.
    max_chord = 2 * math.sin(math.radians(radius_nm / NM_PER_DEGREE) / 2)
    dx, dy, dz = (col(f"guest.{axis}") - col(f"host.{axis}") for axis in "xyz")
    probe_key = col(f"guest.{key}")
    index_key = col(f"host.{key}")
    return (
        probe_side.alias("guest")
        .join(index_side.alias("host").hint("merge"), [*_CELL_KEY, "shard"])
        .filter(
            (col("from_south") | (probe_key < index_key))
            & (dx * dx + dy * dy + dz * dz <= max_chord * max_chord)
        )
        .select(
            "slot",
            least(probe_key, index_key).alias(f"{key}_a"),
            greatest(probe_key, index_key).alias(f"{key}_b"),
        )
    )


def edit_distance_join(texts: DataFrame, words: DataFrame, max_edits: int) -> DataFrame:
    """Return ``text``, ``word`` and edit ``distance`` for all pairs within ``max_edits``. May contain duplicates.

    Uses Pass-Join (Li, Deng, Wang and Feng, 2011): if a word is split into ``max_edits + 1`` segments,
    any match contains at least one of them unchanged, near its original offset. Only texts of a compatible
    length that contain such a segment are compared with the word.
    """
    num_segments = max_edits + 1
    deltas = explode(sequence(lit(-max_edits), lit(max_edits)))

    def get_segment_offset(segment_idx: Column) -> Column:
        return floor(length("word") * segment_idx / num_segments).cast("int")

    start = get_segment_offset(col("number"))
    end = get_segment_offset(col("number") + 1)
    inverted_index = (
        words.select(
            "word", explode(sequence(lit(0), lit(num_segments - 1))).alias("number")
        )
        .withColumn("growth", deltas)
        .withColumn("shift", deltas)
        .filter(F.abs("shift") + F.abs(col("growth") - col("shift")) <= max_edits)
        .select(
            "word",
            (length("word") + col("growth")).alias("length"),
            (start + col("shift")).alias("place"),
            substring("word", start + 1, end - start).alias("piece"),
        )
        .filter("place >= 0")
    )
    spans_by_length = inverted_index.groupBy("length").agg(
        collect_set(struct("place", length("piece").alias("size"))).alias("cuts")
    )
    probes = (
        lookup_join(
            texts.select("text", length("text").alias("length")),
            spans_by_length,
            ["length"],
            "inner",
        )
        .select("text", "length", inline("cuts"))
        .withColumn("piece", substring("text", col("place") + 1, col("size")))
    )
    distance = levenshtein("text", "word", max_edits).alias("distance")
    return (
        probes.join(inverted_index, ["length", "place", "piece"])
        .select("text", "word", distance)
        .filter("distance >= 0")
    )


def _with_sectors(df: DataFrame, radius_deg: float) -> DataFrame:
    """Add the maximum longitude span of ``radius_deg`` in each row's ``band``, and the band's sector count."""
    max_abs_lat = (
        greatest(F.abs("band"), F.abs(col("band") + 1)) * radius_deg + radius_deg
    )
    sin_half_span = math.sin(math.radians(radius_deg) / 2) / cos(
        radians(least(max_abs_lat, lit(90.0)))
    )
    lon_span = degrees(2 * asin(least(sin_half_span, lit(1.0))))
    num_sectors = greatest(floor(180 / col("lon_reach")), lit(1))
    return df.withColumn("lon_reach", lon_span).withColumn("sectors", num_sectors)
