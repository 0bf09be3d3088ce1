"""Geofencing: filter frames by bounding box and message type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from wakeline.analytics.frames import decode
from wakeline.functions.columns import first_match
from wakeline.functions.frames import DEFAULT_MESSAGE_TYPES
from wakeline.functions.geo import (
    BOX_FIELDS,
    BOX_PATTERN,
    grid_cell,
    in_box,
    parse_boxes,
)
from wakeline.operators.joins import grid_index, lookup_join
from wakeline.sources.schemas import LOG_POSITION

_POSITION_COLUMNS = ("station_latitude", "station_longitude")
# Geofences range from a harbour to the whole globe, so they are indexed on a coarse grid.
_CELLS_PER_DEGREE = 0.25


def filter_frames_in_boxes(
    frames: DataFrame, boxes: str, message_types: Sequence[str] = DEFAULT_MESSAGE_TYPES
) -> DataFrame:
    """Return frames of the given ``message_types`` sent from inside any of ``boxes`` (see ``parse_boxes``)."""
    is_inside = first_match(
        ((box.contains(*_POSITION_COLUMNS), True) for box in parse_boxes(boxes)), False
    )
    output_cols = ["message_type", "mmsi", "event_time"]
    return (
        decode(frames, [*output_cols, *_POSITION_COLUMNS])
        .filter(col("message_type").isin(*message_types) & is_inside)
        .select(
            *LOG_POSITION,
            *output_cols,
            col(_POSITION_COLUMNS[0]).alias("latitude"),
            col(_POSITION_COLUMNS[1]).alias("longitude"),
        )
    )


def subscription_coverage(subscriptions: DataFrame, frames: DataFrame) -> DataFrame:
    """Validate each subscription's bounding boxes and count the frames and vessels it would match.

    Frames are scanned once for all subscriptions: each frame is joined only to subscriptions that
    include its message type and have a box in its grid cell.
    """
    validated = _with_validated_boxes(subscriptions)
    subscribed_types = validated.filter("is_valid").withColumn(
        "message_type", explode("message_types")
    )
    geofences = subscribed_types.select(
        "message_type", "subscription_id", inline("boxes")
    )
    index = grid_index(geofences, _CELLS_PER_DEGREE, "message_type")

    gridded = decode(frames, ["message_type", "mmsi", *_POSITION_COLUMNS]).select(
        "*", *grid_cell(*_POSITION_COLUMNS, _CELLS_PER_DEGREE)
    )
    matching_ids = array_distinct(
        F.filter("boxes", lambda box: in_box(box, *_POSITION_COLUMNS))[
            "subscription_id"
        ]
    )
    coverage = (
        lookup_join(gridded, index, ["message_type", "cell_lat", "cell_lon"], "inner")
        .select("mmsi", explode(matching_ids).alias("subscription_id"))
        .groupBy("subscription_id")
        .agg(F.count("*").alias("frames"), count_distinct("mmsi").alias("vessels"))
    )

    counts = {
        "box_count": size("boxes"),
        "frames": zeroifnull("frames"),
        "vessels": zeroifnull("vessels"),
    }
    return validated.join(coverage, "subscription_id", "left").select(
        "subscription_id",
        "is_valid",
        *(when(col("is_valid"), count).alias(name) for name, count in counts.items()),
    )


def _with_validated_boxes(subscriptions: DataFrame) -> DataFrame:
    """Parse the ``boxes`` string into an array of structs, with null for each invalid box, and add ``is_valid``."""

    def try_parse_box(box_str: Column) -> Column:
        bounds = [
            get(split(box_str, ","), i).try_cast("double")
            for i in range(len(BOX_FIELDS))
        ]
        min_lat, min_lon, max_lat, max_lon = bounds
        is_lat_valid = (min_lat >= -90) & (min_lat < max_lat) & (max_lat <= 90)
        is_lon_valid = (min_lon >= -180) & (min_lon < max_lon) & (max_lon <= 180)
        box = struct(*(bound.alias(name) for name, bound in zip(BOX_FIELDS, bounds)))
        return when(box_str.rlike(BOX_PATTERN) & is_lat_valid & is_lon_valid, box)

    box_strings = F.filter(
        split(coalesce("boxes", lit("")), ";"), lambda box_str: box_str.rlike(r"\S")
    )
    parsed = subscriptions.select(
        "subscription_id",
        transform(box_strings, try_parse_box).alias("boxes"),
        coalesce("message_types", lit(list(DEFAULT_MESSAGE_TYPES))).alias(
            "message_types"
        ),
    )
    return parsed.withColumn(
        "is_valid", (size("boxes") > 0) & forall("boxes", isnotnull)
    )
