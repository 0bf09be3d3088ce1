"""Distances, bounding boxes, grid cells and monitored regions. Angles are in degrees."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    degrees,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

from wakeline.functions.columns import ColumnOrName, column, first_match

NM_PER_DEGREE = 60.0
BOX_FIELDS = ("min_lat", "min_lon", "max_lat", "max_lon")
_DECIMAL_PATTERN = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*"
BOX_PATTERN = rf"^{_DECIMAL_PATTERN}(?:,{_DECIMAL_PATTERN}){{3}}$"


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude rectangle with inclusive bounds."""

    min_lat: float
    min_lon: float
    max_lat: float
    max_lon: float

    def __post_init__(self) -> None:
        if not -90 <= self.min_lat < self.max_lat <= 90:
            raise ValueError(f"latitudes must ascend within -90 to 90: {self}")
        if not -180 <= self.min_lon < self.max_lon <= 180:
            raise ValueError(f"longitudes must ascend within -180 to 180: {self}")

    def contains(self, latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
        """Return whether a position is inside the bounding box."""
        in_lat_range = column(latitude).between(self.min_lat, self.max_lat)
        return in_lat_range & column(longitude).between(self.min_lon, self.max_lon)


def parse_boxes(text: str) -> list[BoundingBox]:
    """Parse semicolon-separated bounding boxes in ``minLat,minLon,maxLat,maxLon`` format."""
    boxes = []
    for box_text in filter(str.strip, text.split(";")):
        if not re.match(BOX_PATTERN, box_text):
            raise ValueError(
                f"a box is four numbers, minLat,minLon,maxLat,maxLon: {box_text!r}"
            )
        boxes.append(BoundingBox(*map(float, box_text.split(","))))
    if not boxes:
        raise ValueError("no box was given")
    return boxes


class Region(NamedTuple):
    """A monitored area. ``short_name`` is used as its column name."""

    short_name: str
    name: str
    box: BoundingBox


# The monitored chokepoints, in dashboard order.
REGIONS = (
    Region("singapore", "Singapore & Malacca", BoundingBox(0.4, 102.8, 2.0, 105.4)),
    Region("rotterdam", "Rotterdam & North Sea", BoundingBox(50.6, 2.0, 52.8, 5.2)),
    Region("houston", "Houston & US Gulf", BoundingBox(26.8, -96.2, 30.4, -92.6)),
    Region("hormuz", "Strait of Hormuz", BoundingBox(24.2, 53.6, 27.8, 58.2)),
)
OPEN_WATER = "Open water / transit"
REGION_NAMES = {region.short_name: region.name for region in REGIONS} | {
    "open_water": OPEN_WATER
}


def lookup_region(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return the name of the monitored region containing a position, defaulting to ``OPEN_WATER``."""
    cases = (
        (region.box.contains(latitude, longitude), region.name) for region in REGIONS
    )
    return first_match(cases, OPEN_WATER)


def in_box(box: Column, latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return whether a position is inside ``box``, a struct column with the fields in ``BOX_FIELDS``."""
    in_lat_range = column(latitude).between(box["min_lat"], box["max_lat"])
    return in_lat_range & column(longitude).between(box["min_lon"], box["max_lon"])


def grid_cell(
    latitude: ColumnOrName, longitude: ColumnOrName, cells_per_degree: float
) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid indices of a position at the given resolution."""
    return [
        floor(column(latitude) * cells_per_degree).try_cast("int").alias("cell_lat"),
        floor(column(longitude) * cells_per_degree).try_cast("int").alias("cell_lon"),
    ]


def distance_nm(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in nautical miles using the haversine formula."""
    sin_half_dlat = sin(radians(column(lat_b) - column(lat_a)) / 2)
    sin_half_dlon = sin(radians(column(lon_b) - column(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return degrees(2 * asin(sqrt(least(haversine, lit(1.0))))) * NM_PER_DEGREE


def unit_vector(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert a position to ``x``, ``y`` and ``z`` coordinates on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return [
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    ]


def box_diagonal_nm(
    min_lat: Column, min_lon: Column, max_lat: Column, max_lon: Column
) -> Column:
    """Compute a bounding box's diagonal in nautical miles, measuring its width at the middle latitude."""
    height = max_lat - min_lat
    width = (max_lon - min_lon) * cos(radians((min_lat + max_lat) / 2))
    return sqrt(height * height + width * width) * NM_PER_DEGREE
