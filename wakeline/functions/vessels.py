"""Column expressions for interpreting AIS vessel fields: MMSI, ship type and speed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, when

from wakeline.functions.columns import ColumnOrName, column, first_match

SOG_NOT_AVAILABLE = 102.3
IDLE_BELOW_KNOTS = 0.5

TANKER_CATEGORY = "Tanker (oil · gas · chemical)"
UNKNOWN_CATEGORY = "Unknown / other"
NON_CARGO = "Non-cargo (service · fishing · other)"

# Vessel class by AIS ship-type code.
CATEGORY_CODES = {
    TANKER_CATEGORY: range(80, 90),
    "Cargo (container · bulk)": range(70, 80),
    "Passenger": range(60, 70),
    "High-speed craft": range(40, 50),
    "Fishing": (30,),
    "Tug & tow": (31, 32, 52),
    "Service / port craft": (33, 34, 35, 50, 51, 53, 54, 55, 56, 57, 58),
    "Pleasure / sailing": (36, 37),
}

# Likely cargo by AIS ship-type code, whose second digit is a hazard class. Code 0 means not available.
PRODUCT_CODES = {
    "Crude oil & petroleum products": (80, 85, 86, 87, 88, 89),
    "Chemicals & hazardous liquids": (81, 82, 83, 84),
    "Containers & general cargo": (70, 75, 76, 77, 78, 79),
    "Hazardous dry cargo": (71, 72, 73, 74),
    "Passengers (no freight)": range(60, 70),
    "Unspecified cargo": (0,),
}


def is_ship(mmsi: ColumnOrName) -> Column:
    """Return whether an MMSI identifies a ship rather than a shore station, aircraft or buoy."""
    return column(mmsi).between(200_000_000, 799_999_999)


def mmsi_prefix(mmsi: ColumnOrName) -> Column:
    """Return the first three digits of an MMSI, or null if it is not nine digits long."""
    mmsi_col = column(mmsi)
    return when(
        mmsi_col.between(100_000_000, 999_999_999),
        floor(mmsi_col / 1_000_000).cast("string"),
    )


def ship_mid(mmsi: ColumnOrName) -> Column:
    """Return the Maritime Identification Digits of a ship's flag state, or null for other stations."""
    return when(is_ship(mmsi), mmsi_prefix(mmsi))


def is_tanker_type(ship_type: ColumnOrName) -> Column:
    """Return whether a ship-type code identifies a tanker."""
    return column(ship_type).between(80, 89)


def is_cargo_type(ship_type: ColumnOrName) -> Column:
    """Return whether a ship-type code identifies a dry-cargo ship."""
    return column(ship_type).between(70, 79)


def classify_vessel(ship_type: ColumnOrName) -> Column:
    """Map a ship-type code to its vessel class. The result is never null."""
    return _map_ship_type(ship_type, CATEGORY_CODES, UNKNOWN_CATEGORY)


def classify_product(ship_type: ColumnOrName) -> Column:
    """Infer the cargo class from a ship-type code. The result is never null."""
    return _map_ship_type(ship_type, PRODUCT_CODES, NON_CARGO)


def measured_speed(sog: ColumnOrName) -> Column:
    """Return the speed in knots, or null if it was reported as not available."""
    return when(column(sog) < SOG_NOT_AVAILABLE, column(sog))


def _map_ship_type(
    ship_type: ColumnOrName, codes_by_label: Mapping[str, Sequence[int]], default: str
) -> Column:
    code = coalesce(column(ship_type), lit(0))

    def matches_any(codes: Sequence[int]) -> Column:
        return (
            code.between(codes[0], codes[-1])
            if isinstance(codes, range)
            else code.isin(*codes)
        )

    return first_match(
        ((matches_any(codes), label) for label, codes in codes_by_label.items()),
        default,
    )
