"""Data quality checks for decoded position reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.functions.columns import first_match
from wakeline.functions.vessels import SOG_NOT_AVAILABLE, is_ship

VALIDATED_FIELDS = ("mmsi", "event_time", "latitude", "longitude", "sog")


def rejection_reason() -> Column:
    """Return the code of the first failed check on ``VALIDATED_FIELDS``, or null if all checks pass."""
    mmsi, event_time, latitude, longitude, sog = map(col, VALIDATED_FIELDS)
    checks = {
        "INVALID_MMSI": is_ship(mmsi),
        "BAD_EVENT_TIME": event_time.isNotNull(),
        "BAD_LAT": F.abs(latitude) <= 90,
        "BAD_LON": F.abs(longitude) <= 180,
        "NULL_ISLAND": (latitude != 0) | (longitude != 0),
        "IMPLAUSIBLE_SOG": sog.isNull() | sog.between(0, SOG_NOT_AVAILABLE),
    }
    return first_match(
        (~is_valid.eqNullSafe(True), code) for code, is_valid in checks.items()
    )
