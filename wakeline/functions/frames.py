"""The JSON frame schema, and parsing expressions that never fail on malformed input."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode_outer,
    from_json,
    regexp_extract,
    try_parse_json,
)

from wakeline.functions.columns import ColumnOrName

POSITION_REPORT = "PositionReport"
SHIP_PROFILE = "ShipStaticData"
DEFAULT_MESSAGE_TYPES = (POSITION_REPORT, SHIP_PROFILE)


class JsonField(NamedTuple):
    """The JSON path and SQL type of a field in a frame."""

    path: str
    type: str


# The feed's JSON fields, keyed by column name.
FRAME_FIELDS = {
    "message_type": JsonField("MessageType", "string"),
    "mmsi": JsonField("MetaData.MMSI", "bigint"),
    "ship_name": JsonField("MetaData.ShipName", "string"),
    "station_latitude": JsonField("MetaData.latitude", "double"),
    "station_longitude": JsonField("MetaData.longitude", "double"),
    "event_time": JsonField("MetaData.time_utc", "string"),
    "latitude": JsonField("Message.PositionReport.Latitude", "double"),
    "longitude": JsonField("Message.PositionReport.Longitude", "double"),
    "sog": JsonField("Message.PositionReport.Sog", "double"),
    "cog": JsonField("Message.PositionReport.Cog", "double"),
    "true_heading": JsonField("Message.PositionReport.TrueHeading", "int"),
    "nav_status": JsonField("Message.PositionReport.NavigationalStatus", "int"),
    "static_name": JsonField("Message.ShipStaticData.Name", "string"),
    "destination_raw": JsonField("Message.ShipStaticData.Destination", "string"),
    "ship_type": JsonField("Message.ShipStaticData.Type", "int"),
    "imo": JsonField("Message.ShipStaticData.ImoNumber", "bigint"),
    "max_draught": JsonField("Message.ShipStaticData.MaximumStaticDraught", "double"),
}

_CORRUPT_RECORD_FIELD = JsonField("_fault", "string")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.path,
}


def parse_frame(payload: ColumnOrName, fields: Iterable[JsonField]) -> Column:
    """Return a generator column that yields exactly one struct of ``fields``, or null if the payload is invalid JSON.

    ``from_json`` keeps the other fields when one has a type mismatch, as intended, but can also return partial
    results for truncated JSON. The few payloads it marks as corrupt therefore get an extra syntax check.

    Spark does not push filters below a generator, so each payload is parsed once regardless of how many
    downstream predicates reference its fields.
    """
    parsed = from_json(
        payload,
        _build_struct_ddl([*fields, _CORRUPT_RECORD_FIELD]),
        _STRICT_JSON_OPTIONS,
    )

    def is_valid_json(frame: Column) -> Column:
        return (
            frame[_CORRUPT_RECORD_FIELD.path].isNull()
            | try_parse_json(frame[_CORRUPT_RECORD_FIELD.path]).isNotNull()
        )

    return explode_outer(F.filter(array(parsed), is_valid_json))


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse the first 19 characters of a frame's timestamp string, returning null if invalid."""
    return _extract_timestamp(text, r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)")


def parse_receiver_time(text: ColumnOrName) -> Column:
    """Parse a receiver's ISO 8601 UTC timestamp, such as ``2025-03-10T05:50:07.312108+00:00``, or return null."""
    return _extract_timestamp(
        text, r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:\+00:00|Z)$"
    )


def _extract_timestamp(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def _build_struct_ddl(fields: list[JsonField]) -> str:
    """Build a nested DDL schema containing only ``fields``, so that the parser skips all others."""
    field_types, nested_fields = {}, {}
    for field in fields:
        name, _, subpath = field.path.partition(".")
        if subpath:
            nested_fields.setdefault(name, []).append(JsonField(subpath, field.type))
        else:
            field_types[name] = field.type
    field_types |= {
        name: _build_struct_ddl(children) for name, children in nested_fields.items()
    }
    return (
        "struct<"
        + ", ".join(f"{name}: {type_}" for name, type_ in field_types.items())
        + ">"
    )
