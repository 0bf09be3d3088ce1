"""Time arithmetic on ``timestamp_ntz`` values that represent UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert such values through the session time
zone and shift them around daylight-saving transitions. These functions are independent of the time zone.

Event times have whole-second precision, so their functions use integer arithmetic, which is much cheaper.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    timestamp_seconds,
    transform,
    translate,
    unix_date,
    unix_micros,
    unix_timestamp,
)

from wakeline.functions.columns import ColumnOrName, column

MINUTE = 60
HOUR = 3600
DAY = 86400
_MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from event time ``start`` to event time ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", column(end) - column(start), _microsecond())


def epoch_seconds(event_time: ColumnOrName) -> Column:
    """Convert an event time to seconds since the Unix epoch."""
    return unix_timestamp(event_time)


def slot_number(event_time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing an event time, counted from the Unix epoch."""
    return floor(epoch_seconds(event_time) / bucket_seconds)


def slot_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return _epoch() + _microsecond() * (
        column(bucket_index) * (bucket_seconds * _MICROS_PER_SECOND)
    )


def floor_timestamp(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round a timestamp of any precision down to the start of its time bucket."""
    return column(timestamp) - _microsecond() * pmod(
        micros_between(_epoch(), timestamp), lit(bucket_seconds * _MICROS_PER_SECOND)
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return floor_timestamp(timestamp, HOUR)


def to_event_date(event_time: ColumnOrName) -> Column:
    """Return the calendar date of an event time."""
    return date_from_unix_date(slot_number(event_time, DAY).cast("int"))


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(unix_date(start), unix_date(end)),
        lambda epoch_day: date_from_unix_date(epoch_day),
    )


def to_instant(event_time: ColumnOrName) -> Column:
    """Convert an event time to a time-zone-aware ``timestamp``, as required for watermarks."""
    return timestamp_seconds(epoch_seconds(event_time))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + _microsecond() * unix_micros(instant)


def utc_now() -> Column:
    """Return the start time of the query or micro-batch in UTC."""
    return from_instant(current_timestamp())


def format_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return substring(column(timestamp).cast("string"), 1, 16)


def format_hour_label(hour: ColumnOrName) -> Column:
    """Format the start of an hour as ``MM-dd HH:00``."""
    return substring(column(hour).cast("string"), 6, 11)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, preserving fractional seconds."""
    return concat(translate(column(timestamp).cast("string"), " ", "T"), lit("Z"))
