"""Builders for small test inputs. All vessels, names and messages are synthetic."""

import itertools
import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources import schemas
from wakeline.sources.lookups import Lookups

START_TIME = datetime(2025, 3, 8)
DEFAULT_MMSI = 244000001

_offset_counter = itertools.count(1_000_000)


def time_at(seconds=0, **more):
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(seconds=seconds, **more)


def report(mmsi, seconds, latitude=10.0, longitude=20.0, sog=5.0, **more):
    """Build a decoded position report with a unique Kafka offset."""
    position = {"latitude": latitude, "longitude": longitude, "sog": sog}
    return {
        "mmsi": mmsi,
        "event_time": time_at(seconds),
        **position,
        **_make_lineage_fields(),
        **more,
    }


def make_profile(mmsi, seconds=0, **more):
    """Build a decoded ship profile with a unique Kafka offset."""
    return {
        "mmsi": mmsi,
        "event_time": None if seconds is None else time_at(seconds),
        **_make_lineage_fields(),
        **more,
    }


def make_position_json(mmsi, seconds, latitude=10.0, longitude=20.0, sog=5.0, **more):
    """Build the JSON payload of a position frame."""
    body = {"Latitude": latitude, "Longitude": longitude, "Sog": sog, **more}
    return _make_frame_json(
        "PositionReport", body, mmsi, seconds, latitude=latitude, longitude=longitude
    )


def make_profile_json(mmsi, seconds, **body):
    """Build the JSON payload of a ship profile frame."""
    return _make_frame_json(
        "ShipStaticData", body, mmsi, seconds, latitude=1.2, longitude=103.8
    )


def frame(payload, **more):
    """Build a bronze row with a unique Kafka offset."""
    return {
        "raw_payload": payload,
        "topic": "frames",
        "kafka_timestamp": START_TIME,
        **_make_lineage_fields(),
        **more,
    }


def record(payload, **more):
    """Build a log record with a unique Kafka offset."""
    return {
        **frame(payload),
        "msg_value": None if payload is None else payload.encode(),
        **more,
    }


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Dicts may omit columns."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def positions(spark, rows):
    return create_dataframe(spark, schemas.POSITION_HISTORY, rows)


def profiles(spark, rows):
    return create_dataframe(spark, schemas.STATIC_HISTORY, rows)


def frames(spark, payloads):
    return create_dataframe(spark, schemas.BRONZE_FRAMES, map(frame, payloads))


def lookups(spark):
    countries = create_dataframe(
        spark, schemas.MID_COUNTRIES, [("244", "Lowland"), ("563", "Lion Isle")]
    )
    return Lookups(
        countries,
        create_dataframe(spark, schemas.DESTINATION_ALIASES, [("NL RTM", "ROTTERDAM")]),
    )


def append_parquet_file(table_dir, schema, rows):
    """Write the rows to a new Parquet file in ``table_dir``."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema, rows), Path(table_dir) / f"{uuid.uuid4().hex}.parquet"
    )


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def _make_lineage_fields():
    timestamps = {"bronze_ingest_ts": START_TIME, "silver_processed_ts": START_TIME}
    return {"kafka_partition": 0, "kafka_offset": next(_offset_counter), **timestamps}


def _make_frame_json(message_type, body, mmsi, seconds, **coordinates):
    time_utc = (
        None if seconds is None else f"{time_at(seconds).isoformat(' ')}.25 +0000 UTC"
    )
    metadata = {
        "MMSI": mmsi,
        "ShipName": "TEST SHIP  ",
        "time_utc": time_utc,
        **coordinates,
    }
    return json.dumps(
        {
            "MessageType": message_type,
            "MetaData": metadata,
            "Message": {message_type: body},
        }
    )
