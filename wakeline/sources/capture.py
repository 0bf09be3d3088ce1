"""Readers for a capture: a directory with one Parquet file or subdirectory per input table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.runtime.scratch import scratch_path
from wakeline.sources import schemas
from wakeline.sources.lake import Lake
from wakeline.sources.lookups import Lookups, read_aliases, read_countries
from wakeline.sources.tables import (
    DEFAULT_FORMAT,
    AppendTable,
    stream_log,
    stream_parquet,
)


class Capture:
    """Reads a capture's tables with their declared schemas. Never writes to the capture directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = str(path).rstrip("/")

    def log(self) -> DataFrame:
        """Read the message log records."""
        return self._read("log_records", schemas.LOG_RECORDS)

    def log_stream(self) -> DataFrame:
        """Read the message log records as a stream."""
        return stream_log(self._spark, self._path("log_records"))

    def frames(self) -> DataFrame:
        """Read the raw frames with the bronze schema."""
        return self._read("bronze_frames", schemas.BRONZE_FRAMES)

    def bronze(self) -> AppendTable:
        """Return the raw frames as a streamable table, which reads as empty if it does not exist."""
        return AppendTable(
            self._spark,
            self._path("bronze_frames"),
            schemas.BRONZE_FRAMES,
            schemas.LOG_POSITION,
        )

    def positions(self) -> DataFrame:
        """Read the decoded position reports that passed the quality checks, including duplicates."""
        return self._read("position_history", schemas.POSITION_HISTORY)

    def position_stream(self) -> DataFrame:
        """Read the position reports as a stream."""
        return stream_parquet(
            self._spark, self._path("position_history"), schemas.POSITION_HISTORY
        )

    def profiles(self) -> DataFrame:
        """Read the decoded ship profile messages, which are neither validated nor deduplicated."""
        return self._read("static_history", schemas.STATIC_HISTORY)

    def countries(self) -> DataFrame:
        """Read the lookup table mapping MID to flag state."""
        return read_countries(self._spark, self._path("mid_countries"))

    def aliases(self) -> DataFrame:
        """Read the lookup table mapping normalized destination text to port."""
        return read_aliases(self._spark, self._path("destination_aliases"))

    def lookups(self) -> Lookups:
        """Read the flag state and destination alias lookup tables."""
        return Lookups(self.countries(), self.aliases())

    def port_zones(self) -> DataFrame:
        """Read the port zone bounding boxes."""
        return self._read("port_zones", schemas.PORT_ZONES)

    def subscriptions(self) -> DataFrame:
        """Read the feed subscriptions with their user-configured watch areas."""
        return self._read("feed_subscriptions", schemas.FEED_SUBSCRIPTIONS)

    def empty_lake(self, gold_format: str = DEFAULT_FORMAT) -> Lake:
        """Return an empty lake in the shared scratch space."""
        return Lake(
            self._spark, scratch_path(self._spark, "lake"), gold_format=gold_format
        )

    def empty_history(self) -> AppendTable:
        """Return an empty table in the shared scratch space, with the same schema as ``positions``."""
        path = scratch_path(self._spark, "history")
        return AppendTable(
            self._spark,
            path,
            schemas.POSITION_HISTORY,
            schemas.REPORT_KEY,
            dated_by="event_time",
        )

    def lake_over_frames(self) -> Lake:
        """Return a new lake that reads this capture's frames in place as its bronze table."""
        return Lake(
            self._spark, scratch_path(self._spark, "lake"), self._path("bronze_frames")
        )

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._path(table))
