"""Directory layout of the data lake."""

from pyspark.sql import SparkSession

from wakeline.sources import schemas
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY
from wakeline.sources.tables import (
    DEFAULT_FORMAT,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)


class Lake:
    """The bronze, silver, gold and live tables under one root directory.

    ``bronze_path`` points to an external bronze table that is read in place. ``gold_format`` is the
    output format of the gold tables and can be any installed Spark data source.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bronze_path: str | None = None,
        gold_format: str = DEFAULT_FORMAT,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

        bronze_path = bronze_path or self.path("bronze/frames")
        self.bronze = AppendTable(
            spark, bronze_path, schemas.BRONZE_FRAMES, LOG_POSITION
        )

        self.positions = AppendTable(
            spark,
            self.path("silver/positions"),
            schemas.POSITIONS,
            REPORT_KEY,
            dated_by="event_time",
        )
        self.quarantine = AppendTable(
            spark, self.path("silver/quarantine"), schemas.QUARANTINE, LOG_POSITION
        )
        self.ship_static = AppendTable(
            spark, self.path("silver/ship_static"), schemas.SHIP_STATIC, LOG_POSITION
        )

        self.dark_events = SnapshotTable(
            spark, self.path("gold/dark_events"), gold_format
        )
        self.tanker_flow = SnapshotTable(
            spark, self.path("gold/tanker_flow"), gold_format
        )
        self.floating_storage = SnapshotTable(
            spark, self.path("gold/floating_storage"), gold_format
        )
        self.flow_sketches = SnapshotTable(
            spark, self.path("gold/flow_sketches"), gold_format
        )
        self.port_calls = SnapshotTable(
            spark, self.path("gold/port_calls"), gold_format
        )
        self.loitering_episodes = SnapshotTable(
            spark, self.path("gold/loitering_episodes"), gold_format
        )
        self.watchlist = SnapshotTable(spark, self.path("gold/watchlist"), gold_format)

        self.vessel_state = KeyedTable(
            spark, self.path("live/vessel_state"), schemas.VESSEL_STATE, ["mmsi"]
        )
        self.fleet_state = KeyedTable(
            spark, self.path("live/fleet_state"), schemas.FLEET_STATE, ["mmsi"]
        )
        self.feed_quality = KeyedTable(
            spark,
            self.path("live/feed_quality"),
            schemas.FEED_QUALITY,
            ["window_start"],
        )
        self.live_flow = KeyedTable(
            spark, self.path("live/tanker_flow"), schemas.HOURLY_FLOW, ["hour"]
        )
        self.hourly_presence = AppendTable(
            spark,
            self.path("live/hourly_presence"),
            schemas.HOURLY_PRESENCE,
            ["mmsi", "hour"],
            dated_by="hour",
        )

        self.refreshes = AppendTable(
            spark, self.path("ledger/refreshes"), schemas.REFRESHES, ["run_no"]
        )
        self.metrics_path = self.path("metrics.json")

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root}/{relative_path}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")
