"""Incrementally maintained results over consecutive reports, which stay exact when batches arrive out of order.

Reports can arrive arbitrarily late, so no watermark could bound the streaming state. State is
persisted in tables instead. Updates are idempotent: reapplying a batch does not change the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, posexplode, struct

from wakeline.analytics import dark, tracks
from wakeline.functions.clock import to_event_date, seconds_between
from wakeline.operators.joins import lookup_join, materialize_unless_small
from wakeline.operators.picking import union_by_name
from wakeline.runtime.scratch import materialize
from wakeline.settings import DEFAULT_DARK_RULE, DarkRule
from wakeline.sources.lake import Lake
from wakeline.sources.schemas import LOG_POSITION, REPORT_KEY
from wakeline.sources.tables import AppendTable, KeyedTable

_GAP_SCHEMA = "mmsi bigint, dark_start timestamp_ntz, dark_end timestamp_ntz"
_SIGHTING_SCHEMA = "mmsi bigint, event_time timestamp_ntz, kafka_partition int, kafka_offset bigint, region string"
_CROSSING_SCHEMA = "mmsi bigint, crossed_at timestamp_ntz, previous_time timestamp_ntz, from_region string, to_region string"


class DarkGapLedger:
    """Tracks dark gaps across all applied reports. Do not change the rule's threshold for an existing ledger.

    Only a report that falls inside a gap can change the result, so the reports themselves are not stored. The state
    holds the closed gaps, plus the open-ended gaps before each vessel's first report and after its last.
    """

    def __init__(self, lake: Lake, rule: DarkRule = DEFAULT_DARK_RULE) -> None:
        self._silences = KeyedTable(
            lake.spark, lake.path("live/dark_alerts"), _GAP_SCHEMA
        )
        self._rule = rule

    def read(self) -> DataFrame:
        """Return ``mmsi``, ``dark_start``, ``dark_end`` and ``gap_seconds`` for the current closed gaps."""
        return _get_closed_gaps(self._silences.read())

    def apply(self, positions_df: DataFrame) -> DataFrame:
        """Apply a batch atomically. Return the added and removed gaps, with removals flagged as ``withdrawn``."""
        slots_df = dark.aggregate_report_slots(positions_df, self._rule)
        stored_gaps_df = self._silences.read()
        if self._silences.exists():
            slots_df = materialize(slots_df)
            stored_gaps_df = lookup_join(
                stored_gaps_df,
                slots_df.select("mmsi").distinct(),
                ["mmsi"],
                "left_semi",
            )
        changes_df = _compute_changes(
            stored_gaps_df,
            dark.compute_remaining_gaps(stored_gaps_df, slots_df, self._rule),
        )
        return _get_closed_gaps(self._silences.upsert(changes_df))


class CrossingLedger:
    """Tracks region crossings across all applied sightings.

    A late sighting must be compared with the sightings immediately before and after it, so all are stored,
    partitioned by date. A batch reads back only its own dates, plus its vessels' first and last sighting on every
    other date. Crossings are computed over that context with and without the batch, and the difference is applied.
    Spurious crossings caused by omitting the other dates' intermediate sightings appear in both results and cancel out.
    """

    def __init__(self, lake: Lake) -> None:
        spark = lake.spark
        path = lake.path("live/region_crossings")
        self._crossings = KeyedTable(spark, f"{path}/crossings", _CROSSING_SCHEMA)
        self._sightings = AppendTable(
            spark,
            f"{path}/sightings",
            _SIGHTING_SCHEMA,
            REPORT_KEY,
            dated_by="event_time",
        )
        self._day_ends = KeyedTable(
            spark,
            f"{path}/day_ends",
            f"{_SIGHTING_SCHEMA}, day date, side int",
            [*tracks.VESSEL_DAY_KEYS, "side"],
        )

    def read(self) -> DataFrame:
        """Return the current crossings, as defined by ``tracks.region_crossings``."""
        return self._crossings.read()

    def apply(self, sightings_df: DataFrame) -> None:
        """Apply a batch from ``tracks.map_positions_to_regions``. Retry a failed batch before applying any other."""
        with self._sightings.appending(sightings_df) as batch_df:
            if self._day_ends.exists():
                vessels_df = materialize_unless_small(
                    batch_df.select("mmsi").distinct()
                )
                same_days_df = lookup_join(
                    self._sightings.read_days_of(batch_df),
                    vessels_df,
                    ["mmsi"],
                    "left_semi",
                )
                day_endpoints_df = lookup_join(
                    self._day_ends.read(), vessels_df, ["mmsi"], "left_semi"
                )
                context_df = materialize(
                    union_by_name(
                        same_days_df, day_endpoints_df.select(*batch_df.columns)
                    )
                )
                changes_df = _compute_changes(
                    *map(
                        tracks.region_crossings,
                        (context_df, union_by_name(context_df, batch_df)),
                    )
                )
                full_days_df = union_by_name(same_days_df, batch_df)
            else:
                changes_df, full_days_df = tracks.region_crossings(batch_df), batch_df
            # Commit the crossings first: once the context includes any of the batch, a retry would miss some changes.
            self._crossings.upsert(changes_df)
            self._day_ends.upsert(_day_ends(full_days_df))


def _get_closed_gaps(gaps_df: DataFrame) -> DataFrame:
    return gaps_df.withColumn(
        "gap_seconds", seconds_between("dark_start", "dark_end")
    ).dropna(subset="gap_seconds")


def _day_ends(sightings_df: DataFrame) -> DataFrame:
    """Return the first (``side`` 0) and last sighting per vessel-day, breaking ties by lowest partition and offset."""
    sighting = struct("event_time", *LOG_POSITION, "region")
    return (
        sightings_df.groupBy("mmsi", to_event_date("event_time").alias("day"))
        .agg(
            array(
                F.min(sighting), max_by(sighting, struct(*tracks.recency_order()))
            ).alias("ends")
        )
        .select("mmsi", "day", posexplode("ends").alias("side", "sighting"))
        .select("mmsi", "sighting.*", "day", "side")
    )


def _compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, flagging rows found only in ``old_df`` as ``withdrawn``."""
    signed_df = union_by_name(
        old_df.withColumn("sign", lit(-1)), new_df.withColumn("sign", lit(1))
    )
    diff_df = (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    return diff_df.select(*new_df.columns, (col("sign") < 0).alias("withdrawn"))
