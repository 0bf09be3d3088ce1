"""Export metrics from every lake layer to the single JSON file that feeds the dashboard.

Each field of the document is a scalar subquery over one table. Sections are computed concurrently.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from wakeline.analytics import audits, dark, dashboard, fleet, tankers
from wakeline.functions.clock import format_iso_timestamp, utc_now
from wakeline.functions.geo import REGION_NAMES
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.files import Location
from wakeline.runtime.scratch import materialize
from wakeline.sources.lake import Lake
from wakeline.sources.lookups import Lookups

_MAX_REASONS = 10
_MAX_CLASSES = 12
_SUMMARY_SCHEMA = """
    layers struct<bronze: bigint, silver_positions: bigint, silver_quarantine: bigint,
                  silver_ship_static: bigint, gold_dark_events: bigint>,
    quarantine_rate double,
    commodity struct<distinct_tankers: bigint, floating_storage_candidates: bigint>,
    freshness struct<latest_event_time: string>"""


def export_metrics(lake: Lake, lookups: Lookups) -> DataFrame:
    """Overwrite the lake's metrics file and return the result of ``read_metrics``.

    Every array in the document has a fixed limit, so the file size does not grow with the lake.
    """
    profiles = lake.ship_static.read()

    def build_fleet_section() -> list[Column]:
        current_profiles = materialize(fleet.get_current_profiles(profiles))
        return [
            *_class_metrics(current_profiles),
            *_fleet_metrics(
                materialize(
                    fleet.build_fleet_snapshot(
                        lake.positions.read(), current_profiles, lookups
                    )
                )
            ),
        ]

    def collect_section(columns: list[Column]) -> dict:
        json_col = to_json(struct(*columns), {"ignoreNullFields": "false"})
        return json.loads(lake.spark.sql("SELECT 1").select(json_col).first()[0])

    sections = run_concurrently(
        lake.spark,
        lambda: collect_section(_health_metrics(lake)),
        lambda: collect_section(_dark_event_metrics(lake.dark_events.read())),
        lambda: collect_section([_commodity_metrics(lake).alias("commodity")]),
        lambda: collect_section(
            [
                _as_bars(
                    dashboard.top_destinations(profiles, lookups.aliases),
                    "top_destinations",
                )
            ]
        ),
        lambda: collect_section(build_fleet_section()),
    )
    document = {name: value for section in sections for name, value in section.items()}
    Location(lake.spark, lake.metrics_path).write_text(json.dumps(document))
    return read_metrics(lake)


def read_metrics(lake: Lake) -> DataFrame:
    """Read the metrics file as one row of summary metrics, with the raw JSON in ``document``."""
    tanker_count_fields = ("distinct_tankers", "floating_storage_candidates")
    parsed = lake.spark.read.text(lake.metrics_path).select(
        "value", from_json("value", _SUMMARY_SCHEMA).alias("metrics")
    )
    return parsed.select(
        "metrics.layers.*",
        "metrics.quarantine_rate",
        *(
            zeroifnull(f"metrics.commodity.{name}").alias(name)
            for name in tanker_count_fields
        ),
        col("metrics.freshness.latest_event_time")
        .cast("timestamp_ntz")
        .alias("latest_event_time"),
        col("value").alias("document"),
    )


def _health_metrics(lake: Lake) -> list[Column]:
    bronze = lake.bronze.read()
    positions = lake.positions.read()
    events = lake.dark_events.read()
    quarantine = lake.quarantine.read()
    tables = {
        "bronze": bronze,
        "silver_positions": positions,
        "silver_quarantine": quarantine,
        "silver_ship_static": lake.ship_static.read(),
        "gold_dark_events": events,
    }
    row_counts = {
        name: table.agg(count("*")).scalar() for name, table in tables.items()
    }
    latest_timestamps = {
        "latest_event_time": positions.agg(F.max("event_time")),
        "latest_bronze_ingest": bronze.agg(F.max("bronze_ingest_ts")),
        "latest_silver_processed": positions.agg(F.max("silver_processed_ts")),
        "latest_gold_computed": events.agg(F.max("gold_computed_ts")),
    }
    reasons = audits.quarantine_reasons(quarantine).filter(
        col("row_rank") <= _MAX_REASONS
    )
    return [
        format_iso_timestamp(utc_now()).alias("generated_at"),
        struct(
            *(row_count.alias(name) for name, row_count in row_counts.items())
        ).alias("layers"),
        struct(
            *(
                format_iso_timestamp(df.scalar()).alias(name)
                for name, df in latest_timestamps.items()
            )
        ).alias("freshness"),
        audits.quarantine_rate(
            row_counts["silver_positions"], row_counts["silver_quarantine"]
        ).alias("quarantine_rate"),
        _as_list(reasons.withColumnRenamed("reports", "count"), "quarantine_reasons"),
    ]


def _dark_event_metrics(events: DataFrame) -> list[Column]:
    return [
        _as_object(
            dark.summarize(events).withColumnRenamed("dark_events", "count")
        ).alias("dark_events"),
        _as_list(dark.get_top_dark_events(events), "top_dark_events"),
    ]


def _commodity_metrics(lake: Lake) -> Column:
    """Return the tanker indicators, or an empty struct if either tanker table does not exist yet."""
    if not (lake.tanker_flow.exists() and lake.floating_storage.exists()):
        return struct()
    flow = lake.tanker_flow.read()
    storage = lake.floating_storage.read()
    indicators = _as_object(tankers.compute_indicators(flow, storage))
    return struct(
        indicators["tankers_with_positions"].alias("distinct_tankers"),
        indicators["floating_storage_candidates"].alias("floating_storage_candidates"),
        zeroifnull(indicators["avg_tanker_share"]).alias("avg_tanker_share"),
        _as_list(
            tankers.get_recent_flow(flow).withColumnRenamed("hour_label", "hour"),
            "flow",
        ),
        _as_list(tankers.get_top_storage_candidates(storage), "floating_storage_top"),
    )


def _class_metrics(vessels: DataFrame) -> list[Column]:
    return [
        _as_bars(
            dashboard.build_bar_chart_data(vessels, "category", _MAX_CLASSES),
            "vessel_categories",
        ),
        _as_bars(
            dashboard.build_bar_chart_data(vessels, "product", _MAX_CLASSES),
            "cargo_products",
        ),
    ]


def _fleet_metrics(vessels: DataFrame) -> list[Column]:
    by_region = struct(
        *(col(short_name).alias(name) for short_name, name in REGION_NAMES.items())
    ).alias("regions")
    locations = dashboard.pivot_products_by_region(vessels).select(
        "row_rank", "product", by_region, "total"
    )
    overspeed_count = (
        dashboard.count_overspeed_vessels(vessels).scalar().alias("overspeed_count")
    )
    return [
        _as_bars(dashboard.top_flags(vessels), "top_flags"),
        lit(list(REGION_NAMES.values())).alias("region_order"),
        _as_list(dashboard.region_congestion(vessels), "regions", order="region_order"),
        _as_list(
            locations.filter(col("row_rank") <= _MAX_CLASSES), "product_locations"
        ),
        struct(
            overspeed_count,
            _as_list(dashboard.get_top_overspeed_vessels(vessels), "overspeed_sample"),
        ).alias("anomalies"),
        _as_list(dashboard.build_live_map(vessels), "vessel_positions"),
    ]


def _as_object(summary: DataFrame) -> Column:
    return summary.select(struct("*")).scalar()


def _as_bars(chart_data: DataFrame, name: str) -> Column:
    return _as_list(chart_data.withColumnRenamed("vessels", "count"), name)


def _as_list(df: DataFrame, name: str, order: str = "row_rank") -> Column:
    """Aggregate a DataFrame of bounded size into an array of structs sorted by ``order``."""
    entry = struct(order, struct(*df.drop(order).columns).alias("entry"))
    return df.agg(sort_array(collect_list(entry))["entry"]).scalar().alias(name)
