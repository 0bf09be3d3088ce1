"""Dashboard panel queries. ``fleet`` and ``vessels`` come from ``analytics.fleet`` and have one row per vessel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from wakeline.analytics.enrichment import with_destination
from wakeline.functions.columns import exact_mean, first_match, percent, round_half_up
from wakeline.functions.geo import OPEN_WATER, REGION_NAMES
from wakeline.functions.vessels import (
    IDLE_BELOW_KNOTS,
    SOG_NOT_AVAILABLE,
    TANKER_CATEGORY,
)
from wakeline.operators.picking import (
    explode_with_rank,
    combine_summaries,
    union_by_name,
    top_n_array,
    top_n_rows,
)

OVERSPEED_ABOVE_KNOTS = 30

# Exclusive upper bound on a region's mean speed, in knots, for each congestion label.
_CONGESTION_THRESHOLDS = {
    "Congested / anchorage": 3,
    "Mixed transit": 8,
    "Free-flowing": float("inf"),
}


def build_bar_chart_data(
    vessels: DataFrame, label_column: str, limit: int | None = None
) -> DataFrame:
    """Rank ``label_column`` values by vessel count and add each count as a percentage of the largest."""
    counts = vessels.groupBy(label_column).agg(count("*").alias("vessels"))
    pct_of_max = percent("entry.vessels", array_max("top.vessels")).alias("pct_of_max")
    return explode_with_rank(
        top_n_array(counts, limit, ["vessels"], [label_column]), pct_of_max
    )


def top_flags(vessels: DataFrame) -> DataFrame:
    """Return the top ten flag states by vessel count."""
    return build_bar_chart_data(vessels, "flag_country", 10)


def top_destinations(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the top ten destinations by the number of distinct vessels that ever declared them."""
    # Vessels resend the same destination many times, so deduplicate to normalize each value once per vessel.
    raw_destinations = profiles.select("mmsi", "destination_raw").dropna().distinct()
    return build_bar_chart_data(
        with_destination(raw_destinations, aliases)
        .select("destination", "mmsi")
        .dropna()
        .distinct(),
        "destination",
        10,
    )


def build_live_map(fleet: DataFrame, limit: int = 320) -> DataFrame:
    """Return the most recently seen vessels in a fleet snapshot, filling nulls with display defaults."""
    display_columns = (
        "mmsi",
        "lat",
        "lon",
        "sog",
        "cog",
        "flag_country",
        "category",
        "product",
    )
    return (
        top_n_rows(fleet, limit, ["event_time"], ["mmsi"])
        .select(
            "row_rank", *display_columns, col("ship_name").alias("name"), "destination"
        )
        .fillna({"sog": 0.0, "cog": 0, "name": "", "destination": ""})
    )


def region_congestion(fleet: DataFrame) -> DataFrame:
    """Compute idle and moving vessel counts and a congestion label for each monitored region with vessels."""
    is_idle = col("sog") < IDLE_BELOW_KNOTS
    return (
        fleet.filter(col("region") != OPEN_WATER)
        .groupBy("region")
        .agg(
            count("*").alias("vessels"),
            zeroifnull(round_half_up(exact_mean("sog"), 1)).alias("avg_sog"),
            count_if(is_idle).alias("idle"),
            count_if(~is_idle).alias("moving"),
        )
        .select(
            array_position(lit(list(REGION_NAMES.values())), col("region"))
            .cast("int")
            .alias("region_order"),
            "*",
            percent("idle", "vessels").alias("idle_pct"),
            percent("moving", "vessels").alias("moving_pct"),
            first_match(
                (col("avg_sog") < threshold, label)
                for label, threshold in _CONGESTION_THRESHOLDS.items()
            ).alias("reading"),
        )
    )


def pivot_products_by_region(fleet: DataFrame) -> DataFrame:
    """Count vessels by cargo class, with one column per region and a total."""
    region_counts = (
        count_if(col("region") == name).alias(short_name)
        for short_name, name in REGION_NAMES.items()
    )
    pivoted = fleet.groupBy("product").agg(*region_counts, count("*").alias("total"))
    return top_n_rows(pivoted, None, ["total"], ["product"])


def filter_overspeed_vessels(fleet: DataFrame) -> DataFrame:
    """Return the vessels whose latest speed is implausibly high."""
    return fleet.filter(
        (col("sog") > OVERSPEED_ABOVE_KNOTS) & (col("sog") <= SOG_NOT_AVAILABLE)
    )


def get_top_overspeed_vessels(fleet: DataFrame, limit: int = 8) -> DataFrame:
    """Return the fastest vessels from ``filter_overspeed_vessels``. ``fleet`` must include ``flag_country``."""
    ship_name = coalesce("ship_name", lit("")).alias("name")
    top_vessels = top_n_rows(filter_overspeed_vessels(fleet), limit, ["sog"], ["mmsi"])
    return top_vessels.select(
        "row_rank", "mmsi", "flag_country", "category", "sog", ship_name
    )


def count_overspeed_vessels(fleet: DataFrame) -> DataFrame:
    """Return one row with the number of overspeed vessels as ``overspeed_count``."""
    return filter_overspeed_vessels(fleet).agg(count("*").alias("overspeed_count"))


def operational_brief(
    fleet: DataFrame,
    categories: DataFrame,
    destinations: DataFrame,
    dark_events: DataFrame,
    storage: DataFrame,
) -> DataFrame:
    """Return one row with the busiest region, top vessel category, top destinations and anomaly counts."""
    busiest_region = (
        region_congestion(fleet).orderBy(desc("vessels"), "region_order").limit(1)
    )
    is_tanker = col("category") == TANKER_CATEGORY
    return combine_summaries(
        busiest_region.select("region", "vessels", "avg_sog").toDF(
            "busiest_region", "region_vessels", "region_avg_sog"
        ),
        categories.agg(
            _value_at_rank(1, "category").alias("leading_category"),
            _value_at_rank(1, "vessels").alias("category_vessels"),
            zeroifnull(F.max(when(is_tanker, col("vessels")))).alias("tanker_vessels"),
        ),
        destinations.agg(
            _value_at_rank(1, "destination").alias("top_destination"),
            _value_at_rank(1, "vessels").alias("destination_vessels"),
            _value_at_rank(2, "destination").alias("second_destination"),
        ),
        dark_events.agg(count("*").alias("dark_events")),
        storage.agg(count_if("is_floating_storage").alias("storage_candidates")),
        count_overspeed_vessels(fleet),
    )


def anomaly_triage(
    dark_events: DataFrame, storage: DataFrame, fleet: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return counts for the four anomaly types, ranked from most to least severe."""
    findings = (
        ("HIGH", "Dark-vessel events", dark_events),
        (
            "WATCH",
            "Idle tankers (floating storage)",
            storage.filter("is_floating_storage"),
        ),
        ("WATCH", "Over-speed outliers", filter_overspeed_vessels(fleet)),
        ("INFO", "Quarantined bad records", rejected),
    )
    totals = (
        df.agg(lit(rank), lit(severity), lit(label), count("*"))
        for rank, (severity, label, df) in enumerate(findings, start=1)
    )
    return union_by_name(
        *(total.toDF("row_rank", "severity", "label", "findings") for total in totals)
    )


def _value_at_rank(rank: int, column_name: str) -> Column:
    return F.max(when(col("row_rank") == rank, col(column_name)))
