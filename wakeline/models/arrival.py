"""Vessel ETA prediction: a dead-reckoning baseline, corrected using other vessels' actual travel times.

The correction factor is the median ratio of actual to baseline time among similar reports. Each report uses the
most specific grouping that has data from enough other vessels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    percentile_approx,
    pmod,
    struct,
    transform,
    when,
)

from wakeline.analytics.ports import join_to_voyages, port_calls
from wakeline.analytics.tracks import VESSEL_DAY_KEYS, build_daily_tracks
from wakeline.functions.clock import HOUR, seconds_between
from wakeline.functions.geo import BOX_FIELDS, distance_nm
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize

_FOLDS = 5
_MIN_VESSELS = 3
_UNDER_WAY_KNOTS = (3.0, 40.0)
_DEFAULT_KNOTS = 12.0
_MIN_SECONDS = 60.0
# Ordered from most to least specific. The last level has only a few groups.
_FALLBACK_GROUP_KEYS = (
    ("pace", "miles_band", "to_port"),
    ("pace", "miles_band"),
    ("pace",),
)


def predict_arrivals(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``to_port``, the actual ``remaining_seconds`` and ``predicted_seconds`` for each report in a voyage.

    Each prediction uses only the destination port and the vessel's reports so far. Vessels are split into folds, and
    each fold's corrections are fitted on all reports from the other folds.
    """
    reports = materialize(_estimate_baseline_eta(positions, zones))
    other_folds = array_except(lit(list(range(_FOLDS))), array("fold"))
    training_ratios = materialize(
        reports.groupBy("mmsi", "fold", *_FALLBACK_GROUP_KEYS[0])
        .agg(
            percentile_approx(col("remaining_seconds") / col("reckoned"), 0.5).alias(
                "ratio"
            )
        )
        .withColumn("fold", explode(other_folds))
    )
    for level, group_keys in enumerate(_FALLBACK_GROUP_KEYS):
        corrections = training_ratios.groupBy("fold", *group_keys).agg(
            percentile_approx("ratio", 0.5).alias(f"ratio_{level}"),
            count_distinct("mmsi").alias("vessels"),
        )
        reliable_corrections = corrections.filter(col("vessels") >= _MIN_VESSELS).drop(
            "vessels"
        )
        reports = lookup_join(reports, reliable_corrections, ["fold", *group_keys])
    ratio = coalesce(
        *(f"ratio_{level}" for level in range(len(_FALLBACK_GROUP_KEYS))), lit(1.0)
    )
    predicted = (col("reckoned") * ratio).alias("predicted_seconds")
    return reports.select(
        "mmsi", "event_time", "to_port", "remaining_seconds", predicted
    )


def _estimate_baseline_eta(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate seconds to port per voyage report from direct distance and the day's running mean cruising speed."""
    under_way_sog = when(col("sog").between(*_UNDER_WAY_KNOTS), col("sog"))
    running_window = Window.partitionBy(*VESSEL_DAY_KEYS).orderBy("event_time")
    tracks = build_daily_tracks(positions, "latitude", "longitude", "sog")
    tracks = tracks.withColumn("cruising", avg(under_way_sog).over(running_window))
    reports = join_to_voyages(tracks, port_calls(positions, zones)).filter(
        "event_time < arrived_at"
    )

    port_boxes = zones.groupBy(col("port_name").alias("to_port")).agg(
        collect_set(struct(*BOX_FIELDS)).alias("boxes")
    )
    reports = lookup_join(reports, port_boxes, ["to_port"], hand_kept=True)
    miles = col("miles")
    knots = coalesce("cruising", lit(_DEFAULT_KNOTS))
    speed_category = when(under_way_sog.isNotNull(), "under way").when(
        col("sog") < _UNDER_WAY_KNOTS[0], "slow"
    )
    return reports.withColumn(
        "miles", array_min(transform("boxes", _distance_to_box_nm))
    ).select(
        "mmsi",
        "event_time",
        "to_port",
        seconds_between("event_time", "arrived_at").alias("remaining_seconds"),
        (nanvl(miles / knots, lit(0.0)) * HOUR + _MIN_SECONDS).alias("reckoned"),
        coalesce(speed_category, lit("unknown")).alias("pace"),
        floor(log2(1 + miles)).alias("miles_band"),
        pmod(F.hash("mmsi"), lit(_FOLDS)).alias("fold"),
    )


def _distance_to_box_nm(box: Column) -> Column:
    clamped_lat = least(greatest("latitude", box.min_lat), box.max_lat)
    center_lon = (box.min_lon + box.max_lon) / 2
    unwrapped_lon = (
        center_lon + pmod(col("longitude") - center_lon + 180, lit(360.0)) - 180
    )
    return distance_nm(
        "latitude",
        "longitude",
        clamped_lat,
        least(greatest(unwrapped_lon, box.min_lon), box.max_lon),
    )
