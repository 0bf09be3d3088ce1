"""Classify vessels as tanker, cargo or other from their movement features."""

from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from wakeline.analytics.profiles import get_latest_profiles
from wakeline.analytics.tracks import deduplicate_reports
from wakeline.functions.clock import seconds_between
from wakeline.functions.columns import first_match
from wakeline.functions.vessels import IDLE_BELOW_KNOTS, is_cargo_type, is_tanker_type
from wakeline.operators.picking import union_by_name
from wakeline.runtime.concurrency import run_concurrently
from wakeline.runtime.scratch import materialize

CLASSES = ("tanker", "cargo", "other")

# AIS navigational statuses: under way, at anchor, moored, fishing, undefined.
_STATUSES = (0, 1, 5, 7, 15)
_NO_HEADING = 511
_CRUISING_KNOTS = (3, 60)
_MISSING_VALUE = -1.0


def predict_classes(
    positions: DataFrame, profiles: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return each vessel's ``declared_class``, if any, and its movement-based ``predicted_class``.

    Vessels are hashed into folds, and each fold is scored by a random forest trained on the other folds.
    A vessel's own label never leaks into its prediction, so a mismatch between the two is meaningful.
    """
    ship_type = col("ship_type")
    declared_class = first_match(
        zip(
            (is_tanker_type(ship_type), is_cargo_type(ship_type), ship_type > 0),
            CLASSES,
        )
    )
    labels = get_latest_profiles(profiles, "ship_type").select(
        "mmsi", declared_class.alias("declared_class")
    )
    vessels = materialize(
        movement_features(positions)
        .join(labels, "mmsi", "left")
        .withColumn("fold", pmod(xxhash64("mmsi"), lit(num_folds)))
        .sortWithinPartitions("mmsi")
    )
    return union_by_name(
        *run_concurrently(
            positions.sparkSession,
            *(partial(_predict_fold, vessels, fold) for fold in range(num_folds))
        )
    )


def movement_features(positions: DataFrame) -> DataFrame:
    """Build a ``features`` array per vessel from speed, status, heading availability, latitude spread and report interval."""
    sog = col("sog")
    cruising_sog = when(sog.between(*_CRUISING_KNOTS), sog)

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("int"))

    features = [
        avg(cruising_sog),
        F.max(cruising_sog),
        try_divide(stddev_pop(cruising_sog), avg(cruising_sog)),
        fraction_where(sog < IDLE_BELOW_KNOTS),
        fraction_where(sog.between(IDLE_BELOW_KNOTS, _CRUISING_KNOTS[0])),
        *(fraction_where(col("nav_status") == status) for status in _STATUSES),
        fraction_where(col("true_heading") == _NO_HEADING),
        stddev_pop("latitude"),
        seconds_between(F.min("event_time"), F.max("event_time")) / count("*"),
    ]
    imputed_features = (
        coalesce(F.round(feature, 6), lit(_MISSING_VALUE)) for feature in features
    )
    reports = deduplicate_reports(
        positions, "latitude", "sog", "true_heading", "nav_status"
    )
    return reports.groupBy("mmsi").agg(array(*imputed_features).alias("features"))


def _predict_fold(vessels: DataFrame, fold: int) -> DataFrame:
    classes = lit(list(CLASSES))
    vessels = vessels.withColumn("features", array_to_vector(col("features")))
    holdout_df = vessels.filter(col("fold") == fold)
    train_df = vessels.filter(col("fold") != fold).dropna(subset="declared_class")
    if train_df.isEmpty():
        predicted_class = lit(CLASSES[-1])
    else:
        labelled_df = train_df.withColumn(
            "label", array_position(classes, col("declared_class")) - 1
        )
        holdout_df = (
            RandomForestClassifier(numTrees=30, maxDepth=6, seed=1)
            .fit(labelled_df)
            .transform(holdout_df)
        )
        predicted_class = classes[col("prediction").cast("int")]
    return holdout_df.select(
        "mmsi", "declared_class", predicted_class.alias("predicted_class")
    )
