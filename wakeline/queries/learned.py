"""Queries that train and apply models on vessel tracks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.models.anomaly import score_vessel_days
from wakeline.models.arrival import predict_arrivals
from wakeline.models.behaviour import cluster_vessels
from wakeline.models.vessel_class import predict_classes
from wakeline.sources.capture import Capture


def vessel_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vessel as tanker, cargo or other from movement features, regardless of its declared type.

    Returns one row per vessel with a position. To prevent leakage, each prediction comes from a model trained
    without that vessel's label.
    """
    capture = Capture(spark, data_dir)
    return predict_classes(capture.positions(), capture.profiles())


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vessels into five movement types, from moored to fast transit.

    Returns one row per vessel with a reported speed, including the three clustering features.
    """
    return cluster_vessels(Capture(spark, data_dir).positions())


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baseline routes and speeds for each vessel class and compute an anomaly score for each vessel-day.

    Returns one row per vessel and day. Scores start at 0 and increase by 2.3 for each tenfold decrease in
    likelihood within the vessel's peer group.
    """
    capture = Capture(spark, data_dir)
    return score_vessel_days(capture.positions(), capture.profiles())


def arrival_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past voyages to predict each vessel's remaining time to its destination port.

    Returns one row per report during a voyage, with the actual and predicted seconds remaining. To prevent
    leakage, each prediction comes from a model trained without that vessel's voyages.
    """
    capture = Capture(spark, data_dir)
    return predict_arrivals(capture.positions(), capture.port_zones())
