"""Tests for the ML queries: held-out accuracy, cluster quality, injected anomalies and degenerate inputs."""

import math
import random
from bisect import bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests.building import positions, make_profile, profiles, report, values
from tests.comparing import assert_same_rows, run_sql
from wakeline.models.anomaly import score_vessel_days
from wakeline.models.behaviour import cluster_vessels
from wakeline.models.vessel_class import CLASSES, predict_classes
from wakeline.queries import fleet, learned, sql


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_exceeds_majority_class_baseline(spark, data_root, sample):
    vessels = learned.vessel_class_model(spark, str(data_root / sample)).collect()
    labelled = [vessel for vessel in vessels if vessel.declared_class]
    correct_count = sum(
        vessel.declared_class == vessel.predicted_class for vessel in labelled
    )
    majority_count = max(Counter(vessel.declared_class for vessel in labelled).values())
    assert {vessel.predicted_class for vessel in vessels} == set(CLASSES)
    assert (correct_count - majority_count) / len(labelled) >= 0.1


def test_unlabelled_vessels_are_classified_by_speed(spark):
    rng = random.Random(5)
    speeds = (12.0, 18.0, 6.0)
    ship_types = (84, 70, 30)
    rows = [
        report(mmsi, time, sog=speeds[mmsi % 3] + rng.random())
        for mmsi in range(90)
        for time in range(5)
    ]
    rows += [
        report(mmsi, 9, sog=rng.choice([None, 102.3])) for mmsi in range(90)
    ] + rows[:50]
    labelled_profiles = [
        make_profile(mmsi, ship_type=ship_types[mmsi % 3]) for mmsi in range(1, 90)
    ]
    invalid_updates = [
        make_profile(mmsi, 1, ship_type=code)
        for mmsi, code in [(1, 0), (2, None), (3, -1), (None, 80)]
    ]
    predictions_df = predict_classes(
        positions(spark, rows), profiles(spark, labelled_profiles + invalid_updates)
    )
    vessels = values(predictions_df, "mmsi", "declared_class", "predicted_class")
    assert [vessel[:2] for vessel in vessels] == [
        (mmsi, CLASSES[mmsi % 3] if mmsi > 3 else None) for mmsi in range(90)
    ]
    is_correct = [prediction == CLASSES[mmsi % 3] for mmsi, _, prediction in vessels]
    assert all(is_correct[:4])
    assert fmean(is_correct) >= 0.95


def test_vessel_label_does_not_leak_into_its_prediction(spark):
    reports_df = positions(
        spark, [report(mmsi, 0, sog=40.0 if mmsi == 0 else 5.0) for mmsi in range(20)]
    )
    profiles_df = profiles(
        spark,
        [make_profile(mmsi, ship_type=80 if mmsi == 0 else 70) for mmsi in range(19)],
    )
    assert (
        values(predict_classes(reports_df, profiles_df), "predicted_class")
        == ["cargo"] * 20
    )


def test_prediction_defaults_to_other_without_labels(spark):
    predictions_df = predict_classes(
        positions(spark, [report(1, 0, sog=None)]), profiles(spark, [])
    )
    assert values(predictions_df, *predictions_df.columns) == [(1, None, "other")]


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_ordered_by_speed(spark, data_root, sample):
    vessels = learned.behaviour_clusters(spark, str(data_root / sample)).collect()
    reference_sql = f"""
        WITH {sql.GAPS}
        SELECT mmsi, avg(sog), stddev_pop(sog), avg((sog < 0.5)::INT) FROM reports WHERE sog < 102.3 GROUP BY mmsi"""
    assert_same_rows(
        [vessel[:4] for vessel in vessels],
        run_sql(reference_sql, data_root / sample)[1],
    )

    features = np.array([vessel[1:4] for vessel in vessels])
    cluster_ids = np.array([vessel[4] for vessel in vessels])
    assert set(cluster_ids) == set(range(5))
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_ids = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((scaled - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (scaled**2).sum()
    assert (nearest_ids == cluster_ids).mean() >= 0.95
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_vessels_with_identical_features_share_a_cluster(spark):
    rows = [
        report(mmsi, second, sog=0.1) for mmsi in range(1, 9) for second in range(mmsi)
    ]
    assert (
        values(
            cluster_vessels(positions(spark, [*rows, report(9, 0, sog=102.3)])),
            "cluster_id",
        )
        == [0] * 8
    )


def test_anomaly_scores_match_reference_implementation(spark, hostile_capture):
    reference_sql = f"""
        WITH {sql.GAPS}
        SELECT mmsi, event_time::DATE, coalesce(category, 'Unknown / other'), sog, {sql.grid_cell(4)}
        FROM reports LEFT JOIN ({fleet.LATEST_STATIC_SQL}) USING (mmsi)"""
    reports, mmsis_by_group = [], defaultdict(set)
    for mmsi, day, category, sog, *cell in run_sql(reference_sql, hostile_capture)[1]:
        band = (
            None
            if sog in (None, 102.3)
            else bisect_right([0.5, 3, 8, 13, 18, 24, 32, 45], sog)
        )
        reports.append((mmsi, day, category, band, cell := tuple(cell)))
        for group in [
            "all",
            cell,
            category,
            (category, cell),
            (category, band),
            (category, cell, band),
        ]:
            mmsis_by_group[group].add(mmsi)

    def estimate_probability(mmsi, subgroup, peer_group, prior):
        return (len(mmsis_by_group[subgroup] - {mmsi}) + prior) / (
            len(mmsis_by_group[peer_group] - {mmsi}) + 1
        )

    route_scores = defaultdict(list)
    speed_scores = defaultdict(list)
    for mmsi, day, category, band, cell in reports:
        route_scores[mmsi, day].append(
            -math.log(
                estimate_probability(
                    mmsi,
                    (category, cell),
                    category,
                    estimate_probability(mmsi, cell, "all", 0.5),
                )
            )
        )
        if band is not None:
            speed_prior = estimate_probability(mmsi, (category, band), category, 0.5)
            speed_scores[mmsi, day].append(
                -math.log(
                    estimate_probability(
                        mmsi, (category, cell, band), (category, cell), speed_prior
                    )
                )
            )

    expected = [
        (
            *key,
            len(route_scores[key]),
            fmean(route_scores[key]),
            fmean(speed_scores[key] or [0]),
        )
        for key in route_scores
    ]
    scores_df = learned.track_anomaly_scores(spark, hostile_capture)
    assert_same_rows(
        scores_df.select(
            "mmsi", "day", "reports", "route_score", "speed_score"
        ).collect(),
        expected,
    )


def test_route_and_speed_outliers_score_high_despite_frequent_reports(spark):
    normal_reports = [
        report(mmsi, second, 10.0, 20.0, 12.0)
        for mmsi in range(30)
        for second in range(3)
    ]
    route_outliers = [report(30, second, 15.0, 25.0, 12.0) for second in range(300)]
    speed_outliers = [report(31, second, 10.0, 20.0, 40.0) for second in range(300)]
    profiles_df = profiles(
        spark, [make_profile(mmsi, ship_type=70) for mmsi in range(32)]
    )
    scores_by_mmsi = {
        row.mmsi: row
        for row in score_vessel_days(
            positions(spark, normal_reports + route_outliers + speed_outliers),
            profiles_df,
        ).collect()
    }
    assert all(0 <= scores_by_mmsi[mmsi].anomaly_score < 0.1 for mmsi in range(30))
    assert (
        scores_by_mmsi[30].route_score > math.log(100) > scores_by_mmsi[30].speed_score
    )
    assert (
        scores_by_mmsi[31].speed_score > math.log(100) > scores_by_mmsi[31].route_score
    )


def test_peak_score_detects_brief_route_deviation(spark):
    normal_reports = [
        report(mmsi, second, 10.0, 20.0) for mmsi in range(30) for second in range(50)
    ]
    scores_df = score_vessel_days(
        positions(spark, [*normal_reports, report(0, 99, 15.0, 25.0)]),
        profiles(spark, []),
    )
    assert values(
        scores_df.filter("peak_score > 1"), "mmsi", "cell_lat", "cell_lon"
    ) == [(0, 60, 100)]
    assert max(values(scores_df, "anomaly_score")) < 1
