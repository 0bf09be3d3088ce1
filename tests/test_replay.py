"""Test track separation and simplification against plain Python, and arrival predictions by held-out error."""

import math
import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, median

import pytest

from tests.building import DEFAULT_MMSI, time_at, positions, report, values
from tests.comparing import assert_same_rows, run_sql
from wakeline.analytics.replay import simplify_tracks
from wakeline.queries import learned, movement, sql


@pytest.fixture(params=["sample", "hostile"])
def capture(request, cramped, data_root, hostile_capture):
    """Return a session with Arrow batches that end mid-track, a capture path, and its (time, lat, lon) tracks."""
    session = cramped.newSession()
    tracks = defaultdict(list)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    folder = (
        hostile_capture if request.param == "hostile" else str(data_root / "sf0.01")
    )
    statement = f"WITH {sql.GAPS} SELECT mmsi, event_time, latitude, longitude FROM reports ORDER BY event_time"
    for mmsi, *fix in run_sql(statement, folder)[1]:
        tracks[mmsi].append(tuple(fix))
    return session, folder, tracks


def haversine_nm(lat_a, lon_a, lat_b, lon_b):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(delta) / 2) for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + math.cos(math.radians(lat_a))
        * math.cos(math.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return math.degrees(2 * math.asin(math.sqrt(min(haversine, 1)))) * 60


def test_shared_mmsi_tracks_match_reference_implementation(capture):
    session, folder, tracks = capture
    expected = []
    for mmsi, fixes in tracks.items():
        last_fixes = {}
        for time, *point in fixes:
            legs = [
                (
                    haversine_nm(*last_point, *point),
                    n,
                    (time - last_time).total_seconds(),
                )
                for n, (last_time, last_point) in last_fixes.items()
            ]
            candidates = [
                (distance, n)
                for distance, n, seconds in legs
                if distance <= 1 or distance / (seconds / 3600) <= 102.3
            ]
            _, track_number = min(candidates, default=(0, len(last_fixes) + 1))
            last_fixes[track_number] = time, point
            expected.append((mmsi, time, *point, track_number))
    assert max(row[-1] for row in expected) > 2
    assert_same_rows(movement.shared_mmsi_tracks(session, folder).collect(), expected)


def test_simplified_tracks_interpolate_every_report_within_tolerance(capture):
    session, folder, tracks = capture
    rows = movement.track_compression(session, folder).collect()
    retained = {row[:4]: row.segment_start for row in rows}
    for mmsi, fixes in tracks.items():
        retained_indices = [
            index for index, fix in enumerate(fixes) if (mmsi, *fix) in retained
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(fixes) - 1)
        segment_start = fixes[0][0]
        assert retained.pop((mmsi, *fixes[0])) == segment_start
        for start_index, end_index in pairwise(retained_indices):
            (start, lat_a, lon_a), (end, lat_b, lon_b) = (
                fixes[start_index],
                fixes[end_index],
            )
            if any(
                (b[0] - a[0]).total_seconds() > 1800
                for a, b in pairwise(fixes[start_index : end_index + 1])
            ):
                assert end_index == start_index + 1
                segment_start = end
            assert retained.pop((mmsi, *fixes[end_index])) == segment_start
            for time, *point in fixes[start_index + 1 : end_index]:
                fraction = (time - start) / (end - start)
                interpolated = lat_a + fraction * (
                    lat_b - lat_a
                ), lon_a + fraction * math.remainder(lon_b - lon_a, 360)
                assert haversine_nm(*interpolated, *point) <= 0.1
    report_count = sum(map(len, tracks.values()))
    assert not retained and (report_count < 10_000 or len(rows) <= 0.3 * report_count)


def test_simplify_keeps_endpoints_of_straight_antimeridian_track_and_all_zigzag_points(
    spark,
):
    straight = [
        report(DEFAULT_MMSI, 600 * step, 10.0, math.remainder(179.9 + step / 50, 360))
        for step in range(11)
    ]
    zigzag = [
        report(1, second, second % 2 + random.Random(second).random() / 1e4)
        for second in range(3000)
    ]
    simplified = simplify_tracks(positions(spark, straight + zigzag))
    assert values(simplified, "mmsi", "event_time")[3000:] == [
        (DEFAULT_MMSI, time_at(0)),
        (DEFAULT_MMSI, time_at(6000)),
    ]


def test_arrival_time_model_outperforms_median_baseline(spark, data_root):
    folder = data_root / "sf0.1"
    rows = learned.arrival_time_model(spark, str(folder)).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_sql(movement.REMAINING_TIMES_SQL, folder)[1]
    )

    baseline = median(row.remaining_seconds for row in rows)
    errors = [abs(row.predicted_seconds - row.remaining_seconds) for row in rows]
    baseline_errors = [abs(baseline - row.remaining_seconds) for row in rows]
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)
    assert median(errors) <= 0.4 * median(baseline_errors) and fmean(
        errors
    ) <= 0.95 * fmean(baseline_errors)
