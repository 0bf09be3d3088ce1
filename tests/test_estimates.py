"""Tests that approximate queries stay within their error bounds relative to exact results."""

import math

import pytest

from tests.comparing import run_sql
from wakeline.queries import dark, fleet, movement, sql, tankers


@pytest.fixture(params=["sample", "hostile"])
def capture(request, data_root, hostile_capture):
    return str(data_root / "sf0.1") if request.param == "sample" else hostile_capture


def is_within_rank_error(value, sorted_values, rank, tolerance):
    """Return whether ``value`` is within ``tolerance`` positions of the 1-based ``rank`` in ``sorted_values``."""
    return (
        value
        in sorted_values[
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
    )


def test_approx_cadence_is_within_rank_error_of_median_gap(spark, capture):
    reference_sql = f"""
        WITH {sql.GAPS}
        SELECT mmsi, list(gap_seconds ORDER BY gap_seconds) FROM gaps WHERE gap_seconds <= 1800 GROUP BY mmsi"""
    gaps_by_mmsi = dict(run_sql(reference_sql, capture)[1])
    estimates = dark.normal_cadence_approx(spark, capture).collect()
    assert sorted(row.mmsi for row in estimates) == sorted(gaps_by_mmsi)
    for mmsi, count, median in estimates:
        assert count == len(gaps_by_mmsi[mmsi])
        assert is_within_rank_error(
            median, gaps_by_mmsi[mmsi], math.ceil(count / 2), 1 + count / 10_000
        )


def test_approx_speed_quantiles_are_within_rank_error(spark, capture):
    reference_sql = f"""
        WITH {sql.GAPS}
        SELECT coalesce(category, 'Unknown / other'), list(sog ORDER BY sog)
        FROM reports LEFT JOIN ({fleet.LATEST_STATIC_SQL}) USING (mmsi) WHERE sog >= 0.5 AND sog < 102.3 GROUP BY 1"""
    speeds_by_category = dict(run_sql(reference_sql, capture)[1])
    estimates = movement.speed_quantiles_approx(spark, capture).collect()
    assert sorted(row.category for row in estimates) == sorted(speeds_by_category)
    for category, count, *quantiles, max_speed in estimates:
        speeds = speeds_by_category[category]
        assert (count, max_speed) == (len(speeds), speeds[-1])
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert is_within_rank_error(
                quantile, speeds, probability * count, 1 + count / 1000
            )


def test_approx_tanker_flow_is_within_five_percent(spark, capture):
    reference_sql = f"""
        WITH {sql.TANKERS},
        heard AS (
            SELECT date_trunc('hour', event_time) AS hour, mmsi, t.mmsi AS tanker, count(*) AS reports
            FROM position_history LEFT JOIN tanker_list t USING (mmsi) GROUP BY ALL)
        SELECT own, sum(reports) FILTER (hour = own), count(mmsi) FILTER (hour = own),
               count(tanker) FILTER (hour = own), count(DISTINCT mmsi), count(DISTINCT tanker)
        FROM (SELECT DISTINCT hour AS own FROM heard) JOIN heard ON hour BETWEEN own - INTERVAL 23 HOUR AND own
        GROUP BY own ORDER BY own"""
    estimates = sorted(tankers.tanker_flow_approx(spark, capture).collect())
    for estimate, exact in zip(
        estimates, run_sql(reference_sql, capture)[1], strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
