"""Track assignment and simplification. Both are sequential algorithms, so they run in NumPy on sorted partitions."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wakeline.functions.clock import HOUR
from wakeline.functions.geo import NM_PER_DEGREE

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIX_COLUMNS = ("mmsi", "event_time", "latitude", "longitude")
_MICROS_PER_SECOND = 1_000_000
_GREEDY_STEPS = 24


def assign_tracks(reports: DataFrame, max_knots: float, noise_nm: float) -> DataFrame:
    """Return the fixes of deduplicated reports, each with the ``track_no`` of its MMSI's nearest reachable track.

    A track is reachable if its last fix is within ``noise_nm`` or the implied speed is at most ``max_knots``. Each
    assignment depends on all earlier ones, so an MMSI's reports (at most one per second) are streamed through a
    single task in time order. The task keeps only the last fix of each track as state.
    """
    sorted_fixes = (
        reports.select(*_FIX_COLUMNS)
        .repartition("mmsi")
        .sortWithinPartitions("mmsi", "event_time")
    )
    return sorted_fixes.mapInArrow(
        partial(_assign_track_numbers, max_knots, noise_nm),
        f"{sorted_fixes.schema.toDDL()}, track_no int",
    )


def thin_tracks(
    tracks: DataFrame, tolerance_nm: float, max_gap_seconds: int
) -> DataFrame:
    """Simplify tracks so that linear interpolation in time recovers every dropped fix to within ``tolerance_nm``.

    ``tracks`` must be deduplicated and partitioned by ``mmsi`` and ``day``. Each day's first and last fix are kept, as
    are the fixes on both sides of any gap longer than ``max_gap_seconds``. Douglas-Peucker is applied between them.
    """
    sorted_fixes = tracks.select(*_FIX_COLUMNS, "day").sortWithinPartitions(
        "mmsi", "day", "event_time"
    )
    return sorted_fixes.mapInArrow(
        partial(_simplify_batches, tolerance_nm, max_gap_seconds), sorted_fixes.schema
    ).drop("day")


def _assign_track_numbers(
    max_knots: float, noise_nm: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_mmsi, last_fixes = None, np.empty((3, 0))
    for batch in batches:
        track_numbers = np.empty(len(batch), np.int32)
        for row_idx, (mmsi, fix) in enumerate(
            zip(batch["mmsi"].to_pylist(), _to_fix_matrix(batch).T)
        ):
            if mmsi != current_mmsi:
                current_mmsi, last_fixes = mmsi, last_fixes[:, :0]
            distances_nm = _distance_nm(last_fixes[1], last_fixes[2], fix[1], fix[2])
            candidates = np.flatnonzero(
                (distances_nm <= noise_nm)
                | (distances_nm / ((fix[0] - last_fixes[0]) / HOUR) <= max_knots)
            )
            if len(candidates):
                track_idx = candidates[distances_nm[candidates].argmin()]
                last_fixes[:, track_idx] = fix
            else:
                track_idx = last_fixes.shape[1]
                last_fixes = np.column_stack([last_fixes, fix])
            track_numbers[row_idx] = track_idx + 1
        yield batch.append_column("track_no", pa.array(track_numbers))


def _simplify_batches(
    tolerance_nm: float, max_gap_seconds: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        is_segment_start = np.ones(len(batch), bool)
        is_segment_start[1:] = np.diff(_to_fix_matrix(batch)[0]) > max_gap_seconds
        for key in (batch["mmsi"], batch["day"].cast(pa.int32())):
            is_segment_start[1:] |= np.diff(key.to_numpy()) != 0
        last_segment_start = np.flatnonzero(is_segment_start).max(initial=0)
        yield _simplify_segments(
            batch[:last_segment_start],
            is_segment_start[:last_segment_start],
            tolerance_nm,
        )
        carryover = [batch[last_segment_start:]]
    for segment in carryover:
        yield _simplify_segments(segment, np.arange(len(segment)) == 0, tolerance_nm)


def _simplify_segments(
    reports: pa.RecordBatch, is_segment_start: np.ndarray, tolerance_nm: float
) -> pa.RecordBatch:
    """Run vectorized Douglas-Peucker: each iteration keeps one more report in every span that exceeds the tolerance."""
    seconds, latitude, longitude = _to_fix_matrix(reports)
    keep_mask = is_segment_start | np.roll(is_segment_start, -1)
    pending, iteration = np.flatnonzero(~keep_mask), 0
    while len(pending):
        kept_indices = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(kept_indices, pending)
        start = kept_indices[span_ids - 1]
        end = kept_indices[span_ids]
        fraction = (seconds[pending] - seconds[start]) / (seconds[end] - seconds[start])
        interp_lat = latitude[start] + fraction * (latitude[end] - latitude[start])
        interp_lon = longitude[start] + fraction * (
            (longitude[end] - longitude[start] + 180) % 360 - 180
        )
        error_nm = _distance_nm(
            interp_lat, interp_lon, latitude[pending], longitude[pending]
        )

        # Interpolation is ambiguous when the endpoints are exactly 180 degrees of longitude apart, so force a split.
        needs_split = (error_nm > tolerance_nm * (1 - 1e-9)) | (
            np.abs(longitude[end] - longitude[start]) == 180
        )
        # In the worst case the largest error is always next to an endpoint. Fall back to bisection to bound the iterations.
        priority = (
            error_nm
            if iteration < _GREEDY_STEPS
            else -np.abs(2 * pending - start - end)
        )
        ranked = np.flatnonzero(needs_split)[
            np.argsort(-priority[needs_split], kind="stable")
        ]
        split_span_ids, first_indices = np.unique(span_ids[ranked], return_index=True)
        keep_mask[pending[ranked[first_indices]]] = True
        pending = pending[np.isin(span_ids, split_span_ids) & ~keep_mask[pending]]
        iteration = iteration + 1
    return reports.filter(pa.array(keep_mask))


def _to_fix_matrix(reports: pa.RecordBatch) -> np.ndarray:
    """Return a (3, n) array of epoch seconds, latitudes and longitudes."""
    seconds = reports["event_time"].cast(pa.int64()).to_numpy() // _MICROS_PER_SECOND
    return np.array(
        [seconds, reports["latitude"].to_numpy(), reports["longitude"].to_numpy()]
    )


def _distance_nm(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    sin_half_dlat = np.sin(np.radians(lat_b - lat_a) / 2)
    sin_half_dlon = np.sin(np.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + np.cos(np.radians(lat_a))
        * np.cos(np.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        np.degrees(2 * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))) * NM_PER_DEGREE
    )
