"""Byte-level deduplication with suffix arrays. Suffixes are bucketed, and each bucket is ordered by deep-shallow sort."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.arrays import (
    slice_binary,
    read_uint64_windows,
    flatten_binary,
    rolling_hashes,
    rolling_min,
    split_binary,
)
from wakeline.llm.count_min import CountEstimates
from wakeline.llm.deep_shallow import suffix_ranks
from wakeline.llm.repeats import (
    SPANS_TYPE,
    DedupStrategy,
    Passages,
    RemovalSpans,
    SizeLimits,
    Windows,
    anchor_runs,
    remove_repeats,
    run_extents,
    window_start_offsets,
)

_BATCH_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, size_limits: SizeLimits = SizeLimits()
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Substrings never cross document boundaries, and are matched against the input, not the deduplicated output.
    Suffixes that share their first ``length`` bytes land in the same bucket and are adjacent in its suffix array.
    Sorting is skipped only for buckets guaranteed to come from one position in one text, so the result is exact.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the
    ``kept`` bytes, which are binary because a span may split a character. Other columns are ignored. Null text is
    treated as empty, and text shorter than ``length`` is kept. Null ids sort last. Rows that share an id, including
    duplicate rows, are not deduplicated against each other. Empty input returns no rows.
    """
    if length < 8:
        raise ValueError("a repeated string needs at least eight bytes")
    return remove_repeats(docs, _SuffixArrayStrategy(length), size_limits)


@dataclass(frozen=True)
class _SuffixArrayStrategy(DedupStrategy):
    width: int

    within_document = False
    result = pa.schema(
        {
            "n_bytes": pa.int64(),
            "n_removed": pa.int64(),
            "spans": SPANS_TYPE,
            "kept": pa.binary(),
        }
    )

    def sketch_keys(self, texts: pa.Array) -> np.ndarray:
        return self._runs(*flatten_binary(texts))[1]

    def candidates(self, texts: pa.Array, estimates: CountEstimates) -> Passages:
        data, bounds = flatten_binary(texts)
        runs, anchors = self._runs(data, bounds)
        is_candidate = estimates(anchors) > 1
        runs = runs[is_candidate]
        anchors = anchors[is_candidate]
        return Passages(
            runs, anchors, slice_binary(data, *run_extents(runs, bounds, self.width))
        )

    def windows(self, contents: pa.Array) -> Windows:
        data, bounds = flatten_binary(contents)
        offsets = window_start_offsets(bounds, self.width)
        return Windows(data, offsets, offsets + self.width)

    def classify(self, windows: Windows, buckets: np.ndarray) -> np.ndarray:
        return suffix_ranks(windows.data, windows.starts, buckets, self.width)

    def remove(self, texts: pa.Array, runs: np.ndarray) -> list[pa.Array | np.ndarray]:
        data, bounds = flatten_binary(texts)
        removal = RemovalSpans(runs, bounds, self.width)
        return [
            np.diff(bounds),
            removal.counts,
            removal.spans(),
            split_binary(*removal.rest(data)),
        ]

    def _runs(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute all suffix runs and their anchors, in chunks that fit in the CPU cache."""
        anchor_bytes = max(8, self.width // 2 - 1)
        chunk_results = []
        for start in range(0, len(data) + 1, _BATCH_BYTES):
            chunk = data[start : start + _BATCH_BYTES + self.width - 1]
            hashes = rolling_hashes(
                read_uint64_windows(chunk).astype(np.uint64), anchor_bytes, covered=8
            )
            anchors = rolling_min(hashes, self.width - anchor_bytes + 1)
            offsets = window_start_offsets(
                np.clip(bounds - start, 0, len(chunk)), self.width
            )
            chunk_results.append(anchor_runs(offsets + start, anchors[offsets], bounds))
        runs, anchors = map(np.concatenate, zip(*chunk_results))
        return runs, anchors
