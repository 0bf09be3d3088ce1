"""Word-level substring deduplication: a count-min sketch prefilter, then exact grouping of candidate windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.arrays import slice_binary, rolling_hashes, rolling_min, split_binary
from wakeline.llm.count_min import CountEstimates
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
from wakeline.llm.words import VERBATIM, Words


def remove_repeated_words(
    docs: DataFrame, window: int = 20, limits: SizeLimits = SizeLimits()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared verbatim. Earlier means a smaller ``doc_id``, or the same id
    and a smaller start position. Windows are matched against the original input, not the deduplicated text. Merged
    count-min sketches give an upper bound on each window's count, and only windows estimated above 1 are shuffled
    and grouped by their words, so no duplicate is missed and hash collisions cause no false positives.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``spans`` of removed word
    positions, and the remaining words as ``text``, joined by single spaces. Other input columns are ignored. Null
    and empty texts produce an empty string, and a text shorter than a window is kept. Null ids sort last. Rows that
    share an id count as one document, so duplicating a row does not change its result. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    return remove_repeats(docs, _WordWindowStrategy(window), limits)


@dataclass(frozen=True)
class _WordWindowStrategy(DedupStrategy):
    width: int

    within_document = True
    result = pa.schema(
        {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "spans": SPANS_TYPE,
            "text": pa.string(),
        }
    )

    def sketch_keys(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts, VERBATIM)
        positions, hashes, anchors = self._hashed(words)
        return np.append(hashes, anchor_runs(positions, anchors, words.bounds)[1])

    def candidates(self, texts: pa.Array, estimates: CountEstimates) -> Passages:
        words = Words(texts, VERBATIM)
        positions, hashes, anchors = self._hashed(words)
        is_candidate = estimates(hashes) > 1
        runs, anchors = anchor_runs(
            positions[is_candidate], anchors[is_candidate], words.bounds
        )
        starts, ends = run_extents(runs, words.bounds, self.width)
        return Passages(
            runs,
            anchors,
            slice_binary(words.normal, words.starts[starts], words.starts[ends]),
        )

    def windows(self, contents: pa.Array) -> Windows:
        words = Words(contents, VERBATIM)
        positions = window_start_offsets(words.bounds, self.width)
        return Windows(
            words.normal, words.starts[positions], words.starts[positions + self.width]
        )

    def classify(self, windows: Windows, buckets: np.ndarray) -> np.ndarray:
        return slice_binary(*windows).dictionary_encode().indices.to_numpy()

    def remove(self, texts: pa.Array, runs: np.ndarray) -> list[pa.Array | np.ndarray]:
        words = Words(texts, VERBATIM)
        removal = RemovalSpans(runs, words.bounds, self.width)
        deduped_texts = split_binary(*removal.rest(words.normal, words.starts)).view(
            pa.large_string()
        )
        return [
            words.counts,
            removal.counts,
            removal.spans(),
            pc.ascii_rtrim(deduped_texts, " "),
        ]

    def _hashed(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starting word position, hash and anchor of every window."""
        anchor_words = max(1, self.width // 5)
        ngram_hashes = rolling_hashes(words.hashes(), anchor_words)
        positions = window_start_offsets(words.bounds, self.width)
        hashes = rolling_hashes(ngram_hashes, self.width, anchor_words)[positions]
        return (
            positions,
            hashes,
            rolling_min(ngram_hashes, self.width - anchor_words + 1)[positions],
        )
