"""Find word windows (n-grams) from benchmark items in texts using a single Aho-Corasick automaton.

Indexing every overlapping window would store each word of an item up to ``width`` times. Instead, the automaton
holds half-window keys, spaced so that every window contains one, and indexes short items in full. Candidate
windows around each match are then verified byte by byte against the item windows.
"""

from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import (
    slice_binary,
    hash_binary,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from wakeline.llm.words import ALPHANUMERIC, Words

_WINDOWS_AT_ONCE = 1 << 16


class ItemMatcher(NamedTuple):
    """An ``automaton`` mapping keys to their word counts, plus the distinct windows sorted by ``hashes``.

    Window ``i`` is ``normal[starts[i]:ends[i]]``, and ``owners[i]`` lists the ids of the items that contain it.
    """

    width: int
    automaton: ahocorasick.Automaton
    hashes: np.ndarray
    normal: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: pa.ListArray

    def find(self, words: Words) -> np.ndarray:
        """Return a ``(3, n)`` array with the start word, exclusive end word and window index of each match."""
        first, stop = self._candidates(words)
        batches = (
            slice(offset, offset + _WINDOWS_AT_ONCE)
            for offset in range(0, len(first), _WINDOWS_AT_ONCE)
        )
        return np.hstack(
            [
                np.empty((3, 0), np.int64),
                *(
                    self._confirmed(words, first[batch], stop[batch])
                    for batch in batches
                ),
            ]
        )

    def _candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of automaton matches and of the full windows around half-window matches."""
        matches = (
            self.automaton.iter(" " + words.normal.tobytes().decode("latin-1"))
            if len(self.hashes)
            else ()
        )
        ends, lengths = np.fromiter(matches, np.dtype((np.int64, 2))).T
        stop = words.word_at(ends)
        first = stop - lengths

        is_half_window = lengths == _words_per_key(self.width)
        low, high = merge_spans(
            np.maximum(stop[is_half_window] - self.width, 0),
            first[is_half_window] + 1,
            words.bounds,
        )
        window_starts = concat_ranges(low, high - low)
        first = np.append(first, window_starts)
        stop = np.append(stop, window_starts + self.width)
        in_one_text = stop <= words.bounds[words.text_of(first) + 1]
        return first[in_one_text], stop[in_one_text]

    def _confirmed(
        self, words: Words, first: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        contents = _slice_windows(words, first, stop)
        hashes = hash_binary(contents)
        low, high = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        candidate_idx = np.arange(len(first)).repeat(high - low)
        window_idx = concat_ranges(low, high - low)
        is_equal = pc.equal(
            contents.take(candidate_idx),
            slice_binary(self.normal, self.starts[window_idx], self.ends[window_idx]),
        )
        return np.array([first[candidate_idx], stop[candidate_idx], window_idx])[
            :, is_equal.to_numpy(zero_copy_only=False)
        ]


def build_matcher(item_ids: pa.Array, texts: pa.Array, width: int) -> ItemMatcher:
    """Build a matcher for every window of ``width`` consecutive words. Shorter texts are matched in full."""
    words = Words(texts, ALPHANUMERIC)
    widths = np.minimum(words.counts, width)
    n_windows = words.counts - widths + (widths > 0)
    item_idx = np.arange(len(texts)).repeat(n_windows)
    first = concat_ranges(words.bounds[:-1], n_windows)
    stop = first + widths[item_idx]

    # The key at the end of one window is also contained in the next ``width - key_width`` windows.
    key_width = _words_per_key(width)
    emits_key = (first - words.bounds[item_idx]) % (width - key_width + 1) == 0
    key_first = np.where(widths[item_idx] == width, stop - key_width, first)
    automaton = _build_automaton(
        _slice_windows(words, key_first[emits_key], stop[emits_key])
    )

    encoded = _slice_windows(words, first, stop).dictionary_encode()
    hashes = hash_binary(encoded.dictionary)
    order = np.argsort(hashes)
    first_occurrence = np.unique(encoded.indices.to_numpy(), return_index=True)[1][
        order
    ]
    starts = words.starts[first[first_occurrence]]
    ends = words.starts[stop[first_occurrence]]
    window_item_ids = _item_ids_by_window(
        encoded.indices, item_ids.take(item_idx), len(hashes)
    ).take(order)
    return ItemMatcher(
        width, automaton, hashes[order], words.normal, starts, ends, window_item_ids
    )


def _words_per_key(width: int) -> int:
    return (width + 1) // 2


def _slice_windows(words: Words, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    return slice_binary(words.normal, words.starts[first], words.starts[stop])


def _build_automaton(keys: pa.Array) -> ahocorasick.Automaton:
    """Build an automaton from space-terminated keys, prepending a space so that only whole words match."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for key in keys.unique().to_pylist():
        automaton.add_word(" " + key.decode("latin-1"), key.count(b" "))
    automaton.make_automaton()
    return automaton


def _item_ids_by_window(
    windows: pa.Array, item_ids: pa.Array, n_windows: int
) -> pa.ListArray:
    """Return the distinct non-null item ids for each window index."""
    pairs = pa.table({"window": windows, "item_id": item_ids}).drop_null()
    pairs = pairs.group_by(pairs.column_names).aggregate([]).sort_by("window")
    offsets = lengths_to_offsets(
        np.bincount(pairs["window"].to_numpy(), minlength=n_windows)
    )
    return pa.ListArray.from_arrays(offsets, pairs["item_id"].combine_chunks())
