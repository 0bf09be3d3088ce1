"""A Gray-order hierarchical index for Hamming search (based on Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

Fingerprints that are neighbours in Gray order share many bits. Each node stores the bits common to all fingerprints
in its subtree, excluding those stored by an ancestor. A search accumulates the Hamming distance as it descends and
prunes a subtree as soon as the distance exceeds the threshold.
"""

from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import concat_ranges, mark_run_starts

_FANOUT = 4
_VISIT_BATCH_SIZE = 1 << 16


class _Level(NamedTuple):
    """One index level. Node ``i``'s fingerprints start at ``bounds[i]`` and its child nodes at ``children[i]``."""

    mask: np.ndarray
    pattern: np.ndarray
    bounds: np.ndarray
    children: np.ndarray | None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def find_spanning_edges(
    buckets: np.ndarray, codes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per code, spanning each bucket's connected components under ``max_distance``."""
    order = np.lexsort((gray_rank(codes), buckets))
    codes = codes[order]
    roots = np.cumsum(mark_run_starts(buckets[order])) - 1
    representatives = codes[
        _find_components(_build_levels(roots, codes), roots, codes, max_distance)
    ]
    return codes[representatives != codes], representatives[representatives != codes]


def _build_levels(buckets: np.ndarray, codes: np.ndarray) -> list[_Level]:
    """Build the index levels bottom-up, from the leaves to one root per bucket."""
    levels = [
        _Level(
            np.full_like(codes, np.iinfo(np.uint64).max),
            codes,
            np.arange(len(codes) + 1),
            None,
        )
    ]
    while not (is_bucket_start := mark_run_starts(buckets)).all():
        child_level = levels.pop()
        child_idx = np.arange(len(buckets))
        is_first_child = (
            child_idx - np.maximum.accumulate(child_idx * is_bucket_start)
        ) % _FANOUT == 0
        first_children = np.flatnonzero(is_first_child)
        parent = np.cumsum(is_first_child) - 1
        pattern = child_level.pattern[first_children]
        shared_mask = np.bitwise_and.reduceat(
            child_level.mask & ~(child_level.pattern ^ pattern[parent]), first_children
        )
        children = np.append(first_children, len(buckets))
        levels.append(
            child_level._replace(mask=child_level.mask & ~shared_mask[parent])
        )
        levels.append(
            _Level(shared_mask, pattern, child_level.bounds[children], children)
        )
        buckets = buckets[first_children]
    return levels


def _find_components(
    levels: list[_Level], roots: np.ndarray, codes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each code with the smallest index in its connected component. Each code searches only later codes."""
    labels = np.arange(len(codes))
    run_ids = labels.copy()
    stack = [(len(levels) - 1, labels.copy(), roots, np.zeros(len(codes), np.uint8))]
    while stack:
        height, *visits = stack.pop()
        if len(visits[0]) > _VISIT_BATCH_SIZE:
            stack.append((height, *(column[_VISIT_BATCH_SIZE:] for column in visits)))
        query, node, distances = (column[:_VISIT_BATCH_SIZE] for column in visits)
        level = levels[height]
        first = level.bounds[node]
        last = level.bounds[node + 1] - 1
        distances = distances + np.bitwise_count(
            (codes[query] ^ level.pattern[node]) & level.mask[node]
        )
        # Skip subtrees that are already entirely in the query's component, which keeps dense clusters cheap.
        is_connected = (labels[first] == labels[query]) & (
            run_ids[first] == run_ids[last]
        )
        is_candidate = (distances <= max_distance) & (last > query) & ~is_connected
        query = query[is_candidate]
        node = node[is_candidate]
        distances = distances[is_candidate]
        if len(query) and height:
            fanout = level.children[node + 1] - level.children[node]
            children = concat_ranges(level.children[node], fanout)
            stack.append(
                (height - 1, query.repeat(fanout), children, distances.repeat(fanout))
            )
        elif len(query):
            labels = _merge_components(labels, query, node)
            run_ids = np.cumsum(mark_run_starts(labels))
    return labels


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels
