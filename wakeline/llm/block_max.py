"""Block-max pruning (Mallia, Suel and Tonellotto, 2024) over one segment of integer vectors."""

import numpy as np

from wakeline.llm.arrays import mark_run_starts

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_SCORE_BATCH_SIZE = 1 << 21


class BlockIndex:
    """An index of documents in blocks of ``block_size``, each with a forward index and per-term min/max values.

    ``vectors`` holds integers, stored as doubles if all dot products are exactly representable, else as Python objects.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> None:
        order = _reorder_by_similarity(
            vectors.astype(float), np.arange(len(ids)), block_size
        )
        slots = np.pad(order, (0, -len(order) % block_size), mode="edge").reshape(
            -1, block_size
        )
        self._is_filled = np.arange(slots.size).reshape(slots.shape) < len(order)
        self._ids = ids[slots]
        self._forward = vectors[slots]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores and ids, excluding its own id. Scores are padded with ``NO_SCORE``.

        Each query scans blocks by descending upper bound, in growing batches, and stops at the first bound
        below its k-th score. Blocks with an equal bound are still scored, since a smaller id could win the tie.
        """
        # For a negative weight, the upper bound comes from the term's minimum.
        upper_bounds = _as_scores(
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-upper_bounds, axis=1)
        upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)
        top_scores = np.full((len(queries), k), NO_SCORE)
        top_ids = np.zeros_like(top_scores)

        max_batch_size = max(
            1, _SCORE_BATCH_SIZE // (len(queries) * self._ids.shape[1])
        )
        batch_start = 0
        while batch_start < len(self._ids):
            batch_size = min(batch_start + 1, max_batch_size)
            query_idx, offsets = np.nonzero(
                upper_bounds[:, batch_start : batch_start + batch_size]
                >= top_scores[:, -1:]
            )
            if not len(query_idx):
                break
            block_idx = block_order[query_idx, batch_start + offsets]
            scores = self._score(queries, query_idx, block_idx)
            ids = self._ids[block_idx]
            is_candidate = self._is_filled[block_idx] & (
                ids != query_ids[query_idx, None]
            )
            pair, slot = np.nonzero(
                is_candidate & (scores >= top_scores[query_idx, -1:])
            )
            top_scores, top_ids = _merge_top_k(
                top_scores,
                top_ids,
                query_idx[pair],
                scores[pair, slot],
                ids[pair, slot],
            )
            batch_start += batch_size
        return top_scores, top_ids

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        """Score each (query, block) pair, using one matrix multiplication per distinct block."""
        scores = np.empty((len(block_idx), self._ids.shape[1]), queries.dtype)
        order = np.argsort(block_idx)
        for pairs in np.split(
            order, np.flatnonzero(mark_run_starts(block_idx[order]))[1:]
        ):
            scores[pairs] = (
                queries[query_idx[pairs]] @ self._forward[block_idx[pairs[0]]].T
            )
        self.blocks_scored += len(block_idx)
        return _as_scores(scores)


def _as_scores(sums: np.ndarray) -> np.ndarray:
    return (
        np.clip(sums, -_MAX_SCORE, _MAX_SCORE) if sums.dtype == object else sums
    ).astype(np.int64)


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = top_scores.shape
    query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
    scores = np.append(top_scores, scores)
    ids = np.append(top_ids, ids)
    order = np.lexsort((ids, ~scores, query_idx))
    selected = order[
        np.flatnonzero(mark_run_starts(query_idx[order]))[:, None] + np.arange(k)
    ]
    return scores[selected], ids[selected]


def _reorder_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> np.ndarray:
    """Reorder documents by recursive bisection along a high-variance direction to tighten the block bounds."""
    if len(rows) <= block_size:
        return rows
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    centred /= max(np.abs(centred).max(), 1)
    direction = centred.T @ (centred @ centred[0])
    rows = rows[np.argsort(centred @ direction, kind="stable")]
    mid = (len(rows) // block_size + 1) // 2 * block_size
    return np.concatenate(
        [
            _reorder_by_similarity(vectors, half, block_size)
            for half in (rows[:mid], rows[mid:])
        ]
    )
