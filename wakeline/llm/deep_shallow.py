"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a given depth.

Multikey quicksort orders most suffixes by their first few bytes. Groups still tied at that shallow depth have
long common prefixes and are sorted with blind tries, which inspect only the bits where suffixes branch.
Each step is vectorized across all groups with NumPy.
"""

import numpy as np

from wakeline.llm.arrays import read_uint64_windows, lengths_to_offsets


def suffix_ranks(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, ordered by bucket and then by ``depth`` bytes.

    A rank is the number of smaller suffixes, so ties share a rank. Each suffix must be at least ``depth`` bytes long.
    """
    suffixes = _Suffixes(text, starts, depth)
    ranks = lengths_to_offsets(np.bincount(buckets))[buckets]
    shuffled = np.random.default_rng(0).permutation(len(starts))
    _multikey_quicksort(suffixes, ranks, shuffled, min(shallow_depth, depth))
    tied = shuffled[np.bincount(ranks)[ranks[shuffled]] > 1]
    if shallow_depth < depth and len(tied):
        ranks[tied] += _BlindTries(suffixes, tied, ranks[tied], shallow_depth).ranks()
    return ranks


class _Suffixes:
    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int) -> None:
        self._text = text
        self._symbols = read_uint64_windows(text).astype(np.uint64)
        self._places = starts
        self._depth = depth

    def symbol(self, suffix_idx: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Read eight bytes at ``offset`` in each suffix, zeroing any beyond the sort depth."""
        symbols = self._symbols[self._places[suffix_idx] + offset]
        if np.max(offset) + 8 <= self._depth:
            return symbols
        excess_bits = np.uint64(8 * np.maximum(offset + 8 - self._depth, 0))
        return symbols >> excess_bits << excess_bits

    def bit(self, suffix_idx: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self._text[self._places[suffix_idx] + (position >> 3)] >> (~position & 7)
            & 1
        )

    def first_difference(
        self, left: np.ndarray, right: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return each suffix pair's first differing bit position after ``prefix_length`` bytes, or -1 if none."""
        position = np.full(len(left), -1)
        tied = np.arange(len(left))
        for offset in range(prefix_length, self._depth, 8):
            difference = self.symbol(left[tied], offset) ^ self.symbol(
                right[tied], offset
            )
            differs = difference != 0
            low_mask = difference[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                low_mask |= low_mask >> np.uint64(shift)
            position[tied[differs]] = (
                8 * offset + 64 - np.bitwise_count(low_mask).astype(np.int64)
            )
            tied = tied[~differs]
        return position


def _multikey_quicksort(
    suffixes: _Suffixes, ranks: np.ndarray, active: np.ndarray, shallow_depth: int
) -> None:
    """Three-way partition each equal-rank group around a pivot, advancing the equal partition to its next symbol."""
    pivots = np.empty(len(ranks), np.uint64)
    offset = np.zeros(len(active), np.int64)
    sizes = np.zeros(3 * len(ranks), np.int32)
    while len(active):
        rank = ranks[active]
        symbol = suffixes.symbol(active, offset)
        pivots[rank] = symbol
        pivot = pivots[rank]
        gt_pivot = symbol > pivot
        ge_pivot = symbol >= pivot
        lower_partition = 3 * rank
        partition = lower_partition + gt_pivot + ge_pivot
        np.add.at(sizes, partition, np.int32(1))
        ranks[active] = (
            rank
            + ge_pivot * sizes[lower_partition]
            + gt_pivot * sizes[lower_partition + 1]
        )
        offset += 8 * (gt_pivot != ge_pivot)
        unresolved = np.flatnonzero((sizes[partition] > 1) & (offset < shallow_depth))
        sizes[partition] = 0
        active = active[unresolved]
        offset = offset[unresolved]


class _BlindTries:
    """A binary Patricia trie for each group of suffixes.

    Each slot of ``_links`` holds a leaf (the bitwise complement of a member index) or a node index. Node ``n`` tests
    bit ``_tested[n]`` and has its children in slots ``2n`` and ``2n + 1``. Root slots follow all child slots.
    """

    def __init__(
        self,
        suffixes: _Suffixes,
        members: np.ndarray,
        groups: np.ndarray,
        prefix_length: int,
    ) -> None:
        self._suffixes, self._members = suffixes, members
        _, first_members, trie_idx = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._roots = 2 * len(members) + trie_idx
        self._links = np.append(np.zeros(2 * len(members), np.int64), ~first_members)
        self._tested = np.zeros(len(members), np.int64)
        self._insert(np.delete(np.arange(len(members)), first_members), prefix_length)

    def ranks(self) -> np.ndarray:
        """Return each member's rank within its trie: the number of members in leaves to its left."""
        ranks = np.zeros(len(self._members), np.int64)
        active, slot = np.arange(len(ranks)), self._roots
        while (is_internal := self._links[slot] >= 0).any():
            active = active[is_internal]
            node = self._links[slot[is_internal]]
            branch = self._suffixes.bit(self._members[active], self._tested[node])
            slot = 2 * node + branch
            ranks[active] += branch * np.bincount(slot)[2 * node]
        return ranks

    def _insert(self, pending: np.ndarray, prefix_length: int) -> None:
        """Insert suffixes, at most one per edge per round, comparing each only with the leaf found by blind search."""
        n_nodes = 0
        while len(pending):
            leaves = ~self._links[self._walk(pending, np.full(len(pending), np.inf))]
            critical_bit = self._suffixes.first_difference(
                self._members[pending], self._members[leaves], prefix_length
            )
            pending = pending[critical_bit >= 0]
            critical_bit = critical_bit[critical_bit >= 0]

            slots, selected = np.unique(
                self._walk(pending, critical_bit), return_index=True
            )
            nodes = n_nodes + np.arange(len(slots))
            branch = self._suffixes.bit(
                self._members[pending[selected]], critical_bit[selected]
            )
            self._tested[nodes] = critical_bit[selected]
            self._links[2 * nodes + branch] = ~pending[selected]
            self._links[2 * nodes + 1 - branch] = self._links[slots]
            self._links[slots] = nodes
            n_nodes = n_nodes + len(nodes)
            pending = np.delete(pending, selected)

    def _walk(self, member_idx: np.ndarray, bit_limit: np.ndarray) -> np.ndarray:
        """Return the slot where each member reaches a leaf or a node testing a bit at or beyond its ``bit_limit``."""
        slots = self._roots[member_idx]
        active = np.arange(len(member_idx))
        while len(active):
            node = self._links[slots[active]]
            should_descend = (node >= 0) & (self._tested[node] < bit_limit[active])
            active = active[should_descend]
            node = node[should_descend]
            slots[active] = 2 * node + self._suffixes.bit(
                self._members[member_idx[active]], self._tested[node]
            )
        return slots
