"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, 2004) over many small buckets.

Multikey quicksort orders the suffixes by their first few machine words. Groups that are still tied
have long common prefixes and are sorted with blind tries, which read a suffix only at branching bits
and in one comparison per insertion attempt. Each NumPy operation processes all buckets together.
"""

import numpy as np

from footfall.llm.texts import sliding_int64_view, lengths_to_offsets, expand_ranges

SHALLOW_WORDS = 2


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes, which must lie within ``text``.

    ``starts`` holds the suffix positions, grouped by bucket. Returns the suffix array, as indices into
    ``starts``, and a mask of the entries that share their first ``depth`` bytes with the previous entry.
    """
    suffixes = _Suffixes(text, starts, depth)
    order = np.arange(len(starts))
    ties = np.zeros(len(starts), bool)
    tied_starts, tied_sizes = _multikey_quicksort(
        suffixes, order, lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes
    )
    positions = expand_ranges(tied_starts, tied_sizes)
    members = order[positions]
    ranks = _BlindTries(suffixes, members, tied_sizes).ranks()
    rank_order = np.argsort(ranks)
    order[positions] = members[rank_order]
    ties[positions[1:]] = np.diff(ranks[rank_order]) == 0
    return order, ties


class _Suffixes:
    """Suffixes truncated to ``depth`` bytes and read as big-endian 64-bit words, preserving lexicographic order."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self.text = text
        self.starts = starts
        self.words = sliding_int64_view(text, ">u8")
        self.masks = np.frombuffer(
            (b"\xff" * depth).ljust(-(-depth // 8) * 8, b"\0"), ">u8"
        ).astype(np.uint64)
        self.shallow = min(SHALLOW_WORDS, len(self.masks))

    def word(self, suffix_ids: np.ndarray, index: np.ndarray | int) -> np.ndarray:
        return self.words[self.starts[suffix_ids] + 8 * index] & self.masks[index]

    def bit(self, suffix_ids: np.ndarray, index: np.ndarray) -> np.ndarray:
        return (
            self.text[self.starts[suffix_ids] + (index >> 3)] >> (7 - (index & 7)) & 1
        )

    def first_deep_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair's first differing bit after the shallow words, or -1 if there is none."""
        mismatch_bits = np.full(len(left), -1)
        tied_pairs = np.arange(len(left))
        for index in range(self.shallow, len(self.masks)):
            difference = self.word(left[tied_pairs], index) ^ self.word(
                right[tied_pairs], index
            )
            differs = difference != 0
            bits = np.unpackbits(
                difference[differs].astype(">u8").view(np.uint8)
            ).reshape(-1, 64)
            mismatch_bits[tied_pairs[differs]] = 64 * index + bits.argmax(axis=1)
            tied_pairs = tied_pairs[~differs]
        return mismatch_bits


def _multikey_quicksort(
    suffixes: _Suffixes, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``order`` in place to the shallow depth, and return the ranges that are still tied."""
    rng = np.random.default_rng(0)
    depths = np.zeros(len(sizes), np.int64)
    tied_starts = [starts[:0]]
    tied_sizes = [sizes[:0]]
    while (active := (sizes > 1) & (depths < suffixes.shallow)).any():
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
        positions = expand_ranges(starts, sizes)
        members = order[positions]
        keys = suffixes.word(members, np.repeat(depths, sizes))
        pivots = np.repeat(
            keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        # Three-way partition each range around its pivot. Only the equal partition advances to the next word.
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = members[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        starts = positions.take(lengths_to_offsets(sizes)[:-1], mode="clip")
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        tied = (sizes > 1) & (depths == suffixes.shallow)
        tied_starts.append(starts[tied])
        tied_sizes.append(sizes[tied])
    return np.concatenate(tied_starts), np.concatenate(tied_sizes)


class _BlindTries:
    """One binary blind trie for each group of ``members``.

    A node stores only the bit index at which its two subtrees differ. ``slots`` holds the roots followed by
    the two children of each node; an entry is a node index, or ``~i`` for the leaf of member ``i``.
    """

    def __init__(self, suffixes: _Suffixes, members: np.ndarray, sizes: np.ndarray):
        self.suffixes = suffixes
        self.members = members
        self.n_tries = len(sizes)
        self.n_nodes = 0
        self.bits = np.empty(len(members), np.int64)
        self.slots = np.empty(len(sizes) + 2 * len(members), np.int64)
        self.leaf_of = np.arange(len(members))
        group_starts = lengths_to_offsets(sizes)[:-1]
        self.slots[: len(sizes)] = ~group_starts
        pending = expand_ranges(group_starts + 1, sizes - 1)
        roots = np.repeat(np.arange(len(sizes)), sizes - 1)
        while len(pending):
            pending, roots = self._insert(pending, roots)

    def _descend(
        self,
        pending: np.ndarray,
        slots: np.ndarray,
        stop_bits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Follow each member's bits to a leaf, or to the first node that branches at or after its stop bit."""
        slots, active = slots.copy(), np.arange(len(slots))
        while len(active := active[self.slots[slots[active]] >= 0]):
            nodes = self.slots[slots[active]]
            if stop_bits is not None:
                can_descend = self.bits[nodes] < stop_bits[active]
                active = active[can_descend]
                nodes = nodes[can_descend]
            branches = self.suffixes.bit(
                self.members[pending[active]], self.bits[nodes]
            )
            slots[active] = self.n_tries + 2 * nodes + branches
        return slots

    def _insert(
        self, pending: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert at most one pending member per edge. Return the remaining members and the edges they reached."""
        leaves = ~self.slots[self._descend(pending, roots)]
        mismatch_bits = self.suffixes.first_deep_difference(
            self.members[pending], self.members[leaves]
        )
        is_duplicate = mismatch_bits < 0
        self.leaf_of[pending[is_duplicate]] = leaves[is_duplicate]
        pending = pending[~is_duplicate]
        mismatch_bits = mismatch_bits[~is_duplicate]
        target_edges = self._descend(pending, roots[~is_duplicate], mismatch_bits)
        edges, inserted = np.unique(target_edges, return_index=True)
        nodes = self.n_nodes + np.arange(len(edges))
        self.n_nodes += len(edges)
        branches = self.suffixes.bit(
            self.members[pending[inserted]], mismatch_bits[inserted]
        )
        self.bits[nodes] = mismatch_bits[inserted]
        self.slots[self.n_tries + 2 * nodes + branches] = ~pending[inserted]
        self.slots[self.n_tries + 2 * nodes + 1 - branches] = self.slots[edges]
        self.slots[edges] = nodes
        return np.delete(pending, inserted), np.delete(target_edges, inserted)

    def ranks(self) -> np.ndarray:
        """Return the rank of each member's leaf in a left-to-right traversal of all tries."""
        frontier = self.slots[: self.n_tries]
        while (is_internal := frontier >= 0).any():
            children = self.slots[self.n_tries :].reshape(-1, 2)[frontier[is_internal]]
            frontier = np.repeat(frontier, 1 + is_internal)
            frontier[frontier >= 0] = children.ravel()
        ranks = np.empty(len(self.members), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self.leaf_of]
