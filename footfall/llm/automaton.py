"""Tokenization automaton built from a list of BPE merges (Berglund, Martens and van der Merwe, 2024).

Its arcs are labelled with tokens, and it accepts exactly the token sequences that BPE can produce, so
each word has exactly one accepting path. Construction starts from a single state with a self-loop for
every byte. Each merge ``u v`` adds an arc ``uv`` parallel to every path ``u, v``, and redirects ``u`` to a
new copy of its target state without the arc ``v``.

All arcs for a token lead to the same state, so the table stores only the arcs missing from each such
state. Arcs are numbered so that those a merge removes, directly or through later merges, form one range.
"""

from array import array
from bisect import bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from footfall.llm.texts import lengths_to_offsets, offsets_to_segment_ids


class Automaton(NamedTuple):
    """Flat lookup tables, indexed by token id unless noted. One extra id represents the start of a word."""

    lengths: np.ndarray
    arcs: np.ndarray
    # The state after token t has no arc a if an odd number of these bounds are at most t * len(arcs) + a.
    gaps: np.ndarray
    # A byte trie of the labels supplies candidate arcs. Per node and block of 64 byte values, branches is a child
    # bitmap and eldest is the first child's index; per node, longest is the longest token on the path from the root.
    branches: np.ndarray
    eldest: np.ndarray
    longest: np.ndarray
    # The longest token that is a proper prefix of each token, or -1 if there is none.
    shorter: np.ndarray

    def walk(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens on each word's accepting path, and their offsets. Vectorized across all words.

        The longest match is tried first. Each prefix also has exactly one accepting path, so backtracking
        never retries an abandoned position, and the number of steps is linear in the word length.
        """
        longest_matches = self._longest_labels(data, offsets)
        path_tokens = np.full(len(data), -1, np.int32)
        is_nonempty = offsets[1:] > offsets[:-1]
        starts, stops = offsets[:-1][is_nonempty], offsets[1:][is_nonempty]
        positions, tokens = starts.copy(), longest_matches[starts]
        while len(positions):
            # Each token on the path is stored at the position of its last byte.
            states = np.where(
                positions > starts, path_tokens[positions - 1], len(self.arcs) - 1
            ).astype(np.int64)
            backtracking = np.flatnonzero(tokens < 0)
            advancing = np.flatnonzero((tokens >= 0) & self._has_arc(states, tokens))
            path_tokens[positions[backtracking] - 1], tokens[backtracking] = (
                -1,
                states[backtracking],
            )
            positions[backtracking] -= self.lengths[tokens[backtracking]]
            positions[advancing] += self.lengths[tokens[advancing]]
            path_tokens[positions[advancing] - 1] = tokens[advancing]
            tokens = self.shorter[tokens]
            tokens[advancing] = longest_matches[positions[advancing]]
            if not (is_active := positions < stops).all():
                starts, stops, positions, tokens = (
                    values[is_active] for values in (starts, stops, positions, tokens)
                )
        token_ends = np.flatnonzero(path_tokens >= 0)
        return path_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = (states * len(self.arcs) + self.arcs[tokens]).astype(
            self.gaps.dtype
        )
        # Search in ascending order for CPU cache locality.
        order = np.argsort(flat_indices)
        has_arc = np.empty(len(flat_indices), bool)
        has_arc[order] = (
            np.searchsorted(self.gaps, flat_indices[order], "right") & 1 == 0
        )
        return has_arc

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position that does not cross a word boundary."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data) + 1, np.int32)
        remaining_bytes = offsets[1:][offsets_to_segment_ids(offsets)] - starts
        for depth in range(self.lengths.max()):
            byte = data[starts + depth]
            blocks = 4 * nodes[starts] + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            child_bitmaps = self.branches[blocks]
            matched = np.flatnonzero(child_bitmaps & bit)
            starts = starts[matched]
            nodes[starts] = self.eldest[blocks[matched]] + np.bitwise_count(
                child_bitmaps[matched] & (bit[matched] - 1)
            )
            if not len(starts := starts[remaining_bytes[starts] > depth + 1]):
                break
        return self.longest[nodes]


def compile_merges(
    labels: Sequence[bytes], byte_tokens: Sequence[int], merges: Sequence[Sequence[int]]
) -> Automaton:
    """Build the automaton from ``(left, right, merged)`` token id triples, given in priority order."""
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must make a new token out of two earlier ones")
        known_tokens.add(merged)

    # A token's range covers its own arc and the arcs of all tokens that later merges form by extending it.
    range_sizes = [1] * len(labels)
    for left, _, merged in reversed(merges):
        range_sizes[left] += range_sizes[merged]
    arcs = [0] * (len(labels) + 1)
    stops = [0] * len(labels)
    for token, stop in zip(
        byte_tokens, accumulate(range_sizes[token] for token in byte_tokens)
    ):
        arcs[token], stops[token] = stop - range_sizes[token], stop

    target_states = dict.fromkeys(byte_tokens, array("i"))
    for left, right, merged in merges:
        if left in target_states and right in target_states:
            state = target_states[left]
            insert_index = bisect_right(state, arcs[right])
            if insert_index % 2 == 0:
                target_states[merged] = target_states[right]
                target_states[left] = (
                    state[:insert_index]
                    + array("i", [arcs[right], stops[right]])
                    + state[insert_index:]
                )
        arcs[merged], stops[merged] = stops[left] - range_sizes[merged], stops[left]
        stops[left] = arcs[merged]

    index_dtype = np.min_scalar_type(len(arcs) ** 2)
    gaps = np.concatenate(
        [
            np.array(target_states[token], index_dtype) + token * len(arcs)
            for token in sorted(target_states)
        ]
    )
    lengths = np.array([len(label) for label in labels])
    return Automaton(
        lengths, np.array(arcs), gaps, *_build_label_trie(labels, target_states)
    )


def _build_label_trie(
    labels: Sequence[bytes], tokens: Collection[int]
) -> tuple[np.ndarray, ...]:
    """Build the trie arrays. Nodes are numbered breadth-first in byte order, so siblings are contiguous."""
    label_to_token = {labels[token]: token for token in tokens}
    prefixes = {
        label[:size] for label in label_to_token for size in range(1, len(label) + 1)
    }
    prefix_to_node = {b"": 0}
    longest_matches = [-1]
    child_bitmaps = [0] * (4 * len(prefixes) + 4)
    prefix_tokens = np.full(len(labels), -1, np.int32)
    for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
        parent, prefix_to_node[prefix] = prefix_to_node[prefix[:-1]], len(
            longest_matches
        )
        child_bitmaps[4 * parent + (prefix[-1] >> 6)] |= 1 << (prefix[-1] & 63)
        longest_matches.append(label_to_token.get(prefix, longest_matches[parent]))
        if prefix in label_to_token:
            prefix_tokens[label_to_token[prefix]] = longest_matches[parent]
    child_bitmaps = np.array(child_bitmaps, np.uint64)
    first_child = 1 + lengths_to_offsets(
        np.bitwise_count(child_bitmaps).astype(np.int64)
    )
    return (
        child_bitmaps,
        first_child.astype(np.int32),
        np.array(longest_matches, np.int32),
        prefix_tokens,
    )
