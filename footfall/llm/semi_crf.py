"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed segment features.

A labelling splits a token sequence into typed segments. Its score is the sum of the feature weights
of each segment and the transition weights between adjacent types. Features may describe a whole segment.
Type 0 is "outside" and spans one token; an entity spans up to ``MAX_SEGMENT_LENGTH`` tokens.

Sequences are concatenated and delimited by ``offsets``. ``feature_fn(last_tokens)`` returns the feature
ids, below ``N_FEATURES``, of the segments ending at each given token, shaped (token, length, feature).
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from footfall.llm.texts import iter_batch_ranges, lengths_to_offsets

MAX_SEGMENT_LENGTH = 8
N_FEATURES = 1 << 16
# Number of tokens whose segments are scored at a time.
_CHUNK_SIZE = 1024

FeatureFn = Callable[[np.ndarray], np.ndarray]
# (start token, exclusive end token, type)
Segment = tuple[int, int, int]


class SemiCrf(NamedTuple):
    """Model parameters: ``weights`` indexed by (feature, type) and ``transitions`` by (type, next type)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, feature_ids: np.ndarray) -> np.ndarray:
        """Compute segment scores shaped (..., length, type) from feature ids shaped (..., length, feature)."""
        scores = sum(
            self.weights.take(feature_ids[..., index], axis=0)
            for index in range(feature_ids.shape[-1])
        ).astype(float)
        scores[..., 1:, 0] = -np.inf
        return scores

    def decode(self, feature_fn: FeatureFn, offsets: np.ndarray) -> list[Segment]:
        """Return the entities in each sequence's highest-scoring labelling, batching sequences of similar length."""
        lengths, entities = np.diff(offsets), []
        for length_bucket in np.unique(np.frexp(lengths[lengths > 0])[1]):
            seq_ids = np.flatnonzero(np.frexp(lengths)[1] == length_bucket)
            for start, stop in iter_batch_ranges(
                lengths_to_offsets(lengths[seq_ids]), 8 * _CHUNK_SIZE
            ):
                entities += self._viterbi(
                    feature_fn,
                    offsets[seq_ids[start:stop]],
                    lengths[seq_ids[start:stop]],
                )
        return sorted(entities)

    def _scores_by_step(
        self, feature_fn: FeatureFn, tokens: np.ndarray
    ) -> Iterator[np.ndarray]:
        for chunk in np.array_split(
            tokens, min(len(tokens), -(-tokens.size // _CHUNK_SIZE))
        ):
            yield from self.scores(feature_fn(chunk.ravel())).reshape(
                *chunk.shape, MAX_SEGMENT_LENGTH, -1
            )

    def _viterbi(
        self, feature_fn: FeatureFn, starts: np.ndarray, lengths: np.ndarray
    ) -> list[Segment]:
        tokens = _padded_token_indices(starts, lengths)
        n_types = len(self.transitions)
        best_length, best_prev_type = np.zeros(
            (2, len(tokens) + 1, len(starts), n_types), np.int8
        )
        # For each segment length, the best score of the prefix before a segment ending at the current token.
        prefix_scores = np.full((len(starts), MAX_SEGMENT_LENGTH, n_types), -np.inf)
        prefix_scores[:, 0], types = self.transitions[0], np.zeros(len(starts), np.int8)
        for end, scores in enumerate(self._scores_by_step(feature_fn, tokens), 1):
            totals = prefix_scores + scores
            best_scores, best_length[end] = (
                totals.max(axis=1),
                totals.argmax(axis=1) + 1,
            )
            types[lengths == end] = best_scores[lengths == end].argmax(axis=1)
            next_scores = best_scores[:, :, None] + self.transitions
            best_prev_type[end] = next_scores.argmax(axis=1)
            prefix_scores = np.concatenate(
                [next_scores.max(axis=1)[:, None], prefix_scores[:, :-1]], axis=1
            )

        entities, rows, ends = [], np.arange(len(starts)), lengths
        while len(rows):
            seg_starts = ends - best_length[ends, rows, types]
            segments = np.column_stack(
                [starts[rows] + seg_starts, starts[rows] + ends, types]
            )
            entities += map(tuple, segments[types > 0].tolist())
            rows, ends, types = (
                values[seg_starts > 0]
                for values in (
                    rows,
                    seg_starts,
                    best_prev_type[seg_starts, rows, types],
                )
            )
        return entities


def fit_semi_crf(
    feature_fn: FeatureFn,
    offsets: np.ndarray,
    entities: Sequence[Segment],
    n_types: int,
    epochs: int = 3,
    batch_size: int = 48,
    learning_rate: float = 0.4,
) -> SemiCrf:
    """Maximise the conditional likelihood of ``entities`` with AdaGrad, labelling all other tokens "outside"."""
    # Store each ground-truth segment's length and type at its last token.
    true_length = np.ones(offsets[-1], np.int64)
    true_type = np.zeros(offsets[-1], np.int64)
    for entity_start, entity_end, entity_type in entities:
        true_length[entity_start:entity_end], true_type[entity_start:entity_end] = (
            0,
            entity_type,
        )
        true_length[entity_end - 1] = entity_end - entity_start

    model = SemiCrf(
        np.zeros((N_FEATURES, n_types), np.float32), np.zeros((n_types, n_types))
    )
    accumulators = [np.full_like(param, 0.5) for param in model]
    lengths = np.diff(offsets)
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    batches = [
        by_length[start : start + batch_size]
        for start in range(0, len(by_length), batch_size)
    ]
    rng = np.random.default_rng(0)
    for batch in (
        batches[index] for _ in range(epochs) for index in rng.permutation(len(batches))
    ):
        tokens = _padded_token_indices(offsets[batch], lengths[batch])
        feature_ids = feature_fn(tokens.ravel()).reshape(
            *tokens.shape, MAX_SEGMENT_LENGTH, -1
        )
        segment_grad, trans_grad = expected_counts(
            model.scores(feature_ids), model.transitions, lengths[batch]
        )

        steps, rows = np.nonzero(
            (true_length[tokens] > 0)
            & (np.arange(len(tokens))[:, None] < lengths[batch])
        )
        last_tokens = tokens[steps, rows]
        segment_grad[
            steps, rows, true_length[last_tokens] - 1, true_type[last_tokens]
        ] -= 1
        prev_types = np.where(
            steps >= true_length[last_tokens],
            true_type[last_tokens - true_length[last_tokens]],
            0,
        )
        np.subtract.at(trans_grad, (prev_types, true_type[last_tokens]), 1)

        *coords, types = np.nonzero(np.abs(segment_grad) > 1e-4)
        weight_ids, codes = np.unique(
            feature_ids[tuple(coords)] * n_types + types[:, None], return_inverse=True
        )
        weight_grad = np.bincount(
            codes.ravel(),
            np.repeat(segment_grad[(*coords, types)], feature_ids.shape[-1]),
        )
        for param, acc, index, grad in zip(
            model,
            accumulators,
            [weight_ids, slice(None)],
            [weight_grad, trans_grad.ravel()],
        ):
            acc.ravel()[index] += grad**2
            param.ravel()[index] -= learning_rate * grad / np.sqrt(acc.ravel()[index])
    return model


def expected_counts(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` and the marginals are shaped (last token, sequence, length, type).
    """
    n_steps, n_sequences, _, n_types = scores.shape
    scores = scores.transpose(0, 2, 1, 3)
    exp_transitions = np.exp(transitions)
    # Log-space forward scores per token: before a segment starting there, and including one ending there.
    alpha_start = np.full((n_steps + 1, n_sequences, n_types), -np.inf)
    alpha_end = np.empty((n_steps, n_sequences, n_types))
    alpha_start[0] = transitions[0]
    for step in range(n_steps):
        totals = alpha_start[step::-1][:MAX_SEGMENT_LENGTH] + scores[step, : step + 1]
        max_score = totals.max(axis=0)
        alpha_end[step] = max_score + np.log(np.exp(totals - max_score).sum(axis=0))
        max_score = alpha_end[step].max(axis=1, keepdims=True)
        alpha_start[step + 1] = max_score + np.log(
            np.exp(alpha_end[step] - max_score) @ exp_transitions
        )

    marginals = np.zeros_like(scores)
    start_probs = np.zeros_like(alpha_start)
    trans_counts = np.zeros_like(exp_transitions)
    for step in reversed(range(n_steps)):
        forward_probs = np.exp(
            alpha_end[step] - alpha_end[step].max(axis=1, keepdims=True)
        )
        forward_probs /= forward_probs.sum(axis=1, keepdims=True)
        scaled_beta = start_probs[step + 1] / (forward_probs @ exp_transitions)
        trans_counts += exp_transitions * (forward_probs.T @ scaled_beta)
        end_probs = forward_probs * (
            scaled_beta @ exp_transitions.T + (lengths == step + 1)[:, None]
        )
        totals = alpha_start[step::-1][:MAX_SEGMENT_LENGTH] + scores[step, : step + 1]
        marginals[step, : step + 1] = end_probs * np.exp(totals - alpha_end[step])
        start_probs[step::-1][:MAX_SEGMENT_LENGTH] += marginals[step, : step + 1]
    trans_counts[0] += start_probs[0].sum(axis=0)
    return marginals.transpose(0, 2, 1, 3), trans_counts


def _padded_token_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return token indices shaped (step, sequence), padding shorter sequences with their last token."""
    return starts + np.minimum(np.arange(lengths.max())[:, None], lengths - 1)
