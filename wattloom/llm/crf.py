"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences.

Tokens are stored in one flat array, with sequence boundaries in `offsets`. Each token has one feature id per template.
Label 0 means "outside", and every sequence is implicitly padded with an outside token at both ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattloom.llm.optimizer import run_gradient_descent

OUTSIDE_LABEL = 0


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with emission weights `weights[feature, label]` and transition scores `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        n_features: int,
        n_labels: int,
        *,
        penalty: float = 0.1,
        steps: int = 60,
    ) -> ChainCRF:
        """Maximise the conditional likelihood of `labels` under an L2 penalty. `features` has a row per template."""
        observed_features, feature_indices = np.unique(features, return_inverse=True)
        feature_indices = feature_indices.reshape(features.shape)

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = cls(parameters[:-n_labels], parameters[-n_labels:])
            return (
                model.loss_gradient(feature_indices, labels, offsets)
                + penalty * parameters
            )

        fitted = run_gradient_descent(
            compute_gradient,
            np.zeros((len(observed_features) + n_labels, n_labels)),
            steps,
            rate=0.4,
        )
        weights = np.zeros((n_features, n_labels), np.float32)
        weights[observed_features] = fitted[:-n_labels]
        return cls(weights, fitted[-n_labels:].astype(np.float32))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def loss_gradient(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the negative log-likelihood gradient by forward-backward. Weight rows precede transition rows."""
        emissions = self.emissions(features)
        transitions = np.exp(self.transitions)
        emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        non_empty = np.diff(offsets) > 0
        first_tokens = offsets[:-1][non_empty]
        last_tokens = offsets[1:][non_empty] - 1
        steps = _group_tokens_by_step(offsets)

        forward = np.zeros_like(emissions)
        backward = np.zeros_like(emissions)
        forward[first_tokens, OUTSIDE_LABEL], backward[last_tokens] = (
            1,
            transitions[:, OUTSIDE_LABEL],
        )
        for tokens in steps[1:]:
            forward[tokens] = _normalise_rows(
                forward[tokens - 1] @ transitions * emissions[tokens - 1]
            )
        for tokens in steps[:0:-1]:
            backward[tokens - 1] = _normalise_rows(
                backward[tokens] * emissions[tokens] @ transitions.T
            )
        weighted_backward = emissions * backward
        errors = forward @ transitions * weighted_backward
        totals = errors.sum(axis=1, keepdims=True)
        errors /= totals

        transition_grad = transitions * (forward.T @ (weighted_backward / totals))
        transition_grad[:, OUTSIDE_LABEL] += errors[last_tokens].sum(axis=0)
        previous_labels = np.roll(labels, 1)
        previous_labels[first_tokens] = OUTSIDE_LABEL
        np.subtract.at(transition_grad, (previous_labels, labels), 1)
        np.subtract.at(transition_grad, (labels[last_tokens], OUTSIDE_LABEL), 1)
        errors[np.arange(len(labels)), labels] -= 1
        weight_grad = [
            sum(np.bincount(row, error, len(self.weights)) for row in features)
            for error in errors.T.copy()
        ]
        return np.vstack([np.column_stack(weight_grad), transition_grad])

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable labels for each sequence.

        If a token's "outside" score leads by more than transitions could offset, every optimal path labels it outside.
        These tokens split the sequences into short segments, which are decoded as a batch without changing the result.
        """
        scores = self.emissions(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0) + (
            transitions - transitions[[OUTSIDE_LABEL]]
        ).max(axis=1)
        upper_bound = np.maximum.reduce(
            [scores[:, label] + max_gain[label] for label in range(1, len(transitions))]
        )
        candidates = np.flatnonzero(upper_bound > scores[:, OUTSIDE_LABEL])
        is_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        labels = np.full(len(scores), OUTSIDE_LABEL, np.int8)
        labels[candidates] = viterbi(
            scores[candidates],
            transitions,
            np.append(np.flatnonzero(is_start), len(is_start)),
        )
        return labels


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each sequence's best label path, batching all sequences per time step. Sequences must be non-empty."""
    steps = _group_tokens_by_step(offsets)
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores[offsets[:-1]] += transitions[OUTSIDE_LABEL]
    for tokens in steps[1:]:
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    labels = np.zeros(len(scores), np.int8)
    last_tokens = offsets[1:] - 1
    labels[last_tokens] = (
        best_scores[last_tokens] + transitions[:, OUTSIDE_LABEL]
    ).argmax(axis=1)
    for tokens in steps[:0:-1]:
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def _group_tokens_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step: entry i holds the i-th token of every sequence that has one."""
    tokens = offsets[:-1]
    ends = offsets[1:]
    steps = []
    while (active := tokens < ends).any():
        steps.append(tokens[active])
        tokens, ends = tokens[active] + 1, ends[active]
    return steps


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
