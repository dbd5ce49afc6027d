"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in numpy.

Sequences are concatenated and processed as a batch. Each word is a list of feature indices.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tasklane.llm.arrays import counts_to_offsets, counts_to_group_ids, ranges

_STEPS = 150
_SEQUENCES_PER_STEP = 48
_SEQUENCE_WORDS = 48
_WEIGHT_RATE, _TRANSITION_RATE = 0.1, 0.5


@dataclass(frozen=True)
class Features:
    """Feature indices per word. Word i has `numbers[bounds[i]:bounds[i + 1]]`, never empty."""

    numbers: np.ndarray
    bounds: np.ndarray

    def take(self, word_indices: np.ndarray) -> Features:
        """Return the features of the words at `word_indices`."""
        counts = self.bounds[word_indices + 1] - self.bounds[word_indices]
        return Features(
            self.numbers[ranges(self.bounds[word_indices], counts)],
            counts_to_offsets(counts),
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with a weight per label and feature, and a transition score per pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        word_indices: np.ndarray,
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> LinearChainCRF:
        """Maximise the likelihood of random windows of one long labelled sequence with AdaGrad.

        `word_indices` indexes into `features`, and `shape` is `(n_labels, n_features)`.
        """
        model = cls(np.zeros(shape, np.float32), np.zeros((shape[0], shape[0])))
        weight_grad_sq = np.ones_like(model.weights)
        transition_grad_sq = np.ones_like(model.transitions)
        lengths = np.full(_SEQUENCES_PER_STEP, min(_SEQUENCE_WORDS, len(word_indices)))
        rng = np.random.default_rng(0)
        for _ in range(_STEPS):
            batch = ranges(rng.integers(len(word_indices) - lengths + 1), lengths)
            batch_features = features.take(word_indices[batch])
            targets = labels[batch]
            errors, transition_grad = forward_backward(
                model.emissions(batch_features), model.transitions, lengths
            )
            errors[np.arange(len(targets)), targets] -= 1
            target_seqs = targets.reshape(len(lengths), -1)
            np.subtract.at(
                transition_grad, (target_seqs[:, :-1], target_seqs[:, 1:]), 1
            )
            transition_grad_sq += transition_grad**2
            model.transitions[:] -= (
                _TRANSITION_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
            active_features, inverse = np.unique(
                batch_features.numbers, return_inverse=True
            )
            word_positions = counts_to_group_ids(np.diff(batch_features.bounds))
            weight_grad = np.array(
                [np.bincount(inverse, error[word_positions]) for error in errors.T]
            )
            weight_grad_sq[:, active_features] += weight_grad**2
            updates = (
                _WEIGHT_RATE * weight_grad / np.sqrt(weight_grad_sq[:, active_features])
            )
            model.weights[:, active_features] -= updates
        return model

    def emissions(self, features: Features) -> np.ndarray:
        """Return the emission score for each word and label."""
        starts = features.bounds[:-1]
        scores = [
            np.add.reduceat(row.take(features.numbers), starts) for row in self.weights
        ]
        return np.column_stack(scores).astype(np.float64)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the total expected transition counts.

    Words are packed by position, longest sequence first, so each step of the forward or backward
    pass advances all active sequences with a single matrix product.
    """
    positions = ranges(np.zeros_like(lengths), lengths)
    step_offsets = counts_to_offsets(np.bincount(positions))
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[positions] + np.repeat(ranks, lengths)
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(
            step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
        )
    ]
    potentials = np.empty_like(emissions)
    potentials[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(exp_transitions), 1))

    forward = potentials / (potentials @ ones)
    for prev, curr in steps:
        unscaled = (forward[prev] @ exp_transitions) * potentials[curr]
        scale = unscaled @ ones
        forward[curr] = unscaled / scale
        potentials[curr] /= scale
    backward = np.ones_like(forward)
    transition_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        message = backward[curr] * potentials[curr]
        backward[prev] = message @ exp_transitions.T
        transition_sums += forward[prev].T @ message
    return (forward * backward)[packed_indices], transition_sums * exp_transitions
