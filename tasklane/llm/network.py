"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 1e-2
_WEIGHT_DECAY = 1e-3
_MAX_DEVIATIONS = 6
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one hidden ReLU layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> MLPClassifier:
        """Train the weights on 80% of each class and calibrate the temperature on the rest."""
        is_held_out = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            is_held_out[class_indices[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]] = True
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        parameters = (
            rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
            np.zeros(1),
        )
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-6, parameters)
        network._train(features[~is_held_out], labels[~is_held_out], rng)
        return network.calibrated(features[is_held_out], labels[is_held_out])

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return the network with the temperature that minimises log loss on held-out examples.

        Labels are Laplace-smoothed; otherwise a perfectly classified sample would push the
        probabilities towards 0 and 1.
        """
        if len(labels) == 0:
            return self
        targets = (labels * len(labels) + 1) / (len(labels) + 2)
        logits = self._forward(self._standardised(features))[1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(
            self._forward(self._standardised(features))[1] / self.temperature
        )

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden_weights, _, output_weights, _ = self.parameters
        hidden, logits = self._forward(inputs)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
        return (
            inputs.T @ grad_hidden + _WEIGHT_DECAY * hidden_weights,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + _WEIGHT_DECAY * output_weights,
            grad_logits.sum(keepdims=True),
        )

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy with Adam on random mini-batches, updating parameters in place."""
        inputs = self._standardised(features)
        moments = [np.zeros((2, *param.shape)) for param in self.parameters]
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            gradients = self._gradients(inputs[batch], labels[batch])
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                self.parameters, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
