"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.005
# Every Nth example is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 4, 81)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        return _forward((features - self.centre) / self.scale, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train a network deterministically on examples that are already in random order.

    The temperature is chosen to minimise log-loss on a held-out set (Guo et al., "On calibration
    of modern neural networks", 2017). With no examples, the network always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    weights = (
        rng.normal(0, (2 / n_features) ** 0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    network = Network(
        features.mean(axis=0, dtype=float), features.std(axis=0) + 1e-3, weights
    )
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    _optimize_with_adam(
        weights,
        (features[~is_holdout] - network.centre) / network.scale,
        labels[~is_holdout],
        rng,
    )
    if not is_holdout.any():
        return network
    margins = network.logits(features[is_holdout]) * (2 * labels[is_holdout] - 1)
    losses = np.logaddexp(0, -margins / _TEMPERATURES[:, None]).sum(axis=1)
    # Weakly regularise the temperature towards 1 to avoid overconfidence on a small held-out set.
    best_index = np.argmin(losses + np.log(_TEMPERATURES) ** 2)
    return replace(network, temperature=float(_TEMPERATURES[best_index]))


def _optimize_with_adam(
    weights: tuple, inputs: np.ndarray, labels: np.ndarray, rng
) -> None:
    """Minimise log-loss with mini-batch Adam and learning rate decay, updating weights in place."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(inputs[batch], weights)
        errors = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_errors = np.outer(errors, weights[2]) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_errors + _WEIGHT_DECAY * weights[0],
            hidden_errors.sum(axis=0),
            errors @ hidden + _WEIGHT_DECAY * weights[2],
            errors.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(inputs: np.ndarray, weights: tuple) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
