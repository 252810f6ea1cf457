"""A dense softmax network, implemented as matrix operations that tasks run on blocks of rows."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

Activation = Callable[[np.ndarray, float], tuple[np.ndarray, np.ndarray]]


def _sigmoid(z: np.ndarray, _leak: float) -> tuple[np.ndarray, np.ndarray]:
    output = 0.5 + 0.5 * np.tanh(0.5 * z)
    return output, output - output * output


def _tanh(z: np.ndarray, _leak: float) -> tuple[np.ndarray, np.ndarray]:
    output = np.tanh(z)
    return output, 1 - output * output


def _relu(z: np.ndarray, _leak: float) -> tuple[np.ndarray, np.ndarray]:
    return z.clip(min=0), z > 0


def _leaky_relu(z: np.ndarray, leak: float) -> tuple[np.ndarray, np.ndarray]:
    slope = np.where(z > 0, 1.0, leak)
    return z * slope, slope


# Activations return their output and derivative at z. ReLU variants use the left derivative at 0.
ACTIVATIONS: dict[str, Activation] = {
    "sigmoid": _sigmoid,
    "tanh": _tanh,
    "relu": _relu,
    "leaky_relu": _leaky_relu,
}


@dataclass
class Network:
    """A feedforward network defined by its layer sizes (input to output) and a flat weight vector.

    Layers are stored consecutively, each as a row-major matrix with the bias in row 0. This matches
    the order of a weight table sorted by `layer`, `i` and `j`.
    """

    sizes: tuple[int, ...]
    weights: np.ndarray
    activation: str = "relu"
    leak: float = 0.01
    regularization: float = 0.0

    def __post_init__(self):
        if min(self.sizes) < 1:
            raise ValueError(
                f"Every layer needs at least one unit, but the sizes are {self.sizes}"
            )
        if len(self.sizes) > 2 and self.activation not in ACTIVATIONS:
            raise ValueError(
                f"Unknown activation {self.activation!r}; use {sorted(ACTIVATIONS)}"
            )

    def layers(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return per-layer matrix views of a flat vector with one value per weight."""
        matrices, start = [], 0
        for n_inputs, n_units in pairwise(self.sizes):
            end = start + (n_inputs + 1) * n_units
            matrices.append(vector[start:end].reshape(n_inputs + 1, n_units))
            start = end
        return matrices

    def with_inputs(self, weight_rows: np.ndarray) -> "Network":
        """Return a copy with new inputs prepended, one per row of `weight_rows`."""
        weights = np.insert(self.weights, self.sizes[1], weight_rows.ravel())
        return replace(
            self,
            sizes=(len(weight_rows) + self.sizes[0], *self.sizes[1:]),
            weights=weights,
        )

    def forward(
        self, features: np.ndarray, offset: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return log-probabilities and each hidden layer's pre-activation z, output and derivative.

        `offset` is the contribution to the first layer's z from inputs whose weights are stored
        elsewhere. Working in log space keeps the loss accurate when a probability would underflow.
        """
        *hidden_layers, output_layer = self.layers(self.weights)
        activations, hidden = features, []
        for layer in hidden_layers:
            z = activations @ layer[1:] + (layer[0] + offset)
            offset = 0.0
            activations, derivative = ACTIVATIONS[self.activation](z, self.leak)
            hidden.append((z, activations, derivative))
        logits = activations @ output_layer[1:] + (output_layer[0] + offset)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)), hidden

    def loss_sums(self, features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the summed cross-entropy loss, followed by its gradient. Targets may be soft."""
        return self.backward(features, targets)[0]

    def backward(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        offset: np.ndarray | float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `loss_sums` and each row's loss gradient with respect to the first layer's z."""
        log_probabilities, hidden = self.forward(features, offset)
        sums = np.empty(1 + len(self.weights))
        sums[0] = -(targets * log_probabilities).sum()
        layers = self.layers(self.weights)
        gradients = self.layers(sums[1:])
        error = np.exp(log_probabilities) * targets.sum(axis=1, keepdims=True) - targets
        for depth in reversed(range(len(layers))):
            _, inputs, derivative = (
                hidden[depth - 1] if depth else (None, features, None)
            )
            gradients[depth][0] = error.sum(axis=0)
            gradients[depth][1:] = inputs.T @ error
            if depth:
                error = (error @ layers[depth][1:].T) * derivative
        return sums, error

    def penalty(self) -> np.ndarray:
        """Return the L2 penalty (excluding biases), followed by its gradient."""
        terms = np.concatenate([[0.0], self.regularization * self.weights])
        for layer in self.layers(terms[1:]):
            layer[0] = 0
        terms[0] = terms[1:] @ self.weights / 2
        return terms


def weight_coordinates(sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Return each weight's `layer` (1-based), input `i` (0 is the bias) and unit `j` (1-based)."""
    grids = [
        np.mgrid[layer : layer + 1, : n_inputs + 1, 1 : n_units + 1].reshape(3, -1)
        for layer, (n_inputs, n_units) in enumerate(pairwise(sizes), start=1)
    ]
    return dict(zip(("layer", "i", "j"), np.hstack(grids).astype(np.int32)))


def initialize_weights(sizes: tuple[int, ...], seed: int) -> np.ndarray:
    """Return Glorot uniform weights with zero biases, or all zeros for a linear model."""
    coords = weight_coordinates(sizes)
    if len(sizes) == 2:
        return np.zeros(len(coords["i"]))
    bound = np.sqrt(
        6 / (np.take(sizes, coords["layer"] - 1) + np.take(sizes, coords["layer"]))
    )
    return np.where(
        coords["i"] > 0, np.random.default_rng(seed).uniform(-bound, bound), 0.0
    )
