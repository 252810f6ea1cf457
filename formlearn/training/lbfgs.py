"""Limited-memory BFGS for linear softmax models.

With unscaled features, gradient descent can take thousands of passes to converge, and on a large
table those passes dominate the cost. L-BFGS estimates curvature from its recent steps, using the
Hessian diagonal as the initial approximation. Memory usage is linear in the number of weights.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np

from formlearn.training.blocks import Block, TrainingBlocks
from formlearn.training.descent import TrainingState, HistoryEntry
from formlearn.training.network import Network

_HISTORY_SIZE = 30
# All candidate step lengths are evaluated in one pass, so the line search needs no extra passes.
_STEP_LENGTHS = np.array([4.0, 2.0, 1.0, 0.5, 0.125])
_MIN_CURVATURE = 1e-10


class NotConvergedError(RuntimeError):
    """Raised when training reaches the maximum number of passes without converging."""

    def __init__(self, gradient_norm: float, progress: TrainingState):
        super().__init__(
            f"No convergence after {progress.epochs_done} passes: "
            f"the largest derivative is still {gradient_norm:.3g}"
        )
        self.progress = progress


def minimize(
    blocks: TrainingBlocks, network: Network, tolerance: float, max_passes: int
) -> tuple[Network, TrainingState]:
    """Minimize a linear model's loss until the gradient's infinity norm is at most `tolerance`.

    The history has one entry per pass, with the accepted step length and the resulting loss.
    """
    if len(network.sizes) > 2:
        raise ValueError("Only a model without hidden layers has a single optimum")
    n_weights = len(network.weights)
    corrections = deque(maxlen=_HISTORY_SIZE)
    progress, step_lengths = TrainingState(), np.zeros(1)
    direction, gradient = np.zeros(n_weights), np.zeros(n_weights)
    loss = gradient_norm = np.inf

    while gradient_norm > tolerance:
        if progress.epochs_done == max_passes:
            raise NotConvergedError(gradient_norm, progress)
        trials = [
            replace(network, weights=network.weights + step * direction)
            for step in step_lengths
        ]
        total = blocks.sum_blocks(partial(_compute_line_search_sums, trials))
        means = total[1:].reshape(len(trials), -1) / total[0]
        objectives = means[:, : 1 + n_weights] + [trial.penalty() for trial in trials]
        gradient_norms = np.abs(objectives[:, 1:]).max(axis=1)
        best = np.lexsort((objectives[:, 0], gradient_norms > tolerance))[0]

        if objectives[best, 0] < loss or gradient_norms[best] <= tolerance:
            step, gradient_diff = (
                step_lengths[best] * direction,
                objectives[best, 1:] - gradient,
            )
            if step @ gradient_diff > 0:
                corrections.append((step, gradient_diff))
            network, gradient_norm = trials[best], gradient_norms[best]
            loss = objectives[best, 0]
            gradient = objectives[best, 1:]
            curvature = (
                means[best, 1 + n_weights :] + network.regularization + _MIN_CURVATURE
            )
            direction = -_apply_inverse_hessian(gradient, corrections, curvature)
            step_length, step_lengths = step_lengths[best], _STEP_LENGTHS
        else:
            step_length, step_lengths = 0.0, step_lengths / 64
        entry = HistoryEntry(
            progress.epochs_done, 0, float(total[0]), float(step_length), float(loss)
        )
        progress.history.append(entry)
        progress.epochs_done += 1
    return network, progress


def _apply_inverse_hessian(
    vector: np.ndarray, corrections: Sequence, diagonal: np.ndarray
) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion of Nocedal (1980)."""
    alphas = []
    for step, gradient_diff in reversed(corrections):
        alphas.append(step @ vector / (step @ gradient_diff))
        vector = vector - alphas[-1] * gradient_diff
    vector = vector / diagonal
    for step, gradient_diff in corrections:
        vector = (
            vector
            + (alphas.pop() - gradient_diff @ vector / (step @ gradient_diff)) * step
        )
    return vector


def _compute_line_search_sums(networks: list[Network], block: Block) -> np.ndarray:
    """Return the total row weight and each network's summed loss, gradient and Hessian diagonal."""
    squared_features = np.column_stack(
        [np.ones(len(block.features)), np.square(block.features)]
    )
    target_sums = block.targets.sum(axis=1, keepdims=True)
    sums = [[block.weights.sum()]]
    for network in networks:
        probabilities = np.exp(network.forward(block.features)[0])
        diagonal = squared_features.T @ (
            target_sums * probabilities * (1 - probabilities)
        )
        sums += [network.loss_sums(block.features, block.targets), diagonal.ravel()]
    return np.concatenate(sums)
