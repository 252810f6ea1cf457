"""Gradient descent for multiple networks that share each pass over the training data."""

import copy
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from formlearn.training.blocks import Block, TrainingBlocks
from formlearn.training.network import Network
from formlearn.training.optimizers import Moments, Sgd

_log = logging.getLogger(__name__)


class HistoryEntry(NamedTuple):
    """A training history record. `loss` includes the penalty and is measured before the update."""

    epoch: int
    batch: int
    n: float
    learning_rate: float
    loss: float


@dataclass
class TrainingState:
    """The state needed to resume a run (excluding weights), plus its history and settings."""

    epochs_done: int = 0
    n_updates: int = 0
    moments: Moments = field(default_factory=dict)
    history: list[HistoryEntry] = field(default_factory=list)
    settings: dict = field(default_factory=dict)


@dataclass
class TrainingRun:
    """A network with its training state, optimizer and per-epoch learning rates."""

    network: Network
    progress: TrainingState
    optimizer: Sgd
    rates: list[float]
    batch_size: int | None = None
    max_gradient_norm: float | None = None

    def __post_init__(self):
        if set(self.progress.moments) != set(self.optimizer.moment_names):
            zeros = partial(np.zeros_like, self.network.weights)
            self.progress.moments = {
                name: zeros() for name in self.optimizer.moment_names
            }
            self.progress.n_updates = 0

    @property
    def finished(self) -> bool:
        """Whether all epochs are done."""
        return self.progress.epochs_done >= len(self.rates)

    @property
    def rate(self) -> float:
        """The learning rate for the current epoch."""
        return self.rates[self.progress.epochs_done]

    @property
    def state(self) -> list[np.ndarray]:
        """The weights and optimizer moments, which are updated in place."""
        return [self.network.weights, *self.progress.moments.values()]

    def update(self, loss_sums: np.ndarray, n: float) -> float:
        """Apply an optimizer step from the sums over `n` rows and return the pre-update loss."""
        objective = loss_sums / n + self.network.penalty()
        gradient, progress = objective[1:], self.progress
        if self.max_gradient_norm:
            gradient /= max(1.0, np.sqrt(gradient @ gradient) / self.max_gradient_norm)
        progress.n_updates += 1
        step = self.optimizer.step(
            gradient, self.rate, progress.moments, progress.n_updates
        )
        self.network.weights += step
        return objective[0]

    def record(self, batch: int, n: float, loss: float) -> None:
        """Append a history entry, or raise `FloatingPointError` if training has diverged."""
        epoch = self.progress.epochs_done
        if not np.isfinite(self.network.weights).all():
            raise FloatingPointError(
                f"Training diverged in epoch {epoch}; lower the learning rate"
            )
        self.progress.history.append(
            HistoryEntry(epoch, batch, float(n), self.rate, float(loss))
        )
        _log.info(
            "epoch %d, batch %d: loss %.6f at rate %.4g", epoch, batch, loss, self.rate
        )


def descend_in_step(blocks: TrainingBlocks, runs: Sequence[TrainingRun]) -> None:
    """Run one epoch of exact, synchronous gradient descent, with one Spark job per batch."""
    for batch in range(blocks.n_batches):
        total = blocks.sum_blocks(
            partial(_compute_loss_sums, [run.network for run in runs]), batch
        )
        n = total[0]
        sums = _split_vector(total[1:], [1 + len(run.network.weights) for run in runs])
        for run, loss_sums in zip(runs, sums):
            run.record(batch, n, run.update(loss_sums, n))
    for run in runs:
        run.progress.epochs_done += 1


def descend_in_shards(
    blocks: TrainingBlocks, runs: Sequence[TrainingRun], n_rounds: int = 1
) -> None:
    """Run one epoch of local SGD, with one Spark job per round regardless of batch size.

    Each round uses a disjoint subset of the shards. These train on their mini-batches from the
    same initial state, then weights and moments are averaged, weighted by shard size (Zinkevich et
    al. 2010; McDonald et al. 2010). One history entry is recorded per round.
    """
    n_rounds = min(n_rounds, blocks.n_batches)
    bounds = (
        round_index * blocks.n_batches // n_rounds
        for round_index in range(n_rounds + 1)
    )
    for round_index, shard_bounds in enumerate(pairwise(bounds)):
        total = blocks.sum_shards(partial(_train_on_shard, runs), range(*shard_bounds))
        if not np.any(total):
            continue
        n = total[0]
        sizes = [2 + sum(map(len, run.state)) for run in runs]
        for run, mean in zip(runs, _split_vector(total[1:] / n, sizes)):
            run.progress.n_updates = int(np.rint(mean[1]))
            for vector, averaged in zip(run.state, np.split(mean[2:], len(run.state))):
                vector[:] = averaged
            run.record(round_index, n, mean[0])
    for run in runs:
        run.progress.epochs_done += 1


def _compute_loss_sums(networks: Sequence[Network], block: Block) -> np.ndarray:
    sums = (network.loss_sums(block.features, block.targets) for network in networks)
    return np.concatenate([[block.weights.sum()], *sums])


def _train_on_shard(runs: Sequence[TrainingRun], shard: Block) -> np.ndarray:
    """Train on a shard; return its size and each run's size-scaled loss, update count and state."""
    n = shard.weights.sum()
    results = [[1.0]]
    for run in copy.deepcopy(runs):
        order = np.random.default_rng(run.progress.epochs_done).permutation(
            len(shard.weights)
        )
        features, targets, weights = (values[order] for values in shard)
        loss, batch_size = 0.0, run.batch_size
        for start in range(0, len(order), batch_size):
            batch = slice(start, start + batch_size)
            batch_weight = weights[batch].sum()
            loss += batch_weight * run.update(
                run.network.loss_sums(features[batch], targets[batch]), batch_weight
            )
        results += [[loss / n, run.progress.n_updates], *run.state]
    return n * np.concatenate(results)


def _split_vector(vector: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    return np.split(vector, np.cumsum(sizes)[:-1])
