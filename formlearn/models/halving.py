"""Successive halving for low-cost search over large grids (Jamieson and Talwalkar, 2016).

All candidates train for a few epochs in shared passes. At each rung, the best are promoted and
resume from their weights and optimizer state with a larger epoch budget. Both datasets are packed
and cached once, and each evaluation takes one validation pass regardless of the candidate count.
"""

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from formlearn.models.network import NetworkModel
from formlearn.models.trainers import Cohort, NetworkClassifier


class RungResult(NamedTuple):
    """A candidate's cumulative epochs and validation loss at one rung, and whether it was kept."""

    candidate: Hashable
    epochs: int
    validation_loss: float
    kept: bool


@dataclass(frozen=True)
class HalvingResult:
    """All rung results in order, and each candidate's model as of its last epoch."""

    judgings: list[RungResult]
    models: dict[Hashable, NetworkModel]

    @property
    def best(self) -> RungResult:
        """The best candidate's result at the final rung."""
        return next(result for result in reversed(self.judgings) if result.kept)


def successive_halving(
    candidates: Mapping[Hashable, NetworkClassifier],
    train: DataFrame,
    validation: DataFrame,
    first_epochs: int = 5,
    factor: int = 2,
) -> HalvingResult:
    """Find the candidate with the lowest validation loss, pruning poor performers early.

    The first rung ends after `first_epochs`. Each rung keeps the top 1/`factor` of the candidates,
    rounded down, and multiplies the epoch budget by `factor` until one remains. Each candidate's
    `n_epochs` is set to the final budget, so learning rate schedules span the whole search. The
    loss excludes the L2 penalty, and ties resolve to the earlier candidate.
    """
    if not candidates or first_epochs < 1 or factor < 2:
        raise ValueError(
            "Halving needs candidates, at least one epoch and a factor of two or more"
        )
    rungs = [(first_epochs, max(1, len(candidates) // factor))]
    while rungs[-1][1] > 1:
        rungs.append((rungs[-1][0] * factor, max(1, rungs[-1][1] // factor)))

    names, results = list(candidates), []
    estimators = [est.copy({est.n_epochs: rungs[-1][0]}) for est in candidates.values()]
    remaining = list(range(len(names)))
    with Cohort(estimators, train, validation) as cohort:
        for epochs, n_promoted in rungs:
            cohort.train(remaining, epochs)
            losses = dict(zip(remaining, cohort.validation_losses(remaining)))
            ranked = sorted(
                losses, key=lambda i: math.inf if math.isnan(losses[i]) else losses[i]
            )
            remaining = sorted(ranked[:n_promoted])
            results += [
                RungResult(names[i], epochs, losses[i], i in remaining) for i in losses
            ]
    return HalvingResult(results, dict(zip(names, cohort.models)))
