"""Estimators that train a `NetworkModel` on a DataFrame of feature and target vectors."""

import copy
import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formlearn.models.network import NetworkModel, NetworkStage
from formlearn.models.stage import Setting
from formlearn.sources.batches import BatchFolder
from formlearn.training.blocks import Block, TrainingBlocks
from formlearn.training.descent import TrainingRun, descend_in_shards, descend_in_step
from formlearn.training.lbfgs import minimize
from formlearn.training.network import Network
from formlearn.training.optimizers import make_optimizer
from formlearn.training.schedules import compute_epoch_rates

_BATCHING_MODES = ["consecutive", "sharded"]
# Settings that determine weight updates. They are saved with the model and must match on resume.
_TRAINING_SETTINGS = (
    "activation leak regularization classes optimizer learning_rate batch_size batching "
    "shard_rows rounds_per_epoch seed max_gradient_norm"
).split()


class EarlyStoppingResult(NamedTuple):
    """The model after its best epoch, and each epoch's `loss` and `validation_loss`."""

    model: NetworkModel
    best_epoch: int
    history: list[dict]


class _NetworkEstimator(NetworkStage, Estimator):
    """Base estimator minimizing mean cross-entropy plus an L2 penalty. Supports soft targets."""

    target_col = Setting("the target vectors, one share per class", "target")
    weight_col = Setting(
        "if set, a column that says how many equal rows a row stands for"
    )

    def _examples(self, dataset: DataFrame, *keep: str) -> DataFrame:
        s = self.settings
        return dataset.select(
            *keep,
            col(s.features_col).alias("features"),
            col(s.target_col).alias("target"),
            (col(s.weight_col) if s.weight_col else lit(1))
            .cast("double")
            .alias("weight"),
        )

    def _model_settings(self, blocks: TrainingBlocks) -> dict[str, Any]:
        classes = list(self.settings.classes or range(blocks.n_classes))
        if len(classes) != blocks.n_classes:
            raise ValueError(
                f"There are {len(classes)} classes but {blocks.n_classes} targets"
            )
        return self.network_settings() | {
            "n_features": blocks.n_features,
            "classes": classes,
        }


class NetworkClassifier(_NetworkEstimator):
    """Train a network by gradient descent.

    Without a `batch_size`, each epoch is one full-batch step. With one, random shards of
    `shard_rows` rows run mini-batch descent in parallel and their models are averaged (local SGD).
    By default this takes one Spark job per epoch at any scale: more rows reduce the variance of the
    updates but do not add steps. `rounds_per_epoch` splits the shards across that many sequential
    jobs, each starting from the previous average. One round per shard is equivalent to sequential
    descent.

    Use "consecutive" `batching` for a few large batches ordered by `id_col`. Each batch is then an
    exact gradient step and runs as a separate Spark job.
    """

    optimizer = Setting(
        "an update rule's name, or a mapping of name and options", "sgd"
    )
    learning_rate = Setting(
        "a number, a named schedule or a function of epoch and epochs", 0.001
    )
    n_epochs = Setting(
        "the number of epochs, including those a continued model has done", 10
    )
    batch_size = Setting("rows per update; None for all")
    batching = Setting("sharded or consecutive", "sharded")
    shard_rows = Setting(
        "rows that one copy of the model learns from between averagings", 4096
    )
    rounds_per_epoch = Setting(
        "the groups in which the shards of an epoch take turns", 1
    )
    id_col = Setting("identifies a row; only needed for mini-batches", "row_id")
    seed = Setting("decides the starting weights and the shards", 0)
    max_gradient_norm = Setting(
        "if set, longer gradients are scaled down to this length"
    )
    progress_folder = Setting(
        "if set, every epoch is saved here, and a rerun goes on from it"
    )

    _start: NetworkModel | None = None

    @classmethod
    def continuing(cls, model: NetworkModel, **settings: Any) -> "NetworkClassifier":
        """Warm-start from a model's weights, moments and epoch count, without mutating it."""
        estimator = cls(**model.network_settings() | settings)
        estimator._start = model
        return estimator

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, NetworkModel]]:
        """Train one model per parameter map, sharing passes over the data."""
        return enumerate(
            fit_networks([self.copy(params) for params in paramMaps], dataset)
        )

    def fit_early_stopping(
        self, train: DataFrame, validation: DataFrame, patience: int
    ) -> EarlyStoppingResult:
        """Train until the validation loss has not improved for `patience` epochs.

        The validation loss excludes the L2 penalty, and ties resolve to the earliest epoch.
        """
        history, best, best_loss = [], None, np.inf
        with Cohort([self], train, validation) as cohort:
            [model] = cohort.models
            for epoch in range(model.progress.epochs_done, self.settings.n_epochs):
                cohort.train([0], epoch + 1)
                [loss] = cohort.validation_losses([0])
                history.append(model.epoch_history()[-1] | {"validation_loss": loss})
                if loss < best_loss:
                    best, best_loss = (
                        epoch,
                        copy.deepcopy((model.weights, model.progress)),
                    ), loss
                if best and epoch >= best[0] + patience:
                    break
        if best is None:
            raise ValueError("No epoch was left to run")
        return EarlyStoppingResult(
            NetworkModel(*best[1], **vars(model.settings)), best[0], history
        )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        return fit_networks([self], dataset)[0]

    def _layout(self) -> tuple:
        """Return the data layout key. Estimators with equal keys can share training blocks."""
        s = self.settings
        if s.batching not in _BATCHING_MODES:
            raise ValueError(
                f"Unknown batching {s.batching!r}; use one of {_BATCHING_MODES}"
            )
        if s.batch_size is not None and s.batch_size < 1:
            raise ValueError(f"A batch needs at least one row, not {s.batch_size}")
        if s.rounds_per_epoch < 1:
            raise ValueError(
                f"An epoch needs at least one round, not {s.rounds_per_epoch}"
            )
        is_sharded = s.batch_size is not None and s.batching == "sharded"
        batching_key = (
            (s.seed, s.shard_rows, s.rounds_per_epoch) if is_sharded else s.batch_size
        )
        return s.features_col, s.target_col, s.weight_col, s.id_col, batching_key

    def _epoch_runner(self) -> Callable[[TrainingBlocks, Sequence[TrainingRun]], None]:
        s = self.settings
        if s.batch_size is None or s.batching == "consecutive":
            return descend_in_step
        return partial(descend_in_shards, n_rounds=s.rounds_per_epoch)

    def _blocks(self, dataset: DataFrame) -> TrainingBlocks:
        s = self.settings
        if s.batch_size is None:
            return TrainingBlocks.whole(self._examples(dataset))
        examples = self._examples(dataset, s.id_col)
        if s.batching == "sharded":
            return TrainingBlocks.shards(examples, s.id_col, s.seed, s.shard_rows)
        return TrainingBlocks.consecutive(examples, s.id_col, s.batch_size)

    def _training_settings(self) -> dict[str, Any]:
        """Return training settings after a JSON round trip. Callable schedules become "custom"."""
        settings = {name: self.getOrDefault(name) for name in _TRAINING_SETTINGS}
        return json.loads(json.dumps(settings, default=lambda _: "custom"))


class SoftmaxRegression(_NetworkEstimator):
    """Train a linear model to convergence with L-BFGS, or raise `NotConvergedError`."""

    tolerance = Setting(
        "training ends once no derivative of the loss exceeds this", 1e-5
    )
    max_passes = Setting("the passes over the rows after which training fails", 500)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        s = self.settings
        with TrainingBlocks.whole(self._examples(dataset)) as blocks:
            settings = self._model_settings(blocks)
            initial_network = NetworkModel.untrained(**settings).network
            network, progress = minimize(
                blocks, initial_network, s.tolerance, s.max_passes
            )
        return NetworkModel(network.weights, progress, **settings)


def fit_networks(
    estimators: Sequence[NetworkClassifier], dataset: DataFrame
) -> list[NetworkModel]:
    """Train several networks together, sharing Spark jobs among those with the same data layout."""
    with Cohort(estimators, dataset) as cohort:
        cohort.train(range(len(estimators)))
    return cohort.models


class Cohort(ExitStack):
    """A group of `models` trained together, one per estimator and addressed by index.

    Use as a context manager: the data is packed and cached once per distinct layout on entry,
    and unpersisted on exit.
    """

    def __init__(
        self,
        estimators: Sequence[NetworkClassifier],
        train: DataFrame,
        validation: DataFrame | None = None,
    ):
        super().__init__()
        self._estimators = estimators
        self._train = train
        self._validation = validation
        self._layouts = [estimator._layout() for estimator in estimators]

    def __enter__(self) -> "Cohort":
        with ExitStack() as stack:
            self._passes = {
                layout: (
                    est._epoch_runner(),
                    stack.enter_context(est._blocks(self._train)),
                )
                for layout, est in dict(zip(self._layouts, self._estimators)).items()
            }
            self._trainings = [
                _TrainingRun(
                    self._train.sparkSession, estimator, self._passes[layout][1]
                )
                for layout, estimator in zip(self._layouts, self._estimators)
            ]
            if self._validation is not None:
                if self._validation.isEmpty():
                    raise ValueError("There are no validation rows")
                val_blocks = TrainingBlocks.whole(
                    self._estimators[0]._examples(self._validation)
                )
                self._held = stack.enter_context(val_blocks)
            self.push(stack.pop_all())
        self.models = [trainer.model for trainer in self._trainings]
        return self

    def train(self, indices: Sequence[int], n_epochs: float = math.inf) -> None:
        """Train the selected models until they finish or reach `n_epochs` total epochs."""
        for layout, (run_epoch, blocks) in self._passes.items():
            active = [self._trainings[i] for i in indices if self._layouts[i] == layout]
            while active := [
                trainer for trainer in active if trainer.is_short_of(n_epochs)
            ]:
                run_epoch(blocks, [trainer.run for trainer in active])
                for trainer in active:
                    trainer.save_epoch()

    def validation_losses(self, indices: Sequence[int]) -> list[float]:
        """Compute the mean validation cross-entropy of each selected model in a single pass."""
        networks = [self._trainings[i].run.network for i in indices]
        sums = self._held.sum_blocks(partial(_sum_cross_entropies, networks))
        return (sums[1:] / sums[0]).tolist()


class _TrainingRun:
    """An estimator's model and the run that updates its weights and training state in place."""

    def __init__(
        self, spark: SparkSession, estimator: NetworkClassifier, blocks: TrainingBlocks
    ):
        s, initial, requested = (
            estimator.settings,
            estimator._start,
            estimator._training_settings(),
        )
        self._epochs = (
            BatchFolder(spark, s.progress_folder) if s.progress_folder else None
        )
        if self._epochs and (checkpoints := self._epochs.committed()):
            initial = NetworkModel.load(self._epochs.path(checkpoints[-1]))
            if changed := [
                k for k, v in initial.progress.settings.items() if requested[k] != v
            ]:
                raise ValueError(
                    f"{s.progress_folder} holds a run that differs in {changed}"
                )

        self.model = NetworkModel.untrained(s.seed, **estimator._model_settings(blocks))
        if initial is not None:
            if initial.sizes != self.model.sizes:
                raise ValueError(
                    f"Cannot continue layers of {initial.sizes} as {self.model.sizes}"
                )
            self.model.weights, self.model.progress = copy.deepcopy(
                (initial.weights, initial.progress)
            )
        self.model.progress.settings = requested
        self.run = TrainingRun(
            self.model.network,
            self.model.progress,
            make_optimizer(s.optimizer),
            compute_epoch_rates(s.learning_rate, s.n_epochs),
            s.batch_size,
            s.max_gradient_norm,
        )

    def is_short_of(self, n_epochs: float) -> bool:
        """Return whether the run is unfinished and has completed fewer than `n_epochs` epochs."""
        return not self.run.finished and self.model.progress.epochs_done < n_epochs

    def save_epoch(self) -> None:
        """Atomically checkpoint weights, moments and history if `progress_folder` is set."""
        if self._epochs:
            with self._epochs.commit(self.model.progress.epochs_done) as batch:
                self.model.save(batch.folder)


def _sum_cross_entropies(networks: Sequence[Network], block: Block) -> np.ndarray:
    """Return the block's total sample weight, followed by each network's summed cross-entropy."""
    sums = (
        -(block.targets * network.forward(block.features)[0]).sum()
        for network in networks
    )
    return np.array([block.weights.sum(), *sums])
