"""Learning-rate schedules. Each maps a run's full array of epoch indices to learning rates."""

from collections.abc import Callable, Mapping

import numpy as np

LearningRate = float | Mapping | Callable[[int, int], float]


def _constant(epochs: np.ndarray, initial: float) -> np.ndarray:
    return np.full(len(epochs), initial, dtype=float)


def _step(
    epochs: np.ndarray, initial: float, factor: float = 0.5, every: int = 1000
) -> np.ndarray:
    return initial * np.float_power(factor, epochs // every)


def _exponential(
    epochs: np.ndarray, initial: float, factor: float = 0.95
) -> np.ndarray:
    return _step(epochs, initial, factor, every=1)


def _polynomial(
    epochs: np.ndarray, initial: float, final: float = 0.0, power: float = 2.0
) -> np.ndarray:
    remaining = np.linspace(1, 0, len(epochs), endpoint=False)
    return np.interp(remaining**power, [0, 1], [final, initial])


def _cosine(epochs: np.ndarray, initial: float, final: float = 0.0) -> np.ndarray:
    cosine_decay = np.cos(np.linspace(0, np.pi, len(epochs), endpoint=False))
    return np.interp(cosine_decay, [-1, 1], [final, initial])


def _warmup_cosine(
    epochs: np.ndarray, initial: float, final: float = 0.0, warmup: int = 500
) -> np.ndarray:
    warmup_rates = np.linspace(0, initial, warmup + 1)[1 : len(epochs) + 1]
    return np.concatenate([warmup_rates, _cosine(epochs[warmup:], initial, final)])


SCHEDULES = {
    "constant": _constant,
    "step": _step,
    "exponential": _exponential,
    "polynomial": _polynomial,
    "cosine": _cosine,
    "warmup_cosine": _warmup_cosine,
}


def compute_epoch_rates(schedule: LearningRate, n_epochs: int) -> list[float]:
    """Return the learning rate for each epoch.

    `schedule` is a constant, a function of the epoch (0-based) and the number of epochs, or a
    serializable config such as `{"name": "cosine", "initial": 0.1, "final": 0.01}`.
    """
    if callable(schedule):
        return [float(schedule(epoch, n_epochs)) for epoch in range(n_epochs)]
    options = dict(schedule) if isinstance(schedule, Mapping) else {"initial": schedule}
    name = options.pop("name", "constant")
    if name not in SCHEDULES:
        raise ValueError(f"Unknown schedule {name!r}; use one of {sorted(SCHEDULES)}")
    return SCHEDULES[name](np.arange(n_epochs), **options).tolist()
