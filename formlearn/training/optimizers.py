"""Optimizers, specified in serializable form as a name or `{"name": ..., <option>: ...}`.

Each optimizer returns a weight delta and updates `moments`, its per-weight running statistics.
Moments start at zero and are saved with the model so that training can be resumed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

Moments = dict[str, np.ndarray]


@dataclass(frozen=True)
class Sgd:
    """Plain stochastic gradient descent."""

    moment_names: ClassVar = ()

    def step(
        self, gradient: np.ndarray, rate: float, moments: Moments, step_count: int
    ) -> np.ndarray:
        """Return the weight delta for update number `step_count` (1-based)."""
        return -rate * gradient


@dataclass(frozen=True)
class Momentum(Sgd):
    """Classical momentum. Velocity includes the learning rate, which matters under a schedule."""

    momentum: float = 0.9
    moment_names: ClassVar = ("velocity",)

    def step(
        self, gradient: np.ndarray, rate: float, moments: Moments, step_count: int
    ) -> np.ndarray:
        moments["velocity"] *= self.momentum
        moments["velocity"] -= rate * gradient
        return moments["velocity"]


@dataclass(frozen=True)
class RmsProp(Sgd):
    """RMSProp, which scales steps by the moving root mean square of each weight's gradient."""

    decay: float = 0.9
    epsilon: float = 1e-8
    moment_names: ClassVar = ("mean_square",)

    def step(
        self, gradient: np.ndarray, rate: float, moments: Moments, step_count: int
    ) -> np.ndarray:
        mean_square = _update_moving_average(
            moments["mean_square"], gradient * gradient, self.decay
        )
        return -rate * gradient / (np.sqrt(mean_square) + self.epsilon)


@dataclass(frozen=True)
class Adam(Sgd):
    """Adam with bias-corrected first and second moments (Kingma and Ba 2015)."""

    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    moment_names: ClassVar = ("m", "v")

    def step(
        self, gradient: np.ndarray, rate: float, moments: Moments, step_count: int
    ) -> np.ndarray:
        m_hat = _update_moving_average(moments["m"], gradient, self.beta1) / (
            1 - self.beta1**step_count
        )
        v_hat = _update_moving_average(
            moments["v"], gradient * gradient, self.beta2
        ) / (1 - self.beta2**step_count)
        return -rate * m_hat / (np.sqrt(v_hat) + self.epsilon)


OPTIMIZERS = {"sgd": Sgd, "momentum": Momentum, "rmsprop": RmsProp, "adam": Adam}


def make_optimizer(config: str | Mapping) -> Sgd:
    """Build an optimizer from a name, or from a mapping of `name` and options."""
    options = {"name": config} if isinstance(config, str) else dict(config)
    name = options.pop("name")
    if name not in OPTIMIZERS:
        raise ValueError(f"Unknown optimizer {name!r}; use one of {sorted(OPTIMIZERS)}")
    return OPTIMIZERS[name](**options)


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> np.ndarray:
    """Update an exponential moving average in place and return it."""
    average *= decay
    average += (1 - decay) * value
    return average
