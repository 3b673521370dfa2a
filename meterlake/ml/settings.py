"""Gradient boosting hyperparameters and the presets used by the jobs."""

import sys
from dataclasses import dataclass

from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STOP_METRICS = ("mae", "mse")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one fit.

    Training stops after ``patience`` rounds without improvement in ``stop_metric``; 0 disables early stopping.
    A tree grows until it has ``max_leaves`` or no split has positive gain. Depth is unlimited unless
    ``max_depth`` is set.
    """

    learning_rate: float = 0.1
    max_rounds: int = 300
    max_leaves: int = 63
    max_depth: int | None = None
    min_leaf_rows: int = 200
    l2_penalty: float = 1.0
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    patience: int = 15
    stop_metric: str = "mse"
    seed: int = 42

    def __post_init__(self) -> None:
        if self.stop_metric not in STOP_METRICS:
            raise ValueError(f"stop_metric must be one of {', '.join(STOP_METRICS)}")
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.row_fraction, self.feature_fraction)
        ):
            raise ValueError("the learning rate and both fractions must lie in (0, 1]")
        if self.max_leaves < 2 or self.max_rounds < 1 or self.min_leaf_rows < 1:
            raise ValueError(
                "a model needs at least one round, two leaves and one row per leaf"
            )
        if self.l2_penalty < 0 or self.patience < 0:
            raise ValueError("neither the penalty nor the patience can be negative")
        if self.max_depth is not None and self.max_depth < 1:
            raise ValueError("a depth limit must be at least 1")


PRESETS = {
    "default": BoostingSettings(),
    "shallow": BoostingSettings(max_leaves=15),
    "deep": BoostingSettings(max_leaves=255, min_leaf_rows=50),
    "slow": BoostingSettings(learning_rate=0.03, max_rounds=1000),
}

SUBSAMPLED = BoostingSettings(
    max_rounds=500,
    max_leaves=2**8,
    max_depth=8,
    min_leaf_rows=50,
    row_fraction=0.8,
    feature_fraction=0.8,
    patience=20,
    stop_metric="mae",
)
