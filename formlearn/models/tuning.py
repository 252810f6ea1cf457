"""Grid search on a caller-provided validation set."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from formlearn.operators.evaluation import accuracy
from formlearn.operators.neighbours.search import SearchSpec
from formlearn.operators.neighbours.voting import knn_outcomes, majority_label


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination, its validation results and optional `details` for reports."""

    settings: dict[str, Any]
    n: int
    n_correct: int
    model: Model | None = None
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def accuracy(self) -> float:
        """The fraction of validation rows predicted correctly."""
        return self.n_correct / self.n

    def settings_json(self) -> str:
        """Serialize the settings to JSON, using `repr` for callables such as custom schedules."""
        return json.dumps(self.settings, default=repr)


@dataclass(frozen=True)
class SearchResult:
    """All trials, in grid order."""

    trials: Sequence[Trial]

    def __post_init__(self):
        if not any(trial.n for trial in self.trials):
            raise ValueError("There are no validation rows")

    @property
    def best(self) -> Trial:
        """The trial with the most correct predictions; ties resolve to the first in grid order."""
        return max(self.trials, key=lambda trial: trial.n_correct)

    def scores(self) -> list[dict[str, Any]]:
        """Return each trial's settings, details, `grid_index`, counts, `accuracy` and `is_best`."""
        return [
            {
                **trial.settings,
                **trial.details,
                "grid_index": index,
                "n": trial.n,
                "n_correct": trial.n_correct,
                "accuracy": trial.accuracy,
                "is_best": trial is self.best,
            }
            for index, trial in enumerate(self.trials)
        ]


def grid_search(
    estimator: Estimator,
    grid: Mapping[str, Sequence],
    train: DataFrame,
    validation: DataFrame,
    label_col: str = "label",
) -> SearchResult:
    """Fit an estimator with every parameter combination in the grid and score each by accuracy.

    Unlike `TrainValidationSplit`, this does not split the data. Networks are trained together,
    and all candidates are scored in a single scan of the validation set.
    """
    combinations = [dict(zip(grid, values)) for values in product(*grid.values())]
    param_maps = [
        {estimator.getParam(k): v for k, v in params.items()} for params in combinations
    ]
    models = estimator.fit(train, param_maps)

    scored_df = validation
    for index, model in enumerate(models):
        is_correct = (
            col(_prediction_column(model))
            .eqNullSafe(col(label_col))
            .alias(f"_hit_{index}")
        )
        scored_df = model.transform(scored_df).select(*scored_df.columns, is_correct)
    count_exprs = (f"count_if(_hit_{index})" for index in range(len(models)))
    n_rows, *n_correct = scored_df.selectExpr("count(*)", *count_exprs).first()
    return SearchResult(
        list(map(Trial, combinations, [n_rows] * len(models), n_correct, models))
    )


def search_k(
    k_values: Sequence[int], train: DataFrame, validation: DataFrame
) -> SearchResult:
    """Evaluate k-NN accuracy for each k, in ascending order, using a single neighbour search.

    The search uses the largest k; smaller values reuse a prefix of its neighbour list.
    """
    k_values = sorted(set(k_values))
    outcomes_df = (
        knn_outcomes(validation, train, SearchSpec(k_values[-1]))
        .withColumn("k", explode(lit(k_values)))
        .withColumn(
            "prediction", majority_label(F.slice("neighbours.label", 1, col("k")))
        )
    )
    scores = sorted(accuracy(outcomes_df, ["k"], weight="n").collect())
    return SearchResult([Trial({"k": row.k}, row.n, row.n_correct) for row in scores])


def _prediction_column(model: Model) -> str:
    """Return the prediction column name of a formlearn or Spark ML model."""
    param_names = filter(model.hasParam, ["prediction_col", "predictionCol"])
    return next(map(model.getOrDefault, param_names), "prediction")
