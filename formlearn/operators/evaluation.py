"""Classification metrics over `label` and `prediction` columns. Labels are compared exactly.

Each metric accepts individual or pre-aggregated rows. For pre-aggregated input, `weight` names the
column that holds the row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def accuracy(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the row count (`n`), correct predictions (`n_correct`) and `accuracy` per group."""
    correct = expr("prediction <=> label")
    counts = df.groupBy(*by).agg(
        _count(weight).alias("n"), _count(weight, correct).alias("n_correct")
    )
    return with_accuracy(counts)


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add `accuracy` as `n_correct / n`, or null where `n` is 0."""
    return counts.withColumn("accuracy", try_divide("n_correct", "n"))


def confusion_matrix(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Count each (label, prediction) pair and add its share of the label and prediction totals."""
    pairs = df.groupBy("label", "prediction").agg(_count(weight).alias("n"))
    return pairs.withColumns(
        {
            f"share_of_{col_name}": col("n")
            / F.sum("n").over(Window.partitionBy(col_name))
            for col_name in ("label", "prediction")
        }
    )


def precision_recall(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute precision and recall for every class that occurs as a label or a prediction."""
    pairs = df.groupBy(col("label").alias("truth"), "prediction").agg(
        _count(weight).alias("n")
    )
    return (
        pairs.withColumn(
            "label", expr("explode(array_distinct(array(truth, prediction)))")
        )
        .groupBy("label")
        .agg(
            _count("n", expr("label = truth")).alias("n_true"),
            _count("n", expr("label = prediction")).alias("n_predicted"),
            _count("n", expr("truth = prediction")).alias("n_correct"),
        )
        .withColumn("label_precision", try_divide("n_correct", "n_predicted"))
        .withColumn("label_recall", try_divide("n_correct", "n_true"))
    )


def compare_models(
    df: DataFrame, models: Sequence[str], against: str, weight: str | None = None
) -> DataFrame:
    """Compare prediction columns with a baseline in a single pass, returning one row per `model`.

    `n_gained` counts rows where the model is correct and the baseline column `against` is not.
    `n_lost` counts the reverse.
    """
    flagged_df = df.withColumn("_rival_hit", col(against).eqNullSafe(col("label")))
    id_cols = ["label", "_rival_hit", *filter(None, [weight])]
    correct = expr("prediction <=> label")
    baseline_correct = col("_rival_hit")
    counts = (
        flagged_df.unpivot(id_cols, list(models), "model", "prediction")
        .groupBy("model")
        .agg(
            _count(weight).alias("n"),
            _count(weight, correct).alias("n_correct"),
            _count(weight, correct & ~baseline_correct).alias("n_gained"),
            _count(weight, ~correct & baseline_correct).alias("n_lost"),
        )
    )
    return with_accuracy(counts).select(
        "model", "n", "n_correct", "accuracy", "n_gained", "n_lost"
    )


def _count(weight: str | None, condition: Column | None = None) -> Column:
    row_weight = col(weight) if weight else lit(1)
    filtered_weight = row_weight if condition is None else when(condition, row_weight)
    return coalesce(F.sum(filtered_weight), lit(0))
