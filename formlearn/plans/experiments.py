"""Baseline experiments: cross-validation, learning curves, ablations, tuning k, model comparison.

The variants of an experiment run as groups in a single search. Rows are compacted or aggregated
before they are replicated per variant, so the full table is never duplicated.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
)

from formlearn.form import SCORING_COLUMNS
from formlearn.models.baselines import MajorityClassifier
from formlearn.models.encoders import TargetLabelEncoder
from formlearn.models.network import NetworkModel
from formlearn.models.trainers import NetworkClassifier
from formlearn.models.tuning import search_k
from formlearn.operators.evaluation import accuracy, compare_models
from formlearn.operators.neighbours.search import (
    NeighbourSearch,
    SearchSpec,
    compact_examples,
)
from formlearn.operators.neighbours.voting import (
    knn_outcomes,
    predict_leave_owner_out,
    require_k_examples,
    count_by,
    predict_on_counts,
)
from formlearn.operators.ordering import KeyRanks
from formlearn.operators.splitting import ordered_split
from formlearn.plans.inputs import (
    answer_encoder,
    load_baseline_examples,
    load_baseline_split,
)
from formlearn.plans.tuning import SCORE_SCHEMA, report_search
from formlearn.session import run_concurrently
from formlearn.sources.storage import checkpoint, resolve_output_folder, write_table


def knn_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation of the baseline, with folds grouped by respondent."""
    examples = load_baseline_examples(spark, data_dir, "respondent_id")
    rows = examples.withColumn("fold", pmod("respondent_id", n_folds).cast("int"))
    spec = SearchSpec(by=["fold"])
    other_folds = explode(array_remove(lit(list(range(n_folds))), col("fold")))
    train = compact_examples(rows, spec).withColumn("fold", other_folds)
    search, n_rows = run_concurrently(
        spark, [lambda: NeighbourSearch.over(train, spec), rows.count]
    )

    outcomes = predict_on_counts(count_by(rows, "fold", "features", "label"), search)
    scores = accuracy(outcomes, ["fold"], weight="n")
    return scores.selectExpr(
        "fold", f"{n_rows} - n AS n_train", "n", "n_correct", "accuracy"
    )


def knn_leave_respondent_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-respondent accuracy with leave-one-respondent-out cross-validation.

    This prevents leakage from self-matches and duplicate submissions.
    """
    examples = load_baseline_examples(spark, data_dir, "respondent_id")
    predictions = predict_leave_owner_out(examples, owner="respondent_id")
    return accuracy(predictions.filter("prediction IS NOT NULL"), ["respondent_id"])


def knn_learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 5, 25, 50, 100)
) -> DataFrame:
    """Compute test accuracy when training on prefixes of the training set, sized by `percents`."""
    split = load_baseline_split(spark, data_dir)
    spec = SearchSpec(by=["train_percent"])
    compacted, ranks = run_concurrently(
        spark,
        [
            lambda: _compact_training_set(split.train),
            lambda: KeyRanks(split.train, "row_id"),
        ],
    )
    train_sizes = [max(spec.k, len(ranks) * percent // 100) for percent in percents]
    prefixes_sql = ", ".join(
        f"({percent} AS train_percent, {size}L AS n_train, {last_id}L AS last_id)"
        for percent, size, last_id in zip(
            percents, train_sizes, ranks.keys_at(train_sizes)
        )
    )
    prefixes = expr(f"inline(array({prefixes_sql}))")
    # Compaction keeps the earliest rows for each vector, so the result is valid for every prefix.
    search = NeighbourSearch.over(
        compacted.select("*", prefixes).filter("row_id <= last_id"), spec
    )
    outcomes = predict_on_counts(
        count_by(split.test, "features", "label").select("*", prefixes), search
    )
    return accuracy(outcomes, ["train_percent", "n_train"], weight="n")


def knn_question_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each question's contribution to the baseline by excluding it from the distance."""
    split = load_baseline_split(spark, data_dir)
    questions = lit(
        [name.partition(":")[0] for name in answer_encoder().feature_names()]
    )

    def explode_ablations(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("dropped", explode(lit(["none", *SCORING_COLUMNS])))
        remaining_features = F.filter(
            "features", lambda _, i: get(questions, i) != col("dropped")
        )
        return exploded.withColumn("features", remaining_features)

    search = NeighbourSearch.over(
        explode_ablations(_compact_training_set(split.train)),
        SearchSpec(by=["dropped"]),
    )
    outcomes = predict_on_counts(
        explode_ablations(count_by(split.test, "features", "label")), search
    )
    return accuracy(outcomes, ["dropped"], weight="n")


def tune_knn_k(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    choices: Sequence[int] = (1, 3, 5, 7),
) -> DataFrame:
    """Tune the number of neighbours on a validation set held out from the training rows."""
    split = ordered_split(load_baseline_split(spark, data_dir).train)
    result = search_k(choices, split.train, split.test)
    return report_search(
        spark, result, f"k int, {SCORE_SCHEMA}", resolve_output_folder(spark, output)
    )


def softmax_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a softmax model on the baseline's features, and score the test responses."""
    output = resolve_output_folder(spark, output)
    split = load_baseline_split(spark, data_dir)
    model = fit_softmax(split.train)
    write_table(model.history(spark), f"{output}/history")
    PipelineModel([answer_encoder(), model]).save(f"{output}/model")
    confidence = array_max("probability").alias("confidence")
    return model.transform(split.test).select(
        "row_id", "label", "prediction", confidence
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare majority-class and softmax models with the KNN baseline on the same test set."""
    split = load_baseline_split(spark, data_dir)
    outcomes, softmax_model, majority_model = run_concurrently(
        spark,
        [
            lambda: knn_outcomes(split.test, split.train).withColumnRenamed(
                "prediction", "knn"
            ),
            lambda: fit_softmax(split.train, prediction_col="softmax"),
            lambda: MajorityClassifier(prediction_col="majority").fit(split.train),
        ],
    )
    predictions = PipelineModel([softmax_model, majority_model]).transform(outcomes)
    return compare_models(
        predictions, ["majority", "knn", "softmax"], against="knn", weight="n"
    )


def _compact_training_set(train: DataFrame) -> DataFrame:
    return require_k_examples(NeighbourSearch.over(train)).examples.rows


def fit_softmax(train: DataFrame, **columns: str) -> NetworkModel:
    """Fit a softmax model in 20 Adam steps, collapsing duplicates into equivalent weighted rows."""
    weighted_train = checkpoint(count_by(train, "features", "label"))
    label_encoder = TargetLabelEncoder().fit(weighted_train)
    classifier = NetworkClassifier(
        classes=label_encoder.settings.classes,
        optimizer="adam",
        learning_rate=0.05,
        n_epochs=20,
        weight_col="n",
        **columns,
    )
    return classifier.fit(label_encoder.transform(weighted_train))
