"""A naive Bayes classifier that stores its vocabulary in a DataFrame to avoid pruning terms."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    log,
    map_concat,
    map_entries,
    octet_length,
    transform,
    when,
)

from formlearn.functions.vectors import softmax, top_class
from formlearn.models.encoders import class_counts
from formlearn.models.stage import Setting, Stage
from formlearn.operators.joins import lookup_join
from formlearn.operators.word_sums import with_word_sums
from formlearn.sources.storage import checkpoint

# Evidence is stored as fixed-point integers so that results don't depend on summation order.
EVIDENCE_SCALE = 1_000_000
# Sentinel question added to every row with a single empty term, whose evidence is the class prior.
PRIOR_QUESTION = ""


class _BayesStage(Stage):
    terms_col = Setting("a map from each question to its terms", "terms")
    id_col = Setting("identifies a row; rows with equal ids must be copies", "row_id")
    prediction_col = Setting("the column to add", "prediction")
    probability_col = Setting("if set, a column for the class probabilities")


class NaiveBayesClassifier(_BayesStage, Estimator):
    """Learn each term's per-class lift over its overall frequency, in a single pass.

    Counts are smoothed towards each class's share of all terms. Unlike add-one smoothing, this
    is not biased towards rare classes, such as misspelled labels.
    """

    label_col = Setting("the labels", "label")
    smoothing = Setting(
        "the number of imagined, uninformative occurrences of each term", 30.0
    )

    def _fit(self, dataset: DataFrame) -> "NaiveBayesModel":
        settings = vars(self.settings)
        label_col = settings.pop("label_col")
        smoothing = settings.pop("smoothing")
        occurrences = _explode_terms(dataset, settings["terms_col"], label_col)
        term_counts = checkpoint(
            occurrences.groupBy("question", "term", label_col).count()
        )
        class_totals = class_counts(term_counts, label_col, weight="count")
        if not class_totals:
            raise ValueError("There are no training rows")

        def compute_evidence(label: Any) -> Column:
            n_in_class = F.sum(when(col(label_col) == label, col("count")).otherwise(0))
            class_share = class_totals[label] / sum(class_totals.values())
            lift = (n_in_class / class_share + smoothing) / (F.sum("count") + smoothing)
            odds = when(col("question") == PRIOR_QUESTION, n_in_class).otherwise(lift)
            return (log(odds) * EVIDENCE_SCALE).cast("bigint")

        vocabulary = term_counts.groupBy("question", "term").agg(
            F.sum("count").alias("n"),
            array(*map(compute_evidence, class_totals)).alias("evidence"),
        )
        return NaiveBayesModel(vocabulary, classes=list(class_totals), **settings)


class NaiveBayesModel(_BayesStage, Model):
    """Predict the class with the highest evidence, or the majority class if no terms are known.

    `vocabulary` has one row per `question` and `term`, with its count `n` and per-class `evidence`.
    """

    classes = Setting("the classes, in the order of the evidence", ())

    def __init__(self, vocabulary: DataFrame, **settings: Any):
        super().__init__(**settings)
        self.vocabulary = vocabulary

    def predict(self, dataset: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return each id with its `keep_cols` and prediction, avoiding the join in `transform`."""
        s = self.settings
        n_classes = len(s.classes)
        term_keys = transform(
            map_entries(_add_prior_term(s.terms_col)),
            lambda entry: transform(
                entry["value"], lambda term: _term_key(entry["key"], term)
            ),
        )
        term_keys = flatten(array_compact(term_keys))
        vocabulary = self.vocabulary.select(
            _term_key(col("question"), col("term")), "evidence"
        )
        df = dataset.filter(isnotnull(s.terms_col))
        group_cols = [s.id_col, *keep_cols]
        df = with_word_sums(
            df, term_keys, vocabulary, n_classes, "_evidence", dict.fromkeys(group_cols)
        )
        evidence_sums = array(
            *(expr(f"sum(bigint(_evidence[{idx}]))") for idx in range(n_classes))
        )
        agg_exprs = [top_class(evidence_sums, s.classes).alias(s.prediction_col)]
        if s.probability_col:
            n_rows = count("*")
            scores = transform(
                evidence_sums, lambda evidence: evidence / (n_rows * EVIDENCE_SCALE)
            )
            agg_exprs.append(softmax(scores).alias(s.probability_col))
        return df.groupBy(*group_cols).agg(*agg_exprs)

    def _tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {"vocabulary": self.vocabulary}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lookup_join(dataset, self.predict(dataset), [self.settings.id_col])


def _add_prior_term(terms_col: str) -> Column:
    return map_concat(terms_col, create_map(lit(PRIOR_QUESTION), lit([""])))


def _term_key(question: Column, term: Column) -> Column:
    """Build a composite key from a question and term, length-prefixed to prevent collisions."""
    return concat(octet_length(question).cast("string"), lit(":"), question, term)


def _explode_terms(dataset: DataFrame, terms_col: str, *keep_cols: str) -> DataFrame:
    term_lists = dataset.select(
        *keep_cols, explode(_add_prior_term(terms_col)).alias("question", "listed")
    )
    return term_lists.select(*keep_cols, "question", explode("listed").alias("term"))
