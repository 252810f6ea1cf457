"""Pipeline stages that encode answers as features and labels as targets."""

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    concat,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    nullifzero,
    sort_array,
    transform,
    when,
    xxhash64,
)

from formlearn.arrays import to_list_array
from formlearn.functions.answers import (
    contains_option,
    null_if_missing,
    option_flags,
    parse_rating,
)
from formlearn.functions.text import concat_text_answers, words
from formlearn.functions.vectors import (
    constant_array,
    is_finite_vector,
    one_hot,
    top_class,
)
from formlearn.models.stage import Setting, Stage
from formlearn.operators.encoding import assemble_features, feature_names
from formlearn.session import fetch


class AnswerEncoder(Stage, Transformer):
    """Encode ratings and multi-select answers as one unscaled feature vector."""

    rating_cols = Setting("rating answers, which come first in the vector", ())
    options = Setting("for each multi-select column, the options that get a flag", {})
    fill_rating = Setting(
        "stand-in for an unreadable rating; if None the vector is null"
    )
    value_type = Setting(
        "double, or bigint, which Spark sorts and groups twice as fast", "double"
    )
    features_col = Setting("the column to add", "features")

    def input_columns(self) -> list[str]:
        """Return the names of the input answer columns."""
        return [*self.settings.rating_cols, *self.settings.options]

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return feature_names(self.settings.rating_cols, self.settings.options)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        return assemble_features(
            dataset,
            s.rating_cols,
            s.options,
            s.features_col,
            s.fill_rating,
            s.value_type,
        )


class QuestionEncoder(AnswerEncoder):
    """Encode any set of questions: ratings and options as a vector, free text as word tokens.

    The vocabulary is not pruned. `WordNetworkClassifier` uses each word as a separate input,
    while `WordHasher` hashes all words into the feature vector.
    """

    text_cols = Setting("free-text answers", ())
    pool_texts = Setting(
        "whether a word is the same in every text, or `<column>:<word>`", False
    )
    required_cols = Setting(
        "the ratings and multi-select answers that training insists on", ()
    )
    fill_rating = Setting("stand-in for an unreadable rating", 3)
    words_col = Setting("the column of distinct words to add", "words")

    def input_columns(self) -> list[str]:
        """Return the names of the input answer columns."""
        return [*super().input_columns(), *self.settings.text_cols]

    def required_answers(self) -> AnswerEncoder:
        """Return an encoder for only the required answers; it outputs null if any is invalid."""
        s = self.settings
        return AnswerEncoder(
            rating_cols=[name for name in s.rating_cols if name in s.required_cols],
            options={
                name: s.options[name] for name in s.options if name in s.required_cols
            },
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings

        def prefix_tokens(col_name: str) -> Column:
            col_tokens = words(null_if_missing(col_name))
            return transform(col_tokens, lambda word: concat(lit(f"{col_name}:"), word))

        is_pooled = s.pool_texts or not s.text_cols
        token_arrays = (
            [words(concat_text_answers(*s.text_cols))]
            if is_pooled
            else map(prefix_tokens, s.text_cols)
        )
        tokens = concat(*token_arrays)
        return (
            super()._transform(dataset).withColumn(s.words_col, array_distinct(tokens))
        )


class WordHasher(Stage, Transformer):
    """Append hashed word features to the feature vector, for models that need fixed-length input.

    Uses signed feature hashing (Weinberger et al., 2009): each word adds 1 or -1 to its hash
    bucket. No word is dropped, and squared distances match a multi-hot encoding in expectation.
    """

    n_buckets = Setting(
        "the values to append; more of them keep distances more exactly", 256
    )
    words_col = Setting("each row's distinct words", "words")
    features_col = Setting("the vectors", "features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        n_buckets = s.n_buckets

        def sum_into_buckets(hashes: pa.Array) -> pa.Array:
            values = hashes.flatten().to_numpy()
            row_indices = np.repeat(np.arange(len(hashes)), hashes.value_lengths())
            sums = np.zeros((len(hashes), n_buckets))
            np.add.at(
                sums, (row_indices, values % n_buckets), np.where(values < 0, -1, 1)
            )
            return to_list_array(sums.ravel(), np.full(len(hashes), n_buckets))

        hashes = transform(coalesce(s.words_col, array()), lambda word: xxhash64(word))
        buckets = arrow_udf(sum_into_buckets, "array<double>")(hashes)
        return dataset.withColumn(s.features_col, concat(s.features_col, buckets))


class MultiHotEncoder(Stage, Estimator):
    """Learn which options occur in each multi-select column."""

    columns = Setting("the flags column to add for each multi-select column", {})
    candidates = Setting("the options to look for", ())

    def _fit(self, dataset: DataFrame) -> "MultiHotModel":
        s = self.settings
        pairs = [
            (col_name, option)
            for col_name in s.columns
            for option in sorted(s.candidates)
        ]
        is_present = dict(
            zip(
                pairs,
                dataset.agg(
                    *(bool_or(contains_option(*pair)) for pair in pairs)
                ).first(),
            )
        )
        options = {
            col_name: [
                option
                for option in sorted(s.candidates)
                if is_present[col_name, option]
            ]
            for col_name in s.columns
        }
        return MultiHotModel(columns=s.columns, options=options)


class MultiHotModel(Stage, Model):
    """Multi-hot encode each column's fitted options in alphabetical order, ignoring unseen ones."""

    columns = Setting("the flags column to add for each multi-select column", {})
    options = Setting("the learned options of each multi-select column", {})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        return dataset.withColumns(
            {
                out_col: option_flags(col, s.options[col])
                for col, out_col in s.columns.items()
            }
        )


class TermEncoder(Stage, Transformer):
    """Encode a response as a map from each question to its distinct terms.

    Free text yields its words, a rating yields its value, and a multi-select answer yields one
    term per option indicating whether it was selected.
    """

    text_cols = Setting("free-text answers", ())
    rating_cols = Setting("rating answers", ())
    options = Setting("for each multi-select column, its options", {})
    terms_col = Setting("the map from question to terms to add", "terms")

    def input_columns(self) -> list[str]:
        """Return the names of the input answer columns."""
        s = self.settings
        return [*s.text_cols, *s.rating_cols, *s.options]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        terms = {
            col: array_distinct(words(null_if_missing(col))) for col in s.text_cols
        }
        for col in s.rating_cols:
            terms[col] = array(
                coalesce(parse_rating(col).cast("string"), lit("unreadable"))
            )
        for col, options in s.options.items():
            option_terms = (
                when(contains_option(col, o), f"+{o}").otherwise(f"-{o}")
                for o in options
            )
            terms[col] = array(*option_terms)
        terms_by_question = map_from_arrays(lit(list(terms)), array(*terms.values()))
        return dataset.withColumn(s.terms_col, terms_by_question)


class TargetLabelEncoder(Stage, Estimator):
    """Learn the classes of a label column: its distinct values in ascending order."""

    label_col = Setting("the labels", "label")

    def _fit(self, dataset: DataFrame) -> "TargetModel":
        label_col = self.settings.label_col
        return TargetModel(
            label_col=label_col, classes=list(class_counts(dataset, label_col))
        )


class TargetModel(Stage, Model):
    """Add each label's `class_index` and one-hot `target`; `decode` is the inverse transform."""

    label_col = Setting("the labels", "label")
    classes = Setting("the classes, in target order", ())

    def decode(self, dataset: DataFrame, scores_col: str = "target") -> DataFrame:
        """Add the argmax label, its `top_value` and a `tied` flag. Ties resolve to the first class.

        All three are null unless the score vector has one finite value per class.
        """
        s = self.settings
        scores = when(is_finite_vector(scores_col, len(s.classes)), F.col(scores_col))
        runner_up = get(sort_array("_scores", asc=False), 1)
        decoded_cols = {
            s.label_col: top_class("_scores", s.classes),
            "top_value": array_max("_scores"),
            "tied": when(
                isnotnull("_scores"), runner_up.eqNullSafe(array_max("_scores"))
            ),
        }
        return (
            dataset.withColumn("_scores", scores)
            .withColumns(decoded_cols)
            .drop("_scores")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.settings
        position = array_position(constant_array(s.classes), F.col(s.label_col))
        indexed_df = dataset.withColumn(
            "class_index", (nullifzero(position) - 1).cast("int")
        )
        return indexed_df.withColumn(
            "target", one_hot(F.col("class_index"), len(s.classes))
        )


def class_counts(dataset: DataFrame, label_col: str, weight: str | None = None) -> dict:
    """Return the row count or total weight per class, sorted by label and excluding nulls."""
    totals_df = dataset.groupBy(label_col).agg(F.sum(weight or lit(1))).dropna()
    return dict(sorted(zip(*fetch(totals_df, "classes").to_pydict().values())))
