"""Shared job inputs: encoded responses, validated feature vectors and stored networks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, when

from formlearn.form import BASELINE_RATINGS, CLASSES, SELECTIONS, TARGET_OPTIONS
from formlearn.functions.answers import quoted
from formlearn.functions.vectors import is_finite_vector, top_class
from formlearn.models.catalog import load_networks
from formlearn.models.encoders import AnswerEncoder
from formlearn.models.network import NetworkModel
from formlearn.operators.cleaning import drop_incomplete_rows, require_columns
from formlearn.operators.encoding import filter_valid_ratings
from formlearn.operators.splitting import Split, ordered_split
from formlearn.sources.storage import materialize
from formlearn.sources.tables import FEATURE_SIZE, read_table


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the quarantined rows with their `reason`."""

    rows: DataFrame
    quarantine: DataFrame


def answer_encoder(
    rating_cols: Sequence[str] = BASELINE_RATINGS,
    options: Sequence[str] = TARGET_OPTIONS,
    fill_rating: int | None = None,
    value_type: str = "bigint",
) -> AnswerEncoder:
    """Build the baseline encoder: two ratings, then four flags for each multi-select question."""
    options_by_col = dict.fromkeys(SELECTIONS, sorted(options))
    return AnswerEncoder(
        rating_cols=rating_cols,
        options=options_by_col,
        fill_rating=fill_rating,
        value_type=value_type,
    )


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with no missing values and valid baseline ratings."""
    return filter_valid_ratings(drop_incomplete_rows(responses), BASELINE_RATINGS)


def encode_responses(
    responses: DataFrame, encoder: AnswerEncoder | None = None, keep: Sequence[str] = ()
) -> ValidationResult:
    """Encode the complete responses as `row_id`, `features`, `label` and the `keep` columns.

    The completeness check reads every column, including long text, so the wide table is scanned
    once and a narrow projection is materialized for reuse. Invalid ratings are quarantined.
    """
    encoder = encoder or answer_encoder()
    require_columns(responses, ["row_id", *encoder.input_columns(), "label", *keep])
    encoded = flag_invalid_ratings(encoder, drop_incomplete_rows(responses))
    projected = encoded.select("row_id", "features", "label", *keep, "ratings")
    return quarantine_invalid_ratings(materialize(projected))


def flag_invalid_ratings(encoder: AnswerEncoder, answers: DataFrame) -> DataFrame:
    """Add `features` and `ratings`; the latter holds the raw ratings if any is invalid, else null."""
    raw_ratings = concat_ws(" | ", *map(quoted, encoder.settings.rating_cols))
    return encoder.transform(answers).withColumn(
        "ratings", when(isnull("features"), raw_ratings)
    )


def quarantine_invalid_ratings(flagged: DataFrame) -> ValidationResult:
    """Quarantine the rows flagged by `flag_invalid_ratings`."""
    invalid_rows = flagged.filter("ratings IS NOT NULL")
    return ValidationResult(
        flagged.filter("ratings IS NULL").drop("ratings"),
        invalid_rows.selectExpr("row_id", "'unreadable_rating' AS reason", "ratings"),
    )


def load_baseline_examples(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Load the usable responses and encode them with the baseline encoder."""
    return encode_responses(read_table(spark, data_dir, "responses"), keep=keep).rows


def load_baseline_split(spark: SparkSession, data_dir: str) -> Split:
    """Load and split the baseline examples, using the first 70% by `row_id` for training."""
    return ordered_split(load_baseline_examples(spark, data_dir))


def read_packed_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the "training" or "scoring" files packed into the `response_files` table."""
    files = read_table(spark, data_dir, "response_files").filter(col("kind") == kind)
    return files.select("file_name", "content")


def has_valid_features() -> Column:
    """True for a row whose feature vector has the expected length and only finite values."""
    return is_finite_vector("features", FEATURE_SIZE)


def has_valid_target() -> Column:
    """True for a feature row with one finite target value per class."""
    return is_finite_vector("target", len(CLASSES))


def select_scorable_rows(vectors: DataFrame, *set_names: str) -> DataFrame:
    """Return the rows of the named sets that have valid features."""
    return vectors.filter(col("set_name").isin(*set_names) & has_valid_features())


def select_labelled_rows(vectors: DataFrame, *set_names: str) -> DataFrame:
    """Return the named sets' rows with valid features and targets, adding the true `label`."""
    valid_rows = select_scorable_rows(vectors, *set_names).filter(has_valid_target())
    return valid_rows.withColumn("label", top_class("target", CLASSES))


def load_stored_networks(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, NetworkModel]:
    """Load the named networks (all by default), validating each against its settings."""
    tables = [
        read_table(spark, data_dir, table) for table in ("networks", "network_weights")
    ]
    if names:
        tables = [table.filter(col("model_name").isin(*names)) for table in tables]
    return load_networks(*tables, FEATURE_SIZE, CLASSES)


def load_stored_network(spark: SparkSession, data_dir: str, name: str) -> NetworkModel:
    """Load a stored network by name, raising `ValueError` if it does not exist."""
    networks = load_stored_networks(spark, data_dir, name)
    if not networks:
        raise ValueError(f"There is no stored network called {name!r}")
    return networks[name]
