"""Test all operators and stages on empty input and edge-case rows with conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from formlearn.llm.clustering import cluster_vectors
from formlearn.llm.decontamination import find_contamination
from formlearn.llm.exact_dedup import exact_duplicates
from formlearn.llm.html_extraction import TextExtractor
from formlearn.llm.language_id import LanguageModel
from formlearn.llm.line_dedup import dedup_lines
from formlearn.llm.mixing import mix_sources, temperature_weights
from formlearn.llm.sanitisation import sanitise
from formlearn.llm.simhash import near_duplicates
from formlearn.llm.source_divergence import audit_sources
from formlearn.llm.substring_dedup import remove_repeated_strings
from formlearn.llm.toxicity import ToxicityModel
from tests.helpers import (
    assert_same_rows,
    force_large_scale_strategies,
    recorded_plans,
    collect_rows,
)
from tests.llm.corpora import make_df, random_text
from tests.test_failures import flaky

SCHEMA = "doc_id bigint, text string, lang string, source string"
ROWS = [
    (None, None, None, None),
    (None, random_text(0, 20), "en", "a"),
    (1, "", "en", "a"),
    (2, random_text(1, 30_000), "en", None),
    *[(3, f"{random_text(2, 20)} a@example.org", "de", "b")] * 3,
    (3, random_text(3, 20), None, "b"),
    (-(2**63), "x", "de", "b"),
]
CONFLICTING_COLUMNS = (
    "row doc key found kept n_rows lane rank count root bits form toxic _key _salt _1 a.b "
    "id vector cluster digest term part cell anchor offset _block".split()
)

COLUMN_ADDING_TRANSFORMS = {
    "mixing": lambda docs: mix_sources(docs, temperature_weights(docs)),
    "lines": dedup_lines,
    "strings": remove_repeated_strings,
    "sanitisation": sanitise,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "extraction": lambda docs: TextExtractor.fit(
        docs.selectExpr("text AS html", "text AS main_text")
    ).extract(docs.withColumn("html", col("text"))),
    "language": lambda docs: LanguageModel.fit(docs).predict(docs),
    "toxicity": lambda docs: ToxicityModel.fit(
        docs.selectExpr("text", "doc_id = 3 AS toxic")
    ).score(docs),
}
REPORT_TRANSFORMS = {
    "exact": exact_duplicates,
    "near": near_duplicates,
    "audit": audit_sources,
    "clusters": lambda docs: cluster_vectors(
        docs.withColumn("embedding", expr("array(double(length(text)), 1d)")),
        2,
        id_col="doc_id",
    ).assignments,
}
JVM_ONLY_TRANSFORMS = ("mixing", "lines", "sanitisation")


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def docs(request, spark):
    extra_columns = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMNS, "score", "Spans", "position"]
    }
    return make_df(spark, request.param, SCHEMA).withColumns(extra_columns)


@pytest.mark.parametrize("name", COLUMN_ADDING_TRANSFORMS)
def test_operators_preserve_rows_and_extra_columns(docs, name):
    with recorded_plans() as plans:
        result = COLUMN_ADDING_TRANSFORMS[name](docs)
        rows = collect_rows(result)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        r["doc_id"] for r in collect_rows(docs)
    )
    assert all(row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS)
    forbidden_nodes = [
        "Cartesian",
        "NestedLoop",
        *(["Python", "Arrow"] if name in JVM_ONLY_TRANSFORMS else []),
    ]
    assert plans and not [
        node for node in forbidden_nodes for plan in plans if node in plan
    ]


@pytest.mark.parametrize("name", REPORT_TRANSFORMS)
def test_reports_ignore_extra_columns(docs, name):
    expected = collect_rows(
        REPORT_TRANSFORMS[name](docs.select("doc_id", "text", "lang", "source"))
    )
    assert_same_rows(REPORT_TRANSFORMS[name](docs), expected)
    assert bool(expected) != docs.isEmpty()


@pytest.mark.parametrize("stage, n_kept", list(enumerate([7, 6, 6, 9, 9])))
def test_stages_preserve_input_columns(spark, tables_root, docs, stage, n_kept):
    result = corpus_pipeline.STAGES[stage][1](spark, docs, str(tables_root / "sf0.001"))
    rows = collect_rows(result)
    assert len(rows) == (0 if docs.isEmpty() else n_kept)
    assert result.dtypes == docs.dtypes or stage == 4
    assert all(row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS)


def test_language_stage_drops_only_texts_without_letters_when_unlabelled(
    spark, tables_root
):
    docs = make_df(spark, [(1, "word", None, "a"), (2, "42", None, "a")], SCHEMA)
    filtered_df = corpus_pipeline.identify_language(spark, docs, str(tables_root))
    assert [row["doc_id"] for row in collect_rows(filtered_df)] == [1]


@pytest.mark.parametrize(
    "stage", [stage_fn for _, stage_fn in corpus_pipeline.STAGES[1:3]]
)
def test_dedup_stages_are_unaffected_by_shuffle_joins_and_task_retries(spark, stage):
    docs = make_df(spark, ROWS, SCHEMA)
    expected = collect_rows(stage(spark, docs, ""))
    with force_large_scale_strategies(spark):
        assert_same_rows(stage(spark, flaky(docs), ""), expected)
