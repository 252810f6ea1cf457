"""Test each pipeline stage's output and compare jobs with their reference SQL queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from formlearn.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, duck_tables, collect_rows
from tests.llm.corpora import collect_by_id
from tests.llm.test_simhash import plain_fingerprint, reference_groups

REFERENCE_QUERIES = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.exact_copies: jobs_sql.EXACT_COPIES,
    jobs.source_divergences: jobs_sql.SOURCE_DIVERGENCES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_jobs_match_reference_sql(spark, learning_dir, job):
    assert_same_rows(
        job(spark, learning_dir), duck_tables(learning_dir).sql(REFERENCE_QUERIES[job])
    )


def test_each_stage_drops_only_expected_documents(
    spark, learning_dir, tmp_path, output
):
    docs = collect_by_id(f"{learning_dir}/documents.parquet")
    longest_doc = max(docs.values(), key=lambda doc: doc["n_chars"])
    for doc_id, text in [(-1, longest_doc["text"] + " more"), (-2, "1234 ?!")]:
        docs[doc_id] = longest_doc | {"doc_id": doc_id, "text": text}
    pq.write_table(
        pa.Table.from_pylist(list(docs.values())), tmp_path / "documents.parquet"
    )
    (tmp_path / "benchmark.parquet").symlink_to(f"{learning_dir}/benchmark.parquet")

    mixed_rows = collect_rows(corpus_pipeline.run(spark, str(tmp_path), output))
    lang_filtered, exact_deduped, fuzzy_deduped, decontaminated, final_output = (
        collect_by_id(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert len(lang_filtered) >= 0.99 * len(docs) and -2 not in lang_filtered
    assert set(exact_deduped) == set(
        {lang_filtered[n]["text"]: n for n in sorted(lang_filtered)}.values()
    )
    groups = reference_groups(
        {n: plain_fingerprint(doc["text"]) for n, doc in exact_deduped.items()}
    )
    assert set(fuzzy_deduped) == set(groups.values())
    contamination = collect_by_id(
        duck_tables(str(tmp_path)).sql(jobs_sql.BENCHMARK_CONTAMINATION)
    )
    assert decontaminated == {
        n: docs[n] for n in fuzzy_deduped if not contamination[n]["contaminated"]
    }
    assert (
        len(mixed_rows)
        == len(decontaminated)
        < len(fuzzy_deduped)
        < len(exact_deduped)
        < len(lang_filtered)
    )
    assert [row["position"] for row in final_output.values()] == list(
        range(len(decontaminated))
    )
