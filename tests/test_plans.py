"""Physical plan tests: no unnecessary shuffles, column pruning and predicate pushdown."""

import re

import pytest

from formlearn.operators.vocabulary import word_counts
from formlearn.plans import baseline, dense, preparation
from formlearn.plans.inputs import (
    load_baseline_split,
    select_scorable_rows,
    read_packed_files,
    load_stored_network,
)
from formlearn.sources.csv_files import read_csv
from formlearn.sources.storage import (
    checkpoint,
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from formlearn.sources.tables import read_table
from tests.helpers import get_query_plan, recorded_plans, collect_rows


def find_shuffles(df):
    return re.findall(r"(?<!Broadcast)Exchange \w+", get_query_plan(df))


@pytest.mark.parametrize(
    "job",
    [
        preparation.rating_values,
        preparation.selected_options,
        preparation.multi_hot_new_responses,
        preparation.label_targets,
        preparation.decode_class_rows,
        baseline.knn_predictions,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_prune_unused_text(spark, learning_dir, job):
    result_df = job(spark, learning_dir)
    assert find_shuffles(result_df) == []
    assert not re.search("problem_text|BatchEvalPython", get_query_plan(result_df))


def test_network_scoring_is_single_pass_with_filter_pushdown(spark, learning_dir):
    test_df = select_scorable_rows(
        read_table(spark, learning_dir, "feature_vectors"), "test"
    )
    scored_df = load_stored_network(spark, learning_dir, "relu_deep").transform(test_df)
    assert find_shuffles(scored_df) == []
    assert get_query_plan(scored_df).count("ArrowEvalPython") == 1
    assert "EqualTo(set_name,test)" in get_query_plan(scored_df)


def test_split_predicate_is_pushed_down(spark, learning_dir):
    split = load_baseline_split(spark, learning_dir)
    assert "LessThanOrEqual(row_id," in get_query_plan(split.train)
    assert "GreaterThan(row_id," in get_query_plan(split.test)


def test_small_files_are_parsed_once_without_a_shuffle(spark, tmp_path):
    (tmp_path / "one.csv").write_text("label\na")
    parsed_df = read_csv(spark, str(tmp_path), "label string").dropna()
    assert find_shuffles(parsed_df) == []
    assert get_query_plan(parsed_df).count("regexp_extract_all(concat(record#") == 1


def test_word_counts_do_not_shuffle(spark, learning_dir):
    responses_df, known_words_df = (
        read_table(spark, learning_dir, name) for name in ("responses", "known_words")
    )
    assert (
        find_shuffles(
            word_counts(responses_df, "usage_text", known_words_df, ["row_id"])
        )
        == []
    )


@pytest.mark.parametrize(
    "job", [dense.approx_dense_neighbours, dense.knn_dense_neighbours]
)
def test_neighbour_search_avoids_cross_joins_and_single_partition_shuffles(
    spark, awkward_dir, any_strategy, job
):
    with recorded_plans() as plans:
        collect_rows(job(spark, awkward_dir))
    assert re.search("InArrow.*search", "".join(plans))
    assert not re.search("Cartesian|NestedLoop|SinglePartition, ENSURE", "".join(plans))


def test_evaluation_avoids_cross_joins_and_single_partition_shuffles(
    spark, awkward_dir, any_strategy
):
    plan = get_query_plan(baseline.knn_all_choices_accuracy(spark, awkward_dir))
    assert re.search("InArrow.*search", plan)
    assert not re.search("Cartesian|NestedLoop|SinglePartition, ENSURE", plan)


def test_packed_files_are_scanned_once(spark, learning_dir):
    parsed_df = read_csv(
        spark, read_packed_files(spark, learning_dir, "training"), "label string"
    )
    assert get_query_plan(parsed_df).count("FileScan") == 1


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert shared_folder in resolve_output_folder(spark, None)
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()
