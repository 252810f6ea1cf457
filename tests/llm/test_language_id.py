"""Test language identification against exact kernel ridge regression and on held-out documents."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from formlearn.llm import jobs, language_id
from formlearn.llm.language_id import LanguageModel, ngram_spectrum
from formlearn.llm.tasks import MODEL_BYTES
from formlearn.session import temporary_settings
from tests.helpers import collect_rows
from tests.llm.corpora import collect_by_id, make_df, make_docs_df, random_text

ALPHABETS = {"a": "aeiostn", "b": "aeukzrn", "c": "αεικλμν"}


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    examples = [
        (random_text(n, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(8)
    ]
    invalid_examples = [(None, "a"), ("123", "b"), ("no label", None)]
    model = LanguageModel.fit(
        make_df(spark, examples * 2 + invalid_examples, "text string, lang string")
    )
    queries = [
        random_text(99, n_words, ALPHABETS[lang])
        for lang in ALPHABETS
        for n_words in (4, 200)
    ]
    docs_df = make_docs_df(spark, [*queries, None, "", "42 ?!", "未知の文字だけの文章"])
    rows = collect_by_id(model.predict(docs_df))

    def compute_kernel(texts):
        left, right = (
            [set(ngram_spectrum(t, 4)) for t in ts] for ts in (texts, dict(examples))
        )
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    targets = np.equal.outer([lang for _, lang in examples], list(ALPHABETS))
    dual_coefs = np.linalg.solve(
        compute_kernel(dict(examples)) + 0.1 * np.eye(24), targets
    )
    outputs = (compute_kernel(queries) @ dual_coefs).clip(min=0)
    scores = outputs.max(axis=1) / (outputs.sum(axis=1) + 0.02)
    assert [rows[n]["lang_pred"] for n in range(9)] == [*"aabbcc", "und", "und", "und"]
    assert [rows[n]["score"] for n in range(9)] == pytest.approx(
        [*scores, 0, 0, 0], abs=1e-5
    )
    assert sorted(collect_by_id(model.keep_identified(docs_df))) == list(range(6))


def test_supports_more_languages_than_landmarks(spark):
    alphabets = {
        f"l{n}": [chr(0x4E00 + 4 * n + offset) for offset in range(4)]
        for n in range(257)
    }
    train_df, test_df = (
        make_df(
            spark,
            [(random_text(seed, 9, alphabets[n]), n) for n in alphabets],
            "text string, lang string",
        )
        for seed in (0, 1)
    )
    rows = collect_rows(LanguageModel.fit(train_df).predict(test_df))
    assert len(rows) == 257 and all(row["lang_pred"] == row["lang"] for row in rows)


def test_sampling_keeps_all_languages_despite_invalid_and_duplicate_rows(spark):
    texts = [
        (random_text(n, 30, ALPHABETS[lang]), lang) for lang in "ac" for n in range(5)
    ]
    valid_df = make_df(spark, texts, "text string, lang string")
    noise_df = spark.range(300_000).selectExpr(
        "elt(int(id % 3 + 1), NULL, string(id), 'α')", "'c'"
    )
    model = LanguageModel.fit(valid_df.union(noise_df), max_examples=20)
    assert (
        model.languages == ["a", "c"] and model.keep_identified(valid_df).count() == 10
    )

    uniform_model = replace(model, weights=np.ones_like(model.weights))
    assert {
        row["lang_pred"] for row in collect_rows(uniform_model.predict(valid_df))
    } == {"a"}
    with temporary_settings(spark, {MODEL_BYTES.key: 1000}):
        with pytest.raises(ValueError, match=MODEL_BYTES.key):
            model.predict(valid_df)


def test_ngram_spectrum_covers_full_text(monkeypatch):
    text = random_text(0, 40)
    ngrams = {f" {text} "[i : i + n] for n in range(1, 5) for i in range(len(text) + 2)}
    spectrum = ngram_spectrum(text, 4)
    assert len(spectrum) == len(ngrams - {" "})
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert (
        ngram_spectrum(text.upper().replace(" ", ", "), 4).tolist() == spectrum.tolist()
    )


def test_held_out_accuracy_without_label_leakage(spark, learning_dir, tmp_path):
    docs_df = jobs.read_corpus_table(spark, learning_dir)
    masked_lang_expr = (
        "if(crc32(binary(string(doc_id))) % 4 = 2, 'wrong', lang) AS lang"
    )
    docs_df.selectExpr("* EXCEPT (lang)", masked_lang_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_by_id(jobs.document_languages(spark, str(tmp_path)))
    ground_truth = collect_by_id(docs_df)
    held_out_ids = [n for n in ground_truth if zlib.crc32(str(n).encode()) % 4 == 2]
    assert sorted(n for n, row in rows.items() if row["held_out"]) == sorted(
        held_out_ids
    )
    assert (
        np.mean([rows[n]["lang_pred"] == ground_truth[n]["lang"] for n in held_out_ids])
        >= 0.98
    )
