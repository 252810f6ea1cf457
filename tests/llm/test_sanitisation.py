"""Test PII detection against reference regexes, and disclosure risk against pure-Python counts.

All names, addresses and numbers are made up for these tests.
"""

import hashlib
import math
import random
import re
import string

from pyspark.sql.functions import col, when

from formlearn.llm import jobs
from formlearn.llm.disclosure import DisclosurePolicy
from formlearn.llm.identifiers import (
    IDENTIFIERS,
    find_identifiers,
    identifier_from_terms,
)
from formlearn.llm.sanitisation import sanitise
from tests.llm.corpora import collect_by_id, make_docs_df


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    weighted_digits = (
        d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
    )
    return (
        12 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(d, 10)) for d in weighted_digits) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def detect_spans(spark, texts):
    rows = collect_by_id(
        make_docs_df(spark, texts).withColumn("spans", find_identifiers(col("text")))
    )
    return [places(rows[n]["spans"]) for n in range(len(texts))]


def test_detected_spans_match_reference_regexes(spark):
    fragments = [*"@.. -+_(é😀\n", "a", "b.c", "1.2", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "1.2.3.99999999999999999999",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    expected = list(map(plain_spans, texts))
    assert detect_spans(spark, texts) == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_DETECTORS
    )


def test_long_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "7" * 500_000 + ".1",
        "x@y" + ".z" * 100_000,
    ]
    spans = detect_spans(spark, [*texts, "a@b.c " * 20_000])
    assert spans[:4] == [[], [], [], [("email", 0, 200_003)]]
    assert spans[4] == [("email", 6 * n, 6 * n + 5) for n in range(20_000)]


FILLER = [
    f"Max is at the {word} of the hat" for word in ["ask", "from", "writes", "or"] * 30
]


def run_sanitisation(spark, texts, **kwargs):
    rows = collect_by_id(sanitise(make_docs_df(spark, texts + FILLER), **kwargs))
    result = [rows[n]["sanitised"] for n in range(len(rows))]
    assert result[len(texts) :] == FILLER
    return result[: len(texts)], rows


def test_redacts_names_across_documents_and_preserves_rare_words(spark, any_strategy):
    name_near_email = "😀 Zofia Kowalczyk of the harbour writes from zofia@example.org"
    name_far_from_email = f"Quirin {'of the ' * 5}lone bob@example.org or 77x"
    texts, rows = run_sanitisation(
        spark,
        [
            name_near_email,
            name_near_email,
            "ask ZOFIA",
            name_far_from_email,
            "a lone Quokka",
            None,
        ],
    )
    assert texts == [
        *["😀 [NAME] [NAME] of the harbour writes from [EMAIL]"] * 2,
        "ask [NAME]",
        f"Quirin {'of the ' * 5}lone [EMAIL] or [REMOVED]",
        "a lone Quokka",
        None,
    ]
    assert places(rows[0]["spans"]) == [
        ("term", 2, 7),
        ("term", 8, 17),
        ("email", 45, 62),
    ]


def test_handles_single_occurrence_identifier_and_generalises_with_taxonomy(spark):
    def generalise_to_country(term):
        return when(term.isin("tromsø", "oslo"), "Norway").when(
            term == "vaduz", "Liechtenstein"
        )

    texts = ["Quirin of Tromsø or Vaduz: q@example.org", *["from Oslo"] * 9]
    texts, _ = run_sanitisation(
        spark, texts, disclosure=DisclosurePolicy(generalise=generalise_to_country)
    )
    assert texts == ["[NAME] of Norway or [REMOVED]: [EMAIL]", *["from Oslo"] * 9]


def test_redacts_terms_reaching_mutual_information_threshold(spark):
    rng = random.Random(1)
    vocabulary = [a + b for a in "vW" for b in string.ascii_lowercase]
    rows = [
        rng.sample(vocabulary, 3) + rng.choices(["gout", "flu", "12"])
        for _ in range(50)
    ]
    rows += rows[:10]

    def discloses_entity(word, entity):
        cooccurrences = [
            tuple(row[1:]) for row in rows if word in row[1:3] and entity in row
        ]
        confidence = (
            len(set(cooccurrences)) / (len(set(cooccurrences)) + 0.5)
            if word.islower()
            else 1
        )
        posterior = confidence * len(cooccurrences) / sum(word in row for row in rows)
        prior = sum(entity in row for row in rows) / len(rows)
        return bool(cooccurrences) and math.log(posterior / prior) >= 0.45 * -math.log(
            prior
        )

    identifiers = [*IDENTIFIERS, identifier_from_terms("illness", ["Gout", "flu"])]
    policy = DisclosurePolicy(threshold=0.45, window_words=2, doubt=0.5)
    result = collect_by_id(
        sanitise(make_docs_df(spark, map(" ".join, rows)), identifiers, policy)
    )
    spans_per_doc = (places(result[n]["spans"]) for n in range(60))
    redacted_positions = [
        [start // 3 for kind, start, _ in spans if kind == "term"]
        for spans in spans_per_doc
    ]
    disclosing_terms = {
        w
        for row in rows
        for w in row[:3]
        if discloses_entity(w, "gout") or discloses_entity(w, "flu")
    }
    assert {word[0] for word in disclosing_terms} == {"v", "W"}
    assert redacted_positions == [
        [n for n in range(3) if row[n] in disclosing_terms] for row in rows
    ]


def test_personal_data_job_matches_reference(spark, learning_dir):
    rows = collect_by_id(jobs.personal_data(spark, learning_dir))
    for doc_id, doc in collect_by_id(f"{learning_dir}/documents.parquet").items():
        spans, row = plain_spans(doc["text"]), rows[doc_id]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_DETECTORS
        )
        assert set(span_strings) <= set(row["spans"].split(","))
        assert not plain_spans(row["sanitised"]) and (
            spans or row["sanitised"] == doc["text"]
        )
