"""Small edge-case tables. All answers, labels and files are synthetic test data.

The data is skewed (a third of the rows share one key or vector), ids span the full 64-bit range,
ratings include outliers, one option is never selected, and texts mix Unicode scripts, quotes and
line breaks.
"""

import csv
import io
import math
import random
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from formlearn.form import ALL_OPTIONS, CLASSES, QUESTION_HEADERS

_RATINGS = [f"{n} - So-so" for n in range(1, 6)] * 8 + [
    "007",
    "100%",
    "4000000",
    "-2",
    "1.#IND",
    None,
]
_LABELS = [*CLASSES] * 10 + ["claude", "Gemini ", "\U0001d400", "Ａ", "NA", None]
_WORDS = [
    "Code",
    "code",
    "naïve",
    "ÉCOLE",
    "é",
    "it's",
    "a_b",
    "42",
    "٣",
    "слово",
    "\U0001d400",
    "ａ",
    '"quoted"',
    "back\\slash\\",
    "two\r\nlines",
    "gap\n\nbelow",
    "a,b",
    "🙂",
]
# This time falls in New York's DST gap, which must not affect timezone-naive timestamps.
_START_TIME = datetime(2025, 3, 9, 2, 30)


def write_edge_case_tables(output_dir, networks_from):
    """Write all input tables to `output_dir`; the fixed-size network tables are copied."""
    rng = random.Random(7)
    for name in ("networks", "network_weights", "adam_moments"):
        shutil.copyfile(
            networks_from / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    new_rows = [{"row_id": row_id, **_random_answers(rng)} for row_id in _ids(rng, 80)]
    tables = {
        "responses": [
            {"row_id": i, **_random_answers(rng), "label": rng.choice(_LABELS)}
            for i in _ids(rng, 330)
        ],
        "new_responses": new_rows + new_rows[:5] + new_rows[:1] * 40,
        "late_labels": [
            _random_label_report(rng, row["row_id"])
            for row in new_rows[:60] * 2 + new_rows[:1] * 60 + [{"row_id": 1}]
        ],
        "response_files": [_random_file(rng, file_index) for file_index in range(16)],
        "feature_vectors": [
            _random_feature_row(rng, row_id) for row_id in _ids(rng, 300)
        ],
        "embeddings": [
            {
                "vec_id": i,
                "embedding": _vector(rng, 64),
                "label": rng.choice([2, 10, -1, 2, 10, None]),
            }
            for i in _ids(rng, 120)
        ],
        "known_words": [
            {"word": w, "word_id": i}
            for w, i in [("code", 2**40), ("École", -5), ("42", 0)]
        ],
        "documents": [
            {"doc_id": i, "text": rng.choice([_random_text(rng), "NULL", None])}
            for i in range(40)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(networks_from / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _ids(rng, n):
    random_ids = [rng.randrange(-(2**63), 2**63) for _ in range(n // 4 - 2)]
    return [-(2**63), 2**63 - 1, *random_ids, *range(2**61, 2**61 + n - n // 4)]


def _random_text(rng):
    return " ".join(
        rng.choices(_WORDS, k=rng.randrange(1, 8)) + [f"rare{rng.randrange(400)}"]
    )


def _random_answers(rng):
    answers = {
        "respondent_id": rng.randrange(-20, 20),
        "cohort": rng.choice(
            ["big"] * 30 + ["Big", "big ", " ", "two\nlines"] * 3 + ["tiny", "N/A"]
        ),
        "submitted_at": rng.choice(
            [_START_TIME + timedelta(hours=9 * n) for n in range(25)] + [None]
        ),
        "usage_text": rng.choice([_random_text(rng)] * 20 + [" ", "?!", "null"]),
        "academic_use": rng.choice(_RATINGS),
        "best_tasks": ",".join(rng.sample(ALL_OPTIONS[1:], rng.randrange(1, 4))),
        "subopt_freq": rng.choice(_RATINGS),
        "subopt_tasks": "; ".join(
            rng.sample(ALL_OPTIONS, rng.choice([0] + [1, 2] * 10))
        ),
        "problem_text": rng.choice([_random_text(rng)] * 20 + ["...", None]),
        "check_freq": rng.choice(_RATINGS),
    }
    if rng.random() < 1 / 3:
        answers |= {
            "respondent_id": 1000,
            "academic_use": "3",
            "subopt_freq": rng.choice("3334"),
        }
        answers |= {"best_tasks": ALL_OPTIONS[1], "subopt_tasks": ALL_OPTIONS[0]}
    return answers


def _random_label_report(rng, row_id):
    timestamps = [
        _START_TIME,
        _START_TIME + timedelta(microseconds=1),
        datetime(1960, 1, 1),
        None,
    ]
    return {
        "row_id": row_id,
        "label": rng.choice(_LABELS),
        "labelled_at": rng.choice(timestamps),
    }


def _random_file(rng, file_index):
    kind = "scoring" if file_index % 3 == 2 else "training"
    columns = [
        *_random_answers(rng),
        *["label"] * (kind == "training"),
        *['A "note",\nif any'] * (file_index % 2),
    ]
    if file_index in (4, 5):
        columns.remove("academic_use")
    rng.shuffle(columns)
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if file_index % 5 == 0 else csv.QUOTE_MINIMAL
    writer = csv.writer(
        buffer, lineterminator="\r\n" if file_index % 4 < 2 else "\n", quoting=quoting
    )
    writer.writerows(
        [[]] * (file_index == 7)
        + [[QUESTION_HEADERS.get(name, name) for name in columns]]
    )
    for _ in range({0: 90, 13: 0}.get(file_index, 15)):
        answers = _random_answers(rng) | {"label": rng.choice(_LABELS)}
        answers["respondent_id"] = rng.choice(
            [answers["respondent_id"]] * 8 + [" 7", "1.5", "9" * 20]
        )
        answers["submitted_at"] = rng.choice(
            [answers["submitted_at"]] * 8 + ["2025-02-30 10:00:00", "2025-01-31"]
        )
        fields = [
            answers.get(name, rng.choice(["fine"] * 9 + [""])) for name in columns
        ]
        writer.writerow(
            rng.choice([fields] * 16 + [fields[:-2], fields + [""], [], [" "]])
        )
    content = "\ufeff" * (file_index % 5 < 2) + (
        buffer.getvalue().rstrip("\r\n") if file_index % 2 else buffer.getvalue()
    )
    name = f"{'Za'[file_index % 2]}_{file_index}.csv"
    return {
        "file_name": name,
        "kind": kind,
        "content": {14: None, 15: ""}.get(file_index, content),
    }


def _vector(rng, size):
    values = [rng.randrange(-8, 9) / 8 for _ in range(size)]
    invalid_vectors = [
        None,
        [],
        values[1:],
        [math.nan, *values[1:]],
        [*values[1:], -math.inf],
        [None, *values[1:]],
    ]
    return rng.choice(
        [values] * 35
        + [[0.0] * size] * 20
        + [[1000 * v for v in values]]
        + invalid_vectors
    )


def _random_feature_row(rng, row_id):
    one_hot = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    edge_case_targets = [
        [0.5, 0.5, 0.0],
        [0.2, 0.9, 0.9],
        [0.0, 0.0, 0.0],
        [1.0, 0.0],
        [math.nan, 0.0, 1.0],
        None,
    ]
    return {
        "row_id": row_id,
        "set_name": rng.choice(
            ["train"] * 12 + ["validation", "test"] * 3 + ["Train", None]
        ),
        "features": _vector(rng, 16),
        "target": rng.choice(one_hot * 10 + edge_case_targets),
    }
