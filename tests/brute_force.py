"""Single-machine reference implementations, for results that can't be expressed in SQL."""

import csv
import io
import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
import regex

from formlearn.form import (
    BASELINE_RATINGS,
    CLASSES,
    FREE_TEXTS,
    QUESTION_HEADERS,
    SELECTIONS,
    TARGET_OPTIONS,
    TRAINING_COLUMNS,
)
from formlearn.functions.answers import MISSING_MARKERS
from tests.helpers import collect_rows

csv.field_size_limit(2**30)


def table(data_dir, name):
    return collect_rows(f"{data_dir}/{name}.parquet")


def value_of(cell):
    return None if cell in MISSING_MARKERS else cell


def parse_rating(answer):
    digits = re.match("[0-9]+", value_of(answer) or "")
    return int(digits[0]) if digits and int(digits[0]) < 2**63 else None


def features(row):
    ratings = [parse_rating(row.get(name)) for name in BASELINE_RATINGS]
    flags = [
        option in (row.get(name) or "")
        for name in SELECTIONS
        for option in sorted(TARGET_OPTIONS)
    ]
    return None if None in ratings else [float(value) for value in ratings + flags]


def tokenize_answers(row):
    texts = (value_of(row.get(name)) or "" for name in FREE_TEXTS)
    return [
        word for text in texts for word in regex.findall(r"[\p{L}\p{N}]+", text.lower())
    ]


def most_common_label(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))[0]


def nearest(vectors, query, k=3):
    """Return indices and squared distances of the `k` nearest vectors, breaking ties by index."""
    distances = np.square(np.asarray(vectors) - query).sum(axis=1)
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def knn_predict(examples, queries, k=3):
    vectors = np.array([row["features"] for row in examples])
    return [
        most_common_label(examples[i]["label"] for i in nearest(vectors, query, k)[0])
        for query in queries
    ]


def split_csv(content):
    """Parse CSV content into short column names and records, each a list of fields."""
    lines = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [fields for fields in csv.reader(lines) if fields] or [[]]
    header_to_column = {text: name for name, text in QUESTION_HEADERS.items()}
    return [header_to_column.get(text, text) for text in header], records


def read_file_records(data_dir, kind):
    """Yield the records of all files of the given kind, in order, with metadata and features."""
    for file in sorted(
        table(data_dir, "response_files"), key=lambda file: file["file_name"]
    ):
        columns, records = split_csv(file["content"])
        for record_no, fields in enumerate(
            records if file["kind"] == kind else [], start=1
        ):
            row = dict(zip(columns, map(value_of, fields)))
            yield row | {
                "file_name": file["file_name"],
                "record_no": record_no,
                "overlong": len(fields) > len(columns),
                "complete": len(fields) == len(columns) and None not in row.values(),
                "features": features(row),
            }


def read_valid_records(data_dir, kind):
    return [
        record for record in read_file_records(data_dir, kind) if not record["overlong"]
    ]


def read_file_examples(data_dir):
    return [
        {name: record[name] for name in ("file_name", "record_no", "features", "label")}
        for record in read_file_records(data_dir, "training")
        if record["complete"]
        and record["features"]
        and set(TRAINING_COLUMNS) <= set(record)
    ]


def parse_integer(cell):
    return int(cell) if re.fullmatch("-?[0-9]{1,18}", cell or "") else None


def parse_timestamp(cell):
    try:
        return datetime.strptime(cell or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_finite_vector(vector, size):
    return len(vector or []) == size and all(
        v is not None and math.isfinite(v) for v in vector
    )


def vectors(data_dir, *set_names, labelled=True):
    """Return the given splits' valid feature rows, sorted by `row_id`, with `label` if known."""
    rows = sorted(table(data_dir, "feature_vectors"), key=lambda row: row["row_id"])
    for row in rows:
        row["label"] = (
            CLASSES[np.argmax(row["target"])]
            if is_finite_vector(row["target"], 3)
            else None
        )
    rows = [
        row
        for row in rows
        if row["set_name"] in set_names and is_finite_vector(row["features"], 16)
    ]
    return [row for row in rows if row["label"] or not labelled]


def to_matrices(rows):
    return np.array([row["features"] for row in rows]), np.array(
        [row["target"] for row in rows]
    )


class ReferenceNetwork:
    """A dense network stored as a list of weight matrices, each with the bias in its first row."""

    def __init__(self, layers, activation="none", regularization=0.0):
        self.layers = layers
        self.activation = activation
        self.regularization = regularization

    @classmethod
    def stored(cls, data_dir):
        weights = table(data_dir, "network_weights")
        return {
            row["model_name"]: cls(
                rows_to_layers(
                    [w for w in weights if w["model_name"] == row["model_name"]],
                    "weight",
                ),
                row["activation"],
                row["regularization"],
            )
            for row in table(data_dir, "networks")
        }

    def activate(self, z):
        if self.activation == "sigmoid":
            return np.exp(-np.logaddexp(0, -z)), np.exp(
                -np.logaddexp(0, -z) - np.logaddexp(0, z)
            )
        if self.activation == "tanh":
            return np.tanh(z), np.cosh(z.clip(-300, 300)) ** -2.0
        negative_slope = 0.01 if self.activation == "leaky_relu" else 0.0
        return np.maximum(z, negative_slope * z), negative_slope + (
            1 - negative_slope
        ) * (z > 0)

    def trace(self, x):
        """Return each layer's input (with a leading 1 for the bias) and its pre-activation z."""
        layer_cache = []
        for layer in self.layers:
            inputs = np.insert(
                self.activate(layer_cache[-1][1])[0] if layer_cache else x,
                0,
                1.0,
                axis=1,
            )
            layer_cache.append((inputs, inputs @ layer))
        return layer_cache

    def log_probabilities(self, x):
        logits = self.trace(x)[-1][1]
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def loss(self, x, targets):
        squared_norm = sum(np.square(layer[1:]).sum() for layer in self.layers)
        return float(
            -(targets * self.log_probabilities(x)).sum() / len(x)
            + self.regularization / 2 * squared_norm
        )

    def gradients(self, x, targets):
        layer_cache, gradients = self.trace(x), []
        delta = (
            np.exp(self.log_probabilities(x)) * targets.sum(axis=1)[:, None] - targets
        ) / len(x)
        for layer in self.layers[::-1]:
            inputs, _ = layer_cache.pop()
            gradients.insert(
                0,
                inputs.T @ delta
                + self.regularization * np.insert(layer[1:], 0, 0, axis=0),
            )
            if layer_cache:
                delta = delta @ layer[1:].T * self.activate(layer_cache[-1][1])[1]
        return gradients

    def train(
        self, x, targets, learning_rates, optimizer="sgd", first_epoch=0, m=None, v=None
    ):
        """Update the weights in place, one step per learning rate, and return the loss history."""
        m, v = (
            moments or [np.zeros_like(layer) for layer in self.layers]
            for moments in (m, v)
        )
        history = []
        for epoch, lr in enumerate(learning_rates, start=first_epoch):
            history.append(
                {
                    "epoch": epoch,
                    "learning_rate": float(lr),
                    "loss": self.loss(x, targets),
                }
            )
            for n, g in enumerate(self.gradients(x, targets)):
                if optimizer == "momentum":
                    m[n] = 0.9 * m[n] + lr * g
                    g = m[n] / lr
                elif optimizer == "rmsprop":
                    v[n] += 0.1 * (g * g - v[n])
                    g = g / (v[n] ** 0.5 + 1e-8)
                elif optimizer == "adam":
                    m[n] += 0.1 * (g - m[n])
                    v[n] += 0.001 * (g * g - v[n])
                    rms = (v[n] / (1 - 0.999 ** (epoch + 1))) ** 0.5
                    g = m[n] / (1 - 0.9 ** (epoch + 1)) / (rms + 1e-8)
                self.layers[n] = self.layers[n] - lr * g
        return history


def rows_to_layers(rows, column):
    """Convert rows keyed by `layer`, `i` and `j` into one matrix per layer."""
    layers = []
    for layer_no in sorted({row["layer"] for row in rows}):
        entries = sorted(
            (row["i"], row["j"], row[column])
            for row in rows
            if row["layer"] == layer_no
        )
        layers.append(
            np.array([value for *_, value in entries]).reshape(-1, entries[-1][1])
        )
    return layers


def layers_to_rows(model_name, layers, column):
    return [
        {
            "model_name": model_name,
            "layer": layer_no,
            "i": i,
            "j": j + 1,
            column: float(value),
        }
        for layer_no, layer in enumerate(layers, start=1)
        for (i, j), value in np.ndenumerate(layer)
    ]
