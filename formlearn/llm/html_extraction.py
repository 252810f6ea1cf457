"""Main text extraction for web pages, using a decision tree to filter out boilerplate blocks."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, count_if, explode_outer, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from formlearn.llm.block_features import FEATURES, block_features, label_name_stems
from formlearn.llm.decision_tree import Split, predict_row, fit_tree
from formlearn.llm.html_blocks import Page, parse_page
from formlearn.llm.tasks import map_texts, broadcast_model
from formlearn.session import fetch, parallelism
from formlearn.sources.storage import checkpoint

# Additive smoothing: pseudocount of main-text elements added to each class name stem.
_SMOOTHING_COUNT = 1


@dataclass(frozen=True)
class TextExtractor:
    """A decision tree over `block_features.FEATURES` that predicts whether a block is main text.

    Attributes:
        suspicion: Boilerplate score per class name stem: the smoothed fraction of elements with
            that stem that contain no main text.
    """

    tree: Split | bool
    suspicion: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_pages: int = 2_000,
        max_depth: int = 30,
        min_samples_leaf: int = 10,
    ) -> "TextExtractor":
        """Train on `html` and its `main_text` label, which has one block to keep per line.

        At most `max_pages` pages are sampled by hash. Rows containing nulls are ignored. A tree
        trained without any main text, e.g. on an empty DataFrame, drops every block.
        """
        pages = labelled.select("html", "main_text").dropna()
        pages = pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
        pages = checkpoint(
            pages.repartition(parallelism(labelled.sparkSession), "html")
        )

        def label_stems(page: Page, main_lines: Collection[str]) -> list[tuple]:
            return list(
                label_name_stems(page, (b for b in page.blocks if b.text in main_lines))
            )

        stem_labels = _flat_map_pages(
            pages, label_stems, "struct<stem string, is_boilerplate boolean>"
        )
        boilerplate_rate = count_if("found.is_boilerplate") / (
            count("*") + _SMOOTHING_COUNT
        )
        scores = fetch(
            stem_labels.groupBy("found.stem").agg(boilerplate_rate),
            "stems of class names",
        )
        suspicion = {
            stem: score for stem, score in zip(*scores.to_pydict().values()) if score
        }

        def build_training_rows(
            page: Page, main_lines: Collection[str]
        ) -> list[list[float]]:
            rows = zip(block_features(page, suspicion), page.blocks)
            return [
                list(map(float, (*features, block.text in main_lines)))
                for features, block in rows
            ]

        rows = fetch(
            _flat_map_pages(pages, build_training_rows, "array<double>"),
            "labelled blocks",
        )["found"]
        samples = np.reshape(pc.list_flatten(rows).to_numpy(), (-1, len(FEATURES) + 1))
        return cls(
            fit_tree(samples[:, :-1], samples[:, -1] == 1, max_depth, min_samples_leaf),
            suspicion,
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the `text` column with the main text of `html`, one block per line.

        HTML entities are decoded and whitespace is collapsed. A null or empty page yields an empty
        string. Each row, including duplicates, is processed independently on its full `html`,
        without a shuffle. Empty input produces empty output.
        """
        load_extractor = broadcast_model(
            pages.sparkSession, partial(_extract_batch, self.tree, self.suspicion)
        )
        return pages.withColumn("text", map_texts("html", load_extractor, "string"))


def _extract_batch(
    tree: Split | bool, suspicion: Mapping[str, float], pages: list[str]
) -> list[str]:
    def extract_main_text(page: Page) -> str:
        rows = zip(block_features(page, suspicion), page.blocks)
        return "\n".join(
            block.text for features, block in rows if predict_row(tree, features)
        )

    return [extract_main_text(parse_page(html)) for html in pages]


def _flat_map_pages(labelled: DataFrame, map_fn: Callable, item_type: str) -> DataFrame:
    """Apply `map_fn` to each parsed page and its main text lines; explode results into `found`."""
    return_type = DataType.fromDDL(f"array<{item_type}>")
    arrow_type = to_arrow_type(return_type)

    def map_batch(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        rows = zip(map(parse_page, pages.to_pylist()), main_texts.to_pylist())
        return pa.array(
            [map_fn(page, set(text.split("\n"))) for page, text in rows], arrow_type
        )

    exploded = explode_outer(arrow_udf(map_batch, return_type)("html", "main_text"))
    return labelled.select(exploded.alias("found")).dropna()
