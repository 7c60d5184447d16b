"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

Spark parses the pages and computes node features. The classifier is fitted on a bounded sample of labelled nodes and
then applied within each input partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import text_or_empty
from martwright.llm.pages import boosting
from martwright.llm.pages.dom import DomForest
from martwright.llm.pages.features import NodeArrays
from martwright.llm.pages.layouts import RandomPageLayout
from martwright.llm.words import chunks, concat_ranges

NUM_TRAINING_PAGES = 2_500
NODES_PER_TRAINING_PAGE = 24


@dataclass(frozen=True)
class MainTextExtractor:
    """A classifier that predicts whether each DOM node contains main text."""

    trees: list[boosting.ObliviousTree]

    @classmethod
    def train(
        cls, labelled_df: DataFrame, max_pages: int = NUM_TRAINING_PAGES
    ) -> MainTextExtractor:
        """Train on ``html`` with main text labelled ``data-main="yes"`` and nested boilerplate labelled ``"no"``.

        Uses at most ``max_pages`` pages and samples up to ``NODES_PER_TRAINING_PAGE`` evenly spaced nodes from each.
        """
        pages_df = (
            labelled_df.select(text_or_empty("html").alias("html"))
            .orderBy(F.xxhash64("html"))
            .limit(max_pages)
        )
        sample = (
            pages_df.repartition("html")
            .mapInArrow(_build_training_examples, "features binary, label boolean")
            .toArrow()
        )
        if not len(sample):
            raise ValueError("there are no pages to learn from")
        sample = sample.sort_by([("features", "ascending"), ("label", "ascending")])
        features = np.frombuffer(
            b"".join(sample["features"].to_pylist()), np.float32
        ).reshape(len(sample), -1)
        return cls(boosting.fit(features.T.copy(), sample["label"].to_numpy()))

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text blocks of each full ``html`` page, in document order.

        Entities are decoded and whitespace is collapsed. Pages that are null, empty or have no main text produce an
        empty string. Malformed markup is parsed on a best-effort basis, with no length or depth limit. Rows are scored
        independently, so duplicates get identical results. An existing ``text`` column is overwritten.
        """

        @F.arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            text_chunks = (self.texts_of(chunk.to_pylist()) for chunk in chunks(pages))
            return pa.concat_arrays(
                [pa.array(texts, pa.string()) for texts in text_chunks]
            )

        return pages_df.withColumn("text", extract_main_text(text_or_empty("html")))

    def texts_of(self, pages: list[str]) -> list[str]:
        forest = _parse_pages(pages)
        nodes = NodeArrays(forest)
        selected = nodes.decode(boosting.predict_log_odds(self.trees, nodes.features()))
        page_ids = nodes.page.tolist()
        blocks_by_page = [[] for _ in pages]
        for node, text in forest.texts.items():
            if selected[node]:
                blocks_by_page[page_ids[node]].append(text)
        return [" ".join(blocks) for blocks in blocks_by_page]


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = NUM_TRAINING_PAGES
) -> DataFrame:
    """Generate a deterministic set of labelled ``html`` pages with varied layouts."""

    @F.arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [RandomPageLayout(seed).page() for seed in seeds.to_pylist()], pa.string()
        )

    return spark.range(n_pages).select(generate_html("id").alias("html"))


def _parse_pages(pages: list[str]) -> DomForest:
    forest = DomForest()
    for html in pages:
        forest.add_page(html)
    return forest


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["html"]):
            nodes = NodeArrays(_parse_pages(chunk.to_pylist()))
            n_nodes = nodes.end[nodes.roots] - nodes.roots
            counts = np.minimum(n_nodes, NODES_PER_TRAINING_PAGE)
            offsets = (
                concat_ranges(np.zeros_like(counts), counts)
                * np.repeat(n_nodes, counts)
                // np.repeat(counts, counts)
            )
            sampled_nodes = np.repeat(nodes.roots, counts) + offsets
            rows = [row.tobytes() for row in nodes.features().T[sampled_nodes]]
            yield pa.record_batch(
                {"features": rows, "label": nodes.labels()[sampled_nodes]}
            )
