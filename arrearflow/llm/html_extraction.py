"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier gives each block log-odds of being content, which become the capacity of its edge to
the source (content) or to the sink (boilerplate). Smoothness edges connect each block to the next
two, with higher capacity for blocks that are closer in the DOM tree. The minimum cut therefore
keeps an ambiguous block surrounded by content and drops one surrounded by boilerplate.

The classifier has two parts: fixed log-odds for the block's layout role (`html_layout`), and a
logistic regression on its text features, trained on pages whose markup identifies the article.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import slice_by_text_size
from arrearflow.llm.frames import deterministic_uniform, sanitize_text
from arrearflow.llm.html_blocks import HEADING_TAGS, Block, Element
from arrearflow.llm.html_layout import PageLayout, BlockRole
from arrearflow.llm.min_cut import find_source_side
from arrearflow.tasks import map_batches

MAX_TRAINING_PAGES = 2000

# Text features and their prior weights, which apply when there is no training data.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log_length": 0.6,
    "link_tenths": -0.3,
    "ends_sentence": 1.0,
}

# Log-odds. The text score is clipped because training pages may differ from those being scored.
_MAX_CLASSIFIER_LOG_ODDS = 1.5
_ALL_LINKS_LOG_ODDS = -4.0
_LOG_ODDS_BY_ROLE = {
    BlockRole.HEADLINE: 8.0,
    BlockRole.REGION: 3.5,
    BlockRole.LEAD: -1.5,
    BlockRole.INSERT: -2.0,
    BlockRole.THREAD: -2.5,
    BlockRole.OUTSIDE: -3.0,
    BlockRole.SET_APART: -10.0,
}

# Penalty for giving different labels to sibling blocks one or two positions apart. It halves with
# each additional step of tree distance.
_SMOOTHNESS = {1: 1.2, 2: 0.2}
_MAX_TREE_DISTANCE = 8

_CAPACITY_PER_LOG_ODD = 100
_PRIOR_STRENGTH, _NEWTON_STEPS = 50.0, 25


@dataclass(frozen=True)
class BlockClassifier:
    """A content/boilerplate classifier with one weight per feature in `PRIOR_WEIGHTS`."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages: DataFrame, training_pages: int = MAX_TRAINING_PAGES
    ) -> BlockClassifier:
        """Fit on about `training_pages` sampled pages, keeping the prior if none yield examples.

        The features have low cardinality, so only a small count table is collected to the driver.
        """
        sample_fraction = training_pages / max(pages.count(), 1)
        columns = [*PRIOR_WEIGHTS, "is_content"]
        examples = (
            pages.where(deterministic_uniform("html") < sample_fraction)
            .select(sanitize_text("html"))
            .transform(
                map_batches,
                _build_training_examples,
                ", ".join(f"{name} bigint" for name in columns),
            )
        )
        count_table = np.array(
            sorted(examples.groupBy(*columns).count().collect()), np.float64
        )
        count_table = count_table.reshape(-1, len(columns) + 1)
        return cls(
            tuple(
                _fit_logistic_regression(
                    count_table[:, :-2], count_table[:, -2], count_table[:, -1]
                ).tolist()
            )
        )

    def log_odds(self, layout: PageLayout) -> list[float]:
        """Return each block's log-odds of being content."""
        scores = []
        for block, role in zip(layout.blocks, layout.places):
            text_score = sum(
                weight * value
                for weight, value in zip(self.weights, _extract_features(block))
            )
            text_score = max(
                -_MAX_CLASSIFIER_LOG_ODDS, min(text_score, _MAX_CLASSIFIER_LOG_ODDS)
            )
            scores.append(
                text_score
                + _LOG_ODDS_BY_ROLE[role]
                + _ALL_LINKS_LOG_ODDS * block.link_share**2
            )
        return scores


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's `keep_columns`, the main `text` of its `html`, and the length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line between them. Null, empty or all-boilerplate pages yield an
    empty string. Each row is processed independently, regardless of its length or other columns.
    When both labels have the same cost, a block is labelled boilerplate.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, "html"):
            texts = [
                extract_page_text(html, classifier)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    sanitized = pages.select(*keep_columns, sanitize_text("html"))
    extracted = map_batches(
        sanitized, extract, sanitized.withColumnRenamed("html", "text").schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(html: str, classifier: BlockClassifier) -> str:
    """Extract the main text of a single page."""
    layout = PageLayout.of(html)
    terminal_capacities = [
        round(score * _CAPACITY_PER_LOG_ODD) for score in classifier.log_odds(layout)
    ]
    content_mask = find_source_side(terminal_capacities, _smoothness_edges(layout))
    return "\n\n".join(
        block.text
        for block, is_content in zip(layout.blocks, content_mask)
        if is_content
    )


def _smoothness_edges(layout: PageLayout) -> Iterator[tuple[int, int, int]]:
    """Yield edges between nearby blocks, skipping marked boilerplate so it can't bias neighbours."""
    indices = [
        index
        for index, role in enumerate(layout.places)
        if role is not BlockRole.SET_APART
    ]
    for offset, penalty in _SMOOTHNESS.items():
        for a, b in zip(indices, indices[offset:]):
            distance = _tree_distance(
                layout.blocks[a].element, layout.blocks[b].element
            )
            yield a, b, round(
                penalty * _CAPACITY_PER_LOG_ODD / 2 ** max(0, distance - 2)
            )


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _extract_features(block: Block) -> tuple[int, ...]:
    ends_sentence = block.text.rstrip("\"')”’»")[-1:] in tuple(".!?:…。")
    is_complete = ends_sentence or block.element.tag in HEADING_TAGS
    return (
        1,
        len(block.text).bit_length(),
        round(10 * block.link_share),
        int(is_complete),
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches, "html"):
        examples = [
            (*_extract_features(block), int(role is BlockRole.REGION))
            for layout in map(PageLayout.of, batch["html"].to_pylist())
            for block, role in zip(layout.blocks, layout.places)
            if layout.is_declared and role in (BlockRole.REGION, BlockRole.SET_APART)
        ]
        if examples:
            yield pa.record_batch(list(zip(*examples)), [*PRIOR_WEIGHTS, "is_content"])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with an L2 penalty centred on the prior."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = np.zeros_like(prior)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (predicted - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient
        )
    return weights
