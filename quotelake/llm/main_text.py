"""Main text extraction from web pages using minimum-cut labelling.

Each text block on a page is a graph node. A logistic classifier computes the log odds that a block is content, which
set its capacity from the source or to the sink. Smoothness edges connect blocks that are adjacent or share a parent.
The minimum cut then labels all blocks jointly, so a short line or a standalone link is kept inside an article but
dropped inside a menu.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import sumprod
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import add_columns, sanitize_text
from quotelake.llm.html_blocks import Block, Element, parse_blocks
from quotelake.llm.html_features import Features, extract_features
from quotelake.llm.logistic import fit_logistic
from quotelake.llm.min_cut import find_source_side

# Hand-tuned log-odds weights for general web pages. BlockLabeller.fit fine-tunes them on labelled pages.
GENERAL_WEIGHTS = Features(
    constant=-4.5,
    length=0.8,
    link_share=-6.0,
    ends_sentence=0.5,
    is_paragraph=0.5,
    is_title=5.5,
    is_notice=-2.5,
    in_furniture=-16.0,
    in_discussion=-10.0,
    in_main_region=7.0,
    beside_main_region=1.5,
)
# Log odds are scaled by this factor and rounded to integer capacities to keep the flow computation exact.
CAPACITY_SCALE = 100
# The tree distance between two blocks is capped at this value.
MAX_TREE_DISTANCE = 8


@dataclass(frozen=True)
class BlockLabeller:
    """Labels text blocks as content or boilerplate. Weights and penalties are in log odds."""

    weights: Features = GENERAL_WEIGHTS
    adjacency: float = 1.0
    """Penalty for labelling consecutive siblings differently. It halves with each extra step of tree distance."""
    proximity: float = 0.5
    """Penalty for labelling a block differently from the previous one with the same tag and parent, adjacent or not."""

    def label(self, html: str) -> list[tuple[Block, bool]]:
        """Return a ``(block, is_content)`` pair for each block on the page."""
        elements, blocks = parse_blocks(html)
        gains = [
            round(CAPACITY_SCALE * sumprod(self.weights, row))
            for row in extract_features(elements, blocks)
        ]
        return list(
            zip(blocks, find_source_side(gains, self._edges(blocks)), strict=True)
        )

    def fit(
        self, examples: DataFrame, max_pages: int = 500, max_page_bytes: int = 2**18
    ) -> Self:
        """Return a labeller fine-tuned on pages with ``html`` and ground-truth main ``text`` (one line per block).

        Training uses a hash-ordered sample of up to ``max_pages`` pages, each no larger than ``max_page_bytes``.
        """
        pages = examples.select(
            sanitize_text("html").alias("html"), sanitize_text().alias("text")
        )
        eligible_pages = pages.where(
            F.octet_length("html") + F.octet_length("text") <= max_page_bytes
        )
        features, labels = [], []
        for html, text in eligible_pages.orderBy(F.xxhash64("html", "text")).take(
            max_pages
        ):
            elements, blocks = parse_blocks(html)
            content_lines = set(text.split("\n"))
            features += extract_features(elements, blocks)
            labels += [block.text in content_lines for block in blocks]
        feature_matrix = np.array(features, float).reshape(-1, len(self.weights))
        weights = fit_logistic(
            feature_matrix, np.array(labels, float), np.array(self.weights)
        )
        return replace(self, weights=Features(*weights.tolist()))

    def _edges(self, blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
        last_index_by_key: dict[tuple[Element | None, str], int] = {}
        for index, block in enumerate(blocks):
            if index:
                distance = max(
                    2, _tree_distance(blocks[index - 1].element, block.element)
                )
                yield index - 1, index, round(
                    CAPACITY_SCALE * self.adjacency / 2 ** (distance - 2)
                )
            sibling_key = (block.element.parent, block.element.tag)
            if sibling_key in last_index_by_key:
                yield last_index_by_key[sibling_key], index, round(
                    CAPACITY_SCALE * self.proximity
                )
            last_index_by_key[sibling_key] = index


def _tree_distance(first: Element, second: Element) -> int:
    """Return the capped tree distance between blocks. Text directly in a div or td counts as a child paragraph."""
    distance = (
        0
        if first is second
        else sum(element.tag in ("div", "td") for element in (first, second))
    )
    while first is not second and distance < MAX_TREE_DISTANCE:
        first, second = (
            (first.parent, second)
            if first.depth >= second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller = BlockLabeller()
) -> DataFrame:
    """Parse the full ``html`` and add or replace the ``text``, ``n_blocks`` and ``n_content_blocks`` columns.

    ``text`` has one line per content block, in page order. Character references are decoded, Unicode whitespace
    within a block is collapsed to a single space, and ``<br>`` ends a block. Null, empty and boilerplate-only pages
    produce an empty string, and blocks with tied labelling costs are excluded. Rows are labelled independently with
    no shuffle, so duplicate rows are preserved and empty input produces empty output.
    """

    def extract_page(html: str) -> tuple[str, int, int]:
        labelled_blocks = labeller.label(html)
        content_lines = [
            block.text for block, is_content in labelled_blocks if is_content
        ]
        return "\n".join(content_lines), len(labelled_blocks), len(content_lines)

    def extract_batch(html_batch: pa.Array) -> list[tuple]:
        return list(zip(*map(extract_page, html_batch.to_pylist()), strict=True))

    return add_columns(
        pages,
        sanitize_text("html"),
        "text string, n_blocks long, n_content_blocks long",
        extract_batch,
    )
