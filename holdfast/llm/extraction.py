"""Main content extraction from web pages using tag path ratios (Wu et al., 2013).

Article blocks share a few root-to-leaf tag paths and, unlike menus and teasers, are long and punctuated. Character
and punctuation counts are aggregated per path, smoothed across nearby paths in the tree, and combined into a single
score. Blocks whose paths score close to the page's maximum are kept as content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.html_blocks import Block, TagPath, parse_blocks
from holdfast.llm.texts import as_strings, apply_text_kernel, sanitize_text

# Sentence and clause punctuation in Latin, Arabic, Devanagari and East Asian scripts.
PUNCTUATION = ".,;:!?،؟।。，、；：！？"

# The decay applied to a path's ratios per container level, and the maximum number of levels they propagate upwards.
_DECAY_FACTOR = 0.4
_MAX_SMOOTHING_DISTANCE = 2

# Weight for paths that are neither marked up as content nor in the same container as a title.
_NON_CONTENT_WEIGHT = 0.25


class PathRatios(NamedTuple):
    """Non-link character and punctuation counts for a path, as totals and per-block averages."""

    chars: float = 0.0
    marks: float = 0.0
    chars_per_block: float = 0.0
    marks_per_block: float = 0.0

    def scaled(self, factor: float) -> PathRatios:
        return PathRatios(*(factor * ratio for ratio in self))

    def at_least(self, other: PathRatios) -> PathRatios:
        return PathRatios(*map(max, self, other))

    def fused(self) -> float:
        """Return the geometric mean, so a path must score well on all four ratios."""
        return prod(self) ** (1 / len(self))


def extract_main_text(
    pages_df: DataFrame,
    threshold: float = 0.5,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add `text_col` with all content blocks from `html_col`, in document order and separated by blank lines.

    Character references are decoded and whitespace is collapsed within each block. A path counts as content if its
    score is at least `threshold` times the page's maximum, so all ties are kept. Pages are processed independently,
    without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Unclosed and unmatched tags are tolerated.
    Duplicate rows get identical text, an existing `text_col` is overwritten, and empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, threshold) for page in as_strings(batch)],
            pa.string(),
        )

    return pages_df.withColumn(
        text_col, apply_text_kernel(extract_batch, "string", sanitize_text(html_col))
    )


def extract_page_text(page: str, threshold: float = 0.5) -> str:
    """Extract the main text from a single HTML page. See `extract_main_text` for details."""
    blocks = _remove_boilerplate(parse_blocks(page))
    scores = {
        path: ratios.fused()
        for path, ratios in smooth_ratios(compute_path_ratios(blocks)).items()
    }
    cutoff = threshold * max(scores.values(), default=0)
    return "\n\n".join(
        block.text
        for block in blocks
        if block.path in scores and scores[block.path] >= cutoff
    )


def compute_path_ratios(blocks: list[Block]) -> dict[TagPath, PathRatios]:
    """Compute the ratios for each path, excluding link lists and weighting by markup hints."""
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    ratios = {}
    title_containers = {path.box for path in blocks_by_path if path.tag == "h1"}
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        linked_chars = sum(block.linked_chars for block in path_blocks)
        if path.tag != "a" or (
            path.parent.tag in ("h1", "h2", "h3", "p") and path.article is path.box
        ):
            n_chars = 1 + len(text) - linked_chars
            n_punct = 1 + sum(map(text.count, PUNCTUATION))
            weight = (
                1
                if path.in_content or path.box in title_containers
                else _NON_CONTENT_WEIGHT
            )
            ratios[path] = PathRatios(
                n_chars, n_punct, n_chars / len(path_blocks), n_punct / len(path_blocks)
            ).scaled(weight)
    return ratios


def smooth_ratios(ratios: dict[TagPath, PathRatios]) -> dict[TagPath, PathRatios]:
    """Smooth each path's ratios by taking the maximum over nearby paths, decayed by container distance.

    This lets headings, lists and quotations inherit the score of the surrounding paragraphs.
    """
    container_ratios: dict[TagPath, PathRatios] = defaultdict(PathRatios)
    for path, path_ratios in ratios.items():
        for container, weight in _weighted_ancestors(path):
            container_ratios[container] = container_ratios[container].at_least(
                path_ratios.scaled(weight)
            )
    smoothed = dict(ratios)
    for path in ratios:
        for container, weight in _weighted_ancestors(path):
            smoothed[path] = smoothed[path].at_least(
                container_ratios[container].scaled(weight)
            )
    return smoothed


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks that the markup identifies as menus, ads, forms or similar boilerplate.

    Two hints are ignored because page wrappers also produce them: a boilerplate class, id or role around the page's
    only title, and a form that contains most of the text when nothing outside it is marked as content.
    """
    blocks = [block for block in blocks if not block.path.is_furniture]
    titles = [block.path for block in blocks if block.path.tag == "h1"]
    wrappers = {
        title.suspect
        for title in titles
        if title.suspect is not title.box or title.in_content
    }
    allowed_wrappers = {None} if None in wrappers else {None, *wrappers}
    blocks = [block for block in blocks if block.path.suspect in allowed_wrappers]
    non_form_blocks = [block for block in blocks if not block.path.in_form]
    has_non_form_content = 2 * _total_text_length(
        non_form_blocks
    ) >= _total_text_length(blocks) or any(
        block.path.in_content for block in non_form_blocks
    )
    return (
        non_form_blocks
        if has_non_form_content or not all(title.in_form for title in titles)
        else blocks
    )


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _weighted_ancestors(path: TagPath) -> Iterator[tuple[TagPath, float]]:
    """Yield a path's enclosing containers with their smoothing weights.

    No decay applies within an article, between sections, or across the title's wrapper.
    """
    if path.article:
        yield path.article, 1.0
    container, weight = path.box, 1.0
    for distance in range(_MAX_SMOOTHING_DISTANCE + 1):
        yield container, weight
        if container.parent is None:
            return
        skip_decay = (container.tag == "section" and container.in_content) or (
            distance == 0 and path.tag == "h1"
        )
        container = container.parent.box
        weight = weight * (1 if skip_decay else _DECAY_FACTOR)
