"""Extract the main text of web pages using text-to-tag ratios.

The method follows Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (WWW 2010).
It computes each line's text-to-tag ratio, applies Gaussian smoothing along the page, and uses
2-means clustering to find the threshold above which a line is dense. Distance is measured in tags,
so a short paragraph gains density from its neighbours, while a fragment isolated by markup does not.

A region is the prose of one layout block, and counts as content if it has a dense line. The article
is the content of the page's densest block and its same-style siblings, plus adjacent content.

Ratios alone cannot distinguish a long advert or reader comment from an article, so they are
weighted by markup hints (`html_hints`). The densest block and its ancestors are not penalized for
their class or id unless it marks a comment section.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Hashable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tracekiln.functions.columns import ColumnOrName
from tracekiln.llm import html_hints as hints
from tracekiln.llm.batches import chunked_text_udf
from tracekiln.llm.corpus import to_utf8
from tracekiln.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Block, Line, parse_lines
from tracekiln.llm.ragged import lengths_to_offsets

SIGMA_TAGS = 3.0

_ROOT_TAGS = ("html", "body")
# Cap on a line's tag count. Any excess belongs to the page's head or layout, not to the line.
_MAX_TAGS = 30
# A page whose weighted ratios are all below this has no content, regardless of clustering.
_MIN_THRESHOLD = 0.025
# A paragraph gets its own region if it has at least this many inline tags, and at least one tag
# per this many characters.
_HEAVY_MARKUP = 4
# Score multipliers for containers that hold the page title or are marked as an article, so that
# long comments do not outscore them. The minimum length keeps taglines and teasers from
# qualifying.
_TITLE_BONUS = 8
_ARTICLE_BONUS = 2
_MIN_CHARS_FOR_BONUS = 100
# The title itself scores like a paragraph of this many characters with a smoothed ratio of 1.
_TITLE_WORTH = 300
# Weight of lines outside the article or main element that contains the densest block.
_OUTSIDE_MAIN_WEIGHT = 1 / 8
# A block with a title and more paragraphs than this is a complete article, not just a lead.
_LEAD_PARAGRAPHS = 3


def extract_main_text(html: ColumnOrName, sigma: float = SIGMA_TAGS) -> Column:
    """Extract a page's article as trimmed text blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    text-free pages return an empty string. Malformed markup is parsed on a best-effort basis, and
    time and memory are linear in page size. Rows are processed independently, so other columns,
    ids and duplicate rows do not affect the result.

    Args:
        sigma: standard deviation of the Gaussian smoothing kernel, in tags.
    """

    def extract(pages: pa.Array) -> pa.Array:
        decoded_pages = (page.decode(errors="replace") for page in pages.to_pylist())
        return pa.array(
            [
                "\n\n".join(extract_content_blocks(page, sigma))
                for page in decoded_pages
            ],
            pa.string(),
        )

    return chunked_text_udf(extract, "string")(to_utf8(html))


def extract_content_blocks(html: str, sigma: float = SIGMA_TAGS) -> list[str]:
    """Return the text blocks that make up a single page's main content."""
    lines, blocks = parse_lines(html)
    char_counts = np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines], np.int64
    )
    if not char_counts.any():
        return []
    # Use a log scale so that one huge paragraph does not form its own cluster.
    ratios = np.log1p(
        char_counts / np.clip([line.tags for line in lines], 1, _MAX_TAGS)
    )
    gaps = np.array([line.gap for line in lines])
    containers = _map_containers(lines, blocks)

    def compute_density(weights: np.ndarray) -> np.ndarray:
        """Smooth the ratios, limiting how much low-weight lines contribute or gain."""
        return _smooth(ratios * weights, gaps, sigma) * weights * (char_counts > 0)

    # Relax the penalty on blocks spanning most of the page only if no clear article is found.
    for allow_wrappers in (False, True):
        weights = _compute_line_weights(lines, blocks, char_counts, allow_wrappers)
        best, is_confident = _find_best_container(
            lines, containers, char_counts * compute_density(weights), weights
        )
        if is_confident:
            break
    weights = _compute_line_weights(lines, blocks, char_counts, best=best)
    smoothed = compute_density(weights)
    raw = ratios * weights**2
    dense = (smoothed >= _threshold(smoothed)) & (char_counts > 0)
    # Smoothing boosts any fragment next to an article. Core lines are dense even without it.
    is_core = dense & (raw >= _threshold(raw))

    region_keys = _assign_region_keys(lines, blocks, weights, best)
    content_regions = {region_keys[index] for index in np.flatnonzero(dense)}
    if dense[best.first_line : best.end_line].any():
        content_regions.add(best)
    content = np.array([key in content_regions for key in region_keys])
    keep_mask = _select_article_lines(
        lines, containers, best, content, is_core, content | (weights == 1)
    )
    article_lines = (line for line, keep in zip(lines, keep_mask, strict=True) if keep)
    return [line.text for line in article_lines if not _is_menu_entry(line)]


def _smooth(values: np.ndarray, gaps: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, where `gaps` gives each value's distance from the previous one."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    positions = np.cumsum(np.clip(gaps, 1, radius + 1))
    weighted_sums, weight_totals = (
        np.convolve(np.bincount(positions, bin_weights), kernel)
        for bin_weights in (values, None)
    )
    return weighted_sums[positions + radius] / weight_totals[positions + radius]


def _threshold(values: np.ndarray) -> float:
    """Return the 2-means decision boundary, with the lower centroid fixed at zero."""
    boundary = values.max() / 2
    while (next_boundary := values[values >= boundary].mean() / 2) < boundary:
        boundary = next_boundary
    return max(boundary, _MIN_THRESHOLD)


def _compute_line_weights(
    lines: list[Line],
    blocks: list[Block],
    char_counts: np.ndarray,
    allow_wrappers: bool = False,
    best: Block | None = None,
) -> np.ndarray:
    """Multiply the weights of each line's enclosing blocks, adjusting for `best` if it is known."""
    char_offsets = lengths_to_offsets(char_counts)
    ancestors = _get_self_and_ancestors(best)
    weights, article_blocks = {None: 1.0}, set()
    for block in blocks:
        is_non_root = block.tag not in _ROOT_TAGS
        if (
            block is best
            and is_non_root
            or block.parent in article_blocks
            or hints.is_article(block)
        ):
            article_blocks.add(block)
        weights[block] = weights[block.parent]
        if hints.is_landmark(block) or is_non_root and block not in ancestors:
            is_wrapper_candidate = (
                allow_wrappers and block.end_line - block.first_line > 1
            )
            may_be_wrapper = (
                is_wrapper_candidate
                and 3 * _sum_over_block(block, char_offsets) > 2 * char_offsets[-1]
            )
            weights[block] *= hints.compute_block_weight(
                block, may_be_wrapper, block.parent in article_blocks
            )
        if best and _is_title_of(block, best):
            weights[block] = weights[best]
    return np.array(
        [weights[line.block] for line in lines]
    ) * _compute_semantic_weights(blocks, char_offsets, ancestors)


def _compute_semantic_weights(
    blocks: list[Block], text: np.ndarray, ancestors: Collection[Block]
) -> np.ndarray:
    """Down-weight lines outside the nearest article or main element in `ancestors`, if any.

    Same-style siblings holding at least a third of the page's text also keep full weight. `text`
    holds the cumulative character offsets of the lines.
    """
    main_block = next(
        (
            block
            for block in ancestors
            if hints.is_article(block) or hints.is_main(block)
        ),
        None,
    )
    weights = np.full(len(text) - 1, _OUTSIDE_MAIN_WEIGHT if main_block else 1.0)
    for block in blocks if main_block else ():
        if (
            block is main_block
            or _are_similar_siblings(block, main_block)
            and 3 * _sum_over_block(block, text) >= text[-1]
        ):
            weights[block.first_line : block.end_line] = 1.0
    return weights


def _find_best_container(
    lines: list[Line],
    containers: dict[Block, Block],
    line_scores: np.ndarray,
    weights: np.ndarray,
) -> tuple[Block, bool]:
    """Return the top-scoring container and whether it received a title or article bonus."""
    container_scores = Counter()
    text_lengths = Counter()
    title_scores = Counter()
    for line, score, weight in zip(
        lines, line_scores.tolist(), weights.tolist(), strict=True
    ):
        container_scores[container := containers[line.block]] += score
        text_lengths[container] += len(line.text)
        if line.block.tag == "h1":
            title_scores[container] = max(
                title_scores[container], _TITLE_WORTH * weight**2
            )

    def compute_bonus(block: Block) -> int:
        multiplier = _TITLE_BONUS ** (
            block in title_scores
        ) * _ARTICLE_BONUS ** hints.is_article(block)
        return multiplier if text_lengths[block] >= _MIN_CHARS_FOR_BONUS else 1

    best = max(
        container_scores,
        key=lambda block: container_scores[block] * compute_bonus(block)
        + title_scores[block],
    )
    return best, compute_bonus(best) > 1


def _assign_region_keys(
    lines: list[Line], blocks: list[Block], weights: np.ndarray, best: Block
) -> list[Hashable]:
    """Return a region key per line, shared by equal-weight lines in same-style layout blocks.

    Headings, lists, tables and similar elements naturally have low density. Inside `best` they are
    assigned to its region, regardless of any wrapper elements.
    """
    block_keys: dict[Block | None, Hashable] = {None: None}
    region_ids: dict[Hashable, int] = {}
    for block in blocks:
        key = block_keys[block.parent]
        if block.tag not in PROSE_TAGS:
            key = region_ids.setdefault((key, _style_key(block)), len(region_ids))
        block_keys[block] = best if block is best else key

    def get_region_key(index: int, line: Line) -> Hashable:
        tag, key = line.block.tag, block_keys[line.block]
        is_markup_heavy = line.tags - line.gap >= max(
            _HEAVY_MARKUP, len(line.text) // _HEAVY_MARKUP
        )
        if tag == "p" and is_markup_heavy:
            return "line", index
        if (
            tag in PROSE_TAGS
            and tag != "p"
            and best.first_line <= index < best.end_line
        ):
            key = best
        return key if weights[index] == 1 else (key, weights[index])

    return [get_region_key(index, line) for index, line in enumerate(lines)]


def _select_article_lines(
    lines: list[Line],
    containers: dict[Block, Block],
    best: Block,
    content: np.ndarray,
    is_core: np.ndarray,
    eligible: np.ndarray,
) -> np.ndarray:
    """Return a mask of the `content` lines that belong with `best`, plus the preceding heading."""
    if best.tag in _ROOT_TAGS:
        return _select_dense_runs(lines, content, is_core) & eligible
    keep_mask = _select_adjacent_content(
        lines, containers, best, content, is_core, eligible
    )
    for block in set(containers.values()):
        if _are_similar_siblings(block, best):
            keep_mask[block.first_line : block.end_line] |= content[
                block.first_line : block.end_line
            ]
    if (first_index := keep_mask.argmax()) and (
        heading := lines[first_index - 1].block
    ).tag in HEADING_TAGS:
        keep_mask[first_index - 1] = eligible[
            first_index - 1
        ] or hints.has_content_class_or_id(heading.parent)
    return keep_mask


def _select_adjacent_content(
    lines: list[Line],
    containers: dict[Block, Block],
    best: Block,
    content: np.ndarray,
    is_core: np.ndarray,
    eligible: np.ndarray,
) -> np.ndarray:
    """Select content regions with a core line on either side of `best`, and the prose in between.

    Each scan stops at a menu or a teaser. Unmarked comments look like a continuation of the article,
    so after a complete, titled article the next region must have a content class or id.
    """
    tags = [line.block.tag for line in lines[best.first_line : best.end_line]]
    is_complete_article = (
        "h1" in tags and sum(tag not in HEADING_TAGS for tag in tags) > _LEAD_PARAGRAPHS
    )
    indices = np.flatnonzero(eligible)
    core_prefix_sums = lengths_to_offsets(is_core)
    before = indices[indices < best.first_line][::-1]
    after = indices[indices >= best.end_line]
    keep_mask = np.zeros(len(lines), bool)
    for scan_indices, needs_content_hint in (
        (before, False),
        (after, is_complete_article),
    ):
        pending_indices = []
        for index in scan_indices:
            if keep_mask[index]:
                continue
            line = lines[index]
            region = containers[line.block]
            if (
                _is_menu_entry(line)
                or hints.is_article(region)
                and not hints.is_article(best)
            ):
                break
            start, end = region.first_line, region.end_line
            # If the line's region encloses `best`, evaluate the line on its own.
            if start <= best.first_line < end:
                region, start, end = line.block, index, index + 1
            if core_prefix_sums[start] < core_prefix_sums[end]:
                if needs_content_hint and not hints.has_content_class_or_id(region):
                    break
                keep_mask[start:end], keep_mask[pending_indices] = (
                    content[start:end],
                    True,
                )
                pending_indices, needs_content_hint = [], False
            elif line.block.tag in PROSE_TAGS:
                pending_indices.append(index)
    return keep_mask


def _select_dense_runs(
    lines: list[Line], content: np.ndarray, is_core: np.ndarray
) -> np.ndarray:
    """Select contiguous content runs that contain a core line, for pages without layout blocks."""
    keep_mask = np.zeros(len(lines), bool)
    is_prose = [
        line.block.tag in PROSE_TAGS and not _is_menu_entry(line) for line in lines
    ]
    is_text = is_core | content & is_prose
    for _, run in groupby(range(len(lines)), is_text.__getitem__):
        indices = list(run)
        keep_mask[indices] = is_core[indices].any()
    return keep_mask


def _map_containers(lines: list[Line], blocks: list[Block]) -> dict[Block, Block]:
    """Map each block to its enclosing article, or else the nearest layout block that groups text.

    A single-line block is not a container if it holds its text directly or has same-style siblings.
    """
    layout_blocks = {
        block for block in blocks if block.tag not in PROSE_TAGS or block.tag == "td"
    }
    style_counts = Counter((block.parent, _style_key(block)) for block in layout_blocks)
    text_blocks = {line.block for line in lines}

    def is_container(block: Block) -> bool:
        is_sole_wrapper = (
            block not in text_blocks
            and style_counts[block.parent, _style_key(block)] == 1
        )
        return is_sole_wrapper or block.end_line - block.first_line > 1

    containers = {blocks[0]: blocks[0]}
    article_blocks = set()
    for block in blocks[1:]:
        containers[block] = containers[block.parent]
        if block.parent in article_blocks:
            article_blocks.add(block)
        elif hints.is_article(block):
            containers[block] = block
            article_blocks.add(block)
        elif block in layout_blocks and is_container(block):
            containers[block] = block
    return containers


def _get_self_and_ancestors(block: Block | None) -> dict[Block, None]:
    """Return the block and its ancestors, innermost first."""
    ancestors = {}
    while block is not None:
        ancestors[block], block = None, block.parent
    return ancestors


def _is_title_of(block: Block, best: Block) -> bool:
    """Return whether `block` is a heading in the header of `best`, or an `h1` grandchild of it."""
    is_nested_heading = block.tag in HEADING_TAGS and block.parent.parent is best
    is_title = is_nested_heading and (block.parent.tag == "header" or block.tag == "h1")
    return is_title and best.tag not in _ROOT_TAGS


def _are_similar_siblings(left: Block, right: Block) -> bool:
    return left.parent is right.parent and _style_key(left) == _style_key(right)


def _sum_over_block(block: Block, prefix_sums: np.ndarray) -> int:
    return prefix_sums[block.end_line] - prefix_sums[block.first_line]


def _style_key(block: Block) -> tuple[str, str | None]:
    return block.tag, block.attributes.get("class")


def _is_menu_entry(line: Line) -> bool:
    """Return whether the line is at least 80% link text and neither a paragraph nor a heading."""
    is_prose = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    return not is_prose and 5 * line.link_chars >= 4 * len(line.text.replace(" | ", ""))
