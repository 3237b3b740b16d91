"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's blocks share a few tag paths with long, punctuated text. Each path therefore gets four
features: text length and punctuation count, both in total and per block. The features are smoothed
over the path tree, so headings and lists benefit from neighbouring paragraphs, and then combined
into one score. Paths that score close enough to the page's maximum are classified as content.

Text marked up as boilerplate, such as menus and adverts, gets zero weight, because ratios alone
cannot separate it from a shorter article. For the same reason, text outside the headline's
container, such as unmarked reader comments, is down-weighted.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from tallyloom.llm.html_blocks import HEADING_TAGS, Block, Page, parse_page
from tallyloom.llm.html_names import ARTICLE_NAMES, BOILERPLATE_NAMES
from tallyloom.llm.workers import text_udf, to_utf8_bytes

CONTENT_THRESHOLD = 0.3

# Tags that contain boilerplate, and those that contain the article.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
# Tags that divide a page into regions, except when nested inside an <article>.
_REGION_TAGS = frozenset(["article", "div", "main", "section", "td"])
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…、。，；：！？،؛؟।]")

# Decay factors for propagating a value out of a region, into one, and along any other edge.
_LEAVING, _ENTERING, _WITHIN = 0.25, 0.7, 0.95
# Weight of text outside the article, on pages that mark one up.
_OUTSIDE_ARTICLE_WEIGHT = 0.02
# Weight of text outside the headline's container, and the minimum length of a paragraph block.
_OUTSIDE_MAIN_CONTENT_WEIGHT = 0.1
_PARAGRAPH_CHARS = 120
# Text with fewer paragraphs is treated as a lead-in rather than an article body.
_MIN_CONTENT_PARAGRAPHS = 2


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` of its full `html`, one block per line.

    A path is content if it scores at least `threshold` times the page's maximum, so tied paths are
    kept or dropped together. Null, empty and boilerplate-only pages give empty text. Duplicate rows
    and null ids and urls are preserved. Empty input gives empty output, and other columns are
    ignored.
    """
    extract_udf = text_udf(
        lambda html: extract_page_text(html.decode(errors="replace"), threshold),
        "string",
    )
    return pages.select(
        "page_id", "url", extract_udf(to_utf8_bytes("html")).alias("text")
    )


def extract_page_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Return a page's content blocks in document order, one per line."""
    page = parse_page(html)
    scores = score_paths(page)
    min_score = threshold * max(scores)
    content_paths = {
        path for path, score in enumerate(scores) if score and score >= min_score
    }
    return "\n".join(block.text for block in page.blocks if block.path in content_paths)


def score_paths(page: Page) -> list[float]:
    """Score each path as the geometric mean of its four smoothed ratios, or 0 if it is ineligible.

    If a page has exactly one headline, it gets the top score, as it often has its own container.
    """
    block_counts, char_counts, punct_counts = ([0] * len(page.paths) for _ in range(3))
    for path, text, link_chars in page.blocks:
        block_counts[path] += 1
        char_counts[path] += len(text) - link_chars
        punct_counts[path] += len(_PUNCTUATION_PATTERN.findall(text))

    weights = _compute_path_weights(page, block_counts, char_counts)
    ratios = [
        (
            [
                weight * value
                for value in (
                    n_chars,
                    n_chars / n_blocks,
                    1 + n_punct,
                    1 + n_punct / n_blocks,
                )
            ]
            if weight
            else [0.0] * 4
        )
        for weight, n_blocks, n_chars, n_punct in zip(
            weights, block_counts, char_counts, punct_counts
        )
    ]
    edges = _build_propagation_edges(page)
    smoothed = zip(*(_smooth_scores(list(ratio), edges) for ratio in zip(*ratios)))
    scores = [
        math.prod(features) ** 0.25 if weight else 0.0
        for weight, features in zip(weights, smoothed)
    ]
    headlines = [path for path, _, _ in page.blocks if page.paths[path].tag == "h1"]
    headlines = [path for path in headlines if weights[path] == 1]
    if len(headlines) == 1:
        scores[headlines[0]] = max(scores)
    return scores


def _build_propagation_edges(page: Page) -> list[tuple[int, int, float, float]]:
    """Return (path, parent, upward decay, downward decay) for each non-root path."""
    edges, in_article = [], [False]
    for path, (parent, tag, *_) in enumerate(page.paths[1:], 1):
        in_article.append(in_article[parent] or tag == "article")
        is_region = tag in _REGION_TAGS and not in_article[parent]
        edges.append(
            (
                path,
                parent,
                *((_LEAVING, _ENTERING) if is_region else (_WITHIN, _WITHIN)),
            )
        )
    return edges


def _smooth_scores(
    scores: list[float], edges: list[tuple[int, int, float, float]]
) -> list[float]:
    """Propagate scores through the tree in place with per-edge decay, keeping each path's maximum."""
    for path, parent, up_decay, _ in reversed(edges):
        scores[parent] = max(scores[parent], scores[path] * up_decay)
    for path, parent, _, down_decay in edges:
        scores[path] = max(scores[path], scores[parent] * down_decay)
    return scores


def _compute_path_weights(
    page: Page, block_counts: list[int], char_counts: list[int]
) -> list[float]:
    """Weight each path's text based on its own markup and that of its ancestors."""
    wrappers = _find_wrapper_paths(page, char_counts)
    in_boilerplate, in_article = [False], [False]
    for path, (parent, tag, names, _) in enumerate(page.paths[1:], 1):
        belongs_to_article = in_article[parent] or ARTICLE_NAMES & (
            names | page.paths[parent].names
        )
        is_page_header = (
            tag == "header" or "header" in names
        ) and not belongs_to_article
        has_boilerplate_hint = (
            is_page_header or tag == "form" or not names.isdisjoint(BOILERPLATE_NAMES)
        )
        is_bare_link = tag == "a" and page.paths[parent].tag not in {"p", *HEADING_TAGS}
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_bare_link
            or (has_boilerplate_hint and path not in wrappers)
        )
        in_boilerplate.append(in_boilerplate[parent] or is_boilerplate)
        in_article.append(in_article[parent] or tag in _ARTICLE_TAGS)

    candidate_mask = [
        count > 0 and not is_boilerplate
        for count, is_boilerplate in zip(block_counts, in_boilerplate)
    ]
    candidate_mask = _exclude_comment_articles(page, candidate_mask)
    has_article = any(
        is_candidate and inside
        for is_candidate, inside in zip(candidate_mask, in_article)
    )
    outside_weight = _OUTSIDE_ARTICLE_WEIGHT if has_article else 1.0
    weights = [
        is_candidate * (1.0 if inside else outside_weight)
        for is_candidate, inside in zip(candidate_mask, in_article)
    ]
    in_main_content = _flag_main_content_paths(
        page, [block for block in page.blocks if weights[block.path] == 1]
    )
    return [
        weight if inside else min(weight, _OUTSIDE_MAIN_CONTENT_WEIGHT)
        for weight, inside in zip(weights, in_main_content)
    ]


def _exclude_comment_articles(page: Page, candidate_mask: list[bool]) -> list[bool]:
    """Exclude nested articles (HTML's convention for comments) if the outer one has its own body."""
    article_depths = [0]
    for parent, tag, _, has_h1 in page.paths[1:]:
        is_article = tag == "article"
        article_depths.append(
            1 if is_article and has_h1 else article_depths[parent] + is_article
        )
    outer_texts = (
        text
        for path, text, _ in page.blocks
        if candidate_mask[path] and article_depths[path] == 1
    )
    if (
        sum(len(text) >= _PARAGRAPH_CHARS for text in outer_texts)
        < _MIN_CONTENT_PARAGRAPHS
    ):
        return candidate_mask
    return [
        is_candidate and depth < 2
        for is_candidate, depth in zip(candidate_mask, article_depths)
    ]


def _flag_main_content_paths(page: Page, blocks: list[Block]) -> list[bool]:
    """Flag the paths inside the smallest container that holds all headlines and the article body.

    To rule out a lead-in, the container needs at least two paragraphs, and at least as many as the
    longest run of sibling paragraphs. An <article> is never split. If there is no headline, the
    container is the whole page.
    """
    paragraph_counts = Counter(
        path for path, text, _ in blocks if len(text) >= _PARAGRAPH_CHARS
    )
    headline_counts = Counter(
        path for path, _, _ in blocks if page.paths[path].tag == "h1"
    )
    run_lengths = (
        count / page.elements[page.paths[path].parent]
        for path, count in paragraph_counts.items()
    )
    min_paragraphs = max([_MIN_CONTENT_PARAGRAPHS, *run_lengths])
    paragraph_counts, headline_counts = _sum_subtree_counts(
        page, paragraph_counts
    ), _sum_subtree_counts(page, headline_counts)
    container = 0
    for path, (_, tag, *_) in enumerate(page.paths):
        if 0 < headline_counts[path] == headline_counts[0] and (
            tag == "article" or paragraph_counts[path] >= min_paragraphs
        ):
            container = path
            if tag == "article":
                break
    in_container = [container == 0]
    for path, (parent, *_) in enumerate(page.paths[1:], 1):
        in_container.append(path == container or in_container[parent])
    return in_container


def _find_wrapper_paths(page: Page, char_counts: list[int]) -> set[int]:
    """Return the paths whose subtree contains an <h1> or <main> and most of the page's text.

    On these layout wrappers, names such as "with-sidebar" do not indicate boilerplate.
    """
    subtree_chars = _sum_subtree_counts(page, Counter(dict(enumerate(char_counts))))
    main_tag_counts = Counter(
        path for path, (_, tag, *_) in enumerate(page.paths) if tag in ("h1", "main")
    )
    return {
        path
        for path in +_sum_subtree_counts(page, main_tag_counts)
        if 2 * subtree_chars[path] > subtree_chars[0]
    }


def _sum_subtree_counts(page: Page, counts: Counter[int]) -> Counter[int]:
    """Return each path's count plus the counts of all its descendants."""
    totals = counts.copy()
    for path in range(len(page.paths) - 1, 0, -1):
        totals[page.paths[path].parent] += totals[path]
    return totals
