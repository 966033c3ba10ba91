"""Extract the main text of a web page using tag-path ratios.

An article's paragraphs share a few root-to-leaf tag paths with high text length and punctuation
counts, both in total and per block (Wu et al., "Web News Extraction via Path Ratios", 2013). These
four features are combined into a score per path. Scores are smoothed over similar paths to retain
headings, lists and short lines between paragraphs, and paths above a threshold count as content.

Each page is processed independently, so extraction is map-only and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.llm.arrays import limit_arrow_batch_bytes
from ringdesk.llm.columns import text_or_empty
from ringdesk.llm.tag_paths import CONTAINER_TAGS, HEADING_TAGS, Page, TagPath

# Clause-ending punctuation in Latin, CJK, Arabic and Indic scripts.
PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")

# Elements that divide a page into regions. The similarity of two paths is multiplied by
# REGION_SIMILARITY for each such element that appears on only one of them.
REGION_TAGS = {"article", "center", "div", "main", "section"}
REGION_SIMILARITY = 0.4
# Score multiplier for text far from the headline, applied again outside <article> or <main>.
DISTANT_TEXT_WEIGHT = 0.1

Scores = dict[TagPath, float]
# A path and the weights for propagating scores up to its parent and down from it.
ParentEdge = tuple[TagPath, float, float]


def extract_main_text(
    pages: DataFrame,
    *,
    threshold: float = 0.5,
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Parse each page in full and add a column with its main text.

    A block counts as content if its path scores at least `threshold` times the highest score.
    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces in document order. Null, empty and boilerplate-only pages produce an empty string.
    Malformed markup and invalid UTF-8 are tolerated, and duplicate rows get the same text.
    Empty input returns an empty DataFrame. Other columns are preserved, and an existing column with
    the output name is overwritten.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        decoded_pages = (
            page.decode("utf-8-sig", "replace") for page in batch.to_pylist()
        )
        return pa.array(
            [main_text(page, threshold) for page in decoded_pages], pa.string()
        )

    limit_arrow_batch_bytes(pages.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the column.
    extract_udf = extract.asNondeterministic()
    return pages.withColumn(output, extract_udf(text_or_empty(html).cast("binary")))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the main text of a single HTML page."""
    page = Page(html)
    paths = _exclude_widgets(_exclude_boilerplate(page.paths), page.paths)
    edges = _build_parent_edges(paths, _find_article_sections(page.paths))
    raw_scores = {path: _score_path(path) for path in paths}
    lead_heading, site_names = _find_opening_headings(
        [path for path, _ in page.blocks], raw_scores
    )
    headlines = _find_headlines(
        [path for path in paths if path not in site_names], lead_heading
    )
    scores = _smooth_scores(_weight_by_position(raw_scores, edges, headlines), edges)
    min_score = threshold * max(scores.values())
    # Titles get a lower threshold because they often sit just outside their paragraphs' region.
    titles = {path for path in headlines if path.tag == "h1" or path is lead_heading}
    content_paths = {
        path
        for path, score in scores.items()
        if score > 0
        and score >= min_score * (REGION_SIMILARITY if path in titles else 1)
    } - site_names
    return " ".join(text for path, text in page.blocks if path in content_paths)


def _exclude_boilerplate(paths: list[TagPath]) -> list[TagPath]:
    """Drop paths that pass through a boilerplate element. Article wrappers are exempt."""
    article_wrappers, headline_wrappers = set(), set()
    h1_parents = [path.parent for path in paths if path.tag == "h1"]
    # Even without a landmark element, a single h1 with sibling paragraphs identifies the article.
    if len(h1_parents) == 1:
        sibling_paragraphs = (
            path for path in paths if path.parent is h1_parents[0] and path.tag == "p"
        )
        if sum(len(path.blocks) for path in sibling_paragraphs) > 1:
            article_wrappers.add(h1_parents[0].parent)
    for path in reversed(paths):
        if (
            path in article_wrappers
            or path.tag == "main"
            or path.tag == "h1"
            and path.in_article
        ):
            article_wrappers.update((path, path.parent))
        if path in headline_wrappers or path.tag == "h1":
            headline_wrappers.add(path.parent)
    is_retained = {None: True}
    for path in paths:
        # Some frameworks wrap the whole page in a form.
        is_wrapper = (
            path in headline_wrappers
            if path.tag == "form"
            else path in article_wrappers
        )
        is_exempt = is_wrapper and (path.tag in REGION_TAGS or path.tag == "form")
        is_retained[path] = is_retained[path.parent] and (
            is_exempt or not path.furniture
        )
    return [path for path in paths if is_retained[path]]


def _exclude_widgets(paths: list[TagPath], all_paths: list[TagPath]) -> list[TagPath]:
    """Drop paths in widgets: containers with no text other than subheadings and links.

    A widget must contain several links, or paragraphs excluded as boilerplate, such as comments.
    """
    link_counts = Counter()
    prose_counts = Counter()
    retained = set(paths)
    for path in reversed(paths):
        if path.tag == "a":
            link_counts[path] += len(path.blocks)
        elif path.tag == "h1" or path.tag not in HEADING_TAGS:
            prose_counts[path] += len(path.blocks)
        link_counts[path.parent] += link_counts[path]
        prose_counts[path.parent] += prose_counts[path]
    boilerplate_ancestors = _find_ancestors(
        all_paths, lambda path: path.tag == "p" and path not in retained
    )
    widgets = set()
    for path in paths:
        is_widget = (
            path.tag in CONTAINER_TAGS
            and not prose_counts[path]
            and (link_counts[path] > 1 or path in boilerplate_ancestors)
        )
        if is_widget or path.parent in widgets:
            widgets.add(path)
    return [path for path in paths if path not in widgets]


def _find_ancestors(
    paths: list[TagPath], predicate: Callable[[TagPath], bool]
) -> set[TagPath]:
    """Return the ancestors of all paths that satisfy `predicate`."""
    ancestors = set()
    for path in reversed(paths):
        if path in ancestors or predicate(path):
            ancestors.add(path.parent)
    return ancestors


def _is_menu(path: TagPath) -> bool:
    return path.tag == "a" and len(path.blocks) > 1


def _find_article_sections(paths: list[TagPath]) -> set[TagPath]:
    """Return the children of a headline's container that split the article into sections.

    These are its <section> elements, plus its anonymous divs if several contain paragraphs. A
    container with a menu is treated as the page rather than the article, so its divs stay regions.
    """
    h1_parents = {path.parent for path in paths if path.tag == "h1"}
    paragraph_counts = Counter(
        path.parent for path in paths if path.tag == "p" for _ in path.blocks
    )
    split_containers = {
        path
        for path in h1_parents - _find_ancestors(paths, _is_menu)
        if paragraph_counts[path] < 2
    }
    anonymous_divs = (
        path for path in paragraph_counts if path.tag == "div" and path.position
    )
    section_divs = [path for path in anonymous_divs if path.parent in split_containers]
    div_counts = Counter(path.parent for path in section_divs)
    sections = {
        path for path in paths if path.tag == "section" and path.parent in h1_parents
    }
    return sections | {path for path in section_divs if div_counts[path.parent] > 1}


def _score_path(path: TagPath) -> float:
    """Return the geometric mean of text length and punctuation count, in total and per block."""
    if not path.blocks or path.tag == "a":
        return 0.0
    length = sum(map(len, path.blocks))
    punct_count = sum(len(PUNCTUATION.findall(block)) for block in path.blocks)
    length_ratio = length / len(path.blocks)
    punct_ratio = punct_count / len(path.blocks)
    return (length * length_ratio * (1 + punct_count) * (1 + punct_ratio)) ** 0.25


def _find_opening_headings(
    block_paths: list[TagPath], scores: Scores
) -> tuple[TagPath | None, set[TagPath]]:
    """Return the heading that introduces the first body text, and any site-name headings.

    `block_paths` lists each block's path in document order. A site name appears in its own
    container before any prose, followed by a menu and another heading.
    """
    max_score = max(scores.values())
    prose_paths = {
        path
        for path, score in scores.items()
        if score > DISTANT_TEXT_WEIGHT * max_score and path.tag not in HEADING_TAGS
    }
    body_paths = {
        path
        for path in prose_paths
        if len(path.blocks) > 1 or scores[path] == max_score
    }
    before_body = list(takewhile(lambda path: path not in body_paths, block_paths))
    lead_heading = next(
        (
            path
            for path in reversed(before_body)
            if path.tag in HEADING_TAGS and path in scores
        ),
        None,
    )
    body_ancestors = (
        set(block_paths[len(before_body)].ancestors()) if body_paths else set()
    )
    if not (
        lead_heading
        and body_paths
        and (lead_heading is before_body[-1] or lead_heading.parent in body_ancestors)
    ):
        return None, set()
    before_prose = list(takewhile(lambda path: path not in prose_paths, before_body))
    last_menu_index = max(
        (i for i, path in enumerate(before_prose) if _is_menu(path)), default=0
    )
    lead_ancestors = set(lead_heading.ancestors())
    return lead_heading, {
        path
        for path in before_prose[:last_menu_index]
        if path.tag == "h1"
        and not (path.in_article or path.in_main or path.parent in lead_ancestors)
    }


def _find_headlines(paths: list[TagPath], lead_heading: TagPath | None) -> set[TagPath]:
    """Return the highest-level headings, provided that level is `h1` or matches `lead_heading`."""
    # A heading with only link text has no block of its own and is usually the site logo.
    headings = [path for path in paths if path.tag in HEADING_TAGS and path.blocks]
    top_level = min((path.tag for path in headings), default=None)
    return {
        path
        for path in headings
        if path.tag == top_level
        and top_level in ("h1", lead_heading and lead_heading.tag)
    }


def _weight_by_position(
    scores: Scores, edges: list[ParentEdge], headlines: set[TagPath]
) -> Scores:
    """Downweight text far from the headline or outside landmark elements, e.g. comment threads."""
    proximity = _smooth_scores(
        {path: float(path in headlines or not headlines) for path in scores}, edges
    )
    text_paths = [path for path, score in scores.items() if score]
    main_paths = {path for path in text_paths if path.in_article}
    # If there are several articles, those without the headline are teasers or comments.
    if sum(path.tag == "article" for path in scores) > 1:
        main_paths = {path for path in main_paths if proximity[path] == 1}
    main_paths = (
        main_paths or {path for path in text_paths if path.in_main} or set(text_paths)
    )
    weighted_scores = {
        path: score
        * max(proximity[path], DISTANT_TEXT_WEIGHT)
        * (1 if path in main_paths else DISTANT_TEXT_WEIGHT)
        for path, score in scores.items()
    }
    # Distant text is a fallback for an article near the headline and is never merged into one.
    best_path = max(weighted_scores, key=weighted_scores.get)
    if best_path in headlines or proximity[best_path] < DISTANT_TEXT_WEIGHT:
        return weighted_scores
    return {
        path: score * (proximity[path] >= DISTANT_TEXT_WEIGHT)
        for path, score in weighted_scores.items()
    }


def _smooth_scores(scores: Scores, edges: list[ParentEdge]) -> Scores:
    """Assign each path the maximum similarity-weighted score over all paths.

    One bottom-up pass and one top-down pass over the path tree cover every pair.
    """
    smoothed = dict(scores)
    for path, up_weight, _ in reversed(edges):
        smoothed[path.parent] = max(smoothed[path.parent], up_weight * smoothed[path])
    for path, _, down_weight in edges:
        smoothed[path] = max(smoothed[path], down_weight * smoothed[path.parent])
    return smoothed


def _build_parent_edges(
    paths: list[TagPath], article_sections: set[TagPath]
) -> list[ParentEdge]:
    """Compute each path's similarity to its parent, treating a whole article as one region."""
    parents = {path.parent for path in paths if path.tag != "a"}
    edges = []
    for path in paths[1:]:
        is_boundary = (
            path.tag in REGION_TAGS
            and path not in article_sections
            or path.tag == "td"
            and (path.classes or path.position)
            or path.tag == "a"
            and path.parent.tag in (*REGION_TAGS, "", "li", "td")
        )
        down_weight = (
            REGION_SIMILARITY if is_boundary and not path.parent.in_article else 1.0
        )
        # Divs used as paragraphs propagate their full score to the enclosing region.
        is_paragraph_div = (
            path.tag == "div" and path not in parents and len(path.blocks) > 1
        )
        edges.append((path, 1.0 if is_paragraph_div else down_weight, down_weight))
    return edges
