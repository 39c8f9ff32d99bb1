"""Extract the main text of web pages using tag-path ratios (Wu et al., CIKM 2013).

An article's paragraphs share one tag path from the root, which has far more text and punctuation than any other.
Text blocks are aggregated per path, each path's ratios are combined into one score, scores are smoothed over the
tree, and blocks on paths that score close to the best are kept. Smoothing preserves an article's headings, lists
and one-word paragraphs. Explicit semantic markup, such as a `nav` element or a "comments" class, takes precedence
over the scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.llm.markup import HEADINGS, PROSE_TAGS, Block, Element, parse_blocks

# Minimum fraction of the best score, for paths adjacent to the best path in the tree and for all others.
NEAR_THRESHOLD = 0.45
FAR_THRESHOLD = 0.8
# Score multipliers for paths inside an element marked as content and for paths under the page's headline.
_CONTENT_BONUS = 3.0
_HEADLINE_BONUS = 5.0
# A path whose ratio of link text to non-link text reaches this value is treated as a link list.
_LINK_DENSITY_FACTOR = 1.5

# Tag names and class, id or role keywords that identify the sections of a page.
_CONTENT_MARKERS = frozenset("article main content entry post story".split())
_HEADER_MARKERS = frozenset("header masthead topbar".split())
_BOILERPLATE_MARKERS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar footer foot contentinfo
    copyright legal aside side sidebar complementary widget related recommended trending teaser share sharing social
    notice alert banner cookie cookies consent gdpr disclaimer dialog modal popup overlay paywall
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    form search login signup subscribe newsletter
    comment comments commentlist cmt reply replies respond responses discussion feedback""".split()
)
# Classes that describe an element's context or topic rather than the element itself, such as "has-sidebar".
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|no|without|tag|category)[-_]\S+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_PUNCTUATION = ".,;:!?。，、！？"


@dataclass(eq=False, slots=True)
class _TagPath:
    """A path of tags and names from the root. `box` is its container: the path without trailing prose elements."""

    tag: str
    parent: _TagPath | None
    named: bool = False
    furniture: bool = False
    in_content: bool = False
    box: _TagPath | None = None
    blocks: int = 0
    length: float = 0
    link_length: float = 0
    punctuation: float = 0
    holders: set[int] = field(default_factory=set)


def with_main_text(pages: DataFrame, output_col: str = "text") -> DataFrame:
    """Add or replace `output_col` with the main text of each full `html` value, without a shuffle.

    Null or empty pages, and pages with no article, yield an empty string. All rows are kept, including duplicates.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_main_text(page.as_py() or "") for page in batch], pa.string()
            )

    return pages.withColumn(
        output_col, F.arrow_udf(extract_batches, "string")(F.make_valid_utf8("html"))
    )


def extract_main_text(page: str) -> str:
    """Return the article's text blocks, one per line, with HTML entities decoded and whitespace collapsed."""
    elements, blocks = parse_blocks(page)
    paths = _build_tag_paths(elements)
    content_paths = _select_content_paths(
        _accumulate_path_stats(blocks, elements, paths)
    )
    return "\n".join(
        block.text for block in blocks if paths[block.element] in content_paths
    )


def _build_tag_paths(elements: list[Element]) -> list[_TagPath]:
    """Return the tag path of each element.

    Digits in names are ignored, so "comment-1" and "comment-2" share a path. An unnamed container with multiple
    children can only be identified by its position, so it gets its own path.
    """
    wraps_article = [False] * len(elements)
    child_counts = Counter(element.parent for element in elements)
    for index in range(len(elements) - 1, 0, -1):
        wraps_article[index] |= elements[index].tag in ("main", "h1")
        wraps_article[elements[index].parent] |= wraps_article[index]
    paths, paths_by_key = [_TagPath("body", None)], {}
    paths[0].box = paths[0]
    for index, element in enumerate(elements[1:], start=1):
        is_column = element.tag in ("div", "td") and child_counts[index] > 1
        identifier = (
            _NUMBER.sub("", element.names) if element.names else is_column and index
        )
        key = (
            paths[element.parent],
            element.tag,
            identifier,
            element.hidden,
            wraps_article[index],
        )
        if key not in paths_by_key:
            paths_by_key[key] = _extend_path(
                paths[element.parent], element, wraps_article[index], is_column
            )
        paths.append(paths_by_key[key])
    return paths


def _extend_path(
    parent: _TagPath, element: Element, wraps_article: bool, is_column: bool
) -> _TagPath:
    """Extend `parent` with `element`. Names and `form` tags of article wrappers are not boilerplate markers."""
    markers = {
        element.tag,
        *map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", element.names))),
    }
    effective_markers = {element.tag} - {"form"} if wraps_article else markers
    is_site_header = (
        not parent.in_content
        and markers & _HEADER_MARKERS
        and not markers & _CONTENT_MARKERS - {"main"}
    )
    is_boilerplate = (
        parent.furniture
        or element.hidden
        or bool(is_site_header or effective_markers & _BOILERPLATE_MARKERS)
    )
    path = _TagPath(
        element.tag,
        parent,
        bool(element.names),
        is_boilerplate,
        parent.in_content or bool(markers & _CONTENT_MARKERS),
    )
    is_layout_cell = element.tag == "td" and (wraps_article or is_column)
    path.box = parent.box if element.tag in PROSE_TAGS and not is_layout_cell else path
    return path


def _accumulate_path_stats(
    blocks: list[Block], elements: list[Element], paths: list[_TagPath]
) -> list[_TagPath]:
    """Add each block's statistics to its path and return the candidate content paths."""
    candidates = {}
    for block in blocks:
        path = paths[block.element]
        if not path.furniture:
            candidates[path] = None
            path.blocks += 1
            path.length += len(block.text) * (1 - block.linked)
            path.link_length += len(block.text) * block.linked
            path.punctuation += sum(map(block.text.count, _PUNCTUATION)) * (
                1 - block.linked
            )
            path.holders.add(
                block.element if path.box is path else elements[block.element].parent
            )
    return [
        path
        for path in candidates
        if path.tag == "h1" or path.link_length < _LINK_DENSITY_FACTOR * path.length
    ]


def _score_path(path: _TagPath) -> float:
    """Return the geometric mean of a path's text length and punctuation count: total, per block and per parent.

    The per-parent ratio separates articles, whose paragraphs share a parent, from comments and teasers, which do not.
    """
    total_score = (path.length * (path.punctuation + 1)) ** 0.5
    return total_score / (path.blocks * len(path.holders)) ** (1 / 3)


def _select_content_paths(paths: list[_TagPath]) -> set[_TagPath]:
    """Return the paths whose smoothed score meets the threshold.

    Paths in the same container pool their scores. A container's score propagates down to its plain subsections,
    and the article container's score propagates up to the headline.
    """
    if not paths:
        return set()
    headlines = [path for path in paths if path.tag == "h1"] or [
        path for path in paths if path.tag == "h2"
    ]
    headline_containers = {path.box for path in headlines} | {
        path.box.parent for path in headlines if path.box.tag == "header"
    }
    scores: dict[_TagPath, float] = {}
    for path in paths:
        under_headline = path.box in headline_containers or (
            path.box.parent in headline_containers
            and path.box.parent.parent is not None
        )
        bonus = _CONTENT_BONUS**path.in_content * _HEADLINE_BONUS**under_headline
        scores[path.box] = scores.get(path.box, 0) + _score_path(path) * bonus
    best = max(scores, key=scores.get)
    article = best
    while article.parent and article.parent.in_content and _is_continuation(article):
        article = article.parent.box
    in_article_cache = {article: True, None: False}

    def is_in_article(container: _TagPath) -> bool:
        visited = []
        while container not in in_article_cache and _is_continuation(container):
            visited.append(container)
            container = container.parent.box
        in_article_cache.update(
            dict.fromkeys(visited, in_article_cache.get(container, False))
        )
        return in_article_cache.get(container, False)

    def is_content(path: _TagPath) -> bool:
        is_near = (
            path.box.parent in (best, best.parent)
            and path.box.parent
            and path.box.parent.parent
        )
        return (
            is_in_article(path.box)
            or scores[path.box]
            >= (NEAR_THRESHOLD if is_near else FAR_THRESHOLD) * scores[best]
        )

    selected = set(filter(is_content, paths))
    return (
        selected
        if selected.intersection(headlines)
        else selected | _find_headline_paths(article, paths)
    )


def _is_continuation(container: _TagPath) -> bool:
    """Return whether a container only subdivides the text of its parent container."""
    return container.tag in ("section", "header") or (
        container.tag in ("div", "center", "td") and not container.named
    )


def _find_headline_paths(article: _TagPath, paths: list[_TagPath]) -> set[_TagPath]:
    """Find the nearest headings above the article container: an `h1`, or any heading directly inside its parent."""
    ancestor = article
    for level in range(3):
        ancestor = ancestor.parent.box if ancestor.parent else ancestor
        headlines = {
            path
            for path in paths
            if (
                path.tag == "h1"
                and ancestor in (path.box, ancestor.parent and path.box.parent)
            )
            or (
                path.tag in HEADINGS
                and path.box is ancestor
                and ancestor.parent
                and not level
            )
        }
        if headlines:
            return headlines
    return set()
