"""Main text extraction from web pages using tag-path ratios.

Article paragraphs are concentrated on a few tag paths with long, punctuated text, while menus and notices
contain short fragments (Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", 2013). Text length and
punctuation counts are aggregated per path and combined into a score. Scores are smoothed over neighbouring
paths so that the article's headings and lists are retained, then compared with the page's maximum score.

Regions marked as boilerplate by a tag or by a keyword in a class, id or role are removed first. Inside the
article such a keyword may be a topic name instead, so there it only down-weights the element's score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container
from itertools import pairwise
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import rowwise_arrow_udf
from starflow.llm.html_paths import Block, TagPath, parse_blocks

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A keyword after one of these modifiers describes the page or its topic, as in "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_HEADER_NAMES = frozenset(("banner", "header", "masthead", "topbar"))
# Elements that hold body text, as opposed to layout containers.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PUNCTUATION = ".,;:!?。，、！？।،"

# Fraction of a container's score that propagates to its parent and siblings.
_BOUNDARY_DAMPING = 0.15
# Score multiplier for paths outside an article or main element, on pages that have one.
_OUTSIDE_ARTICLE_DAMPING = 0.02
# Score multiplier for an in-article element named only with boilerplate keywords. Other words move it towards 1.
_BOILERPLATE_DAMPING = 0.02
# Paths above this link density are treated as link lists.
_MAX_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length ``n_chars`` in code points.

    The text contains the article and its headline, excluding menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments. Character references are decoded, and whitespace within and
    between blocks is collapsed to a single space. A path counts as content if it scores at least
    ``threshold`` times the maximum score, so tied paths are all included.

    Null or empty pages and pages without an article produce an empty string. Rows are processed
    independently with no shuffle, so ids, hosts and duplicate rows do not affect the result.
    """
    extract_udf = rowwise_arrow_udf(
        lambda html: main_text(html or "", threshold), "string"
    )
    return pages.withColumn("text", extract_udf("html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str, threshold: float = 0.35) -> str:
    """Extract the main text of a single page."""
    paths, blocks = parse_blocks(html)
    boilerplate = _boilerplate_paths(paths, blocks, threshold)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if block.path not in boilerplate:
            blocks_by_path[block.path].append(block)

    scores = {
        path: _content_score(path_blocks)
        for path, path_blocks in blocks_by_path.items()
    }
    in_article = _paths_under_tags(paths, ("article", "main"))
    if any(scores.get(path) for path in in_article):
        scores = {
            path: score * (1 if path in in_article else _OUTSIDE_ARTICLE_DAMPING)
            for path, score in scores.items()
        }
    smoothed = _smooth_scores(paths, scores)
    cutoff = threshold * max(smoothed.values())

    def is_content(path: TagPath) -> bool:
        # The headline is often just outside the body text's container, and may be a link.
        return (
            smoothed[path] >= cutoff * _BOUNDARY_DAMPING
            if path.tag == "h1"
            else smoothed[path] >= cutoff and scores[path] > 0
        )

    return " ".join(
        block.text
        for block in blocks
        if block.path in scores and is_content(block.path)
    )


def _content_score(blocks: list[Block]) -> float:
    """Score a path by its non-link text length and punctuation count, both in total and per block."""
    total_chars = sum(len(block.text) for block in blocks)
    link_chars = sum(block.linked for block in blocks)
    if link_chars > _MAX_LINK_DENSITY * total_chars:
        return 0.0
    text_chars = total_chars - link_chars
    punct_count = (
        1
        + sum(block.text.count(char) for block in blocks for char in _PUNCTUATION)
        * text_chars
        / total_chars
    )
    return (text_chars * punct_count) ** 0.5 * (
        text_chars / len(blocks) * punct_count / len(blocks)
    ) ** 0.25


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Sum scores bottom-up, damping at container boundaries, then propagate the maximum top-down."""
    in_article = _paths_under_tags(paths, ("article",))
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] += smoothed[path] * (
            1
            if path.tag in _TEXT_TAGS or path.parent in in_article
            else _BOUNDARY_DAMPING
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed


def _paths_under_tags(paths: list[TagPath], tags: tuple[str, ...]) -> set[TagPath]:
    """Return the paths that end in one of ``tags``, and their descendants."""
    return _paths_under_roots(paths, {path for path in paths if path.tag in tags})


def _paths_under_roots(paths: list[TagPath], roots: Container[TagPath]) -> set[TagPath]:
    """Return the paths in ``roots`` and their descendants."""
    subtree_paths = set()
    for path in paths:
        if path in roots or path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _boilerplate_paths(
    paths: list[TagPath], blocks: list[Block], threshold: float
) -> set[TagPath]:
    """Return the paths inside boilerplate regions, ignoring markers on elements that wrap the article."""
    text_chars = dict.fromkeys(paths, 0)
    for block in blocks:
        text_chars[block.path] += len(block.text) - block.linked
    wrappers_by_tag = {
        tag: {path for path in paths if path.tag == tag} for tag in ("main", "h1")
    }
    for path in reversed(paths[1:]):
        text_chars[path.parent] += text_chars[path]
        for wrappers in wrappers_by_tag.values():
            if path in wrappers:
                wrappers.add(path.parent)

    in_article = _paths_under_tags(paths, ("article",))
    in_main = _paths_under_tags(paths, ("main",))
    boilerplate = set()
    article_paths, damping = in_article or in_main, {}
    for path in paths[1:]:
        names = {
            name
            for previous, name in zip(("", *path.names), path.names)
            if previous not in _MODIFIER_WORDS
        }
        markers = (names & _BOILERPLATE_NAMES) | ({path.tag} & _BOILERPLATE_TAGS)
        if path in in_article or (path in in_main and path in wrappers_by_tag["h1"]):
            markers.discard("header")
        if path.tag in ("html", "body") or path in wrappers_by_tag["main"]:
            markers = set()
        elif (
            path in wrappers_by_tag["h1"]
            and 2 * text_chars[path] > text_chars[paths[0]]
        ):
            markers &= _HEADER_NAMES
        if (
            path.parent in boilerplate
            or path.tag in markers
            or (markers and path.parent not in article_paths)
        ):
            boilerplate.add(path)
        elif markers:
            damping[path] = (
                1 - (1 - _BOILERPLATE_DAMPING) * (len(markers) / len(names)) ** 2
            )
    if not damping:
        return boilerplate
    article_blocks = [
        block
        for block in blocks
        if block.path in article_paths and block.path not in boilerplate
    ]
    return boilerplate | _low_scoring_paths(paths, article_blocks, damping, threshold)


def _low_scoring_paths(
    paths: list[TagPath],
    blocks: list[Block],
    damping: dict[TagPath, float],
    threshold: float,
) -> set[TagPath]:
    """Return the damped subtrees whose best block scores below ``threshold`` times the mean undamped score.

    Headings are too short to score reliably, so a heading is kept if the text that follows it is kept.
    """
    damped_paths = _paths_under_roots(paths, damping)
    max_scores = dict.fromkeys(paths, 0.0)
    baseline_scores = []
    for block in blocks:
        score = _content_score([block])
        max_scores[block.path] = max(max_scores[block.path], score)
        if score and block.path not in damped_paths:
            baseline_scores.append(score)
    for path in reversed(paths[1:]):
        max_scores[path] *= damping.get(path, 1)
        max_scores[path.parent] = max(max_scores[path.parent], max_scores[path])

    cutoff = threshold * fmean(baseline_scores or [0])
    low_scoring = {path for path in damping if max_scores[path] < cutoff}
    dropped = _paths_under_roots(paths, low_scoring)
    before_content = {
        block.path
        for block, next_block in pairwise(blocks)
        if next_block.path not in dropped and _content_score([next_block])
    }
    return _paths_under_roots(
        paths, low_scoring - {path for path in before_content if path.tag in _HEADINGS}
    )
