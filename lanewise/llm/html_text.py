"""Main text extraction by composite text density (Sun, Song and Liao, "DOM Based Content Extraction", 2011).

Articles have many characters per tag and few links; menus and teasers have the opposite. Each node gets a density
score that reflects both, and the subtree with the highest sum of child densities is selected as the article.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import map_texts
from lanewise.llm.html_tree import HEADINGS, Node, parse_page

# Only these tags can be link lists. A paragraph, heading, item or cell consisting of one link is still content.
_LINK_CONTAINER_TAGS = frozenset("body div dl ol section table ul".split())
# Score multiplier for nodes where the markup indicates an article, so that a short article outranks long comments.
_LANDMARK_WEIGHT = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace `text` (the article in `html`, one block per line) and `n_chars` (its length in code points).

    Null or empty HTML, or a page without content, produces an empty string. All rows, including duplicates, and other
    columns are preserved. No shuffle is needed, and time and memory are linear in page size at any nesting depth.
    """
    text = map_texts(
        lambda html: html_to_main_text(html.decode(errors="replace")), "string", "html"
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def html_to_main_text(html: str) -> str:
    """Return the text of the subtree with the highest sum of child densities. Ties go to the first, outermost one.

    The threshold is the lowest density on the path from the body to that subtree. Siblings with the same tag and
    classes that meet it are included, and nested link lists below it are dropped. Immediately preceding headings and
    the rest of an enclosing `article` element are also included. Elements marked as boilerplate, such as a `nav` or an
    advert or comment class, have zero density and contribute no text. Scores are boosted at article landmarks.
    """
    title, nodes = parse_page(html)
    is_boilerplate = _flag_boilerplate(nodes)
    densities = [
        0.0 if skip else composite_density(node, nodes[0])
        for node, skip in zip(nodes, is_boilerplate)
    ]
    scores = [0.0] * len(nodes)
    for node, density in zip(nodes[1:], densities[1:]):
        scores[node.parent] += density
    headline = _find_headline(nodes, is_boilerplate, title)
    for index in _find_landmarks(nodes, is_boilerplate, headline):
        scores[index] *= _LANDMARK_WEIGHT
    path = [scores.index(max(scores))]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(densities[index] for index in path)
    content_root = next(
        (index for index in path if nodes[index].tag == "article"), path[0]
    )

    blocks = []
    for root in _expand_to_article_siblings(
        nodes, content_root, headline, densities, threshold
    ):
        index = root
        while index < nodes[root].end:
            node = nodes[index]
            mostly_links = (
                2 * node.link_chars > node.chars and densities[index] < threshold
            )
            if (
                is_boilerplate[index]
                or mostly_links
                and node.tag in _LINK_CONTAINER_TAGS
            ):
                index = node.end
            else:
                blocks.append(node.text)
                index += 1
    return "\n".join(filter(None, blocks))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled up when links are rare and down to zero when all text is link text."""
    if node.chars == node.link_chars:
        return 0.0
    n_tags = max(node.tags, 1)
    node_link_term = node.chars / (node.chars - node.link_chars) * node.link_chars
    body_link_term = max(body.link_chars, 1) / body.chars * node.chars
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(
            inverse_link_ratio, math.log(node_link_term + body_link_term + math.e + 1)
        )
    )


def _flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Return whether each node is part of a boilerplate subtree.

    A marked element that contains an `h1` or `main` and most of the text is exempt as a page wrapper. A header inside
    an `article`, or one with an `h1` and no links, is exempt as an article header rather than a site header.
    """
    title_counts = list(
        accumulate((node.tag in ("main", "h1") for node in nodes), initial=0)
    )
    is_boilerplate, in_article = [False], [False]
    for index, node in enumerate(nodes[1:], 1):
        has_title = title_counts[node.end] > title_counts[index]
        if node.marks == {"header"}:
            is_exempt = (
                in_article[node.parent]
                or has_title
                and not node.links
                and node.parent > 0
            )
        else:
            is_exempt = has_title and 2 * node.chars > nodes[0].chars
        is_boilerplate.append(
            is_boilerplate[node.parent] or bool(node.marks) and not is_exempt
        )
        in_article.append(in_article[node.parent] or node.tag == "article")
    return is_boilerplate


def _find_headline(
    nodes: list[Node], is_boilerplate: list[bool], title: str
) -> int | None:
    """Return the index of the `h1` or `h2` with the longest text found in the page title, or None."""
    candidates = [
        (node.chars, -node.parent)
        for node, skip in zip(nodes, is_boilerplate)
        if node.text
        and not skip
        and nodes[node.parent].tag in ("h1", "h2")
        and node.text in title
    ]
    return -max(candidates)[1] if candidates else None


def _find_landmarks(
    nodes: list[Node], is_boilerplate: list[bool], headline: int | None
) -> set[int]:
    """Return the indices of the headline's parent and of the subtree directly after the headline.

    Without a headline, fall back to the first `article` and the parent of each `h1`.
    """
    if headline is None:
        articles = [
            index
            for index, node in enumerate(nodes)
            if node.tag == "article" and not is_boilerplate[index]
        ]
        return {*articles[:1], *(node.parent for node in nodes if node.tag == "h1")} - {
            0
        }
    parent = nodes[headline].parent
    next_index = nodes[headline].end
    return {
        parent,
        *range(
            next_index, nodes[next_index].end if next_index < len(nodes) else next_index
        ),
    } - {0}


def _expand_to_article_siblings(
    nodes: list[Node],
    content_root: int,
    headline: int | None,
    densities: list[float],
    threshold: float,
) -> list[int]:
    """Return the indices of `content_root` and its siblings in the same article, in document order."""
    if nodes[content_root].tag in ("body", "article"):
        return [content_root]
    signature = nodes[content_root].tag, nodes[content_root].names
    # A `div`, row or cell without a class is too generic for a match to imply the same article.
    is_distinctive = signature not in (("div", ""), ("td", ""), ("tr", ""))
    selected, next_is_selected = [], False
    for index in reversed(
        [
            index
            for index, node in enumerate(nodes)
            if node.parent == nodes[content_root].parent
        ]
    ):
        node = nodes[index]
        is_continuation = (
            is_distinctive
            and (node.tag, node.names) == signature
            and (node.tag == "p" or densities[index] >= threshold)
        )
        next_is_selected = (
            index in (content_root, headline)
            or is_continuation
            or node.tag in HEADINGS
            and next_is_selected
        )
        if next_is_selected:
            selected.append(index)
    if (
        headline is not None
        and 0 < nodes[content_root].parent < headline < selected[-1]
    ):
        selected.append(headline)
    return selected[::-1]
