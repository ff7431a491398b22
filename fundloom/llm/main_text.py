"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each DOM node gets a density: characters per tag, penalized by its share of links. The core of the article is
the subtree with the highest sum of child densities. The minimum density on the path from the core to the body
is the threshold: other subtrees must reach it to be included, and link lists below it are removed.
An ``article`` element is only a hint: it narrows the search and lets prose next to the core be included.
"""

from __future__ import annotations

import math
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from fundloom.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    LIST_TAGS,
    TEXT_TAG,
    Node,
    parse_html,
)
from fundloom.llm.tasks import map_text_batches

# The density formula compares a node's link ratio with the page's, and breaks down on pages with almost no links.
_MIN_LINK_RATIO = 0.1


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's ``html``. Returns ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character entities are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line. Null html or a boilerplate-only page yields an empty text. Density ties go to the first
    subtree. Duplicate rows are preserved, and a null url stays null. Pages are parsed in full regardless of
    length or depth, rows with a null id are dropped, other columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            map(_extract_page_text, batch["html"].to_pylist()), pa.string()
        )
        return batch.select(["page_id", "url"]).append_column("text", texts)

    html = coalesce(col("html").cast("string"), lit("")).alias("html")
    pages = pages.filter("page_id IS NOT NULL").select(
        col("page_id").cast("long"), col("url").cast("string"), html
    )
    texts = map_text_batches(
        pages, extract_batch, "page_id long, url string, text string", column="html"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _extract_page_text(html: str) -> str:
    nodes = parse_html(html)
    _compute_text_density(nodes)
    densest = max(_find_candidate_nodes(nodes), key=lambda node: node.density_sum)
    core = next(node for node in densest.path() if node.tag in CONTAINER_TAGS)
    threshold = min(node.density for node in core.path())
    excluded = {node for node in nodes if _is_link_list(node, threshold)}
    if subtrees := [node for node in core.path() if node.tag == "article"][-1:]:
        excluded |= _find_peripheral_widgets(core, subtrees[0], threshold)
    else:
        subtrees = _find_article_subtrees(nodes, core, threshold)
    return "\n\n".join(
        block for subtree in subtrees for block in _blocks(subtree, excluded)
    )


def _compute_text_density(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars += len(node.text.strip())
        if node.tag == "a":
            node.link_chars = node.chars
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT_TAG)
            parent.link_tags += node.link_tags + (node.tag == "a")

    page_link_ratio = max(nodes[0].link_chars / (nodes[0].chars or 1), _MIN_LINK_RATIO)
    for node in nodes:
        if chars := node.chars:
            tags, link_chars = node.tags or 1, node.link_chars
            base = math.log(
                chars / (chars - link_chars or 1) * link_chars
                + page_link_ratio * chars
                + math.e
            )
            node.density = (
                chars
                / tags
                * math.log(
                    chars / (link_chars or 1) * tags / (node.link_tags or 1), base
                )
            )
            if node.parent and node.parent.tag != "a":
                node.parent.density_sum += node.density


def _find_candidate_nodes(nodes: list[Node]) -> list[Node]:
    """Return the nodes of the ``article`` element containing the headline, or all nodes if there is none."""
    headline = next(
        (node for node in nodes if node.tag == "h1" and node.chars), nodes[0]
    )
    candidates = dict.fromkeys(
        [node for node in headline.path() if node.tag == "article"][-1:] or nodes[:1]
    )
    for node in nodes:
        if node.parent in candidates:
            candidates[node] = None
    return list(candidates)


def _find_peripheral_widgets(core: Node, article: Node, threshold: float) -> set[Node]:
    """Return the article's link-heavy, non-prose containers that are outside the core and below the threshold."""

    def is_widget(node: Node) -> bool:
        is_prose = any(child.tag in ("h1", "p") for child in node.children)
        is_prose |= bool(core.css_class) and node.css_class == core.css_class
        is_link_heavy = node.link_chars > _MIN_LINK_RATIO * node.chars
        return (
            node.tag in CONTAINER_TAGS
            and node.density < threshold
            and is_link_heavy
            and not is_prose
        )

    path_to_article = takewhile(lambda node: node is not article, core.path())
    return {
        sibling
        for node in path_to_article
        for sibling in node.parent.children
        if is_widget(sibling)
    }


def _find_article_subtrees(
    nodes: list[Node], core: Node, threshold: float
) -> list[Node]:
    """Return the article's subtrees in document order, for pages where no ``article`` element encloses the core."""
    core_path = dict.fromkeys(core.path())

    def is_article_content(node: Node) -> bool:
        if (node.tag, node.css_class) == (core.tag, core.css_class):
            has_specific_selector = (
                node.tag == "section" or node.tag == "div" and node.css_class
            )
            return (
                bool(has_specific_selector) or 2 * node.density_sum >= core.density_sum
            )
        return (
            node.parent is core.parent
            and node.parent.tag != "body"
            and node.tag not in CONTAINER_TAGS
        )

    subtrees, included, reachable = [], set(), {None}
    headline = None
    for node in nodes:
        is_reachable = node.parent in reachable and node.density >= threshold
        is_sibling_section = (
            node.parent is core.parent and node.tag == core.tag == "section"
        )
        if node.parent in included:
            included.add(node)
            headline = None if node.tag == "h1" else headline
        elif (
            node is core
            or is_sibling_section
            or is_reachable
            and node not in core_path
            and is_article_content(node)
        ):
            included.add(node)
            subtrees.append(node)
        elif node.tag == "h1" and not subtrees and node not in core_path:
            headline = node
        elif is_reachable:
            reachable.add(node)
    return [headline, *subtrees] if headline and not headline.link_chars else subtrees


def _blocks(subtree: Node, excluded: set[Node]) -> list[str]:
    runs: list[list[str]] = [[]]
    stack: list[Node | None] = [subtree]
    while stack:
        node = stack.pop()
        if node is None or node.tag in BLOCK_TAGS:
            runs.append([])
        if node is None or node in excluded:
            continue
        runs[-1].append(node.text)
        if node.tag in BLOCK_TAGS:
            stack.append(None)
        stack.extend(reversed(node.children))
    return [block for run in runs if (block := " ".join("".join(run).split()))]


def _is_link_list(node: Node, threshold: float) -> bool:
    is_mostly_links = 2 * node.link_chars > node.chars and (
        node.density < threshold or node.link_chars == node.chars
    )
    return is_mostly_links and (node.tag in CONTAINER_TAGS or node.tag in LIST_TAGS)
