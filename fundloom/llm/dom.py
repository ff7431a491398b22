"""Parse HTML into a DOM tree of visible text, removing boilerplate that can be identified from the markup."""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
LIST_TAGS = {"dl", "ol", "table", "ul"}
BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | LIST_TAGS
BLOCK_TAGS |= {
    "address",
    "aside",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dialog",
    "dt",
    "fieldset",
    "figcaption",
}
BLOCK_TAGS |= {
    "figure",
    "footer",
    "header",
    "hgroup",
    "hr",
    "li",
    "menu",
    "nav",
    "p",
    "pre",
    "summary",
    "th",
    "tr",
}

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_NON_CONTENT_TAGS = {
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
}
_NON_CONTENT_TAGS |= {"textarea", "title", "video"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_NON_WRAPPER_TAGS = _NON_CONTENT_TAGS | {"header"}
_COMMENT_CONTAINER_TAGS = {"article", "div", "li"}
_MAX_BYLINE_LENGTH = 40
# Open elements that each start tag implicitly closes, after closing any open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?<!has )(?<!with )(?<!no )(?<!tag )(?<!category )"
    r"(ad|advert\w*|alert|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|copyright|dialog"
    r"|disqus|foot|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo"
    r"|related|replies|reply|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)s?\b"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Node:
    """A DOM element or text node. Counts are aggregated over its subtree."""

    tag: str
    parent: Node | None
    text: str = ""
    css_class: str = ""
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_html(html: str) -> list[Node]:
    """Return the nodes in document order, body first. Malformed markup is repaired roughly as browsers do."""
    builder = _DomBuilder()
    # A trailing tag flushes buffered text. Calling close() instead would repeatedly rescan unterminated markup.
    builder.feed(
        _OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + "<br>"
    )

    text_lengths = Counter({node: len(node.text) for node in builder.nodes})
    main_content_nodes = {node for node in builder.nodes if node.tag in ("h1", "main")}
    for node in reversed(builder.nodes[1:]):
        text_lengths[node.parent] += text_lengths[node]
        if node in main_content_nodes:
            main_content_nodes.add(node.parent)
    # Keep layout wrappers, which can look like boilerplate when named after a sidebar or built as one large form.
    half_page_length = text_lengths[builder.nodes[0]] / 2
    wrappers = {
        node
        for node in main_content_nodes
        if node.tag not in _NON_WRAPPER_TAGS and text_lengths[node] > half_page_length
    }
    dropped = (
        builder.furniture - wrappers
        | _find_comments_by_byline(builder.nodes, text_lengths) - main_content_nodes
    )

    nodes = builder.nodes[:1]
    for node in builder.nodes[1:]:
        if node.parent in dropped:
            dropped.add(node)
        elif node not in dropped or node.tag in BLOCK_TAGS:
            node.parent.children.append(node)
            nodes.append(node)
    return nodes


def _find_comments_by_byline(
    nodes: list[Node], text_lengths: Counter[Node]
) -> set[Node]:
    """Find unlabelled reader comments: similar sibling containers that follow body text and all start with a byline."""
    first_text_nodes: dict[Node, Node] = {}
    for node in reversed(nodes):
        if first_text := node if node.text.strip() else first_text_nodes.get(node):
            first_text_nodes[node.parent] = first_text

    def has_byline(container: Node) -> bool:
        first_text = first_text_nodes[container]
        parent = first_text.parent
        is_byline_element = parent.tag not in HEADING_TAGS and (
            parent.tag != "p" or parent.css_class
        )
        return (
            bool(is_byline_element)
            and len(first_text.text) <= _MAX_BYLINE_LENGTH
            and text_lengths[container] > text_lengths[parent]
        )

    sibling_groups = defaultdict(list)
    seen_title = False
    seen_body_text = False
    for node in nodes:
        if node.tag in _COMMENT_CONTAINER_TAGS and node in first_text_nodes:
            sibling_groups[node.parent, node.tag, node.css_class].append(
                (node, seen_body_text)
            )
        seen_title |= node.tag == "h1"
        seen_body_text |= seen_title and node.tag == "p"
    comment_groups = (
        siblings for siblings in sibling_groups.values() if len(siblings) > 1
    )
    comment_groups = (
        siblings
        for siblings in comment_groups
        if all(
            follows_body_text and has_byline(node)
            for node, follows_body_text in siblings
        )
    )
    paragraph_containers = {
        ancestor
        for node in nodes
        if node.tag == "p"
        for ancestor in (node.parent, node.parent.parent)
    }
    return {
        node
        for siblings in comment_groups
        for node, _ in siblings
        if node in paragraph_containers
    }


@functools.lru_cache(maxsize=4096)
def _normalize_names(names: str) -> str:
    return " ".join(_NAME_WORD_PATTERN.findall(names)).lower()


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self.furniture: set[Node] = set()
        self._current = self.nodes[0]
        self._blocks = [self._current]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        while tag in BLOCK_TAGS and (
            (block_tag := self._blocks[-1].tag) == "p"
            or block_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(block_tag)
        if tag == "a":
            self.handle_endtag("a")

        attributes = {name: value or "" for name, value in attrs}
        node = Node(
            tag, self._current, " " if tag == "br" else "", attributes.get("class", "")
        )
        self.nodes.append(node)
        if self._is_furniture(tag, attributes):
            self.furniture.add(node)
        if tag not in _VOID_TAGS:
            self._current = node
            self._open[tag] += 1
            if tag in BLOCK_TAGS:
                self._blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while 0 <= target_open_count < self._open[tag]:
            self._open[self._current.tag] -= 1
            if self._current.tag in BLOCK_TAGS:
                self._blocks.pop()
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if self._current.tag not in _NON_CONTENT_TAGS:
            self.nodes.append(Node(TEXT_TAG, self._current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in _NON_CONTENT_TAGS or tag in _BOILERPLATE_TAGS:
            return True
        if attributes and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            return True
        if tag not in BLOCK_TAGS or tag in HEADING_TAGS:
            return False
        names = _normalize_names(
            " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
        )
        is_header = tag == "header" or "header" in names
        return (
            is_header
            and not (self._open["article"] or self._open["main"])
            or bool(_BOILERPLATE_NAME_PATTERN.search(names))
        )
