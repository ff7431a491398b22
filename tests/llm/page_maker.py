"""Generate synthetic web pages in several layouts, each with its ground-truth article blocks."""

from __future__ import annotations

import random

LAYOUTS = ("semantic", "named", "opaque", "bare", "table")

_TAGS = {
    "top": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}
_WORDS = "the a of and to in river bridge morning council market winter opened between several whether".split()


def make_page(rng: random.Random, layout: str) -> tuple[str, list[str]]:
    def make_text(min_words: int, max_words: int) -> str:
        return (
            " ".join(rng.choices(_WORDS, k=rng.randint(min_words, max_words)))
            + f" {rng.getrandbits(20):x}"
        )

    def make_links(min_words: int, max_words: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/x">{make_text(min_words, max_words)}</a></li>'
                for _ in range(6)
            )
            + "</ul>"
        )

    def wrap(role: str, content: str) -> str:
        if layout == "semantic" and role in _TAGS:
            return f"<{_TAGS[role]}>{content}</{_TAGS[role]}>"
        css_class = {
            "semantic": role,
            "named": role,
            "opaque": f"x{sum(role.encode())}",
        }.get(layout)
        return (
            f'<div class="{css_class}">{content}</div>'
            if css_class
            else f"<div>{content}</div>"
        )

    def maybe_include(content: str) -> str:
        return content * (rng.random() < 0.6)

    blocks = [make_text(3, 9), make_text(15, 90)]
    article = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
    for kind in rng.choices(
        ["p", "linked", "h2", "ul", "blockquote"], [8, 3, 1, 1, 1], k=rng.randint(1, 14)
    ):
        first = make_text(2, 6) if kind in ("h2", "ul") else make_text(3, 90)
        second = make_text(1, 5)
        third = make_text(4, 30)
        markup, new_blocks = {
            "linked": (
                f'<p>{first} <a href="/y">{second}</a> <em>{third}</em></p>',
                [f"{first} {second} {third}"],
            ),
            "ul": (
                f"<ul><li>{first}</li><li>{second}</li><li>{third}</li></ul>",
                [first, second, third],
            ),
        }.get(kind, (f"<{kind}>{first}</{kind}>", [first]))
        article = article + markup
        blocks = blocks + new_blocks

    comment_items = (
        wrap(
            "comment",
            f"<span>{make_text(1, 1)}</span><p>{make_text(5, 70)}</p><a>Reply</a>",
        )
        for _ in range(6)
    )
    comments = maybe_include(
        wrap(
            "comments",
            "<h3>Comments</h3>" + "".join(list(comment_items)[: rng.randint(1, 6)]),
        )
    )
    main_column = (
        wrap("story", article + maybe_include(wrap("related", make_links(3, 8))))
        + comments
    )
    sidebar = maybe_include(
        wrap(
            "sidebar",
            f"<h3>{make_text(1, 2)}</h3><p>{make_text(10, 40)}</p>{make_links(2, 7)}",
        )
    )
    columns = (
        f"<table><tr><td>{sidebar}</td><td>{main_column}</td></tr></table>"
        if layout == "table"
        else main_column + sidebar
    )
    sections = [
        maybe_include(wrap("cookie", f"<p>{make_text(15, 40)} <a>Accept</a></p>")),
        wrap("top", f"<a>{make_text(1, 2)}</a>{wrap('menu', make_links(0, 1))}"),
        maybe_include(wrap("ad", make_text(5, 25))),
        wrap("page", columns) if rng.random() < 0.5 else columns,
        maybe_include(f"<form><p>{make_text(8, 20)}</p><input></form>"),
        wrap("footer", f"<p>{make_text(8, 30)}</p>{make_links(0, 1)}"),
    ]
    return (
        f"<html><head><title>{blocks[0]}</title></head><body>{''.join(sections)}</body></html>",
        blocks,
    )
