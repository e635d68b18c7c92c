"""Labelled web pages to train the page-text model on.

Crawls come without labels, so pages are composed from the usual parts of web
pages, each known to be content or not: articles in several kinds of markup,
with the menus, adverts, notices, sidebars, forms and comments around and
inside them. Elements carry their label in an attribute that the model does
not see.
"""

from __future__ import annotations

import random
import re

import numpy as np

from changeflow.llm.page_text import Page, parse_page

CONTENT = (
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "article-body"), ("div", "post-content"), ("div", "entry content"),
    ("section", "story"), ("div", "main text"),
)
PARTS = (("p", 12), ("h2", 1), ("ul", 1), ("blockquote", 1), ("pre", 1), ("figure", 1), ("table", 1), ("div", 1), ("section", 1))
AROUND = (
    ("nav", ""), ("nav", "menu"), ("div", "navbar"), ("ul", "breadcrumbs"), ("header", ""), ("header", "masthead"), ("div", "header"), ("footer", ""), ("div", "footer"),
    ("aside", ""), ("aside", "sidebar"), ("div", "sidebar widget"), ("div", "ad"), ("div", "ads banner"), ("section", "sponsored"), ("div", "cookie-notice"),
    ("div", "newsletter"), ("form", ""), ("form", "login"), ("section", "comments"), ("div", "comment-list"), ("div", "related"), ("div", "share social"), ("div", "popup"),
)


def _text(rng: random.Random, low: int, high: int) -> str:
    words = " ".join("".join(rng.choices("aeioustnrldmc", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))
    return words.capitalize() + rng.choice(". . . . ! ?".split() + [""])


def _element(tag: str, names: str, label: int, inner: str) -> str:
    return f'<{tag} data-label="{label}"' + (f' class="{names}"' if names else "") + f">{inner}</{tag}>"


def _list(rng: random.Random, label: int, links: bool) -> str:
    item = lambda: f"<a href='/'>{_text(rng, 1, 3)}</a>" if links else _text(rng, 2, 25)
    return "".join(_element("li", "", label, item()) for _ in range(rng.randint(2, 6)))


def _part(rng: random.Random) -> str:
    tag = rng.choices([t for t, _ in PARTS], [w for _, w in PARTS])[0]
    if tag == "ul":
        return _element("ul", "", 1, _list(rng, 1, rng.random() < 0.2))
    if tag == "table":
        return _element("table", "", 1, "".join(_element("tr", "", 1, _element("td", "", 1, _text(rng, 1, 5)) * 2) for _ in range(3)))
    if tag in ("div", "section", "blockquote"):
        return _element(tag, "", 1, _element("p", "", 1, _text(rng, 1, 60)))
    return _element(tag, "", 1, _text(rng, 1, 80 if tag == "p" else 10))


def _around(rng: random.Random, kinds=AROUND) -> str:
    tag, names = rng.choice(kinds)
    if tag == "ul" or tag == "nav" or rng.random() < 0.3:
        inner = _list(rng, 0, True) if tag == "ul" else _element("ul", "", 0, _list(rng, 0, True))
    elif rng.random() < 0.5:
        inner = _element(rng.choice(("p", "div", "h1", "h3")), "", 0, _text(rng, 1, 40)) * rng.randint(1, 3)
    else:
        inner = _text(rng, 1, 40)
    return _element(tag, names, 0, inner)


def _page(rng: random.Random) -> str:
    tag, names = rng.choice(CONTENT)
    body = [_element("h1", "", 1, _text(rng, 1, 12)), *(_part(rng) for _ in range(rng.randint(1, 10)))]
    for _ in range(rng.choice((0, 0, 1, 2, 4))):
        body.insert(rng.randint(1, len(body)), _around(rng))
    before, after = ("".join(_around(rng) for _ in range(rng.randint(1, 4))) for _ in range(2))
    bare = rng.random() < 0.1  # paragraphs right in the page, without an element around them
    inner = before + ("".join(body) if bare else _element(tag, names, 1, "".join(body))) + after
    if rng.random() < 0.4:
        inner = _element("div", rng.choice(("", "page", "wrapper", "container")), 0, inner)
    return f'<html><body data-label="0">{inner}</body></html>'


def labelled_pages(n: int = 300, seed: int = 0) -> list[tuple[Page, np.ndarray]]:
    """``n`` parsed pages with the label of each of their block elements."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        source = _page(rng)
        labels = [0, 0, *map(int, re.findall(r'data-label="(\d)"', source))]  # the root and the html element come first
        out.append((parse_page(source), np.array(labels)))
    return out
