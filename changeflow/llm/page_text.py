"""Main text of web pages, by a graphical model on the page's element tree.

Every block element is content or not. Its own features (tag, class names,
text and links) speak for one or the other; potentials between parent and
child let a short paragraph follow the article around it, and an advert
inside an article stand out. Messages passed up and down the tree give each
element its exact marginal probability. Both kinds of potential are trained on
labelled pages by gradient ascent on their likelihood.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.text import as_string, text_slices

#: A tag ends at the next angle bracket outside quotes.
ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
#: Tags of the page around a drawing or formula: they end one that was not closed.
AROUND = (
    r"</?(?:article|aside|b|blockquote|body|br|code|dd|div|dl|dt|em|figcaption|figure|footer|form|h[1-6]|header|hr|html|i|img|li|main|math|nav|ol|p|pre|section"
    r"|small|span|strong|sub|sup|table|tbody|td|th|tr|ul)(?=[\s/>])"
)
#: Comments and elements without text to show, then all other tags. Drawings and notes on formulas may close themselves.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|iframe|textarea|title|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    rf"|<(?P<drawn>svg|annotation-xml|annotation)(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>|(?<!/)>.*?(?:</(?P=drawn)\s*>|\Z|(?={AROUND})))"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>",
    re.S | re.I,
)
OBJECT_END = re.compile(r"</object\s*>", re.I)
#: What is left of a tag where a page was cut off.
CUT_OFF = re.compile(r"<(?:[a-zA-Z/!?]|\Z)")
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()) | frozenset(
    "svg object math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd"
    " mtext mtr munder munderover semantics annotation annotation-xml".split()
)
#: Elements that an opening tag of the same group closes, unless one of the fences lies between.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
FENCES = frozenset("table ul ol dl body html article section div".split())

TAGS = (
    ("article",), ("main",), ("section",), ("div",), ("p",), ("h1",), ("h2", "h3", "h4", "h5", "h6"), ("nav", "menu"), ("header",), ("footer",), ("aside",),
    ("form", "fieldset", "button", "dialog"), ("ul", "ol", "dl"), ("li", "dt", "dd"), ("table", "thead", "tbody", "tr", "td", "th"), ("blockquote", "pre"),
    ("figure", "figcaption"), ("html", "body", "head"),
)
#: Words in class, id and role names, by what they usually mark.
ROLES = (
    "nav navigation menu navbar breadcrumb breadcrumbs pagination pager tabs toc",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "cookie cookies consent notice gdpr popup modal alert newsletter subscribe signup login dialog",
    "sidebar aside related widget recommended popular share sharing social tags",
    "comment comments reply replies disqus respond discussion",
    "footer masthead copyright legal topbar bottombar header",
    "article content entry post story main body text page",
)
TAG_OF = {t: k for k, group in enumerate(TAGS) for t in group}
ROLE_OF = {w: k for k, words in enumerate(ROLES) for w in words.split()}
N_FEATURES = len(TAGS) + 1 + len(ROLES) + 6


@dataclass
class Page:
    """Block elements of a page in document order, and its runs of text with the element that owns each."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    runs: list[tuple[int, str]] = field(default_factory=list)
    linked: dict[int, int] = field(default_factory=dict)


def parse_page(source: str) -> Page:
    """Read a page leniently: unclosed, misnested and cut-off markup included.

    Script, style, comments and other text that a browser does not show in
    place are left out. A run of text ends where a block element starts or
    ends; white space in it becomes one space. What an object holds is shown
    in its place only if it fails, so it is left out; an unclosed object hides
    nothing.
    """
    page, at, own = Page(), 0, []
    last = source.rfind(">") + 1
    object_ends = [m.end() for m in OBJECT_END.finditer(source)]
    stack: list[tuple[str, int]] = [("html", 0)]
    links = 0

    def flush() -> None:
        nonlocal own
        text = " ".join(html.unescape("".join(own)).split())
        if text:
            page.runs.append((stack[-1][1], text))
        own = []

    def close(k: int) -> None:
        flush()
        del stack[k:]

    for mark in MARKUP.finditer(source, 0, last):
        if mark.start() < at:
            continue  # within an object
        if mark.start() > at:
            own.append(source[at : mark.start()])
            if links:
                page.linked[stack[-1][1]] = page.linked.get(stack[-1][1], 0) + mark.start() - at
        at, tag = mark.end(), (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag == "object" and not mark["end"] and not mark["attributes"].endswith("/"):
            closing = bisect_left(object_ends, at)
            at = object_ends[closing] if closing < len(object_ends) else at
        elif tag in INLINE:
            links = max(0, links + (-1 if mark["end"] else 1)) if tag == "a" else links
        elif tag in VOID:
            own.append(" ")
        elif mark["end"]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            close(k) if k else flush()
            links = 0
        else:
            flush()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in CLOSES.get(tag, ()) or stack[k][0] == "p":
                    close(k)
                    if tag not in CLOSES:
                        break
                elif stack[k][0] in FENCES:
                    break
            links = 0
            found = [(a[1].lower(), a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(mark["attributes"])] if mark["attributes"] else []
            page.parents.append(stack[-1][1])
            page.tags.append(tag)
            page.names.append(" ".join("hidden" if name == "hidden" or (name, value) == ("aria-hidden", "true") else value for name, value in found))
            stack.append((tag, len(page.tags) - 1))
    rest = source[at:]
    cut = CUT_OFF.search(rest)
    own.append(rest[: cut.start()] if cut else rest)
    flush()
    return page


@lru_cache(maxsize=10_000)
def _named(tag: str, names: str) -> tuple[int, ...]:
    """Numbers of the features that an element's tag and names switch on."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    roles = {len(TAGS) + 1 + ROLE_OF[w] for w in words if w in ROLE_OF}
    return (TAG_OF.get(tag, len(TAGS)), *roles, *([N_FEATURES - 1] if "hidden" in words else []))


def features(page: Page) -> np.ndarray:
    """One row per block element: tag group, roles in its names, length and kind of its own text."""
    out = np.zeros((len(page.tags), N_FEATURES))
    for i, (tag, names) in enumerate(zip(page.tags, page.names)):
        out[i, list(_named(tag, names))] = 1
    length, ends = np.zeros(len(out)), np.zeros(len(out))
    for owner, text in page.runs:
        length[owner] += len(text)
        ends[owner] += text[-1] in ".!?。…"
    linked = np.zeros(len(out))
    for owner, size in page.linked.items():
        linked[owner] = size
    base = N_FEATURES - 6
    out[:, base] = 1
    out[:, base + 1] = np.minimum(1, np.log1p(length) / 6)
    out[:, base + 2] = np.minimum(1, linked / np.maximum(1, length))
    out[:, base + 3] = ends > 0
    out[:, base + 4] = length == 0
    return out


def marked(rows: np.ndarray) -> np.ndarray:
    """1 for elements with a role in their names or a tag that tells their purpose, else 0."""
    telling = [*(TAG_OF[t] for t in ("article", "main", "nav", "header", "footer", "aside", "form")), *range(len(TAGS) + 1, len(TAGS) + 1 + len(ROLES))]
    return rows[:, telling].any(axis=1).astype(int)


@dataclass
class TreeModel:
    """Weights of the element features, and potentials of (parent, child) being content.

    There is one set of potentials for children that just continue their
    parent, such as paragraphs, and one for children that say what they are by
    a role in their names or by a tag such as ``aside``.
    """

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, rows: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact log marginals of every element and of every (parent, child) pair.

        ``rows`` are the features of a forest whose parents come before their
        children; roots have parent -1. Sum-product messages pass up from the
        deepest level, then down.
        """
        depth = np.zeros(len(parents), int)
        for i, p in enumerate(parents.tolist()):
            if p >= 0:
                depth[i] = depth[p] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        pairs = self.pairs[marked(rows)]
        belief = np.stack([np.zeros(len(rows)), rows @ self.weights], axis=1)
        up = np.zeros((len(rows), 2))
        for level in reversed(levels[1:]):
            up[level] = np.logaddexp.reduce(pairs[level] + belief[level][:, None, :], axis=2)
            np.add.at(belief, parents[level], up[level])
        joint = np.zeros((len(rows), 2, 2))
        for level in levels[1:]:
            above = belief[parents[level]] - up[level]
            joint[level] = above[:, :, None] + pairs[level] + belief[level][:, None, :]
            belief[level] += np.logaddexp.reduce(above[:, :, None] + pairs[level], axis=1)
        total = np.logaddexp.reduce(belief, axis=1, keepdims=True)
        return belief - total, joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]


def train_tree_model(pages: Sequence[tuple[Page, np.ndarray]], steps: int = 400, rate: float = 1.0, ridge: float = 1e-5) -> TreeModel:
    """Fit to pages whose elements are labelled 1 (content) or 0, by the gradient of the likelihood."""
    rows, truth, parents, at = [], [], [], 0
    for page, labels in pages:
        rows.append(features(page))
        truth.append(labels)
        parents.append(np.where(np.array(page.parents) >= 0, np.array(page.parents) + at, -1))
        at += len(labels)
    rows, truth, parents = np.concatenate(rows), np.concatenate(truth).astype(int), np.concatenate(parents)
    inner = parents >= 0
    kind = marked(rows)[inner]
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (kind, truth[parents[inner]], truth[inner]), 1)
    model = TreeModel(np.zeros(rows.shape[1]), np.zeros((2, 2, 2)))
    pace = [np.full(rows.shape[1], 1e-8), np.full((2, 2, 2), 1e-8)]
    for _ in range(steps):
        alone, joint = model.marginals(rows, parents)
        expected = np.stack([np.exp(joint[inner][kind == k]).sum(axis=0) for k in (0, 1)])
        slopes = (rows.T @ (truth - np.exp(alone[:, 1])) / len(rows) - ridge * model.weights, (seen - expected) / len(rows) - ridge * model.pairs)
        for value, slope, size in zip((model.weights, model.pairs), slopes, pace):
            size += slope * slope
            value += rate * slope / np.sqrt(size)
    return model


def extract_main_text(pages: DataFrame, model: TreeModel, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of every whole page, to its row and drop the page source.

    Runs of text in elements more likely content than not are joined by one
    space in page order. A null or empty page, or one without content, gives
    the empty string. Other columns pass through; a ``text`` column is replaced.
    """
    pages = pages.drop("text") if html_column != "text" else pages
    kept = [f for f in pages.schema.fields if f.name != html_column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"])
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html_column):
            parsed = [parse_page(t) for t in as_string(batch.column(html_column)).to_pylist()]
            firsts = np.cumsum([0, *(len(p.tags) for p in parsed)])
            parents = np.concatenate([np.where(np.array(p.parents) >= 0, np.array(p.parents) + at, -1) for p, at in zip(parsed, firsts)])
            alone, _ = shared.value.marginals(np.concatenate([features(p) for p in parsed]), parents)
            content = (alone[:, 1] > alone[:, 0]).tolist()
            texts = [" ".join(t for owner, t in p.runs if content[at + owner]) for p, at in zip(parsed, firsts.tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], names=[*(f.name for f in kept), "text"])

    return pages.mapInArrow(run, schema)
