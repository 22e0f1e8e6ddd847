"""Main text of web pages, found by how text is distributed over the lines of a page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape

from pyspark.sql import DataFrame

from gridtally.llm.columns import append_columns

#: Lines in one window, and the text (code points) that a window needs to start the main text.
WINDOW = 3
SURGE = 80

# Elements whose content is never text of the page.
_OPAQUE = "script|style|title|textarea|select|noscript|template|svg|math|iframe|object|canvas|audio|video"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_OPAQUE})\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

# Elements that hold other blocks, and those that hold one line of text.
_CONTAINERS = frozenset("html body main article section div nav header footer aside form fieldset dialog menu ul ol dl "
                        "table thead tbody tfoot tr figure details blockquote button center".split())
_LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption summary pre address hr legend".split())
# Elements, and words in classes, ids and roles, that say what a part of a page is for.
_SIDE_ELEMENTS = frozenset("nav footer aside form dialog menu button".split())
_SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer contentinfo complementary cookie cookies consent gdpr notice alert newsletter "
    "subscribe popup modal overlay comment comments disqus reply replies share sharing social related recommended "
    "widget login signup search pagination pager toolbar".split())


def _is_side(name: str, attributes: str) -> bool:
    """Whether an element says that it isn't part of the main text."""
    if name in _SIDE_ELEMENTS:
        return True
    return bool(attributes) and any(
        not _SIDE_WORDS.isdisjoint(_WORD.findall(value.lower())) for value in _NAMED.findall(attributes))


class _Lines:
    """The text lines of a page; a line is the text of one block.

    ``weights`` counts each line's text outside links, 0 in parts that markup
    calls something else than the main text (``side``).
    """

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.weights: list[int] = []
        self.side: list[bool] = []
        self.article: list[bool] = []
        self._pieces: list[str] = []
        self._linked = 0

    def add(self, text: str, linked: bool) -> None:
        text = unescape(text) if "&" in text else text
        self._pieces.append(text)
        if linked:
            self._linked += len("".join(text.split()))

    def end(self, side: bool, article: bool) -> None:
        if not self._pieces:
            return
        words = "".join(self._pieces).split()
        if words:
            self.texts.append(" ".join(words))
            self.weights.append(0 if side else sum(map(len, words)) - self._linked)
            self.side.append(side)
            self.article.append(article)
        self._pieces, self._linked = [], 0


def page_lines(html: str) -> _Lines:
    """Strip a page's markup, one line for each block that has text."""
    lines = _Lines()
    open_elements: list[tuple[str, bool, bool]] = []  # name, and whether it lies in a side part or in an article
    depth: Counter[str] = Counter()
    side = article = line_side = linked = False
    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            lines.add(html[at:found.start()], linked)
        at = found.end()
        name = (found[3] or "").lower()
        if name == "a":
            linked = not found[2]
        elif name == "br":
            lines.add("\n", False)
        elif name in _LINES:
            lines.end(side or line_side, article)
            line_side = not found[2] and _is_side(name, found[4])
        elif name in _CONTAINERS:
            lines.end(side or line_side, article)
            line_side = linked = False
            if not found[2]:
                open_elements.append((name, side, article))
                depth[name] += 1
                side = side or _is_side(name, found[4]) and name not in ("html", "body") or name == "header" and not article
                article = article or name in ("article", "main") and not side
            elif depth[name]:
                while True:
                    element, side, article = open_elements.pop()
                    depth[element] -= 1
                    if element == name:
                        break
    lines.add(html[at:], linked)
    lines.end(side or line_side, article)
    return lines


def surges_and_dives(weights: Sequence[int], window: int = WINDOW, surge: int = SURGE) -> list[tuple[int, int]]:
    """Spans of lines from where text surges to where it dives.

    Text surges where a window of lines, the first with text of its own, holds
    at least ``surge``, or half of the page's fullest window if that is less.
    It dives where a whole window holds nothing.
    """
    count = len(weights)
    sums = [sum(weights[i:i + window]) for i in range(count)]
    least = min(surge, max(sums, default=0) / 2)
    spans, at = [], 0
    while at < count:
        if weights[at] == 0 or sums[at] < least:
            at += 1
            continue
        end = at
        while end < count and sums[end] > 0:
            end += 1
        last = max(i for i in range(at, end) if weights[i])
        spans.append((at, last + 1))
        at = end
    return spans


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty where there is none.

    Parts that their markup calls menus, footers, adverts, comments and so on
    weigh nothing and are left out.  If the page names its article, only that is
    looked at, and any text in it is a surge, however short, links included.
    """
    lines = page_lines(html or "")
    own = [0 if side or not a else len(text) for text, side, a in zip(lines.texts, lines.side, lines.article)]
    named = any(own)
    weights = own if named else lines.weights
    kept = []
    for begin, end in surges_and_dives(weights, surge=0 if named else SURGE):
        kept += [lines.texts[i] for i in range(begin, end) if not lines.side[i] and (lines.article[i] or not named)]
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points.

    A null or empty page has an empty text.  Pages are read whole, in place; a
    column of one of the two names is replaced.
    """
    def compute(documents: Sequence[str | None]):
        texts = [main_text(html) for html in documents]
        return texts, [len(text) for text in texts]

    return append_columns(pages, ["html"], "text string, n_chars bigint", compute)
