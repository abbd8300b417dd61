"""Main text of web pages, found by what the tag paths of a page hold.

A page is cut into blocks of text, each with the path of tags that leads to it. Text length and
punctuation are summed over all blocks of a path, smoothed over neighbouring blocks and fused with
the path's own ratio; paths above a threshold are content. The smallest element around them is the
article, and all its blocks are taken but for menus, notices and the like that stand inside it.

Class names and the like mark such elements, but also stand on wrappers of whole pages
(``has-sidebar``). A mark therefore counts only where the article is not what it would take away.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# A tag or quote that is never closed runs to the end of the page, so no part of a page is read over and over.
INSIDE_TAG = r"""(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b{INSIDE_TAG}(?:>|\Z).*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-zA-Z][^\s/>]*+)({INSIDE_TAG})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that an element of the same kind closes, and the elements that keep it from doing so.
CLOSED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
ASIDE_TAGS = frozenset("nav footer aside menu dialog button".split())
# Elements that seldom hold the article, but do where they wrap the page or are never closed.
MARKED_TAGS = frozenset(["head", "form"])
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dd dt dl td th tr tbody table figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Words in an element's class, id or role that mark it as no part of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright discussion disqus footer form login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promoted promotion recommended related "
    "replies responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
WORD = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")
PUNCTUATION_WORTH = 10
ARTICLE_WORTH = 4
CONTENT_SHARE = 0.1
LITTLE_LEFT = 0.25


def _marks(tag: str, attributes: str, in_article: bool) -> set[str]:
    """What speaks for an element holding something other than the article."""
    marks = {tag} & MARKED_TAGS
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            words = set(WORD.findall(value))
            # Generators make such ids of the titles in an article.
            if name == "id" and in_article and (tag in HEADINGS or (tag == "section" and not words <= ASIDE_WORDS)):
                continue
            marks |= words & ASIDE_WORDS
            if "header" in words and not in_article:
                marks.add("header")
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and HIDDEN_STYLE.search(value)):
            marks.add("hidden")
    return marks


class _Page:
    """The open elements while reading a page, the blocks found outside of asides, and the marked elements."""

    def __init__(self) -> None:
        self.names, self.numbers, self.asides = [""], [0], [False]
        self.in_link, self.in_article = [False], [False]
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, str, tuple[int, ...], int]] = []
        self.marks: dict[int, set[str]] = {}

    def add_text(self, text: str) -> None:
        if text and not self.asides[-1]:
            self.parts.append(text)
            if self.in_link[-1]:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join(unescape("".join(self.parts)).split())
            if text:
                self.blocks.append((text, "/".join(self.names), tuple(self.numbers), self.linked))
            self.parts, self.linked = [], 0

    def pop_to(self, depth: int) -> None:
        if self.parts and not self.marks.keys().isdisjoint(self.numbers[depth:]):
            self.end_block()
        for stack in (self.names, self.numbers, self.asides, self.in_link, self.in_article):
            del stack[depth:]

    def close_open(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Closes the nearest open element among ``tags``, unless one of ``within`` stands in between."""
        for depth in range(len(self.names) - 1, 0, -1):
            if self.names[depth] in tags:
                return self.pop_to(depth)
            if self.names[depth] in within:
                return None

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close_open({"p"}, {"table", "td", "th", "li", "div", "section", "article", "blockquote"})
            if tag in CLOSED_BY_NEXT:
                self.close_open(*CLOSED_BY_NEXT[tag])
        if tag == "br":
            self.add_text(" ")
        if tag in VOID:
            return
        in_article = self.in_article[-1]
        aside = self.asides[-1] or tag in ASIDE_TAGS or (tag == "header" and not in_article)
        marks = set() if aside else _marks(tag, attributes, in_article)
        if marks or (aside and not self.asides[-1]):
            self.end_block()
        self.elements += 1
        if marks:
            self.marks[self.elements] = marks
        self.names.append(tag)
        self.numbers.append(self.elements)
        self.asides.append(aside)
        self.in_link.append(self.in_link[-1] or tag == "a")
        self.in_article.append(in_article or tag in ARTICLE_TAGS)

    def close(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.names) - 1, 0, -1):
            if self.names[depth] == tag:
                return self.pop_to(depth)
            if tag in INLINE and self.names[depth] not in INLINE:
                return None


def page_blocks(html: str) -> list[tuple[str, str, tuple[int, ...], int]]:
    """The text blocks of a page outside of asides: text, tag path, enclosing elements, linked characters."""
    page, at = _Page(), 0
    for token in TOKEN.finditer(html):
        page.add_text(html[at : token.start()])
        at = token.end()
        if token[3]:
            (page.close if token[2] else lambda tag: page.open(tag, token[4]))(token[3].lower())
    page.add_text(html[at:])
    page.end_block()
    return _unmarked(page.blocks, page.marks)


def _worth(text: str, linked: int) -> int:
    return max(0, len(text) - 2 * linked) + PUNCTUATION_WORTH * len(PUNCTUATION.findall(text)) * (linked == 0)


def _in_article(path: str, elements: tuple[int, ...], marks: dict[int, set[str]]) -> bool:
    """Whether a block stands in an article or main heading, with no mark on that or below."""
    for name, element in zip(reversed(path.split("/")), reversed(elements)):
        if element in marks:
            return False
        if name in ARTICLE_TAGS or name == "h1":
            return True
    return False


def _unmarked(blocks: list, marks: dict[int, set[str]]) -> list:
    """The blocks outside of marked elements, after taking away marks that would cost the article.

    Such a mark stands over most of the page's text, be it on one element or as one word on many,
    and little text is left without it, or only text without an article or main heading.
    """
    if not marks:
        return blocks
    titled = [_in_article(path, elements, marks) for _, path, elements, _ in blocks]
    worths = [_worth(text, linked) * (ARTICLE_WORTH if t else 1) for (text, _, _, linked), t in zip(blocks, titled)]
    held: dict[int | str, int] = defaultdict(int)
    for worth, (_, _, elements, _) in zip(worths, blocks):
        marked = [element for element in elements if element in marks]
        for key in {*marked, *(word for element in marked for word in marks[element])}:
            held[key] += worth
    most = sum(worths) / 2
    # Outer elements first, as their marks hide what is left for inner ones; words last.
    for key in sorted((k for k in held if held[k] > most), key=lambda k: (isinstance(k, str), k)):
        inside, outside = [], []
        for at, (_, _, elements, _) in enumerate(blocks):
            marked = [element for element in elements if element in marks]
            if not marked:
                outside.append(at)
            elif any(key == element or key in marks[element] for element in marked):
                inside.append(at)
        lost, left = (sum(worths[at] for at in part) for part in (inside, outside))
        only_title = any(titled[at] for at in inside) and not any(titled[at] for at in outside)
        if lost > most and (left < LITTLE_LEFT * lost or only_title):
            kept = {element: words - {key} for element, words in marks.items() if element != key}
            marks = {element: words for element, words in kept.items() if words}
    return [block for block in blocks if marks.keys().isdisjoint(block[2])]


def _path_ratios(blocks: list) -> list[float]:
    """For each block, its path's text and punctuation per block, fused with those of the blocks around it."""
    totals: dict[str, list[float]] = defaultdict(lambda: [0.0, 0])
    for text, path, _, linked in blocks:
        worth = _worth(text, linked)
        if not ARTICLE_TAGS.isdisjoint(path.split("/")):
            worth *= ARTICLE_WORTH
        totals[path][0] += worth
        totals[path][1] += 1
    own = [totals[path][0] / totals[path][1] for _, path, _, _ in blocks]
    padded = [own[0], *own, own[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]
    return [(a * b) ** 0.5 for a, b in zip(own, smooth)]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line, with white space inside a block made one space."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    ratios = _path_ratios(blocks)
    most = max(ratios)
    content = [block for block, ratio in zip(blocks, ratios) if ratio >= CONTENT_SHARE * most and ratio > 0] or blocks
    around = content[0][2]
    for _, _, elements, _ in content:
        same = 0
        for one, other in zip(around, elements):
            if one != other:
                break
            same += 1
        around = around[:same]
    names = content[0][1].split("/")[: len(around)]
    articles = [depth for depth, name in enumerate(names) if name in ARTICLE_TAGS]
    if articles:
        around = around[: articles[0] + 1]
    else:  # what stands beside a paragraph or heading belongs to the same article
        while len(names) > 1 and (names[-1] in INLINE or names[-1] in TEXT_TAGS):
            names.pop()
        around = around[: len(names)]
    return "\n".join(text for text, _, elements, _ in blocks if elements[: len(around)] == around)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row's main text; a null page is empty."""

    def run(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                }
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
