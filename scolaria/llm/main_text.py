"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides each block
by where it stands (menus, footers, adverts, comments are out), its link
density, its length and its share of stop words. Short or mixed blocks stay
open. In the second pass they take the label of the nearest decided
neighbour, so a one-word paragraph inside an article stays and one in a link
list goes.

An article element is one sign among these. Blocks inside need fewer stop words,
are never ruled out for a lack of them (tables and lists), and may be a single
link. Open blocks look for neighbours on their own side of its border only, so
text beside an article counts if it has prose of its own.

Stop words say something only about the languages they are from. Pages in other
languages, and blocks in other scripts, are judged by length and link density. So
are pages where the first pass accepts nothing.

Forms and class names are signs as well. Templates give them to the frame of a
whole page too: one that holds half of the page's text is taken for a frame if
an article or the page's title is in it, or if there is no text outside such parts.
Menus, footers and reader comments are out however long they are.

Elements end where HTML says so, also without an end tag: a paragraph at the next
block, a list item at the next item, the head at the first visible element. A
link that is never closed covers the rest of its own block.

A null page counts as empty, and an empty page has an empty text.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the
    their they this to was we were which with you
    au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas pour qui que
    sa se ses son sont sur un une vous
    aber als am auch auf aus bei das dem den der die ein eine einer es für ich im ist mit nach nicht sich sie sind
    so und von war wie wir zu zum zur
    al como con del el ella era es esta este fue ha la las lo los más no o para pero por que se sin su sus un una
    y ya""".split()
)

#: Share of stop words in the longer blocks of a page from which on its language counts as one of these.
COVERED = 0.2

#: Elements whose text is never shown as text, or is a control.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "textarea", "select", "button", "iframe", "svg", "object"}
#: Elements that hold something else than the article.
ASIDES = {"nav", "footer", "aside", "menu", "dialog"}
#: Words in class, id or role that mark such parts.
MARKS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies
    footer menu modal nav navbar navigation newsletter notice popup promo promoted recommended related
    share sharing sidebar social sponsor sponsored subscribe widget complementary contentinfo""".split()
)
COMMENTS = frozenset(("comment", "comments", "disqus", "replies"))
#: Before a mark in a class name, these say what a page has or lacks, not what an element is.
LAYOUT = frozenset(("no", "has", "with", "without"))
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that may stand in a page's head.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Start tags that end an open paragraph.
END_PARAGRAPH = HEADINGS | {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul",
}
#: Start tags that end open elements of their list or table: those elements, and what they may not reach beyond.
END_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
PARAGRAPH_SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass(slots=True)
class Block:
    """One block: text, characters inside links, and where it stands: in which
    marked elements, and whether in an article."""

    text: str
    linked: int
    marked: tuple[int, ...]
    inside: bool
    out: bool = False


def _marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """What class, id and role say about an element."""
    words = set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for label in value.lower().split():
                parts = re.split(r"[_-]+", label)
                if parts[0] not in LAYOUT:
                    words.update(parts)
    return words


class BlockReader(HTMLParser):
    """Cuts a page into blocks; ``_open`` holds each open element's tag, whether it
    or an outer one is hidden, the marked elements around it, and whether it is in
    an article. ``marked`` says of each marked element whether it may be a frame."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.marked: list[bool] = []
        #: Marked elements with an article or the page's title.
        self._titled: set[int] = set()
        self._open: list[tuple[str, bool, tuple[int, ...], bool]] = [("", False, (), False)]
        #: How many elements of each tag are open: what is not open need not be looked for.
        self._tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        #: The block in which the open link began.
        self._link: int | None = None

    def updatepos(self, i, j):
        """Line numbers, which nothing here needs."""
        return j

    def _cut(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                if self._open[-1][0] == "h1" or self._open[-1][3]:
                    self._titled.update(self._open[-1][2])
                # A heading that links somewhere is still the title of what follows.
                linked = 0 if self._open[-1][0] in HEADINGS else self._linked
                self.blocks.append(Block(text, linked, *self._open[-1][2:]))
            self._parts, self._linked = [], 0

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and all in it."""
        self._tags.subtract(x[0] for x in self._open[depth:])
        del self._open[depth:]

    def _end(self, tags: set[str], scope: set[str]) -> None:
        """Close the outermost open element of ``tags`` that is not beyond one of ``scope``."""
        found = 0
        for depth in range(len(self._open) - 1, 0, -1) if any(self._tags[t] for t in tags) else ():
            if self._open[depth][0] in scope:
                break
            if self._open[depth][0] in tags:
                found = depth
        if found:
            self._close(found)

    def _end_link(self, closed: bool) -> None:
        """A link without an end tag does not reach beyond the block where it began."""
        if self._link is not None and not closed:
            for block in self.blocks[self._link + 1 :]:
                block.linked = 0
            if len(self.blocks) > self._link:
                self._linked = 0
        self._link = None

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "a":
                self._end_link(closed=False)
                self._link = len(self.blocks)
            if tag == "br":
                self._parts.append(" ")
        else:
            self._cut()
            if tag in END_PARAGRAPH:
                self._end({"p"}, PARAGRAPH_SCOPE)
            elif tag in END_SIBLINGS:
                self._end(*END_SIBLINGS[tag])
        if tag not in IN_HEAD and self._open[-1][0] == "head":
            self._close(-1)
        if tag in VOID:
            return
        _, hidden, marked, inside = self._open[-1]
        words = _marks(attrs) if attrs and tag not in ("html", "body", "main", "article") else set()
        never = tag in ASIDES or not words.isdisjoint(COMMENTS)
        aside = never or tag == "form" or not words.isdisjoint(MARKS)
        aside = aside or (not inside and (tag == "header" or "header" in words))
        if aside:
            marked += (len(self.marked),)
            self.marked.append(not never)
            if tag in INLINE:
                self._cut()
        if aside or tag not in INLINE:
            self._tags[tag] += 1
            self._open.append((tag, hidden or tag in HIDDEN, marked, inside or tag in ("article", "main")))

    def handle_endtag(self, tag):
        if tag == "a":
            self._end_link(closed=True)
        depth = 0
        if self._tags[tag]:
            depth = next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag)
        if depth or tag not in INLINE:
            self._cut()
        if depth:
            self._close(depth)

    def handle_data(self, data):
        if self._open[-1][0] == "head" and not data.isspace():
            self._close(-1)
        if not self._open[-1][1]:
            self._parts.append(data)
            if self._link is not None:
                self._linked += len(data.strip())

    def finish(self, page: str) -> list[Block]:
        self.feed(page)
        self.close()
        self._cut()
        self._end_link(closed=False)
        sizes = [0] * len(self.marked)
        for block in self.blocks:
            for i in block.marked:
                sizes[i] += len(block.text)
        half = sum(len(block.text) for block in self.blocks) / 2
        no_other = all(block.marked for block in self.blocks)
        frames = {
            i for i, may_be in enumerate(self.marked) if may_be and sizes[i] >= half and (no_other or i in self._titled)
        }
        for block in self.blocks:
            block.out = not frames.issuperset(block.marked)
        return self.blocks


def _stop_words(block: Block) -> tuple[int, int]:
    """Stop words and all words of a block; none for one in another script than Latin."""
    if len(block.text.encode("latin-1", "ignore")) < 0.5 * len(block.text):
        return 0, 0
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)


def _in_links(blocks: list[Block]) -> list[bool]:
    """Which blocks are mostly links; in an article only those next to another one."""
    dense = [False, *(b.linked > 0.33 * len(b.text) for b in blocks), False]
    return [d and (not b.inside or before or after) for b, before, d, after in zip(blocks, dense, dense[1:], dense[2:])]


def _decided(block: Block, in_links: bool, stop: float | None) -> bool | None:
    """First pass: in, out, or open (None). ``stop`` is the share of stop words, if it tells anything."""
    if block.out or in_links:
        return False
    n = len(block.text)
    if stop is None:
        return True if n >= 70 else None
    if n >= 70 and stop >= (0.1 if block.inside else 0.3):
        return True
    return False if n >= 200 and stop < 0.1 and not block.inside else None


def _labels(blocks: list[Block], stops: list[float | None], least: int) -> list[bool]:
    """Both passes over the blocks on one side of an article's border. If the first
    accepts none, the open ones stay if they have more than ``least`` characters."""
    first = [_decided(*x) for x in zip(blocks, _in_links(blocks), stops)]
    if not any(first):
        enough = sum(len(b.text) for b, x in zip(blocks, first) if x is None) > least
        return [x is None and enough for x in first]
    decided = [i for i, x in enumerate(first) if x is not None]
    labels = []
    for i, label in enumerate(first):
        if label is None:
            k = bisect(decided, i)
            around = decided[max(0, k - 1) : k + 1]
            near = min(abs(j - i) for j in around)
            label = any(first[j] for j in around if abs(j - i) == near)
        labels.append(label)
    return labels


def main_blocks(page: str) -> list[str]:
    """Texts of the blocks that belong to the main text, in page order."""
    blocks = BlockReader().finish(page)
    counts = [(0, 0) if b.out else _stop_words(b) for b in blocks]
    # Links and names hold few stop words in any language.
    prose = [c for b, c in zip(blocks, counts) if len(b.text) >= 70 and b.linked <= 0.33 * len(b.text)]
    covered = sum(s for s, _ in prose) >= COVERED * sum(n for _, n in prose)
    stops = [s / n if n and covered else None for s, n in counts]
    kept: list[int] = []
    for side in (
        [i for i, b in enumerate(blocks) if b.inside and not b.out],
        [i for i, b in enumerate(blocks) if not b.inside],
    ):
        least = sum(len(blocks[i].text) for i in kept)
        labels = _labels([blocks[i] for i in side], [stops[i] for i in side], least)
        kept += [i for i, label in zip(side, labels) if label]
    return [blocks[i].text for i in sorted(kept)]


def main_text(html: Column) -> Column:
    """Main text of each page of a column, one line per block."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(["\n".join(main_blocks(p.as_py() or "")) for p in pages], type=pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in characters."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
