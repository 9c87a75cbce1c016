"""Main text of web pages by block rules in two passes.

A page is cut into blocks at block-level markup. The first pass labels each
block by where it stands (menus, footers, adverts and the like are never main
text), by the share of its characters inside links, and by its length and share
of stop words. Short or unclear blocks stay open; the second pass gives them the
label of the nearest decided neighbour in the same section.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has he her his i in is it its not of on or she that the their they this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nach nicht noch oder sich sie sind so und von war wie wird zu zum zur
    au aux avec ce ces dans de du elle en est et il je la le les leur lui mais ne nous on ou par pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella entre era esta este fue ha hay la las lo los más muy no o para pero por que se ser si sin su sus también un una y ya""".split()
)

#: Elements whose contents are never shown as text.
UNSEEN = frozenset("head script style template noscript textarea select option datalist svg math object iframe canvas audio video button".split())
#: Elements without contents.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br img wbr".split())
#: Elements, and words in a class, id or role, that mark what surrounds an article.
ASIDE_ELEMENTS = frozenset("nav aside footer form dialog menu".split())
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menubar breadcrumb breadcrumbs
    sidebar aside footer cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search related
    recommended share sharing social comment comments disqus respond reply replies pagination pager widget toolbar contentinfo complementary hidden""".split()
)

#: Words in a class name that tell what an element has or does, not what it is, as in has-sidebar or share-enabled.
STATE_WORDS = frozenset("has with without no is show hide enabled disabled free ready".split())

#: A block with more than this share of its characters in links is no running text; up to the lower share, a long one is.
MOST_LINKED, FEW_LINKED = 0.5, 0.2
#: Characters from which a block can be decided by its words, and the share of stop words that running text has.
LONG, STOP_SHARE = 70, 0.15


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    linked: int  #: characters inside links
    section: int  #: number of the article, or 0 outside any
    aside: bool  #: inside a menu, footer, advert and the like


class _Blocks(HTMLParser):
    """Collects the blocks of one page; missing end tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # element, unseen, aside, section
        self.sections, self.link, self.linked = 0, False, 0
        self.parts: list[str] = []

    def _state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, aside, section = self._state()
            self.blocks.append(Block(text, self.linked, section, aside))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
            if tag in ("li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1][0] == tag:
                self.open.pop()
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.link = True
        if tag in VOID or tag in INLINE and not attrs or tag == "a":
            return
        if tag == "body":
            self.open = []
        unseen, aside, section = self._state()
        given = dict(attrs)
        names = [re.findall("[a-z]+", name) for k in ("class", "id", "role") for name in (given.get(k) or "").lower().split()]
        words = {word for name in names if not STATE_WORDS.intersection(name) for word in name}
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style") or "")
        around = tag in ASIDE_ELEMENTS or bool(words & ASIDE_WORDS) or not section and (tag == "header" or "header" in words)
        if tag in ("article", "main") and not around:
            if not section:
                self.sections += 1
                section = self.sections
            if any(o[0] == "form" for o in self.open) and all(not o[2] or o[0] == "form" or self.open[i - 1][2] for i, o in enumerate(self.open)):
                aside = False  # a form around the whole page
        if tag in ("html", "body"):
            around = False
        if tag in INLINE and not (around or hidden):
            return
        if tag in INLINE:
            self.end_block()
        self.open.append((tag, unseen or tag in UNSEEN or bool(hidden), aside or around, section))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag not in INLINE or at is not None:
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """The visible blocks of a page, in order, with character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def first_label(block: Block) -> bool | None:
    """Whether a block is main text by its own features; None if they don't tell."""
    if block.aside or block.linked > MOST_LINKED * len(block.text):
        return False
    if len(block.text) < LONG:
        return None
    if block.linked <= FEW_LINKED * len(block.text):
        return True
    words = [w.strip(".,;:!?\"'()").lower() for w in block.text.split()]
    return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks joined by one space; empty for a null or empty page.

    An open block takes the label of the nearest decided block of its section, main
    text on a tie. Where no block of a section is decided to be main text, the open ones
    of an article are kept and loose text is not. If a page has articles, text outside them is left out.
    """
    blocks = page_blocks(html or "")
    labels = [first_label(b) for b in blocks]
    articles = any(b.section and not b.aside and label is not False for b, label in zip(blocks, labels, strict=True))
    told = {b.section for b, label in zip(blocks, labels, strict=True) if label}
    sides: list[list[tuple[int, bool] | None]] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        seen: list[tuple[int, bool] | None] = [None] * len(blocks)
        for i in order:
            seen[i] = last.get(blocks[i].section)
            if labels[i] is not None and not blocks[i].aside and blocks[i].section in told:
                last[blocks[i].section] = (i, labels[i])
        sides.append(seen)
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = [(abs(i - seen[i][0]), not seen[i][1]) for seen in sides if seen[i]]
            label = not min(near)[1] if near else bool(block.section)
        if label and (block.section or not articles):
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace each page's HTML by its main text and ``n_chars``, its length in code points.

    Every row is kept, repeated ones too, with all other columns; columns named
    ``text_col`` or ``n_chars`` are replaced. A null or empty page has an empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(text_col, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], schema.names)

    return pages.select(*kept, html_col).mapInArrow(extract, schema).withColumn("n_chars", F.length(text_col).cast("long"))
