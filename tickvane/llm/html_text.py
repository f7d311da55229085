"""Main text of web pages.

A page is cut into leaf blocks of text. A conditional random field tags each as
article text or not, by the elements around it and the look of its text; it is
fitted on pages whose main text is known.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.crf import Chain, LinearChain

TAGS = ("other", "article")
# Labelled pages to learn from, at most.
MAX_LABELLED = 2_000
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template noscript title iframe object svg select option textarea head".split())
# Elements that end when one of the same kind starts in the same parent.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
# Elements nested deeper than this stand beside one another; of those around a block, the innermost count.
MAX_DEPTH, MAX_AROUND = 256, 32
PLAIN = frozenset("html body div p span section table tbody tr td".split())


@lru_cache(20_000)
def element_names(tag: str, names: str) -> tuple[str, ...]:
    """What an element says about its content: its tag if that has a meaning, and the words of its class and id."""
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    return (*(() if tag in PLAIN or tag in INLINE else (f"<{tag}>",)), *dict.fromkeys(words))


class BlockParser(HTMLParser):
    """Leaf blocks of a page: text, share of link text, own tag and the names around it, from the inside."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, str, tuple[tuple[str, ...], ...]]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.unseen = 0
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = tuple(islice((names for _, names in reversed(self.open) if names), MAX_AROUND))
            block = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "")
            self.blocks.append((text, min(1.0, self.linked / len(text)), block, around))
        self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        self.unseen -= sum(tag in UNSEEN for tag, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag != "br":
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self.leave(0)
        elif self.open and self.open[-1][0] == "title":  # holds no elements: it was not closed
            self.leave(len(self.open) - 1)
        for depth in range(len(self.open) - 1, -1, -1):
            above = self.open[depth][0]
            if above in SIBLINGS.get(tag, ()):
                self.leave(depth)
            elif above not in INLINE:
                break
        if len(self.open) >= MAX_DEPTH:
            self.leave(MAX_DEPTH - 1)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, element_names(tag, names)))
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break
            if tag in INLINE and self.open[depth][0] not in INLINE:
                break

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open[-3:]):
                self.linked += len(data)


def page_blocks(html: str | None) -> tuple[list[str], Chain]:
    """Texts of a page's leaf blocks, with white space inside turned into single spaces, and their features."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    texts, chain = [], []
    for text, linked, block, around in parser.blocks:
        size = sum(len(text) > n for n in (15, 50, 150, 400))
        names = {n for names in around for n in names}
        chain.append([
            f"tag={block}", f"size={size}", f"links={int(2 * linked)}", f"stop={text[-1] in '.!?…'}",
            f"sign={text[0] in '©|»«›‹•'}", *(f"in={n}" for n in sorted(names)),
            *(f"nearest={n}" for n in (around[0] if around else ("nothing",)))])
        texts.append(text)
    return texts, chain


def block_tags(texts: list[str], main_text: str) -> list[int]:
    """Which blocks make up a page's known main text, read in order."""
    tags, at = [], 0
    for text in texts:
        inside = main_text.startswith(text, at)
        tags.append(int(inside))
        at += (len(text) + 1) * inside
    return tags


def train_extractor(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LinearChain:
    """Fit on pages with known main text: columns ``html`` and ``text`` (blocks joined by one space).

    At most ``max_labelled`` pages are used, chosen by a hash of their source.
    """
    rows = (labelled.where("html IS NOT NULL").select("html", F.coalesce("text", F.lit("")).alias("text"))
            .orderBy(F.xxhash64("html"), "html", "text").limit(max_labelled).collect())
    pages = [page_blocks(r.html) for r in rows]
    return LinearChain(TAGS).fit([chain for _, chain in pages],
                                 [block_tags(texts, r.text) for (texts, _), r in zip(pages, rows)])


def main_text(html: str | None, model: LinearChain) -> str:
    """Article blocks of one page, joined by one space; empty if there are none."""
    texts, chain = page_blocks(html)
    return " ".join(text for text, tag in zip(texts, model.decode(chain)) if tag)


def extract_text(html: Column, model: LinearChain) -> Column:
    """``main_text`` of a column of page sources. Whole pages are read; a missing one is empty."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(p, model) for p in pages], dtype=object), "string")(html)
