"""Finding and removing benchmark passages in training text.

The benchmark items are small next to the corpus: they are indexed in a
generalised suffix automaton over words, which every document's words are then
streamed through. The automaton always knows the longest run of words, ending
here, that some item contains; runs of a full window are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.llm.words import WORD_BYTES, free_batches, materialised, set_apart, small_batches, words

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
# Items are indexed in blocks of about this much text, so one automaton stays near 100 MB.
BLOCK_BYTES = 1_000_000
SPANS = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
HITS = f"n_words BIGINT, spans {SPANS}, items ARRAY<BIGINT>"


class ItemAutomaton:
    """A generalised suffix automaton over the words of benchmark items.

    ``windows[state]`` lists the windows ``(words, item)`` that end in a state;
    an item shorter than a window is one window of its own.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, list[tuple[int, int | None]]] = {}
        texts = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)])
                 for item, text in items]
        texts = [(item, ids) for item, ids in texts if ids]
        self.shortest = min((min(window, len(ids)) for _, ids in texts), default=1)
        for _, ids in texts:
            last = 0
            for w in ids:
                last = self._extend(last, w)
        for item, ids in texts:
            size, state, length = min(window, len(ids)), 0, 0
            for i, w in enumerate(ids):
                state, length = self.step(state, length, w)
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    found = self.windows.setdefault(at, [])
                    if (size, item) not in found:
                        found.append((size, item))
        # States from which a window can be reached by dropping words from the front.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.live = bytearray(len(self.next))
        for state in order:
            self.live[state] = state in self.windows or self.live[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, at: int, w: int) -> int:
        """The state that holds exactly the words of ``at`` followed by ``w``, split off if it is shared."""
        to = self.next[at][w]
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(self.length[at] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while at >= 0 and self.next[at].get(w) == to:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, w)
        return new

    def step(self, state: int, length: int, w: int) -> tuple[int, int]:
        """The longest match after one more word."""
        while state and w not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][w], length + 1) if w in self.next[state] else (0, 0)

    def search(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Hit spans of words (half-open, merged) and the items whose windows occur.

        Only stretches of known words that are long enough to hold a window are streamed.
        """
        spans: list[tuple[int, int]] = []
        items: set[int | None] = set()
        known = bytes(map(self.vocabulary.__contains__, tokens))
        for run in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = length = 0
            for i in range(*run.span()):
                state, length = self.step(state, length, self.vocabulary[tokens[i]])
                at, size = state, length
                while self.live[at]:
                    for window, item in self.windows.get(at, ()):
                        if window <= size:
                            items.add(item)
                            start = i + 1 - window
                            while spans and start <= spans[-1][1]:
                                start = min(start, spans.pop()[0])
                            spans.append((start, i + 1))
                    at = self.link[at]
                    size = self.length[at]
        return spans, items


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int | None, str | None]]]:
    """The items in blocks of bounded size; one block unless the benchmark is large."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text) for r in part.select("item_id", "text").toLocalIterator()]


def _searcher(df: DataFrame, items: list[tuple[int | None, str | None]], window: int):
    shared = df.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window))

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        free_batches()
        rows = []
        for text in texts:
            tokens = words(text)
            spans, found = shared.value.search(tokens)
            rows.append((len(tokens), [{"start": a, "stop": b} for a, b in spans],
                         sorted(found, key=lambda x: (x is not None, x))))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def _merged(spans: pd.Series) -> pd.Series:
    out = []
    for row in spans:
        merged: list[dict] = []
        for s in sorted(row, key=lambda s: s["start"]):
            if merged and s["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], s["stop"])
            else:
                merged.append({"start": s["start"], "stop": s["stop"]})
        out.append(merged)
    return pd.Series(out)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``spans`` (the hit words, from word 0, half-open) and
    ``items`` (ids of the items whose windows occur, each once). A window is
    ``window`` consecutive words of an item, or a whole shorter item; items and
    documents without words match nothing. Repeated rows come back repeated.
    """
    parts = []
    for block in item_blocks(items, block_bytes):
        hits = small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_hash"),
                           _searcher(docs, block, window)("text").alias("hits"))
        parts.append(hits.select("doc_id", "text_hash", "hits.*"))
    found = parts[0]
    if len(parts) > 1:  # each document was searched once per block of items
        found = (reduce(DataFrame.union, parts).groupBy("doc_id", "text_hash", "n_words")
                 .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                      F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
                      (F.count("*") / len(parts)).cast("int").alias("copies"))
                 .withColumn("spans", F.pandas_udf(_merged, SPANS)("spans"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "spans", "items")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words; what stands between words outside them stays."""
    raw = text.encode("utf-8", "replace")
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    kept, last = [], 0
    for start, stop in spans:
        kept.append(raw[last:at[start][0]])
        last = at[stop - 1][1]
    return b"".join([*kept, raw[last:]]).decode("utf-8")


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or s is None else cut_words(t, [(x["start"], x["stop"]) for x in s])
                      for t, s in zip(texts, spans)], dtype=object)


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                          max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    Documents with more than ``max_coverage`` of their words in benchmark passages
    go; from the others the passages are cut and ``n_chars`` is set anew. Clean
    documents stay as they are.
    """
    docs, together = set_apart(docs, "doc_id", "text", "n_chars")
    hits = benchmark_hits(docs, items, window).where("n_hit > 0").distinct()
    hits = materialised(hits.select(F.col("doc_id").alias("hit_id"), "text_hash", "spans",
                                    (F.col("n_hit") / F.col("n_words")).alias("coverage")), "benchmark-hits")
    joined = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                       & (F.xxhash64("text") == F.col("text_hash")), "left")
    joined = joined.where(F.coalesce("coverage", F.lit(0.0)) <= max_coverage)
    dirty = F.when(F.col("spans").isNotNull(), F.col("text"))  # clean texts stay out of the Python workers
    text = F.coalesce(F.pandas_udf(_cut, "string")(dirty, "spans"), F.col("text"))
    chars = F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return together(joined.withColumn("text", text).withColumn("n_chars", chars))
