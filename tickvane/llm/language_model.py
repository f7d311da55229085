"""Language-model scores of documents.

The model is an n-gram trie in Elias-Fano form. Each level holds the word numbers of
its n-grams as one ascending sequence, pointers from every context to its words, and
smoothed probabilities as 16-bit codes. A word is found by a successor search among
the words of its context.

Counts come from all training documents. As the counts of a large corpus fit no single
machine, every block of documents gets those of its own n-grams and builds the part of
the trie that it needs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm import blocks
from tickvane.llm.words import free_batches, materialised, small_batches

ORDER = 2
# How many sightings the estimate from the shorter context is worth.
PRIOR = 4.0
# Stands behind every text; no word holds a space.
END = b" "
# Levels of the probability codes in a factor of ten; the 65,536 codes reach down to 10**-32.
CODES_PER_TEN = 2048
# Words that are looked up at once.
LOOKUPS = 16_384
ONE = np.uint64(1)
EACH_BYTE, TOP_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
# The place of the k-th set bit in a byte.
BIT_IN_BYTE = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.uint64)
CODED = "block bigint, docs array<struct<doc_id:bigint,held_out:boolean,size:bigint>>, words binary, hashes binary"
RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
          "score double")


def _put(words: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Set bits from the given bit positions on in an array of 64-bit words."""
    place, shift = at >> 6, (at & 63).astype(np.uint64)
    np.bitwise_or.at(words, place, values << shift)
    over = shift > 0
    np.bitwise_or.at(words, place[over] + 1, values[over] >> (np.uint64(64) - shift[over]))


def _select(bits: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of the k-th set bit (from 0) in each 64-bit word, by running bit counts of its bytes."""
    counts = bits - ((bits >> ONE) & np.uint64(0x5555555555555555))
    counts = (counts & np.uint64(0x3333333333333333)) + ((counts >> np.uint64(2)) & np.uint64(0x3333333333333333))
    counts = ((counts + (counts >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * EACH_BYTE
    full = (((k * EACH_BYTE) | TOP_BITS) - counts) & TOP_BITS  # bytes that end before the wanted bit
    place = np.bitwise_count(full).astype(np.uint64) << np.uint64(3)
    left = k - (((counts << np.uint64(8)) >> place) & np.uint64(255))
    return place + BIT_IN_BYTE[(bits >> place) & np.uint64(255), left]


class EliasFano:
    """An ascending sequence of integers in about two bits each, plus the bits that tell neighbours apart.

    Low bits stand side by side. High parts are in unary: a one for each value, and a
    zero after all values with the same high part.
    """

    def __init__(self, values: np.ndarray):
        n, values = len(values), values.astype(np.uint64)
        self.width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        self.mask = (ONE << np.uint64(self.width)) - ONE
        self.low = np.zeros(n * self.width // 64 + 2, np.uint64)
        _put(self.low, np.arange(n) * self.width, values & self.mask)
        ends = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(n)
        self.high = np.zeros(int(ends[-1]) // 64 + 2 if n else 1, np.uint64)
        np.bitwise_or.at(self.high, ends >> 6, ONE << (ends & 63).astype(np.uint64))
        self.ones = np.r_[0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64)]
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _low_bits(self, i: np.ndarray) -> np.ndarray:
        at = i * self.width
        place, shift = at >> 6, (at & 63).astype(np.uint64)
        return (self.low[place] >> shift | (self.low[place + 1] << ONE) << (np.uint64(63) - shift)) & self.mask

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        word = np.searchsorted(self.ones, i, "right") - 1
        bit = _select(self.high[word], (i - self.ones[word]).astype(np.uint64)).astype(np.int64)
        return (word * 64 + bit - i).astype(np.uint64) << np.uint64(self.width) | self._low_bits(i)

    def _end_of(self, high: np.ndarray) -> np.ndarray:
        """How many values have at most the given high parts."""
        word = np.searchsorted(self.zeros, high, "right") - 1
        bit = _select(~self.high[word], (high - self.zeros[word]).astype(np.uint64)).astype(np.int64)
        return word * 64 + bit - high

    def successor(self, wanted: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place from ``first`` on, before ``stop``, of the smallest value that is at least ``wanted``."""
        high = (wanted >> np.uint64(self.width)).astype(np.int64)
        low = np.maximum(first, np.where(high > 0, self._end_of(np.maximum(high - 1, 0)), 0))
        end = np.minimum(stop, self._end_of(high))
        rest = wanted & self.mask
        open_ = np.flatnonzero(end > low)
        while len(open_):
            middle = (low[open_] + end[open_]) >> 1
            smaller = self._low_bits(middle) < rest[open_]
            low[open_[smaller]] = middle[smaller] + 1
            end[open_[~smaller]] = middle[~smaller]
            open_ = open_[end[open_] > low[open_]]
        return low


class Level:
    """The n-grams of one order: for every context its next words in ascending order, each with a probability."""

    def __init__(self, context: np.ndarray, word: np.ndarray, contexts: int, words: int, log10: np.ndarray):
        self.words = np.uint64(words)
        self.following = EliasFano(context.astype(np.uint64) * self.words + word.astype(np.uint64))
        self.pointers = EliasFano(np.searchsorted(context, np.arange(contexts + 1)))
        self.codes = np.clip(np.rint(-log10 * CODES_PER_TEN), 0, 65_535).astype(np.uint16)

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The place of each word among the words of its context."""
        first, stop = (self.pointers[context + i].astype(np.int64) for i in (0, 1))
        return self.following.successor(context.astype(np.uint64) * self.words + word.astype(np.uint64), first, stop)


class Grams:
    """The distinct n-grams in a stream of numbered words, order by order, as ``(context, word)`` in ascending order.

    ``number[k]`` is the (k+1)-gram that ends at each place; ``context`` numbers the
    n-gram one shorter that it extends. Texts follow one another with an end between
    them, which is also what the first word of a text follows. Longer contexts don't
    reach into the text before: there ``number`` is -1.
    """

    def __init__(self, words: np.ndarray, vocabulary: int, order: int = ORDER):
        self.words, self.vocabulary = words.astype(np.int64), vocabulary
        self.number = [self.words]
        self.distinct = [np.arange(vocabulary)]
        ends = np.r_[True, words[:-1] == 0]  # a text begins here
        for _ in range(1, order):
            before = np.r_[0 if len(self.number) == 1 else -1, self.number[-1][:-1]]
            if len(self.number) > 1:
                before[ends] = -1
            known = before >= 0
            distinct, place = np.unique(before[known] * vocabulary + self.words[known], return_inverse=True)
            number = np.full(len(words), -1)
            number[known] = place
            self.number.append(number)
            self.distinct.append(distinct)

    def keys(self, hashes: np.ndarray) -> list[np.ndarray]:
        """A 64-bit key for every distinct n-gram, the same wherever it occurs."""
        keys = [hashes]
        for distinct in self.distinct[1:]:
            context, word = np.divmod(distinct, self.vocabulary)
            mixed = (keys[-1][context] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[word]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            keys.append(mixed ^ (mixed >> np.uint64(32)))
        return keys

    def levels(self, counts: list[np.ndarray], train_tokens: int, train_words: int) -> list[Level]:
        """The trie: of every order, counts smoothed with the probability in the shorter context."""
        chance = (counts[0] + 1.0) / (train_tokens + train_words + 1)
        found = [Level(np.zeros(self.vocabulary, np.int64), np.arange(self.vocabulary), 1, self.vocabulary, np.log10(chance))]
        for k in range(1, len(self.distinct)):
            context, word = np.divmod(self.distinct[k], self.vocabulary)
            shorter = np.zeros(len(context), np.int64)
            seen = self.number[k] >= 0
            shorter[self.number[k][seen]] = self.number[k - 1][seen]
            chance = (counts[k] + PRIOR * chance[shorter]) / (counts[k - 1][context] + PRIOR)
            found.append(Level(context, word, len(self.distinct[k - 1]), self.vocabulary, np.log10(chance)))
        return found


def word_scores(levels: list[Level], words: np.ndarray) -> np.ndarray:
    """The log10 probability of every word after the words before it, in the longest context that the trie has."""
    out = np.empty(len(words))
    for first in range(0, len(words), LOOKUPS):
        start = max(0, first - len(levels) + 1)
        part = words[start:first + LOOKUPS].astype(np.int64)
        begins = np.r_[start == 0, part[:-1] == 0]
        node = part  # single words have no context
        codes = levels[0].codes[node]
        for k, level in enumerate(levels[1:]):
            before = np.r_[0 if k == 0 and start == 0 else -1, node[:-1]]
            if k:
                before[begins] = -1
            known = np.flatnonzero(before >= 0)
            node = np.full(len(part), -1)
            node[known] = level.find(before[known], part[known])
            codes[known] = level.codes[node[known]]
        out[first:first + LOOKUPS] = codes[first - start:] / -CODES_PER_TEN
    return out


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)  # every text has at least its end


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Scores of all documents under a model of those that are not ``held_out``.

    Tokens are words between white space, A-Z lower-cased, and one end a text; a
    missing text is an empty one. ``score`` is the log10 probability of the text,
    ``base_score`` the same from single words with add-one smoothing. ``n_known`` tokens
    occur in training, which has ``train_tokens`` tokens in all. Repeated rows each count.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in blocks.text_blocks(batches, block_bytes=block_bytes):
            free_batches()
            numbers: dict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            numbers[END]
            parts = []
            for batch in table["text"].chunks:
                for text in batch:
                    tokens = (text.as_py() or "").encode().lower().split()
                    parts.append(np.fromiter(map(numbers.__getitem__, (*tokens, END)), np.uint32, len(tokens) + 1))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            rows = [{"doc_id": i, "held_out": h, "size": len(p)}
                    for i, h, p in zip(table["doc_id"].to_pylist(), table["held_out"].to_pylist(), parts)]
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([rows], coded_docs),
                pa.array([blocks.pack(np.concatenate(parts))], pa.binary()), pa.array([blocks.pack(hashes)], pa.binary())],
                ["block", "docs", "words", "hashes"])

    coded_docs = pa.list_(pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("size", pa.int64())]))
    coded = materialised(small_batches(docs).select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
                         .mapInArrow(code, CODED), "coded-blocks")
    sizes = coded.select(F.explode("docs").alias("d")).agg(F.sum("d.size"), F.sum(F.when(~F.col("d.held_out"), F.col("d.size"))))
    tokens, train_tokens = (int(n or 0) for n in sizes.first())
    shards = blocks.shard_count(tokens * (order - 1) * 2 // 3)

    def question(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, size = blocks.unpack(row["hashes"], np.uint64), [d["size"] for d in row["docs"]]
                grams = Grams(blocks.unpack(row["words"], np.uint32), len(hashes), order)
                learned = np.repeat([not d["held_out"] for d in row["docs"]], size)
                for k, keys in enumerate(grams.keys(hashes)):
                    seen = learned & (grams.number[k] >= 0)
                    counts = np.bincount(grams.number[k][seen], minlength=len(keys))
                    ascending = np.argsort(keys)
                    yield from blocks.asked_rows(row["block"], keys[ascending], counts[ascending], shards, k)

    answers = materialised(blocks.totals(
        coded.mapInArrow(question, blocks.ASKED), lambda keys, totals: [(0, int(np.count_nonzero(totals)))], order * shards),
        "gram-totals")
    train_words = blocks.summed_up(answers.where("kind = 0")).get(0, 0)

    def score(row: dict, found: dict[int, np.ndarray]) -> pa.Table:
        hashes, words = blocks.unpack(row["hashes"], np.uint64), blocks.unpack(row["words"], np.uint32)
        grams = Grams(words, len(hashes), order)
        counts = []
        for k, keys in enumerate(grams.keys(hashes)):
            own = np.empty(len(keys), np.uint64)
            own[np.argsort(keys)] = found.get(k, ())
            counts.append(own)
        levels = grams.levels(counts, train_tokens, train_words)
        del grams
        seen, size = counts[0][words], np.array([d["size"] for d in row["docs"]])
        base = np.log10((counts[0] + 1.0) / (train_tokens + train_words + 1))[words]
        return pa.table({
            "doc_id": pa.array([d["doc_id"] for d in row["docs"]], pa.int64()), "held_out": [d["held_out"] for d in row["docs"]],
            "n_tokens": size, "n_known": _sums((seen > 0).astype(np.int64), size),
            "train_tokens": np.full(len(size), train_tokens), "base_score": _sums(base, size),
            "score": _sums(word_scores(levels, words), size)})

    return blocks.with_totals(coded, answers, score, RESULT)
