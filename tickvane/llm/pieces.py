"""SentencePiece encoding and decoding with a suffix array.

Encoding a batch looks up all pieces at once: the batch's new words are
concatenated and their suffixes sorted, every piece of the vocabulary is found by
binary search as a range of suffixes, and the resulting edges (a piece from one
text position to another) are relaxed in order of position. Ids equal those of
the model's own merge rules, because an edge only extends a path whose last piece
it can stand next to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.llm.words import free_batches, small_batches

SPACE = "▁"  # stands for a space inside pieces
START = -1
# Texts are read in groups of this many characters, and new words indexed in groups of a fifth of that.
GROUP_CHARS = 500_000
INDEX_CHARS = 100_000
# Words and piece pairs that a Python worker remembers.
CACHED_WORDS = 100_000
PAIR_SLOTS = 1 << 20


class Pieces:
    """A merge vocabulary with byte fallback, read from a SentencePiece model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        if len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model must have byte pieces, and no piece may reach over a space")
        self.halves = {p: halves for p in self.ids if (halves := self._last_merge(p)) is not None}
        self.spelling = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.spelling |= {i: bytes([b]) for b, i in self.bytes.items()}

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k not in ("words", "older", "pairs", "names", "searched", "alphabet", "steady")}

    @cached_property
    def words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def older(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of pieces looked at lately, each in the slot of its hash, and whether they can be neighbours."""
        return np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, bool)

    @cached_property
    def names(self) -> dict[int, str]:
        return {i: p for p, i in self.ids.items()}

    @cached_property
    def searched(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in order, what follows all texts that begin with each, their ids and lengths."""
        ordered = sorted(self.ids)
        return (np.array(ordered), np.array([p + "\U0010ffff" for p in ordered]), np.array([self.ids[p] for p in ordered], np.int32),
                np.array([len(p) for p in ordered], np.int32))

    @cached_property
    def alphabet(self) -> np.ndarray:
        return np.array(sorted(ord(p) for p in self.ids if len(p) == 1), np.uint32)

    def merges(self, text: str) -> Iterator[list[str]]:
        """The parts of a short text after each merge: always the two neighbours that make the best piece."""
        parts = list(text)
        while True:
            yield parts
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or max(scores) == -np.inf:
                return
            i = scores.index(max(scores))
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts a piece is merged from; itself twice for a character, None if merging does not lead to it."""
        *before, parts = self.merges(piece)
        if parts != [piece]:
            return None
        return tuple(before[-1]) if before else (piece, piece)

    @cached_property
    def steady(self) -> set[str]:
        """Pieces whose merges each make a worse piece than its parts, so that merges come in order of score."""
        found: set[str] = set()
        for piece in sorted(self.halves, key=len):
            halves = self.halves[piece]
            if halves[0] == piece or all(h in found and (len(h) == 1 or self.scores[h] > self.scores[piece]) for h in halves):
                found.add(piece)
        return found

    def neighbours(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces leaves just these two.

        Takes back the merges next to the boundary, latest first: a piece across
        the boundary would have been made if it is better than the merge taken back.
        """
        b = self.names[right]
        if left == START:
            return b in self.halves
        a = self.names[left]
        if a not in self.halves or b not in self.halves:
            return False
        if a not in self.steady or b not in self.steady:
            *_, parts = self.merges(a + b)
            return parts == [a, b]
        undone, on_right = -np.inf, True
        while True:
            across = self.scores.get(a + b)
            if across is not None and (across > undone or (across == undone and on_right)):
                return False
            if len(a) == len(b) == 1:
                return True
            on_right = len(a) == 1 or (len(b) > 1 and self.scores[b] <= self.scores[a])
            undone = self.scores[b if on_right else a]
            if on_right:
                b = self.halves[b][0]
            else:
                a = self.halves[a][1]

    def fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``neighbours`` of many pairs."""
        keys = (left + 1) << 32 | right
        slots = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % PAIR_SLOTS
        held, fits = self.pairs
        out = fits[slots]
        new = np.flatnonzero(held[slots] != keys)
        if len(new):
            found, where = np.unique(keys[new], return_inverse=True)
            known = np.array([self.neighbours((k >> 32) - 1, k & 0xFFFFFFFF) for k in found.tolist()])
            out[new] = known[where]
            held[slots[new]], fits[slots[new]] = keys[new], out[new]
        return out

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every piece: where it starts, where it ends, and its id."""
        pieces, after, ids, lengths = self.searched
        reach = int(lengths.max())
        padded = np.r_[codes, np.zeros(reach, np.uint32)]
        # Rank suffixes by as many characters as fit a number, then by twice as many, up to the longest piece.
        letters, rank = np.unique(codes, return_inverse=True)
        width = 62 // len(letters).bit_length()
        rank = np.r_[rank + 1, np.zeros(width, np.int64)]
        key = np.zeros(len(codes), np.int64)
        for i in range(width):
            key = key * (len(letters) + 1) + rank[i:i + len(codes)]
        order = np.argsort(key)
        while width < reach:
            rank = np.empty(len(codes), np.int64)
            rank[order] = np.cumsum(np.r_[1, key[order][1:] != key[order][:-1]])
            key = rank * (len(codes) + 1) + np.r_[rank[width:], np.zeros(min(width, len(codes)), np.int64)]
            order = np.argsort(key)
            width *= 2
        heads = np.lib.stride_tricks.sliding_window_view(padded, reach + 1)[order]
        heads = np.ascontiguousarray(heads).view(f"<U{reach + 1}").ravel()
        low = np.searchsorted(heads, pieces)
        high = np.searchsorted(heads, after)
        counts = high - low
        firsts = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts)
        starts = order[firsts + np.arange(len(firsts))]
        ends = starts + np.repeat(lengths, counts)
        return starts, ends, np.repeat(ids, counts)

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        text = "\0".join(words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        place = np.arange(len(codes) + 1)
        # Merges never reach over a character without a piece, so what follows one starts anew.
        fresh = np.r_[True, ~np.isin(codes, self.alphabet)]
        begin = np.maximum.accumulate(np.where(fresh, place, 0))
        last, back = np.full(len(place), START), place.copy()
        starts, ends, pieces = self.edges(codes)
        # Relax by distance from the beginning: all words move on together, one position at a time.
        distance = ends - begin[starts]
        order = np.argsort(distance)
        bounds = np.cumsum(np.bincount(distance)).tolist()
        for low, high in zip(bounds, bounds[1:]):
            now = order[low:high]
            now = now[self.fitting(last[starts[now]], pieces[now])]
            last[ends[now]], back[ends[now]] = pieces[now], starts[now]
        used = np.zeros(len(place), bool)
        at = np.flatnonzero(np.r_[fresh[1:], False])
        while len(at := at[back[at] != at]):
            used[at] = True
            at = back[at]
        lone = np.flatnonzero(fresh[1:] & (codes > 0)) + 1  # characters without a piece
        last[lone] = -1 - codes[lone - 1].astype(np.int64)
        used[lone] = True
        where = np.flatnonzero(used)
        found = last[where].astype(np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.searchsorted(where, np.cumsum(lengths + 1) - 1, side="right")
        strange = set(np.searchsorted(stops, np.flatnonzero(found < 0), side="right").tolist())
        ids, low = found.tobytes(), 0
        for i, (word, high) in enumerate(zip(words, stops.tolist())):
            if i in strange or word == "\0":
                self.words[word] = np.array(self._with_bytes(found[low:high].tolist() or [-1]), np.int32).tobytes()
            else:
                self.words[word] = ids[4 * low:4 * high]
            low = high

    def _with_bytes(self, ids: list[int]) -> list[int]:
        """Ids with each character that has no piece spelled out in bytes."""
        out = []
        for i in ids:
            out += [i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode("utf-8", "replace")]
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty or missing one."""
        split = [re.findall(f"{SPACE}*[^{SPACE}\n\0]+|{SPACE}+|[\n\0]", SPACE + t.replace(" ", SPACE)) if t else []
                 for t in texts]
        if len(self.words) >= CACHED_WORDS:  # words in use move on, the rest is forgotten in time
            self.older, self.words = self.words, {}
        new, size = [], 0
        for word in set(chain.from_iterable(split)).difference(self.words):
            known = self.older.get(word)
            if known is not None:
                self.words[word] = known
                continue
            new.append(word)
            size += len(word) + 1
            if size >= INDEX_CHARS:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids) -> str:
        """The text of piece ids."""
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def load_pieces(spark: SparkSession, model_file: str) -> Broadcast:
    """The vocabulary of a model file (a few MB at most) for use by the column functions."""
    return spark.sparkContext.broadcast(Pieces(model_file))


def _encoded(texts: pd.Series, pieces: Pieces) -> Iterator[np.ndarray]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield from pieces.encode(group)
            group, size = [], 0
    yield from pieces.encode(group)


def encode(text: Column, pieces: Broadcast) -> Column:
    """Piece ids of a text column. Whole texts are encoded; a missing text has no ids."""
    run = F.pandas_udf(lambda texts: pd.Series(list(_encoded(texts, pieces.value)), dtype=object), "array<int>")
    return run(text)


def decode(ids: Column, pieces: Broadcast) -> Column:
    """The text of a column of piece ids. Encoding and decoding restores every text, except that
    the character that stands for spaces inside pieces comes back as a space."""

    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([pieces.value.decode(row.tolist()) for row in rows], dtype=object)

    return run(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``restored`` (decoding gives the text back) of every document.

    Ids leave the worker in small batches, so memory does not grow with a batch of texts.
    """
    pieces = load_pieces(docs.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            free_batches()
            first = last = size = 0
            for length in pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist():
                last, size = last + 1, size + length
                if size >= GROUP_CHARS or last == batch.num_rows:
                    part = batch.slice(first, last - first)
                    first, size = last, 0
                    texts = part["text"].to_pylist()
                    ids = pieces.value.encode(texts)
                    restored = [pieces.value.decode(row.tolist()) == (text or "") for row, text in zip(ids, texts)]
                    counts = np.array([len(row) for row in ids])
                    listed = pa.ListArray.from_arrays(np.r_[0, counts.cumsum()].astype(np.int32), np.concatenate(ids))
                    yield pa.RecordBatch.from_arrays([part["doc_id"], listed, pa.array(counts, pa.int64()), pa.array(restored)],
                                                     ["doc_id", "token_ids", "n_tokens", "restored"])

    return small_batches(docs).select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, token_ids array<int>, n_tokens bigint, restored boolean")
