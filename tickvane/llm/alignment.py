"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Each text is encoded twice, with byte-level BPE (A) and with SentencePiece (B). An
as-of merge of token starts finds, for every token, the other side's token that covers
its first byte. Both directions together are all overlapping pairs; where tokens of
both sides end at the same byte, a group of tokens is complete.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickvane.llm import blocks
from tickvane.llm.words import free_batches, materialised, small_batches

# How byte-level BPE splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that is aligned at once, about.
CHUNK_CHARS = 2_000_000
# White space longer than this is too deep for the fast encoder's splitting.
LONG_SPACE = 20_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CODED = ("block bigint, docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,"
         "groups_sha256:string,n_pairs:bigint>>, pairs binary, times binary, keys binary, counts binary")
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Side:
    """The tokens of several texts behind one another: ids, text number, first and last byte (exclusive)."""

    ids: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    stop: np.ndarray


@dataclass
class Alignment:
    """Tokens of both sides with their groups, and all overlapping pairs ``(link_a, link_b)`` by token number."""

    a: Side
    b: Side
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def covering(tokens: Side, others: Side) -> np.ndarray:
    """For every token the number of the other side's token that covers its first byte."""
    left = pd.DataFrame({"start": tokens.start, "doc": tokens.doc})
    right = pd.DataFrame({"start": others.start, "doc": others.doc, "token": np.arange(len(others.ids))})
    return pd.merge_asof(left, right, on="start", by="doc")["token"].to_numpy(np.int64)


def ended(stop: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many common ends lie before each token; tokens with equal numbers form a group."""
    if not len(stop):
        return stop
    common = others[np.searchsorted(others, stop)] == stop
    return np.cumsum(common) - common


class Aligner:
    """Both tokenizers, from the content of their files."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.byte_model = byte_model
        symbols, model = byte_symbols(), json.loads(byte_model)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary must be in the order of its merges")
        ranks = {bytes(map(symbols.__getitem__, piece)): i for piece, i in model["vocab"].items()
                 if all(c in symbols for c in piece)}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for piece, i in ranks.items():
            self.bytes_a[i] = piece
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]

    @cached_property
    def exact(self) -> Tokenizer:
        """A slower encoder of the same vocabulary that splits white space of any length."""
        tokenizer = Tokenizer.from_str(self.byte_model)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def byte_ids(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Tokens of both sides; a text has none if it is empty or B doesn't spell it exactly (A always does)."""
        docs, a, b = [], [], []
        used = [i for i, t in enumerate(texts) if t]
        for i, of_b in zip(used, self.pieces.encode([texts[i] for i in used], num_threads=1)):
            text = " " + texts[i]
            if b"".join(map(self.bytes_b.__getitem__, of_b)) == text.encode():
                docs.append(i)
                a.append(self.byte_ids(text))
                b.append(of_b)
        return self._side(docs, a, self.size_a), self._side(docs, b, self.size_b)

    @cached_property
    def size_a(self) -> np.ndarray:
        return np.array([len(p) for p in self.bytes_a])

    @cached_property
    def size_b(self) -> np.ndarray:
        return np.array([len(p) for p in self.bytes_b])

    @staticmethod
    def _side(docs: list[int], tokens: list[list[int]], sizes: np.ndarray) -> Side:
        ids = np.concatenate([np.zeros(0, np.int64), *(np.array(t, np.int64) for t in tokens)])
        stop = np.cumsum(sizes[ids])
        return Side(ids, np.repeat(np.array(docs, np.int64), [len(t) for t in tokens]), stop - sizes[ids], stop)

    def align(self, texts: list[str | None]) -> Alignment:
        a, b = self.encode(texts)
        of_a, of_b = covering(a, b), covering(b, a)
        new = a.start[of_b] != b.start  # pairs that start together are found from both sides
        return Alignment(a, b, ended(a.stop, b.stop), ended(b.stop, a.stop),
                         np.concatenate([np.arange(len(a.ids)), of_b[new]]),
                         np.concatenate([of_a, np.flatnonzero(new)]))

    @cached_property
    def written(self) -> np.ndarray:
        """Every id as decimal text with each separator behind it, in cells of one width."""
        n = max(len(self.bytes_a), len(self.bytes_b))
        return np.array([[f"{i}{sign}".encode() for i in range(n)] for sign in ",|;"])

    def group_digests(self, found: Alignment, n: int) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
        in_a, in_b = np.bincount(found.group_a), np.bincount(found.group_b)
        size = len(found.a.ids) + len(found.b.ids)
        cells = np.zeros(size, self.written.dtype)
        for side, group, before, sign in ((found.a, found.group_a, np.cumsum(in_b) - in_b, 1),
                                          (found.b, found.group_b, np.cumsum(in_a), 2)):
            last = np.diff(group, append=-1) != 0
            cells[np.arange(len(group)) + before[group]] = self.written[np.where(last, sign, 0), side.ids]
        tokens = np.bincount(found.a.doc, minlength=n) + np.bincount(found.b.doc, minlength=n)
        ends = np.cumsum(tokens)
        return [hashlib.sha256(cells[e - t:e].tobytes().translate(None, b"\0")[:-1]).hexdigest() if t else ""
                for e, t in zip(ends, tokens)]


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


def _models(byte_file: str, piece_file: str) -> tuple[str, bytes]:
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return a.read(), b.read()


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id`` and ``groups``: the smallest runs of A and B tokens that cover the same bytes, in order.

    Missing and empty texts, and texts that either tokenizer doesn't keep exactly, have no groups.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_models(byte_file, piece_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            for first, stop in _chunks(texts):
                found = aligner.align(texts[first:stop])
                groups: list[list[dict]] = [[] for _ in range(stop - first)]
                first_a = np.flatnonzero(np.diff(found.group_a, prepend=-1))
                first_b = np.flatnonzero(np.diff(found.group_b, prepend=-1))
                for at, of_a, of_b in zip(found.a.doc[first_a], np.split(found.a.ids, first_a)[1:], np.split(found.b.ids, first_b)[1:]):
                    groups[at].append({"a": of_a.tolist(), "b": of_b.tolist()})
                yield pa.RecordBatch.from_arrays([pa.array(ids[first:stop], pa.int64()), pa.array(groups, pa.list_(pa.struct([
                    ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])))], ["doc_id", "groups"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, groups array<struct<a:array<int>,b:array<int>>>")


def _pair_keys(pairs: np.ndarray) -> np.ndarray:
    """A key for each id pair: the pair itself in the lower half, below bits that spread it over all ranges."""
    spread = (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return spread << np.uint64(32) | pairs


def link_counts(docs: DataFrame, byte_file: str, piece_file: str, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """How every text aligns, and how common its links are in the whole corpus.

    Columns: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links
    (overlapping pairs of tokens), ``n_best`` (links whose pair of ids is the most common
    one of its B id, ties included), ``count_sum`` (the corpus-wide counts of all its
    links added up) and ``groups_sha256``. A text without tokens (missing, empty, or not
    kept exactly by a tokenizer) has zeros and an empty digest. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_models(byte_file, piece_file))
    width = np.uint64(sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for number, table in blocks.text_blocks(batches, block_bytes=block_bytes):
            free_batches()
            ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
            rows, pairs, times = [], [], []
            for first, stop in _chunks(texts):
                found, n = aligner.align(texts[first:stop]), stop - first
                doc = found.a.doc[found.link_a].astype(np.uint64)
                pair = found.a.ids[found.link_a].astype(np.uint64) * width + found.b.ids[found.link_b].astype(np.uint64)
                own, often = np.unique(doc << np.uint64(32) | pair, return_counts=True)
                ends_group = np.diff(found.group_a, append=-1) != 0
                counts = [np.bincount(c, minlength=n).tolist() for c in (
                    found.a.doc, found.b.doc, found.a.doc[ends_group], doc.astype(np.int64), (own >> np.uint64(32)).astype(np.int64))]
                rows += [{"doc_id": i, **dict(zip(COUNTS, c)), "groups_sha256": sha, "n_pairs": c[4]}
                         for i, sha, *c in zip(ids[first:stop], aligner.group_digests(found, n), *counts)]
                pairs.append(own & np.uint64(0xFFFFFFFF))
                times.append(often)
            keys, place = np.unique(_pair_keys(np.concatenate(pairs)), return_inverse=True)
            times = np.concatenate(times)
            yield pa.RecordBatch.from_pylist([{
                "block": number, "docs": rows, "pairs": blocks.pack(place.astype(np.uint32)), "times": blocks.pack(times.astype(np.uint32)),
                "keys": blocks.pack(keys), "counts": blocks.pack(np.bincount(place, times, len(keys)).astype(np.uint32))}], coded_schema)

    coded_schema = pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.struct([
        ("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string()), ("n_pairs", pa.int64())]))),
        *((c, pa.binary()) for c in ("pairs", "times", "keys", "counts"))])
    coded = materialised(small_batches(docs).select("doc_id", "text").mapInArrow(code, CODED), "aligned-blocks")
    shards = blocks.shard_count((coded.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 5)  # a key takes 5 bytes or more

    def question(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                yield from blocks.asked_rows(block, blocks.unpack(keys, np.uint64), blocks.unpack(counts, np.uint32), shards)

    def most_of_each(keys: np.ndarray, totals: np.ndarray) -> list[tuple[int, int]]:
        """The greatest count of a pair with each B id."""
        most = np.zeros(int(width), np.uint64)
        np.maximum.at(most, (keys & np.uint64(0xFFFFFFFF)) % width, totals)
        return [(int(b), int(most[b])) for b in np.flatnonzero(most)]

    answers = materialised(blocks.totals(coded.select("block", "keys", "counts").mapInArrow(question, blocks.ASKED), most_of_each, shards),
                           "link-totals")
    most = np.zeros(int(width), np.uint64)
    for b, count in blocks.summed_up(answers, F.max).items():  # at most one entry per B id
        most[b] = count

    def score(row: dict, found: dict[int, np.ndarray]) -> pa.Table:
        totals = found.get(0, np.zeros(0, np.uint64))
        pairs, times = blocks.unpack(row["pairs"], np.uint32), blocks.unpack(row["times"], np.uint32).astype(np.int64)
        best = totals == most[(blocks.unpack(row["keys"], np.uint64) & np.uint64(0xFFFFFFFF)) % width]
        ends = np.cumsum([0, *(d["n_pairs"] for d in row["docs"])])
        sums = [np.r_[0, np.cumsum(times * per_pair[pairs].astype(np.int64))] for per_pair in (best, totals)]
        n_best, count_sum = (s[ends[1:]] - s[ends[:-1]] for s in sums)
        docs = pa.Table.from_pylist(row["docs"], pa.schema(list(coded_schema.field("docs").type.value_type)))
        return pa.table({**{c: docs[c] for c in ("doc_id", *COUNTS)}, "n_best": n_best, "count_sum": count_sum,
                         "groups_sha256": docs["groups_sha256"]})

    return blocks.with_totals(coded.drop("counts"), answers, score, RESULT)
