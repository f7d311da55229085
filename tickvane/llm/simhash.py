"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Each text gets a 64-bit fingerprint from its word shingles; fingerprints that
differ in few bits belong to near copies. Candidates come from an index over the
two halves of the fingerprint: two fingerprints at most three bits apart have a
half in which they differ by at most one bit, so looking up every half value and
its one-bit neighbours finds every pair. Whole distances are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.words import free_batches, materialised, set_apart, small_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    Words are white-space separated with A-Z lower-cased; repeated shingles count
    each time. A text shorter than one shingle is one shingle; an empty or
    missing text has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(shingle_words, len(tokens))
    n = len(tokens) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        stop = min(n, start + 65536)
        grams = map(b" ".join, zip(*(tokens[start + i:stop + i] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), ">u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a BIGINT with the same 64 bits."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        free_batches()
        out = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(out.view(np.int64))

    return prints(text)


def index_rows(prints: DataFrame) -> DataFrame:
    """Index entries and probes of distinct fingerprints: ``(bucket, fingerprint, own)``.

    A fingerprint is stored (``own``) under each of its halves, and looks in the
    buckets that its half reaches by setting one more bit. Of two halves one bit
    apart exactly one has the bit clear, so each such pair meets once per half.
    """
    buckets, stored = [], []
    for half in range(2):
        value = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit(HALF)) + F.lit(half << 32)
        stored.append(value)
        buckets += [value, *(F.when(value.bitwiseAND(F.lit(1 << b)) == 0, value + F.lit(1 << b)) for b in range(32))]
    return (prints.select("fingerprint", F.explode(F.array(*buckets)).alias("bucket")).where("bucket IS NOT NULL")
            .select("bucket", "fingerprint", F.col("bucket").isin(*stored).alias("own")))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints reachable from one another, without listing every pair."""
    left = prints
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield one, found


def bucket_links(buckets: np.ndarray, prints: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Verified links within whole buckets, given in bucket order."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, len(buckets)])
    live = (sizes > 1) & np.logical_or.reduceat(own, starts)
    a, b = [], []
    pairs = starts[live & (sizes == 2)]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    a.append(prints[pairs])
    b.append(prints[pairs + 1])
    for start, size in zip(starts[live & (sizes > 2)], sizes[live & (sizes > 2)]):
        for one, found in spanning_links(prints[start:start + size], max_bits):
            a.append(np.full(len(found), one))
            b.append(found)
    return a, b


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect every two fingerprints reachable in steps of at most ``max_bits`` bits.

    Buckets are read in order, one at a time, so memory holds one bucket's
    distinct fingerprints (8 bytes each). Up to three bits are supported.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the two-part index finds distances of up to 3 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def emit(parts):
            cols = [np.concatenate(c) for c in zip(*parts)]
            cols[1] = cols[1].view(np.uint64)  # the sign bit is a bit like any other
            a, b = bucket_links(*cols, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a).view(np.int64)),
                                               pa.array(np.concatenate(b).view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cols = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            last = np.searchsorted(cols[0], cols[0][-1])
            if last or (held and held[-1][0][-1] != cols[0][0]):  # an earlier bucket is complete
                yield emit([*held, tuple(c[:last] for c in cols)])
                held = []
            held.append(tuple(c[last:] for c in cols))
        if held:
            yield emit(held)

    return (index_rows(prints).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a bigint, b bigint"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, root)``.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then every node's smaller neighbours are.
    Each round is a few keyed aggregates and joins, and is written out.
    """
    now = materialised(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    sign = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(root, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(root).distinct())
        now = materialised(small, "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == sign:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = seen


def linked_prints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` fingerprints, each with a ``root`` that all fingerprints of its component share."""
    roots = components(links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return linked.select(*distinct.columns, F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``max_bits`` bits apart; a document without near copies is its own
    component. Equal texts, empty and missing ones included, always share one.
    Rows without a ``doc_id`` belong to their component but never name it.
    """
    own = materialised(small_batches(docs).select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                       "fingerprints")
    distinct = materialised(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = linked_prints(distinct, max_bits)
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(named, "root").select("fingerprint", "component_id")
    return own.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate component: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last. Of rows with the same id a hash of the text
    decides, and of rows with the same text too, the smallest by all columns stays.
    """
    docs, together = set_apart(docs, "doc_id", "text")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    text_hash = F.xxhash64("text").alias("text_hash")
    own = materialised(small_batches(docs).select("doc_id", text_hash, fingerprint_column(F.col("text"), shingle_words)
                                                  .alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = materialised(own.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    kept = linked_prints(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"), F.lit(True).alias("kept"))
    rows = own.groupBy("doc_id", "text_hash").agg(F.count("*").alias("times"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left")
    # All rows but the kept ones that occur once
    marked = materialised(rows.where("kept IS NULL OR times > 1").select(
        F.col("doc_id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), F.col("kept").isNotNull().alias("repeated")),
        "near-copies")
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("text") == F.col("marked_hash"))
    once = docs.join(marked, same, "left_anti")
    repeated = marked.where("repeated")
    if repeated.isEmpty():
        return together(once)
    least = docs.join(repeated, same).groupBy("marked_id", "marked_hash").agg(F.min(F.struct(*columns)).alias("row"))
    return together(once.union(least.select("row.*")))
