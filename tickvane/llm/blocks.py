"""Corpus-wide totals for things counted in blocks of documents.

Some scores of a document need counts over the whole corpus of everything in it,
such as its word pairs. One row for each thing in each document would be many times
the corpus, and the table of all counts has no size bound that allows a broadcast.
So documents are read in blocks of bounded text; a block names each thing once, as a
64-bit key with its own count, and gets the total of each back, in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text of a block, about; one longer text is a block of its own.
BLOCK_BYTES = 24_000_000
# Keys that one task adds up, about.
SHARD_KEYS = 6_000_000
ASKED = "kind int, shard int, block bigint, keys binary, counts binary"
TOTALS = "kind int, shard int, block bigint, totals binary, summary array<struct<part:bigint,value:bigint>>"


def pack(values: np.ndarray) -> bytes:
    """An integer array in few bytes: the bytes of each place together, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(data[8:], n * width, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, n).T.copy().view(dtype).reshape(n)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Table]]:
    """The rows of a task in numbered blocks of about ``block_bytes`` of text."""
    number = TaskContext.get().partitionId() << 32
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            stop = min(batch.num_rows, int(np.searchsorted(ends, before + block_bytes - size)) + 1)
            held.append(batch.slice(first, stop - first))
            size += int(ends[stop - 1] - before)
            first = stop
            if size >= block_bytes:
                yield number, pa.Table.from_batches(held)
                number, held, size = number + 1, [], 0
    if held:
        yield number, pa.Table.from_batches(held)


def shard_count(keys: int) -> int:
    return 1 + keys // SHARD_KEYS


def asked_rows(block: int, keys: np.ndarray, counts: np.ndarray, shards: int, kind: int = 0) -> Iterator[pa.RecordBatch]:
    """A block's question: its distinct keys of a kind in ascending order with their counts, cut into ranges."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield pa.RecordBatch.from_arrays([
                pa.array([kind], pa.int32()), pa.array([s], pa.int32()), pa.array([block], pa.int64()),
                pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0)))], pa.binary()),
                pa.array([pack(counts[a:b].astype(np.uint32))], pa.binary())], ["kind", "shard", "block", "keys", "counts"])


def totals(asked: DataFrame, summarise: Callable[[np.ndarray, np.ndarray], list[tuple[int, int]]], ranges: int) -> DataFrame:
    """The total of every key for each block that asked.

    There are as many tasks as ``ranges`` of keys, whatever the session's number of
    partitions. A frequent key fills no range: each block names it once. ``summarise``
    gives ``(part, value)`` pairs from the distinct keys and totals of a range; they
    stand in the range's first row.
    """

    def add_up(rows: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([unpack(c, np.uint32) for c in rows["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        summed = np.bincount(place, counts, len(distinct)).astype(np.uint64)
        ends = np.cumsum([len(p) for p in parts])[:-1]
        summary = [{"part": int(p), "value": int(v)} for p, v in summarise(distinct, summed)]
        return pa.table({
            "kind": rows["kind"], "shard": rows["shard"], "block": rows["block"],
            "totals": pa.array([pack(t) for t in np.split(summed[place], ends)], pa.binary()),
            "summary": pa.array([summary] + [None] * (len(parts) - 1),
                                pa.list_(pa.struct([("part", pa.int64()), ("value", pa.int64())])))})

    return asked.repartition(ranges, "kind", "shard").groupBy("kind", "shard").applyInArrow(add_up, TOTALS)


def summed_up(answers: DataFrame, how: Callable = F.sum) -> dict[int, int]:
    """The summaries of all ranges put together, one value a part."""
    parts = answers.select(F.explode("summary").alias("s")).groupBy("s.part").agg(how("s.value").alias("value"))
    return {r.part: int(r.value) for r in parts.collect()}


def with_totals(coded: DataFrame, answers: DataFrame, score: Callable[[dict, dict[int, np.ndarray]], pa.Table],
                schema: str) -> DataFrame:
    """``score`` of every block: it gets the block's row of ``coded`` and the totals of each kind, in ascending order of keys.

    There are as many tasks as blocks.
    """

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        totals: dict[int, list[np.ndarray]] = {}
        for part in sorted(found.to_pylist(), key=lambda r: (r["kind"], r["shard"])):
            totals.setdefault(part["kind"], []).append(unpack(part["totals"], np.uint64))
        return score(rows.to_pylist()[0], {kind: np.concatenate(parts) for kind, parts in totals.items()})

    tasks = max(1, coded.count())
    own, answered = (df.repartition(tasks, "block").groupBy("block") for df in (coded, answers.select("kind", "shard", "block", "totals")))
    return own.cogroup(answered).applyInArrow(run, schema)
