"""A trie of conversation beginnings: which turns conversations share, and what processing them once would save.

Each distinct beginning is a node. Its key is a sum of hashes of position, role and
text, so it follows from running sums and no conversation has to fit one task.

Totals over whole subtrees come from centroid decomposition. First every tree is cut
into the largest subtrees of bounded size. A task splits such a component at its
centroid, the node with over half of the component in its subtree and no child like
it; adds the total below to all nodes from the centroid up to the component's top;
and goes on with the parts, which have half the size at most. The totals of whole
components are then added along the paths from their tops to the roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm.words import materialised

# Nodes of a component, at most.
COMPONENT_NODES = 50_000
# Turns of one conversation that a running sum takes together.
BLOCK_TURNS = 100_000
# Stands for a missing conversation id while the trie is built.
NO_ID = -(2**63)
ROOT = 0
TOTALS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per distinct beginning, by its key ``node``. ``ends``: the ``node`` each conversation ends at."""

    nodes: DataFrame
    ends: DataFrame


def running_sums(rows: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """``rows`` with columns replaced by their running sums within each ``conv``.

    Blocks of a conversation, numbered in order by ``block``, are summed apart and
    then moved up by what comes before them.
    """
    within = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*[F.sum(c).alias(f"{c}_before") for c in columns])
    blocks = blocks.select("conv", "block", *[F.coalesce(F.sum(f"{c}_before").over(before), F.lit(0)).alias(f"{c}_before")
                                              for c in columns])
    summed = rows.select(*[F.sum(c).over(within).alias(c) if c in columns else c for c in rows.columns])
    return summed.join(blocks, ["conv", "block"]).select(
        *[(F.col(c) + F.col(f"{c}_before")).alias(c) if c in columns else c for c in rows.columns])


def beginnings(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Every turn as the end of a beginning: ``conv``, ``depth``, ``node``, its ``parent`` and the last turn's ``tokens``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv"), "turn", F.xxhash64(role, text).alias("one"),
                        F.xxhash64(F.lit(1), role, text).alias("two"),
                        F.coalesce(F.length("text") if tokens is None else tokens, F.lit(0)).cast("bigint").alias("tokens"))
    order = [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")]
    placed = materialised(said.repartitionByRange("conv", *order).withColumn("block", F.spark_partition_id()), "turns")
    numbered = running_sums(placed.withColumn("depth", F.lit(1).cast("bigint")), order, ["depth"])

    def part(column: str) -> Column:  # 45 bits
        return F.shiftrightunsigned(F.xxhash64("depth", column), 19).cast("decimal(14,0)")

    own = (part("one") * F.lit(2**45).cast("decimal(14,0)") + part("two")).cast("decimal(38,0)")
    summed = running_sums(numbered.select("conv", "block", "depth", "tokens", own.alias("own"), own.alias("node")),
                          [F.col("depth")], ["node"])
    key = "decimal(38,0)"
    return materialised(summed.select("conv", "depth", F.col("node").cast(key).alias("node"),
                                      (F.col("node") - F.col("own")).cast(key).alias("parent"), "tokens"), "beginnings")


def subtree_totals(parent: list[int], size: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """The sum of ``values`` over every node's subtree, by centroid decomposition of one tree.

    Parents stand before their children, the top (parent -1) first. ``size`` counts
    the nodes of each subtree.
    """
    size = list(size)
    totals = [[0] * len(values[0]) for _ in parent]
    components = [list(range(len(parent)))]
    while components:
        nodes = components.pop()
        top = nodes[0]
        path = [v for v in nodes if 2 * size[v] > size[top]]  # from the top down to the centroid
        centroid = path[-1]
        parts: dict[int, list[int]] = {}
        part_of = {centroid: centroid}
        for v in nodes:
            if v != centroid:
                part_of[v] = v if parent[v] == centroid else part_of.get(parent[v], top)
                parts.setdefault(part_of[v], []).append(v)
        rest = parts.pop(top, []) if centroid != top else []
        below = [sum(column) for column in zip(values[centroid], *(values[v] for part in parts.values() for v in part))]
        for v in path:
            totals[v] = [a + b for a, b in zip(totals[v], below)]
            size[v] -= size[centroid] if v != centroid else 0
        components += [part for part in (rest, *parts.values()) if part]
    return totals


def _component_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``subtree_totals`` of components that arrive one after another, by depth."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for _, component in groupby(rows(), key=lambda r: r[0]):
        _, nodes, parents, sizes, *values = zip(*component)
        place = {node: i for i, node in enumerate(nodes)}
        found = subtree_totals([place.get(p, -1) for p in parents], sizes, list(zip(*values)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), *(pa.array(c, pa.int64()) for c in zip(*found))], ["node", *TOTALS])


def rolled_up(rows: DataFrame, nodes: DataFrame, component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """``node`` with the columns ``TOTALS`` of ``nodes`` summed over its subtree.

    Each node belongs to the smallest conversation that passes it, so a conversation
    owns the last part of its path, and subtree sizes follow from lengths alone.
    """
    owners = nodes.groupBy("conv").agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
    paths = rows.select("conv", "depth", "node").join(owners, "conv")  # copies own nothing
    below = F.col("last") - F.greatest("first", "depth") + 1
    sizes = materialised(paths.groupBy("node").agg(F.sum(below).alias("size")), "subtree-sizes")
    light = sizes.where(F.col("size") <= component_nodes)
    tops = paths.join(light, "node").groupBy("conv").agg(F.min(F.struct("depth", "node")).alias("top"))
    inside = nodes.join(light, "node").join(tops, "conv")
    parts = inside.select(F.col("top.node").cast("string").alias("top"), F.col("node").cast("string").alias("node"),
                          F.col("parent").cast("string").alias("parent"), "size", *TOTALS, "depth")
    parts = parts.repartition("top").sortWithinPartitions("top", "depth").drop("depth")
    done = materialised(parts.mapInArrow(_component_totals, "node string, n_leaves bigint, saved_tokens bigint")
                        .withColumn("node", F.col("node").cast("decimal(38,0)")), "component-totals")

    heavy = sizes.where(F.col("size") > component_nodes).select("node")
    own = nodes.join(heavy, "node").select("conv", "depth", *TOTALS)
    whole = (nodes.join(tops.select(F.col("top.node").alias("node")).distinct(), "node").select("conv", "depth", "node")
             .join(done, "node").select("conv", "depth", *TOTALS))
    path = paths.join(heavy, "node").select("conv", "depth", "node")
    upwards = path.join(own.union(whole), ["conv", "depth"], "full").select(
        "conv", "depth", "node", *[F.coalesce(c, F.lit(0)).alias(c) for c in TOTALS],
        (-F.floor(F.col("depth") / BLOCK_TURNS)).alias("block"))
    above = (running_sums(upwards, [F.col("depth").desc()], list(TOTALS)).where("node IS NOT NULL")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS]))
    return done.union(above)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None,
                component_nodes: int = COMPONENT_NODES) -> PrefixTrie:
    """The trie of all distinct conversation beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are in order of
    ``turn``, missing ones first, equal ones in an order that depends on what they say.
    A missing role or text is an empty one. Turns without ``conv_id`` form one
    conversation, which counts as the smallest. ``conversations`` may name more ids, of
    conversations without turns. ``tokens`` measures a turn, by default in characters.

    Columns of ``nodes``: ``conv_id`` (the smallest conversation that begins so) and
    ``depth``, which together name a node; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of the whole subtree, the latter being what all
    conversations but one repeat. Without conversations there is no node.
    """
    rows = beginnings(turns, tokens)
    ends = rows.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv", "end.node")
    if conversations is not None:
        others = conversations.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv")).distinct()
        ends = ends.union(others.join(ends, "conv", "left_anti").select("conv", F.lit(ROOT).cast("decimal(38,0)")))
    ends = materialised(ends, "conversation-ends")
    n_convs, smallest = ends.agg(F.count("*"), F.min("conv")).first()
    found = rows.groupBy("node", "parent", "depth").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv"),
                                                       F.max("tokens").alias("tokens"))
    found = materialised(found, "nodes")
    children = found.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = materialised(found.join(children, "node", "left").select(
        "node", "parent", "depth", "conv", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")), "counted-nodes")
    totals = materialised(rolled_up(rows, nodes, component_nodes), "totals")
    whole = nodes.drop(*TOTALS).join(totals, "node")
    above = found.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    named = whole.where("depth > 1").join(above, "parent").unionByName(
        whole.where("depth = 1").withColumn("parent_conv", F.lit(smallest).cast("bigint")))
    root = whole.where("depth = 1").agg(F.count("*").alias("n_children"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS])
    root = root.where(F.lit(n_convs > 0)).select(
        F.lit(ROOT).cast("decimal(38,0)").alias("node"), F.lit(smallest).cast("bigint").alias("conv"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv"), F.lit(n_convs).cast("bigint").alias("n_convs"), "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")

    def public(column: str) -> Column:
        return F.nullif(F.col(column), F.lit(NO_ID))

    nodes = named.select(*root.columns).union(root).select(
        "node", public("conv").alias("conv_id"), "depth", public("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", *TOTALS)
    return PrefixTrie(nodes, ends.select(public("conv").alias("conv_id"), "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node``, the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    The ids stream through the digest in order, so any number of copies fits a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for node, ids in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[0]):
                if node != last:
                    if last is not None:
                        nodes.append(last)
                        digests.append(digest.hexdigest())
                    last, digest, sign = node, hashlib.sha256(), ""
                digest.update((sign + ",".join(str(i) for _, i in ids)).encode())
                sign = ","
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = (ends.select(F.col("node").cast("string").alias("node"), "conv_id").repartition("node")
               .sortWithinPartitions("node", "conv_id"))
    return ordered.mapInArrow(run, "node string, ends_sha256 string").withColumn("node", F.col("node").cast("decimal(38,0)"))
