"""The conversation trie against nodes kept in a plain dictionary. All turns are made up for the test."""

import hashlib
import random

import pytest

from tickvane.llm import jobs, prefix_trie

TURN = "conv_id bigint, turn bigint, role string, text string, node string"


def plain_nodes(turns, others=()):
    """All beginnings with their members, by repeated slicing."""
    said = {c: [] for c in others}
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[1] is not None, r[1])):
        said.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in said.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    smallest = {path: min(c, key=lambda x: (x is not None, x)) for path, c in members.items()}
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(said[c]) == len(path) and c is not None)
        out.add((smallest[path], len(path), smallest[path[:-1]] if path else None, len(convs),
                 sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p for q in members if q) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up(seed, convs=60):
    rng = random.Random(seed)
    turns = []
    for conv in range(convs):
        for turn in range(rng.choice([0, 1, 2, 3, 6, 12])):
            turns.append((conv * 7 % 101, turn, rng.choice(["user", None]) if turn % 2 else "system",
                          rng.choice(["a", "bb", "ccc", None, "é🙂"]) if turn else rng.choice(["hello", "hello", "hi"]), "own"))
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("component_nodes", [1, 7, 50_000])
def test_nodes_equal_plain_slicing(spark, monkeypatch, component_nodes):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 4)
    monkeypatch.setattr(prefix_trie.prefix_trie, "__defaults__", (None, None, component_nodes))
    turns = made_up(component_nodes)
    turns += [(500, t, "user", "same", None) for t in range(40)] + [(501, t, "user", "same", None) for t in range(35)]
    others = [500, 900, 901]  # the last two have no turns
    got = jobs.shared_beginnings(spark.createDataFrame(turns, TURN), spark.createDataFrame([(o,) for o in others], "conv_id bigint"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_nodes(turns, others)


def test_missing_ids_and_turns(spark):
    turns = [(None, 0, "user", "x", None), (None, 1, "user", "y", None), (3, None, "user", "x", None), (3, 5, None, None, None)]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURN)).nodes
    got = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.saved_tokens) for r in nodes.collect()}
    assert got == {row[:4] + (row[6],) for row in plain_nodes(turns)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], TURN)
    assert prefix_trie.prefix_trie(none).nodes.count() == 0
    only_root = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id bigint")).nodes.collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only_root] == [(4, 0, 1, 1)]


def test_a_long_chain_and_a_wide_tree_roll_up():
    n = 3_000
    sizes = list(range(n, 0, -1))
    chain = prefix_trie.subtree_totals([-1, *range(n - 1)], sizes, [(1, i) for i in range(n)])
    assert [t[0] for t in chain] == sizes and chain[0][1] == n * (n - 1) // 2
    wide = prefix_trie.subtree_totals([-1] + [0] * n, [n + 1] + [1] * n, [(1,)] * (n + 1))
    assert wide[0] == [n + 1] and all(t == [1] for t in wide[1:])
