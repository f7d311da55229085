"""SimHash components against fingerprints and distances computed one pair at a time."""

import random

import numpy as np
import xxhash

from tickvane.llm import simhash

DOC = "doc_id bigint, text string, component_id string"


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    grams = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most three bits, by repeated search."""
    out = {}
    for start in sorted(prints):
        if start in out:
            continue
        todo = [start]
        while todo:
            one = todo.pop()
            if one not in out:
                out[one] = start
                todo += [o for o in prints if o not in out and (prints[o] ^ prints[one]).bit_count() <= 3]
    return out


def test_components_equal_pairwise_search(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([1, 2, 3, 40, 300]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(900)}"
            texts.append(" ".join(copy))
    texts += ["", None, " \t\n", "Straße ÉTÉ x", "straße ÉTÉ X"]
    rows = [(i + 5, t, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOC)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOC))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(prints).values()))


def test_every_pair_within_three_bits_is_linked(spark):
    rng = random.Random(8)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in (1, 2, 3, 4)]
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64)
    edges = simhash.links(spark.createDataFrame([(int(p),) for p in signed], "fingerprint bigint"))
    roots = {r.node: r.root for r in simhash.components(edges).collect()}
    expected = plain_components(dict(enumerate(prints)))
    for i, one in enumerate(signed):
        for j, other in enumerate(signed):
            assert (roots.get(one, one) == roots.get(other, other)) == (expected[i] == expected[j])


def test_long_chain_and_empty_table(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (500, 501)], "a bigint, b bigint")
    roots = {r.node: r.root for r in simhash.components(edges).collect()}
    assert all(roots[i] == 0 for i in range(1, 201)) and roots[501] == 500
    assert simhash.near_duplicates(spark.createDataFrame([], DOC)).count() == 0


def test_one_row_of_repeated_and_unnamed_copies_stays(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    rows = [(1, one), (1, one), (1, one), (2, one), (None, one),  # repeated rows, a copy and one without an id
            (None, two), (None, two), (None, three),  # no ids at all
            (2, four)]  # shares its id with a copy that goes
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], DOC)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, one), (None, two), (None, three), (2, four)]
