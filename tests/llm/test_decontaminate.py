"""Benchmark passages: the automaton against a plain search for every window."""

import random

import pytest

from tickvane.llm import decontaminate
from tickvane.llm.words import words

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def plain_search(text, items, window):
    """Every window of every item tried at every place."""
    tokens, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(tokens) - size + 1):
                if tokens[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(tokens), len(hit), sorted(found)


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "c", "É", "x1"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 3, 5, 9]))) for i in range(12)] + [(90, None), (91, "a b"), (92, "a b")]
    docs = [(i, text(rng.randrange(0, 30))) for i in range(60)] + [(100, None), (101, ""), (102, "A,B;  a-b É\nx1")]
    return items, docs


@pytest.mark.parametrize("block_bytes", [1_000_000, 20])
def test_hits_equal_plain_search(spark, cases, block_bytes):
    items, docs = cases
    items = [i for i in items if len(words(i[1])) != 1]
    got = decontaminate.benchmark_hits(
        spark.createDataFrame([*docs, docs[3], docs[3]], "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"), window=4, block_bytes=block_bytes).collect()
    assert len(got) == len(docs) + 2
    expected = {d: plain_search(t, items, 4) for d, t in docs}
    for row in got:
        assert (row.n_words, row.n_hit, sorted(row["items"])) == expected[row.doc_id]


def test_passages_are_cut_and_clean_documents_stay(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"Before, all this stands here and stays as it was.\n{passage.upper()}! After that more text stays.",
             "en", "s", 1),
            (2, passage, "en", "s", 2), (3, "clean text", None, None, 3), (4, None, "en", "s", None),
            (5, " ".join(passage.split()[:9]), "en", "s", 5)]
    docs = spark.createDataFrame(rows, DOC)
    items = spark.createDataFrame([(7, passage)], "item_id bigint, text string")
    kept = {r.doc_id: r for r in decontaminate.remove_benchmark_text(docs, items).collect()}
    text = "Before, all this stands here and stays as it was.\n! After that more text stays."
    assert kept[1].text == text and kept[1].n_chars == len(text)
    assert 2 not in kept
    assert [tuple(kept[i]) for i in (3, 4, 5)] == rows[2:]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.benchmark_hits(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b", "en", "s", 3)], DOC)
    assert decontaminate.benchmark_hits(one, items).first().n_hit == 0
    assert decontaminate.remove_benchmark_text(one, items).collect() == one.collect()
