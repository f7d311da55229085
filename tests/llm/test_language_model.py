"""Language-model scores against n-grams counted and smoothed in plain Python."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvane.llm import language_model as lm

DOC = "doc_id bigint, text string, score string"
HELD_OUT = "doc_id % 5 = 1"


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


def texts(n=120):
    rng = random.Random(2)
    words = ["the", "The", "of", "é", "É", "x,", *(f"w{i}" for i in range(60))]
    made = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(1, 50))) for _ in range(n)]
    return [*made, None, "", " \t\n\x0b\f\r", "never seen here", "a b c", made[0], made[0]]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counts_in_plain_python(spark, order):
    rows = [(i, t, "kept") for i, t in enumerate(texts())]
    counts = Counter()
    for i, text, _ in rows:
        if i % 5 != 1:
            said = tokens(text)
            for n in range(1, order + 1):
                padded = ([b" "] if n > 1 else []) + said
                counts.update(tuple(padded[j:j + n]) for j in range(len(padded) - n + 1))
    train = sum(c for gram, c in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)

    def chance(context, word):
        if not context:
            return (counts[word,] + 1) / (train + distinct + 1)
        return (counts[*context, word] + lm.PRIOR * chance(context[1:], word)) / (counts[context] + lm.PRIOR)

    got = lm.score_documents(spark.createDataFrame(rows, DOC), F.expr(HELD_OUT), order, block_bytes=1_000).collect()
    assert len(got) == len(rows)
    for r in got:
        said = tokens(rows[r.doc_id][1])
        padded = [b" ", *said]
        score = sum(math.log10(chance(tuple(padded[max(0, j - order + 1):j]), w)) for j, w in enumerate(padded) if j)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 1, len(said), train)
        assert r.n_known == sum(counts[w,] > 0 for w in said)
        assert math.isclose(r.base_score, sum(math.log10(chance((), w)) for w in said), rel_tol=1e-12)
        assert abs(r.score - score) <= len(said) / lm.CODES_PER_TEN


def test_chances_of_all_words_after_a_context_sum_to_one():
    rng = np.random.default_rng(1)
    words = np.r_[rng.integers(1, 30, 2_000), 0].astype(np.uint32)
    grams = lm.Grams(words, 30)
    counts = [np.bincount(n, minlength=len(d)) for n, d in zip(grams.number, grams.distinct)]
    level = grams.levels(counts, len(words), 30)[1]
    context = 7
    following = grams.distinct[1][grams.distinct[1] // 30 == context] % 30
    seen = 10.0 ** (level.codes[level.find(np.full(len(following), context), following)] / -lm.CODES_PER_TEN)
    unseen = np.setdiff1d(np.arange(30), following)
    rest = lm.PRIOR * (counts[0][unseen] + 1) / (len(words) + 31) / (counts[0][context] + lm.PRIOR)
    unknown_word = lm.PRIOR / (len(words) + 31) / (counts[0][context] + lm.PRIOR)
    assert math.isclose(seen.sum() + rest.sum() + unknown_word, 1, rel_tol=1e-3)


@pytest.mark.parametrize("top", [1, 50, 2**20, 2**61])
def test_sequences_read_back(top):
    values = np.sort(np.random.default_rng(4).integers(0, top, 3_000, dtype=np.uint64))
    packed = lm.EliasFano(values)
    assert (packed[np.arange(len(values))] == values).all()


def test_empty_table_and_a_very_long_text(spark):
    assert lm.score_documents(spark.createDataFrame([], DOC), F.expr(HELD_OUT)).count() == 0
    long = spark.createDataFrame([(0, "so long " * 700_000, None), (None, "so", None), (1, None, None)], DOC)
    got = {r.doc_id: r for r in lm.score_documents(long, F.expr(HELD_OUT)).collect()}
    assert got[0].n_tokens == 1_400_001 and got[None].n_known == 2 and got[1].held_out
