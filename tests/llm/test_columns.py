"""Columns of a user's own pass through every filtering step, whatever their names."""

from datetime import date

import pytest

from tickvane.llm import decontaminate, quality, secrets, simhash

OWN = ("quality", "quality_evidence", "masked", "site_rate", "site_source", "site_lang", "spans", "coverage", "text_hash", "hit_id",
       "marked_id", "marked_hash", "repeated", "kept", "fingerprint", "rated source", "a.b", "row")
DOC = ", ".join(["doc_id bigint", "text string", "lang string", "source string", "n_chars bigint", *(f"`{c}` date" for c in OWN)])
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def rows():
    texts = [f"A calm text number {i} about rivers, hills and old {w} towns." for i, w in enumerate(("stone", "wood", "brick", "clay"))]
    texts += [f"{texts[0]} Then {PASSAGE} came, and a long quiet evening went by without any other thing to tell.",
              'Here password = "abc123456" stands.', None, ""]  # the password is made up for the test
    return [(i, t, "en", "s", len(t or ""), *(date(2020, 1, 1 + i),) * len(OWN)) for i, t in enumerate(texts)]


def test_own_columns_come_back_unchanged(spark, rows):
    docs = spark.createDataFrame(rows, DOC)
    items = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    steps = {"quality": quality.keep_good(docs, labels), "copies": simhash.drop_near_duplicates(docs),
             "benchmark": decontaminate.remove_benchmark_text(docs, items), "secrets": secrets.mask_secrets(docs)}
    own = {r[0]: r[5:] for r in rows}
    changed = {"benchmark": {4}, "secrets": {5}}
    for name, kept in steps.items():
        assert kept.columns == docs.columns, name
        got = [tuple(r) for r in kept.collect()]
        assert {r[0]: r[5:] for r in got} == {r[0]: own[r[0]] for r in got}, name
        assert {r[0] for r in got if r != rows[r[0]]} == changed.get(name, set()), name
        assert len(got) == (7 if name == "copies" else 8), name
