"""Licence phrases, tags and expressions."""

import re

from tickvane.llm import licences
from tickvane.llm.licences import evaluate, postfix


def test_expressions():
    assert postfix("MIT") == ["mit"]
    assert postfix("MIT OR Apache-2.0 AND ISC") == ["mit", "apache-2.0", "isc", "and", "or"]
    assert postfix("(MIT or GPL-3.0-only) and ISC */") == ["mit", "gpl-3.0-only", "or", "isc", "and"]
    assert postfix("GPL-2.0 WITH Classpath-exception-2.0 AND") == ["gpl-2.0", "classpath-exception-2.0", "with"]
    assert postfix("") == postfix("and or )") == postfix("((") == []
    assert evaluate(postfix("GPL-3.0 OR MIT")) == 1.0
    assert evaluate(postfix("GPL-3.0 AND MIT")) == 0.4
    assert evaluate(postfix("GPL-3.0 WITH Classpath-exception-2.0")) == 0.6
    assert evaluate(postfix("Unheard-Of-1.0")) == 0.0


def test_phrases_equal_a_word_by_word_search(spark):
    texts = ["Released under the MIT License. mit,\nLICENSE! Apache License", None, "", "the mit licenses", "MIT License",
             "GNU General Public License, version 3. General  PUBLIC\tLicense", "É mit license É", "mitlicense",
             "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND ISC\ntext and more", "General general public license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in licences.scan_licences(docs).collect():
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(tokens))
                  if tokens[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(tokens), len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == sorted({label for _, label in places})
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.permission <= 1
        if row.doc_id == 8:
            assert row.labels == ["gpl-2.0-only", "isc", "mit"] and row.permission == 1.0
