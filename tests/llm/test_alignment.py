"""Tokenizer alignment against tokens laid over one another byte by byte."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickvane.llm import alignment

DOC = "doc_id bigint, text string, groups string"
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    """Encodes a text with both libraries as they come: token ids with their first and last byte."""
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    symbols = alignment.byte_symbols()

    def encode(text):
        whole = (" " + (text or "")).encode()
        spelled = []
        for ids, spell in ((tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids,
                            lambda i: bytes(symbols[c] for c in tokenizer.id_to_token(i))),
                           (pieces.encode(text or ""),
                            lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                            else pieces.id_to_piece(i).replace("▁", " ").encode())):
            at, tokens = 0, []
            for i in ids:
                tokens.append((i, at, at + len(spell(i))))
                at += len(spell(i))
            if not text or b"".join(map(spell, ids)) != whole:
                return [], []
            spelled.append(tokens)
        return spelled

    return encode


def texts():
    rng = random.Random(5)
    words = ["the", "straße", "naïve", "x" * 40, "1234567", "日本語", "don't", "<|endoftext|>", "</s>", "\n\n", "  ", "🙂", "a\tb"]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    return made + made[:3] + [None, "", " ", "a", "▁ as text", "é" * 3000, "nul \0 byte", " leading", "trailing ", "\r\n"]


def test_links_and_groups_equal_overlaps_of_bytes(spark, plain):
    rows = [(i, t, "kept") for i, t in enumerate(texts())]
    links, groups = {}, {}
    for i, text, _ in rows:
        a, b = plain(text)
        links[i] = [(x, y) for x, x0, x1 in a for y, y0, y1 in b if x0 < y1 and y0 < x1]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups[i] = [([x for x, _, e in a if low < e <= high], [y for y, _, e in b if low < e <= high])
                     for low, high in zip([0, *cuts], cuts)]
    often = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, y), n in often.items():
        most[y] = max(most[y], n)
    docs = spark.createDataFrame(rows, DOC)
    got = alignment.link_counts(docs, BYTE_FILE, PIECE_FILE, block_bytes=2_000).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b = plain(rows[r.doc_id][1])
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups[r.doc_id])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups[r.doc_id]), len(links[r.doc_id]))
        assert r.n_best == sum(often[p] == most[p[1]] for p in links[r.doc_id])
        assert r.count_sum == sum(often[p] for p in links[r.doc_id])
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
    listed = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in alignment.token_groups(docs, BYTE_FILE, PIECE_FILE).collect()}
    assert listed == groups


def test_empty_table_and_long_texts(spark):
    empty = spark.createDataFrame([], DOC)
    assert alignment.link_counts(empty, BYTE_FILE, PIECE_FILE).count() == 0
    long = spark.createDataFrame([(1, " " * 300_000 + "end", None), (1, " " * 300_000 + "end", None), (None, "word " * 500_000, None)], DOC)
    got = alignment.link_counts(long, BYTE_FILE, PIECE_FILE).collect()
    assert sorted(r.n_groups > 0 for r in got) == [True] * 3
