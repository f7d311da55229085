"""SentencePiece ids against the model's own encoder, and round trips."""

import os
import random

import sentencepiece

from tickvane.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_ids_equal_the_models_own(spark):
    rng = random.Random(1)
    texts = ["a  b", " a", "a ", "", None, "\n", "a\nb\tc", "Ⅷ ﬁ é́", "<s> </s>", "\x00z\x00", "日本語 😀x", "　 a", "   ",
             "a" * 5000, "def f(x):\n        return  x\n", "http://www.example.com/?a=1&b=2", "same text", "same text"]
    texts += ["".join(rng.choice("ab the in\n.,é$#tion ") for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = pieces.encode_documents(docs, MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == own.encode(texts[row.doc_id] or "")
        assert row.restored and row.n_tokens == len(row.token_ids)
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0


def test_small_caches_change_nothing(monkeypatch):
    vocabulary = pieces.Pieces(MODEL)
    texts = [f"word{i} another{i * 7} the end" for i in range(300)]
    expected = [x.tolist() for x in vocabulary.encode(texts)]
    for name in ("CACHED_WORDS", "PAIR_SLOTS", "INDEX_CHARS"):
        monkeypatch.setattr(pieces, name, 50)
    small = pieces.Pieces(MODEL)
    assert [x.tolist() for t in texts for x in small.encode([t])] == expected
