"""Chat formatting: round trips, loss masks and turn order."""

import hashlib

from tickvane.llm.chat import ChatTemplate, conversation_digests, format_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, state string"
# Made-up turns, some with control strings inside.
ROWS = [
    (1, 0, "user", "Hello <|end|>\n", "x"), (1, 1, "assistant", "\\<|user|>\nhi\\", "x"), (1, 2, "user", "", "x"),
    (2, 0, "assistant", "first", "x"), (2, 0, "assistant", "first", "x"), (2, 1, None, None, "x"),
    (3, None, "a|>\nb", "odd role", "x"), (None, 3, "user", "no conversation", None),
    (4, 1, "user", "é😀", "x"), (4, 0, "system", "s", "x"), (4, 2, "assistant", "two\nlines", "x"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_text_reads_back(spark):
    formatted = format_conversations(spark.createDataFrame(ROWS, TURNS))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert len(got) == 5
    for conv, row in got.items():
        own = sorted((r for r in ROWS if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(r[2] or "", r[3] or "") for r in own]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert {c for c, r in got.items() if r.valid} == {1, 4, None}


def test_segments_and_other_templates(spark):
    rows = format_conversations(spark.createDataFrame(ROWS[-3:], TURNS)).collect()
    assert [r.state for r in rows] == ["system", "user", "assistant"]
    assert [(s.text, s.loss) for s in rows[2].segments] == [
        ("<|assistant|>\n", False), ("two\nlines", True), ("<|end|>\n", False)]
    plain = ChatTemplate(mark="###", opening="### {role}:", closing="###.", escape="~")
    said = "~### user: ###. ~~"
    text = "".join(t for t, _ in plain.segments("us:er", said) + plain.segments("assistant", ""))
    assert list(plain.parse(text)) == [("us:er", said), ("assistant", "")]


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], TURNS))).count() == 0
