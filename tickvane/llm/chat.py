"""Chat formatting: conversations to marked text with a loss mask.

A finite-state machine over roles checks the order of turns; a declarative
template says how a turn is marked and which roles the model learns from.
Control strings inside texts are escaped, so formatted text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    ``turns`` maps a state to the roles that may follow and the state each leads
    to; the first state is ``start``. ``mark`` begins every control string, and
    ``escape`` before a character inside a text keeps it from being read as one.
    """

    mark: str = "<|"
    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    escape: str = "\\"
    learned: tuple[str, ...] = ("assistant",)
    turns: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "system", "user": "user"},
        "system": {"user": "user"},
        "user": {"assistant": "assistant"},
        "assistant": {"user": "user"},
    })

    def escaped(self, text: str) -> str:
        return text.replace(self.escape, self.escape * 2).replace(self.mark, self.escape + self.mark)

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as pieces of text, each with its loss flag."""
        after = self.opening.partition("{role}")[2][:1]
        name = self.escaped(role)
        if after and after != self.escape:  # what ends the role must not occur within it
            name = re.sub(f"(?<!{re.escape(self.escape)}){re.escape(after)}", lambda m: self.escape + m[0], name)
        return [(self.opening.format(role=name), False), (self.escaped(text), role in self.learned),
                (self.closing, False)]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The turns ``(role, text)`` of formatted text."""
        piece = f"((?:{re.escape(self.escape)}.|(?!{re.escape(self.mark)}).)*?)"
        head = re.escape(self.opening).replace(re.escape("{role}"), piece)
        for role, text in re.findall(head + piece + re.escape(self.closing), formatted, re.DOTALL):
            yield self.unescaped(role), self.unescaped(text)


SEGMENTS = "conv_id bigint, position bigint, state string, valid boolean, segments array<struct<text:string,loss:boolean>>"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every turn as text segments with loss flags, in order within each conversation.

    Columns: ``conv_id``, ``position`` (from 0), ``state`` after the turn,
    ``valid`` (every role so far was allowed) and ``segments``. Rows are ordered
    by ``turn``, then role and text; repeated rows are turns of their own. A turn
    out of order is formatted too, and leaves the conversation invalid. Missing
    texts and roles are empty; rows without ``conv_id`` form one conversation.
    Memory does not grow with a conversation's length: turns are streamed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, valid, position = object(), "start", True, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != now:
                    now, state, valid, position = conv, "start", True, 0
                following = template.turns.get(state, {}).get(role or "")
                valid = valid and following is not None
                state = following or role or ""
                parts = template.segments(role or "", text or "")
                out.append((conv, position, state, valid, [{"text": t, "loss": loss} for t, loss in parts]))
                position += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, ARROW_SEGMENTS.types)],
                schema=ARROW_SEGMENTS)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(run, SEGMENTS))


ARROW_SEGMENTS = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("state", pa.string()), ("valid", pa.bool_()),
    ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))])

DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())])


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted text of each conversation says when it is read back.

    ``turns_sha256`` covers role, newline, text, newline per turn, ``loss_sha256``
    all unescaped text under the loss mask; with both a copy of the conversations
    can be compared without moving their text. Takes rows as
    ``format_conversations`` leaves them: a conversation's turns together, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kept = None, None
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "position", "valid", "segments"))
            for conv, position, valid, segments in zip(*columns):
                if position == 0:
                    if kept:
                        done.append(finished(now, kept))
                    now, kept = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                for role, said in template.parse(text):
                    kept[0] += 1
                    kept[1].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                learned = template.unescaped("".join(s["text"] for s in segments if s["loss"]))
                kept[2] += len(learned)
                kept[3].update(learned.encode("utf-8", "replace"))
                kept[4] += len(text)
                kept[5] = valid
            yield batch_of(done)
        if kept:
            yield batch_of([finished(now, kept)])

    def finished(conv, kept):
        n, turns, chars, loss, size, valid = kept
        return conv, n, turns.hexdigest(), chars, loss.hexdigest(), size, valid

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7,
                                                                          DIGESTS.types)], schema=DIGESTS)

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint, valid boolean")
