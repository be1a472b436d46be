"""Formatting conversations for training, checked by reading them back.

A turn is written as a marker for its role, a space, its text and ``</s>``; a
conversation is its turns one after the other.  Every turn is parsed again at once.  If
the parser does not recover it, as when the text holds a control string, the control
strings of the text are escaped and the turn is tried again, until both are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}    # other roles: [ROLE name]
END = "</s>"
LEARNED = "assistant"       # the role whose texts are under the loss mask

_control = r"(?:/s>|SYS\]|/?INST\]|ROLE )"
_plain = re.compile(rf"([<\[])(\\*)(?={_control})")
_escaped = re.compile(rf"([<\[])\\(\\*)(?={_control})")
_stray = re.compile(rf"[<\[]{_control}")
_opening = re.compile(r"\[(?:(SYS|/?INST)|ROLE ([^\]]*))\] ")
_roles = {marker[1:-1]: role for role, marker in MARKERS.items()}


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: (role, text).  Raises ValueError outside the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        opening = _opening.match(formatted, at)
        end = _stray.search(formatted, opening.end()) if opening else None
        if not end or not formatted.startswith(END, end.start()):
            raise ValueError(f"no turn at character {at}")
        role = _roles[opening[1]] if opening[1] else unquote(opening[2])
        turns.append((role, _escaped.sub(r"\1\2", formatted[opening.end():end.start()])))
        at = end.start() + len(END)
    return turns


def render(role: str, text: str) -> str:
    """Write one turn so that :func:`parse` gives it back."""
    marker = MARKERS.get(role) or f"[ROLE {quote(role)}]"
    written = text
    while True:
        formatted = f"{marker} {written}{END}"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            pass
        if written != text:
            raise AssertionError("an escaped text is always read back")
        written = _plain.sub(r"\1\\\2", text)


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to every turn.

    The loss mask covers ``formatted[loss_start:loss_end]``: the text of an assistant's turn,
    nothing of others.  Concatenating a conversation's turns in order formats it.  Null
    roles and texts are empty strings; columns of ``turns`` with an added name are replaced.
    """
    turns = turns.drop("formatted", "loss_start", "loss_end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (role, text))
            done = [render(r or "", t or "") for r, t in zip(roles, texts)]
            start = [f.index("] ") + 2 if r == LEARNED else 0 for f, r in zip(done, roles)]
            end = [len(f) - len(END) if r == LEARNED else 0 for f, r in zip(done, roles)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(done, pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                schema=pa.schema([*batch.schema, ("formatted", pa.string()), ("loss_start", pa.int32()),
                                  ("loss_end", pa.int32())]))

    return turns.mapInArrow(run, T.StructType([*turns.schema.fields, *T._parse_datatype_string(
        "formatted string, loss_start int, loss_end int").fields]))


def digest_conversations(formatted: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role") -> DataFrame:
    """Read formatted turns back and digest each conversation, to compare with its source.

    Returns ``n_turns``, ``turns_sha256`` (role, newline, text, newline of every turn),
    ``loss_chars`` and ``loss_sha256`` (the texts under the loss mask) and
    ``formatted_chars``.  Turns go by number, null last, then by role and text.  A task streams
    its conversations turn by turn, so a very long one needs no more memory than a short one.
    """
    kind = formatted.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None

        def row() -> pa.RecordBatch:
            n, turns, chars, loss, size = state
            return pa.RecordBatch.from_arrays(
                [pa.array([current], key_type), pa.array([n]), pa.array([turns.hexdigest()]), pa.array([chars]),
                 pa.array([loss.hexdigest()]), pa.array([size])],
                names=[key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        done: list[pa.RecordBatch] = []
        for batch in batches:
            key_type = batch.schema.field(0).type
            for conv, segment, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        done.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(segment):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = _escaped.sub(r"\1\2", segment[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(segment)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if state is not None:
            yield row()

    ordered = formatted.repartition(F.col(key)).sortWithinPartitions(
        key, F.col(turn).asc_nulls_last(), role, "formatted").select(key, "formatted", "loss_start", "loss_end")
    return ordered.mapInArrow(run, T.StructType([T.StructField(key, kind), *T._parse_datatype_string(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields]))
