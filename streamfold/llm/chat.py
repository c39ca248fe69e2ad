"""Conversations rebuilt from event logs and rendered for chat training.

An event log holds what a chat client sent: whole messages, streamed deltas,
edits and regenerations.  Events are partitioned by message, sorted by sequence
and folded in one pass that keeps a single message in memory.  Every message is
then rendered on its own, so a conversation of any length is spread over tasks;
its training text is its parts in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that some chat template gives a meaning, here behind their first character.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of ``events(conv_id, turn, seq, kind, role, text)``.

    Kinds, in the order of ``seq`` within a conversation's turn: ``message`` starts
    a message; ``delta`` adds text to the latest one (starting it if there is none);
    ``edit`` replaces its text; ``regenerate`` empties it, for the deltas that
    follow.  A role that comes with an event replaces the message's, unless null.
    Unknown kinds count as ``message``.

    Returns ``conv_id``, ``turn``, ``part`` (number of the message in its turn, from
    0: logs may hold a turn twice), ``role`` and ``text``.  Null text adds nothing.
    Events that agree in ``seq`` are taken by role and text.
    """
    kinds = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, part, role, text = None, 0, None, []
        for batch in batches:
            done = []
            for conv, turn, kind, new_role, new_text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (conv, turn) or kind not in ("delta", "edit", "regenerate"):
                    if key is not None:
                        done.append((*key, part, role, "".join(text)))
                    part = part + 1 if key == (conv, turn) else 0
                    key, role, text = (conv, turn), None, []
                if kind in ("edit", "regenerate"):
                    text = []
                role = role if new_role is None else new_role
                if kind != "regenerate":
                    text.append(new_text or "")
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, m)) for m in done], kinds)
        if key is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, (*key, part, role, "".join(text))))], kinds)

    spread = events.repartition("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    wanted = spread.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "kind", "role", "text")
    return wanted.mapInArrow(fold, "conv_id long, turn long, part long, role string, text string")


def escape(text: Column) -> Column:
    """Text in which no control string is left: each gets a backslash behind its
    first character, and so does one that has some already."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(messages: DataFrame) -> DataFrame:
    """Training text of ``messages(conv_id, turn, part, role, text)``, one row each.

    ``formatted`` is the message in its marks; joined in the order of ``turn`` and
    ``part`` they are the conversation's training text.  ``loss_start`` and
    ``loss_end`` are the code points of ``formatted`` that count for the loss: the
    text of an assistant's message, and nothing (0, 0) of others.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(START), escape(role), F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    learnt = F.col("role").eqNullSafe("assistant")
    rows = messages.select("conv_id", "turn", "part", learnt.alias("learnt"), head.alias("head"), body.alias("body"))
    return rows.select(
        "conv_id",
        "turn",
        "part",
        F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        F.when(F.col("learnt"), F.length("head")).otherwise(0).alias("loss_start"),
        F.when(F.col("learnt"), F.length("head") + F.length("body")).otherwise(0).alias("loss_end"),
    )


def _parse(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, _, text = formatted.removeprefix(START).removesuffix(END + "\n").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def read_back(rendered: DataFrame) -> DataFrame:
    """What the rendered conversations hold, read from their text alone.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line feed, text, line feed of each message), ``loss_chars`` and ``loss_sha256``
    (the text under the loss mask, unescaped) and ``formatted_chars``.  Parts are
    hashed as they stream by, so no conversation is held in memory.
    """
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [x.split()[0] for x in kind.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        row = lambda: dict(zip(names, (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])))
        types = pa.schema([(n, pa.string() if n.endswith("256") else pa.int64()) for n in names])
        for batch in batches:
            done = []
            for id_, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or id_ != conv:
                    if state is not None:
                        done.append(row())
                    conv, state = id_, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = _parse(formatted)
                learnt = unescape(formatted[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(formatted)
            yield pa.RecordBatch.from_pylist(done, types)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], types)

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, kind)
