"""Conversations as training text, in windows of a token budget.

A turn is written as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>`` with another line feed.  Where a role or text holds ``<|``, a
backslash is put between the two, and one more if there are some already; so no
text can open or close a turn, and reading it back undoes that exactly.

Conversations are cut between turns.  A window starts with the system turn that
opens the conversation, if one does, repeats some of the turns before it as history, and goes
on with as many new turns as the budget allows; prefix sums of the turns' tokens
tell where each of these spans ends.  A turn too long for the budget gets a
window without history that exceeds it: turns are never cut or dropped.

The loss mask covers the texts of assistant turns, each once in the whole
conversation: what a window repeats is context and not trained on again.

Turns are put in order by turn, role and text, and read as a stream: a task
holds one window at a time, however long a conversation is.  Null texts and
roles count as empty; a null conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 2048
HISTORY = 512
_WINDOWS = "conv_id long, window long, first_turn long, n_repeated long, n_tokens long, text string, loss array<struct<begin:long,end:long>>"
_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TOKEN = re.compile(r"\w+|[^\w\s]")


def escape(text: str) -> str:
    """``text`` without ``<|``: one backslash more between every ``<`` and the ``|`` after it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(role: str) -> str:
    """``role`` with its line feeds written as ``\\n``."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _many_lines(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def count_tokens(text: str) -> int:
    """Words and punctuation marks, and four for the marks of the turn."""
    return 4 + sum(1 for _ in _TOKEN.finditer(text))


class _Window:
    """Turns to be written together: the system turn and ``recent`` ones as context, then new ones."""

    def __init__(self, system: list[tuple], recent: list[tuple], first: int):
        self.repeated, self.recent, self.new, self.first = [*system, *recent], recent, [], first
        self.tokens = sum(t[2] for t in self.repeated)

    def row(self, conv_id: int | None, number: int) -> tuple:
        parts, loss, at = [], [], 0
        for k, (role, text, _) in enumerate(self.repeated + self.new):
            head, body = f"{START}{escape(one_line(role))}\n", escape(text)
            begin = at + len(head)
            if role == "assistant" and k >= len(self.repeated):
                loss.append({"begin": begin, "end": begin + len(body)})
            parts += [head, body, END]
            at = begin + len(body) + len(END)
        return conv_id, number, self.first, len(self.repeated), self.tokens, "".join(parts), loss


def windows(turns: Iterator[tuple[str, str]], budget: int, history: int) -> Iterator[_Window]:
    """The windows of one conversation, from its (role, text) turns in order."""
    system: list[tuple] = []
    window, done = _Window([], [], 0), 0
    for role, text in turns:
        turn = (role, text, count_tokens(text))
        if window.new and window.tokens + turn[2] > budget:
            yield window
            # Sums from the last turn backwards tell how many of them history and budget have room for.
            recent = window.recent + window.new[max(0, len(system) - window.first) :]
            room = min(history, budget - turn[2] - sum(t[2] for t in system))
            fits = int(np.searchsorted(np.cumsum([t[2] for t in reversed(recent)]), room, side="right"))
            window = _Window(system, recent[len(recent) - fits :], done)
        window.new.append(turn)
        window.tokens += turn[2]
        if role == "system" and not done:
            system = [turn]
        done += 1
    yield window


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += 200 + sum(len(x) for x in row if isinstance(x, str))
        if held > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, held = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The windows of all conversations in ``turns`` (conv_id, turn, role, text and any others).

    ``text`` is the formatted window and ``loss`` the spans of it to train on,
    in code points.  The window's first ``n_repeated`` turns are context; new
    ones start with turn ``first_turn`` of the conversation, counted from 0.
    The windows of a conversation stand in one partition, in order.
    """
    ordered = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([*((n, pa.int64()) for n in ("conv_id", "window", "first_turn", "n_repeated", "n_tokens")),
                        ("text", pa.string()), ("loss", pa.list_(span))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        given = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        for conv_id, own in groupby(given, key=lambda r: r[0]):
            for number, window in enumerate(windows((r[1:] for r in own), budget, history)):
                yield window.row(conv_id, number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(rows(batches), schema)

    return ordered.select("conv_id", "role", "text").mapInArrow(run, _WINDOWS)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    turns = (turn[: -len(END)].split("\n", 1) for turn in text.split(START)[1:])
    return [(_many_lines(unescape(role)), unescape(said)) for role, said in turns]


def digest_windows(formatted: DataFrame) -> DataFrame:
    """What can be read back from the output of ``format_conversations``, by conversation.

    Digests of all turns and of all text under the loss mask, with their sizes.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        names = ("conv_id", "n_repeated", "text", "loss")
        given = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in names)))
        for conv_id, own in groupby(given, key=lambda r: r[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, repeated, text, spans in own:
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in spans:
                    said = unescape(text[span["begin"] : span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(rows(batches), schema)

    return formatted.mapInArrow(run, _DIGESTS)
