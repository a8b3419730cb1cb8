"""Format conversations as training texts of a bounded number of tokens.

A turn reads ``<s>role``, a line break, its text and ``</s>``. Where a text holds one of
the control strings, a backslash after its first character keeps it apart, so every text can be read back unchanged.

Prefix sums of the turns' tokens choose the spans: each window takes as many whole turns
as fit. Later windows begin with the system turn and some of the turns before them. These
repeats are context only: the loss mask covers every assistant text once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.pretokens import PATTERN

#: Tokens that a window may hold, and tokens of repeated turns in it (besides the system turn).
BUDGET, HISTORY = 2048, 512

_CONTROL = r"(/?(?:s>|INST\]|SYS>>))"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int = 0


def spans(tokens: np.ndarray, system: int, budget: int, history: int, begin: int = 0) -> Iterator[tuple[int, int, int]]:
    """First repeated turn, first new turn and end of each window over turns ``begin`` and later.

    ``system`` is 1 if turn 0 is repeated in every window, else 0. A turn longer than the budget has a window to itself.
    """
    before = np.concatenate(([0], np.cumsum(tokens)))
    while begin < len(tokens):
        back = begin
        if begin > system:
            back = min(begin, max(system, int(np.searchsorted(before, before[begin] - history))))
        room = budget - (before[system] if begin else 0) - (before[begin] - before[back])
        end = int(np.searchsorted(before, before[begin] + room, side="right")) - 1
        if end <= begin and begin:  # repeated turns give way to a long turn
            back = begin
            end = int(np.searchsorted(before, before[begin] + budget - before[system], side="right")) - 1
        end = max(end, begin + 1)
        yield back, begin, end
        begin = end


def window_text(turns: list[Turn], repeated: int) -> tuple[str, list[int], list[int]]:
    """The formatted turns, and where the texts that bear loss start and end in them."""
    text, starts, ends = "", [], []
    for i, turn in enumerate(turns):
        text += f"<s>{turn.role}\n"
        if i >= repeated and turn.role == "assistant":
            starts.append(len(text))
            ends.append(len(text) + len(turn.text))
        text += f"{turn.text}</s>"
    return text, starts, ends


_RESULT = "window int, text string, repeated int, loss_starts array<int>, loss_ends array<int>"


def format_conversations(turns: DataFrame, ranks: dict[bytes, int], budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Each row holds a formatted ``text``, how many of its turns are ``repeated``, and where
    the texts under the loss mask start and end. Turns go by ``turn``, nulls first, then by role
    and text; repeated rows stay. A null role or text is empty, and rows with a null ``conv_id`` are one conversation.
    Tokens are counted with ``ranks``.
    A conversation is read as a stream, a few windows at a time, however long it is.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        conv, held, begin, window, rows = None, [], 0, 0, []

        def cut(last: bool) -> None:
            """Turn the held turns into windows; unless it is the last call, keep those the last window needs."""
            nonlocal held, begin, window
            system = int(bool(held) and held[0].role == "system")
            found = list(spans(np.array([t.tokens for t in held]), system, budget, history, begin))
            for back, first, end in found if last else found[:-1]:
                repeats = (held[:system] if first else []) + held[back:first]
                text, starts, ends = window_text([*repeats, *held[first:end]], len(repeats))
                rows.append((conv, window, text, len(repeats), starts, ends))
                window += 1
            if not last:
                back, first, _ = found[-1]
                back = max(back, system)
                held, begin = held[:system] + held[back:], first - back + system

        waiting = 0
        for frame in frames:
            for c, role, text in frame.itertuples(index=False, name=None):
                if c != conv:
                    if held:
                        cut(last=True)
                    conv, held, begin, window, waiting = c, [], 0, 0, 0
                role, text = quote(role or "", safe=" "), escape(text or "")
                held.append(Turn(role, text, len(count(f"<s>{role}\n{text}</s>"))))
                waiting += held[-1].tokens
                if waiting > 32 * budget and len(held) - begin > 1:
                    cut(last=False)
                    waiting = sum(t.tokens for t in held[begin:])
            if rows:
                yield pd.DataFrame(rows, columns=["conv_id", "window", "text", "repeated", "loss_starts", "loss_ends"])
                rows.clear()
        if held:
            cut(last=True)
            yield pd.DataFrame(rows, columns=["conv_id", "window", "text", "repeated", "loss_starts", "loss_ends"])

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text")
               .select(F.col("conv_id").cast("string"), "role", "text"))  # pandas makes numbers with nulls inexact
    return ordered.mapInPandas(run, f"conv_id string, {_RESULT}").withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def read_turns(text: str, repeated: int = 0) -> list[Turn]:
    """The turns of a formatted text as they were given, but for the ``repeated`` ones at its start."""
    return [Turn(unquote(role), unescape(body)) for role, body in _TURN.findall(text)[repeated:]]
