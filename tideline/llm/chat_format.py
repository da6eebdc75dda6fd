"""Format conversations for training, with a template that can always be read back.

A turn is rendered as ``### role: text</turn>`` and a line feed.  A text is first taken
as it is; where parsing the rendered turn does not give back its role and text, the
conflicting content is escaped and checked again: first the control strings only, then
every backslash, ``#`` and ``<``.  The header says which level applies (``:``, ``:\\`` or
``:\\\\``), so the parser is deterministic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The control strings, which never stand inside a formatted text.
MARK, MARK_END = "###", "</turn>"
END = MARK_END + "\n"
#: Characters of formatted text per row; a longer conversation goes on in further rows.
PIECE_CHARS = 1_000_000

_CONTROL = re.compile(r"#(\\*)##|<(\\*)/turn>")
_SPECIAL = {"\\": "\\\\", "#": "\\h", "<": "\\l"}
_SPECIAL_BACK = {v[1]: k for k, v in _SPECIAL.items()}
_ROLE = {"\\": "\\\\", "\n": "\\n", ":": "\\.", "#": "\\+", "<": "\\-"}
_ROLE_BACK = {v[1]: k for k, v in _ROLE.items()}
_TURN = re.compile(r"### ([^:\n]*):(\\{0,2}) ")


def _widen(text: str) -> str:
    """Control strings, also those that hold backslashes already, get a backslash after their first character."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def _narrow(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


#: Escapes and their inverses, from none to one that leaves no ``#`` or ``<``.
_ESCAPES = (
    (str, str),
    (_widen, _narrow),
    (lambda text: re.sub(r"[\\#<]", lambda m: _SPECIAL[m[0]], text),
     lambda text: re.sub(r"\\(.)", lambda m: _SPECIAL_BACK[m[1]], text)),
)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted text as (role, text, start, end); start and end bound the text as it stands there."""
    turns, at = [], 0
    while at < len(formatted):
        head = _TURN.match(formatted, at)
        if not head:
            raise ValueError(f"no turn at {at}")
        end = formatted.find(MARK_END, head.end())
        if end < 0 or formatted[end:end + len(END)] != END or MARK in formatted[head.end():end]:
            raise ValueError(f"the turn at {at} does not end well")
        role = re.sub(r"\\(.)", lambda m: _ROLE_BACK[m[1]], head[1])
        turns.append((role, _ESCAPES[len(head[2])][1](formatted[head.end():end]), head.end(), end))
        at = end + len(END)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as formatted text with the bounds of its content, escaped until it reads back identically."""
    name = re.sub(r"[\\\n:#<]", lambda m: _ROLE[m[0]], role)
    for level, (escape, _) in enumerate(_ESCAPES):
        head, body = f"{MARK} {name}:{chr(92) * level} ", escape(text)
        turn = head + body + END
        try:
            if [t[:2] for t in parse(turn)] == [(role, text)]:
                return turn, len(head), len(head) + len(body)
        except ValueError:
            pass
    raise AssertionError("the last escape fits every text")


def format_conversations(rows: DataFrame, train_on: str = "assistant", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Formatted conversations: (conv_id, part, piece, formatted, loss), turns by ``turn``, then role and text.

    ``loss`` lists the [start, end) code points of each turn by ``train_on``, the content that
    counts for the training loss.  Null roles and texts are empty, null turns come first, and
    repeated rows stay separate turns.  Tasks take ranges of turns, so a long conversation is
    shared among them; its pieces follow each other by ``part``, then ``piece``.  Rows stream
    through sorted, so no task holds more than one piece.  Other columns are not read.
    """
    ordered = (rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, piece, parts, loss, length = None, 0, [], [], 0
        done: list[tuple] = []
        part = TaskContext.get().partitionId()
        for batch in batches:
            keys = batch["conv_id"].astype("Int64")
            for key, role, text in zip(keys, batch["role"], batch["text"]):
                key = None if key is pd.NA else int(key)
                if parts and (key != current or length >= piece_chars):
                    done.append((current, part, piece, "".join(parts), loss))
                    piece, parts, loss, length = piece + 1 if key == current else 0, [], [], 0
                turn, start, end = render(role, text)
                if role == train_on:
                    loss.append([length + start, length + end])
                parts.append(turn)
                current, length = key, length + len(turn)
            if done:
                yield _frame(done)
                done = []
        if parts:
            yield _frame([(current, part, piece, "".join(parts), loss)])

    return ordered.mapInPandas(write, "conv_id long, part int, piece int, formatted string, loss array<array<int>>")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "part", "piece", "formatted", "loss"])
    return frame.astype({"conv_id": "Int64", "part": "int32", "piece": "int32"})


def read_turns(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: (conv_id, part, piece, place, role, text, learned, chars), each piece by itself.

    A conversation's turns follow each other by ``part``, ``piece`` and ``place``.

    ``learned`` is the part of the text under the loss mask, unescaped, null for other turns;
    ``chars`` is the turn's share of the formatted text.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "part", "piece", "place", "role", "text", "learned", "chars"]
        turns, held = [], 0
        for batch in batches:
            for conv, part, piece, text, loss in zip(
                    batch["conv_id"].astype("Int64"), batch["part"], batch["piece"], batch["formatted"], batch["loss"]):
                masks = {int(start): int(end) for start, end in loss}
                before = 0
                for place, (role, content, start, end) in enumerate(parse(text)):
                    turns.append((conv, part, piece, place, role, content, content if masks.get(start) == end else None,
                                  end + len(END) - before))
                    before = end + len(END)
                held += len(text)
                if held >= PIECE_CHARS:  # short conversations share a frame, long ones pass piece by piece
                    yield pd.DataFrame(turns, columns=columns).astype({"conv_id": "Int64"})
                    turns, held = [], 0
        if turns:
            yield pd.DataFrame(turns, columns=columns).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(read, "conv_id long, part int, piece int, place int, role string, text string, "
                                       "learned string, chars long")


def digest_turns(turns: DataFrame) -> DataFrame:
    """Per conversation of ``read_turns``: its turns, the text learned from, and the formatted size, as digests.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars, loss_sha256 (of the texts under the loss mask) and formatted_chars.  A digest
    takes its texts one after the other, so a conversation's turns stream through one task here.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece", "place")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current = None
        close = lambda c: (c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5])
        for batch in batches:
            done = []
            for conv, role, text, learned, chars in zip(
                    batch["conv_id"].astype("Int64"), batch["role"], batch["text"], batch["learned"], batch["chars"]):
                conv = None if conv is pd.NA else int(conv)
                if current is None or current[0] != conv:
                    done += [close(current)] if current else []
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                if isinstance(learned, str):
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += int(chars)
            if done:
                yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current:
            yield pd.DataFrame([close(current)], columns=columns).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
