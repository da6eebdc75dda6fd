r"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its arc labels.

The automaton starts with one state and an arc back to it for each byte.  Every merge
(a, b) -> c, in order, adds a gadget: wherever a path can take the arc a and then b, it
gets the arc c to the same end, and the path over b is cut.  After the last merge exactly
one path spells each word, and its arcs are the word's tokens.

The state after an arc depends only on the arc's token, so a transition is a pair of
tokens.  Writing all pairs down would take gigabytes; a gadget keeps the two arcs that
it joined and its turn, from which each transition follows and is then tabulated.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.chunk_table import ChunkTable, take_runs, text_slices

#: How byte-level tokenizers split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Tabulated transitions and words kept by a worker before it starts afresh.
MAX_TRANSITIONS, MAX_WORDS = 1_000_000, 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: visible Latin-1 characters as
    themselves, all other bytes by letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """The automaton of a byte-level BPE tokenizer, given as JSON text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for text, token in vocabulary.items():
            if text not in self.special:
                self.labels[token] = bytes(letters[c] for c in text)
        for text, token in self.special.items():
            self.labels[token] = text.encode()
        self.parts = [(-1, -1)] * len(self.labels)
        self.turn = [-1] * len(self.labels)
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs = {bytes([b]): vocabulary[c] for c, b in letters.items() if c in vocabulary}
        self.table: dict[tuple[int, int], bool] = {}
        for turn, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(turn, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.reach: dict[bytes, int] = {}  # longest arc by its first two bytes
        for label in self.arcs:
            self.reach[label[:2]] = max(len(label), self.reach.get(label[:2], 1))

    def _add_gadget(self, turn: int, left: int, right: int, joined: int) -> None:
        if self._connected(left, right):  # else no path takes both arcs, and nothing changes
            self.parts[joined], self.turn[joined] = (left, right), turn
            self.arcs[self.labels[joined]] = joined
            self.cut[left, right] = turn

    def _connected(self, left: int, right: int) -> bool:
        """Whether the arc ``right`` can follow ``left``.

        The younger of the two arcs took over its neighbours when its gadget was built:
        what could follow its second part before that turn's cut, or what could precede
        its first part after it.
        """
        until = len(self.labels)
        while self.cut.get((left, right), until) >= until:
            a, b = self.turn[left], self.turn[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                left, until = self.parts[left][1], a
            else:
                right, until = self.parts[right][0], b + 1
        return False

    def follows(self, left: int, right: int) -> bool:
        known = self.table.get((left, right))
        if known is None:
            if len(self.table) >= MAX_TRANSITIONS:
                self.table.clear()
            known = self.table[left, right] = self._connected(left, right)
        return known

    def _arc(self, word: bytes, start: int, chars: int) -> int | None:
        """The longest arc of at most ``chars`` bytes that ``word`` has at ``start``."""
        for end in range(start + min(chars, self.reach.get(word[start:start + 2], 1)), start, -1):
            if (arc := self.arcs.get(word[start:end])) is not None:
                return arc
        return None

    def encode(self, word: bytes) -> list[int]:
        """Tokens of a pre-split word: the one path that spells it.

        Long arcs are tried first.  A place from which no arc leads on is never entered
        again, so the search takes time in proportion to the word.
        """
        if (whole := self.arcs.get(word)) is not None:
            return [whole]
        path: list[int] = []
        start, chars, closed = 0, len(word), set()
        while start < len(word):
            arc = self._arc(word, start, chars)
            if arc is None:
                closed.add(start)
                chars = len(self.labels[path[-1]]) - 1
                start -= len(self.labels[path.pop()])
                continue
            size = len(self.labels[arc])
            if start + size not in closed and (not path or self.follows(path[-1], arc)):
                path.append(arc)
                start, chars = start + size, len(word)
            else:
                chars = size - 1
        return path


class Codec:
    """A worker's automaton with its table of chunks, and the labels of all arcs as arrays."""

    def __init__(self, tokenizer: str):
        self.automaton = TokenAutomaton(tokenizer)
        self.words: dict[str, list[int]] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.automaton.special)) + ")") \
            if self.automaton.special else None
        self.chunks = ChunkTable(lambda texts: [self._encode(x) for x in texts])
        self.labels = _runs(self.automaton.labels)
        self.decimals = _runs([b"%d," % i for i in range(len(self.automaton.labels))])

    def _encode(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(self.special.split(chunk) if self.special else [chunk]):
            if i % 2:
                ids.append(self.automaton.special[part])
                continue
            for word in SPLIT.findall(part):
                if word not in self.words:
                    if len(self.words) >= MAX_WORDS:
                        self.words.clear()
                    self.words[word] = self.automaton.encode(word.encode())
                ids += self.words[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids' arcs spell; bytes that form no character read as U+FFFD."""
        return self._spell(self.labels, ids).decode(errors="replace")

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        return self._spell(self.decimals, ids)[:-1]

    @staticmethod
    def _spell(runs: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
        values, first, length = runs
        return take_runs(values, first[ids], length[ids]).tobytes()


def _runs(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    length = np.array([len(x) for x in parts])
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(length) - length, length


@lru_cache(maxsize=2)
def codec(tokenizer: str) -> Codec:
    return Codec(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; null and empty texts have no ids."""
    return _with_codec(docs, tokenizer, id_column, text_column, "ids array<int>",
                       lambda coder, ids: [ids.astype(np.int32)])


def round_trip(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of every row's ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8).
    """
    return _with_codec(
        docs, tokenizer, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda coder, ids: [len(ids), hashlib.sha256(coder.decimal(ids)).hexdigest(),
                            hashlib.sha256(coder.decode(ids).encode()).hexdigest()])


def _with_codec(docs: DataFrame, tokenizer: str, id_column: str, text_column: str, columns: str, of) -> DataFrame:
    """Apply ``of(codec, ids)``, which gives the values of ``columns``, to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    names = [c.split()[0] for c in columns.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                ids, texts = coder.chunks.tokens(data, bounds)
                found = [of(coder, ids[a:b]) for a, b in zip(texts[:-1], texts[1:])]
                yield pa.record_batch([batch.column("doc_id").slice(row, len(found)), *map(pa.array, zip(*found))],
                                      ["doc_id", *names])

    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")
