"""Merge-type SentencePiece encoding by a table of prefixes, and decoding.

Merging is deterministic, and a part of a result that lies between two of its borders is the
result for its own text.  So every prefix of a text has one last token.  An automaton names
the pieces that end at each place; the last token there is the one piece that is compatible
with the last token of the prefix before it.  Read from the end, these tokens are the encoding.

Two tokens are compatible if no merge crosses their border.  That is found without merging:
the later of the merges next to the border is undone until both sides are single characters,
and no piece across the border may have come earlier than what was undone.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tideline.llm.chunk_table import take_runs

#: How the library writes a space.
BLANK = "▁"
#: Words with the blanks before them.  No piece holds a blank behind another character, so no merge crosses their borders.
WORDS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
WORD_START = re.compile(f"(?<=[^{BLANK}]){BLANK}")
#: Words and token pairs that a worker remembers before it starts afresh, and characters of a text split at once.
MAX_WORDS, MAX_PAIRS, SLICE_CHARS = 500_000, 1_000_000, 1_000_000

# The library replaces each byte that forms no character, not each run of them.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def model_bytes(file_name: str, folder: str | None = None) -> bytes:
    """Content of a model file; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        return f.read()


class PrefixEncoder(dict):
    """A table from words to their ids as little-endian 32-bit integers, filled when a word is first looked up.

    Reads merge-type models with byte fallback whose texts get a blank in front and are
    otherwise left as they are; other models are refused.
    """

    def __init__(self, model: bytes):
        super().__init__()
        spec = model_format.ModelProto.FromString(model)
        kinds = spec.SentencePiece.Type
        pieces = {p.piece: (-p.score, len(p.piece), i) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or rules.precompiled_charsmap
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces) or any(map(WORD_START.search, pieces))):
            raise ValueError("not a merge-type model with byte fallback and unchanged texts")
        self.bytes_of = [int(p.piece[1:-1], 16).to_bytes() if p.type == kinds.BYTE else
                         p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL else b"" for p in spec.pieces]
        self.byte_ids = {self.bytes_of[i][0]: i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        length = np.array([len(b) for b in self.bytes_of])
        self.spelling = np.frombuffer(b"".join(self.bytes_of), np.uint8), np.cumsum(length) - length, length
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (spec.trainer_spec.bos_id, spec.trainer_spec.eos_id))

        self.ids = {piece: place[2] for piece, place in pieces.items()}
        self.turn: dict[str, float] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(pieces, key=pieces.get):
            if len(piece) > 1:
                borders = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
                parts = next((p for p in borders if all(len(x) == 1 or x in self.turn for x in p) and self._compatible(*p)), None)
                if parts is None:  # no merges lead to this piece
                    continue
                self.turn[piece], self.parts[piece] = pieces[piece][0], parts
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the tokens stay apart; of merges with equal scores the left one comes first."""
        before, included = float("inf"), False
        while True:
            turn = self.turn.get(left + right)
            if turn is not None and (turn < before or included and turn == before):
                return False
            if len(right) > 1 and (len(left) == 1 or self.turn[right] >= self.turn[left]):
                before, included, right = self.turn[right], True, self.parts[right][0]
            elif len(left) > 1:
                before, included, left = self.turn[left], False, self.parts[left][1]
            else:
                return True

    def _follows(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._compatible(left, right)
        return known

    def tokens(self, word: str) -> list[str]:
        """The pieces of a word; characters without a piece stand for themselves."""
        last = ["", *word]  # of each prefix
        for end, piece in self.automaton.iter(word):
            start = end + 1 - len(piece)
            if not start or self._follows(last[start], piece):
                last[end + 1] = piece
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for token in self.tokens(word):
            ids += [self.ids[token]] if token in self.ids else [self.byte_ids[b] for b in token.encode()]
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = np.array(ids, "<u4").tobytes()
        return self[word]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with the begin and end ids, as little-endian 32-bit integers."""
        text = (BLANK + text if text else "").replace(" ", BLANK)
        found, start = [self.begin], 0
        while start < len(text):
            border = WORD_START.search(text, start + SLICE_CHARS)
            end = border.start() if border else len(text)
            found.append(b"".join(map(self.__getitem__, WORDS.findall(text, start, end))))
            start = end
        return b"".join([*found, self.end])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank in front; begin, end and unknown ids say nothing."""
        values, first, length = self.spelling
        ids = ids[length[ids] > 0]
        text = take_runs(values, first[ids], length[ids]).tobytes()
        if len(ids) and ids[0] != self.byte_ids[32]:  # a blank spelled as a byte stays
            text = text.removeprefix(b" ")
        return text.decode(errors="each-byte")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PrefixEncoder:
    return PrefixEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of ``docs``, with begin and end ids; null and empty texts have only these."""
    return _with_encoder(docs, model, id_column, text_column, "ids array<int>",
                         lambda coder, ids: [np.frombuffer(ids, "<i4")])


def round_trip(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of every row's ids and of the text decoded from them.

    Columns: doc_id, n_tokens (begin and end included), ids_sha256 (of the ids as
    little-endian 32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).
    Null texts read as empty ones; repeated rows and rows without an id each get their own.
    """
    return _with_encoder(
        docs, model, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda coder, ids: [len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                            hashlib.sha256(coder.decode(np.frombuffer(ids, "<u4")).encode()).hexdigest()])


def _with_encoder(docs: DataFrame, model: bytes, id_column: str, text_column: str, columns: str, of) -> DataFrame:
    """Apply ``of(encoder, ids)``, which gives the values of ``columns``, to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    names = [c.split()[0] for c in columns.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            if batch.num_rows:
                found = [of(coder, coder.encode(text.as_py() or "")) for text in batch.column("text")]
                yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*found))], ["doc_id", *names])

    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")
