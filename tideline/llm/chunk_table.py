"""Tokenize texts by looking up their chunks, each distinct chunk being encoded once.

A text is cut before every space that a visible character follows, and between an ASCII
letter and a mark or blank behind it.  Tokenizers that split texts before merging always
split there too, so the tokens of a text are those of its chunks in a row.  Chunks are told apart by 64-bit hashes over whole arrays of bytes;
only chunks not seen before by a worker reach the encoder, as strings.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once, unless a single text is longer.
SLICE_BYTES = 2_000_000
#: Chunks a table keeps before it starts afresh, which bounds a worker's memory.
MAX_CHUNKS = 1_500_000

#: First bytes of characters that may be white space: controls, the space, and lead bytes of wider blanks.
_MAY_BE_BLANK = np.isin(np.arange(256), [*range(0, 33), 0xC2, 0xE1, 0xE2, 0xE3])

_LETTER = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)])
#: ASCII other than letters and digits, without the bar, which special tokens have inside.
_MARK = np.array([b < 128 and not chr(b).isalnum() and chr(b) != "|" for b in range(256)])


def text_slices(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of an Arrow column, null as empty, in slices: (first row, bytes, row bounds within the bytes)."""
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(part.buffers()[1], np.int64, len(part) + 1, part.offset * 8) if len(part) else np.zeros(1, np.int64)
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(part):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
            yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
            row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Pseudo-random 64-bit values of integers (splitmix64)."""
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_places = mixed(np.arange(1 << 10, dtype=np.uint64))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs [start, end), which must tile ``data`` or leave out only zeroed bytes.

    Each byte is multiplied by a random number of its place in the run, so two given
    runs collide with a chance below 2**-56.
    """
    global _places
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((np.append(starts[1:], len(data)) - starts).max())
    if longest > len(_places):
        _places = mixed(np.arange(1 << longest.bit_length(), dtype=np.uint64))
    place = np.arange(int(starts[0]), len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    sums = np.add.reduceat(_places[place] * data[starts[0]:], starts - starts[0])
    return sums + mixed((ends - starts).astype(np.uint64))


def take_runs(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[first:first + length]``."""
    before = np.cumsum(length) - length
    return values[np.repeat(first - before, length) + np.arange(int(length.sum()))]


class ChunkTable:
    """Token ids of every chunk seen so far, or with ``keep_ids=False`` only their number, as sorted arrays.

    ``fold`` may replace bytes of a slice by others that have the same tokens, so that fewer chunks differ.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep_ids: bool = True,
                 fold: Callable[[np.ndarray], np.ndarray] = lambda data: data):
        self.encode, self.keep_ids, self.fold = encode, keep_ids, fold
        self._clear()

    def _clear(self) -> None:
        self.keys, self.first, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, keys: np.ndarray, texts: list[str]) -> None:
        found = self.encode(texts)
        length = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(length) - length
        if self.keep_ids:
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum()))])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.first, self.length = np.concatenate([self.first, first])[order], np.concatenate([self.length, length])[order]

    def chunks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of a slice's chunks in this table, in order, and where each text's chunks begin and end among them."""
        data = self.fold(data)
        cut = data == 32
        cut[:-1] &= ~_MAY_BE_BLANK[data[1:]]
        filled = bounds[1:] > bounds[:-1]
        cut[bounds[1:][filled] - 1] = False
        cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[bounds[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        distinct, sample, which = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > MAX_CHUNKS:
            self._clear()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._add(distinct[new], [raw[starts[i]:ends[i]].decode() for i in sample[new]])
        return np.searchsorted(self.keys, distinct)[which], np.searchsorted(starts, bounds)

    def tokens(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a slice in a row, and the bounds of each text's."""
        slots, texts = self.chunks(data, bounds)
        length = self.length[slots]
        return take_runs(self.ids, self.first[slots], length), np.append(0, np.cumsum(length))[texts]


@lru_cache(maxsize=2)
def library_table(tokenizer: str, keep_ids: bool = True) -> ChunkTable:
    """A worker's table for a tokenizer given as JSON text, whose chunks the tokenizers library encodes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()
    spec = json.loads(tokenizer)
    special = [t["content"].lower().encode() for t in spec["added_tokens"]]

    def lower(data: np.ndarray) -> np.ndarray:
        """ASCII capitals as small letters, except before wider characters, which may join them, and beside special tokens."""
        capital = (data >= ord("A")) & (data <= ord("Z"))
        capital[:-1] &= data[1:] < 128
        lowered = data + capital.astype(np.uint8) * np.uint8(32)
        raw = lowered.tobytes()
        return data if any(s in raw for s in special) else lowered

    folds = {"fold": lower} if '"Lowercase"' in json.dumps(spec["normalizer"]) else {}
    return ChunkTable(lambda texts: [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)], keep_ids, **folds)
