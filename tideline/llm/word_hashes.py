"""Words of texts as arrays of 64-bit hashes, for operators that count or compare them."""

from __future__ import annotations

import numpy as np

from tideline.llm.chunk_table import hash_runs

#: Bytes of words, ASCII letters in lower case; all others, which part words, become 0.
_WORD_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                       for b in range(256)], np.uint8)


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice of texts, and the bounds of each text's words among them.

    Words are runs of digits, ASCII letters in either case and characters beyond ASCII.
    """
    letters = _WORD_BYTE[data]
    inside = letters != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    chars = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    return hash_runs(letters, starts, starts + chars), np.searchsorted(starts, bounds)


def hash_sequences(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of the text that each is in.

    A text with fewer words, but not none, has one run of them all.
    """
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words))
    left = bounds[1:][text] - place
    kept = (left >= size) | ((count[text] < size) & (place == bounds[:-1][text]))
    place, left, text = place[kept], left[kept], text[kept]
    padded = np.append(words, np.zeros(size, np.uint64))
    hashes = np.zeros(len(place), np.uint64)
    for i in range(size):
        word = np.where(i < left, padded[place + i], np.uint64(0))
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    return hashes ^ (hashes >> np.uint64(32)), text
