"""Score texts for toxicity with a sparse logistic regression over hashed word sequences.

Features are single words, pairs of neighbours and pairs with one word between them, each
present or not.  FTRL-proximal learning gives every feature its own learning rate, and its
L1 penalty leaves weights only for the telling ones, so the model is small to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.chunk_table import mixed, text_slices
from tideline.llm.labelled import training_sample
from tideline.llm.word_hashes import hash_words

SLOT_BITS = 20
#: The slot of the intercept, after those of features.
INTERCEPT = 1 << SLOT_BITS


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every word, pair and skip pair of a slice of texts, with repeats."""
    words, ends = hash_words(data, bounds)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    texts, slots = [text], [words]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        texts.append(text[gap:][same])
        slots.append((words[:-gap] * np.uint64(2 * gap + 1) + mixed(words[gap:]))[same])
    return np.concatenate(texts), (mixed(np.concatenate(slots)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def fit(texts: pa.ChunkedArray, labels: np.ndarray, choose_l1: float = 20.0, weigh_l1: float = 1.0,
        least_texts: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Slots with a weight, and their weights, learned from labelled texts.

    A first pass with the penalty ``choose_l1`` finds the telling slots among those that at
    least ``least_texts`` of the texts have.  So strong a penalty also shrinks their weights,
    so a second pass over these slots alone weighs them anew with ``weigh_l1``.
    """
    rows = [np.array([INTERCEPT])] * len(labels)
    at = 0
    for part in texts.chunks:
        for row, data, bounds in text_slices(part):
            text, slot = features(data, bounds)
            pairs = np.unique((text << SLOT_BITS) | slot)
            cut = np.searchsorted(pairs, np.arange(len(bounds)) << SLOT_BITS)
            for i in range(len(bounds) - 1):
                rows[at + row + i] = np.append(pairs[cut[i]:cut[i + 1]] & (INTERCEPT - 1), INTERCEPT).astype(np.int32)
        at += len(part)
    texts_with = np.zeros(INTERCEPT + 1, np.int64)
    for slots in rows:
        texts_with[slots] += 1
    chosen = texts_with >= least_texts
    for l1 in (choose_l1, weigh_l1):
        chosen[INTERCEPT] = True
        rows = [slots[chosen[slots]] for slots in rows]
        weights = learn(rows, labels, l1)
        chosen = weights != 0
    kept = np.flatnonzero(weights)
    return kept, weights[kept]


def learn(rows: list[np.ndarray], labels: np.ndarray, l1: float, epochs: int = 8, alpha: float = 1.0,
          beta: float = 1.0) -> np.ndarray:
    """Weights of all slots by FTRL-proximal, from the slots of each labelled text."""
    z, n = np.zeros(INTERCEPT + 1), np.zeros(INTERCEPT + 1)

    def weight(slots: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[slots]) - l1, 0) * np.sign(z[slots])
        return -pull * alpha / (beta + np.sqrt(n[slots]))

    order = np.random.Generator(np.random.PCG64(5))
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            slots = rows[i]
            w = weight(slots)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            square = slope * slope
            z[slots] += slope - (np.sqrt(n[slots] + square) - np.sqrt(n[slots])) / alpha * w
            n[slots] += square
    return weight(slice(None))


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit on a sample of at most ``rows`` labelled documents, which the driver holds in memory."""
    sample = training_sample(docs, labels, "toxic", rows).toArrow()
    return fit(sample["text"], sample["label"].to_numpy())


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that the whole text is toxic.

    Null and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(INTERCEPT + 1)
        weights[shared.value[0]] = shared.value[1]
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, bounds in text_slices(batch.column("text")):
                text, slot = features(data, bounds)
                telling = weights[slot] != 0
                pairs = np.unique((text[telling] << SLOT_BITS) | slot[telling])
                total = np.bincount(pairs >> SLOT_BITS, weights[pairs & (INTERCEPT - 1)], len(bounds) - 1)
                scores.append(1 / (1 + np.exp(-np.clip(total + weights[INTERCEPT], -30, 30))))
            yield pa.record_batch([batch.column("doc_id"), np.concatenate(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
