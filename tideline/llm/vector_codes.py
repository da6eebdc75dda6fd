"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has its own small codebook, fitted
by repeated assignment and averaging.  All figures are whole numbers, so the result does not
depend on how the rows are spread or added up.

The nearest entry is found by Orchard's search: each entry keeps a list of all entries by their
distance from it.  A search walks down the list of the best entry so far, jumps to the list of
any better one that it meets, skips entries already measured, and stops at entries further
than twice the current distance away, as these cannot be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize

#: Greatest size of a whole-number component, so that squared distances of parts fit 64 bits.
MAX_COMPONENT = 2 ** 27


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point, ties to the lower index, and its squared distance."""
    between = np.square(entries[:, None] - entries[None]).sum(axis=2)
    neighbours = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    distance = np.square(points - entries[0]).sum(axis=1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    place, searching = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(searching):
        entry = neighbours[best[searching], place[searching]]
        near = between[best[searching], entry] <= 4 * distance[searching]  # squares, so four times
        searching, entry = searching[near], entry[near]
        place[searching] += 1
        new = ~visited[searching, entry]
        rows, entry = searching[new], entry[new]
        visited[rows, entry] = True
        to_entry = np.square(points[rows] - entries[entry]).sum(axis=1)
        better = (to_entry < distance[rows]) | (to_entry == distance[rows]) & (entry < best[rows])
        rows = rows[better]
        best[rows], distance[rows], place[rows] = entry[better], to_entry[better], 0
        searching = searching[place[searching] < len(entries)]
    return best, distance


def _whole_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, as (part, vector, place) of a batch of vectors."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) > MAX_COMPONENT:
        raise ValueError(f"vector components must stay within {MAX_COMPONENT / scale}")
    return values.astype(np.int64).reshape(len(vectors), parts, -1).swapaxes(0, 1)


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is present and holds only finite numbers."""
    return vectors.where(F.col(vector_column).isNotNull() & F.forall(
        vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))  # NaN is greater than infinity


def first_codebooks(vectors: DataFrame, parts: int, entries: int, scale: int) -> list[np.ndarray]:
    """A codebook for each part position: the parts of the ``entries`` vectors with the smallest ids."""
    first = [r.vector for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    return list(_whole_parts(pa.array(first, pa.list_(pa.float64())), parts, scale)) if first else []


def refined_codebooks(vectors: DataFrame, books: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """The codebooks after one round: every entry moved to the mean of its parts, rounded down.

    Each task adds up its own parts first, so what is shuffled and collected is of the size of the codebooks.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for part, points in enumerate(_whole_parts(batch.column("vector"), len(books), scale)):
                entry, _ = nearest_entries(points, books[part])
                np.add.at(sums[part], entry, points)
                counts[part] += np.bincount(entry, minlength=len(counts[part]))
        rows = [(part, entry, int(counts[part][entry]), sums[part][entry].tolist())
                for part in range(len(books)) for entry in np.flatnonzero(counts[part]).tolist()]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "entry", "n", "sums"])

    added = (vectors.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
             .select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
             .groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = [b.copy() for b in books]
    for r in added.collect():
        moved[r.part][r.entry, r.place] = int(r.total) // r.n
    return moved


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                 id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Code of every usable vector, and how far the codes are from the vectors.

    Columns: vec_id, code (the entry of each part, two hex digits each), error (squared
    distances of all parts, in whole numbers of 1/``scale``), label_error (the errors of all
    vectors with the same label) and codebooks_sha256 (of the entries' components).

    Rows without a usable vector are left out; repeated rows each get their code, and rows
    without a label form one group.  With fewer than ``entries`` vectors the codebooks are
    smaller, and without any the result is empty.  Vectors must have one length, a multiple of ``parts``.
    """
    rows = usable_vectors(vectors, vector_column).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    books = first_codebooks(rows, parts, entries, scale)
    for _ in range(rounds if books else 0):
        books = refined_codebooks(rows, books, scale)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.flat).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest_entries(points, books[part])
                         for part, points in enumerate(_whole_parts(batch.column("vector"), parts, scale))]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                                       pa.array(sum(distance for _, distance in found))], ["id", "label", "code", "error"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = materialize(rows.mapInArrow(encode, f"id {kind['id']}, label {kind['label']}, code string, error long"), "vector-codes")
    return _with_label_error(coded).select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                                           F.lit(digest).alias("codebooks_sha256"))


def _with_label_error(coded: DataFrame, salts: int = 16) -> DataFrame:
    """Attach the summed error of each label; the rows of a common label are spread over ``salts`` tasks."""
    totals = (coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
              .withColumn("of_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("id", "code"), F.lit(salts)).cast("int"))
    return salted.join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt")))
