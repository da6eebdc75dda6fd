"""Token ids in files that give any token directly.

The ids of a block are directly addressable codes.  Level 0 holds the low byte of every
id, and a bitmap tells which ids go on; level 1 holds the next byte of those, and so on.
A rank directory counts the bitmap's ones before every 512th bit, so the place of an id's
next byte is found without decoding its neighbours, and small ids take a single byte.

A file is a Parquet file with one row per block, which names its documents and their
ends.  Blocks follow each other in the order of document ids, so the whole folder is one
long sequence of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideline.llm.chunk_table import library_table, text_slices

RANK_BITS = 512
SCHEMA = ("part int, block int, documents array<{id}>, ends array<long>, tokens long, "
          "levels array<binary>, goes_on array<binary>, ranks array<binary>")


class DirectCodes:
    """Directly addressable codes of a sequence of ids."""

    def __init__(self, levels: list[np.ndarray], goes_on: list[np.ndarray], ranks: list[np.ndarray]):
        self.levels, self.goes_on, self.ranks = levels, goes_on, ranks

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        levels, goes_on, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            more = rest > 0xFF
            levels.append((rest & 0xFF).astype(np.uint8))
            goes_on.append(np.packbits(more, bitorder="little"))
            before = np.append(0, np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64))) \
                if len(more) else np.zeros(1)
            ranks.append(before.astype(np.uint32))
            if not more.any():
                return cls(levels, goes_on, ranks)
            rest = rest[more] >> 8

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, read from one byte and at most 64 bytes of bitmap on each level."""
        value = 0
        for level, (low, bits, ranks) in enumerate(zip(self.levels, self.goes_on, self.ranks)):
            value |= int(low[place]) << 8 * level
            if not bits[place >> 3] >> (place & 7) & 1:
                return value
            place = self._rank(bits, ranks, place)
        raise ValueError("an id goes on beyond the last level")

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end``, found by the rank of the first and then read in a row."""
        ids, at = np.zeros(end - start, np.uint32), np.arange(end - start)
        for level, (low, bits, ranks) in enumerate(zip(self.levels, self.goes_on, self.ranks)):
            ids[at] |= low[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start >> 3
            more = np.unpackbits(bits[first:(end + 7) >> 3], bitorder="little")[start - 8 * first:end - 8 * first].astype(bool)
            at = at[more]
            if not len(at):
                break
            start = self._rank(bits, ranks, start)
            end = start + len(at)
        return ids

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """How many of the ids before ``place`` go on."""
        known = place // RANK_BITS
        return int(ranks[known]) + int(np.unpackbits(
            bits[known * RANK_BITS // 8:(place >> 3) + 1], bitorder="little")[:place - known * RANK_BITS].sum())


def token_blocks(docs: DataFrame, tokenizer: str, end_token: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Blocks of encoded documents in ascending order of id, ready to be written as Parquet.

    ``end_token`` closes every document.  Null and empty texts have no other token.  Null
    ids come first; rows that share an id follow each other by text, and each keeps its place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
            .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, block = library_table(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                ids, ends = table.tokens(data, bounds)
                ids = np.insert(ids, ends[1:], end_token)
                ends = ends[1:] + np.arange(1, len(ends))
                codes = DirectCodes.of(ids)
                binary = lambda arrays: pa.array([[x.tobytes() for x in arrays]], pa.list_(pa.binary()))
                documents = batch.column("doc_id").slice(row, len(ends))
                yield pa.record_batch(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), documents),
                     pa.array([ends], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                     binary(codes.levels), binary(codes.goes_on), binary(codes.ranks)],
                    ["part", "block", "documents", "ends", "tokens", "levels", "goes_on", "ranks"])
                block += 1

    return rows.mapInArrow(write, SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString()))


def codes_of(block) -> DirectCodes:
    """The codes of a block read from a file, a row with ``levels``, ``goes_on`` and ``ranks``."""
    return DirectCodes([np.frombuffer(x, np.uint8) for x in block.levels],
                       [np.frombuffer(x, np.uint8) for x in block.goes_on],
                       [np.frombuffer(x, np.uint32) for x in block.ranks])


def block_starts(blocks: DataFrame) -> DataFrame:
    """(part, block, tokens, start) of every block; ``start`` is the number of tokens before it in the whole folder."""
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # a row for each file
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.select("part", "block", "tokens").withColumn("start", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .join(parts.select("part", before.alias("before")), "part")
            .select("part", "block", "tokens", (F.col("start") + F.col("before")).alias("start")))


def token_at(blocks: DataFrame, place: int) -> int:
    """The token at ``place`` in the whole folder, counted from 0, without decoding any other.

    Spark finds the block by the blocks' sizes and reads only that one's codes.
    """
    found = block_starts(blocks).where((F.col("start") <= place) & (F.col("start") + F.col("tokens") > place)).first()
    if found is None:
        raise IndexError(f"no token at {place}")
    codes = blocks.where((F.col("part") == found.part) & (F.col("block") == found.block)).select("levels", "goes_on", "ranks").first()
    return codes_of(codes)[place - found.start]


def read_documents(blocks: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of tokens before it in the whole folder, ``ids_crc32`` the
    checksum of its ids as little-endian 32-bit integers, both with the end tokens.
    """
    starts = block_starts(blocks)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                codes, bounds = codes_of(block), np.append(0, block.ends)
                ids = codes.read(0, int(bounds[-1]))
                yield pd.DataFrame({
                    "part": block.part, "block": block.block, "doc_id": block.documents, "first": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]})

    kind = blocks.schema["documents"].dataType.elementType.simpleString()
    documents = blocks.mapInPandas(read, f"part int, block int, doc_id {kind}, first long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
