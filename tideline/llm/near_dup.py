"""Group near-duplicate documents by weighted MinHash.

Documents are weighted sets of shingles of five words.  A shingle's weight grows with
its repeats in the document and its rarity in the corpus.  Improved consistent weighted
sampling draws samples that two documents share with a chance equal to their weighted
Jaccard similarity; four samples make a band, and documents that share a band are
candidates.  The weighted Jaccard similarity of the whole texts decides, and chains of
links form the classes.  Each band is compared with one pivot after another until all
its pairs are either compared or in one class, so that large groups need few comparisons
and the classes are still those of comparing all pairs.

Exact copies are one text throughout, so large groups of them cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideline.llm.chunk_table import mixed, text_slices
from tideline.llm.common import row_key, text_of
from tideline.llm.word_hashes import hash_sequences, hash_words
from tideline.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 4
#: Document frequencies are counted in this many cells, whatever the size of the corpus.
CELLS = 1 << 18
#: How much heavier a rare shingle is than one that every document has.  Small, because a large
#: group of near copies makes its own shingles frequent, and its edits must not outweigh them.
RARITY = 0.2
#: Bits of a shingle's hash kept beside the number of its text.
HASH_BITS = 44


def _text_key() -> Column:
    """Equal texts, and no others but for a chance of 2**-64, share this key; null is the empty text."""
    return F.xxhash64(text_of())


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle) of a slice as sorted integers, and the count of each."""
    hashes, text = hash_sequences(*hash_words(data, bounds), SHINGLE_WORDS)
    keys = np.sort((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Weight factor of the shingles in each cell, from the document frequencies over all of ``docs``.

    The result has ``CELLS`` numbers for any corpus: a cell holds many rare shingles,
    and stands out only where one of them is frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, data, bounds in text_slices(batch.column("text")):
                cells += np.bincount((_shingles(data, bounds)[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(cells)
        yield pa.record_batch([np.append(used, -1), np.append(cells[used], texts)], ["cell", "documents"])

    counts = docs.select("text").mapInArrow(count, "cell long, documents long").groupBy("cell").agg(F.sum("documents"))
    cell, documents = (x.to_numpy() for x in counts.toArrow().columns)
    total = max(int(documents[cell < 0].sum()), 1)
    frequency = np.full(CELLS, 1 / CELLS)
    frequency[cell[cell >= 0]] = documents[cell >= 0] / total
    return (1 + RARITY * np.clip(np.log(1 / frequency) / np.log(1000), 0, 1)).astype(np.float32)


def _weights(keys: np.ndarray, repeats: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return rarity[(keys % np.uint64(CELLS)).astype(np.int64)] * (1 + np.log(repeats, dtype=np.float32))


class WeightedSampler:
    """Improved consistent weighted sampling, with randomness from tables that shingles index by their hash."""

    ENTRIES = 1 << 14

    def __init__(self, samples: int, seed: int = 7):
        random = np.random.Generator(np.random.PCG64(seed))
        shape = (samples, self.ENTRIES)
        self.step = random.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self.offset = random.random(shape, np.float32)
        self.factors = random.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each sample its value for every text, whose shingles begin at ``starts``."""
        log_weight = np.log(weights)
        for step, log_c, offset, factor in zip(self.step, self.log_c, self.offset, self.factors):
            hashed = shingles * factor
            entry = (hashed >> np.uint64(50)).astype(np.int64)
            r, b = step[entry], offset[entry]
            log_a = log_c[entry] - r * (np.floor(log_weight / r + b) - b + 1)
            # The least log_a wins.  As sortable bits before the shingle's hash, it also names the sampled
            # pair of shingle and level, as either fixes log_a.
            bits = log_a.view(np.int32)
            rank = (bits ^ ((bits >> 31) | np.int32(-1 << 31))).view(np.uint32).astype(np.uint64)
            yield np.minimum.reduceat((rank << np.uint64(32)) | ((hashed >> np.uint64(18)) & np.uint64(0xFFFFFFFF)), starts)


def band_keys(docs: DataFrame, rarity) -> DataFrame:
    """(text_key, row, weight, keys) per row of ``docs`` (text_key, row, text): the mean weight of its shingles and a key for each band.

    Texts without words have no keys.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * BAND_SAMPLES)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                shingles, repeats = _shingles(data, bounds)
                text = (shingles >> np.uint64(HASH_BITS)).astype(np.int64)
                starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
                keys = np.zeros((len(starts), BANDS), np.uint64)
                rows = len(bounds) - 1
                weight = np.zeros(rows, np.float32)
                if len(starts):
                    plain = shingles & np.uint64((1 << HASH_BITS) - 1)
                    weights = _weights(shingles, repeats, rarity.value)
                    weight[text[starts]] = np.add.reduceat(weights, starts) / np.diff(np.append(starts, len(text)))
                    for i, values in enumerate(sampler(mixed(plain), weights, starts)):
                        band = i // BAND_SAMPLES
                        keys[:, band] = mixed(keys[:, band] + values + np.uint64(band))
                filled = np.zeros(rows, np.int32)
                filled[text[starts]] = BANDS
                yield pa.record_batch(
                    [batch.column("text_key").slice(row, rows), batch.column("row").slice(row, rows), pa.array(weight),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum(filled)).astype(np.int32), keys.view(np.int64).ravel())],
                    ["text_key", "row", "weight", "keys"])

    return docs.select("text_key", "row", "text").mapInArrow(sign, "text_key long, row long, weight float, keys array<long>")


def shared_bands(texts: DataFrame) -> DataFrame:
    """(text_key, row, typical, keys) of the texts that share a band with others, with the keys of those bands.

    ``texts`` has a row for each distinct text.  The original of edited copies is the most
    ``typical`` of them: it shares its bands with most others and has no rare shingles of its own.
    """
    members = texts.select("text_key", "row", "weight", F.explode("keys").alias("key"))
    crowded = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return members.join(crowded, "key").groupBy("text_key", "row").agg(
        F.struct(F.sum("members").alias("met"), (-F.min("weight")).alias("common")).alias("typical"),
        F.collect_list("key").alias("keys"))


def next_pivots(members: DataFrame, most: int) -> DataFrame:
    """(key, pivot, pivot_root, pivot_known): the most typical ``members`` of each band outside its largest class.

    A band with up to ``most`` members outside puts all of them forward, others about
    ``most`` of them; one whose members are all in one class, none.
    """
    classes = members.groupBy("key", "root").agg(F.count("*").alias("size"), F.max("typical").alias("best"))
    bands = classes.groupBy("key").agg(
        F.max(F.struct("size", -F.col("best.met"), -F.col("best.common"), "root")).alias("largest"), F.sum("size").alias("all"))
    outside = members.join(bands.where("all > largest.size"), "key").where("root != largest.root")
    part = F.when(F.col("all") - F.col("largest.size") <= most, F.col("text_key")).otherwise(F.pmod("text_key", F.lit(most)))
    return (outside.groupBy("key", part.alias("part")).agg(F.max(F.struct("typical", "text_key")).alias("pivot"))
            .select("key", F.col("pivot.text_key").alias("text_key"))
            .join(members.select("key", "text_key", "root", "known"), ["key", "text_key"])
            .toDF("key", "pivot", "pivot_root", "pivot_known"))


def similarities(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """(text_key, pivot, similarity): the weighted Jaccard similarity of the ``texts`` (text_key, text) of each pair."""
    both = (pairs.select("text_key", "pivot")
            .join(texts.select(F.col("text_key").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
            .join(texts, "text_key").select("text_key", "pivot", "text", "pivot_text"))

    def weighted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, weights = [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
        for row, data, bounds in text_slices(column):
            found, repeats = _shingles(data, bounds)
            keys.append(found + (np.uint64(row) << np.uint64(HASH_BITS)))
            weights.append(_weights(found, repeats, rarity.value))
        return np.concatenate(keys), np.concatenate(weights).astype(np.float64)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, a_weight), (b, b_weight) = weighted(batch.column("text")), weighted(batch.column("pivot_text"))
            shared, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            per_row = lambda keys, weight: np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), weight, batch.num_rows)
            common = per_row(shared, np.minimum(a_weight[in_a], b_weight[in_b]))
            similarity = common / (per_row(a, a_weight) + per_row(b, b_weight) - common)
            yield batch.select(["text_key", "pivot"]).append_column("similarity", pa.array(similarity))

    return both.mapInArrow(verify, "text_key long, pivot long, similarity double")


def too_far_apart(a: Column, b: Column, least: float = SIMILARITY) -> Column:
    """Whether two texts cannot be similar, from maps of other texts to their similarity with each.

    One minus the similarity is a metric: texts whose distances to a third differ by more
    than a link may measure are further apart than that themselves.
    """
    return F.coalesce(F.exists(F.map_keys(a), lambda third: F.abs(a[third] - b[third]) > 1 - least + 1e-6), F.lit(False))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of the undirected ``links`` (a, b): the least node each is connected with.

    Every round first hangs larger neighbours, then smaller ones, under the least
    neighbour, until nothing moves; rounds grow with the logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    sign = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialize(smaller.union(least.select("a", "root")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = now


def similar_classes(shared: DataFrame, docs: DataFrame, rarity) -> DataFrame:
    """(node, root): the classes that comparing all pairs of texts with a common band would give, for texts not alone in theirs.

    A pivot is compared with all members of its band that are not in its class yet, and
    has then done its part there.  A band is finished when the members left are in one
    class.  Every round allows more pivots, so rounds grow with the logarithm of a band.
    """
    # Rows that repeat both id and text come together in this join, and one of them stands for the text.
    texts = materialize(docs.join(shared.select("text_key", "row").hint("shuffle_hash"), ["text_key", "row"])
                        .select("text_key", "row", "text").dropDuplicates(["text_key", "row"]).select("text_key", "text"), "candidate-texts")
    left = shared.select("text_key", "typical", F.explode("keys").alias("key"), F.lit(None).cast("map<long,double>").alias("known"))
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    most, compared = 1, None
    while True:
        members = materialize(left.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
                              .withColumn("root", F.coalesce("root", "text_key")), "band-members")
        pivots = materialize(next_pivots(members, most), "pivots")
        if pivots.isEmpty():
            return roots
        pairs = (members.join(pivots, "key").where((F.col("root") != F.col("pivot_root")) & ~too_far_apart(F.col("known"), F.col("pivot_known")))
                 .select(F.greatest("text_key", "pivot").alias("text_key"), F.least("text_key", "pivot").alias("pivot")).distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["text_key", "pivot"], "left_anti")
        found = materialize(similarities(materialize(pairs, "candidate-pairs"), texts, rarity), "similarities")
        links = found.where(F.col("similarity") >= SIMILARITY).select("text_key", "pivot")
        if not links.isEmpty():
            roots = connected_components(links.union(roots).toDF("a", "b"))
        used = pivots.select("key", F.col("pivot").alias("text_key"))
        left = (members.drop("root").join(pivots.select("key").distinct(), "key", "left_semi")
                .join(used, ["key", "text_key"], "left_anti"))
        if compared is None:
            # Each text remembers how similar it is to the first pivots of its bands.
            ends = found.union(found.select("pivot", "text_key", "similarity")).toDF("text_key", "third", "similarity")
            first = members.join(pivots.select("key", F.col("pivot").alias("third")), "key").select("text_key", "third").distinct()
            similarity = F.when(F.col("text_key") == F.col("third"), 1.0).otherwise(F.col("similarity"))
            known = (first.join(ends, ["text_key", "third"], "left").groupBy("text_key")
                     .agg(F.collect_list(F.struct("third", similarity.alias("similarity"))).alias("known")))
            left = left.drop("known").join(known.withColumn("known", F.map_from_entries("known")), "text_key", "left")
        compared = found.select("text_key", "pivot") if compared is None else compared.union(found.select("text_key", "pivot"))
        most *= 8


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, row_key, class_id, kept) for every row of ``docs``.

    Rows with one ``class_id``, the least id among them, are copies or near copies of
    each other; a document without any has a class of its own.  One row of each class is
    ``kept``: that with the least id, null first, and then text key; exact repeats of it
    are marked alike.  Where one id stands for two texts, two classes can have its name.
    Texts without words, null included, are copies if they are equal.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).select(
        "doc_id", "text", _text_key().alias("text_key"), F.xxhash64("doc_id").alias("row"), row_key().alias("row_key"))
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(rows))
    signed = band_keys(rows, rarity).groupBy("text_key").agg(F.min(F.struct("row", "weight", "keys")).alias("one"))
    shared = materialize(shared_bands(materialize(signed.select("text_key", "one.*"), "band-keys")), "shared-bands")
    roots = similar_classes(shared, rows, rarity).withColumnRenamed("node", "text_key")

    placed = (rows.select("doc_id", "row_key", "text_key").join(roots, "text_key", "left")
              .withColumn("root", F.coalesce("root", "text_key")))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("doc_id", "row_key")).alias("first"))
    return placed.join(classes, "root").select(
        "doc_id", "row_key", "class_id", (F.col("row_key") == F.col("first.row_key")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each class of near duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("row_key").alias("__key")).distinct()
    order = Window.partitionBy("__key").orderBy("__key")
    return (docs.withColumn("__key", row_key()).join(kept, "__key").withColumn("__copy", F.row_number().over(order))
            .where("__copy = 1").drop("__key", "__copy"))
