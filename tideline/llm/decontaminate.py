"""Find benchmark passages in training texts with a positional inverted index.

The index holds postings (term, document, position) of the training words that occur
in the benchmark, and one closing posting per document that gives its length.  Every
window of 13 consecutive benchmark words is looked up by its rarest word: that word's
postings, shifted by its offset, give alignments of an item with a document.  The
postings of the item's other words, shifted likewise, are intersected with them, and
unbroken runs of 13 matches are exact occurrences.

Proximity matches are windows of which up to a quarter of the words are changed or
missing and the others are displaced by up to three places against each other.  Any five
words of such a window include two that are met, so the five rarest find it.

Everything runs on built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideline.llm.common import row_key, text_of
from tideline.session import materialize

WINDOW = 13
#: Places by which the words of a proximity match may be displaced against each other.
SPAN = 3
#: Runs of characters between words: ASCII other than digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def padded_words(text: Column) -> Column:
    """The words of a text between two stops: ``x`` at place 0 and an empty word after the last one.

    The word at place p >= 1 is the text's p-th word, so the empty word's place is the
    word count plus one, also for texts without words.
    """
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(F.lit("x "), lowered, F.lit(" ")), SEPARATORS, -1)


def item_words(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Rows (item, item_id, place, word, item_words) of the benchmark; items without words have none.

    Rows that share an id but not the text are searched apart and count as one item.
    A null id counts as an empty one.
    """
    words = padded_words(text_of(text_column))
    return (benchmark.select(row_key(id_column, text_column).alias("item"),
                             F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item_id"),
                             (F.size(words) - 2).alias("item_words"), F.posexplode(words).alias("place", "word"))
            .where("place > 0 and word != ''").distinct())


def build_index(docs: DataFrame, vocabulary: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings (term, doc, doc_id, place) of the words of ``vocabulary`` (word, term) in ``docs``."""
    return (docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("doc"),
                        F.posexplode(padded_words(text_of(text_column))).alias("place", "word"))
            .where("place > 0").join(vocabulary, "word").select("term", "doc", "doc_id", "place"))


def rarest_terms(items: DataFrame, postings: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item, term, offset): for every window of an item, its word with the fewest postings.

    Windows with a word that no document has are left out.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("postings"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    return (items.join(counts, "term", "left").fillna(0, ["postings"])
            .withColumn("rarest", F.min(F.struct("postings", "place", "term")).over(ahead))
            .where(F.col("place") <= F.greatest(F.lit(1), F.col("item_words") - window + 1))
            .where("rarest.postings > 0")
            .select("item", F.col("rarest.term").alias("term"), F.col("rarest.place").alias("offset")).distinct())


def near_passages(items: DataFrame, postings: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, near): the proximity matches of each document that has any, as (item_id, first, last) with places of words.

    A match is a window of ``window`` consecutive words of an item, or all words of a
    shorter one, of which at least three quarters stand in the document, all displaced
    alike within ``SPAN`` places.  Overlapping matches of an item are one.  Exact
    occurrences are among them, except of items with fewer than four words.
    """
    missing = F.floor(F.least("item_words", F.lit(window)) / 4).cast("int")
    items = items.where("item_words >= 4")
    counts = postings.groupBy("term").agg(F.count("*").alias("postings"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    seeds = (items.join(counts, "term", "left").fillna(0, ["postings"])
             .withColumn("words", F.collect_list(F.struct("postings", "place", "term")).over(ahead))
             .where(F.col("place") <= F.greatest(F.lit(1), F.col("item_words") - window + 1))
             .select("item", F.explode(F.slice(F.sort_array("words"), F.lit(1), missing + 2)).alias("word"))
             .where("word.postings > 0").select("item", F.col("word.term").alias("term"), F.col("word.place").alias("offset")).distinct())

    # A zone takes in two spans' worth of shifts and overlaps the next by half, so that every span lies in one.
    width = SPAN + 1
    zone = F.floor((F.col("place") - F.col("offset")) / width).cast("int")
    zones = (postings.join(seeds, "term").select("doc", "item", "offset", F.explode(F.array(zone - 1, zone)).alias("zone"))
             .groupBy("doc", "item", "zone").agg(F.min("offset").alias("least"), F.max("offset").alias("most"))
             .where("least < most").select("doc", "item", "zone"))
    wanted = zones.join(items.withColumnRenamed("place", "offset"), "item")
    shift = F.col("place") - F.col("offset")
    start = F.col("zone") * width
    met = (postings.join(wanted.hint("shuffle_hash"), ["doc", "term"]).where(shift.between(start, start + 2 * width - 1))
           .withColumn("span", F.explode(F.sequence(F.greatest(start, shift - SPAN), F.least(start + SPAN, shift))))
           .groupBy("doc", "item", "item_id", "item_words", "span", "offset")
           .agg(F.min("place").alias("first"), F.max("place").alias("last")))
    inside = Window.partitionBy("doc", "item", "item_id", "item_words", "span").orderBy("offset").rangeBetween(0, window - 1)
    matches = (met.select("doc", "item_id", F.count("*").over(inside).alias("words"), F.min("first").over(inside).alias("first"),
                          F.max("last").over(inside).alias("last"), (F.least("item_words", F.lit(window)) - missing).alias("least"))
               .where("words >= least").select("doc", "item_id", "first", "last").distinct())

    before = Window.partitionBy("doc", "item_id").orderBy("first", "last")
    opens = F.col("first") > F.coalesce(F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (matches.withColumn("opens", opens.cast("int")).withColumn("match", F.sum("opens").over(before))
            .groupBy("doc", "item_id", "match").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("item_id", "first", "last"))).alias("near")))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Per document row: doc_id, doc (its row key), n_words, n_hit, item_ids and near.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, which is
    ``window`` consecutive words of an item or all words of a shorter one.  ``item_ids``
    are the items with occurring windows, sorted as strings.  ``near`` lists the proximity
    matches (see ``near_passages``), which do not count as hits.  Documents without words
    (null and empty texts too) have no hits; repeated rows each get the same result; an
    empty benchmark hits nothing.  Only the id and text columns are read.
    """
    items = materialize(item_words(benchmark), "benchmark-words")
    terms = items.select("word").union(docs.sparkSession.createDataFrame([("",)], "word string")).distinct()
    vocabulary = materialize(terms.select("word", F.xxhash64("word").alias("term")), "benchmark-vocabulary")
    items = items.join(vocabulary, "word").drop("word")
    index = materialize(build_index(docs, vocabulary, id_column, text_column), "positional-index")
    closing = F.xxhash64(F.lit(""))
    postings = index.where(F.col("term") != closing).select("term", "doc", "place")

    rarest = materialize(rarest_terms(items, postings, window), "rarest-terms")
    aligned = (postings.join(rarest, "term").select("doc", "item", (F.col("place") - F.col("offset")).alias("shift"))
               .distinct())
    wanted = aligned.join(items, "item").select(
        "doc", "term", (F.col("place") + F.col("shift")).alias("place"), "item", "item_id", "item_words", "shift")
    met = postings.join(wanted.hint("shuffle_hash"), ["doc", "place", "term"]).distinct()

    run = Window.partitionBy("doc", "item", "item_id", "shift").orderBy("place")
    opens = F.lead("place", window - 1).over(run) == F.col("place") + window - 1
    whole = F.count("*").over(Window.partitionBy("doc", "item", "item_id", "shift")) == F.col("item_words")
    hit = (met.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn("whole", whole)
           .withColumn("inside", F.max("opens").over(run.rowsBetween(1 - window, 0)) == 1)
           .where(F.when(F.col("item_words") < window, F.col("whole")).otherwise(F.col("inside"))))
    hits = hit.groupBy("doc").agg(F.count_distinct("place").alias("n_hit"),
                                  F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    lengths = index.where(F.col("term") == closing).select(
        "doc_id", "doc", (F.col("place") - 1).cast("long").alias("n_words"))
    near = near_passages(items, postings, window)
    return lengths.join(hits, "doc", "left").join(near, "doc", "left").select(
        "doc_id", "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("near", F.array().cast("array<struct<item_id:string,first:int,last:int>>")).alias("near"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``, with all their columns."""
    found = find_passages(docs, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    return (docs.withColumn("__key", row_key())
            .join(found.select(F.col("doc").alias("__key")).hint("shuffle_hash"), "__key", "left_anti").drop("__key"))
