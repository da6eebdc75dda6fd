"""How text filters interact: what each one removes in every order of application.

Each document falls into a cell, the set of filters that it fails.  There are at most 32
cells in a part of the corpus, and everything else is worked out from their sizes.  A
recursive query starts with the empty order and extends each order by every unused filter;
it carries the filters applied so far as bits, meets the cells that these and the next filter
split off, and appends that step's figures.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import materialize

#: The filters by their bits: A short texts, B repetitive words, C capital letters, D marks, E repeated texts.
LETTERS = "ABCDE"
REPEATED = 1 << LETTERS.index("E")
CAPITALS, MARKS, INNER_BYTES = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))


def failed_by_text(data: bytes) -> int:
    """The filters A to D that a text in UTF-8 fails, as bits."""
    words = data.split()  # at the six ASCII blanks
    chars = len(data.translate(None, INNER_BYTES))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1 | (100 * capitals > 10 * chars) << 2 \
        | (len(data.translate(None, MARKS)) < len(data)) << 3


@F.arrow_udf(T.IntegerType())
def _failed_by_texts(texts: pa.Array) -> pa.Array:
    return pa.array([failed_by_text(t.as_py()) for t in texts], pa.int32())


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language) and ``failed`` filters: ``docs``, and of these ``good`` and ``toxic`` ones.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic.  A document
    fails E if a document with a smaller id has the same text; rows without an id come
    last and have no labels.  Texts are compared by their SHA-256.  Repeated rows count each, and a repeated
    label holds if one of its rows says so.  Null texts and languages read as empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"),
                       _failed_by_texts(F.encode(text, "UTF-8")).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "content", "failed", "good", "toxic"]
    ids = rows.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("docs"))
    # One row for each text and kind, however many copies there are.
    texts = ids.groupBy(*kind).agg(F.sum("docs").alias("docs"), F.min("doc_id").alias("first"),
                                   F.min_by("docs", "doc_id").alias("of_first"))
    first = F.min("first").over(Window.partitionBy("content"))
    unique = F.when(first.isNull(), F.col("docs")).when(F.col("first") == first, F.col("of_first")).otherwise(0)
    split = F.array(F.struct("failed", F.col("unique").alias("docs")),
                    F.struct(F.col("failed").bitwiseOR(REPEATED).alias("failed"), (F.col("docs") - F.col("unique")).alias("docs")))
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("docs")).otherwise(0))
    return (texts.withColumn("unique", unique).select("part", "good", "toxic", F.inline(split)).where("docs > 0")
            .groupBy("part", "failed").agg(F.sum("docs").alias("docs"), count("good").alias("good"), count("toxic").alias("toxic")))


#: What applying one more filter does, for every part, set of filters applied before, and next filter.
STEP_FIGURES = """
SELECT part, applied, letter, bit,
       sum(if(failed & (applied | bit) = 0, docs, 0)) AS kept,
       sum(if(failed & (applied | bit) = bit, docs, 0)) AS removed,
       sum(if(failed & bit = bit AND failed & applied > 0, docs, 0)) AS redundant,
       sum(if(failed = bit, docs, 0)) AS unique_fails,
       sum(if(failed & (applied | bit) = bit, good, 0)) AS good_lost,
       sum(if(failed & (applied | bit) = bit, toxic, 0)) AS toxic_lost
FROM {cells}
LATERAL VIEW explode(sequence(0, 31)) AS applied
LATERAL VIEW posexplode(split('ABCDE', '')) AS place, letter
LATERAL VIEW explode(array(shiftleft(1, place))) AS bit
WHERE applied & bit = 0
GROUP BY part, applied, letter, bit
"""

#: Every order of the filters, grown letter by letter.
ALL_ORDERS = """
WITH RECURSIVE orders AS (
    SELECT DISTINCT part, '' AS filter_order, 0 AS applied, array_remove(array(figures), figures) AS steps FROM {steps}
    UNION ALL
    SELECT orders.part, concat(filter_order, letter), orders.applied | bit, array_append(orders.steps, figures)
    FROM orders JOIN {steps} AS next ON next.part = orders.part AND next.applied = orders.applied
)
SELECT part, filter_order, pos + 1 AS step, figures.*
FROM orders LATERAL VIEW posexplode(steps) AS pos, figures
WHERE length(filter_order) = 5
"""


def filter_interactions(cells: DataFrame) -> DataFrame:
    """Figures of every step of all 120 orders of the filters, for each part of ``filter_cells``.

    Columns: part, filter_order, step (1 to 5), and counts of documents: kept after the
    step, removed by it, redundant (they fail its filter but were gone before),
    unique_fails (they fail no other filter), good_lost and toxic_lost (removed ones with
    these labels), and shapley (removed by the step's filter, summed over all orders).
    An empty corpus has no parts and no rows.
    """
    spark = cells.sparkSession
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    steps = spark.sql(STEP_FIGURES, cells=cells).select("part", "applied", "letter", "bit", F.struct(*names).alias("figures"))
    orders = spark.sql(ALL_ORDERS, steps=materialize(steps, "filter-steps"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return orders.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
