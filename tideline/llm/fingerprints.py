"""Fingerprints of documents that add up over their pieces.

A text is a multiset of pieces: its lines, and the sentences of its lines.  Each piece
is hashed to a wide vector, and the fingerprint is the sum of these vectors, lane by
lane modulo a power of two.  So the order of pieces does not matter, and a piece can be
inserted or deleted by adding or subtracting its own fingerprint.

Two kinds of lanes: a few wide ones sum whole hash values and make unequal multisets
differ; 64 narrow ones sum single hash bits, so that the angle between two fingerprints
estimates how many pieces the texts share.

Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ends of pieces; the end marks stay with their piece, so pieces hold every character.
PIECE_END = r"(?<=[\n.!?])(?=[^\n.!?])"
WIDE_LANES = 4
WIDE_MASK = (1 << 48) - 1
#: A long packs two narrow lanes of 30 bits, 32 bits apart; 32 longs hold the 64 lanes.
PACKED = 32
LANE_BITS = 30
ONES = 0x0000000100000001
NARROW_MASK = 0x3FFFFFFF3FFFFFFF
#: The bit above each lane: a subtraction borrows it.
SPARE = 0x4000000040000000


def pieces(text: Column) -> Column:
    """The non-empty pieces of a text as an array; null and empty texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PIECE_END, -1), lambda p: p != "")


def fingerprint(parts: Column) -> Column:
    """Array of longs: the wide lanes, the packed narrow lanes and the number of pieces.

    ``parts`` is an array of pieces; give it as a column of its own rather than an
    expression, as every lane reads it.
    """
    zero = F.lit(0).cast("long")
    cut = lambda x: x.bitwiseAND(F.lit(WIDE_MASK))

    def wide(lane: int) -> Column:
        return F.aggregate(parts, zero, lambda acc, p: cut(acc + cut(F.xxhash64(p, F.lit(lane)))))

    signs = F.transform(parts, lambda p: F.xxhash64(p))
    narrow = F.aggregate(
        signs, F.array_repeat(zero, PACKED),
        lambda acc, h: F.transform(acc, lambda a, i: (a + F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(ONES)))
                                   .bitwiseAND(F.lit(NARROW_MASK))))
    return F.concat(F.array(*map(wide, range(WIDE_LANES))), narrow, F.array(F.size(parts).cast("long")))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of both multisets of pieces together, or with ``sign=-1`` of ``left`` without ``right``."""
    last = WIDE_LANES + PACKED

    def lane(a: Column, b: Column, i: int) -> Column:
        if i == last:
            return a + sign * b
        if i < WIDE_LANES:
            return (a + sign * b).bitwiseAND(F.lit(WIDE_MASK))
        return ((a + b) if sign > 0 else (a.bitwiseOR(F.lit(SPARE)) - b)).bitwiseAND(F.lit(NARROW_MASK))

    return F.array(*[lane(left[i], right[i], i) for i in range(last + 1)])


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal text; equal texts give equal ones."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(x))), "-")


def _signed(print_: Column) -> Column:
    """The 64 narrow lanes as sums of +1 and -1.

    A lane counts the pieces whose hash has its bit.  No text has enough pieces for it to wrap.
    """
    count = print_[WIDE_LANES + PACKED]
    lanes = F.flatten(F.transform(F.slice(print_, WIDE_LANES + 1, PACKED), lambda x: F.array(
        *[F.shiftrightunsigned(x, 32 * k).bitwiseAND(F.lit((1 << LANE_BITS) - 1)) for k in range(2)])))
    return F.transform(lanes, lambda x: (2 * x - count).cast("double"))


def likeness(left: Column, right: Column) -> Column:
    """Estimated likeness of two texts from their fingerprints, 0 to 1.

    The cosine between the multisets of pieces, with a standard error of about 1/8;
    equal fingerprints give 1, and a text without pieces is unlike any other.
    """
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    a, b = _signed(left), _signed(right)
    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def add_fingerprints(df, **columns: str):
    """``df`` with a fingerprint column for each ``new_column="text column"``; an existing column of that name is replaced."""
    parts = reduce(lambda d, c: d.withColumn(f"__parts_{c[0]}", pieces(F.col(c[1]))), columns.items(), df)
    return reduce(lambda d, c: d.withColumn(c, fingerprint(F.col(f"__parts_{c}"))), columns, parts).drop(
        *[f"__parts_{c}" for c in columns])
