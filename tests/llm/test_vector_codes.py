"""Vector codes against plain loops over all codebook entries."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from tideline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, part int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    cut = lambda v: [v[p * len(v) // parts:(p + 1) * len(v) // parts] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [list(b) for b in zip(*(cut(v) for _, v, _ in sorted(kept, key=lambda r: (r[0], r[1]))[:entries]))]
    nearest = lambda p, x: min((far(x, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _ in kept:
            for p, x in enumerate(cut(v)):
                members[p, nearest(p, x)[1]].append(x)
        for (p, k), xs in members.items():
            books[p][k] = [sum(c) // len(xs) for c in zip(*xs)]
    found = [(i, [nearest(p, x) for p, x in enumerate(cut(v))], label) for i, v, label in kept]
    by_label = defaultdict(int)
    for _, near, label in found:
        by_label[label] += sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), by_label[label], digest) for i, near, label in found]


def test_codes_equal_plain_loops(spark):
    r = random.Random(3)
    centre = [[r.gauss(0, 0.3) for _ in range(16)] for _ in range(5)]
    rows = [(i, [float(np.float32(x + r.gauss(0, 0.05))) for x in centre[i % 5]], [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(7, rows[7][1], 1), (301, rows[3][1], None), (302, [0.0] * 16, 2), (303, [0.0] * 16, 2)]
    unusable = [(304, None, 1), (305, [None] + [0.0] * 15, 1), (0, [float("nan")] * 16, 1), (1, [-math.inf] + [0.0] * 15, 1)]
    frame = spark.createDataFrame([(*x, "x", 1) for x in rows + unusable], SCHEMA).repartition(5)
    assert sorted(map(tuple, vector_codes.vector_codes(frame).collect())) == sorted(plain_codes(rows + unusable))


def test_few_or_no_vectors(spark):
    rows = [(2, [0.5, -0.5] * 8, None), (1, [0.25] * 16, 3), (None, [0.5, -0.5] * 8, None)]
    got = vector_codes.vector_codes(spark.createDataFrame([(*x, "x", 1) for x in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {1: ("00" * 8, 0), 2: ("01" * 8, 0), None: ("01" * 8, 0)}
    assert vector_codes.vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_the_nearest_entry_with_the_lowest_index():
    r = np.random.default_rng(5)
    for spread in (3, 40):  # few distinct values give many ties
        points, entries = r.integers(-spread, spread, (2000, 4)), r.integers(-spread, spread, (16, 4))
        distances = np.square(points[:, None] - entries).sum(axis=2)
        best, distance = vector_codes.nearest_entries(points, entries)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
