"""Small document tables for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, kind string, value double, __note string"


def words(seed: int, n: int) -> str:
    """Invented prose of ``n`` words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "lo", "mi", "tor", "vé", "us"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    """A row for each (id, text), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 0.5, "y") for i, t in texts], SCHEMA)


def odd_texts():
    """Null ids and texts, empty texts, repeated rows, an id with two texts, and one very long text."""
    return [(None, None), (1, None), (2, ""), (3, words(1, 40)), (3, words(1, 40)), (3, words(2, 40)),
            (4, words(3, 30_000)), (5, "  \n\n "), (6, "ß 日本 👍 é"), (None, words(1, 40))]
