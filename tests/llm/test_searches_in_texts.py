"""Secret scans and benchmark passages against plain regular expressions and word lists."""

import re

import pytest
from rows import documents, odd_texts, words

from tideline.llm import decontaminate, secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# All credentials here are made up for the test.
SECRET_TEXTS = [
    (10, "token = abcdef, Token:short1 token=token : abcdefgh"), (11, "é👍 API_KEY='k-123456' apikey: 12345"),
    (12, "AKIA" + "X" * 16 + " AKIA" + "Y" * 15), (13, "0" * 23 + " " + "f" * 24 + "g" + "a" * 30),
    (14, "secret=" + "ab12" * 8), (15, ("passwd: hunter22 " * 300)),
]


def expected_spans(text):
    kinds = [("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    return sorted((m.start(), i, m.end(), k) for i, (k, p, g, n) in enumerate(kinds)
                  for m in p.finditer(text or "") if len(m[g]) >= n)


def test_secret_spans_equal_a_plain_scan(spark):
    texts = odd_texts() + SECRET_TEXTS
    found = secrets.find_secrets(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(s) for s in row.secrets] == expected_spans(row.text)
    assert secrets.find_secrets(documents(spark, [])).count() == 0


def test_trigram_query_holds_for_every_match():
    query = secrets.trigram_query(r"(foo|bar)[0-9]+x?(quux)")
    assert [{frozenset(a) for a in segment} for segment in query] == [
        {frozenset({"foo"}), frozenset({"bar"})}, {frozenset({"quu", "uux"})}]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_redaction_leaves_no_secret(spark):
    from pyspark.sql import functions as F

    texts = SECRET_TEXTS + [(16, "token=abctoken: hidden22 token:token:token = hidden33")]
    found = secrets.find_secrets(documents(spark, texts), secrets.REDACTED)
    clean = found.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("text"))
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert all(not expected_spans(t) for t in clean.values())
    assert "abcdefgh" not in clean[10] and "k-123456" not in clean[11] and "hidden" not in clean[16]
    assert "short1" not in clean[10] and "apikey: 12345" in clean[11]


@pytest.fixture(scope="module")
def benchmark_rows():
    long = words(50, 30)
    return long, [(1, long), (2, "Only three Words"), (3, None), (3, "..."), (4, words(51, 13)), (5, long)]


def test_passages_equal_a_word_by_word_search(spark, benchmark_rows):
    long, items = benchmark_rows
    texts = odd_texts() + [(20, words(4, 50) + " " + " ".join(long.split()[5:20])), (21, "only, three: WORDS! " * 5),
                           (22, " ".join(long.split()[:12])), (23, long.upper())]
    windows = {}
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for item, text in items:
        w = lower(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))

    def expected(text):
        w, hit, found = lower(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        return len(w), len(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_passages(documents(spark, texts), benchmark).collect()
    key = lambda r: (str(r[0]), r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, list(r.item_ids)) for r in got], key=key) == sorted(
        [(i, *expected(t)) for i, t in texts], key=key)
    nothing = decontaminate.find_passages(documents(spark, texts), benchmark.limit(0))
    assert nothing.where("n_hit > 0").count() == 0 and nothing.count() == len(texts)


def test_passages_with_changed_and_inserted_words_are_near_matches(spark):
    item = [f"w{i}" for i in range(40)]
    changed = [w if i % 10 != 5 else f"other{i}" for i, w in enumerate(item)]
    inserted = [x for i, w in enumerate(item) for x in ([w, "more"] if i % 12 == 6 else [w])]
    half = [w if i % 2 else f"other{i}" for i, w in enumerate(item)]
    texts = [(1, " ".join(["start"] * 7 + changed)), (2, " ".join(inserted)), (3, " ".join(half)), (4, " ".join(item)),
             (5, " ".join(reversed(item)))]
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_passages(documents(spark, texts), benchmark).collect()}
    assert {i: r.n_hit for i, r in got.items()} == {1: 0, 2: 0, 3: 0, 4: 40, 5: 0}
    assert {i: [tuple(m) for m in r.near] for i, r in got.items()} == {
        1: [("9", 8, 47)], 2: [("9", 1, 43)], 3: [], 4: [("9", 1, 40)], 5: []}
