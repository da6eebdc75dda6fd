"""Filter figures against a plain walk through every order of the filters."""

import itertools
import re

from rows import words

from tideline.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, failed int"


def plain_figures(docs, labels):
    """The figures of every part, order and step, removing one document after another."""
    failing = {}
    for row, (i, text, lang) in enumerate(docs):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((o or "") == text and j is not None and (i is None or j < i) for j, o, _ in docs)}
        failing[row] = (lang or "", {f for f, x in fails.items() if x}, (i, 1) in {(a, q) for a, q, _ in labels if a is not None},
                        (i, 1) in {(a, t) for a, _, t in labels if a is not None})
    out = {}
    for part in {p for p, *_ in failing.values()}:
        rows = [x[1:] for x in failing.values() if x[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return out


def test_figures_equal_a_plain_walk_through_all_orders(spark):
    prose = " ".join(f"{w}{i}" for i, w in enumerate(words(1, 150).split()))
    texts = [None, "", "short", prose, prose + " #", prose.upper(), words(2, 300), words(2, 300) + " *", "one\x1ctwo three " * 120, prose]
    docs = [(i, t, [None, "en", "", "fr"][i % 4]) for i, t in enumerate(texts * 4)]
    docs += [(None, prose, "en"), (None, "only without an id", "en"), (3, prose, "fr"), (3, prose, "fr")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 40, 3)] + [(None, 1, 1), (6, None, None), (6, 1, 0)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    cells = filter_audit.filter_cells(spark.createDataFrame([(*d, "x", 7) for d in docs], SCHEMA),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.filter_interactions(cells).collect()}
    assert got == plain_figures(docs, labels) and len(got) == 3 * 600


def test_an_empty_corpus_has_no_figures(spark):
    cells = filter_audit.filter_cells(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.filter_interactions(cells).count() == 0
