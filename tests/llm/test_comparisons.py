"""Near duplicates, fingerprints, chat formatting and classifiers."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F
from rows import documents, odd_texts, words

from tideline.llm import chat_format, fingerprints, near_dup, quality_rules, toxicity
from tideline.llm.labelled import held_out, training_sample
from tideline.session import materialize


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = words(60, 300)
    edited = base.split()
    edited[100] = "changed"
    half = " ".join(base.split()[:150]) + " " + words(61, 150)
    texts = odd_texts() + [(40, base), (41, " ".join(edited)), (42, base), (43, half), (44, words(62, 300)), (45, base + " more")]
    got = near_dup.near_duplicates(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    classes = {r.doc_id: r.class_id for r in got}
    assert [classes[i] for i in (40, 41, 42, 43, 44, 45)] == [40, 40, 40, 43, 44, 40]
    kept = near_dup.without_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    # Id 3 stands for two texts, so two classes have its name.
    assert kept.count() == len({r.class_id for r in got}) + 1
    assert near_dup.near_duplicates(documents(spark, [])).count() == 0


def test_repeated_rows_stand_for_one_text(spark):
    base = words(63, 200)
    near = base + " more"
    for texts in ([(1, base), (1, base), (2, near)], [(1, base)] * 300 + [(None, near)] * 300 + [(3, near)]):
        got = near_dup.near_duplicates(documents(spark, texts)).collect()
        assert len(got) == len(texts) and {r.class_id for r in got} == {1}
        assert near_dup.without_near_duplicates(documents(spark, texts)).count() == 1


def test_copies_edited_apart_share_the_class_of_their_original(spark):
    # Copies made up for the test: each is like the original by about 0.85, but less than 0.8 like other copies.
    original = words(70, 300).split()
    texts = [(500, " ".join(original))]
    for i in range(1000):
        copy, r = list(original), random.Random(i)
        for part in range(5):
            copy[part * 60 + r.randrange(5, 55)] = f"edit{i}x{part}"
        texts.append((i if i < 500 else i + 1, " ".join(copy)))
    got = near_dup.near_duplicates(documents(spark, texts)).collect()
    assert len(got) == 1001 and {r.class_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_chains_become_one_component(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)]
    got = near_dup.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in got if r.node != r.root} == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_fingerprints_add_up_whatever_the_order(spark):
    a, b = "One here. Two there.\n", "Three.\nFour!"
    rows = documents(spark, odd_texts() + [(50, a), (51, b), (52, a + b), (53, b + "\n" + a)])
    prints = {r.doc_id: r for r in fingerprints.add_fingerprints(rows, mark="text").collect() if r.doc_id and r.doc_id >= 50}
    frame = spark.createDataFrame([(prints[50].mark, prints[51].mark, prints[52].mark)],
                                  "a array<long>, b array<long>, whole array<long>")
    both, without, same, other = frame.select(
        fingerprints.combine(F.col("a"), F.col("b")) == F.col("whole"),
        fingerprints.combine(F.col("whole"), F.col("b"), -1) == F.col("a"),
        fingerprints.likeness(F.col("a"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("b"))).first()
    assert both and without and same == 1.0 and 0 <= other < 0.6


def test_likeness_is_near_the_cosine_of_the_pieces(spark):
    line = lambda i: f"line {i}\n"
    many = lambda *counts: "".join(line(i) * n for i, n in enumerate(counts))
    base = [1 + i % 3 for i in range(200)]
    pairs = [(many(16_000), many(17_000)), (many(40_000, 9), many(40_000, 0, 9)), (many(*base), many(*base[:100])),
             (many(*base), "".join(line(i) for i in range(500, 700))), ("", many(3)), (None, "")]
    frame = fingerprints.add_fingerprints(spark.createDataFrame(pairs, "a string, b string"), x="a", y="b")

    def cosine(a, b):
        a, b = Counter((a or "").splitlines()), Counter((b or "").splitlines())
        size = (sum(n * n for n in a.values()) * sum(n * n for n in b.values())) ** 0.5
        return sum(n * b[w] for w, n in a.items()) / size if size else float(a == b)

    for r in frame.select("a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("likeness")).collect():
        assert abs(r.likeness - cosine(r.a, r.b)) < 0.3
        if len(r.a or "") > 10_000:
            assert r.likeness > 0.99


def test_every_turn_reads_back():
    # Texts and roles made up to clash with the template's own control strings.
    r = random.Random(1)
    parts = ["#", "###", "\\", "<", "/turn>", "</turn>", "\n", " ", "a", "### user: "]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 8)))
        role = "".join(r.choice(["user", ":", "\\", "\n", "#", "<"]) for _ in range(r.randint(0, 3)))
        turn, start, end = chat_format.render(role, text)
        assert [t[:4] for t in chat_format.parse(turn + chat_format.render("next", "x")[0])][0] == (role, text, start, end)


def test_long_conversations_continue_in_further_pieces(spark):
    rows = spark.createDataFrame([(1, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(50)]
                                 + [(None, 0, None, None), (2, None, "assistant", "</turn>")],
                                 "conv_id long, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these rows would fit one task
    formatted = materialize(chat_format.format_conversations(rows, piece_chars=200))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert formatted.where("conv_id = 1").count() > 3
    assert formatted.where("conv_id = 1").select("part").distinct().count() > 1  # several tasks share it
    turns = chat_format.read_turns(formatted).where("conv_id = 1").orderBy("part", "piece", "place").collect()
    assert [t.text for t in turns] == [f"turn {t}" for t in range(50)]
    assert [t.learned for t in turns] == [f"turn {t}" if t % 2 else None for t in range(50)]
    whole = hashlib.sha256("".join(f"{'assistant' if t % 2 else 'user'}\nturn {t}\n" for t in range(50)).encode())
    learned = hashlib.sha256("".join(f"turn {t}" for t in range(1, 50, 2)).encode())
    digests = {r.conv_id: r for r in chat_format.digest_turns(chat_format.read_turns(formatted)).collect()}
    assert digests.keys() == {1, 2, None} and digests[1].n_turns == 50
    assert (digests[1].turns_sha256, digests[1].loss_sha256) == (whole.hexdigest(), learned.hexdigest())


def test_a_repeated_labelled_id_brings_one_text(spark):
    docs = documents(spark, [(i % 7, f"text {i}") for i in range(700)] + [(8, None)])
    labels = spark.createDataFrame([(i, 1) for i in range(9)] * 2, "doc_id long, quality int")
    fold = {r.doc_id for r in labels.where(~held_out()).collect()} - {7}
    assert training_sample(docs, labels, "quality", 100).count() == len(fold)
    assert training_sample(docs, labels, "quality", 2).count() <= 2


def test_classifiers_find_planted_marks_in_held_out_rows(spark):
    # Junk and insults made up for the test.
    docs = [(i, words(i, 60) + (" zzinsult" if i % 3 == 0 else "") + (" ### $$$ %%%" * 9 if i % 4 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(600)] + [(None, 1, 1), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    frame = documents(spark, docs + [(1000, None), (1001, "")])
    toxic = {r.doc_id: r.score for r in toxicity.score(frame, toxicity.fit_on(frame, labels)).collect()}
    good = {r.doc_id: r.score for r in quality_rules.with_score(frame, quality_rules.fit_on(frame, labels)).collect()}
    assert len(toxic) == len(good) == 602 and all(0 <= x <= 1 for x in [*toxic.values(), *good.values()])
    assert sum((toxic[i] >= 0.5) == (i % 3 == 0) for i in range(600)) > 590
    assert sum((good[i] >= 0.5) == (i % 4 != 0) for i in range(600)) > 590
