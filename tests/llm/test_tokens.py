"""Token counts, encoding, decoding and token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from rows import documents, odd_texts
from tokenizers import Tokenizer

from tideline.llm import bpe_automaton, piece_prefixes, token_counts, token_files
from tideline.llm.chunk_table import library_table, text_slices
from tideline.llm.common import tokenizer_json
from tideline.session import materialize

MORE = [(30, "a   b \n c\t\n\nd  "), (31, "x<|endoftext|> y<|endoftext|>"), (32, "it's 'LL we'd don't"), (33, "a" * 500),
        (34, "\x1c \x85　z"), (35, "aaaa aaa ======== ====")]


@pytest.fixture(scope="module")
def byte_bpe():
    return Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))


def ordered(rows):
    return sorted(rows, key=str)


def test_counts_equal_the_library(spark, byte_bpe):
    texts = odd_texts() + MORE
    got = token_counts.count_tokens(documents(spark, texts), tokenizer_json("byte_bpe_50k.json")).collect()
    assert ordered(map(tuple, got)) == ordered(
        (i, len((t or "").encode()), len(byte_bpe.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)


def test_automaton_encodes_as_the_library_and_decodes_back(spark, byte_bpe):
    texts = odd_texts() + MORE
    got = bpe_automaton.encode_documents(documents(spark, texts), tokenizer_json("byte_bpe_50k.json")).collect()
    assert ordered((r.doc_id, list(r.ids)) for r in got) == ordered(
        (i, byte_bpe.encode(t or "", add_special_tokens=False).ids) for i, t in texts)
    coder = bpe_automaton.codec(tokenizer_json("byte_bpe_50k.json"))
    assert sorted(coder.decode(np.array(r.ids, np.int64)) for r in got) == sorted(t or "" for _, t in texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_cut_into_chunks_have_the_tokens_of_the_whole(name):
    # Texts made up to have blanks, marks, contractions and special tokens in every order.
    parts = ["a", "It", "'s", "'LL", "don't", " ", "  ", "\n", "\t", ",", "...", "_", "|", "<|endoftext|>", "<|", "|>", "é", "e\u0301",
             "=\u0338", "日本", "7", "42", "\u00a0", "\u3000", "👍", "İ", "J\u030c", "E\u0301", "<|ENDOFTEXT|>"]
    r, library = random.Random(4), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(20_000)]
    table = library_table(tokenizer_json(name))
    for some in (texts, [t for t in texts if "endoftext" not in t.lower()]):
        for _, data, bounds in text_slices(pa.array(some)):
            ids, ends = table.tokens(data, bounds)
            assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
                x.ids for x in library.encode_batch(some, add_special_tokens=False)]


def test_files_hold_all_documents_in_order(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = odd_texts() + MORE
    blocks = token_files.token_blocks(documents(spark, texts), tokenizer_json("word_bpe_49k.json"), end_token=1)
    expected, at = [], 0
    for i, t in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0)):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        expected.append((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    got = token_files.read_documents(blocks).orderBy("start").collect()
    assert ordered((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == ordered(expected)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    assert [r.doc_id for r in got] == [e[0] for e in expected]


def test_a_token_is_read_from_the_files_by_its_place(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [(i, f"text number {i} of many") for i in range(40)]
    blocks = materialize(token_files.token_blocks(documents(spark, texts), tokenizer_json("word_bpe_49k.json"), end_token=1))
    ids = [x for _, t in texts for x in [*library.encode(t, add_special_tokens=False).ids, 1]]
    assert [token_files.token_at(blocks, i) for i in (0, 7, len(ids) - 1)] == [ids[0], ids[7], 1]
    with pytest.raises(IndexError):
        token_files.token_at(blocks, len(ids))


@pytest.mark.parametrize("size", [0, 1, 511, 512, 5000])
def test_any_token_is_read_directly(size):
    ids = np.random.default_rng(size).choice([0, 255, 256, 65_536, 2**31], size).astype(np.uint32)
    codes = token_files.DirectCodes.of(ids)
    assert [codes[i] for i in range(0, size, 7)] == ids[::7].tolist()
    assert (codes.read(size // 3, size) == ids[size // 3:]).all()


def test_prefix_table_encodes_and_decodes_as_the_library(spark):
    model = piece_prefixes.model_bytes("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encode = lambda text: library.encode(text or "", add_bos=True, add_eos=True)
    texts = odd_texts() + MORE + [(36, "▁x ▁"), (37, "<s> <0x0A> </s>")] + [(100 + n, " " * n + "the" * (n % 2)) for n in range(40)]
    got = piece_prefixes.encode_documents(documents(spark, texts), model).collect()
    assert ordered((r.doc_id, list(r.ids)) for r in got) == ordered((i, encode(t)) for i, t in texts)
    assert piece_prefixes.round_trip(documents(spark, []), model).count() == 0

    coder, r = piece_prefixes.encoder(model), random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice([*"aatthheerriinn  .é▁日", "\n", "the", chr(r.randrange(1, 0xD7FF))]) for _ in range(r.randint(1, 25)))
        ids = np.frombuffer(coder.encode(text), "<u4")
        assert ids.tolist() == encode(text) and coder.decode(ids) == library.decode(ids.tolist())
        other = [r.randrange(1, 32_000) if r.random() < 0.4 else r.randrange(3, 259) for _ in range(8)]
        assert coder.decode(np.array(other)) == library.decode(other)


def test_long_texts_are_encoded_in_slices(monkeypatch):
    coder = piece_prefixes.encoder(piece_prefixes.model_bytes("piece_bpe_32k.model"))
    text = " one  two three\n four " * 50
    whole = coder.encode(text)
    monkeypatch.setattr(piece_prefixes, "SLICE_CHARS", 7)
    assert coder.encode(text) == whole
