"""The piece codec against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from ledgerstar.llm import piece_codec

# Made-up alphabets: words, runs of one letter, spaces of all kinds, digits, other scripts and
# characters that only bytes can write.
ALPHABETS = ["ab", "the in er", " aä▁\n", "aaaa b", "0123 ,.", "漢字かな😀é ", "=-_ ", "​  \x00\t"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def random_texts(n, seed=1):
    rnd = random.Random(seed)
    mixed = ["".join(rnd.choice(rnd.choice(ALPHABETS)) for _ in range(rnd.randint(1, 60))) for _ in range(n)]
    return mixed + ["".join(rnd.choice(a) for _ in range(300)) for a in ALPHABETS]


def ids_of(content):
    return np.frombuffer(content, "<u4").tolist()


def test_ids_equal_the_library(model, library):
    rnd = random.Random(2)
    blob = "".join(rnd.choice("abcdefghij0123456789+/") for _ in range(20_000))
    texts = ["", " ", "  ", "▁", "\n", "a" * 5_000, "ab" * 5_000, " " * 3_000, blob, *random_texts(4_000)]
    tables = piece_codec.read_model(model)
    found = piece_codec.PieceEncoder(tables).encode(texts)
    assert [ids_of(x) for x in found] == library.encode(texts, add_bos=True, add_eos=True)
    assert [piece_codec.decode_ids(tables, x) for x in found] == [library.decode(ids_of(x)) for x in found]


def test_broken_characters_decode_as_in_the_library(model, library):
    tables, rnd = piece_codec.read_model(model), random.Random(4)
    for _ in range(3_000):
        ids = [rnd.choice([rnd.randrange(259, 32_000), rnd.randrange(3, 259), 0]) for _ in range(rnd.randint(0, 6))]
        assert piece_codec.decode_ids(tables, np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_words_are_forgotten_when_too_many(model, monkeypatch):
    monkeypatch.setattr(piece_codec, "KNOWN_WORDS", 50)
    monkeypatch.setattr(piece_codec, "FLAT_CHARACTERS", 100)
    encoder, texts = piece_codec.PieceEncoder(piece_codec.read_model(model)), random_texts(200)
    once = encoder.encode(texts)
    assert [x for t in texts for x in encoder.encode([t])] == once
    assert len(encoder.known) <= 400


def test_tables_with_odd_rows(spark, model, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello  world\n", None), (3, "Hello  world\n", None), (4, "é" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = piece_codec.decode_texts(piece_codec.encode_texts(docs, model), model).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 3, 4]
    for r in found:
        text = dict((i, t or "") for i, t, _ in rows)[r.doc_id]
        assert ids_of(r.ids) == library.encode(text, add_bos=True, add_eos=True) and r.text == text
    assert piece_codec.encode_texts(docs.limit(0), model).count() == 0
