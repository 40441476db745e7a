"""Streamed byte-pair encoding against the tokenizers library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from nfaudit.llm import bpe

ALPHABET = ["'", "s", "'s", "'ve", "'ll", "'l", " ", "  ", "\n", "\t ", "a", "the", "ing", "Aa", "é", "ß", "漢", "😀", "12", "9", "!", "...", "-" * 9, " ", "<|endoftext|>", "<|endo", " the"]


@pytest.fixture(scope="module")
def source():
    return bpe.vocabulary_file()


@pytest.fixture(scope="module")
def vocabulary(source):
    return bpe.Vocabulary(source)


@pytest.fixture(scope="module")
def whole(source):
    return Tokenizer.from_str(source)


def streamed(text, vocabulary, size):
    return [int(i) for ids in bpe.encode(bpe.pieces_of(text, size), vocabulary) for i in ids]


def test_streamed_tokens_equal_those_of_the_whole_text(vocabulary, whole):
    draw = random.Random(5)
    for n in range(300):
        some = draw.sample(ALPHABET, draw.randint(1, 6))
        text = "".join(draw.choices(some, k=draw.randint(0, 900)))
        expected = whole.encode(text, add_special_tokens=False).ids
        assert streamed(text, vocabulary, draw.randint(1, 700)) == expected, (n, text)


def test_one_endless_word_is_given_out_before_its_end(vocabulary, whole):
    draw = random.Random(6)
    text = "".join(draw.choices("etaoinshr", k=6000))
    parts = list(bpe.encode(bpe.pieces_of(text, 500), vocabulary))
    assert len(parts) > 8 and max(map(len, parts)) < 1000
    assert np.concatenate(parts).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_decoding_keeps_characters_that_tokens_tear(vocabulary, whole):
    text = "a😀漢字é" * 50
    ids = np.array(whole.encode(text, add_special_tokens=False).ids)
    assert "".join(bpe.decode((ids[i:i + 1] for i in range(len(ids))), vocabulary)) == text
    torn = ids[:2]
    assert "".join(bpe.decode([torn], vocabulary)) == whole.decode(torn.tolist(), skip_special_tokens=False)


def test_lookahead_of_a_small_merge_list():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    # A b taken from the right frees an a, which then changes what stands left of it.
    assert bpe.sufficient_lookahead([(b"b", b"c"), (b"a", b"b"), (b"x", b"ab")]) == 3


def test_digests_of_odd_rows(spark, source, whole):
    rows = [(1, None, 0), (2, "", 0), (3, "x" * 200_000, 0), (4, "Hi there", 1), (4, "Hi there", 1)]
    out = bpe.round_trip_digests(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), source).collect()
    assert len(out) == 5
    for r in out:
        text = dict((i, t) for i, t, _ in rows)[r.doc_id] or ""
        ids = whole.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.round_trip_digests(empty, source).count() == 0


def test_every_document(spark, sf0001, whole):
    texts = dict(map(tuple, spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()))
    out = bpe.token_round_trip(spark, sf0001).collect()
    assert len(out) == len(texts)
    assert all(r.n_tokens == len(whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) for r in out)
