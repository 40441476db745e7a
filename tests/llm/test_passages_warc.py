"""Shared passages against brute force, and archives read back exactly."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from nfaudit.llm import passages, warc


def made_up_documents():
    """Random words with planted passages: at starts, ends and in the middle, in two or many documents."""
    draw = random.Random(4)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    shared, edge, short = text(80), text(50), text(49)
    docs = {i: text(draw.randint(0, 300)) for i in range(60)}
    for i in range(0, 30):
        docs[i] = docs[i][:40] + shared + docs[i][40:]
    docs[31], docs[32] = edge + text(70), text(33) + edge
    docs[33], docs[34] = text(60) + short + text(60), text(10) + short
    docs[35] = docs[36] = text(400)
    docs[37] = text(30) * 9
    return docs


def plain(docs, shortest):
    """For each document, the words that lie in some run of ``shortest`` words which another document has."""
    where = {}
    for i, words in docs.items():
        for at in range(len(words) - shortest + 1):
            where.setdefault(tuple(words[at:at + shortest]), set()).add(i)
    return {
        i: {w for at in range(len(words) - shortest + 1) if len(where[tuple(words[at:at + shortest])]) > 1 for w in range(at, at + shortest)}
        for i, words in docs.items()
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_passages_equal_brute_force(spark, partitions):
    docs = made_up_documents()
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(100, None, None), (101, "", None), (102, "a " * 30_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        out = passages.shared_passages(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    found = {i: set() for i in docs}
    for r in out:
        assert r.words >= 50 and r.other_id != r.doc_id
        found[r.doc_id] |= set(range(r.first_word, r.first_word + r.words))
    assert found == plain(docs, 50)
    assert passages.shared_passages(df.limit(0)).count() == 0


def test_passage_behind_a_common_line(spark):
    """Made-up texts: all share a line of 30 words; pairs of them also share the 25 words before it, and others what follows."""
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    line, befores, afters = text(30), [text(25) for _ in range(20)], [text(25) for _ in range(20)]
    docs = {i: text(20) + befores[i % 20] + line + text(60) for i in range(40)}
    docs |= {40 + i: text(45) + line + afters[i % 20] + text(40) for i in range(40)}
    out = passages.shared_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")).collect()
    found = {i: set() for i in docs}
    for r in out:
        found[r.doc_id] |= set(range(r.first_word, r.first_word + r.words))
    assert found == plain(docs, 50) and all(found.values())


def test_long_texts_of_one_word(spark):
    """Two made-up copies of one word repeated, longer together than what a task gets at once."""
    docs = spark.createDataFrame([(1, "a " * 30_000), (2, "a " * 30_000)], "doc_id long, text string")
    assert sorted(map(tuple, passages.shared_passages(docs).collect())) == [(1, 0, 30_000, 2), (2, 0, 30_000, 1)]


ODD = ["", "\r\n", "\r\n\r\n", "a\r", "\n", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "é漢😀" * 900, "x" * 999, "x" * 1000, "\r\n" * 700, "y\r\n\r" * 500]


@pytest.mark.parametrize("segment", [7, 1 << 18])
def test_archives_give_every_payload_back(spark, tmp_path, segment):
    """Made-up pages, among them ones that look like archive records."""
    rows = [(i, f"http://a/{i} b\r\nc", t, 0) for i, t in enumerate(ODD * 2)] + [(99, None, None, 0), (-5, "u", "z" * 5000, 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    warc.write_archives(df, str(tmp_path / "out"), segment=segment)
    chunks = warc.read_archives(spark, str(tmp_path / "out")).collect()
    out = {r.page_id: r for r in chunks if r.last}
    assert len(out) == len(rows) == sum(r.last for r in chunks) and all(r.intact for r in chunks)
    texts = {i: (t or "").encode() for i, _, t, _ in rows}
    for i, raw in texts.items():
        stored = max(j for j, t in texts.items() if t == raw)
        revisit = len(raw) >= 1000 and stored != i
        assert out[i].payload_bytes == len(raw) and out[i].payload_digest == hashlib.sha1(raw).hexdigest()
        assert (out[i].record_type, out[i].refers_to) == (("revisit", stored) if revisit else ("response", None))
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "out").glob("part-*"))
    assert raw.startswith(b"WARC/1.1\r\nWARC-Type: ") and raw.endswith(b"\r\n\r\n")


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.round_trip(df, str(tmp_path / "none")).count() == 0
