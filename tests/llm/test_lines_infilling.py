"""Common lines and fill-in-the-middle against plain computations over small invented rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from nfaudit.llm import infilling, lines

WHITE = " \t\n\x0b\x0c\r"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def kept_lines(rows, min_chars, min_docs):
    """Every row's text without common lines, by comparing whole lines."""
    holders = defaultdict(set)
    split = [(i, (text or "").split("\n")) for i, text in rows]
    key = lambda line: lowered(line.strip(WHITE))
    order = lambda i: -1 if i is None else i
    for i, parts in split:
        for line in parts:
            holders[key(line)].add(order(i))
    common = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for i, parts in split:
        stay = [line for line in parts if common.get(key(line), order(i)) == order(i)]
        out.append((i, "\n".join(stay), len(parts), len(parts) - len(stay)))
    return sorted(out, key=str)


def test_common_lines_equal_brute_force(spark):
    """Invented lines in changing case and spacing, with repeated ids, rows without an id and one long text."""
    draw = random.Random(4)
    pool = ["short", "Ünïcode " * 3, "A line of some length", "another LINE, also long", "漢字" * 8, "", "  odd space stays  "]
    rows = [(None, None), (1, ""), (2, "\n\n"), (3, None), (4, "\n".join(["A line of some length"] * 5000))]
    for i in range(80):
        chosen = [draw.choice(("", " ", "\t")) + draw.choice((str.upper, str.lower, str))(draw.choice(pool)) + draw.choice(("", "\r")) for _ in range(draw.randint(1, 9))]
        rows.append((draw.choice((None, i, i, i // 2)), "\n".join(chosen)))
    rows += rows[-3:]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, place int, n int").repartition(5)
    for min_chars, min_docs in ((12, 5), (1, 2), (40, 5)):
        out = lines.drop_common_lines(docs, min_chars, min_docs)
        assert sorted(map(tuple, out.collect()), key=str) == kept_lines(rows, min_chars, min_docs)
    assert lines.drop_common_lines(docs.limit(0)).count() == 0


def test_distinct_lines_over_the_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in kept_lines(rows, 40, 5)]
    assert sorted(map(tuple, lines.distinct_lines(spark, sf0001).collect()), key=str) == sorted(expected, key=str)


def plain_cut(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(tokens)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def invented_texts():
    draw = random.Random(7)
    pieces = ["word", "Ab", " ", "\n", "é", "漢", "😀", "<", "P>", "<S", "0", "x" * 900, "<M>", "$1\\"]
    texts = [None, "", "a", "é", "<P>", "<S", "a" * 3000, "é" * 3000, "long words " * 60_000, "z" * 1_100_000 + "é"]
    return texts + ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(300)]


def test_infilling_equals_plain_cutting_and_restores_texts(spark):
    rows = [(None if i == 20 else i, t) for i, t in enumerate(invented_texts())] + [(5, "again"), (5, "again")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    out = infilling.fill_in_middle(docs)
    restored = out.withColumn("restored", infilling.original_text(out.output, out.form)).collect()
    assert sorted((tuple(r)[:6] for r in restored), key=str) == sorted((plain_cut(*r) for r in rows), key=str)
    assert sorted(r.restored for r in restored) == sorted(t or "" for _, t in rows)
    assert {r.form for r in restored} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["ab, c" * 9000, "é" * 700 + "w" * 5000 + "!", "x"])
def test_every_rank_is_found(text):
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    levels = infilling.lanes(data)
    places = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
    step = max(1, len(places) // 500)
    for rank in range(0, len(places), step):
        low, chars = infilling.locate(data, levels, rank)
        assert chars == places[rank] and low == len(text[:chars].encode())
    assert int(levels[0].tokens.sum()) == len(places)


def test_infilling_digests_over_the_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    out = infilling.infilling_digests(spark, sf0001).collect()
    assert len(out) == len(texts)
    for r in out:
        cut = plain_cut(r.doc_id, texts[r.doc_id])
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert tuple(r) == (*cut[:5], digest(cut[5]), digest(texts[r.doc_id] or ""))
