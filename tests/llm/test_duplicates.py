"""Exact and near duplicates against brute force over small invented rows."""

import hashlib
import random
import re

import pytest
import xxhash

from nfaudit.llm import exact_dedup, simhash
from nfaudit.llm.components import components

SPACE = r"[\x20\x09-\x0D]+"


def odd_texts(seed):
    """Made-up texts: copies, near copies, empty ones and one very long text."""
    draw = random.Random(seed)
    words = ["alpha", "Beta", "geü", "漢字", "d", "E", " ", "x y"]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one  two\n", "a b c", "abc", "ab c ", "long " * 40_000]
    for _ in range(60):
        base = draw.choices(words, k=draw.randint(1, 60))
        texts.append(" ".join(base))
        texts.append("\n".join(base))
        changed = list(base)
        changed[draw.randrange(len(base))] = "changed"
        texts.append(" ".join(changed))
    return [(i * 3 % 509, t) for i, t in enumerate(texts)]


def plain_fingerprint(text, size=3):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints, max_bits):
    """Smallest id that each (id, fingerprint) reaches, by comparing all pairs."""
    low = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= max_bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_near_duplicates_equal_brute_force(spark, max_bits):
    rows = odd_texts(max_bits)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    out = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, max_bits).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    low = groups_of(prints, max_bits)
    assert len(out) == len(rows)
    for i, p in prints:
        assert out[i].fingerprint == f"{p:016x}"
        assert out[i].component_id == low[i]


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(7, "a b c d")] * 3, "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [7, 7, 7]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    out = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert out == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_exact_duplicates_equal_brute_force(spark):
    rows = odd_texts(9)
    rows += [(1000, "a  b"), (1001, "a b "), (1001, "a b "), (1002, "ab")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, content int").repartition(7)
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append((-len(t or ""), i))
    expected = sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items() for _, i in g
    )
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, salts=3).collect())) == expected
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
