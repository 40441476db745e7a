"""Mixing to target weights, and nearest neighbours against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nfaudit.llm import mixing, neighbours


def test_targets_share_the_excess():
    assert mixing.targets([60, 60], [1, 2], 3) == [40, 80]
    assert mixing.targets([1, 99, 100], [100, 1, 1], 3) == [3, 98.5, 98.5]
    assert mixing.targets([0, 10], [1, 1], 3) == [0, 10]
    assert mixing.targets([], [], 3) == []


def test_shards_split_all_blocks_without_overlap():
    quotas = np.array([40, 0, 7, 100])
    parts = [mixing.shard_range(quotas, 9, i, 1) for i in range(9)]
    for s, n in enumerate(quotas):
        assert sorted(b for first, count in parts for b in range(first[s], first[s] + count[s])) == list(range(n))
    assert max(count.sum() for _, count in parts) - min(count.sum() for _, count in parts) <= 1


def documents(spark):
    """Made-up documents: one source with most rows, one tiny one, null sources, sizes from nothing to very long."""
    draw = random.Random(3)
    rows = [(i, draw.choice(["a"] * 8 + ["b", "c", None]), "w " * draw.choice([0, 1, 5, 9, 40])) for i in range(900)]
    rows += [(2000, "é", "x " * 30_000), (2001, "b", None), (2002, "z", ""), (5, "a", "w w"), (5, "a", "w w")]
    return spark.createDataFrame([(i, t, s, 1) for i, s, t in rows], "doc_id long, text string, source string, size int")


def test_words_taken_come_near_the_targets(spark):
    docs = documents(spark)
    sized = docs.withColumn("words", mixing.word_count(F.col("text")))
    out = mixing.assign(sized, "words", block_words=300).collect()
    assert len(out) == docs.count()
    total = sum(r.size for r in out)
    for source in {r.row.source for r in out}:
        own = [r for r in out if r.row.source == source]
        taken = sum(r.size * len(r.shards) for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own)
        assert own[0].source_size == sum(r.size for r in own)
        assert max(len(r.shards) for r in own) <= 3
    assert math.isclose(sum({r.row.source: r.target for r in out}.values()), total)
    again = mixing.assign(sized.repartition(5), "words", block_words=300).collect()
    assert Counter((r.row.doc_id, tuple(r.shards)) for r in out) == Counter((r.row.doc_id, tuple(r.shards)) for r in again)


def test_mixed_rows_keep_their_columns(spark):
    docs = documents(spark)
    out = mixing.mix(docs, block_words=300)
    assert out.columns == docs.columns
    wanted = mixing.assign(docs.withColumn("words", mixing.word_count(F.col("text"))), "words", block_words=300)
    assert out.count() == wanted.agg(F.sum(F.size("shards"))).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


def plain_search(rows, asked, k):
    good = {i: np.array(v, dtype=np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in asked:
        if q in good:
            found = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out[q] = [(i, -s) for s, i in found[:k]]
    return out


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(rng.standard_normal((1500, 20)) * rng.uniform(0.1, 3, (1500, 1)))]
    rows += [(i, rows[40][1]) for i in range(2000, 2060)]
    rows += [(3000, None), (3020, [0.0] * 20), (3040, [float("nan")] * 20), (3060, [None] + [1.0] * 19), (3080, [float("inf")] * 20), (3100, []), (3120, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    out = {}
    for r in neighbours.search(df, df.where("vec_id % 20 = 0"), 7, 400, 50).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = plain_search(rows, [i for i, _ in rows if i % 20 == 0], 7)
    expected = {q: found for q, found in expected.items() if found}
    assert out.keys() == expected.keys()
    hits = sum(len({i for i, _ in out[q]} & {i for i, _ in expected[q]}) for q in out)
    assert hits >= 0.99 * sum(map(len, expected.values()))
    assert [i for i, _ in out[40]] == [i for i, _ in expected[40]]
    assert 2000 in [i for i, _ in out[40]]
    for q, found in out.items():
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 2.0])], [(20, None)]])
def test_neighbours_without_candidates(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert neighbours.search(df, df).count() == 0
