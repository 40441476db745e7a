"""Katz backoff scores: equal to a plain model of word pairs, probabilities that sum to one, and a gain on held-out texts."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nfaudit.llm import scoring


def plain_words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + ["\n"]


def discounts(having):
    """Good-Turing factors of the counts 1 to 5, or half an event off where they can't be estimated."""
    common = 6 * having[6] / having[1] if having[1] else 1
    out = {}
    for r in range(1, 6):
        found = ((r + 1) * having[r + 1] / (r * having[r]) - common) / (1 - common) if having[r] and common != 1 else 0
        out[r] = found if 0 < found < 1 else (r - 0.5) / r
    return out


def plain_model(texts):
    """Probability of a word after another, with all counts in one place; None stands for the unknown word."""
    words = Counter(w for t in texts for w in plain_words(t))
    pairs = Counter(p for t in texts for p in zip(["\n", *plain_words(t)], plain_words(t)))
    of_words, of_pairs = discounts(Counter(words.values())), discounts(Counter(pairs.values()))
    seen = {w: of_words.get(n, 1) * n / (sum(words.values()) + 1) for w, n in words.items()}
    low = lambda w: seen.get(w, 1 - sum(seen.values()))
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = of_pairs.get(n, 1) * n / (words[a] + 1)
    backoff = {a: (1 - sum(found.values())) / (1 - sum(map(low, found))) for a, found in after.items()}
    return words, lambda a, b: after[a][b] if b in after.get(a, {}) else backoff.get(a, 1) * low(b)


@pytest.mark.parametrize("texts", [
    ["a b", "a"],
    ["The cat, a dog. " * i + f"w{i % 40} x{i}" for i in range(200)],
    [" ".join(f"v{int(random.Random(i * 99 + j).paretovariate(0.7)) % 300}" for j in range(i % 90)) for i in range(900)],
    [None, ""],
])
def test_scores_equal_plain_word_pairs(spark, texts):
    """Made-up texts, few and many, so that the discounts are estimated or not; every fourth is only scored."""
    docs = spark.createDataFrame([(i * 1000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words, probability = plain_model([t for i, t in enumerate(texts) if i % 4 != 3])
    for a in [*list(words)[:30], None]:
        assert math.isclose(sum(probability(a, b) for b in [*words, None]), 1)
    out = {r.doc_id // 1000: r.score for r in scoring.score(docs, F.col("doc_id") % 4000 == 3000).collect()}
    assert out.keys() == set(range(len(texts)))
    for i, t in enumerate(texts):
        assert math.isclose(out[i], sum(math.log10(probability(a, b)) for a, b in zip(["\n", *plain_words(t)], plain_words(t))), rel_tol=1e-9)


def test_repeated_phrase_scores_above_its_words(spark):
    """A made-up phrase seen 500 times is likelier than the same words in another order."""
    rows = [(i, "red fox jumps over lazy dogs") for i in range(500)] + [(1000, "red fox jumps over lazy dogs"), (1001, "dogs jumps fox lazy over red")]
    out = {r.doc_id: r for r in scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000).collect()}
    assert math.isclose(out[1000].base_score, out[1001].base_score) and out[1000].score > out[1001].score + 5


def test_scores_of_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    out = {r.doc_id: r for r in scoring.document_scores(spark, sf0001).collect()}
    assert out.keys() == docs.keys()
    seen = Counter(w for i, t in docs.items() if not out[i].held_out for w in plain_words(t))
    n, v = sum(seen.values()), len(seen)
    for i, t in docs.items():
        words = plain_words(t)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert math.isclose(out[i].base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    held = [r for r in out.values() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "a b", "x"), (10**12, "a " * 100_000, "x"), (-7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    out = scoring.score(docs, F.coalesce(F.col("doc_id") == 10**12, F.lit(False))).collect()
    assert sorted(r.n_tokens for r in out) == [1, 1, 1, 3, 100_001]
    assert all(r.train_tokens == 6 and math.isfinite(r.score) for r in out)
    assert scoring.score(docs.limit(0), F.lit(False)).count() == 0
