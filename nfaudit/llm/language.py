"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

Runs of one to four characters, spaces at word ends included, are hashed to rows
of an embedding table; a text is the average of its rows.  Table and softmax are
trained together by stochastic gradient descent.  For prediction the two are
multiplied out, so a subword costs one look-up.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import id_remainder, per_row, table

#: Texts that are learned from, most characters of such a text, and most languages: what the driver holds at once.
MOST_SAMPLES = 4000
MOST_SAMPLE_CHARS = 32_768
MOST_LANGUAGES = 1000
BUCKETS = 1 << 16
DIMS = 16
LONGEST = 4
#: Accepted predictions should be right this often.
ACCURACY = 0.995
UNKNOWN = "und"
#: Characters hashed at a time.
_BLOCK = 1 << 20
_SPACES = re.compile(r"[\W\d_]+")


def subwords(text: str) -> np.ndarray:
    """Bucket of every run of 1 to ``LONGEST`` letters; anything between letters counts as one space."""
    codes = np.frombuffer((" " + _SPACES.sub(" ", text.lower()).strip() + " ").encode("utf-32-le"), dtype=np.uint32)
    value, out = np.zeros(len(codes), dtype=np.uint32), []
    for size in range(1, min(LONGEST, len(codes)) + 1):
        value = (value[: len(codes) - size + 1] ^ codes[size - 1:]) * np.uint32(0x9E3779B1)
        out.append((value ^ (value >> np.uint32(15))) >> np.uint32(1) & np.uint32(BUCKETS - 1))
    return np.concatenate(out)


@dataclass
class Model:
    """Per bucket, what it adds to each language's logit; ``least`` is the score from which a prediction is accepted."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def raw(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), _BLOCK):
            found = subwords(text[start:start + _BLOCK])
            total += self.logits[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / max(1, count) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.raw(text) * self.sharpness)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(samples: list[tuple[str, str]], epochs: int = 6, rate: float = 4.0, seed: int = 5) -> Model:
    """Learn from (text, language); one text in five only calibrates the scores.

    Half of the steps see a short cut of a text, so that short texts are learned as well.
    """
    languages, rng = sorted({lang for _, lang in samples}), np.random.default_rng(seed)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    hold = [s for s in samples if zlib.crc32(s[0].encode()) % 5 == 0]
    fit = [s for s in samples if zlib.crc32(s[0].encode()) % 5] or samples
    table_, out = rng.uniform(-1, 1, (BUCKETS, DIMS)) / DIMS, np.zeros((DIMS, len(languages)))
    bias, steps = np.zeros(len(languages)), epochs * len(fit)
    for step in range(steps):
        text, lang = fit[rng.integers(len(fit))]
        if step % 2 and len(text) > 40:
            start = rng.integers(len(text) - 30)
            text = text[start:start + rng.integers(20, 400)]
        buckets, counts = np.unique(subwords(text), return_counts=True)
        share = counts / counts.sum()
        mean = share @ table_[buckets]
        error = softmax(mean @ out + bias)
        error[languages.index(lang)] -= 1
        now = rate * (1 - step / steps)
        back = out @ error
        out -= now * 0.1 * np.outer(mean, error)
        bias -= now * 0.001 * error
        table_[buckets] -= now * np.outer(share, back)
    return calibrated(Model(languages, (table_ @ out).astype(np.float32), bias), hold or fit)


def calibrated(model: Model, samples: list[tuple[str, str]]) -> Model:
    """Choose the sharpness under which the scores fit best, then the lowest score from which ``ACCURACY`` holds."""
    raw = np.array([model.raw(t) for t, _ in samples])
    right = np.array([model.languages.index(lang) for _, lang in samples])

    def loss(sharpness: float) -> float:
        x = raw * sharpness
        top = x.max(axis=1)
        return float((np.log(np.exp(x - top[:, None]).sum(axis=1)) + top - x[np.arange(len(x)), right]).mean())

    model.sharpness = min((2.0**e for e in np.arange(-3, 5, 0.25)), key=loss)
    scores = np.array([softmax(x * model.sharpness).max() for x in raw])
    order = np.argsort(-scores)
    good = np.cumsum(raw.argmax(axis=1)[order] == right[order]) / np.arange(1, len(order) + 1) >= ACCURACY
    model.least = float(scores[order][np.flatnonzero(good)[-1]]) if good.any() else 1.0
    return model


def sample(docs: DataFrame, samples: int, languages: int) -> DataFrame:
    """About ``samples`` rows (text, lang), half of them in proportion to the languages and half evenly spread over these.

    Each row is kept or left by a hash, against a share worked out from counts,
    so no task sends more than its part.  Of a long text, one stretch is
    taken, at a place chosen by the hash.
    """
    known = docs.select("doc_id", "text", "lang").where("doc_id is not null and lang is not null").where(id_remainder(F.col("doc_id"), 4) != 2)
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages).collect()
    if not counts:
        return known.select("text", "lang").limit(0)
    total = sum(r.n for r in counts)
    shares = [(r.lang, samples / 2 / total + samples / 2 / len(counts) / r.n) for r in counts]
    draw = F.xxhash64("doc_id", "text")
    spare = F.greatest(F.char_length("text") - MOST_SAMPLE_CHARS, F.lit(0))
    chosen = known.join(F.broadcast(docs.sparkSession.createDataFrame(shares, "lang string, share double")), "lang").where(
        (draw / F.lit(2.0**64) + 0.5 < F.col("share")) & (F.char_length("text") > 0)
    )
    # Rows that repeat an id and a text share their draw and count once.
    return chosen.select("doc_id", F.substring("text", (F.pmod(draw, spare + 1) + 1).cast("int"), F.lit(MOST_SAMPLE_CHARS)).alias("text"), "lang").distinct().drop("doc_id")


def learn(docs: DataFrame, samples: int = MOST_SAMPLES, languages: int = MOST_LANGUAGES) -> Model:
    """A model from documents with a known language outside the held-out quarter.

    About ``samples`` texts are learned from, chosen by a hash, and the
    ``languages`` most frequent languages can be told apart.
    """
    rows = sorted((zlib.crc32(r.text.encode()), r.text, r.lang) for r in sample(docs, samples, languages).collect())
    return train([(text, lang) for _, text, lang in rows if any(map(str.isalpha, text))])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` for every whole text.

    A text that is null or has no letter gets ``und``, score 0 and is not
    accepted.  ``score`` is the calibrated probability of the prediction, and
    ``accepted`` says whether it reaches the level from which predictions are
    reliable.  Repeated rows are judged each for itself; no other column is read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    out = docs.select("doc_id", "text").mapInArrow(
        per_row(["doc_id", "text"], schema, lambda doc_id, text: (doc_id, *model.predict(text))), "doc_id long, lang_pred string, score double",
    )
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    accepted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.least)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", accepted.alias("accepted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = table(spark, tables_dir, "documents")
    return identify(docs, learn(docs))
