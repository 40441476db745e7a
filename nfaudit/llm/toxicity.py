"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window of text, here one word, that compresses better with the toxic one
speaks for label 1.  Words common to both sides fill the same places of both
dictionaries, so lengths differ only where a window holds something typical of
one side.  Thresholds are calibrated on labelled texts that the dictionaries
have not seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import id_remainder, per_row, table

#: Most labelled texts that are learned from, and most characters of such a text: what the driver holds at once.
MOST_SAMPLES = 6000
MOST_SAMPLE_CHARS = 32_768
#: A text is toxic from this score on.
THRESHOLD = 0.3
#: Longer words are cut into windows of so many bytes.
WINDOW = 48
LEVEL = 6
OWN_BYTES = 8192
COMMON_WORDS = 2000
#: A word is typical of one side if it follows this many different words there, this many times as often as on the other side.
TYPICAL_CONTEXTS = 8
TYPICAL_RATIO = 15.0
#: Windows whose savings a process remembers.
_MOST_KNOWN = 400_000


def _contexts(texts: list[str]) -> Counter:
    """For each word and each beginning of a word, how many different words come before it; copies of a text add nothing."""
    pairs = set()
    for text in texts:
        words = text.encode().lower().split()
        pairs.update(zip([b"", *words], words))
    found = Counter(word for _, word in pairs)
    for size in (4, 5, 6):
        found.update(word[:size] for _, word in pairs if len(word) > size)
    return found


def _typical(own: Counter, other: Counter, share: float) -> list[bytes]:
    """Words of one side, the most frequent last; ``share``: the side's number of words over the other's."""
    chosen = [(n, w) for w, n in own.items() if len(w) >= 4 and n >= TYPICAL_CONTEXTS and n >= TYPICAL_RATIO * share * (other[w] + 1)]
    return [w for _, w in sorted(chosen)]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """A dictionary for each side: its typical words, then words common to both."""
    sides = _contexts(toxic), _contexts(ordinary)
    sums = [max(1, sum(s.values())) for s in sides]
    typical = _typical(*sides, sums[0] / sums[1]), _typical(*sides[::-1], sums[1] / sums[0])
    apart = set(typical[0]) | set(typical[1])
    both = sorted((-n, w) for w, n in (sides[0] + sides[1]).items() if w not in apart)[:COMMON_WORDS]
    common = b" ".join(w for _, w in reversed(both)) + b" "
    own = [(b" " + b" ".join(t) + b" ")[-OWN_BYTES:].rjust(OWN_BYTES, b"\0") for t in typical]
    return own[0] + common, own[1] + common


@dataclass
class Model:
    """Both dictionaries, and the weights that turn a text's savings into a score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            learned.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_checksum=False, write_content_size=False, write_dict_id=False))
        return out

    @cached_property
    def known(self) -> dict[bytes, int]:
        return {}

    def __getstate__(self) -> dict:
        """Compressors can't be sent to other processes; each builds its own."""
        return {k: v for k, v in self.__dict__.items() if k not in ("compressors", "known")}

    def saved(self, window: bytes) -> int:
        """Bytes that the toxic dictionary saves.  Text known to both follows, as nothing is matched at an input's end."""
        if window not in self.known:
            if len(self.known) >= _MOST_KNOWN:
                self.known.clear()
            padded, (ordinary, toxic) = b" " + window + b" " + self.toxic[-48:], self.compressors
            self.known[window] = len(ordinary.compress(padded)) - len(toxic.compress(padded))
        return self.known[window]

    def features(self, text: str) -> np.ndarray:
        """From the savings of all windows: mean, largest, and share and number of clear ones."""
        windows = (word[i:i + WINDOW] for word in text.encode().lower().split() for i in range(0, len(word), WINDOW))
        saved = np.fromiter(map(self.saved, windows), dtype=np.int64)
        if not len(saved):
            saved = np.zeros(1, dtype=np.int64)
        clear = saved >= 3
        return np.array([1.0, 10 * np.clip(saved.mean(), -0.3, 0.3), np.clip(saved.max(), 0, 6) / 2, 20 * min(0.1, clear.mean()), min(4, clear.sum()) / 2])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text or "") @ np.array(self.weights), -30, 30))))


def calibrate(features: np.ndarray, labels: np.ndarray, ridge: float = 0.02, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    w = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, features.T @ (p - labels) + ridge * w)
    return tuple(w.tolist())


def train(samples: list[tuple[int, str, int]]) -> Model:
    """Learn from (doc_id, text, toxic): a quarter of the texts calibrates, the others fill the dictionaries.

    Without samples every score is one half, without toxic ones it is near 0.
    """
    copies, fit, hold = set(), [], []
    for doc_id, text, label in sorted(samples):
        if text not in copies:
            copies.add(text)
            (hold if zlib.crc32(text.encode()) % 4 == 0 else fit).append((text, label))
    model = Model(*train_dictionaries([t for t, y in fit if y], [t for t, y in fit if not y]))
    # Few samples: all of them calibrate.
    hold = hold if sum(y for _, y in hold) >= 20 else hold + fit
    model.weights = calibrate(np.array([model.features(t) for t, _ in hold]).reshape(len(hold), 5), np.array([y for _, y in hold], dtype=float))
    return model


def learn(docs: DataFrame, labels: DataFrame, samples: int = MOST_SAMPLES) -> Model:
    """A model from the labelled documents outside the held-out quarter, at most ``samples`` of them, chosen by a hash."""
    order = F.xxhash64("doc_id")
    chosen = (
        labels.where("doc_id is not null and toxic is not null").where(id_remainder(F.col("doc_id"), 4) != 2)
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(order, "doc_id").limit(samples)
    )
    texts = docs.select("doc_id", "text").where(F.char_length("text") <= MOST_SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "text").limit(samples)
    return train([(r.doc_id, r.text, int(r.toxic > 0)) for r in rows.select("doc_id", "text", "toxic").collect()])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` for every whole text.

    Null and empty texts get the score of a text without any typical window.
    Repeated rows are scored each for itself; no other column is read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    out = docs.select("doc_id", "text").mapInArrow(
        per_row(["doc_id", "text"], schema, lambda doc_id, text: (doc_id, model.score(text))), "doc_id long, score double",
    )
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = table(spark, tables_dir, "documents")
    return score(docs, learn(docs, table(spark, tables_dir, "labels")))
