"""Passages that several documents share, found by their shortest windows.

A passage is long enough if it holds a window of as many words as the shortest
one has.  Each window is filed under its minimiser, the run of words in it with
the smallest hash, so equal windows come under equal keys.  A first pass over
the texts only looks for keys that stand in several documents; a second one
hashes the windows under these.  Stretches of windows that several documents hold
are matched as a whole, the others window by window, so every window that two
documents hold is reported, however many others share a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nfaudit.llm.common import per_row, table, written

#: Words of the shortest passage that is reported, and of the runs that are hashed to choose keys.
SHORTEST = 50
RUN = 16


def run_hashes(text: str, run: int) -> np.ndarray:
    """A hash of each run of words."""
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.encode().split()], dtype=np.uint64)
    hashes = np.zeros(max(0, len(words) - run + 1), dtype=np.uint64)
    for i in range(run):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(hashes)]
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def minimisers(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``span`` neighbouring hashes, and where it changes from one window to the next."""
    if len(hashes) < span:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1) + np.arange(len(hashes) - span + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return hashes[least[first]].view(np.int64), first


def filed_keys(docs: DataFrame, shortest: int, run: int) -> DataFrame:
    """The different keys of each document's windows."""
    schema = pa.schema([("doc_id", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def row(doc_id: int, text: str) -> tuple:
        return doc_id, np.unique(minimisers(run_hashes(text, run), shortest - run + 1)[0])

    return docs.mapInArrow(per_row(["doc_id", "text"], schema, row), "doc_id long, keys array<long>").where("size(keys) > 0")


def filed_windows(docs: DataFrame, shortest: int, run: int) -> DataFrame:
    """The windows filed under the given ``keys`` of each document: neighbours' first place and the hashes of all of them."""
    span = shortest - run + 1

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, packed = [], [], []
            for doc_id, text, keys in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("keys")):
                hashes = run_hashes(text.as_py(), run)
                filed, first = minimisers(hashes, span)
                ends = np.r_[first[1:], max(0, len(hashes) - span + 1)]
                for group in np.flatnonzero(np.isin(filed, keys.values.to_numpy())):
                    start, end = int(first[group]), int(ends[group])
                    # Runs that together cover the window.
                    windows = np.zeros(end - start, dtype=np.uint64)
                    for i in [*range(0, span - 1, run), span - 1]:
                        windows = (windows ^ windows >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + hashes[start + i:end + i]
                    ids.append(doc_id)
                    places.append(start)
                    packed.append(windows.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(packed, pa.binary())], names=["doc_id", "first", "windows"])

    return docs.select("doc_id", "text", "keys").mapInArrow(over, "doc_id long, first int, windows binary")


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of a stretch, with its place in the stretch."""
    for batch in batches:
        packed = batch.column("windows").to_pylist()
        sizes = np.array([len(p) // 8 for p in packed], dtype=np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        same = [batch.column(n).take(pa.array(row)) for n in ("stretch", "least_id", "most_id")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(b"".join(packed), np.int64)), pa.array(place.astype(np.int32)), *same], names=["window", "place", "stretch", "least_id", "most_id"],
        )


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that several documents have, with the smallest and the largest of their ids."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("least_id"), F.max("doc_id").alias("most_id")).where("least_id < most_id")


def shared_passages(docs: DataFrame, shortest: int = SHORTEST, run: int = RUN) -> DataFrame:
    """Passages of at least ``shortest`` words that another document has word for word.

    Returns ``doc_id``, ``first_word`` (from 0), ``words`` and ``other_id``, one
    document with part of the passage.  Overlapping passages of a document are
    joined into one.  Words end at ASCII white space.  Null, empty and short
    texts have no passages, rows that repeat a doc_id count as one document, and
    rows without a doc_id are left out.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    keys = written(filed_keys(texts, shortest, run)).select("doc_id", F.explode("keys").alias("key"))
    shared = keys.join(_in_several(keys, "key").select("key"), "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    stretches = written(filed_windows(texts.join(shared, "doc_id"), shortest, run)).withColumn("stretch", F.xxhash64("windows"))

    # Copies have whole stretches in common.  Each different stretch is looked at once, however many documents hold it.
    different = stretches.groupBy("stretch").agg(F.min("doc_id").alias("least_id"), F.max("doc_id").alias("most_id"), F.first("windows").alias("windows"))
    whole = different.where("least_id < most_id").select("stretch", F.lit(0).alias("place"), F.expr("int(octet_length(windows) div 8)").alias("n"), "least_id", "most_id")
    windows = different.mapInArrow(_one_by_one, "window long, place int, stretch long, least_id long, most_id long")
    held = windows.groupBy("window").agg(F.min("least_id").alias("least"), F.max("most_id").alias("most")).where("least < most")
    single = windows.where("least_id = most_id").join(held, "window").select(
        "stretch", "place", F.lit(1).alias("n"), F.col("least").alias("least_id"), F.col("most").alias("most_id")
    )
    spans = stretches.select("stretch", "doc_id", "first").join(whole.unionByName(single), "stretch").select(
        "doc_id", (F.col("first") + F.col("place")).alias("first"), (F.col("first") + F.col("place") + F.col("n") - 1 + shortest).alias("after"),
        F.when(F.col("doc_id") == F.col("least_id"), F.col("most_id")).otherwise(F.col("least_id")).alias("other_id"),
    )
    order = Window.partitionBy("doc_id").orderBy("first", "after")
    reach = F.max("after").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy("doc_id", "first", "after").agg(F.min("other_id").alias("other_id"))
        .withColumn("new", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(order))
        .groupBy("doc_id", "passage").agg(F.min("first").alias("first_word"), F.max("after").alias("after"), F.min("other_id").alias("other_id"))
        .select("doc_id", "first_word", (F.col("after") - F.col("first_word")).alias("words"), "other_id")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return shared_passages(table(spark, tables_dir, "documents"))
