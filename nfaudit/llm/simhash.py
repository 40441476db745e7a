"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits; texts that share most of their shingles have
fingerprints that differ in few bits.  Fingerprints within ``max_bits`` of each
other are found without comparing all pairs: each one enumerates the small
Hamming balls of its segments and looks the results up in a table.  Two
fingerprints that differ in two bits both come to the fingerprint between them.

A single segment would be a poor key, because near copies by the thousand
agree in most segments.  So a key keeps the other segments as they are, and no
key is shared by more fingerprints than its ball has members, however large a
group of copies grows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nfaudit.llm.common import per_row, table
from nfaudit.llm.components import components
from nfaudit.storage import checkpointed

BITS = 64
SEGMENT = 16
SEED = 42
#: Shingles whose bits are counted at a time.
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each 1 if set in over half of the hashes of the text's shingles; 0 for a text without words.

    Words end at ASCII white space and A to Z count as lower case.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count, total = np.zeros(BITS, dtype=np.int64), len(words) - size + 1
    for start in range(0, total, _BLOCK):
        part = words[start:min(start + _BLOCK, total) + size - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(size)))]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        count += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(count * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed 64-bit number."""
    schema = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])

    def row(doc_id, text):
        value = fingerprint(text, shingle)
        return doc_id, value - (1 << BITS) if value >> (BITS - 1) else value

    return docs.select("doc_id", "text").mapInArrow(per_row(["doc_id", "text"], schema, row), "doc_id long, fp long")


def ball(radius: int) -> list[tuple[int, int]]:
    """(mask, flipped bits) of all ways to flip up to ``radius`` bits, segment by segment; masks are signed."""
    order = [s * SEGMENT + i for s in range(BITS // SEGMENT) for i in range(SEGMENT)]
    masks = [(sum(1 << b for b in bits), n) for n in range(radius + 1) for bits in combinations(order, n)]
    return [(m - (1 << BITS) if m >> (BITS - 1) else m, n) for m, n in masks]


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    At each key, the fingerprints are tied to the smallest one nearby instead
    of to one another; the complete distance is checked for every pair.
    """
    near = max_bits // 2
    flips = F.explode(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("flipped")) for m, n in ball(max_bits - near))))
    keys = distinct.select("fp", flips.alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip.mask")).alias("key"), F.col("flip.flipped").alias("flipped"))
    hub = F.min(F.when(F.col("flipped") <= near, F.col("fp"))).over(Window.partitionBy("key"))
    return (
        keys.withColumn("hub", hub)
        .where((F.col("hub") != F.col("fp")) & (F.bit_count(F.col("hub").bitwiseXOR(F.col("fp"))) <= max_bits))
        .select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document with its fingerprint and its group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Null and empty texts have fingerprint
    zero and are linked like any other.  Repeated rows are returned repeatedly;
    columns besides ``doc_id`` and ``text`` are not read.
    """
    marked = checkpointed(fingerprints(docs, shingle))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct, max_bits)) if max_bits else None
    if roots is None:
        groups = distinct.withColumnRenamed("first_id", "component_id")
    else:
        rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
        groups = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are nearly the same."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
