"""Mixing documents of several sources to target weights.

Each source's documents are dealt into blocks by a hash, which puts them in
random order.  A source whose target is above its size is gone through again
from its first block.  A splitting tree shares the blocks out among output
shards: at every node, a multivariate hypergeometric draw says how many of each
source's blocks go left, as if all blocks had been shuffled together.  So every
shard knows its own range of blocks without a list of all of them, ranges never
overlap, and only a shard's own documents are shuffled in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nfaudit.llm.common import WORD, table
from nfaudit.storage import checkpointed

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3.0
BLOCK_WORDS = 250_000
BLOCKS_PER_SHARD = 16
#: One number per source is held in memory; more sources than this are refused.
MOST_SOURCES = 1_000_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the total by weight; what would exceed ``most`` times a source's size is shared out again among the others."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= set(full)
    return out


def shard_range(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source in one shard, found on the way from the tree's root to its leaf."""
    total, first = int(quotas.sum()), np.zeros_like(quotas)
    upto = lambda i: total * i // shards
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quotas, upto(middle) - upto(low), method="marginals")
        if shard < middle:
            quotas, high = draw, middle
        else:
            first, quotas, low = first + draw, quotas - draw, middle
    return first, quotas


def assign(
    docs: DataFrame, size: str, source: str = "source", key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS,
    most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` with the output shards that take it, once for each time it is taken.

    ``size`` names the column with a row's number of words.  Sources in code
    point order, null last, get the weights in turn, over and over.  Returns
    ``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target``
    and ``shards``, which is empty for a row left out.  Each source's words come
    within one document of its target, and no row is taken more than
    ``ceil(most)`` times.  A source without words gets nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(size).alias("size"), F.xxhash64(F.lit(seed), F.col(key)).alias("dice"))
    found = rows.groupBy("source").agg(F.sum("size").alias("words")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    aims = targets([r.words for r in found], [weights[i % len(weights)] for i in range(len(found))], most)
    sources = spark.createDataFrame(
        [(i, r.source, r.words, aim, max(1, -(-r.words // block_words))) for i, (r, aim) in enumerate(zip(found, aims))],
        "source_no int, source string, source_size long, target double, blocks long",
    )
    placed = rows.join(F.broadcast(sources), rows.source.eqNullSafe(sources.source)).drop("source").withColumn("block", F.pmod("dice", "blocks"))
    passes = lambda start: F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.ceil((F.col("target") - start) / F.col("source_size")))).otherwise(0).cast("int")
    blocks = checkpointed(
        placed.groupBy("source_no", "block", "blocks", "source_size", "target").agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("start", F.coalesce("start", F.lit(0)))
        .withColumn("passes", passes(F.col("start")))
        # Numbered without gaps: a small source can leave some of its blocks empty.
        .withColumn("number", F.row_number().over(Window.partitionBy("source_no").orderBy("block")) - 1)
        .withColumn("blocks", F.count("*").over(Window.partitionBy("source_no")))
    )
    drawn = {r.source_no: (r.n, r.blocks) for r in blocks.groupBy("source_no").agg(F.sum("passes").alias("n"), F.max("blocks").alias("blocks")).collect()}
    quotas = np.array([drawn[i][0] if i in drawn else 0 for i in range(len(found))], dtype=np.int64)
    counts = [drawn[i][1] if i in drawn else 1 for i in range(len(found))]
    shards = max(1, -(-int(quotas.sum()) // BLOCKS_PER_SHARD))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_range(quotas, shards, int(shard), seed)
                some = np.flatnonzero(n)
                yield pd.DataFrame({"shard": shard, "source_no": some, "first": first[some], "n": n[some], "count": np.array(counts, dtype=np.int64)[some]})

    taken = (
        spark.range(shards).mapInPandas(leaves, "shard int, source_no int, first long, n long, count long")
        .select("shard", "source_no", "count", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
        .select("source_no", (F.col("draw") % F.col("count")).alias("number"), F.struct(F.expr("draw div count").alias("pass"), "shard").alias("at"))
        .groupBy("source_no", "number").agg(F.expr("transform(array_sort(collect_list(at)), a -> a.shard)").alias("block_shards"))
    )
    plan = blocks.join(taken, ["source_no", "number"], "left").select("source_no", "block", "start", "block_shards")
    within = Window.partitionBy("source_no", "block").orderBy("dice", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(plan, ["source_no", "block"])
        .select(
            "row", "size", "source_size", "target",
            F.slice(F.coalesce("block_shards", F.array().cast("array<int>")), F.lit(1), passes(F.col("start") + F.col("before"))).alias("shards"),
        )
    )


def mix(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixed documents with the columns of ``docs``, each row as often as it is taken.

    Every output shard holds one partition's run of rows in random order.
    """
    sized = docs.select(F.struct("*").alias("row"), "source", "doc_id", word_count(F.col("text")).alias("words"))
    taken = assign(sized, "words", seed=seed, **options).select("row.row", F.posexplode("shards").alias("again", "shard"))
    return (
        taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "row.doc_id", "again"))
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = table(spark, tables_dir, "documents")
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return assign(sized, "words").select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards",
    )
