"""Nearest neighbours by inner product, from one-bit codes of rotated vectors.

A vector is rotated at random and only the signs of its components are kept,
packed into bytes, with two numbers: its length, and how well the signs point
in its direction.  From these an inner product can be estimated, with a bound
on the error that holds with high probability.  A search estimates all inner
products from the packed bits and computes only those exactly that the bound
leaves in question.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nfaudit.llm.common import table

#: Standard deviations that the error bound covers.
CONFIDENCE = 3.0
#: Vectors and queries that meet in one task.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16384


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix for vectors filled up with zeros to whole bytes of signs."""
    wide = -(-dims // 8) * 8
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((wide, wide)))
    return (q * np.sign(np.diag(r)))[:dims]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the inner product of each unit vector with the direction of its signs."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn / lengths[:, None]
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


def nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, index: tuple[np.ndarray, np.ndarray, np.ndarray], turn: np.ndarray, k: int, own: int | None) -> list[tuple[int, float]]:
    """The ``k`` nearest of ``vectors`` with exact scores: best first, ties to the smaller id."""
    codes, lengths, fit = index
    wide = turn.shape[1]
    turned = (query / np.linalg.norm(query)) @ turn
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0
    by_byte = signs @ turned.reshape(-1, 8).T / np.sqrt(wide)
    estimate = by_byte[codes[:, 0], 0]
    for i in range(1, codes.shape[1]):
        estimate = estimate + by_byte[codes[:, i], i]
    estimate = estimate / fit * lengths
    bound = CONFIDENCE * np.sqrt(np.maximum(0.0, 1 - fit**2) / max(1, wide - 1)) / fit * lengths
    other = ids != own if own is not None else np.ones(len(ids), dtype=bool)
    exact = lambda at: (vectors[at] * query).sum(axis=1)
    estimate[~other] = -np.inf
    n = min(k, int(other.sum()))
    if not n:
        return []
    least = exact(np.argpartition(-estimate, n - 1)[:n]).min() / np.linalg.norm(query)
    chosen = np.flatnonzero(other & (estimate + bound >= least - 1e-9 * abs(least)))
    scores = exact(chosen)
    best = np.lexsort((ids[chosen], -scores))[:k]
    return [(int(ids[chosen[i]]), float(scores[i])) for i in best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, both (vec_id, embedding).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller vec_id, and a query
    never finds its own id.  Rows that are null, all zero, or hold a null, NaN
    or infinite component take no part; vectors only meet those of their own
    number of components.  Of queries that repeat an id, the smallest vector in
    array order is searched.  Rows of ``vectors`` that repeat an id can each be
    found.  Queries and vectors meet block by block, so a task's memory does
    not depend on the number of rows.
    """
    flat = F.col("embedding").cast("array<double>")
    usable = lambda df: df.select("vec_id", flat.alias("v")).where(
        F.col("vec_id").isNotNull() & F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x <> 0)")
    ).select("vec_id", "v", F.size("v").alias("dims"))
    rows, asked = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v", F.size("v").alias("dims"))
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n, m = blocks(vectors, block_vectors), blocks(queries, block_queries)
    number = lambda name, parts: F.pmod(F.xxhash64(F.lit(3), F.col("vec_id")), F.lit(parts)).cast("int").alias(name)
    every = lambda name, parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)
    left = rows.select("vec_id", "v", "dims", number("i", n), every("j", m))
    right = asked.select("vec_id", "v", "dims", every("i", n), number("j", m))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def meet(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if candidates.num_rows and wanted.num_rows:
            data, ids = _matrix(candidates["v"]), candidates["vec_id"].to_numpy()
            turn = rotation(data.shape[1])
            index = encode(data, turn)
            for own, query in zip(wanted["vec_id"].to_pylist(), _matrix(wanted["v"])):
                found += [(own, i, s) for i, s in nearest(query, data, ids, index, turn, k, own)]
        return pa.Table.from_arrays([pa.array([f[c] for f in found], type=schema.types[c]) for c in range(3)], schema=schema)

    best = left.groupBy("dims", "i", "j").cogroup(right.groupBy("dims", "i", "j")).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
