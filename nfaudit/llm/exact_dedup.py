"""Exact duplicates among texts, however many copies one text has.

Copies are combined in three steps, so that no task ever holds all copies of a
text: within each input partition, within salted groups, and across the salts.
All steps group by the whole text beside its digest, so texts count as equal
only if they are, whatever their digests say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import ASCII_SPACE, table

SALTS = 16


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal if they are identical without ASCII white space; null is
    an empty text, and all empty texts form one group.  The row with the most
    characters stays, of these the one with the smallest doc_id.  Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Rows
    that repeat a doc_id count one by one in ``group_size``; other columns are
    not read.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"), without_space(F.col("text")).alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    best = F.struct(F.col("chars"), (-F.col("doc_id")).alias("minus_id"))
    salted = (
        rows.groupBy("text_sha256", (F.spark_partition_id() % salts).alias("salt"), "content")
        .agg(F.max(best).alias("best"), F.count("*").alias("n"))
    )
    groups = salted.groupBy("text_sha256", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    # Different texts of one digest, if there ever are any, are told apart by a second hash and the length.
    second = [F.xxhash64("content").alias("second"), F.octet_length("content").alias("bytes")]
    key = ["text_sha256", "second", "bytes"]
    kept = groups.select("text_sha256", *second, (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    return (
        rows.select("doc_id", "text_sha256", *second).join(kept, key)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
