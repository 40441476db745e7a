"""Prepares a corpus: drops toxic documents and copies, mixes the sources, and encodes what is left.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and returns
a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm import bpe, exact_dedup, mixing, simhash, toxicity
from nfaudit.llm.common import table
from nfaudit.storage import checkpointed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    judged = toxicity.score(docs, toxicity.learn(docs, table(spark, sf_dir, "labels")))
    return docs.join(judged.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space; rows that repeat a doc_id stay or go together."""
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = simhash.near_duplicates(docs, shingle=3, max_bits=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents mixed to the sources' target weights, some repeatedly."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the mixed documents."""
    return bpe.round_trip_digests(docs, bpe.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to the shared checkpoint folder and read again."""
    base = checkpointed(spark.range(0)).sparkSession.sparkContext.getCheckpointDir()
    folder = f"{base}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
