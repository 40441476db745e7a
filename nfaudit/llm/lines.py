"""Removes lines that many documents repeat, such as menus, footers and notices.

Lines are exploded with their place and a hash of their normalised text.  The
hashes that enough documents hold are joined back to the lines; each document
then gets the places of the lines that it loses and is put together again
from the others.  Only hashes and places are shuffled by line, never the text,
and a line that a large part of all documents holds is counted before the
shuffle and joined under several salts.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import ASCII_SPACE, per_row, table

SALTS = 16
#: Two hashes with different starts make 128 bits, so that different lines don't meet by chance.
KEY = ["key", "second_key"]


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, place, key, second_key) for each line of at least ``min_chars`` characters.

    A line's key ignores ASCII white space at both ends and the case of A to Z.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split(lower, "\n")).alias("place", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_SPACE))).where(F.char_length("line") >= min_chars)
    return trimmed.select("doc_id", "text_hash", "place", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("second_key"))


def without_places(text: str | None, places: list[int] | None) -> tuple[str, int, int]:
    """The text without the lines at ``places``, the number of its lines and of those dropped."""
    lines = (text or "").split("\n")
    if not places:
        return text or "", len(lines), 0
    dropped = set(places)
    return "\n".join(line for i, line in enumerate(lines) if i not in dropped), len(lines), len(dropped)


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents hold.

    Such a line stays, as often as it stands there, in the document with the
    largest doc_id that holds it.  Shorter lines always stay.  Returns
    ``doc_id``, ``text``, ``n_lines`` (before dropping) and ``n_dropped``.  A null
    or empty text is one empty line.  Rows that repeat a doc_id are returned
    one by one but count as one document, and so do all rows without a
    doc_id, which come before every other.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    keys = line_keys(docs, min_chars)
    common = (
        keys.select(*KEY, "doc_id").distinct()
        .groupBy(*KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
        .select(*KEY, "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    losing = (
        keys.withColumn("salt", F.pmod("text_hash", F.lit(SALTS)).cast("int")).join(common, [*KEY, "salt"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("loser"), F.col("text_hash").alias("loser_hash")).agg(F.collect_set("place").alias("places"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
    return (
        docs.join(losing, F.col("doc_id").eqNullSafe(F.col("loser")) & (F.col("text_hash") == F.col("loser_hash")), "left")
        .select("doc_id", "text", "places")
        .mapInArrow(
            per_row(["doc_id", "text", "places"], schema, lambda doc_id, text, places: (doc_id, *without_places(text, places))),
            "doc_id long, text string, n_lines long, n_dropped long",
        )
    )


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines repeated in five or more documents stay in only one."""
    kept = drop_common_lines(table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
