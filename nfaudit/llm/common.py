"""Helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.storage import shared_folder

#: Words are runs of anything but these: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(rows: DataFrame) -> DataFrame:
    """Rows computed once and kept as a table in the shared checkpoint folder."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed fold for splitting rows into learning and held-out parts."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def per_row(names: list[str], schema: pa.Schema, row: Callable[..., tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that hands the columns ``names`` of one row at a time to ``row``."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row(*(x.as_py() for x in values)) for values in zip(*(batch.column(n) for n in names))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], type=field.type) for i, field in enumerate(schema)], schema=schema
            )

    return over
