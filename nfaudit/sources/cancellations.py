"""Cancellation events among the files of a landing folder.

An event can stand at any depth of a file and in any encoding, which a fixed
schema can't express, so files that mention one are read by a namespace-aware
XML parser inside the tasks.  All other files are sorted out before, by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nfaudit.sources.documents import NFE_NAMESPACE

CANCELLATION = "110111"


def cancelled_keys(content: bytes) -> set[str]:
    """Access keys that a file cancels; none if it is not well-formed."""
    tag = f"{{{NFE_NAMESPACE}}}"
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError, ValueError):
        return set()
    text = lambda event, name: (event.findtext(tag + name) or "").strip()
    return {text(e, "chNFe") for e in root.iter(f"{tag}infEvento") if text(e, "tpEvento") == CANCELLATION} - {""}


def cancellations(files: DataFrame) -> DataFrame:
    """(arquivo, chave_acesso) for every invoice that one of ``files`` cancels."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name.as_py(), key) for name, content in zip(*batch.columns) for key in sorted(cancelled_keys(content.as_py()))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(2)], names=["arquivo", "chave_acesso"])

    # In UTF-16 every other byte of the name is zero.
    mentioned = F.contains("content", F.lit(b"infEvento")) | F.contains("content", F.lit(b"i\0n\0f\0E\0v\0e\0n\0t\0o"))
    return files.where(mentioned).select("arquivo", "content").mapInArrow(over, "arquivo string, chave_acesso string")
