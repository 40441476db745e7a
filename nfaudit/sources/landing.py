"""The landing folder: which files are invoices to load, and their base names.

A landing folder is a DataFrame with Spark's ``binaryFile`` layout (path,
modification_time, length, content).  ``read_landing_folder`` produces one
from a real directory; stored snapshots of a folder have the same columns.
Only the file listing and names are looked at here, so Catalyst prunes the
``content`` column away for jobs that do not parse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Where the scheduler drops invoice files by default.
DEFAULT_LANDING_FOLDER = "/data/landing/nfe"

# File names that count as invoices: the extension is case-sensitive.
INVOICE_SUFFIX = ".xml"


# Scheme and host in front of a full path, as in hdfs://host:8020/landing.
_STORE = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?(?=/)"


def base_name(path: Column) -> Column:
    """The part after the last '/'; a file's identity."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def in_folder(path: Column, folder: str) -> Column:
    """Whether a file lies directly in ``folder``.

    A folder without a scheme, or a local one, is compared without scheme and
    host, since listings give full paths for folders named without them.
    """
    local = folder.startswith("file:") or not re.match(_STORE, folder)
    wanted = (re.sub(_STORE, "", folder) if local else folder).rstrip("/")
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return (F.regexp_replace(parent, _STORE, "") if local else parent) == F.lit(wanted)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List and read the ``*.xml`` files directly inside ``folder`` (not recursive).

    Spark's file source skips zero-byte files and names starting with ``_``
    or ``.``, so such files never reach the ledger when read this way.  The
    source calls the arrival time ``modificationTime``; it is renamed to the
    stored column name.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{INVOICE_SUFFIX}")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


def invoice_files(landing: DataFrame, folder: str = DEFAULT_LANDING_FOLDER) -> DataFrame:
    """Files directly in ``folder`` whose name ends in '.xml', with ``arquivo`` = base name."""
    named = landing.withColumn("arquivo", base_name(F.col("path")))
    return named.filter(
        in_folder(F.col("path"), folder)
        & F.col("arquivo").endswith(INVOICE_SUFFIX)
    )


def xml_directory_scan(landing: DataFrame, folder: str = DEFAULT_LANDING_FOLDER) -> DataFrame:
    """The invoice files of the folder: base name, path and length."""
    return invoice_files(landing, folder).select("arquivo", "path", "length")
