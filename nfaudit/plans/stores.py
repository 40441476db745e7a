"""Where the stores and the file log live between runs.

A store root holds the header, item and totals stores as Parquet tables divided
by the month inside the access key (``sinks.monthly``), so a load rewrites only
the months its keys fall in.  Before the first load the stores come from a seed
folder (``<name>.parquet`` files), or are empty; the first load writes them whole.

The file log gets one folder per run.  After ``RUNS_PER_GENERATION`` runs a new
generation begins: the latest outcome of every file so far is written to
``SITUATION``, and later loads read that and the runs of their own generation.
So a load costs the same after a thousand runs as after one.  The log itself
keeps every attempt.

Order of writes: stores, then the file log.  A run that dies half way
leaves its files pending, so the next run loads them again; replacing a key
by the same winning version is idempotent.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nfaudit import storage
from nfaudit.operators import ingest
from nfaudit.sinks import monthly
from nfaudit.sources import tables

STORE_TABLES = (tables.HEADERS, tables.ITEMS, tables.TOTALS)
INITIALIZED = "_STORES_WRITTEN"
#: The latest outcome per file at the start of each generation of the log.
SITUATION = "situacao_arquivos"
#: One empty file for each run whose rows the marts hold.
REFRESHED = "_MARTS_REFRESHED"
RUNS_PER_GENERATION = 48

_GENERATION, _RUN = "geracao=", "run="
#: When the stored version of an invoice arrived, and the run that loaded it.
_ORIGIN = [T.StructField("chegada", T.TimestampType()), T.StructField("carga", T.StringType())]
_LOG_SCHEMA = T.StructType([*tables.LEDGER_SCHEMA.fields, T.StructField("chave_acesso", T.StringType()), T.StructField("run", T.StringType())])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


# ------------------------------------------------------------------ stores


def _stored_schema(name: str) -> T.StructType:
    return T.StructType(tables.SCHEMAS[name].fields + (_ORIGIN if name == tables.HEADERS else []))


def is_initialized(spark: SparkSession, store_root: str) -> bool:
    return storage.exists(spark, os.path.join(store_root, INITIALIZED))


def read_store(spark: SparkSession, store_root: str, seed_dir: str | None, name: str, months: list[str] | None = None) -> DataFrame:
    """The current version of a store: the written one (or some of its months), else the seed, else empty."""
    if is_initialized(spark, store_root):
        return monthly.read(spark, os.path.join(store_root, name), _stored_schema(name), months).select(*tables.SCHEMAS[name].names)
    if seed_dir is not None:
        return tables.read_or_empty(spark, seed_dir, name)
    return tables.empty_table(spark, name)


def read_months(spark: SparkSession, store_root: str, name: str, months: list[str]) -> DataFrame:
    """The rows of the given key months as they are stored, for rewriting them."""
    return monthly.read(spark, os.path.join(store_root, name), _stored_schema(name), months).drop(monthly.KEY_MONTH)


def loaded_versions(spark: SparkSession, store_root: str, run_id: str, months: list[str]) -> DataFrame:
    """What earlier runs of the same stream stored in these months: access key, arrival time and file name."""
    stored = monthly.read(spark, os.path.join(store_root, tables.HEADERS), _stored_schema(tables.HEADERS), months)
    same_stream = F.col("carga").startswith(run_id.rpartition("-")[0]) & (F.col("carga") != run_id)
    return stored.where(same_stream).select("chave_acesso", F.col("chegada").alias("modification_time"), F.col("arquivo_origem").alias("arquivo"))


def touched_months(keys: DataFrame) -> list[str]:
    """The months that access keys fall in; keys hold two digits each for year and month."""
    months = keys.where("chave_acesso is not null").select(monthly.key_month(F.col("chave_acesso")).alias("m")).distinct()
    return [r.m for r in months.collect()]


def write_whole(store_root: str, name: str, rows: DataFrame) -> None:
    monthly.write_all(os.path.join(store_root, name), monthly.with_month(rows))


def overwrite_months(store_root: str, name: str, rows: DataFrame, months: list[str]) -> None:
    monthly.replace_months(os.path.join(store_root, name), monthly.with_month(rows), months)


def mark_initialized(spark: SparkSession, store_root: str) -> None:
    storage.touch(spark, os.path.join(store_root, INITIALIZED))


# ------------------------------------------------------------------ file log


def _generation(spark: SparkSession, store_root: str) -> int:
    found = storage.names(spark, os.path.join(store_root, tables.LEDGER))
    return max((int(n.removeprefix(_GENERATION)) for n in found if n.startswith(_GENERATION)), default=0)


def _generation_folder(store_root: str, table: str, generation: int) -> str:
    return os.path.join(store_root, table, f"{_GENERATION}{generation}")


def _runs(spark: SparkSession, store_root: str, generation: int) -> set[str]:
    found = storage.names(spark, _generation_folder(store_root, tables.LEDGER, generation))
    return {n.removeprefix(_RUN) for n in found if n.startswith(_RUN)}


def _logged(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows with the names of their runs, from a folder that may not be there yet."""
    if not storage.names(spark, folder):
        return spark.createDataFrame([], _LOG_SCHEMA)
    return spark.read.schema(_LOG_SCHEMA).parquet(folder)


def _seed_log(spark: SparkSession, seed_dir: str | None) -> DataFrame:
    return tables.empty_table(spark, tables.LEDGER) if seed_dir is None else tables.read_or_empty(spark, seed_dir, tables.LEDGER)


def read_ledger(spark: SparkSession, store_root: str, seed_dir: str | None) -> DataFrame:
    """Every attempt ever logged: the seed log and the rows of all runs."""
    return _seed_log(spark, seed_dir).unionByName(_logged(spark, os.path.join(store_root, tables.LEDGER)).select(*tables.LEDGER_SCHEMA.names))


def recent_ledger(spark: SparkSession, store_root: str, seed_dir: str | None, repeated_run: str | None = None) -> DataFrame:
    """Log rows that give every file's latest outcome, whatever the age of the log.

    A run that is repeated after a failure does not see its own rows, so it
    loads its files again instead of taking them for loaded.
    """
    generation = _generation(spark, store_root)
    before = _seed_log(spark, seed_dir)
    if generation:
        before = spark.read.schema(tables.LEDGER_SCHEMA).parquet(_generation_folder(store_root, SITUATION, generation))
    rows = _logged(spark, _generation_folder(store_root, tables.LEDGER, generation))
    if repeated_run is not None:
        rows = rows.where(F.col("run") != repeated_run)
    return before.unionByName(rows.select(*tables.LEDGER_SCHEMA.names))


def begin_generation_if_due(spark: SparkSession, store_root: str, seed_dir: str | None, run_id: str) -> None:
    """Sum up the log once enough runs have gathered and the marts hold them all; a repeated run never does."""
    generation = _generation(spark, store_root)
    runs = _runs(spark, store_root, generation)
    if len(runs) < RUNS_PER_GENERATION or run_id in runs or runs_to_refresh(spark, store_root):
        return
    latest = ingest.ledger_upsert(recent_ledger(spark, store_root, seed_dir))
    latest.select(*tables.LEDGER_SCHEMA.names).write.mode("overwrite").parquet(_generation_folder(store_root, SITUATION, generation + 1))
    storage.touch(spark, os.path.join(_generation_folder(store_root, tables.LEDGER, generation + 1), "_BEGUN"))


def append_ledger(spark: SparkSession, store_root: str, run_id: str, rows: DataFrame) -> None:
    """Append one run's log rows; a replayed run overwrites its own folder."""
    folder = _generation_folder(store_root, tables.LEDGER, _generation(spark, store_root))
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"{_RUN}{run_id}"))


def runs_to_refresh(spark: SparkSession, store_root: str) -> list[str]:
    """Runs that loaded files which the marts do not hold yet."""
    generation = _generation(spark, store_root)
    return sorted(_runs(spark, store_root, generation) - set(storage.names(spark, _generation_folder(store_root, REFRESHED, generation))))


def months_to_refresh(spark: SparkSession, store_root: str, runs: list[str]) -> list[str]:
    """The months that these runs loaded invoices into."""
    folder = _generation_folder(store_root, tables.LEDGER, _generation(spark, store_root))
    return touched_months(_logged(spark, folder).where(F.col("run").isin(runs)))


def mark_refreshed(spark: SparkSession, store_root: str, runs: list[str]) -> None:
    """Note that the marts hold these runs, or that they loaded nothing."""
    folder = _generation_folder(store_root, REFRESHED, _generation(spark, store_root))
    for run in runs:
        storage.touch(spark, os.path.join(folder, run))


# ------------------------------------------------------------------ scratch


def scratch_dir(spark: SparkSession, label: str) -> str:
    """The name of a fresh folder in the checkpoint folder that the cluster shares."""
    return os.path.join(storage.shared_folder(spark), "nfaudit", f"{label}-{new_run_id()}")


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and return it as stored."""
    path = os.path.join(scratch_dir(rows.sparkSession, name), name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
