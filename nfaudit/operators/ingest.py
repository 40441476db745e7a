"""Incremental loading: which files to load, their outcomes, and the stores after a load.

The file-outcome log (ledger) has one row per attempt.  A file is done when
its latest logged outcome is a success; failed files are tried again on the
next run.  A load is a set of DataFrame steps:

1. ``pending_names``: invoice files of the folder minus done files, on names only;
2. the pending files' bytes are parsed and judged (``sources.documents``);
3. ``winning_versions``: per access key, the accepted version that wins;
4. ``upsert_headers`` / ``upsert_totals`` / ``replace_items`` build the new stores
   as a left-anti join of the old store on the winning keys plus the winners.

Whole invoices are replaced, never merged, so a resend with fewer items
removes the old ones and an invoice is never half loaded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from nfaudit.sources import documents, landing, tables

STATUS_SUCCESS = "sucesso"
STATUS_ERROR = "erro"
STATUS_SKIPPED = "ignorado"

# A set of pending file names up to this size is broadcast to pick their
# bytes out of the landing listing; a larger one is joined by shuffle.
BROADCAST_NAME_LIMIT = 2_000_000

# Winner among accepted versions of one key: the greatest base name (batch
# loads read files in name order), or the latest arrival (streams).
WIN_BY_NAME = "name"
WIN_BY_ARRIVAL = "arrival"


def _ts(run_ts):
    return F.lit(run_ts or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")


# ------------------------------------------------------------------ ledger


def latest_outcomes(ledger: DataFrame) -> DataFrame:
    """Per file name: latest time, status and detail; ``done`` if a latest row succeeded.

    ``max`` over a struct led by the time picks the latest row in one partial
    aggregation; among rows sharing the latest time, ``done`` is true when
    any of them is a success.
    """
    return ledger.groupBy("arquivo").agg(
        F.max(F.struct("processado_em", "status", "detalhes")).alias("_latest"),
        F.max(F.struct(F.col("processado_em"), (F.col("status") == STATUS_SUCCESS).alias("ok"))).alias("_done"),
    ).select(
        "arquivo",
        F.col("_latest.status").alias("status"),
        F.col("_latest.detalhes").alias("detalhes"),
        F.col("_latest.processado_em").alias("processado_em"),
        F.coalesce(F.col("_done.ok"), F.lit(False)).alias("done"),
    )


def ledger_upsert(ledger: DataFrame) -> DataFrame:
    """The log reduced to the latest status, detail and time per file name."""
    return latest_outcomes(ledger).drop("done")


def outcome_rows(outcomes: DataFrame, run_ts=None) -> DataFrame:
    """Log rows for one run: every file that was tried (skipped files are not), with the key of those loaded."""
    return outcomes.filter(F.col("status") != STATUS_SKIPPED).select(
        "arquivo",
        "status",
        F.col("motivo").alias("detalhes"),
        _ts(run_ts).alias("processado_em"),
        "chave_acesso",
    )


# ------------------------------------------------------------------ files


def done_names(ledger: DataFrame) -> DataFrame:
    """File names whose latest logged outcome includes a success."""
    return latest_outcomes(ledger).filter(F.col("done")).select("arquivo")


def pending_names(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Invoice files whose latest outcome is not a success (names and paths only)."""
    return files.select("arquivo", "path").join(done_names(ledger), on="arquivo", how="left_anti")


def log_rows_for(ledger: DataFrame, files: DataFrame, name_limit: int = BROADCAST_NAME_LIMIT) -> DataFrame:
    """The log rows of the files in the folder only.

    The log keeps every attempt ever made and outgrows any landing folder; a
    load needs only the rows of the names it sees.  When the counted names
    fit the broadcast limit, the log is filtered where it lies (no shuffle)
    before its rows are folded per file.
    """
    names = files.select("arquivo").distinct()
    if names.count() <= name_limit:
        return ledger.join(F.broadcast(names), on="arquivo", how="left_semi")
    return ledger


def _pick_pending(files: DataFrame, pending: DataFrame, name_limit: int) -> DataFrame:
    """The pending files with their bytes, broadcasting the name set when it is small."""
    names = pending.select("path")
    count = names.count()
    if count <= name_limit:
        return files.join(F.broadcast(names), on="path", how="left_semi")
    return files.join(names, on="path", how="left_semi")


def ingest_outcomes(
    landing_files: DataFrame,
    ledger: DataFrame,
    folder: str = landing.DEFAULT_LANDING_FOLDER,
    name_limit: int = BROADCAST_NAME_LIMIT,
) -> DataFrame:
    """One row per invoice file of the folder: status, reason, key and parsed invoice.

    Files already done are 'ignorado' and are not read again; the others are
    parsed and either load ('sucesso') or are set aside ('erro') with a reason.
    The result is persisted: winners, replaced keys, counts and log rows all
    read it, and parsing is the expensive step.
    """
    files = documents.spread_for_parsing(landing.invoice_files(landing_files, folder))
    done = done_names(log_rows_for(ledger, files, name_limit))
    pending = files.select("arquivo", "path").join(done, on="arquivo", how="left_anti")
    to_read = _pick_pending(files, pending, name_limit)
    judged = documents.assessed_documents(to_read).select(
        "arquivo", "path", "modification_time", "status", "motivo",
        F.when(F.col("status") == STATUS_SUCCESS, F.col("chave_acesso")).alias("chave_acesso"),
        F.when(F.col("status") == STATUS_SUCCESS, F.col("inf")).alias("inf"),
    )
    skipped = files.join(done, on="arquivo", how="left_semi").select(
        "arquivo", "path", "modification_time",
        F.lit(STATUS_SKIPPED).alias("status"),
        F.lit(None).cast("string").alias("motivo"),
        F.lit(None).cast("string").alias("chave_acesso"),
        F.lit(None).cast(judged.schema["inf"].dataType).alias("inf"),
    )
    return judged.unionByName(skipped).persist(StorageLevel.MEMORY_AND_DISK)


def ingest_summary(outcomes: DataFrame) -> DataFrame:
    """Counts of a run's files by outcome, and whether the run must fail."""
    return outcomes.agg(
        F.count_if(F.col("status") == STATUS_SUCCESS).alias(STATUS_SUCCESS),
        F.count_if(F.col("status") == STATUS_SKIPPED).alias(STATUS_SKIPPED),
        F.count_if(F.col("status") == STATUS_ERROR).alias(STATUS_ERROR),
    ).withColumn("falhou", F.col(STATUS_ERROR) > 0)


# ------------------------------------------------------------------ versions


def _win_key(win_by: str) -> Column:
    if win_by == WIN_BY_ARRIVAL:
        return F.struct(F.col("modification_time"), F.col("arquivo"))
    return F.struct(F.col("arquivo"))


def winning_versions(outcomes: DataFrame, win_by: str = WIN_BY_NAME) -> DataFrame:
    """Per access key among accepted files: the winning file and its parsed invoice.

    ``max_by`` folds each partition before the shuffle, so a key sent many
    times moves one candidate per partition.
    """
    loaded = outcomes.filter(F.col("status") == STATUS_SUCCESS)
    return loaded.groupBy("chave_acesso").agg(
        F.max_by(F.struct("arquivo", "inf", "modification_time"), _win_key(win_by)).alias("_win"),
        F.count(F.lit(1)).alias("versoes_carregadas"),
    ).select(
        "chave_acesso",
        F.col("_win.arquivo").alias("arquivo"),
        F.col("_win.inf").alias("inf"),
        F.col("_win.modification_time").alias("modification_time"),
        "versoes_carregadas",
    )


def without_outdated(winners: DataFrame, loaded: DataFrame) -> DataFrame:
    """Winners but for those that arrived before the version of the same key in ``loaded``; ties go to the greater file name."""
    stored = loaded.select("chave_acesso", F.struct("modification_time", "arquivo").alias("_stored"))
    joined = winners.join(stored, "chave_acesso", "left")
    newest = F.col("_stored").isNull() | (F.struct("modification_time", "arquivo") >= F.col("_stored"))
    return joined.where(newest).select(*winners.columns)


def winning_headers(winners: DataFrame, run_ts=None, run_id: str | None = None) -> DataFrame:
    """Header rows of the winners; with ``run_id`` also their arrival ``chegada`` and the run as ``carga``."""
    heads = documents.invoice_headers(winners, "modification_time").withColumn("carregado_em", _ts(run_ts))
    origin = [F.col("modification_time").alias("chegada"), F.lit(run_id).alias("carga")] if run_id else []
    return heads.select(*tables.HEADER_SCHEMA.names, *origin)


def winning_totals(winners: DataFrame, run_ts=None) -> DataFrame:
    tots = documents.invoice_totals(winners).drop("arquivo")
    return tots.withColumn("carregado_em", _ts(run_ts)).select(*tables.TOTALS_SCHEMA.names)


def item_surrogate_id(chave: Column, num_item: Column) -> Column:
    """A non-negative 63-bit id from the key and item number, stable across runs.

    A NULL item number hashes as its own value, distinct from every number.
    """
    number = F.coalesce(num_item.cast("string"), F.lit("-"))
    return F.xxhash64(chave, number).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def winning_items(winners: DataFrame, run_ts=None) -> DataFrame:
    rows = documents.invoice_items(winners).drop("arquivo")
    return rows.withColumns(
        {
            "id": item_surrogate_id(F.col("chave_acesso"), F.col("num_item")),
            "carregado_em": _ts(run_ts),
        }
    ).select(*tables.ITEM_SCHEMA.names)


def winning_keys(winners: DataFrame, key_limit: int = BROADCAST_NAME_LIMIT) -> DataFrame:
    """The keys a load replaces, broadcast when their counted number is within the limit.

    One run replaces at most as many keys as it accepted files, so the key set
    is usually small next to the stores; broadcasting it lets the stores be
    filtered where they lie instead of being shuffled.  Past the limit the
    anti join shuffles as usual.
    """
    keys = winners.select("chave_acesso")
    return F.broadcast(keys) if keys.count() <= key_limit else keys


def upsert_headers(
    stored: DataFrame, winners: DataFrame, run_ts=None, keys: DataFrame | None = None, run_id: str | None = None
) -> DataFrame:
    """Stored headers with every key that has a winning version replaced by it."""
    keys = winning_keys(winners) if keys is None else keys
    keep = stored.join(keys, on="chave_acesso", how="left_anti").select(*stored.columns)
    return keep.unionByName(winning_headers(winners, run_ts, run_id), allowMissingColumns=True)


def upsert_totals(stored: DataFrame, winners: DataFrame, run_ts=None, keys: DataFrame | None = None) -> DataFrame:
    """Stored totals with each winning key's totals taken from the same version."""
    keys = winning_keys(winners) if keys is None else keys
    keep = stored.join(keys, on="chave_acesso", how="left_anti").select(*stored.columns)
    return keep.unionByName(winning_totals(winners, run_ts))


def replace_items(stored: DataFrame, winners: DataFrame, run_ts=None, keys: DataFrame | None = None) -> DataFrame:
    """Stored items with each winning key's whole item set replaced (possibly by none)."""
    keys = winning_keys(winners) if keys is None else keys
    keep = stored.join(keys, on="chave_acesso", how="left_anti").select(*stored.columns)
    return keep.unionByName(winning_items(winners, run_ts))
