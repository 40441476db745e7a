"""Jobs over the landing folder and the file log: shredding, outcomes and the stores after a load.

The load jobs load the landing folder for real, into a fresh store folder that
starts from the given stores, and return what was written.  The others only
describe the files or the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.operators import diagnostics
from nfaudit.operators import ingest as ingest_ops
from nfaudit.plans import runs, stores
from nfaudit.sources import documents, landing, tables

FOLDER = landing.DEFAULT_LANDING_FOLDER


def _files(spark, tables_dir) -> DataFrame:
    return landing.invoice_files(tables.landing(spark, tables_dir), FOLDER)


def _assessed(spark, tables_dir) -> DataFrame:
    return documents.assessed_documents(documents.spread_for_parsing(_files(spark, tables_dir)))


def _accepted(spark, tables_dir) -> DataFrame:
    return _assessed(spark, tables_dir).filter(F.col("status") == ingest_ops.STATUS_SUCCESS)


def _outcomes(spark, tables_dir) -> DataFrame:
    return ingest_ops.ingest_outcomes(
        tables.landing(spark, tables_dir), tables.ledger(spark, tables_dir), FOLDER
    )


def _winners(spark, tables_dir) -> DataFrame:
    return ingest_ops.winning_versions(_outcomes(spark, tables_dir))


def _loaded(spark, tables_dir) -> tuple[str, runs.IngestResult]:
    """A fresh store folder after loading the landing folder, and the load's result.  Rejected files don't fail it."""
    root = stores.scratch_dir(spark, "load")
    files = tables.landing(spark, tables_dir)
    return root, runs.run_incremental_ingest(spark, files, root, seed_dir=tables_dir, folder=FOLDER, fail_on_error=False)


def _store_after_load(spark, tables_dir, name) -> DataFrame:
    root, _ = _loaded(spark, tables_dir)
    return stores.read_store(spark, root, tables_dir, name)


# ------------------------------------------------------------------ shredding


def xml_directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice files directly in the landing folder, named by their base name."""
    return landing.xml_directory_scan(tables.landing(spark, tables_dir), FOLDER)


def xml_parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice file parsed into one nested invoice: header, items and totals."""
    docs = _assessed(spark, tables_dir)
    part = lambda fields: F.struct(*(f"inf.{name}" for name, *_ in fields))
    return docs.select(
        "arquivo", "status", "motivo", "chave_acesso",
        part(documents.HEADER_FIELDS).alias("cabecalho"), "inf.itens", part(documents.TOTAL_FIELDS).alias("totais"),
    )


def xml_valid_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that parse as invoices, with key and number of items."""
    docs = _assessed(spark, tables_dir)
    return docs.filter(F.col("is_valid")).select("arquivo", "chave_acesso", "qtd_itens")


def document_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice file: whether it loads ('sucesso') or is set aside ('erro'), and why."""
    return _assessed(spark, tables_dir).select("arquivo", "status", "motivo")


def invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header rows of the accepted files."""
    return documents.invoice_headers(_accepted(spark, tables_dir))


def invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows of the accepted files."""
    return documents.invoice_items(_accepted(spark, tables_dir))


def item_tax_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax amounts of each item, whatever the tax variant's tag name."""
    return invoice_items(spark, tables_dir).select(
        "arquivo", "num_item", *[name for name, _, _ in documents.TAX_FIELDS]
    )


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared totals of the accepted files."""
    return documents.invoice_totals(_accepted(spark, tables_dir))


# ------------------------------------------------------------------ loading


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice files whose latest logged outcome is not a success."""
    return ingest_ops.pending_names(_files(spark, tables_dir), tables.ledger(spark, tables_dir))


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of loading the landing folder: status and key per invoice file."""
    _, result = _loaded(spark, tables_dir)
    return result.outcomes.select("arquivo", "status", "chave_acesso")


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of a load by outcome, and whether the load fails."""
    return ingest_ops.ingest_summary(_outcomes(spark, tables_dir))


def header_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header store after loading the landing folder."""
    return _store_after_load(spark, tables_dir, tables.HEADERS)


def totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals store after loading the landing folder."""
    return _store_after_load(spark, tables_dir, tables.TOTALS)


def items_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item store after loading the landing folder."""
    return _store_after_load(spark, tables_dir, tables.ITEMS)


def item_surrogate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable numeric id per stored item, from its key and item number."""
    items = tables.items(spark, tables_dir)
    return items.select(
        "chave_acesso",
        "num_item",
        ingest_ops.item_surrogate_id(F.col("chave_acesso"), F.col("num_item")).alias("id"),
    )


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file log reduced to the latest outcome per file."""
    return ingest_ops.ledger_upsert(tables.ledger(spark, tables_dir))


def failed_file_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose latest outcome is an error, with attempts and presence in the folder."""
    return diagnostics.failed_file_backlog(tables.ledger(spark, tables_dir), _files(spark, tables_dir))


def invoice_resend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices sent more than once: versions, winner and item counts before and after."""
    return diagnostics.invoice_resend_history(
        _winners(spark, tables_dir), tables.headers(spark, tables_dir), tables.items(spark, tables_dir)
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded files that arrived in a later month than issued."""
    return diagnostics.late_arrivals(_outcomes(spark, tables_dir))


def months_touched_by_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuer-month cells that loading the landing folder changes."""
    return diagnostics.months_touched(_winners(spark, tables_dir), tables.headers(spark, tables_dir))


def duplicate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice files with identical bytes."""
    return diagnostics.duplicate_landing_files(_files(spark, tables_dir))


# ------------------------------------------------------------------ stores


def orphan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items whose invoice header is missing."""
    return diagnostics.orphan_items(tables.items(spark, tables_dir), tables.headers(spark, tables_dir))


def headers_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers without any stored item."""
    return diagnostics.headers_without_items(tables.headers(spark, tables_dir), tables.items(spark, tables_dir))


def supplier_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuer ids written under more than one name."""
    return diagnostics.supplier_name_conflicts(tables.headers(spark, tables_dir))


def totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared totals compared with the sums of the stored items."""
    return diagnostics.totals_reconciliation(tables.totals(spark, tables_dir), tables.items(spark, tables_dir))


def invoice_month_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored invoices that a resend in the landing folder moves to another issuer or month."""
    return diagnostics.invoice_month_moves(_winners(spark, tables_dir), tables.headers(spark, tables_dir))


def invoice_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers missing from each issuer's series: invoices never delivered or never loaded."""
    return diagnostics.invoice_number_gaps(tables.headers(spark, tables_dir))
