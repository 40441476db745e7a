"""Jobs that check, write, publish and report: the tail of the audit run.

Jobs that write take their output location from the session: the shared
folder named by ``spark.checkpoint.dir`` holds a fresh folder per call, and
``spark.nfaudit.publish.url`` names the database to publish to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nfaudit.operators import alerts, audit, marts, quality
from nfaudit.operators import ingest as ingest_ops
from nfaudit.plans import runs, stores
from nfaudit.sinks import layers as layer_sink
from nfaudit.sinks import publish
from nfaudit.sources import landing, tables
from nfaudit.streaming import ingest_stream

PUBLISH_URL_SETTING = "spark.nfaudit.publish.url"


def _layers(spark, tables_dir) -> dict:
    return layer_sink.build_layers(tables.items(spark, tables_dir), tables.headers(spark, tables_dir))


def _to_check(spark, tables_dir) -> dict:
    return layer_sink.unnumbered_tables(tables.items(spark, tables_dir), tables.headers(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the ten columns of the audit tables that must be filled."""
    return quality.check_not_null(_to_check(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values in the four columns that must identify a row."""
    return quality.check_unique(_to_check(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label values outside their allowed lists."""
    return quality.check_accepted_values(_to_check(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sixteen data checks and their verdicts."""
    return quality.quality_report(_to_check(spark, tables_dir))


def materialize_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six audit tables to a fresh folder; rows written per table."""
    out = stores.scratch_dir(spark, "layers")
    written, _ = layer_sink.materialize_layers(
        spark, tables.items(spark, tables_dir), tables.headers(spark, tables_dir), out
    )
    return written


def publish_typed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target database type of every column of the four marts."""
    layers = layer_sink.unnumbered_tables(tables.items(spark, tables_dir), tables.headers(spark, tables_dir), shared=lambda rows: rows)
    rows = publish.typed_columns({t: layers[t] for t in quality.GOLD_TABLES})
    return spark.createDataFrame(rows, "tabela string, coluna string, tipo string")


def _publish_url(spark: SparkSession) -> str:
    url = spark.conf.get(PUBLISH_URL_SETTING, None)
    if url:
        return url
    # Apache Derby ships with Spark and runs inside the driver's JVM: it serves
    # a single-JVM (local) session only.  A cluster sets the setting above.
    folder = stores.scratch_dir(spark, "publish").removeprefix("file:")
    return f"jdbc:derby:{os.path.join(folder, 'marts')};create=true"


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the four mart tables in the target database; rows written per mart."""
    layers = _layers(spark, tables_dir)
    return publish.publish_marts(spark, {t: layers[t] for t in quality.GOLD_TABLES}, _publish_url(spark))


def run_final_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-of-run report for loading the folder: files, alerts per severity, top suppliers."""
    outcomes = ingest_ops.ingest_outcomes(
        tables.landing(spark, tables_dir), tables.ledger(spark, tables_dir), landing.DEFAULT_LANDING_FOLDER
    )
    items, headers = tables.items(spark, tables_dir), tables.headers(spark, tables_dir)
    # The report needs no numbering of alerts or suppliers.
    summary = marts.invoice_summary(audit.with_tax_checks(items), headers)
    gold = {quality.GOLD_ALERTS: alerts.graded_alerts(audit.audited_items(items, headers)), quality.GOLD_SUPPLIERS: marts.supplier_totals(summary)}
    return runs.run_report(outcomes, gold)


def scheduled_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full run over the folder's stores: gate, load, rebuild, check, publish, report.

    The given stores seed a fresh store folder, which the run then updates.
    Files set aside and failed checks are reported instead of raised, and a
    failed check keeps the marts from being published.
    """
    root = stores.scratch_dir(spark, "run")
    report = runs.audit_run(
        spark,
        tables.landing(spark, tables_dir),
        root,
        runs.warehouse_folder(root),
        seed_dir=tables_dir,
        jdbc_url=_publish_url(spark),
        fail_on_error=False,
        strict=False,
    )
    if report is None:
        return spark.createDataFrame([("arquivos", "pendentes", "0")], "secao string, item string, valor string")
    return report


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing rows as a stream into a fresh store folder; outcome per file."""
    root = stores.scratch_dir(spark, "stream")
    query = ingest_stream.start_stream_ingest(
        ingest_stream.snapshot_stream(spark, tables_dir, f"{tables.LANDING}.parquet"),
        root,
        os.path.join(root, "_checkpoint"),
        seed_dir=tables_dir,
        available_now=True,
    )
    query.awaitTermination()
    return ingest_stream.stream_outcomes(spark, root)
