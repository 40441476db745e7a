"""Building and writing the two silver and four gold tables.

Silver is written first and read back, so the four gold tables reuse the
stored silver rows instead of recomputing the join and the tax checks.  Silver
tables are divided by the month inside the access key.  After a load only the
months it touched are recomputed; rows of other months keep the stamp of the
run that wrote them.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.operators import alerts, audit, marts, quality
from nfaudit.sinks import monthly
from nfaudit.storage import at_once, checkpointed, exists, touch

# Kept per key month beside the tables, for the gold tables to be made from.
INVOICE_SUBTOTALS = "subtotais_notas"
CFOP_SUBTOTALS = "subtotais_cfop"
GRADED_ALERTS = "alertas_avaliados"
FINDINGS = "achados_verificacoes"
COMPLETE = "_TABLES_WRITTEN"


def build_layers(
    items: DataFrame, headers: DataFrame, run_ts: _dt.datetime | None = None
) -> dict:
    """The six audit tables as DataFrames.

    The two silver tables are checkpointed, so the gold tables and whatever
    reads them share one computation, as they do with stored silver tables.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    silver_items = checkpointed(audit.audited_items(items, headers, run_ts))
    summary = checkpointed(marts.invoice_summary(audit.with_tax_checks(items), headers, run_ts))
    return _gold_from_silver(silver_items, summary, run_ts)


def unnumbered_tables(items: DataFrame, headers: DataFrame, shared: Callable[[DataFrame], DataFrame] = checkpointed) -> dict:
    """The six tables with all columns, but alerts and suppliers numbered in no particular order.

    That is all that column types and data checks need.  ``shared`` keeps the
    rows that several tables read; without keeping them, no job runs here.
    """
    now = _dt.datetime.now(_dt.timezone.utc)
    any_number, stamp = F.monotonically_increasing_id(), F.lit(now).cast("timestamp")
    audited = audit.audited_items(items, headers, now)
    summary = shared(marts.invoice_summary(audit.with_tax_checks(items), headers, now))
    suppliers = marts.supplier_totals(summary).withColumns({"ranking_volume": any_number, "atualizado_em": stamp})
    graded = alerts.graded_alerts(audited).withColumns({"prioridade": any_number, "atualizado_em": stamp})
    return {
        quality.SILVER_ITEMS: audited,
        quality.SILVER_SUMMARY: summary,
        quality.GOLD_SUPPLIERS: suppliers.select(*marts.SUPPLIER_COLUMNS),
        quality.GOLD_ALERTS: graded.select(*alerts.ALERT_COLUMNS),
        quality.GOLD_MONTHLY: marts.monthly_trend(summary),
        quality.GOLD_CFOP: marts.cfop_profile(audited, now),
    }


def _gold_from_silver(silver_items: DataFrame, summary: DataFrame, run_ts) -> dict:
    return {
        quality.SILVER_ITEMS: silver_items,
        quality.SILVER_SUMMARY: summary,
        quality.GOLD_SUPPLIERS: marts.supplier_tax_summary(summary, run_ts=run_ts),
        quality.GOLD_ALERTS: alerts.alert_queue(silver_items, run_ts=run_ts, ordered=False),
        quality.GOLD_MONTHLY: marts.monthly_trend(summary),
        quality.GOLD_CFOP: marts.cfop_profile(silver_items, run_ts=run_ts),
    }


def materialize_layers(
    spark: SparkSession,
    items: DataFrame,
    headers: DataFrame,
    out_dir: str,
    run_ts: _dt.datetime | None = None,
    months: list[str] | None = None,
) -> tuple[DataFrame, dict]:
    """Write the six tables under ``out_dir``; return (tabela, linhas) and the stored tables.

    With ``months``, ``items`` and ``headers`` hold these key months only, and
    the silver tables keep all others as they are.  The gold tables are always
    complete: they are added up from subtotals per key month, which are kept
    beside the tables, and alerts are graded once and only numbered anew.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    monthly_rows = {}

    def keep(name: str, rows: DataFrame) -> None:
        """Write one table's months; ``monthly_rows`` gets them back as stored."""
        path = os.path.join(out_dir, name)
        if months is None:
            monthly.write_all(path, rows)
        else:
            monthly.replace_months(path, rows, months)
        monthly_rows[name] = monthly.read(spark, path, rows.schema, months)

    summarized = marts.invoice_summary(audit.with_tax_checks(items), headers, run_ts)
    at_once(
        spark,
        partial(keep, quality.SILVER_ITEMS, monthly.with_month(audit.audited_items(items, headers, run_ts))),
        partial(keep, quality.SILVER_SUMMARY, monthly.with_month(summarized)),
    )
    silver_items, summary = monthly_rows[quality.SILVER_ITEMS], monthly_rows[quality.SILVER_SUMMARY]
    at_once(
        spark,
        partial(keep, INVOICE_SUBTOTALS, marts.invoice_subtotals(summary, monthly.KEY_MONTH)),
        partial(keep, CFOP_SUBTOTALS, marts.cfop_subtotals(silver_items, monthly.KEY_MONTH)),
        partial(keep, GRADED_ALERTS, alerts.graded_alerts(silver_items).select(*alerts.GRADED_COLUMNS, monthly.KEY_MONTH)),
        partial(keep, FINDINGS, quality.silver_findings(monthly_rows.copy(), monthly.KEY_MONTH)),
    )
    whole = {
        name: monthly.read(spark, os.path.join(out_dir, name), rows.schema).drop(monthly.KEY_MONTH)
        for name, rows in monthly_rows.items()
    }
    gold = {
        quality.GOLD_SUPPLIERS: lambda: marts.suppliers_of_subtotals(whole[INVOICE_SUBTOTALS], run_ts),
        quality.GOLD_ALERTS: lambda: alerts.numbered_queue(whole[GRADED_ALERTS], run_ts),
        quality.GOLD_MONTHLY: lambda: marts.months_of_subtotals(whole[INVOICE_SUBTOTALS]),
        quality.GOLD_CFOP: lambda: marts.cfops_of_subtotals(whole[CFOP_SUBTOTALS], run_ts),
    }
    at_once(spark, *(partial(_write_whole, os.path.join(out_dir, name), build) for name, build in gold.items()))
    touch(spark, os.path.join(out_dir, COMPLETE))
    stored = {name: whole[name] for name in (quality.SILVER_ITEMS, quality.SILVER_SUMMARY)}
    stored |= {name: spark.read.parquet(os.path.join(out_dir, name)) for name in quality.GOLD_TABLES}
    stored[FINDINGS] = whole[FINDINGS]
    counts = zip(quality.LAYER_TABLES, at_once(spark, *(stored[name].count for name in quality.LAYER_TABLES)))
    return spark.createDataFrame(list(counts), "tabela string, linhas bigint"), stored


def _write_whole(path: str, build: Callable[[], DataFrame]) -> None:
    build().write.mode("overwrite").parquet(path)


def is_complete(spark: SparkSession, out_dir: str) -> bool:
    """Whether all tables were written there once, so that single months can be replaced."""
    return exists(spark, os.path.join(out_dir, COMPLETE))
