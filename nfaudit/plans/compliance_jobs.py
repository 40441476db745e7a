"""Jobs for tax offices and auditors: what is owed, what is priced or taxed oddly, what was cancelled or restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.functions import dates
from nfaudit.functions.money import exact_sum, r2
from nfaudit.operators import assessments, audit, ingest, marts
from nfaudit.sources import cancellations, landing, tables
from nfaudit.storage import checkpointed

MONTH_FIGURES = ("qtd_notas", "total_mercadorias", "carga_tributaria_total", "notas_inconsistentes")


def icms_monthly_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICMS owed per company and month, with credit balances carried forward."""
    return assessments.icms_monthly_assessment(tables.items(spark, tables_dir), tables.headers(spark, tables_dir))


def unit_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items priced far from what others charge for the same product code and unit."""
    return assessments.unit_price_outliers(tables.items(spark, tables_dir), tables.headers(spark, tables_dir))


def rate_table_conformity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with a declared rate that the issuer's state and regime do not allow for the product."""
    return assessments.rate_table_conformity(
        tables.items(spark, tables_dir), tables.headers(spark, tables_dir),
        spark.read.parquet(tables.table_path(spark, tables_dir, "regimes_emitentes")), spark.read.parquet(tables.table_path(spark, tables_dir, "aliquotas_legais")),
    )


def cancelled_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that cancellation events in the landing folder cancel, with the stored amounts that should leave the marts."""
    files = landing.invoice_files(tables.landing(spark, tables_dir))
    cancelled = checkpointed(cancellations.cancellations(files).groupBy("chave_acesso").agg(F.count_distinct("arquivo").alias("qtd_arquivos")))
    headers = tables.headers(spark, tables_dir).select(
        "chave_acesso", F.lit(True).alias("armazenada"), "emit_cnpj", dates.wall_clock_month(F.col("data_emissao")).alias("ano_mes"),
    )
    amounts = {"total_produtos": "valor_produto"} | {t: f"{t}_valor_declarado" for t in audit.TAXES}
    sums = tables.items(spark, tables_dir).join(cancelled.select("chave_acesso"), "chave_acesso", "left_semi").groupBy("chave_acesso").agg(
        F.count("*").alias("qtd_itens"), *(r2(exact_sum(c)).alias(name) for name, c in amounts.items()),
    )
    return cancelled.join(headers, "chave_acesso", "left").join(sums, "chave_acesso", "left").select(
        "chave_acesso", "qtd_arquivos", F.coalesce("armazenada", F.lit(False)).alias("armazenada"), "emit_cnpj", "ano_mes",
        F.coalesce("qtd_itens", F.lit(0)).cast("long").alias("qtd_itens"), *amounts,
    )


def restated_supplier_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier months whose figures change when the landing folder is loaded, before and after.

    Only the cells that a loaded invoice leaves or joins can change, so only their invoices are summed up.
    """
    items, headers = tables.items(spark, tables_dir), tables.headers(spark, tables_dir)
    outcomes = ingest.ingest_outcomes(tables.landing(spark, tables_dir), tables.ledger(spark, tables_dir))
    winners = checkpointed(ingest.winning_versions(outcomes))
    outcomes.unpersist()
    cell = lambda df: df.select("chave_acesso", "emit_cnpj", dates.wall_clock_month(F.col("data_emissao")).alias("ano_mes"))
    new = cell(ingest.winning_headers(winners))
    old = cell(headers).join(winners.select("chave_acesso"), "chave_acesso", "left_semi")
    touched = checkpointed(new.unionByName(old).select(F.col("emit_cnpj").alias("cnpj"), F.col("ano_mes").alias("mes")).distinct())

    def summary(of_items: DataFrame, of_headers: DataFrame, suffix: str) -> DataFrame:
        here = of_headers.join(touched, F.col("cnpj").eqNullSafe(F.col("emit_cnpj")) & F.col("mes").eqNullSafe(dates.wall_clock_month(F.col("data_emissao"))), "left_semi")
        theirs = of_items.join(here.select("chave_acesso"), "chave_acesso", "left_semi")
        months = marts.supplier_month_summary(marts.invoice_summary(audit.with_tax_checks(theirs), here))
        return months.select(F.col("emit_cnpj").alias(f"cnpj{suffix}"), F.col("ano_mes").alias(f"mes{suffix}"), F.lit(True).alias(f"tem{suffix}"), *(F.col(c).alias(c + suffix) for c in MONTH_FIGURES))

    before = summary(items, headers, "_antes")
    after = summary(ingest.replace_items(items, winners), ingest.upsert_headers(headers, winners), "_depois")
    same_cell = F.col("cnpj_antes").eqNullSafe(F.col("cnpj_depois")) & F.col("mes_antes").eqNullSafe(F.col("mes_depois"))
    differs = ~F.col("tem_antes").eqNullSafe(F.col("tem_depois"))
    for c in MONTH_FIGURES:
        differs = differs | ~F.col(f"{c}_antes").eqNullSafe(F.col(f"{c}_depois"))
    either = lambda c: F.when(F.col("tem_antes"), F.col(f"{c}_antes")).otherwise(F.col(f"{c}_depois"))
    return before.join(after, same_cell, "full").where(differs).select(
        either("cnpj").alias("emit_cnpj"), either("mes").alias("ano_mes"), *(c + side for c in MONTH_FIGURES for side in ("_antes", "_depois")),
    )
