"""Jobs over the stored headers and items: the audit layers and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.functions import labels
from nfaudit.operators import alerts as alert_ops
from nfaudit.operators import approximate
from nfaudit.operators import audit as audit_ops
from nfaudit.operators import marts as mart_ops
from nfaudit.operators.audit import TAXES
from nfaudit.plans import stores
from nfaudit.sources import tables

ITEM_KEY = ("chave_acesso", "num_item")


def _items(spark, tables_dir):
    return tables.items(spark, tables_dir)


def _headers(spark, tables_dir):
    return tables.headers(spark, tables_dir)


def _checked(spark, tables_dir) -> DataFrame:
    return audit_ops.with_tax_checks(_items(spark, tables_dir))


def _audited(spark, tables_dir) -> DataFrame:
    return audit_ops.audited_items(_items(spark, tables_dir), _headers(spark, tables_dir))


def _summary(spark, tables_dir) -> DataFrame:
    return mart_ops.invoice_summary(_checked(spark, tables_dir), _headers(spark, tables_dir))


# ------------------------------------------------------------- item checks


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored headers, unchanged; the item view is ``bronze_item_view``."""
    headers = _headers(spark, tables_dir)
    headers.createOrReplaceTempView("bronze_nfe_cabecalho")
    bronze_item_view(spark, tables_dir)
    return spark.table("bronze_nfe_cabecalho")


def bronze_item_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored items, unchanged, registered as the view ``bronze_nfe_itens``."""
    _items(spark, tables_dir).createOrReplaceTempView("bronze_nfe_itens")
    return spark.table("bronze_nfe_itens")


def tax_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICMS, PIS and COFINS recomputed on the product value and declared rate."""
    return _checked(spark, tables_dir).select(
        *ITEM_KEY, *[f"{t}_valor_calculado" for t in TAXES]
    )


def tax_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared minus recomputed amount per tax; positive means over-declared."""
    return _checked(spark, tables_dir).select(*ITEM_KEY, *[f"{t}_divergencia" for t in TAXES])


def inconsistency_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tax mismatch flags and the item's three-valued OR of them."""
    return _checked(spark, tables_dir).select(
        *ITEM_KEY, *[f"flag_{t}_inconsistente" for t in TAXES], "flag_item_inconsistente"
    )


def cfop_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and scope of each item's operation code."""
    items = _items(spark, tables_dir)
    return items.select(*ITEM_KEY, "cfop", labels.cfop_category(F.col("cfop")).alias("cfop_categoria"))


def cfop_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of each item's operation code."""
    items = _items(spark, tables_dir)
    return items.select(
        *ITEM_KEY, "cfop", labels.cfop_description(F.col("cfop")).alias("cfop_descricao")
    )


def ncm_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product chapter name of each item."""
    items = _items(spark, tables_dir)
    return items.select(
        *ITEM_KEY, "ncm", labels.ncm_category(F.col("ncm")).alias("ncm_categoria")
    )


def test_environment_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored invoice was issued in the test environment."""
    headers = _headers(spark, tables_dir)
    return headers.select(
        "chave_acesso",
        "ambiente",
        audit_ops.test_environment(F.col("ambiente")).alias("flag_nota_homologacao"),
    )


def item_header_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored item with its invoice's parties, issue time and environment."""
    items = _items(spark, tables_dir).select(*ITEM_KEY)
    return audit_ops.item_header_join(items, _headers(spark, tables_dir)).select(
        *ITEM_KEY, *audit_ops.HEADER_CONTEXT
    )


def audited_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audited item table (silver layer) and return it."""
    return stores.written(_audited(spark, tables_dir), "audited_items")


def production_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited items known to belong to production invoices."""
    return audit_ops.production_only(_audited(spark, tables_dir)).select(*ITEM_KEY, "ambiente")


# ------------------------------------------------------------- invoices


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the invoice summary table (silver layer) and return it."""
    return stores.written(_summary(spark, tables_dir), "invoice_summary")


def invoice_flag_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item flags consolidated per invoice."""
    return _summary(spark, tables_dir).select(
        "chave_acesso",
        *[f"tem_{t}_inconsistente" for t in TAXES],
        "nota_tem_inconsistencia",
        "nota_homologacao",
        "qtd_itens_inconsistentes",
        "pct_itens_inconsistentes",
    )


# ------------------------------------------------------------- suppliers


def supplier_tax_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the supplier mart over production invoices and return it."""
    return stores.written(mart_ops.supplier_tax_summary(_summary(spark, tables_dir)), "supplier_tax_summary")


def supplier_tax_summary_all_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier mart with test and unknown-environment invoices included."""
    return mart_ops.supplier_tax_summary(_summary(spark, tables_dir), production=False)


def supplier_tax_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared tax burden and flagged invoices per supplier."""
    return mart_ops.supplier_totals(_summary(spark, tables_dir)).select(
        "emit_cnpj",
        "emit_nome",
        "carga_tributaria_total",
        "pct_carga_tributaria",
        "notas_com_inconsistencia",
        "pct_notas_inconsistentes",
    )


def supplier_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers numbered by goods value, largest first."""
    return mart_ops.supplier_tax_summary(_summary(spark, tables_dir)).select(
        "emit_cnpj", "emit_nome", "total_mercadorias", "ranking_volume"
    )


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three suppliers with the largest goods value."""
    return mart_ops.top_suppliers(mart_ops.supplier_totals(_summary(spark, tables_dir)))


# ------------------------------------------------------------- months


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly mart over production invoices, by the issuer's wall-clock month, and return it."""
    return stores.written(mart_ops.monthly_trend(_summary(spark, tables_dir)), "monthly_trend")


def monthly_trend_all_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly mart with test and unknown-environment invoices included."""
    return mart_ops.monthly_trend(_summary(spark, tables_dir), production=False)


def monthly_trend_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly mart with months of the issue instant in UTC."""
    return mart_ops.monthly_trend(_summary(spark, tables_dir), month_reading="utc")


def supplier_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer id and issue month: invoices, goods, burden and flagged invoices."""
    return mart_ops.supplier_month_summary(_summary(spark, tables_dir))


def approx_monthly_active_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active issuers per month, estimated with a sketch."""
    rows = mart_ops.with_month(audit_ops.production_only(_summary(spark, tables_dir), "nota_homologacao"))
    out = approximate.distinct_count(rows, ["ano_mes"], "emit_cnpj", "qtd_fornecedores_aprox")
    return out.select("ano_mes", "qtd_fornecedores_aprox")


# ------------------------------------------------------------- CFOP


def cfop_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the operation-code mart over production items and return it."""
    return stores.written(mart_ops.cfop_profile(_audited(spark, tables_dir)), "cfop_profile")


def cfop_volume_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operation code's share of the production product value, in percent."""
    return mart_ops.cfop_profile(_audited(spark, tables_dir)).select("cfop", "pct_volume_total")


def approx_cfop_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoices per operation code, estimated with a sketch."""
    rows = audit_ops.production_only(_audited(spark, tables_dir))
    out = approximate.distinct_count(
        rows, ["cfop", "cfop_categoria", "cfop_descricao"], "chave_acesso", "qtd_notas_aprox",
        extra_aggs=[F.count(F.lit(1)).alias("qtd_itens")],
    )
    return out.select("cfop", "qtd_notas_aprox", "qtd_itens")


# ------------------------------------------------------------- alerts


def _graded(spark, tables_dir):
    return alert_ops.graded_alerts(_audited(spark, tables_dir))


def alert_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged production items: the rows of the alert queue."""
    return alert_ops.alert_candidates(_audited(spark, tables_dir)).select(
        *ITEM_KEY,
        "flag_icms_inconsistente", "icms_divergencia",
        "flag_pis_inconsistente", "pis_divergencia",
        "flag_cofins_inconsistente", "cofins_divergencia",
    )


def alert_total_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the three absolute divergences of each alert."""
    return _graded(spark, tables_dir).select(*ITEM_KEY, "divergencia_total_abs")


def alert_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity grade of each alert."""
    return _graded(spark, tables_dir).select(*ITEM_KEY, "severidade")


def alert_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable problem description of each alert."""
    return _graded(spark, tables_dir).select(*ITEM_KEY, "descricao_problema")


def alert_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review number of each alert, largest total divergence first."""
    graded = _graded(spark, tables_dir).select(*ITEM_KEY, "divergencia_total_abs")
    return alert_ops.number_alerts(graded)


def alert_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the alert mart and return it by severity, then total divergence."""
    return alert_ops.in_queue_order(stores.written(alert_ops.alert_queue(_audited(spark, tables_dir), ordered=False), "alert_queue"))


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per severity, highest first."""
    return alert_ops.severity_counts(_graded(spark, tables_dir))


def divergence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the alerts' total divergence."""
    return alert_ops.divergence_quantiles(_graded(spark, tables_dir))


def mart_ordering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display positions of the supplier, CFOP and monthly mart rows."""
    summary = _summary(spark, tables_dir)
    return mart_ops.mart_ordering(
        mart_ops.supplier_totals(summary),
        mart_ops.cfop_profile(_audited(spark, tables_dir)),
        mart_ops.monthly_trend(summary),
    )


def cfop_direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer, items and goods value by CFOP direction and scope."""
    return mart_ops.cfop_direction_balance(_audited(spark, tables_dir))


def supplier_alert_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, alerts by severity and their total divergence."""
    return mart_ops.supplier_alert_profile(_graded(spark, tables_dir))
