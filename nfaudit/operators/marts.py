"""Invoice summary and the gold marts: suppliers, months and operation codes.

Every mart sums exactly (see ``functions.money``) and rounds only at the end,
so its figures do not depend on how Spark partitions the rows.  Grouping keys
are low-cardinality codes or issuer ids; Spark's partial aggregation folds
each partition before the shuffle, so a hot issuer or code costs one row per
partition in the exchange, never its raw items.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nfaudit.functions import dates, labels
from nfaudit.functions.money import (
    exact_sum,
    joined_parts,
    r1,
    r2,
    safe_ratio,
    sum_of_parts,
    sum_parts,
    sum_true,
)
from nfaudit.operators.audit import HEADER_CONTEXT, TAXES, production_only, test_environment
from nfaudit.operators.ranking import number_descending

INVOICE_SUMMARY_COLUMNS = (
    "chave_acesso", "emit_cnpj", "emit_nome", "dest_cnpj", "dest_nome", "data_emissao",
    "qtd_itens", "total_produtos", "icms_declarado", "icms_calculado", "icms_divergencia_total",
    "pis_declarado", "pis_calculado", "cofins_declarado", "cofins_calculado",
    "tem_icms_inconsistente", "tem_pis_inconsistente", "tem_cofins_inconsistente",
    "nota_tem_inconsistencia", "nota_homologacao", "qtd_itens_inconsistentes",
    "pct_itens_inconsistentes", "processado_em",
)

SUPPLIER_COLUMNS = (
    "emit_cnpj", "emit_nome", "qtd_notas", "qtd_itens_total", "total_mercadorias",
    "icms_total_declarado", "icms_total_calculado", "icms_divergencia_total", "pis_total",
    "cofins_total", "carga_tributaria_total", "pct_carga_tributaria",
    "notas_com_inconsistencia", "pct_notas_inconsistentes", "ranking_volume", "atualizado_em",
)

MONTHLY_COLUMNS = (
    "ano_mes", "qtd_notas", "qtd_fornecedores_ativos", "total_mercadorias", "icms_total",
    "pis_total", "cofins_total", "carga_tributaria_total", "ticket_medio",
    "notas_inconsistentes", "pct_inconsistentes",
)

CFOP_COLUMNS = (
    "cfop", "cfop_categoria", "cfop_descricao", "qtd_notas", "qtd_itens", "valor_total",
    "valor_medio_item", "icms_total", "aliquota_icms_media", "itens_inconsistentes",
    "pct_volume_total", "atualizado_em",
)

MONTH_READINGS = {"wall_clock": dates.wall_clock_month, "utc": dates.utc_month}


def _now(run_ts):
    return F.lit(run_ts or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")


# ---------------------------------------------------------------- invoices


def invoice_rollup(checked_items: DataFrame) -> DataFrame:
    """Per access key: item count, exact sums and consolidated flags of its items.

    Works on items that carry their tax checks but no header context, so the
    item rows are folded to one row per invoice before any join.
    """
    aggs = [
        F.count(F.lit(1)).alias("qtd_itens"),
        exact_sum("valor_produto").alias("total_produtos"),
        exact_sum("icms_valor_declarado").alias("icms_declarado"),
        exact_sum("icms_valor_calculado").alias("icms_calculado"),
        exact_sum("icms_divergencia").alias("icms_divergencia_total"),
        exact_sum("pis_valor_declarado").alias("pis_declarado"),
        exact_sum("pis_valor_calculado").alias("pis_calculado"),
        exact_sum("cofins_valor_declarado").alias("cofins_declarado"),
        exact_sum("cofins_valor_calculado").alias("cofins_calculado"),
    ]
    aggs += [F.bool_or(f"flag_{t}_inconsistente").alias(f"tem_{t}_inconsistente") for t in TAXES]
    aggs += [
        F.bool_or("flag_item_inconsistente").alias("nota_tem_inconsistencia"),
        sum_true("flag_item_inconsistente").alias("qtd_itens_inconsistentes"),
    ]
    return checked_items.groupBy("chave_acesso").agg(*aggs)


def invoice_summary(
    checked_items: DataFrame, headers: DataFrame, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """The invoice summary: one row per key with items, header context attached.

    Items are folded per key first, then joined to the headers, so the join
    moves one row per invoice instead of one per item.  A key has one header,
    hence this equals grouping the audited items by key and header fields.
    Orphan items form invoices with NULL header fields.
    """
    rolled = invoice_rollup(checked_items)
    context = headers.select("chave_acesso", *HEADER_CONTEXT)
    joined = rolled.join(context, on="chave_acesso", how="left")
    return joined.withColumns(
        {
            "nota_homologacao": test_environment(F.col("ambiente")),
            "pct_itens_inconsistentes": r1(
                F.col("qtd_itens_inconsistentes") * 100 / F.col("qtd_itens")
            ),
            "processado_em": _now(run_ts),
        }
    ).select(*INVOICE_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- shared sums


# Invoice amounts that the marts add up, by the names their sums have before rounding.
INVOICE_SUMS = {
    "_s_goods": "total_produtos", "_s_icms": "icms_declarado", "_s_icms_calc": "icms_calculado",
    "_s_pis": "pis_declarado", "_s_cofins": "cofins_declarado",
}
ITEM_SUMS = {"_s_value": "valor_produto", "_s_icms": "icms_valor_declarado", "_s_rate": "icms_aliquota"}


def _invoice_group_sums():
    """Exact sums over a group of invoice-summary rows, before rounding."""
    sums = [exact_sum(column).alias(name) for name, column in INVOICE_SUMS.items()]
    return [F.count(F.lit(1)).alias("qtd_notas"), *sums, sum_true("nota_tem_inconsistencia").alias("_flagged")]


def _merged(names, counts) -> list[Column]:
    """The sums of a group of subtotal rows, under the names that direct sums have."""
    return [*(F.sum(c).alias(c) for c in counts), *(sum_of_parts(n).alias(n) for n in names)]


def invoice_subtotals(summary: DataFrame, *by: str) -> DataFrame:
    """Production invoices added up per issue month, issuer id and name, ready to be added up further."""
    return with_month(_select_invoices(summary, True)).groupBy(*by, "ano_mes", "emit_cnpj", "emit_nome").agg(
        F.count(F.lit(1)).alias("qtd_notas"), F.sum("qtd_itens").alias("qtd_itens_total"), sum_true("nota_tem_inconsistencia").alias("_flagged"),
        *(part for name, column in INVOICE_SUMS.items() for part in sum_parts(column, name)),
    )


def cfop_subtotals(audited: DataFrame, *by: str) -> DataFrame:
    """Production items added up per operation code; an invoice must not have items under two values of ``by``."""
    return production_only(audited).groupBy(*by, "cfop", "cfop_categoria", "cfop_descricao").agg(
        F.count_distinct("chave_acesso").alias("qtd_notas"), F.count(F.lit(1)).alias("qtd_itens"),
        F.count("valor_produto").alias("_n_value"), F.count("icms_aliquota").alias("_n_rate"),
        sum_true("flag_item_inconsistente").alias("itens_inconsistentes"),
        *(part for name, column in ITEM_SUMS.items() for part in sum_parts(column, name)),
    )


def _burden():
    return F.col("_s_icms") + F.col("_s_pis") + F.col("_s_cofins")


def _burden_columns(flagged_name: str, pct_flagged_name: str) -> dict:
    return {
        "carga_tributaria_total": r2(_burden()),
        "pct_carga_tributaria": r2(safe_ratio(_burden() * 100, F.col("_s_goods"))),
        flagged_name: F.col("_flagged"),
        pct_flagged_name: r1(F.col("_flagged") * 100 / F.col("qtd_notas")),
    }


def _select_invoices(summary: DataFrame, production: bool) -> DataFrame:
    return production_only(summary, "nota_homologacao") if production else summary


# ---------------------------------------------------------------- suppliers


def _supplier_figures(grouped: DataFrame) -> DataFrame:
    cols = {
        "total_mercadorias": r2(F.col("_s_goods")),
        "icms_total_declarado": r2(F.col("_s_icms")),
        "icms_total_calculado": r2(F.col("_s_icms_calc")),
        "icms_divergencia_total": r2(F.col("_s_icms") - F.col("_s_icms_calc")),
        "pis_total": r2(F.col("_s_pis")),
        "cofins_total": r2(F.col("_s_cofins")),
    }
    cols.update(_burden_columns("notas_com_inconsistencia", "pct_notas_inconsistentes"))
    return grouped.withColumns(cols)


def supplier_totals(summary: DataFrame, production: bool = True) -> DataFrame:
    """Per issuer id and name: counts, rounded tax sums and the burden; no rank yet."""
    return _supplier_figures(
        _select_invoices(summary, production).groupBy("emit_cnpj", "emit_nome").agg(
            *_invoice_group_sums(), F.sum("qtd_itens").alias("qtd_itens_total")
        )
    )


def _ranked_suppliers(totals: DataFrame, run_ts: _dt.datetime | None) -> DataFrame:
    ranked = number_descending(
        totals, "total_mercadorias", ["emit_cnpj", "emit_nome"], "ranking_volume"
    )
    return ranked.withColumn("atualizado_em", _now(run_ts)).select(*SUPPLIER_COLUMNS)


def supplier_tax_summary(
    summary: DataFrame,
    production: bool = True,
    run_ts: _dt.datetime | None = None,
) -> DataFrame:
    """The supplier mart, ranked by goods value (largest first, NULLs last)."""
    return _ranked_suppliers(supplier_totals(summary, production), run_ts)


def suppliers_of_subtotals(subtotals: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The supplier mart from ``invoice_subtotals``."""
    merged = _merged(INVOICE_SUMS, ("qtd_notas", "qtd_itens_total", "_flagged"))
    return _ranked_suppliers(_supplier_figures(subtotals.groupBy("emit_cnpj", "emit_nome").agg(*merged)), run_ts)


def top_suppliers(suppliers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` suppliers with the largest goods value, for the run report."""
    return (
        suppliers.orderBy(
            F.col("total_mercadorias").desc_nulls_last(),
            F.col("emit_cnpj").asc_nulls_last(),
            F.col("emit_nome").asc_nulls_last(),
        )
        .limit(k)
        .select("emit_nome", "qtd_notas", "total_mercadorias", "carga_tributaria_total")
    )


# ---------------------------------------------------------------- months


def with_month(summary: DataFrame, reading: str = "wall_clock") -> DataFrame:
    return summary.withColumn("ano_mes", MONTH_READINGS[reading](F.col("data_emissao")))


def _monthly_figures(grouped: DataFrame) -> DataFrame:
    cols = {
        "total_mercadorias": r2(F.col("_s_goods")),
        "icms_total": r2(F.col("_s_icms")),
        "pis_total": r2(F.col("_s_pis")),
        "cofins_total": r2(F.col("_s_cofins")),
        "ticket_medio": r2(F.col("_s_goods") / F.col("qtd_notas")),
    }
    cols.update(_burden_columns("notas_inconsistentes", "pct_inconsistentes"))
    return grouped.withColumns(cols).select(*MONTHLY_COLUMNS)


def monthly_trend(
    summary: DataFrame, production: bool = True, month_reading: str = "wall_clock"
) -> DataFrame:
    """The monthly mart: one row per issue month present; empty months get no row."""
    rows = with_month(_select_invoices(summary, production), month_reading)
    return _monthly_figures(
        rows.groupBy("ano_mes").agg(*_invoice_group_sums(), F.count_distinct("emit_cnpj").alias("qtd_fornecedores_ativos"))
    )


def months_of_subtotals(subtotals: DataFrame) -> DataFrame:
    """The monthly mart from ``invoice_subtotals``."""
    active = F.count_distinct("emit_cnpj").alias("qtd_fornecedores_ativos")
    return _monthly_figures(subtotals.groupBy("ano_mes").agg(*_merged(INVOICE_SUMS, ("qtd_notas", "_flagged")), active))


def supplier_month_summary(summary: DataFrame, month_reading: str = "wall_clock") -> DataFrame:
    """Per issuer id and issue month: invoices, goods, burden and flagged invoices."""
    rows = with_month(production_only(summary, "nota_homologacao"), month_reading)
    grouped = rows.groupBy("emit_cnpj", "ano_mes").agg(*_invoice_group_sums())
    return grouped.select(
        "emit_cnpj",
        "ano_mes",
        "qtd_notas",
        r2(F.col("_s_goods")).alias("total_mercadorias"),
        r2(_burden()).alias("carga_tributaria_total"),
        F.col("_flagged").alias("notas_inconsistentes"),
    )


# ---------------------------------------------------------------- CFOP


def cfop_profile(audited: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The operation-code mart over production items."""
    return cfops_of_subtotals(cfop_subtotals(audited), run_ts)


def cfops_of_subtotals(subtotals: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The operation-code mart from ``cfop_subtotals``.

    The share of total value uses a window over the aggregated rows, one per
    distinct code, a set bounded by the four-digit code space.  An amount that
    isn't finite counts in the total like any other.
    """
    counts = ("qtd_notas", "qtd_itens", "_n_value", "_n_rate", "itens_inconsistentes")
    value_parts = [F.sum(f"_s_value_{part}").alias(f"_value_{part}") for part in ("exact", "other")]
    grouped = subtotals.groupBy("cfop", "cfop_categoria", "cfop_descricao").agg(*_merged(ITEM_SUMS, counts), *value_parts)
    everything = Window.partitionBy()
    grand = joined_parts(*(F.sum(f"_value_{part}").over(everything) for part in ("exact", "other")))
    return grouped.withColumns(
        {
            "valor_total": r2(F.col("_s_value")),
            "valor_medio_item": r2(F.col("_s_value") / F.col("_n_value")),
            "icms_total": r2(F.col("_s_icms")),
            "aliquota_icms_media": r2(F.col("_s_rate") / F.col("_n_rate")),
            "pct_volume_total": r2(safe_ratio(F.col("_s_value") * 100, grand)),
            "atualizado_em": _now(run_ts),
        }
    ).select(*CFOP_COLUMNS)


# ---------------------------------------------------------------- display order


def mart_ordering(
    suppliers: DataFrame,
    cfops: DataFrame,
    months: DataFrame,
) -> DataFrame:
    """Display position of every row of the three marts: (mart, chave, posicao).

    Suppliers by goods and CFOPs by value, both descending, use the
    distributed numbering; months ascending use one window, since their count
    is bounded by the calendar span of the data.  NULL values go last.
    """
    supplier_key = F.concat_ws(
        "|", F.coalesce(F.col("emit_cnpj"), F.lit("")), F.coalesce(F.col("emit_nome"), F.lit(""))
    )
    ranked_suppliers = number_descending(
        suppliers.select("emit_cnpj", "emit_nome", "total_mercadorias"),
        "total_mercadorias", ["emit_cnpj", "emit_nome"], "posicao",
    ).select(F.lit("fornecedor").alias("mart"), supplier_key.alias("chave"), "posicao")
    ranked_cfops = number_descending(
        cfops.select("cfop", "valor_total"), "valor_total", ["cfop"], "posicao"
    ).select(F.lit("cfop").alias("mart"), F.coalesce(F.col("cfop"), F.lit("")).alias("chave"), "posicao")
    month_window = Window.orderBy(F.col("ano_mes").asc_nulls_last())
    ranked_months = months.select(
        F.lit("mensal").alias("mart"),
        F.coalesce(F.col("ano_mes"), F.lit("")).alias("chave"),
        F.row_number().over(month_window).cast("long").alias("posicao"),
    )
    return ranked_suppliers.unionByName(ranked_cfops).unionByName(ranked_months)


# ---------------------------------------------------------------- issuer reports


def cfop_direction_balance(audited: DataFrame) -> DataFrame:
    """Per issuer and CFOP category (direction and scope): items and goods value.

    Production items only.  An issuer whose entries (returns) rival its exits
    stands out at a glance.
    """
    rows = production_only(audited)
    return rows.groupBy("emit_cnpj", "cfop_categoria").agg(
        F.count(F.lit(1)).alias("qtd_itens"),
        F.count_distinct("chave_acesso").alias("qtd_notas"),
        r2(exact_sum("valor_produto")).alias("valor_total"),
    )


def supplier_alert_profile(graded_alerts: DataFrame) -> DataFrame:
    """Per issuer id and name: alerts by severity and the divergence they add up to."""
    return graded_alerts.groupBy("emit_cnpj", "emit_nome").agg(
        F.count(F.lit(1)).alias("qtd_alertas"),
        F.count_if(F.col("severidade") == labels.SEVERITY_HIGH).alias("qtd_alta"),
        F.count_if(F.col("severidade") == labels.SEVERITY_MEDIUM).alias("qtd_media"),
        F.count_if(F.col("severidade") == labels.SEVERITY_LOW).alias("qtd_baixa"),
        r2(exact_sum("divergencia_total_abs")).alias("divergencia_total"),
        F.max("divergencia_total_abs").alias("maior_divergencia"),
    )
