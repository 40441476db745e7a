"""Item audit: recompute each tax, measure the divergence and flag mismatches.

ICMS, PIS and COFINS are recomputed on the product value and the declared
rate, ``r2(valor_produto * rate / 100)``.  The ICMS base the document declares
is deliberately not used, so an item with a reduced base is flagged for a
person to look at.  A divergence is declared minus recomputed: positive means
the issuer declared more tax than the rate implies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nfaudit.functions import labels
from nfaudit.functions.money import r2

TAXES = ("icms", "pis", "cofins")

# A divergence must exceed this many reais in absolute value to be flagged.
DEFAULT_TOLERANCE = 0.02

# Header columns carried onto every item.
HEADER_CONTEXT = ("emit_cnpj", "emit_nome", "dest_cnpj", "dest_nome", "data_emissao", "ambiente")

AUDITED_ITEM_COLUMNS = (
    "chave_acesso", "num_item", "codigo_produto", "descricao_produto", "ncm", "cfop",
    "unidade", "quantidade", "valor_unitario", "valor_produto",
    "icms_aliquota", "icms_valor_declarado", "icms_valor_calculado", "icms_divergencia",
    "pis_aliquota", "pis_valor_declarado", "pis_valor_calculado", "pis_divergencia",
    "cofins_aliquota", "cofins_valor_declarado", "cofins_valor_calculado", "cofins_divergencia",
    "cfop_categoria", "cfop_descricao", "ncm_categoria",
    "emit_cnpj", "emit_nome", "dest_cnpj", "dest_nome", "data_emissao", "ambiente",
    "flag_icms_inconsistente", "flag_pis_inconsistente", "flag_cofins_inconsistente",
    "flag_item_inconsistente", "flag_nota_homologacao", "processado_em",
)


def recomputed_tax(value: Column, rate: Column) -> Column:
    """``r2(value * rate / 100)``, multiplying first; NULL if either is NULL."""
    return r2(value.cast("double") * rate.cast("double") / 100.0)


def divergence(declared: Column, computed: Column) -> Column:
    return r2(declared.cast("double") - computed)


def mismatch_flag(div: Column, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """True when the absolute divergence is strictly above the tolerance."""
    return F.abs(div) > F.lit(tolerance)


def any_true(*flags: Column) -> Column:
    """Three-valued OR: true if any is true, else NULL if any is NULL, else false."""
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def test_environment(ambiente: Column) -> Column:
    """True for invoices issued in the test environment ('2'); NULL when unknown."""
    return ambiente == F.lit("2")


def with_tax_checks(items: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Add recomputed values, divergences and flags for the three taxes."""
    cols = {}
    for t in TAXES:
        calc = recomputed_tax(F.col("valor_produto"), F.col(f"{t}_aliquota"))
        div = divergence(F.col(f"{t}_valor_declarado"), calc)
        cols[f"{t}_valor_calculado"] = calc
        cols[f"{t}_divergencia"] = div
        cols[f"flag_{t}_inconsistente"] = mismatch_flag(div, tolerance)
    out = items.withColumns(cols)
    return out.withColumn(
        "flag_item_inconsistente",
        any_true(*[F.col(f"flag_{t}_inconsistente") for t in TAXES]),
    )


def with_code_labels(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "cfop_categoria": labels.cfop_category(F.col("cfop")),
            "cfop_descricao": labels.cfop_description(F.col("cfop")),
            "ncm_categoria": labels.ncm_category(F.col("ncm")),
        }
    )


def header_context(headers: DataFrame) -> DataFrame:
    """The header columns an item needs, keyed by access key."""
    return headers.select("chave_acesso", *HEADER_CONTEXT)


def item_header_join(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join of items to their header: orphan items keep NULL context.

    Headers grow with the items, so neither side is broadcast by force; with
    one header per key the join never multiplies items.
    """
    return items.join(header_context(headers), on="chave_acesso", how="left")


def audited_items(
    items: DataFrame,
    headers: DataFrame,
    run_ts: _dt.datetime | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """The audited item table: every stored item with checks, labels and context."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    checked = with_code_labels(with_tax_checks(items, tolerance))
    joined = item_header_join(checked, headers)
    return joined.withColumns(
        {
            "flag_nota_homologacao": test_environment(F.col("ambiente")),
            "processado_em": F.lit(run_ts).cast("timestamp"),
        }
    ).select(*AUDITED_ITEM_COLUMNS)


def production_only(rows: DataFrame, flag: str = "flag_nota_homologacao") -> DataFrame:
    """Rows known to belong to production invoices; test and unknown are dropped."""
    return rows.filter(F.col(flag) == F.lit(False))
