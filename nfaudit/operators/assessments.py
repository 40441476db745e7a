"""Assessments over the stored invoices: ICMS balances, unit prices, legal rates.

Each works on production items or on all stored items, as its function says.
Items are folded before they are joined or grouped where the result allows
it, so a company, product or issuer with a large share of all rows costs a
few rows per partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nfaudit.functions import dates
from nfaudit.functions.money import is_finite, round_to
from nfaudit.operators.audit import TAXES, test_environment

#: Amounts up to 10^28 and prices up to 10^30; larger ones can't be told from damaged data.
AMOUNT = "decimal(38,10)"
CENTS = "decimal(38,2)"
PRICE = "decimal(34,4)"
#: An item's price is an outlier beyond this many median deviations.
OUTLIER_DEVIATIONS = 5
_SPACE = " \t\n\x0b\f\r"


def production_headers(headers: DataFrame) -> DataFrame:
    """Headers known to be production invoices."""
    return headers.where(test_environment(F.col("ambiente")) == F.lit(False))


# ---------------------------------------------------------------- ICMS


def icms_monthly_assessment(items: DataFrame, headers: DataFrame) -> DataFrame:
    """ICMS that each company owes per month: debits less credits and the credit carried forward.

    A sale is a debit of its issuer and a credit of its recipient; an entry
    invoice is a credit of its issuer.  An amount that is missing, not finite or
    beyond 10^28 counts as 0.

    The credit left after a month is max(0, credit so far - debits + credits).
    Written out, that is the running balance less its lowest value so far (or 0),
    so two running windows over a company's months replace the recursion.
    """
    amount = F.when(is_finite("icms_valor_declarado"), F.col("icms_valor_declarado"))
    per_invoice = items.groupBy("chave_acesso").agg(F.coalesce(F.sum(amount.try_cast(AMOUNT)), F.lit(0)).alias("valor"))
    invoices = per_invoice.join(
        production_headers(headers).select("chave_acesso", "tipo_nf", "emit_cnpj", "dest_cnpj", dates.wall_clock_month(F.col("data_emissao")).alias("ano_mes")),
        "chave_acesso",
    ).where("ano_mes is not null and tipo_nf in ('0', '1')")
    entry = lambda company, debit: F.struct(F.col(company).alias("cnpj"), debit.alias("debito"))
    sale = F.col("tipo_nf") == "1"
    entries = invoices.select("ano_mes", "valor", F.explode(
        F.when(sale, F.array(entry("emit_cnpj", F.lit(True)), entry("dest_cnpj", F.lit(False)))).otherwise(F.array(entry("emit_cnpj", F.lit(False))))
    ).alias("e")).select("e.*", "ano_mes", "valor").where("cnpj is not null")
    total = lambda side: F.round(F.coalesce(F.sum(F.when(side, F.col("valor"))), F.lit(0)), 2).cast(CENTS)
    months = entries.groupBy("cnpj", "ano_mes").agg(total(F.col("debito")).alias("debitos"), total(~F.col("debito")).alias("creditos"))

    in_order = Window.partitionBy("cnpj").orderBy("ano_mes")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = months.withColumn("corrido", F.sum(F.col("creditos") - F.col("debitos")).over(so_far))
    left = balance.withColumn("saldo_final", F.col("corrido") - F.least(F.lit(0), F.min("corrido").over(so_far)))
    carried = left.withColumn("saldo_anterior", F.coalesce(F.lag("saldo_final").over(in_order), F.lit(0)))
    due = F.greatest(F.lit(0), F.col("debitos") - F.col("creditos") - F.col("saldo_anterior"))
    return carried.withColumn("a_recolher", due).select(
        "cnpj", "ano_mes", *(F.col(c).cast("double").alias(c) for c in ("debitos", "creditos", "saldo_anterior", "a_recolher", "saldo_final")),
    )


# ---------------------------------------------------------------- prices


def group_medians(counted: DataFrame, keys: list[str], value: str, n: str = "n") -> DataFrame:
    """The exact median of ``value`` per group, as ``mediana``; each row stands for ``n`` equal values.

    Values must not be negative.  A group's values are first counted by ranges
    of about 2 percent, then only the ranges that hold the middle are put in
    order, so a group of any size is spread over many tasks.
    """
    ranged = counted.withColumn("faixa", F.floor(F.log10(F.col(value).cast("double") + 0.0001) * 100))
    before = Window.partitionBy(*keys).orderBy("faixa").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy(*keys, "faixa").agg(F.sum(n).alias("na_faixa"))
        .withColumn("antes", F.coalesce(F.sum("na_faixa").over(before), F.lit(0)))
        .withColumn("total", F.sum("na_faixa").over(Window.partitionBy(*keys)))
        .withColumn("baixo", F.expr("(total + 1) div 2")).withColumn("alto", F.expr("total div 2 + 1"))
        .where("antes < alto and antes + na_faixa >= baixo").drop("na_faixa")
    )
    within = Window.partitionBy(*keys, "faixa").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(ranges, [*keys, "faixa"]).withColumn("ate", F.col("antes") + F.sum(n).over(within))
    at = lambda place: F.min(F.when(F.col("ate") >= F.col(place), F.col(value)))
    half = F.lit("0.5").cast("decimal(1,1)")
    return placed.groupBy(*keys).agg(((at("baixo") + at("alto")) * half).alias("mediana"), F.max("total").alias("total"))


def unit_price_outliers(items: DataFrame, headers: DataFrame, deviations: int = OUTLIER_DEVIATIONS) -> DataFrame:
    """Production items priced far from the median of their product code and unit.

    Prices are compared as decimals of four places.  An item is returned if its
    distance from the median exceeds ``deviations`` times the median distance.
    Items without code, unit or a finite price above 0 (and below 10^30) are left out.
    """
    keys = ["ncm", "unidade"]
    priced = (
        items.where(is_finite("valor_unitario") & (F.col("valor_unitario") > 0) & F.col("ncm").isNotNull() & F.col("unidade").isNotNull())
        .select("id", "chave_acesso", "num_item", "ncm", F.upper(F.btrim("unidade", F.lit(_SPACE))).alias("unidade"), round_to("valor_unitario", 4).try_cast(PRICE).alias("preco"))
        .where("preco is not null")
        .join(production_headers(headers).select("chave_acesso"), "chave_acesso")
    )
    counted = priced.groupBy(*keys, "preco").agg(F.count("*").alias("n"))
    medians = group_medians(counted, keys, "preco").select(*keys, F.col("mediana").cast("decimal(35,5)").alias("mediano"), F.col("total").alias("qtd_itens"))
    distance = F.abs(F.col("preco") - F.col("mediano")).cast("decimal(35,5)")
    spread = group_medians(counted.join(medians, keys).withColumn("distancia", distance), keys, "distancia")
    judged = medians.join(spread.select(*keys, F.col("mediana").cast("decimal(36,6)").alias("desvio")), keys)
    return priced.join(judged, keys).where(distance > F.col("desvio") * F.lit(deviations)).select(
        "id", "chave_acesso", "num_item", *keys, F.col("preco").cast("double").alias("preco"), F.col("mediano").cast("double").alias("preco_mediano"),
        F.col("desvio").cast("double").alias("desvio_mediano"), "qtd_itens",
    )


# ---------------------------------------------------------------- rates


def _holds(day: Column, start: str, end: str) -> Column:
    return (F.col(start) <= day) & (F.col(end).isNull() | (day <= F.col(end)))


def rate_table_conformity(items: DataFrame, headers: DataFrame, regimes: DataFrame, rates: DataFrame) -> DataFrame:
    """Stored items with a declared tax rate that the rate register does not allow.

    The register is looked up once per state, product code, issuer and issue
    date instead of once per item.  A flag is NULL where the rate is missing or
    no register row applies.
    """
    case = ["uf", "ncm", "emit_cnpj", "dia"]
    placed = items.select("id", "chave_acesso", "num_item", "ncm", *(f"{t}_aliquota" for t in TAXES)).join(
        headers.select("chave_acesso", "emit_cnpj", dates.issue_date(F.col("data_emissao")).alias("dia")), "chave_acesso",
    ).withColumn("uf", F.substring("chave_acesso", 1, 2))
    cases = placed.select(*case).dropna().distinct()
    of_issuer = regimes.select("emit_cnpj", "regime", F.col("inicio").alias("r_inicio"), F.col("fim").alias("r_fim"))
    with_regime = cases.join(of_issuer, "emit_cnpj").where(_holds(F.col("dia"), "r_inicio", "r_fim")).select(*case, "regime").distinct()
    rules = rates.select("uf", "ncm", "regime", "inicio", "fim", *TAXES)
    allowed = (
        with_regime.join(rules, ["uf", "ncm", "regime"]).where(_holds(F.col("dia"), "inicio", "fim"))
        .groupBy(*case).agg(*(F.flatten(F.collect_set(t)).alias(t) for t in TAXES))
    )
    flag = lambda t: F.when(F.col(f"{t}_aliquota").isNotNull(), ~F.coalesce(F.array_contains(t, F.col(f"{t}_aliquota")), F.lit(False))).alias(f"irregular_{t}")
    judged = placed.join(allowed, case).select(
        "id", "chave_acesso", "num_item", "emit_cnpj", "ncm", *(f"{t}_aliquota" for t in TAXES), *map(flag, TAXES),
    )
    return judged.where(" or ".join(f"coalesce(irregular_{t}, false)" for t in TAXES))
