"""The hand-worked golden example and edge cases of the audit rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nfaudit.functions import dates, labels
from nfaudit.operators import alerts, audit, marts
from tests import golden


@pytest.fixture(scope="module")
def audited(spark):
    return audit.audited_items(golden.items(spark), golden.headers(spark)).cache()


@pytest.fixture(scope="module")
def summary(spark):
    return marts.invoice_summary(audit.with_tax_checks(golden.items(spark)), golden.headers(spark)).cache()


def test_divergences(audited):
    got = {(r.chave_acesso, r.num_item): (r.icms_divergencia, r.pis_divergencia, r.cofins_divergencia)
           for r in audited.collect()}
    assert got[("A", 1)] == (0.02, 0.0, 0.0)
    assert got[("A", 2)] == (12.0, 0.0, 0.0)
    assert got[("B", 1)] == (0.0, -21.0, 0.0)
    assert got[("B", 2)] == (40.0, 0.0, 0.0)
    assert got[("C", 1)] == (None, 1.0, 0.0)
    assert got[("D", 1)] == (100.0, 0.0, 0.0)


def test_alert_queue_order_and_numbers(audited):
    rows = alerts.alert_queue(audited).collect()
    assert [(r.chave_acesso, r.num_item, r.severidade, r.divergencia_total_abs, r.prioridade) for r in rows] == [
        ("B", 1, "ALTA", 21.0, 2),
        ("B", 2, "MÉDIA", 40.0, 1),
        ("A", 2, "MÉDIA", 12.0, 3),
        ("C", 1, "BAIXA", None, 4),
    ]
    b1 = rows[0].descricao_problema
    assert b1 == "PIS: declarado R$12.0 vs calculado R$33.0 (dif: R$-21.0)"


def test_supplier_mart(summary):
    rows = {r.emit_cnpj: r for r in marts.supplier_tax_summary(summary).collect()}
    e2, e1 = rows["E2"], rows["E1"]
    assert (e2.qtd_notas, e2.qtd_itens_total, e2.total_mercadorias) == (1, 2, 2500.0)
    assert (e2.icms_total_declarado, e2.icms_total_calculado, e2.pis_total, e2.cofins_total) == (490.0, 450.0, 20.25, 190.0)
    assert (e2.carga_tributaria_total, e2.pct_carga_tributaria, e2.notas_com_inconsistencia, e2.ranking_volume) == (700.25, 28.01, 1, 1)
    assert (e1.qtd_notas, e1.qtd_itens_total, e1.total_mercadorias) == (2, 3, 1300.0)
    assert (e1.icms_total_declarado, e1.icms_total_calculado, e1.pis_total, e1.cofins_total) == (156.02, 144.0, 9.45, 39.0)
    assert (e1.carga_tributaria_total, e1.pct_carga_tributaria, e1.notas_com_inconsistencia, e1.ranking_volume) == (204.47, 15.73, 2, 2)


def test_monthly_mart(summary):
    rows = {r.ano_mes: r for r in marts.monthly_trend(summary).collect()}
    jan, feb = rows["2024-01"], rows["2024-02"]
    assert (jan.qtd_notas, jan.qtd_fornecedores_ativos, jan.total_mercadorias) == (2, 2, 3700.0)
    assert (jan.icms_total, jan.pis_total, jan.cofins_total, jan.carga_tributaria_total) == (646.02, 28.05, 226.0, 900.07)
    assert (jan.ticket_medio, jan.notas_inconsistentes) == (1850.0, 2)
    assert (feb.qtd_notas, feb.total_mercadorias, feb.icms_total, feb.pis_total, feb.cofins_total) == (1, 100.0, None, 1.65, 3.0)
    assert (feb.carga_tributaria_total, feb.ticket_medio, feb.notas_inconsistentes) == (None, 100.0, 1)


def test_monthly_mart_in_utc_moves_the_late_invoice(summary):
    rows = {r.ano_mes: r.qtd_notas for r in marts.monthly_trend(summary, month_reading="utc").collect()}
    assert rows == {"2024-01": 1, "2024-02": 2}


def test_cfop_mart(audited):
    rows = {r.cfop: r for r in marts.cfop_profile(audited).collect()}
    c = rows["6102"]
    assert (c.qtd_notas, c.qtd_itens, c.valor_total, c.valor_medio_item) == (3, 3, 3100.0, 1033.33)
    assert (c.icms_total, c.aliquota_icms_media, c.itens_inconsistentes, c.pct_volume_total) == (480.02, 15.0, 2, 81.58)
    assert (rows["5405"].valor_total, rows["5405"].pct_volume_total) == (500.0, 13.16)
    assert (rows["6101"].valor_total, rows["6101"].pct_volume_total) == (200.0, 5.26)
    assert rows["5405"].cfop_descricao == "Operação não mapeada: 5405"


def test_labels_and_edge_values(spark):
    df = spark.createDataFrame(
        [("5102", "84"), (" 5102", None), ("", "9999"), (None, "73181500")], "cfop string, ncm string"
    )
    got = df.select(
        labels.cfop_category(F.col("cfop")).alias("cat"),
        labels.cfop_description(F.col("cfop")).alias("desc"),
        labels.ncm_category(F.col("ncm")).alias("ncm_cat"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Saída Estadual", "Venda de Mercadoria Adquirida", "Máquinas e Equipamentos"),
        ("CFOP Desconhecido", "Operação não mapeada:  5102", None),
        ("CFOP Desconhecido", "Operação não mapeada: ", "Outros (NCM 99)"),
        ("CFOP Desconhecido", None, "Obras de Ferro ou Aço"),
    ]


def test_issue_months(spark):
    df = spark.createDataFrame(
        [("2024-01-31T22:30:00-03:00",), ("2024-01-31T22:30:00",), ("2024-02-29",), ("30/05/2023",),
         ("2023-02-30",), (None,), ("2024-12-31T23:30:00-02:00",)],
        "t string",
    )
    got = df.select(dates.wall_clock_month(F.col("t")).alias("w"), dates.utc_month(F.col("t")).alias("u")).collect()
    assert [tuple(r) for r in got] == [
        ("2024-01", "2024-02"), ("2024-01", "2024-01"), ("2024-02", "2024-02"), (None, None),
        (None, None), (None, None), ("2024-12", "2025-01"),
    ]


def test_money_rounding_halves_away_from_zero(spark):
    from nfaudit.functions.money import plain_amount_text, r2

    df = spark.createDataFrame([(0.125,), (-2.5,), (10000000.0,), (0.03,), (12.5,)], "x double")
    got = df.select(r2(F.col("x")).alias("r"), plain_amount_text(F.col("x")).alias("t")).collect()
    assert [tuple(r) for r in got] == [
        (0.13, "0.125"), (-2.5, "-2.5"), (10000000.0, "10000000.0"), (0.03, "0.03"), (12.5, "12.5"),
    ]


def test_mart_ordering(spark, audited, summary):
    rows = marts.mart_ordering(
        marts.supplier_totals(summary), marts.cfop_profile(audited), marts.monthly_trend(summary)
    ).collect()
    got = {(r.mart, r.chave): r.posicao for r in rows}
    assert got == {
        ("fornecedor", "E2|Emitente Dois"): 1, ("fornecedor", "E1|Emitente Um"): 2,
        ("cfop", "6102"): 1, ("cfop", "5405"): 2, ("cfop", "6101"): 3,
        ("mensal", "2024-01"): 1, ("mensal", "2024-02"): 2,
    }


def test_marts_do_not_depend_on_partitioning(spark, sf001):
    from nfaudit.plans import audit_jobs
    from tests.conftest import rows_of

    stamps = ["atualizado_em"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(audit_jobs.supplier_tax_summary(spark, sf001), stamps)
        one_cfop = rows_of(audit_jobs.cfop_profile(spark, sf001), stamps)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(audit_jobs.supplier_tax_summary(spark, sf001), stamps)
        many_cfop = rows_of(audit_jobs.cfop_profile(spark, sf001), stamps)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one_cfop == many_cfop


def test_absurd_amounts_do_not_fail_the_sums(spark):
    from nfaudit.functions.money import exact_sum, plain_amount_text

    df = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", float("nan")), ("c", 0.1), ("c", 0.2)], "k string, x double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("x").alias("s")).collect()}
    assert got["a"] == 1e30 and got["b"] != got["b"] and got["c"] == 0.3
    texts = [r.t for r in df.select(plain_amount_text(F.col("x")).alias("t")).collect()]
    assert texts[0] is not None and texts[1] == "1.0" and texts[2] == "NaN"


def test_amount_text_beyond_cents(spark):
    from nfaudit.functions.money import plain_amount_text

    df = spark.createDataFrame([(1.234,), (2e-5,), (1e7,), (-0.5,), (123456.78,), (1e7 + 0.125,)], "x double")
    got = [r.t for r in df.select(plain_amount_text(F.col("x")).alias("t")).collect()]
    assert got == ["1.234", "0.00002", "10000000.0", "-0.5", "123456.78", "10000000.125"]
