"""Results stated as laws rather than exact values, checked on the test tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from nfaudit.operators import ingest as ingest_ops
from nfaudit.plans import audit_jobs, ingest_jobs
from nfaudit.sources import landing, tables


def test_approximate_counts_stay_within_bounds(spark, sf001):
    approx = {r.cfop: (r.qtd_notas_aprox, r.qtd_itens) for r in audit_jobs.approx_cfop_invoice_counts(spark, sf001).collect()}
    exact = {r.cfop: (r.qtd_notas, r.qtd_itens) for r in audit_jobs.cfop_profile(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for code, (est, items) in approx.items():
        want, want_items = exact[code]
        assert items == want_items
        assert est == want if want <= 20 else abs(est - want) <= 0.05 * want
    months = {r.ano_mes: r.qtd_fornecedores_aprox for r in audit_jobs.approx_monthly_active_suppliers(spark, sf001).collect()}
    exact_months = {r.ano_mes: r.qtd_fornecedores_ativos for r in audit_jobs.monthly_trend(spark, sf001).collect()}
    assert months.keys() == exact_months.keys()
    for m, est in months.items():
        want = exact_months[m]
        assert est == want if want <= 20 else abs(est - want) <= 0.05 * want


def test_divergence_quantiles_are_ranked_values(spark, sf001):
    values = sorted(
        r.divergencia_total_abs
        for r in audit_jobs.alert_total_divergence(spark, sf001).collect()
        if r.divergencia_total_abs is not None
    )
    n = len(values)
    rows = sorted((r.quantil, r.valor) for r in audit_jobs.divergence_quantiles(spark, sf001).collect())
    assert [q for q, _ in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99, 1.0]
    assert rows[-1][1] == values[-1]
    last = -math.inf
    for q, v in rows:
        assert v >= last
        last = v
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, v
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_alert_priority_order_law(spark, sf001):
    rows = audit_jobs.alert_priority(spark, sf001).collect()
    assert sorted(r.prioridade for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.prioridade)
    for a, b in zip(ordered, ordered[1:]):
        if a.divergencia_total_abs is None:
            assert b.divergencia_total_abs is None
        elif b.divergencia_total_abs is not None:
            assert a.divergencia_total_abs >= b.divergencia_total_abs


def test_surrogate_ids_are_stable_and_distinct(spark, sf001):
    ids = ingest_jobs.item_surrogate_id(spark, sf001)
    assert ids.filter(F.col("id") < 0).count() == 0
    assert ids.select("id").distinct().count() == ids.count()
    again = {(r.chave_acesso, r.num_item): r.id for r in ingest_jobs.item_surrogate_id(spark, sf001).repartition(3).collect()}
    assert again == {(r.chave_acesso, r.num_item): r.id for r in ids.collect()}


def test_directory_scan_keeps_direct_xml_files_only(spark):
    # Made-up listing: the names only exercise the folder and extension rules.
    rows = [
        ("/data/landing/nfe/a.xml", 1), ("/data/landing/nfe/_b.xml", 0), ("/data/landing/nfe/c.XML", 1),
        ("/data/landing/nfe/d.xml.bak", 1), ("/data/landing/nfe/sub/e.xml", 1), ("file:/data/landing/nfe/f.xml", 1),
    ]
    files = spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1), n, bytearray(b"x" * n)) for p, n in rows], tables.LANDING_SCHEMA
    )
    got = sorted(r.arquivo for r in landing.xml_directory_scan(files, "/data/landing/nfe").collect())
    assert got == ["_b.xml", "a.xml", "f.xml"]


def test_pending_files_follow_the_latest_outcome(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Made-up file log: each name exercises one rule of the latest outcome.
    ledger = spark.createDataFrame(
        [
            ("ok_then_error.xml", "sucesso", None, t0), ("ok_then_error.xml", "erro", "x", t1),
            ("error_then_ok.xml", "erro", "x", t0), ("error_then_ok.xml", "sucesso", None, t1),
            ("tie.xml", "erro", "x", t1), ("tie.xml", "sucesso", None, t1),
            ("repeated.xml", "sucesso", None, t0), ("repeated.xml", "sucesso", None, t0),
        ],
        tables.LEDGER_SCHEMA,
    )
    names = ["ok_then_error.xml", "error_then_ok.xml", "tie.xml", "repeated.xml", "new.xml"]
    files = spark.createDataFrame([(n, f"/f/{n}") for n in names], "arquivo string, path string")
    pending = sorted(r.arquivo for r in ingest_ops.pending_names(files, ledger).collect())
    assert pending == ["new.xml", "ok_then_error.xml"]
    latest = {r.arquivo: r.status for r in ingest_ops.ledger_upsert(ledger).collect()}
    assert latest["ok_then_error.xml"] == "erro" and latest["error_then_ok.xml"] == "sucesso"


def test_ingest_summary_adds_up(spark, sf001):
    row = ingest_jobs.ingest_summary(spark, sf001).first()
    considered = ingest_jobs.xml_directory_scan(spark, sf001).count()
    assert row.sucesso + row.ignorado + row.erro == considered
    assert row.falhou == (row.erro > 0)


def test_alert_numbering_in_many_ranges_keeps_the_order(spark, sf001):
    from nfaudit.operators import alerts, audit

    audited = audit.audited_items(tables.items(spark, sf001), tables.headers(spark, sf001))
    graded = alerts.graded_alerts(audited)
    many = alerts.number_alerts(graded.repartition(40)).select("chave_acesso", "num_item", "divergencia_total_abs", "prioridade").collect()
    one = {(r.chave_acesso, r.num_item): r.divergencia_total_abs for r in alerts.number_alerts(graded).collect()}
    assert {(r.chave_acesso, r.num_item) for r in many} == set(one)
    assert sorted(r.prioridade for r in many) == list(range(1, len(many) + 1))
    ordered = sorted(many, key=lambda r: r.prioridade)
    for a, b in zip(ordered, ordered[1:]):
        if a.divergencia_total_abs is None:
            assert b.divergencia_total_abs is None
        elif b.divergencia_total_abs is not None:
            assert a.divergencia_total_abs >= b.divergencia_total_abs


def test_goods_totals_agree_across_marts(spark, sf001):
    suppliers = audit_jobs.supplier_tax_summary(spark, sf001).collect()
    months = audit_jobs.monthly_trend(spark, sf001).collect()
    cfops = audit_jobs.cfop_profile(spark, sf001).collect()
    s = sum(r.total_mercadorias or 0 for r in suppliers)
    m = sum(r.total_mercadorias or 0 for r in months)
    c = sum(r.valor_total or 0 for r in cfops)
    # Each group is rounded to cents on its own, so totals agree within half a cent per group.
    assert abs(s - m) <= 0.005 * (len(suppliers) + len(months)) + 1e-6
    assert abs(s - c) <= 0.005 * (len(suppliers) + len(cfops)) + 1e-6


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from tests.conftest import rows_of

    jobs = [audit_jobs.monthly_trend, audit_jobs.monthly_trend_utc, ingest_jobs.late_arrivals,
            ingest_jobs.months_touched_by_landing]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [rows_of(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/Sao_Paulo"] == results["Asia/Tokyo"]
