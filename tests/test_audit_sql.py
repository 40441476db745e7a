"""Audit jobs against SQL statements of their results in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from nfaudit.plans import audit_jobs, audit_sql
from tests.conftest import assert_same_as_sql, data_root

STAMPS = ("processado_em", "atualizado_em", "carregado_em")

CASES = {
    "bronze_scan": (audit_jobs.bronze_scan, audit_sql.BRONZE_SCAN),
    "tax_recompute": (audit_jobs.tax_recompute, audit_sql.TAX_RECOMPUTE),
    "tax_divergence": (audit_jobs.tax_divergence, audit_sql.TAX_DIVERGENCE),
    "inconsistency_flags": (audit_jobs.inconsistency_flags, audit_sql.INCONSISTENCY_FLAGS),
    "cfop_category": (audit_jobs.cfop_category, audit_sql.CFOP_CATEGORY),
    "cfop_description": (audit_jobs.cfop_description, audit_sql.CFOP_DESCRIPTION),
    "ncm_category": (audit_jobs.ncm_category, audit_sql.NCM_CATEGORY),
    "test_environment_flag": (audit_jobs.test_environment_flag, audit_sql.TEST_ENVIRONMENT_FLAG),
    "item_header_join": (audit_jobs.item_header_join, audit_sql.ITEM_HEADER_JOIN),
    "audited_items": (audit_jobs.audited_items, audit_sql.AUDITED_ITEMS),
    "production_filter": (audit_jobs.production_filter, audit_sql.PRODUCTION_FILTER),
    "invoice_summary": (audit_jobs.invoice_summary, audit_sql.INVOICE_SUMMARY),
    "invoice_flag_rollup": (audit_jobs.invoice_flag_rollup, audit_sql.INVOICE_FLAG_ROLLUP),
    "supplier_tax_summary": (audit_jobs.supplier_tax_summary, audit_sql.SUPPLIER_TAX_SUMMARY),
    "supplier_tax_summary_all_environments": (
        audit_jobs.supplier_tax_summary_all_environments,
        audit_sql.SUPPLIER_TAX_SUMMARY_ALL_ENVIRONMENTS,
    ),
    "supplier_tax_burden": (audit_jobs.supplier_tax_burden, audit_sql.SUPPLIER_TAX_BURDEN),
    "supplier_rank": (audit_jobs.supplier_rank, audit_sql.SUPPLIER_RANK),
    "top_suppliers": (audit_jobs.top_suppliers, audit_sql.TOP_SUPPLIERS),
    "monthly_trend": (audit_jobs.monthly_trend, audit_sql.MONTHLY_TREND),
    "monthly_trend_all_environments": (
        audit_jobs.monthly_trend_all_environments,
        audit_sql.MONTHLY_TREND_ALL_ENVIRONMENTS,
    ),
    "monthly_trend_utc": (audit_jobs.monthly_trend_utc, audit_sql.MONTHLY_TREND_UTC),
    "supplier_month_summary": (audit_jobs.supplier_month_summary, audit_sql.SUPPLIER_MONTH_SUMMARY),
    "cfop_profile": (audit_jobs.cfop_profile, audit_sql.CFOP_PROFILE),
    "cfop_volume_share": (audit_jobs.cfop_volume_share, audit_sql.CFOP_VOLUME_SHARE),
    "alert_candidates": (audit_jobs.alert_candidates, audit_sql.ALERT_CANDIDATES),
    "alert_total_divergence": (audit_jobs.alert_total_divergence, audit_sql.ALERT_TOTAL_DIVERGENCE),
    "alert_severity": (audit_jobs.alert_severity, audit_sql.ALERT_SEVERITY),
    "alert_message": (audit_jobs.alert_message, audit_sql.ALERT_MESSAGE),
    "severity_counts": (audit_jobs.severity_counts, audit_sql.SEVERITY_COUNTS),
    "cfop_direction_balance": (audit_jobs.cfop_direction_balance, audit_sql.CFOP_DIRECTION_BALANCE),
    "supplier_alert_profile": (audit_jobs.supplier_alert_profile, audit_sql.SUPPLIER_ALERT_PROFILE),
    "orphan_items": (None, audit_sql.ORPHAN_ITEMS),
    "headers_without_items": (None, audit_sql.HEADERS_WITHOUT_ITEMS),
    "supplier_name_conflicts": (None, audit_sql.SUPPLIER_NAME_CONFLICTS),
    "totals_reconciliation": (None, audit_sql.TOTALS_RECONCILIATION),
    "ledger_upsert": (None, audit_sql.LEDGER_UPSERT),
    "check_not_null": (None, audit_sql.CHECK_NOT_NULL),
    "check_unique": (None, audit_sql.CHECK_UNIQUE),
    "check_accepted_values": (None, audit_sql.CHECK_ACCEPTED_VALUES),
    "quality_report": (None, audit_sql.QUALITY_REPORT),
    "materialize_layers": (None, audit_sql.MATERIALIZE_LAYERS),
    "publish_marts": (None, audit_sql.PUBLISH_MARTS),
}


def _job(name):
    job, _ = CASES[name]
    if job is not None:
        return job
    from nfaudit.plans import ingest_jobs, run_jobs

    return getattr(ingest_jobs, name, None) or getattr(run_jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    df = _job(name)(spark, tables_dir)
    drop = [c for c in df.columns if c in STAMPS]
    assert_same_as_sql(df, tables_dir, CASES[name][1], drop=drop)
