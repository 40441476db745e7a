"""Missing invoice numbers, worked out by hand and against the SQL."""

from __future__ import annotations

import pytest

from nfaudit.operators import diagnostics
from nfaudit.plans import audit_sql, ingest_jobs
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("numbers_per_range", [1, 3, 100_000])
def test_gaps_worked_out_by_hand(spark, numbers_per_range):
    rows = [("a", "1", n, "1") for n in ("2", "003", " 7 ", "7", "12")] + [("a", "2", "5", "1"), ("b", "1", "1", "1"), ("b", "1", "3", "2")]
    rows += [("a", "1", "9x", "1"), ("a", None, "9", "1"), (None, "1", "9", "1"), ("a", "1", "9", None), ("a", "1", "1234567890", "1")]
    df = spark.createDataFrame(rows, "emit_cnpj string, serie string, numero_nf string, ambiente string")
    out = sorted(map(tuple, diagnostics.invoice_number_gaps(df, numbers_per_range).collect()))
    assert out == [("a", 1, 4, 6, 3), ("a", 1, 8, 11, 4)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_gaps_equal_the_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same_as_sql(ingest_jobs.invoice_number_gaps(spark, folder), folder, audit_sql.INVOICE_NUMBER_GAPS)
