"""Loading: reruns, resends, same-key files in one run, retries and the file log."""

from __future__ import annotations

import os
import tempfile

import pytest

from nfaudit.plans import stores
from nfaudit.sources import tables
from tests import invoices

K1 = "1" * 44
K2 = "2" * 44
K3 = "3" * 44


def _outcomes(result):
    return {r.arquivo: (r.status, r.chave_acesso) for r in result.outcomes.collect()}


def _items(spark, root):
    return sorted(
        (r.chave_acesso, r.num_item) for r in stores.read_store(spark, root, None, tables.ITEMS).collect()
    )


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="nfaudit-store-")


def _listing(folder):
    return sorted(
        (name, os.path.getmtime(os.path.join(folder, name)))
        for name in os.listdir(folder)
        if name.endswith(".parquet")
    )


def test_resends_that_move_an_invoice_are_listed(spark):
    from nfaudit.operators import diagnostics, ingest

    stored = spark.createDataFrame(
        [(K1, "1", "1", "2024-01-10T10:00:00-03:00", "VENDA", "1", "1", "11111111000191", "Emitente", "1",
          None, None, None, "a.xml", None),
         (K2, "1", "1", "2024-01-10T10:00:00-03:00", "VENDA", "1", "1", "11111111000191", "Emitente", "1",
          None, None, None, "b.xml", None)],
        tables.HEADER_SCHEMA,
    )
    landing_rows = invoices.landing_rows(
        spark,
        [("a_v2.xml", invoices.invoice(K1, 1, month=2)), ("b_v2.xml", invoices.invoice(K2, 1))],
    )
    empty_ledger = tables.empty_table(spark, tables.LEDGER)
    winners = ingest.winning_versions(ingest.ingest_outcomes(landing_rows, empty_ledger, invoices.FOLDER))
    moves = [tuple(r) for r in diagnostics.invoice_month_moves(winners, stored).collect()]
    assert moves == [(K1, "a.xml", "a_v2.xml", "11111111000191", "2024-01", "11111111000191", "2024-02")]


def test_stream_over_the_landing_table_equals_the_batch_load(spark, sf0001):
    from nfaudit.plans import ingest_jobs, run_jobs

    streamed = sorted(map(tuple, run_jobs.stream_ingest(spark, sf0001).collect()), key=str)
    batch = sorted(map(tuple, ingest_jobs.incremental_ingest(spark, sf0001).collect()), key=str)
    assert streamed == batch
