"""The Spark XML shredder against a file-by-file standard-library reading."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nfaudit.sources import documents, landing, tables
from tests import xml_brute_force
from tests.invoices import invoice

FOLDER = landing.DEFAULT_LANDING_FOLDER


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.fixture(scope="module", params=os.environ.get("XML_CHECK_SCALES", "sf0.01,odd").split(","))
def shredded(request, spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    files = landing.invoice_files(tables.landing(spark, d), FOLDER)
    assessed = documents.assessed_documents(files).cache()
    raw = {r.arquivo: bytes(r.content) for r in files.select("arquivo", "content").collect()}
    expected = {name: xml_brute_force.read(content) for name, content in raw.items()}
    return assessed, expected, raw


def test_status_per_file(shredded):
    assessed, expected, _ = shredded
    got = {r.arquivo: (r.status, r.chave_acesso if r.status == "sucesso" else None)
           for r in assessed.select("arquivo", "status", "chave_acesso").collect()}
    want = {k: (v[0], v[1]) for k, v in expected.items()}
    assert got == want


def test_headers_items_totals(shredded):
    assessed, expected, _ = shredded
    ok = assessed.filter(F.col("status") == "sucesso")
    heads = {r.arquivo_origem: tuple(r)[:-1] for r in documents.invoice_headers(ok).collect()}
    want_heads = {k: v[2] for k, v in expected.items() if v[0] == "sucesso"}
    assert heads == want_heads
    items = sorted(
        (r.arquivo, *[_norm(x) for x in tuple(r)[1:]])
        for r in documents.invoice_items(ok).collect()
    )
    want_items = sorted(
        (k, *[_norm(x) for x in it]) for k, v in expected.items() if v[0] == "sucesso" for it in v[3]
    )
    assert items == want_items
    tots = {r.arquivo: tuple(_norm(x) for x in tuple(r)[1:]) for r in documents.invoice_totals(ok).collect()}
    want_tots = {k: tuple(_norm(x) for x in v[4]) for k, v in expected.items() if v[0] == "sucesso"}
    assert tots == want_tots


def test_valid_documents(spark, shredded):
    assessed, _, contents = shredded
    want = {}
    for name, content in contents.items():
        kept, chave, count = xml_brute_force.is_valid(content)
        if kept:
            want[name] = (chave, count)
    got = {r.arquivo: (r.chave_acesso, r.qtd_itens)
           for r in assessed.filter(F.col("is_valid")).select("arquivo", "chave_acesso", "qtd_itens").collect()}
    assert got == want


def test_every_rejection_has_a_reason(shredded):
    assessed, _, _ = shredded
    bad = assessed.filter(
        ((F.col("status") == "erro") & F.col("motivo").isNull())
        | ((F.col("status") == "sucesso") & F.col("motivo").isNotNull())
    )
    assert bad.count() == 0


def test_one_parse_per_file(spark, sf0001):
    files = landing.invoice_files(tables.landing(spark, sf0001), FOLDER)
    plan = documents.invoice_items(documents.assessed_documents(files))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_invoices_of_many_files_are_held_in_small_parts():
    """Files that arrive together, with made-up invoices, leave the parser a few at a time and in order."""
    files = {f"{i}.xml": invoice(f"{i:044d}", 200) for i in range(30)} | {"null.xml": None, "empty.xml": b""}
    batch = pa.RecordBatch.from_pydict({"arquivo": list(files), "content": pa.array(files.values(), pa.binary())})
    parts = list(documents._reader(["arquivo"])(iter([batch])))
    assert [name for part in parts for name in part.column("arquivo").to_pylist()] == list(files)
    assert sum(len(inf["itens"]) for part in parts for inf in part.column("inf").to_pylist() if inf) == 30 * 200
    largest = max(len(content or b"") for content in files.values())
    for part in parts:
        assert sum(len(files[name] or b"") for name in part.column("arquivo").to_pylist()) < documents.BYTES_AT_ONCE + largest
