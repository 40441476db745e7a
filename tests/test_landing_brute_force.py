"""Load results against a plain-Python computation over the same tables.

The Python side reads the tables with pyarrow, judges each file with the
standard-library reader and applies the loading rules directly.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from nfaudit.plans import ingest_jobs
from tests import xml_brute_force

FOLDER = "/data/landing/nfe"
STAMPS = ("carregado_em",)


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _month(text):
    if text is None or not re.match(r"^\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        dt.date.fromisoformat(text[:10])
    except ValueError:
        return None
    return text[:7]


def _n(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


class Expected:
    def __init__(self, d):
        self.files = {}
        for r in _table(d, "nfe_xml"):
            parent, _, name = r["path"].rpartition("/")
            if parent == FOLDER and name.endswith(".xml"):
                self.files[name] = r
        latest = {}
        for r in _table(d, "arquivos_processados"):
            latest.setdefault(r["arquivo"], []).append(r)
        self.ledger = latest
        self.done = set()
        for name, rows in latest.items():
            top = max(x["processado_em"] for x in rows)
            if any(x["processado_em"] == top and x["status"] == "sucesso" for x in rows):
                self.done.add(name)
        self.outcome = {}
        self.read = {}
        for name, r in self.files.items():
            if name in self.done:
                self.outcome[name] = ("ignorado", None)
                continue
            res = xml_brute_force.read(r["content"])
            self.read[name] = res
            self.outcome[name] = (res[0], res[1] if res[0] == "sucesso" else None)
        self.winners = {}
        for name, (status, key) in self.outcome.items():
            if status == "sucesso" and (key not in self.winners or name > self.winners[key]):
                self.winners[key] = name
        self.headers = {r["chave_acesso"]: r for r in _table(d, "nfe_cabecalho")}
        self.items = _table(d, "nfe_itens")
        self.totals = {r["chave_acesso"]: r for r in _table(d, "nfe_totais")}


@pytest.fixture(scope="module", params=os.environ.get("LOAD_CHECK_SCALES", "sf0.01,odd").split(","))
def case(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return d, Expected(d)


def test_outcomes_and_pending(spark, case):
    d, e = case
    got = {r.arquivo: (r.status, r.chave_acesso) for r in ingest_jobs.incremental_ingest(spark, d).collect()}
    assert got == e.outcome
    pending = {r.arquivo for r in ingest_jobs.pending_files(spark, d).collect()}
    assert pending == set(e.files) - e.done


def test_stores_after_the_load(spark, case):
    d, e = case
    header_cols = ["chave_acesso", "numero_nf", "serie", "data_emissao", "natureza_operacao", "tipo_nf",
                   "ambiente", "emit_cnpj", "emit_nome", "emit_ie", "dest_cnpj", "dest_nome", "dest_ie"]
    want = {k: tuple(r[c] for c in header_cols) + (r["arquivo_origem"],) for k, r in e.headers.items()}
    for key, name in e.winners.items():
        want[key] = tuple(e.read[name][2]) + (name,)
    got = {r.chave_acesso: tuple(r)[:14] for r in ingest_jobs.header_upsert(spark, d).collect()}
    assert got == want

    item_cols = ["chave_acesso", "num_item", "codigo_produto", "descricao_produto", "ncm", "cfop", "unidade",
                 "quantidade", "valor_unitario", "valor_produto", "icms_bc", "icms_aliquota",
                 "icms_valor_declarado", "pis_aliquota", "pis_valor_declarado", "cofins_aliquota",
                 "cofins_valor_declarado"]
    want_items = [tuple(_n(r[c]) for c in item_cols) for r in e.items if r["chave_acesso"] not in e.winners]
    for key, name in e.winners.items():
        want_items += [tuple(_n(x) for x in it) for it in e.read[name][3]]
    got_items = [tuple(_n(x) for x in tuple(r)[1:18]) for r in ingest_jobs.items_replace(spark, d).collect()]
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(got_items, key=key) == sorted(want_items, key=key)

    total_cols = ["chave_acesso", "vbc_total", "icms_total", "pis_total", "cofins_total", "vprod_total", "vnf_total"]
    want_totals = {k: tuple(_n(r[c]) for c in total_cols) for k, r in e.totals.items()}
    for key_, name in e.winners.items():
        want_totals[key_] = tuple(_n(x) for x in e.read[name][4])
    got_totals = {r.chave_acesso: tuple(_n(x) for x in tuple(r)[:7]) for r in ingest_jobs.totals_upsert(spark, d).collect()}
    assert got_totals == want_totals


def test_resend_history_and_touched_months(spark, case):
    d, e = case
    loaded = {}
    for name, (status, key) in e.outcome.items():
        if status == "sucesso":
            loaded.setdefault(key, []).append(name)
    item_counts = {}
    for r in e.items:
        item_counts[r["chave_acesso"]] = item_counts.get(r["chave_acesso"], 0) + 1
    want = {}
    for key, names in loaded.items():
        stored = e.headers.get(key)
        versions = len(names) + (1 if stored else 0)
        if versions >= 2:
            want[key] = (versions, max(names), stored["arquivo_origem"] if stored else None,
                         item_counts.get(key, 0), len(e.read[max(names)][3]))
    got = {r.chave_acesso: tuple(r)[1:] for r in ingest_jobs.invoice_resend_history(spark, d).collect()}
    assert got == want

    cells = {}
    for key, name in e.winners.items():
        header = e.read[name][2]
        cells.setdefault((header[7], _month(header[3])), set()).add(key)
        if key in e.headers:
            old = e.headers[key]
            cells.setdefault((old["emit_cnpj"], _month(old["data_emissao"])), set()).add(key)
    got_cells = {(r.emit_cnpj, r.ano_mes): r.qtd_chaves for r in ingest_jobs.months_touched_by_landing(spark, d).collect()}
    assert got_cells == {k: len(v) for k, v in cells.items()}


def test_late_arrivals_duplicates_and_backlog(spark, case):
    d, e = case
    want = {}
    for name, (status, key) in e.outcome.items():
        if status != "sucesso":
            continue
        issued = e.read[name][2][3]
        month = _month(issued)
        arrived = e.files[name]["modification_time"].astimezone(dt.timezone.utc).date()
        if month is not None and month < arrived.strftime("%Y-%m"):
            want[name] = (key, month, arrived.strftime("%Y-%m"), (arrived - dt.date.fromisoformat(issued[:10])).days)
    got = {r.arquivo: tuple(r)[1:] for r in ingest_jobs.late_arrivals(spark, d).collect()}
    assert got == want

    groups = {}
    for name, r in e.files.items():
        groups.setdefault(bytes(r["content"]), []).append(name)
    want_dups = {min(v): (len(v), len(k), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got_dups = {r.primeiro_arquivo: (r.qtd_arquivos, r.tamanho, list(r.arquivos))
                for r in ingest_jobs.duplicate_landing_files(spark, d).collect()}
    assert got_dups == want_dups

    want_backlog = {}
    for name, rows in e.ledger.items():
        top = max(x["processado_em"] for x in rows)
        latest = [x for x in rows if x["processado_em"] == top]
        if all(x["status"] == "erro" for x in latest):
            errors = {(x["status"], x["detalhes"], x["processado_em"]) for x in rows if x["status"] == "erro"}
            want_backlog[name] = (len(errors), latest[0]["detalhes"], name in e.files)
    got_backlog = {r.arquivo: (r.tentativas, r.ultimo_erro, r.na_pasta)
                   for r in ingest_jobs.failed_file_backlog(spark, d).collect()}
    assert got_backlog == want_backlog
