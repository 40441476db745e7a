"""Which files count as invoices; all files here are made up for the test, some of them broken on purpose."""

from __future__ import annotations

import pytest

from nfaudit.functions.money import plain_amount_text
from nfaudit.functions.money import exact_sum
from nfaudit.sources import documents, landing
from tests import invoices

KEY = "3524" + "1" * 40


def _text():
    whole = invoices.invoice(KEY, 2)
    return whole.decode() if isinstance(whole, bytes) else whole


def _undeclared():
    text = _text()
    return text.split("?>", 1)[1] if text.startswith("<?xml") else text


CASES = {
    "plain": (lambda: _text().encode(), "sucesso"),
    "same_item_number": (lambda: _text().replace('nItem="2"', 'nItem="01"').encode(), "erro"),
    "windows": (lambda: ('<?xml version="1.0" encoding="windows-1252"?>' + _undeclared() + "<!-- € -->").encode("cp1252"), "sucesso"),
    "utf16": (lambda: ('<?xml version="1.0" encoding="UTF-16"?>' + _undeclared()).encode("utf-16"), "sucesso"),
    "text_after": (lambda: (_text() + " more").encode(), "erro"),
    "element_after": (lambda: (_text() + "<other/>").encode(), "erro"),
    "second_root": (lambda: (_text() + _undeclared()).encode(), "erro"),
    "comment_after": (lambda: (_text() + "\n<!-- sent --><?done yes?>\n").encode(), "sucesso"),
    "envelope": (lambda: f'<s:Envelope xmlns:s="urn:soap"><s:Body><r xmlns="urn:r"><x>{_undeclared()}</x></r></s:Body></s:Envelope>'.encode(), "sucesso"),
    "end_tag_in_comment": (lambda: _text().replace("<NFe>", "<!-- </nfeProc> --><NFe>").encode(), "sucesso"),
    "latin9": (lambda: ('<?xml version="1.0" encoding="ISO-8859-15"?>' + _undeclared() + "<!-- € -->").encode("iso-8859-15"), "sucesso"),
    "utf16_without_mark": (lambda: ('<?xml version="1.0" encoding="UTF-16"?>' + _undeclared()).encode("utf-16-le"), "sucesso"),
    "multi_byte": (lambda: ('<?xml version="1.0" encoding="Shift_JIS"?>' + _undeclared() + "<!-- 漢 -->").encode("shift_jis"), "sucesso"),
    "unknown_encoding": (lambda: ('<?xml version="1.0" encoding="nowhere"?>' + _undeclared()).encode(), "erro"),
    "wrong_bytes": (lambda: _text().replace("Destinatario", "Ação").encode("latin-1"), "erro"),
    "prefixed": (lambda: _text().replace("<", "<n:").replace("<n:/", "</n:").replace("<n:?", "<?").replace("xmlns=", "xmlns:n=").encode(), "sucesso"),
    "other_namespace": (lambda: _text().replace("/nfe\"", "/cte\"").encode(), "erro"),
    "other_namespace_first": (lambda: _text().replace("<NFe>", '<infNFe xmlns="urn:other"/><NFe>').encode(), "sucesso"),
    "undefined_entity": (lambda: _text().replace("VENDA", "&venda;").encode(), "erro"),
}


def test_judgement_of_each_form(spark):
    files = invoices.landing_rows(spark, [(f"{name}.xml", make()) for name, (make, _) in CASES.items()])
    judged = documents.assessed_documents(landing.invoice_files(files, invoices.FOLDER))
    out = {r.arquivo.removesuffix(".xml"): r.status for r in judged.select("arquivo", "status").collect()}
    assert out == {name: status for name, (_, status) in CASES.items()}


def test_texts_of_each_form(spark):
    """The same invoice is read from every accepted form."""
    files = invoices.landing_rows(spark, [(f"{name}.xml", make()) for name, (make, status) in CASES.items() if status == "sucesso"])
    judged = documents.assessed_documents(landing.invoice_files(files, invoices.FOLDER))
    heads = documents.invoice_headers(judged).drop("arquivo_origem").distinct().collect()
    assert [(r.chave_acesso, r.emit_nome, r.natureza_operacao) for r in heads] == [(KEY, "Emitente", "VENDA")]
    assert documents.invoice_items(judged).drop("arquivo").distinct().count() == 2


@pytest.mark.parametrize("text, value", [
    ("1.50", 1.5), ("+.5", 0.5), ("1e3", 1000.0), ("Infinity", float("inf")), ("1,50", None), ("1_000", None), ("\u0661", None), ("", None), (None, None),
])
def test_numbers(text, value):
    assert documents.number(text) == value


@pytest.mark.parametrize("amount, text", [(12345678901.234, "12345678901.234"), (420.0, "420.0"), (0.03, "0.03"), (12.5, "12.5"), (1e7, "10000000.0")])
def test_amounts_keep_all_digits(spark, amount, text):
    assert spark.createDataFrame([(amount,)], "v double").select(plain_amount_text("v")).first()[0] == text


def test_sums_keep_small_amounts(spark):
    rows = [(0.0000004,)] * 5 + [(2e12,)]
    df = spark.createDataFrame(rows, "v double")
    assert df.where("v < 1").agg(exact_sum("v")).first()[0] == 0.000002
    assert df.agg(exact_sum("v")).first()[0] == 2000000000000.000002
