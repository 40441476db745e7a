"""Stored invoices rendered to NF-e XML with Spark and shredded back come out unchanged."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from nfaudit.sources import documents, landing, tables

NS = "http://www.portalfiscal.inf.br/nfe"


def _text(c):
    """What shredding gives back for a text field: trimmed, empty as NULL."""
    return F.nullif(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), F.lit(""))


def _render(spark, d):
    heads = tables.headers(spark, d)
    items = tables.items(spark, d)
    tots = tables.totals(spark, d)
    det = items.groupBy("chave_acesso").agg(
        F.collect_list(
            F.struct(
                F.col("num_item").cast("string").alias("_nItem"),
                F.struct(
                    F.col("codigo_produto").alias("cProd"), F.col("descricao_produto").alias("xProd"),
                    F.col("ncm").alias("NCM"), F.col("cfop").alias("CFOP"), F.col("unidade").alias("uCom"),
                    F.col("quantidade").alias("qCom"), F.col("valor_unitario").alias("vUnCom"),
                    F.col("valor_produto").alias("vProd"),
                ).alias("prod"),
                F.struct(
                    F.struct(F.struct(F.col("icms_bc").alias("vBC"), F.col("icms_aliquota").alias("pICMS"),
                                      F.col("icms_valor_declarado").alias("vICMS")).alias("ICMS00")).alias("ICMS"),
                    F.struct(F.struct(F.col("pis_aliquota").alias("pPIS"),
                                      F.col("pis_valor_declarado").alias("vPIS")).alias("PISAliq")).alias("PIS"),
                    F.struct(F.struct(F.col("cofins_aliquota").alias("pCOFINS"),
                                      F.col("cofins_valor_declarado").alias("vCOFINS")).alias("COFINSAliq")).alias("COFINS"),
                ).alias("imposto"),
            )
        ).alias("det")
    )
    inv = heads.join(det, "chave_acesso", "left").join(tots, "chave_acesso", "left")
    doc = F.struct(
        F.lit(NS).alias("_xmlns"),
        F.struct(
            F.concat(F.lit("NFe"), F.col("chave_acesso")).alias("_Id"),
            F.struct(F.col("numero_nf").alias("nNF"), F.col("serie").alias("serie"),
                     F.col("data_emissao").alias("dhEmi"), F.col("natureza_operacao").alias("natOp"),
                     F.col("tipo_nf").alias("tpNF"), F.col("ambiente").alias("tpAmb")).alias("ide"),
            F.struct(F.lit("x").alias("_papel"), F.col("emit_cnpj").alias("CNPJ"), F.col("emit_nome").alias("xNome"),
                     F.col("emit_ie").alias("IE")).alias("emit"),
            F.struct(F.lit("x").alias("_papel"), F.col("dest_cnpj").alias("CNPJ"), F.col("dest_nome").alias("xNome"),
                     F.col("dest_ie").alias("IE")).alias("dest"),
            F.col("det"),
            F.struct(F.struct(F.col("vbc_total").alias("vBC"), F.col("icms_total").alias("vICMS"),
                              F.col("pis_total").alias("vPIS"), F.col("cofins_total").alias("vCOFINS"),
                              F.col("vprod_total").alias("vProd"), F.col("vnf_total").alias("vNF"),
                              F.lit("x").alias("_papel")).alias("ICMSTot")).alias("total"),
        ).alias("infNFe"),
    )
    xml = F.to_xml(doc, {"rowTag": "NFe"})
    return inv.select(
        F.concat(F.lit(landing.DEFAULT_LANDING_FOLDER + "/"), F.col("chave_acesso"), F.lit(".xml")).alias("path"),
        F.current_timestamp().alias("modification_time"),
        F.length(xml).cast("long").alias("length"),
        F.encode(xml, "UTF-8").alias("content"),
    )


def _n(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_round_trip(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = landing.invoice_files(_render(spark, tables_dir))
    assessed = documents.assessed_documents(files).cache()
    # Invoices whose stored items repeat an item number (or lack two) are not
    # valid documents once written out, and must be the only rejections.
    items = tables.items(spark, tables_dir)
    repeated = {
        r.chave_acesso
        for r in items.groupBy("chave_acesso", "num_item").count().filter("count > 1").collect()
    }
    rejected = {
        (r.arquivo, r.motivo)
        for r in assessed.filter(F.col("status") != "sucesso").select("arquivo", "motivo").collect()
    }
    assert rejected == {(f"{k}.xml", documents.REASON_REPEATED_ITEM_NUMBER) for k in repeated}
    assessed = assessed.filter(F.col("status") == "sucesso")
    keep = tables.headers(spark, tables_dir).filter(~F.col("chave_acesso").isin(*repeated)) if repeated else tables.headers(spark, tables_dir)

    header_cols = [f.name for f in tables.HEADER_SCHEMA.fields][:13]
    want_heads = sorted(
        tuple(r) for r in keep.select(
            F.col("chave_acesso"), *[_text(c).alias(c) for c in header_cols[1:]]
        ).collect()
    )
    got_heads = sorted(tuple(r)[:13] for r in documents.invoice_headers(assessed).collect())
    assert got_heads == want_heads

    stored_items = items.join(keep.select("chave_acesso"), "chave_acesso", "left_semi")
    item_cols = ["num_item", "codigo_produto", "descricao_produto", "ncm", "cfop", "unidade"] + list(tables.ITEM_AMOUNT_COLUMNS)
    want_items = sorted(
        (tuple(_n(x) for x in r) for r in stored_items.select(
            "chave_acesso", "num_item",
            *[_text(c).alias(c) for c in item_cols[1:6]], *tables.ITEM_AMOUNT_COLUMNS,
        ).collect()),
        key=str,
    )
    got_items = sorted(
        (tuple(_n(x) for x in tuple(r)[1:]) for r in documents.invoice_items(assessed).collect()), key=str
    )
    assert got_items == want_items

    want_tots = sorted(
        (tuple(_n(x) for x in r) for r in tables.totals(spark, tables_dir).join(
            keep.select("chave_acesso"), "chave_acesso", "left_semi"
        ).select("chave_acesso", *tables.TOTAL_AMOUNT_COLUMNS).collect()),
        key=str,
    )
    got_tots = sorted((tuple(_n(x) for x in tuple(r)[1:]) for r in documents.invoice_totals(assessed).collect()), key=str)
    assert got_tots == want_tots
