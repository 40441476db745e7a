"""Schemas and readers of the stored tables.

The stores are Parquet tables keyed by the invoice access key:

* ``nfe_cabecalho``: one header per invoice,
* ``nfe_itens``: the items of each invoice,
* ``nfe_totais``: the totals each invoice declares,
* ``arquivos_processados``: the log of file outcomes, one row per attempt,
* ``nfe_xml``: a landing folder as rows of (path, modification_time, length,
  content), the layout of Spark's ``binaryFile`` source.

Readers select the declared columns by name, so a scan reads only what a job
needs once Catalyst prunes the plan, and codes keep their leading zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nfaudit.storage import exists

HEADERS = "nfe_cabecalho"
ITEMS = "nfe_itens"
TOTALS = "nfe_totais"
LEDGER = "arquivos_processados"
LANDING = "nfe_xml"

HEADER_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "chave_acesso", "numero_nf", "serie", "data_emissao", "natureza_operacao",
        "tipo_nf", "ambiente", "emit_cnpj", "emit_nome", "emit_ie", "dest_cnpj",
        "dest_nome", "dest_ie", "arquivo_origem",
    )]
    + [T.StructField("carregado_em", T.TimestampType())]
)

ITEM_TEXT_COLUMNS = ("codigo_produto", "descricao_produto", "ncm", "cfop", "unidade")
ITEM_AMOUNT_COLUMNS = (
    "quantidade", "valor_unitario", "valor_produto", "icms_bc", "icms_aliquota",
    "icms_valor_declarado", "pis_aliquota", "pis_valor_declarado", "cofins_aliquota",
    "cofins_valor_declarado",
)
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("chave_acesso", T.StringType()),
        T.StructField("num_item", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in ITEM_TEXT_COLUMNS]
    + [T.StructField(name, T.DoubleType()) for name in ITEM_AMOUNT_COLUMNS]
    + [T.StructField("carregado_em", T.TimestampType())]
)

TOTAL_AMOUNT_COLUMNS = (
    "vbc_total", "icms_total", "pis_total", "cofins_total", "vprod_total", "vnf_total",
)
TOTALS_SCHEMA = T.StructType(
    [T.StructField("chave_acesso", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in TOTAL_AMOUNT_COLUMNS]
    + [T.StructField("carregado_em", T.TimestampType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detalhes", T.StringType()),
        T.StructField("processado_em", T.TimestampType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    HEADERS: HEADER_SCHEMA,
    ITEMS: ITEM_SCHEMA,
    TOTALS: TOTALS_SCHEMA,
    LEDGER: LEDGER_SCHEMA,
    LANDING: LANDING_SCHEMA,
}


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of a stored table: ``<base>/<name>``, else ``<base>/<name>.parquet``."""
    folder_form, file_form = os.path.join(base_dir, name), os.path.join(base_dir, f"{name}.parquet")
    return folder_form if exists(spark, folder_form) and not exists(spark, file_form) else file_form


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared column order and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(spark, base_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema, for a store used for the first time."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_or_empty(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a store, or an empty one when it does not exist yet."""
    if not exists(spark, table_path(spark, base_dir, name)):
        return empty_table(spark, name)
    return read_table(spark, base_dir, name)


def headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HEADERS)


def items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ITEMS)


def totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOTALS)


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LEDGER)


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDING)
