"""Reading NF-e XML documents into nested invoices.

Each file goes through a namespace-aware XML parser inside the tasks, one file
at a time.  The parser follows the declared encoding and the byte-order mark,
and finds the first ``infNFe`` at whatever depth it stands, such as inside the
envelope of a web service.  What comes back is one nested invoice per file (its
header, the list of its items with their taxes, its declared totals) and
the verdict on whether the file loads or is set aside with a reason.

The first of several children with the same tag counts, surrounding white
space is removed, and an empty element gives NULL.  Amounts must be plain or
exponent numbers, so '1,50' gives NULL instead of a wrong value.  The tax
group of an item (ICMS00, ICMS20, PISAliq, PISNT, ...) varies by name; its first
child element is used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

NFE_NAMESPACE = "http://www.portalfiscal.inf.br/nfe"

# Quarantine reasons, in the order they are checked.
REASON_MALFORMED = "xml_malformado"
REASON_NO_INVOICE = "sem_infNFe"
REASON_NO_IDE = "sem_ide"
REASON_NO_EMIT = "sem_emit"
REASON_NO_DEST = "sem_dest"
REASON_NO_TOTALS = "sem_ICMSTot"
REASON_DET_WITHOUT_PROD = "det_sem_prod"
REASON_BAD_ITEM_NUMBER = "nItem_invalido"
REASON_NO_KEY = "sem_Id"
REASON_REPEATED_ITEM_NUMBER = "nItem_repetido"

HEADER_FIELDS = (
    ("numero_nf", "ide", "nNF"),
    ("serie", "ide", "serie"),
    ("data_emissao", "ide", "dhEmi"),
    ("natureza_operacao", "ide", "natOp"),
    ("tipo_nf", "ide", "tpNF"),
    ("ambiente", "ide", "tpAmb"),
    ("emit_cnpj", "emit", "CNPJ"),
    ("emit_nome", "emit", "xNome"),
    ("emit_ie", "emit", "IE"),
    ("dest_cnpj", "dest", "CNPJ"),
    ("dest_nome", "dest", "xNome"),
    ("dest_ie", "dest", "IE"),
)
ITEM_TEXT_FIELDS = (
    ("codigo_produto", "cProd"),
    ("descricao_produto", "xProd"),
    ("ncm", "NCM"),
    ("cfop", "CFOP"),
    ("unidade", "uCom"),
)
ITEM_NUMBER_FIELDS = (("quantidade", "qCom"), ("valor_unitario", "vUnCom"), ("valor_produto", "vProd"))
TAX_FIELDS = (
    ("icms_bc", "ICMS", "vBC"),
    ("icms_aliquota", "ICMS", "pICMS"),
    ("icms_valor_declarado", "ICMS", "vICMS"),
    ("pis_aliquota", "PIS", "pPIS"),
    ("pis_valor_declarado", "PIS", "vPIS"),
    ("cofins_aliquota", "COFINS", "pCOFINS"),
    ("cofins_valor_declarado", "COFINS", "vCOFINS"),
)
TOTAL_FIELDS = (
    ("vbc_total", "vBC"),
    ("icms_total", "vICMS"),
    ("pis_total", "vPIS"),
    ("cofins_total", "vCOFINS"),
    ("vprod_total", "vProd"),
    ("vnf_total", "vNF"),
)

ITEM_TYPE = T.StructType(
    [T.StructField("num_item", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name, _ in ITEM_TEXT_FIELDS]
    + [T.StructField(name, T.DoubleType()) for name, *_ in ITEM_NUMBER_FIELDS + TAX_FIELDS]
)
INVOICE_TYPE = T.StructType(
    [T.StructField(name, T.StringType()) for name, *_ in HEADER_FIELDS]
    + [T.StructField("itens", T.ArrayType(ITEM_TYPE))]
    + [T.StructField(name, T.DoubleType()) for name, _ in TOTAL_FIELDS]
)
VERDICT_TYPE = T.StructType(
    [
        T.StructField("motivo", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("chave_acesso", T.StringType()),
        T.StructField("qtd_itens", T.LongType()),
        T.StructField("inf", INVOICE_TYPE),
    ]
)

# ------------------------------------------------------------------ one file

_TAG = f"{{{NFE_NAMESPACE}}}"
_INTEGER = re.compile(r"[+-]?[0-9]+")
_DECLARED_ENCODING = re.compile(rb"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._\-]+)["']""")


class Document(NamedTuple):
    """What a file holds; ``header``, ``items`` and ``totals`` are filled for valid documents only."""

    reason: str | None
    valid: bool = False
    key: str | None = None
    header: tuple = (None,) * len(HEADER_FIELDS)
    items: list[tuple] | None = None
    totals: tuple = (None,) * len(TOTAL_FIELDS)


def parsed(content: bytes) -> ElementTree.Element | None:
    """The root element, or None if the bytes are not well-formed in their encoding."""
    try:
        return ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError):
        return None
    except ValueError:
        # The parser reads single-byte encodings, UTF-8 and UTF-16 itself; for others it needs text.
        declared = _DECLARED_ENCODING.match(content)
    try:
        return ElementTree.fromstring(content.decode(declared[1].decode())) if declared else None
    except (ElementTree.ParseError, LookupError, ValueError):
        return None


def _texts(element: ElementTree.Element | None) -> dict[str, str | None]:
    """Tag to stripped text of an element's children, the first of each tag; empty texts are None."""
    found = {}
    for child in element if element is not None else ():
        if child.tag not in found:
            found[child.tag] = (child.text or "").strip() or None
    return found


def number(text: str | None) -> float | None:
    """A plain or exponent number, 'NaN' and 'Infinity' included; None for any other text."""
    if text is None or "_" in text or not text.isascii():
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _first_variant(taxes: ElementTree.Element | None, group: str) -> ElementTree.Element | None:
    found = taxes.find(_TAG + group) if taxes is not None else None
    return found[0] if found is not None and len(found) else None


def _item(det: ElementTree.Element, num_item: int | None) -> tuple:
    product = _texts(det.find(_TAG + "prod"))
    taxes = det.find(_TAG + "imposto")
    variants = {group: _texts(_first_variant(taxes, group)) for group in ("ICMS", "PIS", "COFINS")}
    return (
        num_item,
        *(product.get(_TAG + leaf) for _, leaf in ITEM_TEXT_FIELDS),
        *(number(product.get(_TAG + leaf)) for _, leaf in ITEM_NUMBER_FIELDS),
        *(number(variants[group].get(_TAG + leaf)) for _, group, leaf in TAX_FIELDS),
    )


def read_document(content: bytes | None) -> Document:
    """Parse and judge one file."""
    root = parsed(content) if content else None
    if root is None:
        return Document(REASON_MALFORMED)
    invoice = next(root.iter(_TAG + "infNFe"), None)
    if invoice is None:
        return Document(REASON_NO_INVOICE)
    parts = {}
    for name, reason in (("ide", REASON_NO_IDE), ("emit", REASON_NO_EMIT), ("dest", REASON_NO_DEST)):
        part = invoice.find(_TAG + name)
        if part is None:
            return Document(reason)
        parts[name] = _texts(part)
    totals = invoice.find(f"{_TAG}total/{_TAG}ICMSTot")
    if totals is None:
        return Document(REASON_NO_TOTALS)
    dets = invoice.findall(_TAG + "det")
    if any(det.find(_TAG + "prod") is None for det in dets):
        return Document(REASON_DET_WITHOUT_PROD)
    written = [(det.get("nItem") or "").strip() for det in dets]
    if not all(_INTEGER.fullmatch(n) and -(2**31) <= int(n) < 2**31 for n in written if n):
        return Document(REASON_BAD_ITEM_NUMBER)
    numbers = [int(n) if n else None for n in written]
    identifier = invoice.get("Id")
    if not identifier:
        reason = REASON_NO_KEY
    else:
        reason = REASON_REPEATED_ITEM_NUMBER if len(set(numbers)) < len(numbers) else None
    declared = _texts(totals)
    return Document(
        reason, True, identifier.replace("NFe", "") if identifier else None,
        tuple(parts[group].get(_TAG + leaf) for _, group, leaf in HEADER_FIELDS),
        [_item(det, n) for det, n in zip(dets, numbers)],
        tuple(number(declared.get(_TAG + leaf)) for _, leaf in TOTAL_FIELDS),
    )


# ------------------------------------------------------------------ all files

#: Bytes of XML whose parsed invoices a task holds at a time, one more file at most.
BYTES_AT_ONCE = 1 << 20


def in_small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same files in batches of about ``BYTES_AT_ONCE``.

    Spark hands over thousands of files at a time.  Parsed, they take many times
    their bytes, so a task that held them all would need more memory the more
    files it gets.
    """
    for batch in batches:
        start = held = 0
        for end, size in enumerate(pc.binary_length(batch.column("content")).to_pylist(), 1):
            held += size or 0
            if held >= BYTES_AT_ONCE or end == len(batch):
                yield batch.slice(start, end - start)
                start, held = end, 0


def _columns(fields: list[pa.Field], rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(values, type=field.type) for values, field in zip(zip(*rows) if rows else [()] * len(fields), fields)]


def _invoices(kind: pa.StructType, documents: list[Document]) -> pa.StructArray:
    """The nested invoices of a batch, built column by column; NULL where a document isn't valid."""
    items = [d.items or [] for d in documents]
    place = kind.get_field_index("itens")
    item = kind.field(place).type.value_type
    rows = pa.StructArray.from_arrays(_columns(list(item), list(chain.from_iterable(items))), fields=list(item))
    offsets = pa.array(accumulate(map(len, items), initial=0), pa.int32())
    arrays = _columns([f for f in kind if f.name != "itens"], [(*d.header, *d.totals) for d in documents])
    arrays.insert(place, pa.ListArray.from_arrays(offsets, rows).cast(kind.field(place).type))
    return pa.StructArray.from_arrays(arrays, fields=list(kind), mask=pa.array([not d.valid for d in documents], pa.bool_()))


def _reader(kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that replaces ``content`` by what the files hold and keeps the columns ``kept``."""
    schema = to_arrow_schema(VERDICT_TYPE)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            documents = [read_document(content.as_py()) for content in batch.column("content")]
            flat = {
                "motivo": [d.reason for d in documents],
                "is_valid": [d.valid for d in documents],
                "chave_acesso": [d.key for d in documents],
                "qtd_itens": [len(d.items or []) for d in documents],
            }
            read = [pa.array(values, type=schema.field(name).type) for name, values in flat.items()]
            invoices = _invoices(schema.field("inf").type, documents)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *read, invoices], names=[*kept, *schema.names])

    return over


def spread_for_parsing(files: DataFrame) -> DataFrame:
    """Spread the files over every core when they arrive in fewer partitions.

    Parsing costs far more than moving a file's bytes, so a landing table
    stored as a few large Parquet files is redistributed round robin first.  A
    folder read file by file already arrives in many partitions and is left as
    it is.  Call it on the file listing itself, before any join: finding the
    partition count of a joined plan would run the join.  Jobs that only need
    names and paths still read no bytes, since Catalyst prunes ``content``
    below the repartition.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        return files.repartition(parallelism)
    return files


def assessed_documents(files: DataFrame) -> DataFrame:
    """Every file with its parsed invoice ``inf``, key, item count, status and reason.

    Keeps the columns of ``files`` except ``content``.  ``inf`` is NULL unless
    ``is_valid``, which holds for an invoice that can be read, even if its key is
    missing or its item numbers repeat.
    """
    kept = [f for f in files.schema.fields if f.name != "content"]
    read = files.mapInArrow(_reader([f.name for f in kept]), T.StructType(kept + VERDICT_TYPE.fields))
    return read.withColumn("status", F.when(F.col("motivo").isNull(), F.lit("sucesso")).otherwise(F.lit("erro")))


def invoice_headers(docs: DataFrame, *also: str) -> DataFrame:
    """One header row per document: key, numbering, dates, parties, source file and the columns ``also``."""
    return docs.select("chave_acesso", *(f"inf.{name}" for name, *_ in HEADER_FIELDS), F.col("arquivo").alias("arquivo_origem"), *also)


def invoice_items(docs: DataFrame) -> DataFrame:
    """One row per item of each document, carrying the file name and the invoice key."""
    return docs.select("arquivo", "chave_acesso", F.inline("inf.itens"))


def invoice_totals(docs: DataFrame) -> DataFrame:
    """The six declared totals of each document, as declared."""
    return docs.select("arquivo", "chave_acesso", *(f"inf.{name}" for name, _ in TOTAL_FIELDS))
