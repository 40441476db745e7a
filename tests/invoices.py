"""Small invoice documents for load tests.

Made-up keys, parties and amounts; they only need the shape of an NF-e.
"""

from __future__ import annotations

import datetime as dt

NS = "http://www.portalfiscal.inf.br/nfe"
FOLDER = "/landing/nfe"


def invoice(
    key: str, items: int, issuer: str = "11111111000191", name: str = "Emitente", day: int = 10, month: int = 1
) -> bytes:
    dets = "".join(
        f'<det nItem="{i}"><prod><cProd>P{i}</cProd><xProd>Item {i}</xProd><NCM>84713012</NCM>'
        f"<CFOP>5102</CFOP><uCom>UN</uCom><qCom>1</qCom><vUnCom>100.00</vUnCom><vProd>100.00</vProd></prod>"
        f"<imposto><ICMS><ICMS00><vBC>100.00</vBC><pICMS>18</pICMS><vICMS>18.00</vICMS></ICMS00></ICMS>"
        f"<PIS><PISAliq><pPIS>1.65</pPIS><vPIS>1.65</vPIS></PISAliq></PIS>"
        f"<COFINS><COFINSAliq><pCOFINS>7.6</pCOFINS><vCOFINS>7.60</vCOFINS></COFINSAliq></COFINS></imposto></det>"
        for i in range(1, items + 1)
    )
    return (
        f'<?xml version="1.0" encoding="UTF-8"?><nfeProc xmlns="{NS}"><NFe><infNFe Id="NFe{key}">'
        f"<ide><nNF>1</nNF><serie>1</serie><dhEmi>2024-{month:02d}-{day:02d}T10:00:00-03:00</dhEmi><natOp>VENDA</natOp>"
        f"<tpNF>1</tpNF><tpAmb>1</tpAmb></ide><emit><CNPJ>{issuer}</CNPJ><xNome>{name}</xNome><IE>1</IE></emit>"
        f"<dest><CNPJ>22222222000191</CNPJ><xNome>Destinatario</xNome><IE>2</IE></dest>{dets}"
        f"<total><ICMSTot><vBC>0</vBC><vICMS>0</vICMS><vPIS>0</vPIS><vCOFINS>0</vCOFINS>"
        f"<vProd>{items * 100}.00</vProd><vNF>0</vNF></ICMSTot></total></infNFe></NFe></nfeProc>"
    ).encode("utf-8")


MALFORMED = b'<?xml version="1.0"?><nfeProc xmlns="' + NS.encode() + b'"><NFe><infNFe Id="NFe9"><ide>'


def landing_rows(spark, files: list[tuple[str, bytes]], minute: int = 0):
    from nfaudit.sources import tables

    base = dt.datetime(2024, 2, 1, 8, 0, 0)
    rows = [
        (f"{FOLDER}/{name}", base + dt.timedelta(minutes=minute + i), len(content), bytearray(content))
        for i, (name, content) in enumerate(files)
    ]
    return spark.createDataFrame(rows, tables.LANDING_SCHEMA)
