"""A slow, independent reading of NF-e files with the standard library, for tests only.

It follows the loading rules one file at a time, so the Spark shredder can
be compared with it row by row.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET

NS = "http://www.portalfiscal.inf.br/nfe"
Q = "{" + NS + "}"
_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _text(el, path):
    if el is None:
        return None
    found = el.find(path)
    if found is None or found.text is None:
        return None
    t = found.text.strip()
    return t or None


def _num(el, path):
    t = _text(el, path)
    if t is None:
        return None
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    return float(t) if _NUMBER.match(t) else None


def read(content: bytes):
    """(status, chave, header, items, totals) of one file."""
    if not content:
        return ("erro", None, None, None, None)
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return ("erro", None, None, None, None)
    inf = root.find(f".//{Q}infNFe")
    if inf is None:
        return ("erro", None, None, None, None)
    ide, emit, dest = inf.find(f"{Q}ide"), inf.find(f"{Q}emit"), inf.find(f"{Q}dest")
    tot = inf.find(f".//{Q}total/{Q}ICMSTot")
    dets = inf.findall(f"{Q}det")
    if ide is None or emit is None or dest is None or tot is None:
        return ("erro", None, None, None, None)
    numbers = []
    for d in dets:
        if d.find(f"{Q}prod") is None:
            return ("erro", None, None, None, None)
        n = d.get("nItem")
        n = n.strip() if n is not None else None
        if n:
            if not re.match(r"^[+-]?\d+$", n) or not -(2**31) <= int(n) < 2**31:
                return ("erro", None, None, None, None)
            numbers.append(int(n))
        else:
            numbers.append(None)
    ident = inf.get("Id") or ""
    if not ident:
        return ("erro", None, None, None, None)
    present = [n for n in numbers if n is not None]
    if len(numbers) - len(present) > 1 or len(set(present)) < len(present):
        return ("erro", None, None, None, None)
    chave = ident.replace("NFe", "")
    header = (
        chave,
        _text(ide, f"{Q}nNF"), _text(ide, f"{Q}serie"), _text(ide, f"{Q}dhEmi"),
        _text(ide, f"{Q}natOp"), _text(ide, f"{Q}tpNF"), _text(ide, f"{Q}tpAmb"),
        _text(emit, f"{Q}CNPJ"), _text(emit, f"{Q}xNome"), _text(emit, f"{Q}IE"),
        _text(dest, f"{Q}CNPJ"), _text(dest, f"{Q}xNome"), _text(dest, f"{Q}IE"),
    )
    items = []
    for d, n in zip(dets, numbers):
        prod = d.find(f"{Q}prod")
        imp = d.find(f"{Q}imposto")

        def variant(group):
            if imp is None:
                return None
            g = imp.find(f".//{Q}{group}")
            if g is None:
                return None
            kids = list(g)
            return kids[0] if kids else None

        icms, pis, cofins = variant("ICMS"), variant("PIS"), variant("COFINS")
        items.append((
            chave, n,
            _text(prod, f"{Q}cProd"), _text(prod, f"{Q}xProd"), _text(prod, f"{Q}NCM"),
            _text(prod, f"{Q}CFOP"), _text(prod, f"{Q}uCom"),
            _num(prod, f"{Q}qCom"), _num(prod, f"{Q}vUnCom"), _num(prod, f"{Q}vProd"),
            _num(icms, f"{Q}vBC"), _num(icms, f"{Q}pICMS"), _num(icms, f"{Q}vICMS"),
            _num(pis, f"{Q}pPIS"), _num(pis, f"{Q}vPIS"),
            _num(cofins, f"{Q}pCOFINS"), _num(cofins, f"{Q}vCOFINS"),
        ))
    totals = (
        chave,
        _num(tot, f"{Q}vBC"), _num(tot, f"{Q}vICMS"), _num(tot, f"{Q}vPIS"),
        _num(tot, f"{Q}vCOFINS"), _num(tot, f"{Q}vProd"), _num(tot, f"{Q}vNF"),
    )
    return ("sucesso", chave, header, items, totals)


def is_valid(content: bytes):
    """(kept, chave, det count) under the looser rule for valid documents.

    Kept: well-formed, an infNFe in the NF-e namespace with ide, emit, dest and
    total/ICMSTot, every det with prod, every nItem present an integer.  The
    key may be missing and item numbers may repeat.
    """
    if not content:
        return (False, None, None)
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return (False, None, None)
    inf = root.find(f".//{Q}infNFe")
    if inf is None:
        return (False, None, None)
    if any(inf.find(f"{Q}{tag}") is None for tag in ("ide", "emit", "dest")):
        return (False, None, None)
    if inf.find(f".//{Q}total/{Q}ICMSTot") is None:
        return (False, None, None)
    dets = inf.findall(f"{Q}det")
    for d in dets:
        if d.find(f"{Q}prod") is None:
            return (False, None, None)
        n = (d.get("nItem") or "").strip()
        if n and (not re.match(r"^[+-]?\d+$", n) or not -(2**31) <= int(n) < 2**31):
            return (False, None, None)
    ident = inf.get("Id") or ""
    return (True, ident.replace("NFe", "") if ident else None, len(dets))
