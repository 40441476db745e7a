"""A hand-worked example: four invoices, six items, every rule exercised once.

Made-up parties and keys; the expected figures are worked out by hand from
the audit rules.
"""

from __future__ import annotations

import datetime as dt

from nfaudit.sources import tables

LOADED = dt.datetime(2024, 3, 1, 12, 0, 0)


def headers(spark):
    rows = [
        ("A", "1", "1", "2024-01-15T10:00:00-03:00", "VENDA", "1", "1", "E1", "Emitente Um", "1", "R1", "Dest", "9", "a.xml", LOADED),
        ("B", "2", "1", "2024-01-31T22:30:00-03:00", "VENDA", "1", "1", "E2", "Emitente Dois", "2", "R1", "Dest", "9", "b.xml", LOADED),
        ("C", "3", "1", "2024-02-10T09:00:00-03:00", "VENDA", "1", "1", "E1", "Emitente Um", "1", "R1", "Dest", "9", "c.xml", LOADED),
        ("D", "4", "1", "2024-02-11T09:00:00-03:00", "VENDA", "1", "2", "E2", "Emitente Dois", "2", "R1", "Dest", "9", "d.xml", LOADED),
    ]
    return spark.createDataFrame(rows, tables.HEADER_SCHEMA)


def items(spark):
    def item(i, key, n, cfop, ncm, value, rates, declared):
        return (i, key, n, f"P{i}", "produto", ncm, cfop, "UN", 1.0, value, value, value,
                rates[0], declared[0], rates[1], declared[1], rates[2], declared[2], LOADED)

    rows = [
        item(1, "A", 1, "6102", "84713012", 1000.0, (12.0, 0.65, 3.0), (120.02, 6.50, 30.0)),
        item(2, "A", 2, "6101", "48025510", 200.0, (12.0, 0.65, 3.0), (36.0, 1.30, 6.0)),
        item(3, "B", 1, "6102", "94013000", 2000.0, (18.0, 1.65, 7.6), (360.0, 12.0, 152.0)),
        item(4, "B", 2, "5405", "22030000", 500.0, (18.0, 1.65, 7.6), (130.0, 8.25, 38.0)),
        item(5, "C", 1, "6102", "85171300", 100.0, (None, 0.65, 3.0), (None, 1.65, 3.0)),
        item(6, "D", 1, "6102", "84713012", 100.0, (12.0, 0.65, 3.0), (112.0, 0.65, 3.0)),
    ]
    return spark.createDataFrame(rows, tables.ITEM_SCHEMA)
