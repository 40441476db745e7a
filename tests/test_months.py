"""Loads that touch few months leave the same tables as a full rebuild, however long the file log is.

All invoices here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nfaudit.functions.money import exact_sum
from nfaudit.operators import marts
from nfaudit.plans import stores
from nfaudit.sources import tables
from tests import invoices
from tests.conftest import rows_of

STAMPS = ("processado_em", "atualizado_em")


def key(month: str, n: int) -> str:
    return f"35{month}" + str(n) * 38


def modified(folder):
    return {(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("values, total", [
    ([0.1, 0.2, 1e18], 1e18), ([0.1, 0.2, None], 0.3), ([1e19, 5.0], 1e19), ([None], None), ([float("inf"), 1.0], float("inf")),
])
def test_sums_with_huge_amounts(spark, values, total):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.repartition(3).agg(exact_sum("v")).first()[0] == total


def test_a_single_nan_makes_every_share_nan(spark):
    rows = [("5102", 10.0, "A"), ("6102", float("nan"), "B"), ("1102", None, "C")]
    items = spark.createDataFrame(rows, "cfop string, valor_produto double, chave_acesso string").withColumns({
        "cfop_categoria": F.lit("x"), "cfop_descricao": F.lit("x"), "flag_nota_homologacao": F.lit(False), "flag_item_inconsistente": F.lit(False),
        "icms_valor_declarado": F.lit(1.0), "icms_aliquota": F.lit(1.0),
    })
    shares = {r.cfop: str(r.pct_volume_total) for r in marts.cfop_profile(items).collect()}
    assert shares == {"5102": "nan", "6102": "nan", "1102": "None"}
