"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nfaudit-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("nfaudit-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def duckdb_rows(tables_dir: str, sql: str, columns, table_names=None):
    import duckdb

    con = duckdb.connect()
    names = table_names or (
        "nfe_xml", "nfe_cabecalho", "nfe_itens", "nfe_totais", "arquivos_processados",
    )
    for name in names:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    con.execute("SET TimeZone = 'UTC'")
    result = con.sql(sql)
    got_cols = result.columns
    data = result.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return sorted(
        (tuple(_norm(r[i]) for i in idx) for r in data),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same_as_sql(df, tables_dir, sql, drop=()):
    cols = [c for c in df.columns if c not in drop]
    mine = rows_of(df, drop)
    theirs = duckdb_rows(tables_dir, sql, cols)
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    for a, b in zip(mine, theirs):
        assert a == b, (a, b)
