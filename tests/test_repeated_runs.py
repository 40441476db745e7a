"""Runs that are repeated or cut short leave the same stores, log and marts as one whole run."""

from __future__ import annotations

import os

import pytest

from nfaudit.plans import stores
from tests import invoices

KEY = "3524" + "2" * 40


@pytest.fixture()
def arrived(spark):
    return invoices.landing_rows(spark, [("a.xml", invoices.invoice(KEY, 2)), ("bad.xml", invoices.MALFORMED)])


@pytest.mark.parametrize("folder, inside", [
    ("/landing/nfe", True), ("/landing/nfe/", True), ("file:///landing/nfe", True), ("hdfs://host:8020/landing/nfe", True),
    ("hdfs://other/landing/nfe", False), ("/landing", False),
])
def test_folders_with_and_without_scheme(spark, folder, inside):
    from nfaudit.sources import landing

    path = spark.createDataFrame([("hdfs://host:8020/landing/nfe/a.xml",)], "path string")
    assert (path.where(landing.in_folder(path.path, folder)).count() == 1) == inside
