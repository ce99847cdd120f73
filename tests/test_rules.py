"""Identity rules: one hop per column, exact copies harmless, conflicts refused."""

import pytest
from pyspark.sql import functions as F

from builders import remaps, sheet_row, sheet_rows
from sellthrough.operators.standardize import remap_customers, standardize_sheets


def _purchases(spark):
    return sheet_rows(spark, [
        sheet_row("a.xlsx", "AC - Compras", COD_CLIENTE="1", NOM_CLIENTE="Uno S.A.S.", NIF="9-1"),
        sheet_row("a.xlsx", "AC - Compras", COD_CLIENTE="2", NOM_CLIENTE="Dos", NIF="92"),
        sheet_row("a.xlsx", "AC - Calle", COD_CLIENTE="1"),
    ])


def test_one_hop_and_null_target(spark):
    rules = remaps(spark, [("COD_CLIENTE", "1", "2"), ("COD_CLIENTE", "2", "3"),
                           ("NOM_CLIENTE", "Uno SAS", None), ("NIF", "91", "10")])
    got = sorted(tuple(r) for r in remap_customers(_purchases(spark), rules).collect())
    assert got == [("a.xlsx", "2", "Uno SAS", "10", True), ("a.xlsx", "3", "Dos", "92", True)]


def test_street_rows_keep_their_code(spark):
    rules = remaps(spark, [("COD_CLIENTE", "1", "2")])
    std = standardize_sheets(_purchases(spark), rules)
    street = std.where(F.col("SHEET") == "AC - Calle").collect()
    assert [r["COD_CLIENTE"] for r in street] == ["1"]
    assert street[0]["TIPO_VENTA"] == "Calle"
    purchases = std.where(F.col("SHEET") == "AC - Compras").collect()
    assert {r["TIPOLOGIA"] for r in purchases} == {None}


def test_copied_rules_do_not_multiply_rows(spark):
    rules = remaps(spark, [("COD_CLIENTE", "1", "7"), ("COD_CLIENTE", "1", "7")])
    assert standardize_sheets(_purchases(spark), rules).count() == 3


def test_conflicting_rules_are_refused(spark):
    rules = remaps(spark, [("COD_CLIENTE", "1", "7"), ("COD_CLIENTE", "1", "8")])
    with pytest.raises(ValueError):
        standardize_sheets(_purchases(spark), rules)
