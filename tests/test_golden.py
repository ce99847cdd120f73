"""The worked allocation example: every edge case of the allocation in one workbook."""

import pytest
from pyspark.sql import functions as F

from builders import golden_remaps, golden_rows, lookup
from sellthrough.operators.reconcile import reconcile_purchases
from sellthrough.operators.standardize import standardize_sheets
from sellthrough.plans import load as load_plan
from sellthrough.schema import FACT_COLUMNS


@pytest.fixture(scope="module")
def golden(spark):
    rows = golden_rows(spark)
    return rows, load_plan.plan_load(rows, lookup(spark), golden_remaps(spark))


def test_allocated_rows(golden):
    _, load = golden
    got = sorted(
        (r["COD_CLIENTE"], r["NOM_CLIENTE"], r["TIPOLOGIA"], r["VENTA_NETA_COP"], r["VENTA_NETA_KG"], r["CANAL"])
        for r in load.tagged.where(F.col("ROW_FAMILY") == "allocated").collect()
    )
    assert got == sorted([
        ("100", "UNO SAS", "Tienda", 150.0, 3.0, "Tradicional"),
        ("100", "UNO SAS", "Panaderia", 50.0, 9.0, "Tradicional"),
        ("200", "DOS SAS", "Tienda", 0.0, 10.0, "Tradicional"),
        ("300", "TRES SAS", "Tienda", 30.0, 3.0, "Tradicional"),
        ("300", "OTRO SAS", "Tienda", 20.0, 1.0, "Tradicional"),
        ("400", "CUATRO SAS", "Tienda", 150.0, 0.0, "Tradicional"),
        ("400", "CUATRO SAS", "Kiosco", -50.0, 8.0, None),
    ])


def test_discount_rows(golden):
    _, load = golden
    got = sorted(
        (r["NOM_CLIENTE"], r["DCTOS_ACT"], r["TIPOLOGIA"], r["CANAL"], r["SUB_CANAL_DCTOS"])
        for r in load.tagged.where(F.col("ROW_FAMILY") == "discount").collect()
    )
    assert got == sorted([
        (n, d, "Agente Comercial", "Indirecto", "Agente Comercial")
        for n, d in [("UNO SAS", 10.0), ("DOS SAS", 5.0), ("TRES SAS", 3.0), ("OTRO SAS", 1.0),
                     ("CUATRO SAS", 0.0), ("CINCO SAS", 2.0)]
    ])


def test_fact_rows(golden):
    _, load = golden
    fact = load.fact.collect()
    assert len(fact) == 23
    families = {r["ROW_FAMILY"]: r["count"] for r in load.tagged.groupBy("ROW_FAMILY").count().collect()}
    assert families == {"direct": 3, "street": 7, "allocated": 7, "discount": 6}
    direct = {(r["TIPO_VENTA"], r["SUB_CANAL_DCTOS"]) for r in fact if r["TIPO_VENTA"] == "Compañia"}
    assert direct == {("Compañia", "Hiper"), ("Compañia", "Tiendas")}
    assert all(r["DCTOS_ACT"] == 0 for r in fact if r["TIPO_VENTA"] == "Calle")


def test_allocation_never_crosses_workbooks(spark):
    from builders import sheet_row, sheet_rows
    rows = sheet_rows(spark, [
        sheet_row("a.xlsx", "AC - Compras", VENTA_NETA_COP=10.0),
        sheet_row("b.xlsx", "AC - Calle", VENTA_NETA_COP=5.0),
        sheet_row("a.xlsx", "AC - Calle", COD_CLIENTE="other", VENTA_NETA_COP=5.0),
        sheet_row("b.xlsx", "AC - Compras", COD_CLIENTE="other", VENTA_NETA_COP=10.0),
    ])
    load = load_plan.plan_load(rows, lookup(spark), golden_remaps(spark))
    assert load.tagged.where(F.col("ROW_FAMILY") == "allocated").count() == 0


def test_left_out_workbook_is_reported(spark):
    from builders import sheet_row, sheet_rows
    rows = sheet_rows(spark, [
        sheet_row("ok.xlsx", "AC - Compras", VENTA_NETA_COP=10.0),
        sheet_row("ok.xlsx", "AC - Calle", VENTA_NETA_COP=5.0),
        sheet_row("half.xlsx", "AC - Compras", VENTA_NETA_COP=10.0),
        sheet_row("half.xlsx", "GC", VENTA_NETA_COP=10.0),
        sheet_row("ok.xlsx", "Resumen", VENTA_NETA_COP=99.0),
    ])
    load = load_plan.plan_load(rows, lookup(spark), golden_remaps(spark))
    assert [tuple(r) for r in load.left_out.collect()] == [("half.xlsx", "AC - Calle")]
    assert {r["SOURCE_ID"] for r in load.fact.collect()} == {"ok.xlsx"}
    assert load.fact.count() == 3  # street, allocated and discount rows; the summary sheet is ignored


def test_missing_keys_join_on_token(spark):
    from builders import sheet_row, sheet_rows
    rows = sheet_rows(spark, [
        sheet_row("a.xlsx", "AC - Compras", MARCA=None, VENTA_NETA_COP=10.0),
        sheet_row("a.xlsx", "AC - Calle", MARCA=None, VENTA_NETA_COP=5.0),
    ])
    standard = standardize_sheets(rows, golden_remaps(spark))
    load = load_plan.plan_load(rows, lookup(spark), golden_remaps(spark))
    allocated = load.tagged.where(F.col("ROW_FAMILY") == "allocated").collect()
    assert [(r["MARCA"], r["VENTA_NETA_COP"]) for r in allocated] == [("nan", 10.0)]
    assert standard.where(F.col("MARCA") == "nan").count() == 2


def test_duplicate_lookup_typologies_multiply_rows(spark):
    rows = golden_rows(spark)
    dup = lookup(spark, [("Panadería", "Tradicional", "A"), ("Panaderia", "Tradicional", "B"),
                         ("Tienda", "Tradicional", "Tiendas")])
    load = load_plan.plan_load(rows, dup, golden_remaps(spark))
    panaderia = load.fact.where((F.col("TIPOLOGIA") == "Panaderia")).count()
    assert panaderia == 4  # one street row and one allocated row, each doubled


def test_fact_columns(golden):
    _, load = golden
    assert tuple(load.fact.columns) == FACT_COLUMNS


def test_summing_several_groups_conserves_purchases(spark):
    rows = golden_rows(spark)
    load = load_plan.plan_load(rows, lookup(spark), golden_remaps(spark), several_groups="sum")
    allocated = {(r["COD_CLIENTE"], r["NOM_CLIENTE"], r["TIPOLOGIA"]): r["VENTA_NETA_COP"]
                 for r in load.tagged.where(F.col("ROW_FAMILY") == "allocated").collect()}
    assert allocated[("300", "TRES SAS", "Tienda")] == 60.0
    assert allocated[("300", "OTRO SAS", "Tienda")] == 40.0
    assert allocated[("100", "UNO SAS", "Tienda")] == 150.0  # k = 1: unchanged
    with pytest.raises(ValueError):
        load_plan.plan_load(rows, lookup(spark), golden_remaps(spark), several_groups="max")
