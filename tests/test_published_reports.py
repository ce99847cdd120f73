"""Reports on hand-built fact rows, with results worked out by hand."""

from datetime import datetime

from sellthrough.operators import reports
from sellthrough.schema import FACT_COLUMNS, FACT_SCHEMA


def _fact(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def _row(book, sale, budget, sold, **more):
    return {"SOURCE_ID": book, "TIPO_VENTA": sale, "CANAL": "Moderno", "MES": "ENE", "PPTO_NETO_COP": budget,
            "VENTA_NETA_COP": sold, "PPTO_NETO_KG": 1.0, "VENTA_NETA_KG": 2.0, **more}


def test_budget_takes_the_latest_workbook_of_each_period(spark):
    fact = _fact(spark, [
        _row("old.xlsx", "Compra", 10.0, 99.0),
        _row("new.xlsx", "Compra", 10.0, 5.0), _row("new.xlsx", "Compañia", 10.0, 5.0), _row("new.xlsx", "Calle", 10.0, 77.0),
        _row("feb.xlsx", "Compra", 0.0, 8.0, CANAL=None), _row("unlisted.xlsx", "Compra", 1.0, 1.0),
    ])
    files = spark.createDataFrame([
        ("old.xlsx", "2024-01", datetime(2024, 2, 1)), ("new.xlsx", "2024-01", datetime(2024, 2, 2)),
        ("feb.xlsx", "2024-02", datetime(2024, 3, 1)), ("late.xlsx", "2024-03", datetime(2024, 4, 1)),
        ("unlisted.xlsx", None, datetime(2024, 4, 1)),
    ], "source_id string, period string, received_at timestamp")
    assert sorted(tuple(r) for r in reports.budget_vs_sales(fact, files).collect()) == [
        ("2024-01", "Moderno", "ENE", 20.0, 10.0, 2.0, 4.0, 0.5, False),
        ("2024-02", None, "ENE", 0.0, 8.0, 1.0, 2.0, None, True),
    ]


def test_extract_sums_over_customers(spark):
    fact = _fact(spark, [
        _row("a.xlsx", "Compra", 1.0, 2.0, COD_CLIENTE="1"), _row("a.xlsx", "Compra", None, 3.0, COD_CLIENTE="2"),
        _row("a.xlsx", "Compra", 1.0, 4.0, FORMATO="nan"), _row("a.xlsx", "Compra", float("nan"), 0.0, MES="FEB"),
    ])
    found = reports.without_customers(fact)
    assert found.columns == [c for c in FACT_COLUMNS if c not in ("NIF", "COD_CLIENTE", "NOM_CLIENTE")]
    assert sorted((r["MES"], str(r["FORMATO"]), r["PPTO_NETO_COP"], r["VENTA_NETA_COP"], r["DCTOS_ACT"]) for r in found.collect()) == [
        ("ENE", "None", 1.0, 5.0, 0.0), ("ENE", "nan", 1.0, 4.0, 0.0), ("FEB", "None", 0.0, 0.0, 0.0)]
