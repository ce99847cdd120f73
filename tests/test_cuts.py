"""One workbook for each period, whatever the order of arrival; prior-year sales against last year's workbook."""

import datetime
import itertools

import pytest

from builders import golden_rows, remaps, sheet_row, sheet_rows
from sellthrough.operators.budget import proportional_budget
from sellthrough.operators.reconcile import prior_year_sales
from sellthrough.operators.revisions import revised_amounts
from sellthrough.plans import cuts

# Made up for the test: two deliveries of January, one of February, one file without a period.
FILES = [("jan-1.xlsx", "2025-01", 10), ("jan-2.xlsx", "2025-01", 20), ("feb.xlsx", "2025-02", 15), ("notes.xlsx", None, 5),
         ("half.xlsx", "2025-01", 30)]


def _files(spark):
    day = datetime.datetime(2025, 3, 1)
    return spark.createDataFrame([(n, p, day + datetime.timedelta(days=d)) for n, p, d in FILES],
                                 "source_id string, period string, received_at timestamp")


def _rows(spark, names):
    rows = None
    for name in names:
        book = golden_rows(spark, name)
        if name == "half.xlsx":
            book = book.where("SHEET <> 'AC - Calle'")
        rows = book if rows is None else rows.unionByName(book)
    return rows


def test_prior_year_sales(spark):
    rows = sheet_rows(spark, [
        sheet_row("old", "GC", MES="ENE", VENTA_NETA_COP=100.0, VENTA_NETA_KG=2.5),
        sheet_row("old", "GC", MES="FEB", VENTA_NETA_COP=7.0),
        sheet_row("old", "Resumen", MES="ENE", VENTA_NETA_COP=1000.0),
        sheet_row("new", "GC", MES="ENE", VENTA_NETA_ANT_COP=90.0, VENTA_NETA_COP=1.0),
        sheet_row("new", "GC", MES="ENE.", VENTA_NETA_ANT_COP=5.0),
        sheet_row("new", "Digital", MES=None, VENTA_NETA_ANT_KG=float("nan")),
    ])
    current = spark.createDataFrame([("2024-02", "old"), ("2025-02", "new")], "period string, successor string")
    found = {tuple(r) for r in prior_year_sales(rows, current).collect()}
    assert found == {
        ("2024-02", "GC", "ENE", 0.0, 0.0, None, None), ("2024-02", "GC", "FEB", 0.0, 0.0, None, None),
        ("2025-02", "GC", "ENE", 95.0, 0.0, 100.0, 2.5), ("2025-02", "GC", "FEB", 0.0, 0.0, 7.0, 0.0),
        ("2025-02", "Digital", "nan", 0.0, 0.0, 0.0, 0.0),
    }


def test_revised_amounts(spark):
    jan, feb, mar = {"MES": "ENE"}, {"MES": "FEB"}, {"MES": "MAR"}
    rows = sheet_rows(spark, [
        sheet_row("b1", "GC", VENTA_NETA_COP=100.0, PPTO_NETO_COP=10.0, **jan), sheet_row("b1", "GC", COD_CLIENTE="gone", VENTA_NETA_COP=5.0, **jan),
        sheet_row("b1", "AC - Compras", COD_CLIENTE="old", VENTA_NETA_COP=8.0, **jan), sheet_row("b1", "GC", VENTA_NETA_COP=3.0, MES=None),
        # The same sums in two lines, a line under the new code and a month that had not come: no revisions.
        sheet_row("b3", "GC", VENTA_NETA_COP=60.4, PPTO_NETO_COP=10.0, **jan), sheet_row("b3", "GC", VENTA_NETA_COP=40.0, **jan),
        sheet_row("b3", "AC - Compras", COD_CLIENTE="new", VENTA_NETA_COP=8.0, **jan), sheet_row("b3", "GC", VENTA_NETA_COP=50.0, **feb),
        sheet_row("b3", "GC", VENTA_NETA_COP=4.0, MES=None),
        sheet_row("b4", "GC", VENTA_NETA_COP=100.0, PPTO_NETO_COP=11.0, **jan), sheet_row("b4", "GC", VENTA_NETA_COP=50.0, **feb),
        sheet_row("b4", "AC - Compras", COD_CLIENTE="new", VENTA_NETA_COP=8.0, **jan), sheet_row("b4", "GC", VENTA_NETA_COP=4.0, MES=None),
        sheet_row("b4", "GC", VENTA_NETA_COP=1.0, **mar), sheet_row("next", "GC", VENTA_NETA_COP=1.0, **jan),
    ])
    current = spark.createDataFrame([("2025-01", "b1"), ("2025-03", "b3"), ("2025-04", "b4"), ("2026-01", "next")], "period string, successor string")
    months = spark.createDataFrame([("ENE", 1), ("FEB", 2), ("MAR", 3)], "code string, month_no int")
    found = {(r["period"], r["earlier_period"], r["COD_CLIENTE"], r["MES"], *tuple(r)[6:])
             for r in revised_amounts(rows, remaps(spark, [("COD_CLIENTE", "old", "new")]), current, months).collect()}
    assert found == {
        ("2025-03", "2025-01", "gone", "ENE", 5.0, 0.0, 0.0, 0.0), ("2025-03", "2025-01", "100", "nan", 3.0, 4.0, 0.0, 0.0),
        ("2025-04", "2025-03", "100", "ENE", 100.4, 100.0, 10.0, 11.0), ("2025-04", "2025-03", "100", "MAR", 0.0, 1.0, 0.0, 0.0)}


def test_budget_follows_sales_in_whole_pesos(spark, monkeypatch):
    monkeypatch.setattr("sellthrough.operators.budget.PART_ROWS", 7)
    rows = [("p", "thirds", str(k), "m", "ENE", 100.0 if k == 0 else 0.0, 1.0) for k in range(3)]
    rows += [("p", None, str(k), "m", "ENE", 3.3, s) for k, s in enumerate([5.0, -2.0, 0.0, 4.0])]
    rows += [("p", "even", "a", "m", "ENE", 9.0, 1.5), ("p", "even", "b", "m", "ENE", 0.0, -1.5)]
    rows += [("q", "equal", str(k), None, "ENE", 0.5, 2.0) for k in range(101)]
    rows += [("q", "huge", str(k), "m", "ENE", 3e20, k + 1.0) for k in range(3)]
    columns = "period string, CANAL string, COD_CLIENTE string, MARCA string, MES string, PPTO_NETO_COP double, VENTA_NETA_COP double"
    found = {}
    for r in proportional_budget(spark.createDataFrame(rows, columns)).collect():
        found.setdefault(r["CANAL"], {})[r["COD_CLIENTE"]] = int(r["budget_cop"])
    assert sorted(found["thirds"].values()) == [33, 33, 34]
    # 13 pesos over sales of 7: 9.29, -3.71, 0 and 7.43.
    assert found[None] == {"0": 9, "1": -4, "2": 0, "3": 8}
    assert found["even"] == {"a": 0, "b": 0}
    assert len(found["equal"]) == 101 and sum(found["equal"].values()) == 51 and set(found["equal"].values()) == {0, 1}
    assert found["huge"] == {str(k): pytest.approx((k + 1) * 1.5e20) for k in range(3)} and sum(found["huge"].values()) == 9 * 10**20


def test_rows_are_not_shuffled_to_pick_the_current_workbooks(spark, tmp_path, monkeypatch):
    class Planned(Exception):
        pass

    def planned(rows, *_, **__):
        raise Planned(rows._jdf.queryExecution().sparkPlan().toString())

    monkeypatch.setattr(cuts.load_plan, "plan_load", planned)
    books = spark.range(3000).selectExpr("concat('book-', id, '.xlsx') AS source_id", "concat(2000 + id, '-01') AS period",
                                         "timestamp_seconds(id) AS received_at")
    rows = books.selectExpr("source_id AS SOURCE_ID", "explode(array('AC - Compras', 'AC - Calle')) AS SHEET")
    rows.write.parquet(str(tmp_path / "rows"))
    with pytest.raises(Planned) as plan:
        cuts.load_cuts(spark.read.parquet(str(tmp_path / "rows")), books, None, None, str(tmp_path / "fact"), str(tmp_path / "work"))
    assert "BroadcastHashJoin" in str(plan.value)
    assert "SortMergeJoin" not in str(plan.value)
