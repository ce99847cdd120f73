"""Generic column operators: renames, casts, drops, fills and totals."""

import math

import pytest

from sellthrough.operators import columns as ops
from sellthrough.operators.reconcile import stored_purchase_totals, stored_purchase_totals_sql


def test_rename_exact_shared_and_unchained(spark):
    df = spark.createDataFrame([("x", "y", "z", 1)], "`Línea` string, Linea string, Mes string, extra int")
    out = ops.rename_columns(df, {"Línea": "LINEA", "Linea": "LINEA", "Mes": "MES", "LINEA": "NOPE"})
    assert out.columns == ["LINEA", "MES", "extra"]
    assert out.first()["LINEA"] == "x"
    other = ops.rename_columns(spark.createDataFrame([(1,)], "mes int"), {"Mes": "MES"})
    assert other.columns == ["mes"]  # case matters


def test_cast_ids_without_trailing_zero(spark):
    df = spark.createDataFrame([(123.0, 12345678901.0), (None, 5.5)], "NIF double, COD double")
    out = ops.cast_columns(df, {"NIF": "string", "COD": "string"}).collect()
    assert [(r["NIF"], r["COD"]) for r in out] == [("123", "12345678901"), (None, "5.5")]
    with pytest.raises(KeyError):
        ops.cast_columns(df, {"MISSING": "string"})


def test_drop_strict_and_lenient(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert ops.drop_columns(df, ["a"]).columns == ["b"]
    assert ops.drop_columns(df, ["a", "zz"], strict=False).columns == ["b"]
    with pytest.raises(KeyError):
        ops.drop_columns(df, ["zz"])


def test_fill_and_totals(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", float("nan"), 2.0)], "t string, x double, y double")
    assert ops.text_columns(df) == ["t"] and ops.numeric_columns(df) == ["x", "y"]
    assert [tuple(r) for r in ops.fill_numeric(df).collect()] == [("a", 1.0, 0.0), ("b", 0.0, 2.0)]
    totals = {r["Variable"]: r["Total"] for r in ops.numeric_totals(df).collect()}
    assert totals == {"x": 1.0, "y": 2.0}
    empty = {r["Variable"]: r["Total"] for r in ops.numeric_totals(df.limit(0)).collect()}
    assert empty == {"x": 0.0, "y": 0.0}


def test_stored_totals_through_sql_match_dataframe(spark):
    from builders import golden_remaps, golden_rows, lookup
    from sellthrough.plans import load as load_plan
    fact = load_plan.plan_load(golden_rows(spark), lookup(spark), golden_remaps(spark)).fact
    a = {r["Variable"]: r["Total"] for r in stored_purchase_totals(fact).collect()}
    b = {r["Variable"]: r["Total"] for r in stored_purchase_totals_sql(fact).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k]) for k in a)


def test_fill_numeric_keeps_long_integers(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    filled = ops.fill_numeric(df)
    assert filled.dtypes == [("n", "bigint")]
    assert [r["n"] for r in filled.collect()] == [9007199254740993, 0]
