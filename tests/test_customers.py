"""Customers followed across renumbered codes; every value is made up for the test."""

from builders import remaps, sheet_row, sheet_rows
from sellthrough.operators.customers import customer_identities


def _found(spark, people, rules, sheet="GC"):
    rows = sheet_rows(spark, [sheet_row("wb", sheet, COD_CLIENTE=c, NIF=n) for c, n in people])
    found = customer_identities(rows, remaps(spark, rules)).collect()
    assert len({r["COD_CLIENTE"] for r in found}) == len(found)
    return {r["COD_CLIENTE"]: tuple(r)[1:] for r in found}


def test_chains_of_tax_ids_and_rules_join_codes(spark):
    people = [("5", "T1"), ("5", "T1"), ("9", "T1"), ("9", "T.2"), ("7", "T2"), ("30", None), ("31", " "), ("T1", "nan"), (None, "T1"), ("40", "T4")]
    rules = [("COD_CLIENTE", "7", "0"), ("COD_CLIENTE", "0", "40"), ("COD_CLIENTE", "30", None), ("NOM_CLIENTE", "30", "31")]
    assert _found(spark, people, rules) == {
        "5": ("40", 4, 3), "9": ("40", 4, 3), "7": ("40", 4, 3), "40": ("40", 4, 3),
        "30": ("30", 1, 0), "31": ("31", 1, 0), "T1": ("T1", 1, 0)}


def test_a_long_chain_is_one_customer(spark):
    people = [(f"{k * 7919 % 1000:03}", f"T{k // 2}") for k in range(60)]
    rules = [("NIF", f"T{k}", f"T{k + 1}") for k in range(29)]
    first = min(c for c, _ in people)
    assert _found(spark, people, rules) == {c: (first, 60, 30) for c, _ in people}


def test_other_sheets_give_no_customers(spark):
    assert _found(spark, [("1", "T1")], [("NIF", "T1", "T2")], sheet="Resumen") == {}
