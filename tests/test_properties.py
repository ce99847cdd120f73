"""Laws and brute-force checks for jobs whose result no single SQL statement fixes."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from builders import golden_remaps, golden_rows, remaps, sheet_row, sheet_rows
from sellthrough.functions.text import clean_value
from sellthrough.operators import audits, impute
from sellthrough.operators.allocate import allocate_proportional, allocate_summed
from sellthrough.operators.rollup import GROUP_COLUMNS, purchase_groups
from sellthrough.operators.standardize import standardize_sheets
from sellthrough.plans import allocation, fact, reports
from sellthrough.plans import load as load_plan
from sellthrough.schema import SALES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_gap_breakdown_adds_up(spark, folder):
    standard = allocation.standardized(spark, folder)
    groups = purchase_groups(standard)
    gap = {(r["Variable"], r["cause"]): r["amount"]
           for r in audits.allocation_gap_breakdown(standard).collect()}
    bought = groups.agg(*[F.sum(m).alias(m) for m in SALES]).first()
    allocated = allocate_proportional(standard, groups).agg(*[F.sum(m).alias(m) for m in SALES]).first()
    for m in SALES:
        lost = sum(gap[(m, c)] for c in ("no_match", "zero_total", "several_groups"))
        assert math.isclose(lost, bought[m] - allocated[m], rel_tol=1e-9, abs_tol=1e-3), m


def test_summed_variant_conserves_purchases(spark, folder):
    standard = allocation.standardized(spark, folder)
    groups = purchase_groups(standard)
    keys = ["SOURCE_ID", "OFICINA_VENTAS", "COD_CLIENTE", "SECTOR", "CATEGORIA", "SUB_CATEGORIA",
            "LINEA", "MARCA", "MES"]
    out = allocate_summed(standard, groups).groupBy(*keys).agg(F.sum("VENTA_NETA_COP").alias("a"))
    street = standard.where(F.col("SHEET") == "AC - Calle").groupBy(*keys).agg(
        F.sum("VENTA_NETA_COP").alias("s"))
    bought = groups.groupBy(*keys).agg(F.sum("VENTA_NETA_COP").alias("p"))
    rows = out.join(street, keys).join(bought, keys).where(F.col("s") != 0).collect()
    assert rows
    assert all(math.isclose(r["a"], r["p"], rel_tol=1e-9, abs_tol=1e-6) for r in rows)


def test_single_group_allocation_conserves(spark):
    rows = golden_rows(spark)
    standard = standardize_sheets(rows, golden_remaps(spark))
    out = {r["COD_CLIENTE"]: r["cop"] for r in allocate_proportional(standard, purchase_groups(standard))
           .groupBy("COD_CLIENTE").agg(F.sum("VENTA_NETA_COP").alias("cop")).collect()}
    assert out["100"] == 200.0  # k = 1, non-zero street total: everything is allocated
    assert out["300"] == 50.0  # k = 2: the mean of 60 and 40


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {(r["CANAL"], r["SUB_CANAL"]): r["customers"]
             for r in reports.customer_count_by_channel(spark, folder).collect()}
    est = {(r["CANAL"], r["SUB_CANAL"]): r["customers_est"]
           for r in reports.approx_distinct_customers_by_channel(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_window(spark, folder):
    standard = allocation.standardized(spark, folder)
    values = defaultdict(list)
    for r in standard.where(F.col("SHEET") == "AC - Calle").select("TIPOLOGIA", "VENTA_NETA_COP").collect():
        values[r["TIPOLOGIA"]].append(r["VENTA_NETA_COP"])
    got = reports.approx_sales_quantiles_by_typology(spark, folder).collect()
    assert {r["TIPOLOGIA"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["TIPOLOGIA"]])
        n = len(xs)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            # some rank in [lo+1, hi] must lie within 0.01 n of q n
            assert lo + 1 - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r["TIPOLOGIA"], q)


def test_remap_chains_brute_force(spark):
    # made-up rules: a chain, a null target, a self-loop and a two-step cycle
    rules = [("C", "a", "b"), ("C", "b", "c"), ("C", "c", None), ("C", "x", "x"),
             ("C", "p", "q"), ("C", "q", "p"), ("N", "a", "z")]
    # a long chain, and values that lead into cycles of many lengths
    rules += [("L", f"v{k}", f"v{k + 1}") for k in range(70)]
    draw = random.Random(4)
    rules += [("R", f"v{k}", f"v{draw.randrange(64)}") for k in range(60)]
    got = {(r["column_name"], r["old_value"]): (r["final"], r["hops"], r["cycle"])
           for r in audits.remap_chains(remaps(spark, rules)).collect()}
    edges = {(c, o): n for c, o, n in rules}

    def walk(c, start):
        seen, cur, hops = [start], start, 0
        while True:
            nxt = edges.get((c, cur))
            if nxt is None:
                return cur, hops, False
            if nxt in seen:
                return None, hops, True
            seen.append(nxt)
            cur, hops = nxt, hops + 1

    assert got == {(c, o): walk(c, o) for c, o, _ in rules}


def test_duplicate_workbooks_brute_force(spark):
    a = [sheet_row("a.xlsx", "GC", VENTA_NETA_COP=1.0), sheet_row("a.xlsx", "GC", VENTA_NETA_COP=1.0),
         sheet_row("a.xlsx", "Digital", MES=None)]
    rows = list(a)
    rows += [("b (1).xlsx",) + r[1:] for r in a]                  # same multiset
    rows += [("c.xlsx",) + r[1:] for r in a[:2]] + [("c.xlsx",) + a[2][1:]]  # same again
    rows += [("d.xlsx",) + a[0][1:], ("d.xlsx",) + a[2][1:], ("d.xlsx",) + a[2][1:]]  # other counts
    got = {r["SOURCE_ID"]: (r["same_as"], r["rows"])
           for r in audits.duplicate_workbooks(sheet_rows(spark, rows)).collect()}
    by_book = defaultdict(Counter)
    for r in rows:
        by_book[r[0]][r[1:]] += 1
    expect = {}
    for s, content in by_book.items():
        others = sorted(o for o, c in by_book.items() if o != s and c == content)
        if others:
            expect[s] = (others[0], sum(content.values()))
    assert got == expect


def test_impute_covers_every_unmatched_group(spark, folder):
    standard = allocation.standardized(spark, folder)
    est = impute.impute_unmatched_allocation(standard)
    unmatched = audits.unmatched_purchases(standard)
    keys = list(GROUP_COLUMNS)
    total_est = est.agg(F.sum("VENTA_NETA_KG")).first()[0]
    total_unmatched = unmatched.agg(F.sum("VENTA_NETA_KG")).first()[0]
    assert math.isclose(total_est, total_unmatched, rel_tol=1e-9)
    shares = est.where(F.col("basis") != "none").groupBy(*keys).agg(F.sum("share").alias("s")).collect()
    assert shares and all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in shares)


def test_clean_text_brute_force(spark, folder):
    got = {r["value"]: r["cleaned"] for r in allocation.clean_text(spark, folder).collect()}
    assert got and all(clean_value(v) == c for v, c in got.items())


def test_agent_coverage_allocated_matches_allocation(spark, folder):
    standard = allocation.standardized(spark, folder)
    cov = audits.agent_street_coverage(standard).agg(
        F.sum("allocated").alias("a"), F.sum("purchases").alias("p")).first()
    alloc = allocate_proportional(standard, purchase_groups(standard)).agg(F.sum("VENTA_NETA_COP")).first()[0]
    bought = purchase_groups(standard).agg(F.sum("VENTA_NETA_COP")).first()[0]
    assert math.isclose(cov["a"], alloc, rel_tol=1e-9)
    assert math.isclose(cov["p"], bought, rel_tol=1e-9)
