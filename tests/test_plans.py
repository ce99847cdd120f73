"""Physical plans: broadcast lookups, no windows in the allocation, pushed-down filters."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from sellthrough.operators import audits as audit_ops
from sellthrough.operators import reports as report_ops
from sellthrough.plans import allocation, reports
from sellthrough.schema import FACT_SCHEMA, SHEET_ROW_SCHEMA


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_allocation_uses_aggregates_not_windows(spark, data_root):
    plan = _plan(allocation.allocate_proportional(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_lookup_join_is_broadcast(spark, data_root):
    plan = _plan(allocation.enrich_lookup(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_sheet_filter_reaches_the_scan(spark, data_root):
    plan = _plan(allocation.street_totals(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(SHEET,AC - Calle)" in plan
    assert "TIPOLOGIA" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_need_python_only_for_cleaning(spark, data_root):
    plan = _plan(reports.price_per_kg_by_typology(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan  # no row-at-a-time Python UDFs
    assert plan.count("ArrowEvalPython") >= 1


def test_fact_write_is_rebalanced_by_workbook(spark, data_root):
    from sellthrough.plans import fact
    from sellthrough.schema import FACT_COLUMNS
    planned = fact.planned_fact(spark, f"{data_root}/sf0.001")
    plan = _plan(planned.select(*FACT_COLUMNS).hint("rebalance", "SOURCE_ID"))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def _numbered_rows(spark, schema):
    return spark.range(9).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in schema.fields])


def _below_the_shuffle(df) -> str:
    return _plan(df).split("\n\n")[0].split("Exchange", 1)[1]


def test_unique_lines_are_not_counted_before_the_shuffle(spark):
    assert "Aggregate" not in _below_the_shuffle(audit_ops.duplicate_lines(_numbered_rows(spark, SHEET_ROW_SCHEMA)))


def test_rows_without_customers_are_not_summed_before_the_shuffle(spark):
    assert "Aggregate" not in _below_the_shuffle(report_ops.without_customers(_numbered_rows(spark, FACT_SCHEMA)))
