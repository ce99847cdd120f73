"""Jobs that load the fact table and reconcile it with the raw purchase sheets.

The load writes below the shared folder named by ``spark.checkpoint.dir``:
each job run takes a fresh target folder, so a run's result is exactly the
rows it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.operators import reconcile as rec_ops
from sellthrough.plans import load as load_plan
from sellthrough.plans.expected_sql import FACT_CTES, cols, zero_sql
from sellthrough.schema import FACT_COLUMNS, REPORT_MEASURES, SOURCE_ID
from sellthrough.sinks import store
from sellthrough.sources.tables import Inputs


def load_into(spark: SparkSession, folder: str, target: str, replace: bool = False,
              several_groups: str = "mean") -> DataFrame:
    """Load every workbook of ``folder`` into the fact table at ``target``.

    Appends, or with ``replace`` replaces each loaded workbook's earlier rows.
    ``several_groups="sum"`` makes purchase groups sharing a key add up
    instead of averaging.  Returns the left-out workbooks.
    """
    inp = Inputs(spark, folder)
    work = store.fresh_folder(spark, "work")
    run = load_plan.reload_fact_table if replace else load_plan.load_fact_table
    return run(inp.sheet_rows, inp.typology_channels, inp.value_remaps, target, work, several_groups)


def load_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole input into a new fact table and read the stored rows back."""
    target = store.fresh_folder(spark, "fact")
    load_into(spark, folder, target)
    return store.read_fact(spark, target)


LOAD_FACT_TABLE_SQL = f"WITH {FACT_CTES}\nSELECT {cols(FACT_COLUMNS)} FROM fact"


def reload_workbooks_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole input twice with per-workbook replacement; one copy remains."""
    target = store.fresh_folder(spark, "fact")
    load_into(spark, folder, target, replace=True)
    load_into(spark, folder, target, replace=True)
    return store.read_fact(spark, target)


RELOAD_WORKBOOKS_IDEMPOTENT_SQL = LOAD_FACT_TABLE_SQL


def planned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows of the input for reports that need no stored table; the text is cleaned once, into a staged table."""
    inp = Inputs(spark, folder)
    return load_plan.build_fact(inp.sheet_rows, inp.typology_channels, inp.value_remaps, store.fresh_folder(spark, "work"))


def raw_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(Variable, Total)`` over the raw purchase sheets of all workbooks."""
    return rec_ops.raw_purchase_totals(Inputs(spark, folder).sheet_rows)


def _raw_totals_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{m}' AS Variable, coalesce(sum({zero_sql(m)}), 0.0) AS Total "
        f"FROM sheet_rows WHERE SHEET = 'AC - Compras'"
        for m in REPORT_MEASURES
    )
    return rows


RAW_PURCHASE_TOTALS_SQL = _raw_totals_sql()


def stored_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(Variable, Total)`` over the purchase rows of a freshly loaded fact table."""
    return rec_ops.stored_purchase_totals(load_fact_table(spark, folder))


STORED_PURCHASE_TOTALS_SQL = f"WITH {FACT_CTES}\n" + " UNION ALL ".join(
    f"SELECT '{m}' AS Variable, sum({m}) AS Total FROM fact WHERE TIPO_VENTA = 'Compra'"
    for m in REPORT_MEASURES
)


def stored_purchase_totals_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Stored purchase totals of a fresh load, read back through Spark SQL over a temporary view."""
    view = f"fact_rows_{uuid.uuid4().hex[:8]}"
    return rec_ops.stored_purchase_totals_sql(load_fact_table(spark, folder), view=view)


STORED_PURCHASE_TOTALS_SQL_SQL = STORED_PURCHASE_TOTALS_SQL


def reconcile_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Stored purchase totals of a fresh load against the raw purchase sheets."""
    return rec_ops.reconcile_purchases(load_fact_table(spark, folder), Inputs(spark, folder).sheet_rows)


RECONCILE_PURCHASES_SQL = f"""
WITH {FACT_CTES},
calc AS ({" UNION ALL ".join(
    f"SELECT '{m}' AS Variable, sum({m}) AS Total_Calculado FROM fact WHERE TIPO_VENTA = 'Compra'"
    for m in REPORT_MEASURES)}),
real AS ({RAW_PURCHASE_TOTALS_SQL})
SELECT Variable, Total_Calculado, Total AS Total_Real FROM calc JOIN real USING (Variable)
"""


def load_then_reconcile(spark: SparkSession, folder: str, target: str, report_path: str) -> DataFrame:
    """Load the input into the fact table at ``target``, then reconcile and write the report.

    The load is written before the reconciliation reads the stored table.
    The report overwrites any earlier one at ``report_path`` (CSV with a
    header row, no row numbers).  Loading appends, so a second run on the
    same target doubles ``Total_Calculado``.
    """
    load_into(spark, folder, target)
    report = rec_ops.reconcile_purchases(
        store.read_fact(spark, target), Inputs(spark, folder).sheet_rows
    )
    store.write_report(report, report_path)
    return spark.read.schema(report.schema).option("header", True).csv(report_path)


def run_load_then_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Load every workbook into a new fact table, then reconcile purchases and write the report."""
    target = store.fresh_folder(spark, "fact")
    return load_then_reconcile(spark, folder, target, f"{target}_report")


RUN_LOAD_THEN_RECONCILE_SQL = RECONCILE_PURCHASES_SQL


def reconcile_by_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against raw purchase totals per workbook and measure, with the gap."""
    return rec_ops.reconcile_by_workbook(load_fact_table(spark, folder), Inputs(spark, folder).sheet_rows)


RECONCILE_BY_WORKBOOK_SQL = f"""
WITH {FACT_CTES},
real AS (
  SELECT SOURCE_ID, {", ".join(f"sum({zero_sql(m)}) AS r_{m}" for m in REPORT_MEASURES)}
  FROM sheet_rows WHERE SHEET = 'AC - Compras' GROUP BY SOURCE_ID
),
calc AS (
  SELECT SOURCE_ID, {", ".join(f"sum({m}) AS c_{m}" for m in REPORT_MEASURES)}
  FROM fact WHERE TIPO_VENTA = 'Compra' GROUP BY SOURCE_ID
)
{" UNION ALL ".join(
    f"SELECT SOURCE_ID, '{m}' AS Variable, coalesce(c_{m}, 0.0) AS Total_Calculado, "
    f"r_{m} AS Total_Real, r_{m} - coalesce(c_{m}, 0.0) AS gap "
    f"FROM real LEFT JOIN calc USING (SOURCE_ID)"
    for m in REPORT_MEASURES)}
"""


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per workbook by row family: direct, street, allocated, discount."""
    inp = Inputs(spark, folder)
    tagged = load_plan.plan_load(inp.sheet_rows, inp.typology_channels, inp.value_remaps).tagged
    fam = F.col(load_plan.FAMILY)
    counts = {
        name: F.sum(F.when(fam == value, 1).otherwise(0)).cast("long").alias(name)
        for name, value in (
            ("direct", load_plan.FAMILY_DIRECT), ("street", load_plan.FAMILY_STREET),
            ("allocated", load_plan.FAMILY_ALLOCATED), ("discount", load_plan.FAMILY_DISCOUNT),
        )
    }
    return tagged.groupBy(SOURCE_ID).agg(*counts.values(), F.count(F.lit(1)).alias("total"))


LOAD_SUMMARY_SQL = f"""
WITH {FACT_CTES}
SELECT SOURCE_ID,
  count(*) FILTER (WHERE fam = 'direct') AS direct,
  count(*) FILTER (WHERE fam = 'street') AS street,
  count(*) FILTER (WHERE fam = 'allocated') AS allocated,
  count(*) FILTER (WHERE fam = 'discount') AS discount,
  count(*) AS total
FROM fact GROUP BY SOURCE_ID
"""
