"""Current cuts: one workbook for each reporting period.

Workbooks hold year-to-date amounts, and a period's workbook may be delivered again.  These jobs take
only the current one of each period: of the workbooks with both agent sheets, the last received.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.operators import budget, reconcile, revisions
from sellthrough.plans import load as load_plan
from sellthrough.plans.expected_sql import LOADABLE_CTES, cols, fact_ctes, standard_ctes
from sellthrough.schema import FACT_COLUMNS, SALE_COMPANY, SALE_PURCHASE, SOURCE_ID, TIPO_VENTA
from sellthrough.sinks import store
from sellthrough.sinks.commits import LOADED
from sellthrough.sources.tables import Inputs

log = logging.getLogger(__name__)


def dated_workbooks(rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """``(key, status, period, received_at)`` of each workbook in ``rows``.

    The status is 'loaded' for one that can be a period's cut, else 'left_out' (an agent sheet is
    missing) or 'no_period' (no file row, or one without a period).
    """
    files = workbook_files.select(F.col("source_id").alias("key"), "period", "received_at")
    undated = (F.col("status") == LOADED) & F.col("period").isNull()
    return load_plan.workbook_status(rows).select("key", "status").join(files, "key", "left").withColumn(
        "status", F.when(undated, F.lit("no_period")).otherwise(F.col("status")))


def current_cuts(workbooks: DataFrame) -> DataFrame:
    """``(period, successor)``: the last received workbook of each period, ties to the greatest name."""
    return workbooks.where(F.col("status") == LOADED).groupBy("period").agg(
        F.max(F.struct("received_at", "key"))["key"].alias("successor"))


def load_cuts(rows: DataFrame, workbook_files: DataFrame, typology_channels: DataFrame, value_remaps: DataFrame,
              target: str, work: str) -> DataFrame:
    """Load a batch so that the fact table at ``target`` keeps one workbook for each period.

    A workbook that is not its period's current one gives no rows, and one that a newer delivery
    replaces loses all of its rows in the same commit.  So the order and the batches in which workbooks
    come do not matter.  ``work`` is a fresh folder for staging.  Returns the state of every workbook:
    ``(SOURCE_ID, status, period, received_at, successor)``.
    """
    table = store.fact_table(rows.sparkSession, target)
    arrived = store.stage(dated_workbooks(rows, workbook_files), f"{work}/arrived")
    stored = table.keys().where(F.col("status") == LOADED).select("key", "status", "period", "received_at").join(
        arrived.select("key"), "key", "left_anti")
    known = arrived.withColumn("arrived", F.lit(True)).unionByName(stored.withColumn("arrived", F.lit(False)))
    replaced = (F.col("status") == LOADED) & (F.col("key") != F.col("successor"))
    state = store.stage(
        known.join(current_cuts(known), "period", "left").select(
            "key", F.when(replaced, F.lit("replaced")).otherwise(F.col("status")).alias("status"), "period", "received_at",
            F.when(replaced, F.col("successor")).alias("successor"), "arrived"), f"{work}/state")
    # Stored workbooks that stay current keep their rows and need no record.  This comes from the written table
    # alone, so that Spark knows how small it is and does not shuffle the sheet rows to join them with it.
    changed = state.where(F.col("arrived") | (F.col("status") != LOADED)).drop("arrived")
    taken = changed.where(F.col("status") == LOADED).select(F.col("key").alias(SOURCE_ID))
    loaded = load_plan.plan_load(rows.join(taken, SOURCE_ID, "left_semi"), typology_channels, value_remaps, staging=work)
    store.replace_fact_workbooks(loaded.fact, target, changed)
    for row in state.where(F.col("status") != LOADED).groupBy("status").count().collect():
        log.warning("%d workbook(s) without rows: %s; the commit record names them", row["count"], row["status"])
    return table.keys().select(F.col("key").alias(SOURCE_ID), "status", "period", "received_at", "successor")


def _new_fact_table(spark: SparkSession, folder: str) -> str:
    """A new fact table with the current workbook of each period; returns its path."""
    inp = Inputs(spark, folder)
    target = store.fresh_folder(spark, "fact")
    load_cuts(inp.sheet_rows, inp.workbook_files, inp.typology_channels, inp.value_remaps, target, store.fresh_folder(spark, "work"))
    return target


def load_current_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current workbook of each period into a new fact table and read the stored rows back."""
    return store.read_fact(spark, _new_fact_table(spark, folder))


_CUTS = LOADABLE_CTES[:LOADABLE_CTES.index("loadable AS")] + """cuts AS (
  SELECT * FROM (
    SELECT ok.SOURCE_ID, f.period, row_number() OVER (PARTITION BY f.period ORDER BY f.received_at DESC, f.source_id DESC) AS place
    FROM ok JOIN workbook_files f ON f.source_id = ok.SOURCE_ID WHERE f.period IS NOT NULL
  ) WHERE place = 1
),
loadable AS (SELECT * FROM sheet_rows WHERE SOURCE_ID IN (SELECT SOURCE_ID FROM cuts))"""

LOAD_CURRENT_CUTS_SQL = f"WITH {fact_ctes('loadable', _CUTS)}\nSELECT {cols(FACT_COLUMNS)} FROM fact"


def reconcile_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """The prior-year sales each period's workbook states, next to those reported a year earlier."""
    inp = Inputs(spark, folder)
    workbooks = dated_workbooks(inp.sheet_rows, inp.workbook_files)
    return reconcile.prior_year_sales(inp.sheet_rows, current_cuts(workbooks))


RECONCILE_PRIOR_YEAR_SQL = f"""
WITH {_CUTS}, {standard_ctes("loadable")},
sums AS (
  SELECT period, SHEET, MES, sum(VENTA_NETA_ANT_COP) AS ant_cop, sum(VENTA_NETA_ANT_KG) AS ant_kg,
    sum(VENTA_NETA_COP) AS cop, sum(VENTA_NETA_KG) AS kg
  FROM std JOIN cuts USING (SOURCE_ID) GROUP BY ALL
),
linked AS (
  SELECT c.period, e.period AS earlier
  FROM cuts c LEFT JOIN cuts e ON CAST(left(e.period, 4) AS INT) + 1 = CAST(left(c.period, 4) AS INT) AND right(e.period, 3) = right(c.period, 3)
),
lines AS (
  SELECT l.period, l.earlier, s.SHEET, s.MES FROM linked l JOIN sums s ON s.period = l.period
  UNION
  SELECT l.period, l.earlier, s.SHEET, s.MES FROM linked l JOIN sums s ON s.period = l.earlier
)
SELECT l.period, l.SHEET, l.MES, coalesce(a.ant_cop, 0) AS ant_cop, coalesce(a.ant_kg, 0) AS ant_kg,
  CASE WHEN l.earlier IS NOT NULL THEN coalesce(b.cop, 0) END AS real_cop, CASE WHEN l.earlier IS NOT NULL THEN coalesce(b.kg, 0) END AS real_kg
FROM lines l
LEFT JOIN sums a ON a.period = l.period AND a.SHEET = l.SHEET AND a.MES = l.MES
LEFT JOIN sums b ON b.period = l.earlier AND b.SHEET = l.SHEET AND b.MES = l.MES
"""


def changes_between_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and brands whose sales or budget for past months changed from one period's workbook to the next."""
    inp = Inputs(spark, folder)
    workbooks = dated_workbooks(inp.sheet_rows, inp.workbook_files)
    return revisions.revised_amounts(inp.sheet_rows, inp.value_remaps, current_cuts(workbooks), inp.month_codes)


CHANGES_BETWEEN_CUTS_SQL = f"""
WITH {_CUTS}, {standard_ctes("loadable")},
sums AS (
  SELECT period, SHEET, COD_CLIENTE, MARCA, MES, sum(VENTA_NETA_COP) AS sales, sum(PPTO_NETO_COP) AS budget
  FROM std JOIN cuts USING (SOURCE_ID) GROUP BY ALL
),
linked AS (
  SELECT period, lag(period) OVER (PARTITION BY left(period, 4) ORDER BY period) AS earlier_period FROM cuts
),
lines AS (
  SELECT l.period, l.earlier_period, s.SHEET, s.COD_CLIENTE, s.MARCA, s.MES FROM linked l JOIN sums s ON s.period = l.period
  UNION
  SELECT l.period, l.earlier_period, s.SHEET, s.COD_CLIENTE, s.MARCA, s.MES FROM linked l JOIN sums s ON s.period = l.earlier_period
),
compared AS (
  SELECT l.*, coalesce(b.sales, 0) AS sales_before, coalesce(a.sales, 0) AS sales_after,
    coalesce(b.budget, 0) AS budget_before, coalesce(a.budget, 0) AS budget_after
  FROM lines l
  LEFT JOIN sums b ON (b.period, b.SHEET, b.COD_CLIENTE, b.MARCA, b.MES) = (l.earlier_period, l.SHEET, l.COD_CLIENTE, l.MARCA, l.MES)
  LEFT JOIN sums a ON (a.period, a.SHEET, a.COD_CLIENTE, a.MARCA, a.MES) = (l.period, l.SHEET, l.COD_CLIENTE, l.MARCA, l.MES)
  WHERE l.earlier_period IS NOT NULL
)
SELECT * FROM compared c
WHERE (abs(sales_after - sales_before) > 0.5 OR abs(budget_after - budget_before) > 0.5)
  AND NOT EXISTS (SELECT 1 FROM month_codes m WHERE m.code = c.MES AND m.month_no > CAST(right(c.earlier_period, 2) AS INT))
"""


def simulate_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's budget if its channel's budget followed the sales, over the current workbook of each period."""
    target = _new_fact_table(spark, folder)
    periods = store.fact_table(spark, target).keys().select(F.col("key").alias(SOURCE_ID), "period")
    fact = store.read_fact(spark, target).where(F.col(TIPO_VENTA).isin(SALE_COMPANY, SALE_PURCHASE))
    return budget.proportional_budget(fact.join(periods, SOURCE_ID))
