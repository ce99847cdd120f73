"""Purchase reconciliation: stored fact totals against the raw purchase sheets.

Both sides are global (or per-workbook) aggregates computed with partial
aggregation, then turned into ``(Variable, Total)`` rows; nothing but these
few rows is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.arith import zero_filled
from sellthrough.functions.text import clean_or_token
from sellthrough.schema import (
    KNOWN_SHEETS, REPORT_MEASURES, SALE_PURCHASE, SHEET, SHEET_PURCHASES, SOURCE_ID, TIPO_VENTA,
)


def _long(values: dict[str, Column], value_name: str, keys=()) -> Column:
    """An array of (Variable, value) structs, one per measure, for ``inline``."""
    return F.inline(F.array(*[
        F.struct(*[F.col(k).alias(k) for k in keys], F.lit(m).alias("Variable"),
                 v.cast("double").alias(value_name))
        for m, v in values.items()
    ]))


def unpivot_totals(wide: DataFrame, measures=REPORT_MEASURES, value_name: str = "Total",
                   keys=()) -> DataFrame:
    """Turn one wide row of totals into ``(Variable, Total)`` rows; NULLs are kept."""
    return wide.select(_long({m: F.col(m) for m in measures}, value_name, keys))


def raw_purchase_sums(rows: DataFrame, keys=()) -> DataFrame:
    """Sums of every measure over raw purchase rows, before cleaning or remapping.

    Null and NaN count as 0; with no rows at all the sums are 0.
    """
    purchases = rows.where(F.col(SHEET) == SHEET_PURCHASES)
    sums = [F.coalesce(F.sum(zero_filled(m)), F.lit(0.0)).alias(m) for m in REPORT_MEASURES]
    return purchases.groupBy(*keys).agg(*sums)


def raw_purchase_totals(rows: DataFrame) -> DataFrame:
    """``(Variable, Total)`` of the raw purchase sheets of all workbooks."""
    return unpivot_totals(raw_purchase_sums(rows))


def stored_purchase_sums(fact: DataFrame, keys=()) -> DataFrame:
    """Plain sums of every measure over stored purchase rows (null when none)."""
    purchases = fact.where(F.col(TIPO_VENTA) == SALE_PURCHASE)
    return purchases.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in REPORT_MEASURES])


def stored_purchase_totals(fact: DataFrame) -> DataFrame:
    """``(Variable, Total)`` of the purchase rows (allocated and discount) in the fact table."""
    return unpivot_totals(stored_purchase_sums(fact))


def reconcile_purchases(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """``(Variable, Total_Calculado, Total_Real)`` per measure.

    No difference or tolerance is computed: the columns differ where
    purchases found no street match, street totals were zero, several
    purchase groups shared keys, or the lookup held duplicates.
    """
    calc = stored_purchase_totals(fact).withColumnRenamed("Total", "Total_Calculado")
    real = raw_purchase_totals(rows).withColumnRenamed("Total", "Total_Real")
    return calc.join(real, "Variable", "inner").select("Variable", "Total_Calculado", "Total_Real")


def reconcile_by_workbook(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored against raw purchase totals per workbook and measure, with the gap.

    Each side is first aggregated to one row per workbook, so the only join
    is between two per-workbook summaries.
    """
    real = raw_purchase_sums(rows, keys=(SOURCE_ID,))
    calc = stored_purchase_sums(fact, keys=(SOURCE_ID,)).select(
        SOURCE_ID, *[F.col(m).alias(f"__c_{m}") for m in REPORT_MEASURES]
    )
    joined = real.join(calc, SOURCE_ID, "left")
    pairs = F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("Variable"),
            F.coalesce(F.col(f"__c_{m}"), F.lit(0.0)).alias("Total_Calculado"),
            F.col(m).alias("Total_Real"),
        )
        for m in REPORT_MEASURES
    ]))
    return joined.select(SOURCE_ID, pairs).withColumn(
        "gap", F.col("Total_Real") - F.col("Total_Calculado")
    )


def prior_year_sales(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``(period, SHEET, MES, ant_cop, ant_kg, real_cop, real_kg)`` for each period of ``cuts(period, successor)``.

    ``ant_*`` are the prior-year sales that the period's workbook states for a sheet and month,
    ``real_*`` the sales in the workbook of the same month a year earlier; null if there is none.  A
    side without rows of the sheet and month counts 0.  Each side is summed before they are joined.
    """
    keys = ["period", SHEET, "MES"]
    stated, reported = {"ant_cop": "VENTA_NETA_ANT_COP", "ant_kg": "VENTA_NETA_ANT_KG"}, {"real_cop": "VENTA_NETA_COP", "real_kg": "VENTA_NETA_KG"}
    dated = rows.where(F.col(SHEET).isin(*KNOWN_SHEETS)).join(cuts.withColumnRenamed("successor", SOURCE_ID), SOURCE_ID)
    # Months are summed as spelled first, so that few values are cleaned.
    spelled = dated.groupBy(*keys).agg(*[F.sum(zero_filled(m)).alias(n) for n, m in (stated | reported).items()])
    sums = spelled.withColumn("MES", clean_or_token("MES")).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in stated | reported])
    next_year = F.concat((F.substring("period", 1, 4).cast("int") + 1).cast("string"), F.substring("period", 5, 3))
    earlier = sums.select(next_year.alias("period"), SHEET, "MES", *reported)
    had_earlier = cuts.select(next_year.alias("period"), F.lit(0.0).alias("none"))
    return (
        sums.select(*keys, *stated).join(earlier, keys, "full")
        .join(cuts.select("period"), "period", "left_semi").join(had_earlier, "period", "left")
        .select(*keys, *[F.coalesce(n, F.lit(0.0)).alias(n) for n in stated], *[F.coalesce(n, "none").alias(n) for n in reported])
    )


# The stored purchase totals as one SQL statement over the fact table registered as a view.
STORED_PURCHASE_TOTALS_VIEW_SQL = (
    f"SELECT {', '.join(f'sum({m}) AS {m}' for m in REPORT_MEASURES)} FROM {{view}} WHERE {TIPO_VENTA} = '{SALE_PURCHASE}'")


def stored_purchase_totals_sql(fact: DataFrame, view: str = "fact_rows") -> DataFrame:
    """Stored purchase totals through Spark SQL over the fact table as a temporary view."""
    fact.createOrReplaceTempView(view)
    return unpivot_totals(fact.sparkSession.sql(STORED_PURCHASE_TOTALS_VIEW_SQL.format(view=view)))
