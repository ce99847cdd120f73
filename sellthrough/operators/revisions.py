"""Amounts of past months that a later workbook states differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellthrough.functions.arith import exact_sum, zero_filled
from sellthrough.functions.text import clean_or_token
from sellthrough.operators.standardize import apply_remaps, known_sheets
from sellthrough.schema import SHEET, SHEET_PURCHASES, SOURCE_ID

# A difference up to this many pesos is rounding, not a revision.
TOLERANCE = 0.5
_LINE = [SHEET, "COD_CLIENTE", "MARCA", "MES"]


def revised_amounts(rows: DataFrame, value_remaps: DataFrame, cuts: DataFrame, month_codes: DataFrame) -> DataFrame:
    """Sales and budgets revised from one monthly workbook to the next of the same year.

    ``cuts(period, successor)`` names the workbook of each period.  Each is compared with that of the latest earlier
    period of its year, by sheet, customer, brand and month; months after the earlier period are new, not
    revised.  A side without such lines counts 0.  Every workbook is summed once: its sums serve as the later side of its own
    period and as the earlier side of the next, so no join of large tables is needed.
    """
    year = Window.partitionBy(F.substring("period", 1, 4)).orderBy("period")
    links = cuts.select(F.col("successor").alias(SOURCE_ID), "period", F.lag("period").over(year).alias("earlier"),
                        F.lead("period").over(year).alias("next"))
    amounts = known_sheets(rows).select(SOURCE_ID, *_LINE, zero_filled("VENTA_NETA_COP").alias("sales"),
                                        zero_filled("PPTO_NETO_COP").alias("budget"))
    # Lines are summed as spelled first, so that few values are cleaned.
    spelled = amounts.join(links, SOURCE_ID).groupBy("period", "earlier", "next", *_LINE).agg(
        exact_sum("sales").alias("sales"), exact_sum("budget").alias("budget"))
    cleaned = spelled.withColumns({c: clean_or_token(c) for c in _LINE[1:]})
    lines = apply_remaps(cleaned, value_remaps, ["COD_CLIENTE"], only=F.col(SHEET) == SHEET_PURCHASES)

    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("period").alias("period"), F.col("earlier").alias("earlier_period"), none.alias("sales_before"),
                 F.col("sales").alias("sales_after"), none.alias("budget_before"), F.col("budget").alias("budget_after")),
        F.struct(F.col("next").alias("period"), F.col("period").alias("earlier_period"), F.col("sales").alias("sales_before"),
                 none.alias("sales_after"), F.col("budget").alias("budget_before"), none.alias("budget_after")),
    )
    keys, measures = ["period", "earlier_period", *_LINE], ["sales_before", "sales_after", "budget_before", "budget_after"]
    compared = lines.select(*_LINE, F.inline(sides)).where("period is not null and earlier_period is not null").groupBy(*keys).agg(
        *[exact_sum(m).alias(m) for m in measures])
    revised = compared.where((F.abs(F.col("sales_after") - F.col("sales_before")) > TOLERANCE)
                             | (F.abs(F.col("budget_after") - F.col("budget_before")) > TOLERANCE))
    is_new = (F.col("MES") == F.col("code")) & (F.col("month_no") > F.substring("earlier_period", 6, 2).cast("int"))
    return revised.join(month_codes.select("code", "month_no"), is_new, "left_anti").select(*keys, *measures)
