"""Bring a stored fact table up to date after its identity rules changed.

The rules that a fact table was loaded with are recorded next to it.  Only workbooks with a purchase row that
the new rules treat differently are loaded again, all in one commit.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellthrough.functions.arith import exact_sum
from sellthrough.functions.text import clean_or_token
from sellthrough.operators.standardize import apply_remaps, remap_rules
from sellthrough.plans import load as load_plan
from sellthrough.schema import REMAPPED_COLUMNS, SALE_PURCHASE, SHEET, SHEET_PURCHASES, SOURCE_ID, TIPO_VENTA
from sellthrough.sinks import store
from sellthrough.sinks.commits import CommittedTable

RULE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("column_name", "old_value", "new_value")])


def applied_rules(spark: SparkSession, target: str) -> CommittedTable:
    """The identity rules that the fact table at ``target`` follows."""
    return CommittedTable(spark, f"{target}/rules", RULE_SCHEMA, "column_name", "column_name")


def record_rules(value_remaps: DataFrame, target: str) -> None:
    """Record ``value_remaps`` as the rules that the whole fact table at ``target`` follows."""
    spark = value_remaps.sparkSession
    columns = spark.createDataFrame([(c,) for c in REMAPPED_COLUMNS], "key string")
    rules = remap_rules(value_remaps).where(F.col("column_name").isin(*REMAPPED_COLUMNS))
    applied_rules(spark, target).write(rules, replace=True, keys=columns)


def changed_purchases(rows: DataFrame, old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """``(SOURCE_ID, changed_purchases)``: purchase rows whose code, name or tax id differs between two sets of rules.

    Repeated rows count each time; workbooks without such rows are left out.
    """
    spelled = rows.where(F.col(SHEET) == SHEET_PURCHASES).groupBy(SOURCE_ID, *REMAPPED_COLUMNS).agg(F.count("*").alias("lines"))
    given = spelled.withColumns({c: clean_or_token(c) for c in REMAPPED_COLUMNS})
    before = apply_remaps(given.withColumns({f"given_{c}": F.col(c) for c in REMAPPED_COLUMNS}), old_rules).select(
        SOURCE_ID, "lines", *[F.col(c).alias(f"old_{c}") for c in REMAPPED_COLUMNS], *[F.col(f"given_{c}").alias(c) for c in REMAPPED_COLUMNS])
    differs = reduce(or_, [F.col(c) != F.col(f"old_{c}") for c in REMAPPED_COLUMNS])
    return apply_remaps(before, new_rules).where(differs).groupBy(SOURCE_ID).agg(F.sum("lines").alias("changed_purchases"))


def _summary(fact: DataFrame, when: str) -> DataFrame:
    bought = fact.withColumn("bought", F.when(F.col(TIPO_VENTA) == SALE_PURCHASE, F.col("VENTA_NETA_COP")))
    return bought.groupBy(SOURCE_ID).agg(F.count("*").alias(f"rows_{when}"), exact_sum("bought").alias(f"cop_{when}"))


def apply_changed_rules(rows: DataFrame, typology_channels: DataFrame, value_remaps: DataFrame, target: str, work: str) -> DataFrame:
    """Make the fact table at ``target`` what a load of ``rows`` under ``value_remaps`` gives.

    ``rows`` holds the sheet rows of every stored workbook, ``work`` is a fresh folder for staging.  Workbooks that the change does not touch
    keep their stored rows.  The rules are recorded after the rows are committed, so a run that stops in between is
    simply done again; a further run rewrites nothing.  Returns, for each stored workbook, ``changed_purchases`` (0: not
    rewritten) and its rows and purchase sales before and after.
    """
    spark = rows.sparkSession
    changed = changed_purchases(rows, applied_rules(spark, target).read(), value_remaps)
    before = store.stage(
        _summary(store.read_fact(spark, target), "before").join(changed, SOURCE_ID, "left").fillna(0, ["changed_purchases"]), f"{work}/before")
    touched = before.where("changed_purchases > 0").select(SOURCE_ID)
    if not touched.isEmpty():
        load_plan.reload_fact_table(rows.join(touched, SOURCE_ID, "left_semi"), typology_channels, value_remaps, target, f"{work}/load")
    record_rules(value_remaps, target)
    after = _summary(store.read_fact(spark, target).join(touched, SOURCE_ID, "left_semi"), "after")
    return before.join(after, SOURCE_ID, "left").select(
        SOURCE_ID, "changed_purchases", "rows_before", F.coalesce("rows_after", "rows_before").alias("rows_after"),
        "cop_before", F.coalesce("cop_after", "cop_before").alias("cop_after"))
