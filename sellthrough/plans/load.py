"""The fact-table load.

Row families of the fact table, per workbook:

* direct rows of 'Sin GC y AC', 'Digital' and 'GC', enriched by typology;
  ``SUB_CANAL_DCTOS`` is the store format on 'GC' rows, else ``SUB_CANAL``;
* street rows of 'AC - Calle' with zero discounts, enriched the same way;
* allocated purchase rows and one discount row per purchase group
  (``weighted_purchases``), under 'Tradicional' / 'Agente Comercial'.

A workbook lacking either agent sheet is left out and reported.  Allocation
never crosses workbooks because ``SOURCE_ID`` is part of every key.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.operators.allocate import allocate_proportional
from sellthrough.operators.lookup import enrich_lookup, scan_lookup
from sellthrough.operators.rollup import purchase_groups, rollup_discounts, street_rows
from sellthrough.operators.standardize import standardize_sheets
from sellthrough.schema import (
    AGENT_CHANNEL, AGENT_SUB_CHANNEL, DIRECT_SHEETS, DISCOUNTS, FACT_COLUMNS, SALES, SHEET,
    SHEET_CHAINS, SHEET_PURCHASES, SHEET_STREET, SOURCE_ID,
)
from sellthrough.sinks import store
from sellthrough.sinks.commits import LOADED

log = logging.getLogger(__name__)

FAMILY = "ROW_FAMILY"
FAMILY_DIRECT, FAMILY_STREET, FAMILY_ALLOCATED, FAMILY_DISCOUNT = (
    "direct", "street", "allocated", "discount")


def weighted_purchases_tagged(street: DataFrame, groups: DataFrame, lookup: DataFrame,
                              several_groups: str = "mean") -> DataFrame:
    """Allocated and discount rows of the purchase groups, with the channel hierarchy and a row-family tag."""
    allocated = allocate_proportional(street, groups, several_groups).select(
        "*", *[F.lit(0.0).alias(m) for m in DISCOUNTS], F.lit(FAMILY_ALLOCATED).alias(FAMILY)
    )
    discounts = rollup_discounts(groups).select(
        "*", *[F.lit(0.0).alias(m) for m in SALES], F.lit(FAMILY_DISCOUNT).alias(FAMILY)
    )
    rows = allocated.unionByName(discounts)
    return enrich_lookup(rows, lookup).select(
        *FACT_COLUMNS[: FACT_COLUMNS.index("CANAL_DCTOS")], FAMILY,
    ).withColumns({
        "CANAL_DCTOS": F.lit(AGENT_CHANNEL),
        "SUB_CANAL_DCTOS": F.lit(AGENT_SUB_CHANNEL),
        "TIPOLOGIA_DCTOS": F.col("TIPOLOGIA"),
    })


def weighted_purchases(standard: DataFrame, lookup: DataFrame, several_groups: str = "mean") -> DataFrame:
    """Allocate each agent's purchases over its street typologies, add discount rows
    and the channel hierarchy.  Purchases whose keys match no street row keep
    only their discount row."""
    return weighted_purchases_tagged(standard, purchase_groups(standard), lookup, several_groups).select(*FACT_COLUMNS)


def sheet_inventory(rows: DataFrame) -> DataFrame:
    """Per workbook, row counts of the two agent sheets (an aggregate of one row per workbook)."""
    return rows.groupBy(SOURCE_ID).agg(
        F.sum(F.when(F.col(SHEET) == SHEET_PURCHASES, 1).otherwise(0)).alias("purchases"),
        F.sum(F.when(F.col(SHEET) == SHEET_STREET, 1).otherwise(0)).alias("street"),
    )


def workbook_status(rows: DataFrame) -> DataFrame:
    """``(key, status, missing_sheet)``: each workbook, 'loaded' or 'left_out' for want of an agent sheet."""
    missing = F.concat_ws(
        ", ",
        F.when(F.col("purchases") == 0, F.lit(SHEET_PURCHASES)),
        F.when(F.col("street") == 0, F.lit(SHEET_STREET)),
    )
    return sheet_inventory(rows).select(
        F.col(SOURCE_ID).alias("key"), F.when(missing == "", F.lit(LOADED)).otherwise(F.lit("left_out")).alias("status"),
        missing.alias("missing_sheet"),
    )


def _left_out(workbooks: DataFrame) -> DataFrame:
    return workbooks.where(F.col("status") == "left_out").select(F.col("key").alias(SOURCE_ID), "missing_sheet")


def left_out_workbooks(rows: DataFrame) -> DataFrame:
    """Workbooks lacking an agent sheet, with the sheet(s) they miss."""
    return _left_out(workbook_status(rows))


def loadable_rows(rows: DataFrame, left_out: DataFrame | None = None) -> DataFrame:
    """Rows of workbooks that have both agent sheets.

    The left-out set is one row per workbook and usually empty or tiny; the
    anti join lets AQE broadcast it at runtime, and otherwise splits a
    skewed workbook on the sheet-row side.
    """
    left_out = left_out_workbooks(rows) if left_out is None else left_out
    return rows.join(left_out.select(SOURCE_ID), SOURCE_ID, "left_anti")


def _hierarchy(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "CANAL_DCTOS": F.col("CANAL"),
        "SUB_CANAL_DCTOS": F.when(F.col(SHEET) == SHEET_CHAINS, F.col("FORMATO"))
        .otherwise(F.col("SUB_CANAL")),
        "TIPOLOGIA_DCTOS": F.col("TIPOLOGIA"),
    })


def fact_rows_tagged(standard: DataFrame, lookup: DataFrame, several_groups: str = "mean",
                     staging: str | None = None) -> DataFrame:
    """Every fact row of already standardised, loadable rows, with its row family.

    With ``staging`` set, street rows and purchase groups, which are used several times, are written there once.
    """
    sheet = F.col(SHEET)
    street, groups = street_rows(standard), purchase_groups(standard)
    if staging is not None:
        street, groups = store.stage(street, f"{staging}/street"), store.stage(groups, f"{staging}/groups")
    company = standard.where(sheet.isin(*DIRECT_SHEETS)).unionByName(street)
    company = _hierarchy(enrich_lookup(company, lookup)).withColumn(
        FAMILY, F.when(sheet == SHEET_STREET, F.lit(FAMILY_STREET)).otherwise(F.lit(FAMILY_DIRECT))
    )
    purchases = weighted_purchases_tagged(street, groups, lookup, several_groups)
    return company.select(*FACT_COLUMNS, FAMILY).unionByName(
        purchases.select(*FACT_COLUMNS, FAMILY)
    )


@dataclass
class Load:
    """A planned load: the fact rows (with row family) and the status of each workbook."""

    tagged: DataFrame
    workbooks: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.tagged.select(*FACT_COLUMNS)

    @property
    def left_out(self) -> DataFrame:
        return _left_out(self.workbooks)


def plan_load(rows: DataFrame, typology_channels: DataFrame, value_remaps: DataFrame,
              staging: str | None = None, several_groups: str = "mean") -> Load:
    """Plan the fact rows of a batch of sheet rows.

    ``several_groups`` is passed to the allocation (``"mean"`` or ``"sum"``).
    With ``staging`` set, a folder not used before, the workbooks' status, the standardised street rows
    and the purchase groups are written there once, and every branch that needs them reads them back.
    Direct rows are used once, so they go from the input to the fact rows.  Either way each raw row is cleaned once.
    """
    workbooks = workbook_status(rows)
    if staging is not None:
        workbooks = store.stage(workbooks, f"{staging}/workbooks")
    standard = standardize_sheets(loadable_rows(rows, _left_out(workbooks)), value_remaps)
    lookup = scan_lookup(typology_channels)
    return Load(fact_rows_tagged(standard, lookup, several_groups, staging), workbooks)


def build_fact(rows: DataFrame, typology_channels: DataFrame, value_remaps: DataFrame,
               staging: str | None = None) -> DataFrame:
    """The fact rows of a batch of sheet rows, without writing a fact table."""
    return plan_load(rows, typology_channels, value_remaps, staging).fact


def report_left_out(load: Load) -> DataFrame:
    """Log how many workbooks were left out; returns them and the sheet they miss."""
    n = load.left_out.count()
    if n:
        log.warning("%d workbook(s) left out for a missing agent sheet; the commit record names them", n)
    return load.left_out


def load_fact_table(rows: DataFrame, typology_channels: DataFrame, value_remaps: DataFrame,
                    target: str, work: str, several_groups: str = "mean") -> DataFrame:
    """Load a batch of sheet rows and append it to the fact table at ``target``.

    ``work`` is a fresh folder for staging.  Loading the same input twice into
    one target appends it twice.  Returns the left-out workbooks.
    """
    load = plan_load(rows, typology_channels, value_remaps, staging=work, several_groups=several_groups)
    store.append_fact(load.fact, target, load.workbooks)
    return report_left_out(load)


def reload_fact_table(rows: DataFrame, typology_channels: DataFrame, value_remaps: DataFrame,
                      target: str, work: str, several_groups: str = "mean") -> DataFrame:
    """Load a batch so that each workbook in it replaces its earlier fact rows.

    A workbook that now lacks an agent sheet loses its earlier rows.  Rows of
    workbooks not in the batch stay untouched; running it twice leaves one copy.
    """
    load = plan_load(rows, typology_channels, value_remaps, staging=work, several_groups=several_groups)
    store.replace_fact_workbooks(load.fact, target, load.workbooks)
    return report_left_out(load)
