"""Estimated outlet-type split for purchases that found no street counterpart.

Such purchase groups lose their sales in the allocation.  Their split is
estimated from the same agent's street sales on other keys of the same
workbook: first the agent's mix for the same product (office, code, sector,
category, sub-category, line, brand; any month), else the agent's overall
mix in that office.  Mixes are shares of net sales pesos; a level whose
total is 0 is skipped.  Groups with no usable mix keep one row with a null
typology, ``basis = 'none'`` and their purchase sales unsplit, so the output
always adds up to the unmatched purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.operators.rollup import GROUP_COLUMNS, purchase_groups, street_rows
from sellthrough.schema import KEYS, SALES, SOURCE_ID

PRODUCT_LEVEL = (SOURCE_ID, "OFICINA_VENTAS", "COD_CLIENTE", "SECTOR", "CATEGORIA",
                 "SUB_CATEGORIA", "LINEA", "MARCA")
AGENT_LEVEL = (SOURCE_ID, "OFICINA_VENTAS", "COD_CLIENTE")


def _mix(street: DataFrame, level, basis: str) -> DataFrame:
    """Typology shares of street net sales per ``level`` key (levels with a zero total dropped)."""
    by_typ = street.groupBy(*level, "TIPOLOGIA").agg(F.sum("VENTA_NETA_COP").alias("__cop"))
    total = by_typ.groupBy(*level).agg(F.sum("__cop").alias("__tot"))
    return (
        by_typ.join(total.where(F.col("__tot") != 0), list(level))
        .select(*level, "TIPOLOGIA", (F.col("__cop") / F.col("__tot")).alias("share"),
                F.lit(basis).alias("basis"))
    )


def impute_unmatched_allocation(standard: DataFrame) -> DataFrame:
    """One row per (unmatched purchase group, estimated typology) with imputed sales.

    A purchase group is identified by all its columns (every dimension but
    the typology), as in the allocation.
    """
    groups = purchase_groups(standard)
    street = street_rows(standard)
    unmatched = groups.join(street.select(*KEYS).distinct(), list(KEYS), "left_anti").select(
        *GROUP_COLUMNS, *SALES
    )
    product_mix = _mix(street, PRODUCT_LEVEL, "agent_product")
    agent_mix = _mix(street, AGENT_LEVEL, "agent")
    has_product = product_mix.select(*PRODUCT_LEVEL).distinct()

    by_product = unmatched.join(product_mix, list(PRODUCT_LEVEL))
    rest = unmatched.join(has_product, list(PRODUCT_LEVEL), "left_anti")
    by_agent = rest.join(agent_mix, list(AGENT_LEVEL))
    has_agent = agent_mix.select(*AGENT_LEVEL).distinct()
    none = rest.join(has_agent, list(AGENT_LEVEL), "left_anti").select(
        "*", F.lit(None).cast("string").alias("TIPOLOGIA"), F.lit(None).cast("double").alias("share"),
        F.lit("none").alias("basis"),
    )
    est = by_product.unionByName(by_agent).unionByName(none)
    return est.select(
        *GROUP_COLUMNS, "TIPOLOGIA", "basis", "share",
        *[(F.coalesce(F.col("share"), F.lit(1.0)) * F.col(m) + F.lit(0.0)).alias(m) for m in SALES],
    )
