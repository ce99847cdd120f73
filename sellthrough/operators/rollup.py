"""Purchase groups: agent purchases summed over all their text columns.

One hash aggregation (with map-side partial aggregation, so a hot agent code
is combined before the shuffle) gives both the sales and the discount sums;
the sales roll-up and the discount roll-up are projections of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.joined import joined_text, split_text
from sellthrough.schema import (
    AGENT_TYPOLOGY, DISCOUNTS, GROUP_DIMENSIONS, MEASURES, SALES, SHEET, SHEET_PURCHASES,
    SHEET_STREET, SOURCE_ID, TIPO_VENTA,
)

GROUP_COLUMNS = (SOURCE_ID,) + GROUP_DIMENSIONS + (TIPO_VENTA,)


def purchase_rows(standard: DataFrame) -> DataFrame:
    return standard.where(F.col(SHEET) == SHEET_PURCHASES)


def street_rows(standard: DataFrame) -> DataFrame:
    return standard.where(F.col(SHEET) == SHEET_STREET)


def purchase_groups(standard: DataFrame) -> DataFrame:
    """One row per purchase group with the sums of all eight measures.

    Groups differing only in an attribute (a name, a tax id) stay separate.
    """
    texts = GROUP_COLUMNS[1:]
    sums = purchase_rows(standard).groupBy(SOURCE_ID, joined_text(texts).alias("__texts")).agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    return split_text(sums, "__texts", texts).select(*GROUP_COLUMNS, *MEASURES)


def rollup_sales(groups: DataFrame) -> DataFrame:
    """Purchase groups with the six sales sums; discounts left out."""
    return groups.select(*GROUP_COLUMNS, *SALES)


def rollup_discounts(groups: DataFrame) -> DataFrame:
    """Purchase groups with the two discount sums, typology 'Agente Comercial'.

    Groups whose sums are zero stay.
    """
    return groups.select(
        SOURCE_ID, GROUP_DIMENSIONS[0], F.lit(AGENT_TYPOLOGY).alias("TIPOLOGIA"),
        *GROUP_DIMENSIONS[1:], TIPO_VENTA, *DISCOUNTS,
    )
