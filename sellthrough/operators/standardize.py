"""Standardise the rows of the known sheets.

Cleaning, zero-filling, sale-type tagging and identity remapping are all
narrow transformations.  The only joins are with the rule table, which Spark
broadcasts while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.text import clean_or_token
from sellthrough.operators.columns import fill_numeric
from sellthrough.schema import (
    DIMENSIONS, DIRECT_SHEETS, DISCOUNTS, KNOWN_SHEETS, MEASURES, REMAPPED_COLUMNS,
    SALE_COMPANY, SALE_PURCHASE, SALE_STREET, SHEET, SHEET_COLUMNS, SHEET_PURCHASES,
    SHEET_STREET, SOURCE_ID, TIPO_VENTA,
)

STANDARD_COLUMNS = SHEET_COLUMNS + (TIPO_VENTA,)


def known_sheets(rows: DataFrame) -> DataFrame:
    """Rows of the five known sheets (exact names); other sheets are ignored."""
    return rows.where(F.col(SHEET).isin(*KNOWN_SHEETS))


def remap_rules(value_remaps: DataFrame) -> DataFrame:
    """Identity rules, one per (column_name, old_value); a null target keeps the value.

    Exact copies of a rule are dropped.  Two rules with the same source but different targets are an
    error, since either choice would be arbitrary; the table is checked on every call.
    """
    rules = value_remaps.select("column_name", "old_value", "new_value").distinct()
    conflict = rules.groupBy("column_name", "old_value").count().where("count > 1").first()
    if conflict:
        raise ValueError(
            f"identity rules for {conflict['column_name']} {conflict['old_value']!r} have different targets"
        )
    return rules


def apply_remaps(df: DataFrame, value_remaps: DataFrame, columns=REMAPPED_COLUMNS,
                 only: Column | None = None) -> DataFrame:
    """Replace whole values by their rule target, one hop, each column on its own.

    Rules ``a -> b`` and ``b -> c`` turn ``a`` into ``b``: every column is
    looked up once in the original rule table.  ``only`` restricts the
    replacement to rows where it is true.
    """
    rules = remap_rules(value_remaps)
    out = df
    for i, column in enumerate(columns):
        old, new = f"__old_{i}", f"__new_{i}"
        side = rules.where(F.col("column_name") == column).select(
            F.col("old_value").alias(old), F.col("new_value").alias(new)
        )
        cond = F.col(column) == F.col(old)
        if only is not None:
            cond = cond & only
        out = out.join(side, cond, "left")
        out = out.withColumn(column, F.coalesce(F.col(new), F.col(column))).drop(old, new)
    return out


def sale_type(sheet: Column) -> Column:
    return (
        F.when(sheet.isin(*DIRECT_SHEETS), F.lit(SALE_COMPANY))
        .when(sheet == SHEET_PURCHASES, F.lit(SALE_PURCHASE))
        .when(sheet == SHEET_STREET, F.lit(SALE_STREET))
    )


def clean_sheet_rows(rows: DataFrame) -> DataFrame:
    """Clean the 18 dimensions (null -> 'nan'); other columns are unchanged."""
    return rows.select(
        F.col(SOURCE_ID), F.col(SHEET),
        *[clean_or_token(c).alias(c) for c in DIMENSIONS],
        *[F.col(m) for m in MEASURES],
    )


def standardize_sheets(rows: DataFrame, value_remaps: DataFrame) -> DataFrame:
    """Standardised rows of the five known sheets, repeats kept.

    Dimensions are cleaned (null -> 'nan'), measures zero-filled (null and NaN
    -> 0) and tagged with ``TIPO_VENTA``.  Purchase rows lose their typology
    and have agent code, name and tax id remapped; street rows carry no
    discounts.  Street rows are never remapped.
    """
    sheet = F.col(SHEET)
    is_purchase = sheet == SHEET_PURCHASES
    cleaned = clean_sheet_rows(known_sheets(rows))
    tagged = cleaned.select(
        F.col(SOURCE_ID), sheet,
        *[
            (F.when(~is_purchase, F.col(c)) if c == "TIPOLOGIA" else F.col(c)).alias(c)
            for c in DIMENSIONS
        ],
        *[
            (F.when(sheet != SHEET_STREET, F.col(m)) if m in DISCOUNTS else F.col(m)).alias(m)
            for m in MEASURES
        ],
        sale_type(sheet).alias(TIPO_VENTA),
    )
    remapped = apply_remaps(fill_numeric(tagged), value_remaps, only=F.col(SHEET) == SHEET_PURCHASES)
    return remapped.select(*STANDARD_COLUMNS)


def purchases_before_remap(rows: DataFrame) -> DataFrame:
    """Cleaned purchase rows with the identity columns not yet remapped."""
    return clean_sheet_rows(rows.where(F.col(SHEET) == SHEET_PURCHASES))


def remap_customers(rows: DataFrame, value_remaps: DataFrame) -> DataFrame:
    """Purchase rows after the identity rules, with a flag for changed rows."""
    before = purchases_before_remap(rows).select(
        SOURCE_ID, *[F.col(c).alias(f"__was_{c}") for c in REMAPPED_COLUMNS],
        *REMAPPED_COLUMNS,
    )
    after = apply_remaps(before, value_remaps)
    changed = None
    for c in REMAPPED_COLUMNS:
        diff = ~F.col(c).eqNullSafe(F.col(f"__was_{c}"))
        changed = diff if changed is None else changed | diff
    return after.select(SOURCE_ID, *REMAPPED_COLUMNS, changed.alias("remapped"))
