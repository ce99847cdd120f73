"""Jobs over the input folder: cleaning, standardising and allocating agent purchases.

Every job takes ``(spark, folder)``, reads the tables of that folder and
returns a lazy DataFrame.  Next to each job, a ``*_SQL`` constant states the
same result as a DuckDB query over the tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellthrough.functions.text import clean_text_columns as _clean_columns
from sellthrough.functions.text import distinct_cleaned_values
from sellthrough.operators import allocate as alloc_ops
from sellthrough.operators import lookup as lookup_ops
from sellthrough.operators import rollup as rollup_ops
from sellthrough.operators import standardize as std_ops
from sellthrough.plans import load as load_plan
from sellthrough.plans.expected_sql import (
    ALLOCATION_CTES, CLEANED_CTE, GROUP_COLUMNS_SQL, STANDARD_CTES, clean_sql, cols, token_sql, using, weighted_ctes,
)
from sellthrough.schema import (
    DIMENSIONS, FACT_COLUMNS, GROUP_DIMENSIONS, KEYS, MEASURES, SALES, SHEET_COLUMNS,
)
from sellthrough.sinks import store
from sellthrough.sources.tables import Inputs


def standardized(spark: SparkSession, folder: str, staged: bool = False) -> DataFrame:
    """Standardised rows of the folder's sheets.

    Jobs that read them in several branches (street totals and street rows,
    purchase groups twice) take them ``staged``: written once to a fresh work
    folder and read back, so the text is cleaned once.
    """
    inp = Inputs(spark, folder)
    standard = std_ops.standardize_sheets(inp.sheet_rows, inp.value_remaps)
    if staged:
        standard = store.stage(standard, f"{store.fresh_folder(spark, 'work')}/standard")
    return standard


def _groups(standard: DataFrame) -> DataFrame:
    return rollup_ops.purchase_groups(standard)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct text value of the sheet dimensions and its cleaned form."""
    return distinct_cleaned_values(Inputs(spark, folder).sheet_rows, DIMENSIONS)


CLEAN_TEXT_SQL = f"""
WITH v AS (
  {" UNION ".join(f"SELECT {d} AS value FROM sheet_rows" for d in DIMENSIONS)}
)
SELECT value, {clean_sql("value")} AS cleaned FROM v WHERE value IS NOT NULL
"""


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """All sheet rows with the 18 dimensions cleaned; missing text becomes 'nan'."""
    return _clean_columns(Inputs(spark, folder).sheet_rows, DIMENSIONS).select(*SHEET_COLUMNS)


CLEAN_TEXT_COLUMNS_SQL = f"""
SELECT SOURCE_ID, SHEET, {", ".join(f"{token_sql(d)} AS {d}" for d in DIMENSIONS)},
  {cols(MEASURES)}
FROM sheet_rows
"""


def standardize_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rows of the five known sheets."""
    return standardized(spark, folder)


STANDARDIZE_SHEETS_SQL = f"WITH {STANDARD_CTES}\nSELECT * FROM std"


def remap_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows after the identity replacement rules, flagged when changed."""
    inp = Inputs(spark, folder)
    return std_ops.remap_customers(inp.sheet_rows, inp.value_remaps)


REMAP_CUSTOMERS_SQL = f"""
WITH {CLEANED_CTE}
SELECT s.SOURCE_ID,
  coalesce(rc.new_value, s.COD_CLIENTE) AS COD_CLIENTE,
  coalesce(rn.new_value, s.NOM_CLIENTE) AS NOM_CLIENTE,
  coalesce(rf.new_value, s.NIF) AS NIF,
  (coalesce(rc.new_value, s.COD_CLIENTE) <> s.COD_CLIENTE
   OR coalesce(rn.new_value, s.NOM_CLIENTE) <> s.NOM_CLIENTE
   OR coalesce(rf.new_value, s.NIF) <> s.NIF) AS remapped
FROM std0 s
LEFT JOIN value_remaps rc ON rc.column_name = 'COD_CLIENTE' AND rc.old_value = s.COD_CLIENTE
LEFT JOIN value_remaps rn ON rn.column_name = 'NOM_CLIENTE' AND rn.old_value = s.NOM_CLIENTE
LEFT JOIN value_remaps rf ON rf.column_name = 'NIF' AND rf.old_value = s.NIF
WHERE s.SHEET = 'AC - Compras'
"""


def scan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The typology-to-channel lookup with cleaned text."""
    return lookup_ops.scan_lookup(Inputs(spark, folder).typology_channels)


SCAN_LOOKUP_SQL = f"WITH {ALLOCATION_CTES}\nSELECT * FROM lookup"


def enrich_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows with channel and sub-channel of their typology."""
    inp = Inputs(spark, folder)
    street = rollup_ops.street_rows(standardized(spark, folder))
    return lookup_ops.enrich_lookup(street, lookup_ops.scan_lookup(inp.typology_channels))


ENRICH_LOOKUP_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT street.*, lookup.CANAL, lookup.SUB_CANAL
FROM street LEFT JOIN lookup ON street.TIPOLOGIA = lookup.TIPOLOGIA
"""


def rollup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Agent purchases summed over all their text columns, discounts left out."""
    return rollup_ops.rollup_sales(_groups(standardized(spark, folder)))


ROLLUP_SALES_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT {GROUP_COLUMNS_SQL}, {cols(SALES)} FROM groups
"""


def rollup_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-group discount sums, typology 'Agente Comercial'."""
    return rollup_ops.rollup_discounts(_groups(standardized(spark, folder)))


ROLLUP_DISCOUNTS_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT SOURCE_ID, OFICINA_VENTAS, 'Agente Comercial' AS TIPOLOGIA, {cols(GROUP_DIMENSIONS[1:])},
  TIPO_VENTA, PPTO_DCTOS, DCTOS_ACT
FROM groups
"""


def street_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Street sum of each sales measure per workbook and allocation key."""
    return alloc_ops.street_totals(standardized(spark, folder))


STREET_TOTALS_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT {cols(KEYS)}, {", ".join(f"sum({m}) AS {m}" for m in SALES)} FROM street GROUP BY ALL
"""


def street_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows paired with purchase groups on the allocation keys."""
    standard = standardized(spark, folder)
    return alloc_ops.street_purchase_pairs(standard, _groups(standard))


STREET_PURCHASE_PAIRS_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT {cols(KEYS)}, TIPOLOGIA, s_VENTA_NETA_COP AS VENTA_NETA_COP_CALLE,
  VENTA_NETA_COP AS VENTA_NETA_COP_COMPRA, s_VENTA_NETA_KG AS VENTA_NETA_KG_CALLE,
  VENTA_NETA_KG AS VENTA_NETA_KG_COMPRA
FROM pairs
"""


def street_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each street row's share of its key's street total."""
    return alloc_ops.street_shares(standardized(spark, folder))


STREET_SHARES_SQL = f"""
WITH {ALLOCATION_CTES},
tot AS (SELECT {cols(KEYS)}, sum(VENTA_NETA_COP) AS tc, sum(VENTA_NETA_KG) AS tk
        FROM street GROUP BY ALL)
SELECT {cols(KEYS)}, TIPOLOGIA,
  CASE WHEN tc <> 0 THEN VENTA_NETA_COP / tc ELSE 0.0 END + 0.0 AS share_cop,
  CASE WHEN tk <> 0 THEN VENTA_NETA_KG / tk ELSE 0.0 END + 0.0 AS share_kg
FROM street JOIN tot {using(KEYS)}
"""


def allocate_proportional(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-group sales split over street rows in proportion to their own sales."""
    standard = standardized(spark, folder)
    return alloc_ops.allocate_proportional(standard, _groups(standard))


ALLOCATE_PROPORTIONAL_SQL = f"WITH {ALLOCATION_CTES}\nSELECT * FROM alloc"


def allocated_by_typology(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated purchases summed by outlet type."""
    return alloc_ops.allocated_by_typology(allocate_proportional(spark, folder))


ALLOCATED_BY_TYPOLOGY_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT TIPOLOGIA, {", ".join(f"sum({m}) AS {m}" for m in SALES)}, count(*) AS pairs
FROM alloc GROUP BY TIPOLOGIA
"""


def weighted_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated purchase rows and discount rows with the channel hierarchy."""
    inp = Inputs(spark, folder)
    standard = standardized(spark, folder)
    return load_plan.weighted_purchases(
        standard, lookup_ops.scan_lookup(inp.typology_channels)
    )


WEIGHTED_PURCHASES_SQL = f"""
WITH {weighted_ctes()}
SELECT {cols(FACT_COLUMNS)} FROM weighted
"""


def weighted_purchases_summed(spark: SparkSession, folder: str) -> DataFrame:
    """Variant allocation with purchases summed per key before the join."""
    standard = standardized(spark, folder)
    return alloc_ops.allocate_summed(standard, _groups(standard))


WEIGHTED_PURCHASES_SUMMED_SQL = f"""
WITH {ALLOCATION_CTES},
stot AS (SELECT {cols(KEYS)}, {", ".join(f"sum({m}) AS S_{m}" for m in SALES)}
         FROM street GROUP BY ALL),
psum AS (SELECT {cols(KEYS)}, {", ".join(f"sum({m}) AS P_{m}" for m in SALES)}
         FROM groups GROUP BY ALL)
SELECT {cols(KEYS)}, TIPOLOGIA,
  {", ".join(f"(CASE WHEN S_{m} <> 0 THEN {m} / S_{m} ELSE 0.0 END) * P_{m} + 0.0 AS {m}" for m in SALES)}
FROM street JOIN stot {using(KEYS)} JOIN psum {using(KEYS)}
"""
