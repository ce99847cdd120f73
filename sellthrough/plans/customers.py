"""Jobs about the identity of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellthrough.operators.customers import customer_identities
from sellthrough.plans.expected_sql import clean_sql, sheet_list
from sellthrough.schema import KNOWN_SHEETS
from sellthrough.sources.tables import Inputs


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group the customer codes that belong to one customer, through shared tax ids and identity rules."""
    inp = Inputs(spark, folder)
    return customer_identities(inp.sheet_rows, inp.value_remaps)


def _present(expr: str) -> str:
    return f"CASE WHEN {clean_sql(expr)} <> 'nan' AND regexp_matches({clean_sql(expr)}, '[A-Za-z0-9]') THEN {clean_sql(expr)} END"


RESOLVE_CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT {_present("COD_CLIENTE")} AS code, {_present("NIF")} AS tax_id
  FROM (SELECT DISTINCT COD_CLIENTE, NIF FROM sheet_rows WHERE SHEET IN ({sheet_list(KNOWN_SHEETS)}))
),
links AS (
  SELECT 'code ' || code AS a, 'tax ' || tax_id AS b FROM pairs
  UNION ALL SELECT 'code ' || {_present("old_value")}, 'code ' || {_present("new_value")} FROM value_remaps WHERE column_name = 'COD_CLIENTE'
  UNION ALL SELECT 'tax ' || {_present("old_value")}, 'tax ' || {_present("new_value")} FROM value_remaps WHERE column_name = 'NIF'
),
edges AS (
  SELECT a, b FROM links WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM links WHERE a IS NOT NULL AND b IS NOT NULL
),
reach AS (
  SELECT DISTINCT code, 'code ' || code AS node FROM pairs WHERE code IS NOT NULL
  UNION
  SELECT reach.code, edges.b FROM reach JOIN edges ON edges.a = reach.node
)
SELECT r.code AS COD_CLIENTE, min(p.code) AS customer_id, count(DISTINCT p.code) AS codes, count(DISTINCT p.tax_id) AS tax_ids
FROM reach r JOIN pairs p ON r.node = 'code ' || p.code GROUP BY r.code
"""
