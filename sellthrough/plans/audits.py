"""Audit jobs: duplicates, identity and hierarchy conflicts, allocation losses, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellthrough.operators import audits as ops
from sellthrough.operators import impute as impute_ops
from sellthrough.operators import lookup as lookup_ops
from sellthrough.plans.allocation import standardized
from sellthrough.plans.expected_sql import (
    ALLOCATION_CTES, clean_sql, cols, token_sql, using,
)
from sellthrough.schema import DIMENSIONS, HIERARCHY_LEVELS, KEYS, SALES, SHEET_COLUMNS
from sellthrough.sources import folder as folder_ops
from sellthrough.sources.tables import Inputs


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet lines repeated within a workbook and sheet, identical in every column."""
    return ops.duplicate_lines(Inputs(spark, folder).sheet_rows)


DUPLICATE_LINES_SQL = f"""
SELECT SOURCE_ID, SHEET, COD_CLIENTE, MES, count(*) AS copies
FROM sheet_rows GROUP BY {cols(SHEET_COLUMNS)} HAVING count(*) >= 2
"""


def duplicate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks delivered twice under different file names with the same content."""
    return ops.duplicate_workbooks(Inputs(spark, folder).sheet_rows)


_CONTENT = [c for c in SHEET_COLUMNS if c != "SOURCE_ID"]
DUPLICATE_WORKBOOKS_SQL = f"""
WITH c AS (
  SELECT SOURCE_ID, {cols(_CONTENT)}, count(*) AS n FROM sheet_rows GROUP BY ALL
),
sizes AS (SELECT SOURCE_ID, count(*) AS lines, sum(n) AS rows FROM c GROUP BY SOURCE_ID),
same AS (
  SELECT a.SOURCE_ID AS a, b.SOURCE_ID AS b, count(*) AS matched
  FROM c a JOIN c b ON a.SOURCE_ID <> b.SOURCE_ID AND a.n = b.n
    AND {" AND ".join(f"a.{x} IS NOT DISTINCT FROM b.{x}" for x in _CONTENT)}
  GROUP BY ALL
)
SELECT s.a AS SOURCE_ID, min(s.b) AS same_as, max(sa.rows) AS rows
FROM same s JOIN sizes sa ON sa.SOURCE_ID = s.a JOIN sizes sb ON sb.SOURCE_ID = s.b
WHERE s.matched = sa.lines AND sa.lines = sb.lines
GROUP BY s.a
"""


def workbook_sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sheet of every workbook, flagging missing agent sheets and unknown sheets."""
    return ops.workbook_sheet_inventory(Inputs(spark, folder).sheet_rows)


WORKBOOK_SHEET_INVENTORY_SQL = """
SELECT SOURCE_ID,
  count(*) FILTER (WHERE SHEET = 'Sin GC y AC') AS sin_gc_ac,
  count(*) FILTER (WHERE SHEET = 'Digital') AS digital,
  count(*) FILTER (WHERE SHEET = 'GC') AS gc,
  count(*) FILTER (WHERE SHEET = 'AC - Compras') AS compras,
  count(*) FILTER (WHERE SHEET = 'AC - Calle') AS calle,
  count(*) FILTER (WHERE SHEET NOT IN ('Sin GC y AC', 'Digital', 'GC', 'AC - Compras', 'AC - Calle')) AS unknown,
  (count(*) FILTER (WHERE SHEET = 'AC - Compras') > 0
   AND count(*) FILTER (WHERE SHEET = 'AC - Calle') > 0) AS loadable
FROM sheet_rows GROUP BY SOURCE_ID
"""


def hierarchy_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes that carry more than one cleaned name, per hierarchy level."""
    return ops.hierarchy_code_conflicts(Inputs(spark, folder).sheet_rows)


HIERARCHY_CODE_CONFLICTS_SQL = f"""
WITH p AS (
  {" UNION ALL ".join(
      f"SELECT '{code}' AS level, {code} AS code, {clean_sql(name)} AS name FROM sheet_rows "
      f"WHERE {code} IS NOT NULL AND {name} IS NOT NULL" for code, name in HIERARCHY_LEVELS)}
)
SELECT level, code, count(DISTINCT name) AS names FROM p GROUP BY ALL HAVING count(DISTINCT name) >= 2
"""


def customer_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Agent codes still carrying several names or tax ids after remapping."""
    return ops.customer_identity_conflicts(standardized(spark, folder))


CUSTOMER_IDENTITY_CONFLICTS_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT SOURCE_ID, COD_CLIENTE, count(DISTINCT NOM_CLIENTE) AS names, count(DISTINCT NIF) AS nifs
FROM std WHERE SHEET = 'AC - Compras' GROUP BY ALL
HAVING count(DISTINCT NOM_CLIENTE) > 1 OR count(DISTINCT NIF) > 1
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files that arrived more than 31 days after the end of their period."""
    return folder_ops.late_arrivals(Inputs(spark, folder).workbook_files)


LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT *, (strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH)::TIMESTAMP AS pend
  FROM workbook_files WHERE period IS NOT NULL
)
SELECT source_id, period, received_at,
  CAST(floor((epoch_us(received_at::TIMESTAMPTZ) - epoch_us(pend::TIMESTAMPTZ)) / 86400000000.0) AS INTEGER) AS days_late
FROM f WHERE epoch_us(received_at::TIMESTAMPTZ) > epoch_us(pend::TIMESTAMPTZ) + 31 * 86400000000
"""


def empty_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Text values that cleaning reduces to the empty string or to spaces only."""
    return ops.empty_after_cleaning(Inputs(spark, folder).sheet_rows)


EMPTY_AFTER_CLEANING_SQL = f"""
WITH v AS (
  {" UNION ALL ".join(f"SELECT '{d}' AS \"column\", {d} AS value FROM sheet_rows WHERE {d} IS NOT NULL" for d in DIMENSIONS)}
)
SELECT "column", value, count(*) AS rows FROM v
WHERE regexp_matches({clean_sql("value")}, '^[\\t\\n\\x0b\\f\\r\\x1c-\\x1f ]*$')
GROUP BY ALL
"""


def month_number(spark: SparkSession, folder: str) -> DataFrame:
    """Month number of every spelling of the month column, with its row count."""
    inp = Inputs(spark, folder)
    return ops.month_number(inp.sheet_rows, inp.month_codes)


MONTH_NUMBER_SQL = """
SELECT MES, CAST(m.month_no AS INTEGER) AS month_no, count(*) AS rows
FROM sheet_rows s LEFT JOIN month_codes m ON m.code = s.MES GROUP BY ALL
"""


def lookup_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet typologies occurring more than once in the lookup after cleaning."""
    return lookup_ops.lookup_duplicates(Inputs(spark, folder).typology_channels)


LOOKUP_DUPLICATES_SQL = f"""
SELECT {token_sql("TIPOLOGIA")} AS TIPOLOGIA, count(*) AS entries,
  count(DISTINCT TIPOLOGIA) AS spellings
FROM typology_channels GROUP BY 1 HAVING count(*) >= 2
"""


def unmatched_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase groups whose keys match no street row."""
    return ops.unmatched_purchases(standardized(spark, folder))


UNMATCHED_PURCHASES_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT {cols(KEYS)}, NOM_CLIENTE, VENTA_NETA_COP, VENTA_NETA_KG FROM groups g
WHERE NOT EXISTS (SELECT 1 FROM street s WHERE {" AND ".join(f"s.{k} = g.{k}" for k in KEYS)})
"""

_KEY_STATS_CTES = ALLOCATION_CTES + f""",
pk AS (SELECT {cols(KEYS)}, count(*) AS k, count(DISTINCT NOM_CLIENTE) AS names,
         {", ".join(f"sum({m}) AS P_{m}" for m in SALES)} FROM groups GROUP BY ALL),
sk AS (SELECT {cols(KEYS)}, {", ".join(f"sum({m}) AS S_{m}" for m in SALES)}
       FROM street GROUP BY ALL),
ks AS (SELECT pk.*, {", ".join(f"sk.S_{m}" for m in SALES)}, sk.SOURCE_ID IS NOT NULL AS has_street
       FROM pk LEFT JOIN sk {using(KEYS)})"""


def zero_weight_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation keys whose street total of a measure is zero, with the purchases lost."""
    return ops.zero_weight_keys(standardized(spark, folder))


ZERO_WEIGHT_KEYS_SQL = f"""
WITH {_KEY_STATS_CTES}
{" UNION ALL ".join(
    f"SELECT {cols(KEYS)}, '{m}' AS Variable, P_{m} AS purchase FROM ks WHERE has_street AND S_{m} = 0"
    for m in SALES)}
"""


def multi_group_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation keys with several purchase groups."""
    return ops.multi_group_keys(standardized(spark, folder))


MULTI_GROUP_KEYS_SQL = f"""
WITH {_KEY_STATS_CTES}
SELECT {cols(KEYS)}, k AS groups, names FROM ks WHERE has_street AND k >= 2
"""


def orphan_street_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Street-sale keys that match no purchase group."""
    return ops.orphan_street_sales(standardized(spark, folder))


ORPHAN_STREET_SALES_SQL = f"""
WITH {ALLOCATION_CTES}
SELECT {cols(KEYS)}, count(*) AS rows, sum(VENTA_NETA_COP) AS VENTA_NETA_COP FROM street s
WHERE NOT EXISTS (SELECT 1 FROM groups g WHERE {" AND ".join(f"s.{k} = g.{k}" for k in KEYS)})
GROUP BY ALL
"""


def allocation_gap_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase sales lost by allocation, per measure and cause."""
    return ops.allocation_gap_breakdown(standardized(spark, folder))


ALLOCATION_GAP_BREAKDOWN_SQL = f"""
WITH {_KEY_STATS_CTES}
{" UNION ALL ".join(
    f"SELECT '{m}' AS Variable, 'no_match' AS cause, coalesce(sum(P_{m}) FILTER (WHERE NOT has_street), 0.0) AS amount FROM ks "
    f"UNION ALL SELECT '{m}', 'zero_total', coalesce(sum(P_{m}) FILTER (WHERE has_street AND S_{m} = 0), 0.0) FROM ks "
    f"UNION ALL SELECT '{m}', 'several_groups', coalesce(sum((1 - 1 / k) * P_{m}) FILTER (WHERE has_street AND S_{m} <> 0 AND k > 1), 0.0) FROM ks"
    for m in SALES)}
"""


def remap_rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchase rows each identity rule changes, and which rules chain."""
    inp = Inputs(spark, folder)
    return ops.remap_rule_usage(inp.sheet_rows, inp.value_remaps)


REMAP_RULE_USAGE_SQL = f"""
WITH v AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS col, {token_sql(c)} AS value FROM sheet_rows WHERE SHEET = 'AC - Compras'" for c in ("COD_CLIENTE", "NOM_CLIENTE", "NIF"))}
),
h AS (SELECT col, value, count(*) AS hits FROM v GROUP BY ALL)
SELECT r.column_name, r.old_value, r.new_value, coalesce(h.hits, 0) AS hits,
  EXISTS (SELECT 1 FROM value_remaps r2 WHERE r2.column_name = r.column_name
          AND r2.old_value = r.new_value AND r2.old_value <> r.old_value) AS chained
FROM value_remaps r LEFT JOIN h ON h.col = r.column_name AND h.value = r.old_value
"""


def remap_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Final value of every identity rule's chain of replacements, with cycle detection."""
    return ops.remap_chains(Inputs(spark, folder).value_remaps)


REMAP_CHAINS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT column_name, old_value, new_value FROM value_remaps),
walk AS (
  SELECT column_name, old_value, old_value AS cur, [old_value] AS visited, 0 AS hops,
    'active' AS state
  FROM r
  UNION ALL
  SELECT w.column_name, w.old_value,
    CASE WHEN e.new_value IS NULL OR list_contains(w.visited, e.new_value) THEN w.cur ELSE e.new_value END,
    CASE WHEN e.new_value IS NULL OR list_contains(w.visited, e.new_value) THEN w.visited
         ELSE list_append(w.visited, e.new_value) END,
    w.hops + CASE WHEN e.new_value IS NULL OR list_contains(w.visited, e.new_value) THEN 0 ELSE 1 END,
    CASE WHEN e.new_value IS NULL THEN 'done'
         WHEN list_contains(w.visited, e.new_value) THEN 'cycle' ELSE 'active' END
  FROM walk w LEFT JOIN r e ON e.column_name = w.column_name AND e.old_value = w.cur
  WHERE w.state = 'active'
)
SELECT column_name, old_value, CASE WHEN state = 'done' THEN cur END AS final,
  CAST(hops AS INTEGER) AS hops, state = 'cycle' AS cycle
FROM walk WHERE state <> 'active'
"""


def impute_unmatched_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated outlet-type split of purchases with no street counterpart."""
    return impute_ops.impute_unmatched_allocation(standardized(spark, folder))


def agent_street_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook and agent, the share of purchases whose keys found street rows."""
    return ops.agent_street_coverage(standardized(spark, folder))


AGENT_STREET_COVERAGE_SQL = f"""
WITH {_KEY_STATS_CTES},
a AS (
  SELECT SOURCE_ID, COD_CLIENTE, sum(P_VENTA_NETA_COP) AS purchases,
    sum(CASE WHEN has_street THEN P_VENTA_NETA_COP ELSE 0.0 END) AS matched,
    sum(CASE WHEN has_street AND S_VENTA_NETA_COP <> 0 THEN P_VENTA_NETA_COP / k ELSE 0.0 END) AS allocated
  FROM ks GROUP BY ALL
)
SELECT *, CASE WHEN purchases <> 0 THEN matched / purchases END AS coverage FROM a
"""
