"""Shared fragments of the expected-result SQL that tests run on DuckDB.

Each job module states, next to its Spark job, a DuckDB query over the input
tables (registered as views under their table names) that computes the same
result.  These fragments spell out the parts they share: text cleaning and
the standardised sheet rows.
"""

from __future__ import annotations

from sellthrough.schema import (
    DIMENSIONS, DIRECT_SHEETS, DISCOUNTS, FACT_COLUMNS, GROUP_DIMENSIONS,
    KEYS, KNOWN_SHEETS, MEASURES, SALES,
)


def clean_sql(expr: str) -> str:
    """DuckDB form of the text cleaning.

    DuckDB has no NFKD; ``strip_accents`` decomposes accented letters, and
    the compatibility characters that occur in sheet text (masculine and
    feminine ordinals, one half, trade mark, no-break space) are spelled out.
    """
    inner = expr
    for old, new in (("º", "o"), ("ª", "a"), ("½", "12"), ("™", "TM")):
        inner = f"replace({inner}, '{old}', '{new}')"
    inner = f"replace({inner}, chr(160), ' ')"
    return (
        f"regexp_replace(strip_accents({inner}), "
        r"'[^A-Za-z0-9\t\n\x0b\f\r\x1c-\x1f ]', '', 'g')"
    )


def token_sql(expr: str) -> str:
    return f"coalesce({clean_sql(expr)}, 'nan')"


def zero_sql(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END, 0.0)"


def sheet_list(names) -> str:
    return ", ".join(f"'{n}'" for n in names)


def cols(names, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{n}" for n in names)


def using(names) -> str:
    return f"USING ({cols(names)})"


_CLEANED = ",\n    ".join(f"{token_sql(d)} AS {d}" for d in DIMENSIONS)
_ZEROED = ",\n    ".join(
    (f"CASE WHEN SHEET = 'AC - Calle' THEN 0.0 ELSE {zero_sql(m)} END AS {m}"
     if m in DISCOUNTS else f"{zero_sql(m)} AS {m}")
    for m in MEASURES
)


def _remapped(d: str) -> str:
    alias = {"COD_CLIENTE": "rc", "NOM_CLIENTE": "rn", "NIF": "rf"}.get(d)
    if d == "TIPOLOGIA":
        return "CASE WHEN s.SHEET = 'AC - Compras' THEN NULL ELSE s.TIPOLOGIA END AS TIPOLOGIA"
    if alias:
        return (f"CASE WHEN s.SHEET = 'AC - Compras' THEN coalesce({alias}.new_value, s.{d}) "
                f"ELSE s.{d} END AS {d}")
    return f"s.{d}"


# CTE ``std0``: cleaned, zero-filled and tagged rows of the known sheets.
_CLEANED_TEMPLATE = f"""
std0 AS (
  SELECT SOURCE_ID, SHEET,
    {_CLEANED},
    {_ZEROED},
    CASE WHEN SHEET IN ({sheet_list(DIRECT_SHEETS)}) THEN 'Compañia'
         WHEN SHEET = 'AC - Compras' THEN 'Compra' ELSE 'Calle' END AS TIPO_VENTA
  FROM {{source}} WHERE SHEET IN ({sheet_list(KNOWN_SHEETS)})
)"""
CLEANED_CTE = _CLEANED_TEMPLATE.format(source="sheet_rows")

# CTEs ``std0`` and ``std`` (standardised rows: purchases remapped, no typology).
_STD_TAIL = f""",
std AS (
  SELECT s.SOURCE_ID, s.SHEET, {", ".join(_remapped(d) for d in DIMENSIONS)},
    {cols(MEASURES, "s.")}, s.TIPO_VENTA
  FROM std0 s
  LEFT JOIN value_remaps rc ON rc.column_name = 'COD_CLIENTE' AND rc.old_value = s.COD_CLIENTE
  LEFT JOIN value_remaps rn ON rn.column_name = 'NOM_CLIENTE' AND rn.old_value = s.NOM_CLIENTE
  LEFT JOIN value_remaps rf ON rf.column_name = 'NIF' AND rf.old_value = s.NIF
)"""


def standard_ctes(source: str = "sheet_rows") -> str:
    return _CLEANED_TEMPLATE.format(source=source) + _STD_TAIL


STANDARD_CTES = standard_ctes()

GROUP_COLUMNS_SQL = cols(("SOURCE_ID",) + GROUP_DIMENSIONS + ("TIPO_VENTA",))

# CTEs ``groups`` (purchase groups), ``street``, ``pairs``, ``ptot`` and ``alloc``
# (allocated rows, the total taken over the joined pairs as aggregate plus join).
_ALLOCATION_TAIL = f""",
groups AS (
  SELECT {GROUP_COLUMNS_SQL}, {", ".join(f"sum({m}) AS {m}" for m in MEASURES)}
  FROM std WHERE SHEET = 'AC - Compras' GROUP BY ALL
),
street AS (SELECT * FROM std WHERE SHEET = 'AC - Calle'),
pairs AS (
  SELECT g.*, st.TIPOLOGIA AS TIPOLOGIA, {", ".join(f"st.{m} AS s_{m}" for m in SALES)}
  FROM street st JOIN groups g {using(KEYS)}
),
ptot AS (
  SELECT {cols(KEYS)}, {", ".join(f"sum(s_{m}) AS t_{m}" for m in SALES)}
  FROM pairs GROUP BY ALL
),
alloc AS (
  SELECT SOURCE_ID, OFICINA_VENTAS, TIPOLOGIA, {cols(GROUP_DIMENSIONS[1:])}, TIPO_VENTA,
    {", ".join(f"(CASE WHEN t_{m} <> 0 THEN s_{m} / t_{m} ELSE 0.0 END) * {m} + 0.0 AS {m}" for m in SALES)}
  FROM pairs JOIN ptot {using(KEYS)}
),
lookup AS (
  SELECT {token_sql("TIPOLOGIA")} AS TIPOLOGIA, {token_sql("CANAL")} AS CANAL,
    {token_sql("SUB_CANAL")} AS SUB_CANAL
  FROM typology_channels
)"""


def allocation_ctes(source: str = "sheet_rows") -> str:
    return standard_ctes(source) + _ALLOCATION_TAIL


ALLOCATION_CTES = allocation_ctes()

# Workbooks having both agent sheets, and their rows.
LOADABLE_CTES = """
ok AS (
  SELECT SOURCE_ID FROM sheet_rows GROUP BY SOURCE_ID
  HAVING count(*) FILTER (WHERE SHEET = 'AC - Compras') > 0
     AND count(*) FILTER (WHERE SHEET = 'AC - Calle') > 0
),
loadable AS (SELECT * FROM sheet_rows WHERE SOURCE_ID IN (SELECT SOURCE_ID FROM ok))"""


def weighted_ctes(source: str = "sheet_rows") -> str:
    """Allocation CTEs plus ``wrows`` and ``weighted`` (purchase fact rows, with ``fam``)."""
    return allocation_ctes(source) + f""",
wrows AS (
  SELECT * EXCLUDE (TIPO_VENTA, {cols(SALES)}), TIPO_VENTA, {cols(SALES)},
    0.0 AS PPTO_DCTOS, 0.0 AS DCTOS_ACT, 'allocated' AS fam FROM alloc
  UNION ALL BY NAME
  SELECT {GROUP_COLUMNS_SQL}, 'Agente Comercial' AS TIPOLOGIA,
    {", ".join(f"0.0 AS {m}" for m in SALES)}, PPTO_DCTOS, DCTOS_ACT, 'discount' AS fam
  FROM groups
),
weighted AS (
  SELECT w.*, l.CANAL, l.SUB_CANAL, 'Tradicional' AS CANAL_DCTOS,
    'Agente Comercial' AS SUB_CANAL_DCTOS, w.TIPOLOGIA AS TIPOLOGIA_DCTOS
  FROM wrows w LEFT JOIN lookup l ON w.TIPOLOGIA = l.TIPOLOGIA
)"""


def fact_ctes(source: str = "loadable", prefix: str = LOADABLE_CTES) -> str:
    """CTEs ending in ``fact``: every fact row with its row family ``fam``."""
    fact_cols = cols(FACT_COLUMNS)
    return prefix + "," + weighted_ctes(source) + f""",
company AS (
  SELECT s.*, l.CANAL, l.SUB_CANAL, l.CANAL AS CANAL_DCTOS,
    CASE WHEN s.SHEET = 'GC' THEN s.FORMATO ELSE l.SUB_CANAL END AS SUB_CANAL_DCTOS,
    s.TIPOLOGIA AS TIPOLOGIA_DCTOS,
    CASE WHEN s.SHEET = 'AC - Calle' THEN 'street' ELSE 'direct' END AS fam
  FROM std s LEFT JOIN lookup l ON s.TIPOLOGIA = l.TIPOLOGIA
  WHERE s.SHEET <> 'AC - Compras'
),
fact AS (
  SELECT {fact_cols}, fam FROM company
  UNION ALL
  SELECT {fact_cols}, fam FROM weighted
)"""


FACT_CTES = fact_ctes()
