"""Column sets, sheet names and literal values of the sales-and-budget model."""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_ID = "SOURCE_ID"
SHEET = "SHEET"

# Sheet names as they appear in the workbooks.
SHEET_DIRECT = "Sin GC y AC"
SHEET_DIGITAL = "Digital"
SHEET_CHAINS = "GC"
SHEET_PURCHASES = "AC - Compras"
SHEET_STREET = "AC - Calle"
DIRECT_SHEETS = (SHEET_DIRECT, SHEET_DIGITAL, SHEET_CHAINS)
AGENT_SHEETS = (SHEET_PURCHASES, SHEET_STREET)
KNOWN_SHEETS = DIRECT_SHEETS + AGENT_SHEETS

# The 18 text dimensions of a sales sheet, in sheet order.
DIMENSIONS = (
    "OFICINA_VENTAS", "TIPOLOGIA", "NIF", "AGRUPA_CLIENTES", "FORMATO",
    "COD_CLIENTE", "NOM_CLIENTE", "SECTOR", "SECTOR_CLAVE", "CATEGORIA",
    "CATEGORIA_CLAVE", "SUB_CATEGORIA", "SUB_CATEGORIA_CLAVE", "LINEA",
    "LINEA_CLAVE", "MARCA", "MARCA_CLAVE", "MES",
)
# Sales measures, each allocated by its own street counterpart.
SALES = (
    "PPTO_NETO_COP", "VENTA_NETA_COP", "VENTA_NETA_KG",
    "VENTA_NETA_ANT_COP", "VENTA_NETA_ANT_KG", "PPTO_NETO_KG",
)
DISCOUNTS = ("PPTO_DCTOS", "DCTOS_ACT")
MEASURES = SALES + DISCOUNTS
# Measure order used by purchase reconciliation reports.
REPORT_MEASURES = SALES + ("DCTOS_ACT", "PPTO_DCTOS")

SHEET_COLUMNS = (SOURCE_ID, SHEET) + DIMENSIONS + MEASURES

# Purchases and street sales of one agent meet on these keys, within one workbook.
KEYS = (
    SOURCE_ID, "OFICINA_VENTAS", "COD_CLIENTE", "SECTOR", "CATEGORIA",
    "SUB_CATEGORIA", "LINEA", "MARCA", "MES",
)
# A purchase group is every dimension but the outlet type.
GROUP_DIMENSIONS = tuple(d for d in DIMENSIONS if d != "TIPOLOGIA")
# Code columns remapped by identity rules.
REMAPPED_COLUMNS = ("COD_CLIENTE", "NOM_CLIENTE", "NIF")
# Product hierarchy as (code column, name column) pairs.
HIERARCHY_LEVELS = (
    ("SECTOR_CLAVE", "SECTOR"),
    ("CATEGORIA_CLAVE", "CATEGORIA"),
    ("SUB_CATEGORIA_CLAVE", "SUB_CATEGORIA"),
    ("LINEA_CLAVE", "LINEA"),
    ("MARCA_CLAVE", "MARCA"),
)

TIPO_VENTA = "TIPO_VENTA"
# Sale types: company sell-in (the literal keeps its n-tilde and a plain i),
# agent purchases (sell-in) and agent street sales (sell-out).
SALE_COMPANY = "Compañia"
SALE_PURCHASE = "Compra"
SALE_STREET = "Calle"

# Fixed values of the agent purchase rows.
AGENT_TYPOLOGY = "Agente Comercial"
AGENT_CHANNEL = "Tradicional"
AGENT_SUB_CHANNEL = "Agente Comercial"

# Token that missing text becomes after cleaning; missing keys join on it.
NULL_TOKEN = "nan"

LOOKUP_COLUMNS = ("TIPOLOGIA", "CANAL", "SUB_CANAL")
HIERARCHY_COLUMNS = ("CANAL", "SUB_CANAL", "CANAL_DCTOS", "SUB_CANAL_DCTOS", "TIPOLOGIA_DCTOS")
FACT_COLUMNS = (SOURCE_ID,) + DIMENSIONS + MEASURES + (TIPO_VENTA,) + HIERARCHY_COLUMNS

SHEET_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (SOURCE_ID, SHEET) + DIMENSIONS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)
FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (SOURCE_ID,) + DIMENSIONS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField(c, T.StringType()) for c in (TIPO_VENTA,) + HIERARCHY_COLUMNS]
)
