"""Report jobs: sales, budget, discounts and customers of the consolidated data.

Reports over the fact table take the fact rows as a lazy plan of the input
folder; a production run points them at the stored table instead
(``sellthrough.sinks.store.read_fact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellthrough.operators import reports as ops
from sellthrough.plans.allocation import standardized
from sellthrough.plans.fact import planned_fact
from sellthrough.plans.expected_sql import ALLOCATION_CTES, FACT_CTES
from sellthrough.sinks import store
from sellthrough.sources.tables import Inputs


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, budget and discounts of the fact table by sale type and channel."""
    return ops.sales_by_channel(planned_fact(spark, folder))


SALES_BY_CHANNEL_SQL = f"""
WITH {FACT_CTES}
SELECT TIPO_VENTA, CANAL, SUB_CANAL, sum(VENTA_NETA_COP) AS VENTA_NETA_COP,
  sum(VENTA_NETA_KG) AS VENTA_NETA_KG, sum(PPTO_NETO_COP) AS PPTO_NETO_COP,
  sum(DCTOS_ACT) AS DCTOS_ACT, count(*) AS rows
FROM fact GROUP BY ALL
"""


def budget_attainment_by_office_month(spark: SparkSession, folder: str) -> DataFrame:
    """Company sell-in against budget per workbook, sales office and month."""
    return ops.budget_attainment_by_office_month(planned_fact(spark, folder))


BUDGET_ATTAINMENT_BY_OFFICE_MONTH_SQL = f"""
WITH {FACT_CTES},
s AS (SELECT SOURCE_ID, OFICINA_VENTAS, MES, sum(VENTA_NETA_COP) AS venta,
        sum(PPTO_NETO_COP) AS ppto
      FROM fact WHERE TIPO_VENTA IN ('Compañia', 'Compra') GROUP BY ALL)
SELECT *, CASE WHEN ppto <> 0 THEN venta / ppto END AS attainment FROM s
"""


def growth_vs_prior_year_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales growth against the prior year per workbook and brand."""
    return ops.growth_vs_prior_year_by_brand(planned_fact(spark, folder))


GROWTH_VS_PRIOR_YEAR_BY_BRAND_SQL = f"""
WITH {FACT_CTES},
s AS (SELECT SOURCE_ID, MARCA, sum(VENTA_NETA_COP) AS cop, sum(VENTA_NETA_ANT_COP) AS cop_ant,
        sum(VENTA_NETA_KG) AS kg, sum(VENTA_NETA_ANT_KG) AS kg_ant
      FROM fact WHERE TIPO_VENTA IN ('Compañia', 'Compra') GROUP BY ALL)
SELECT *, CASE WHEN cop_ant <> 0 THEN cop / cop_ant - 1 END AS growth_cop FROM s
"""


def discounts_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and budgeted discounts by the discount channel hierarchy."""
    return ops.discounts_by_channel(planned_fact(spark, folder))


DISCOUNTS_BY_CHANNEL_SQL = f"""
WITH {FACT_CTES}
SELECT CANAL_DCTOS, SUB_CANAL_DCTOS, TIPOLOGIA_DCTOS, sum(DCTOS_ACT) AS DCTOS_ACT,
  sum(PPTO_DCTOS) AS PPTO_DCTOS
FROM fact GROUP BY ALL
"""


def top_agents_by_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty agents with the largest allocated purchases in each workbook."""
    return ops.top_agents_by_purchase(planned_fact(spark, folder))


TOP_AGENTS_BY_PURCHASE_SQL = f"""
WITH {FACT_CTES},
t AS (SELECT SOURCE_ID, COD_CLIENTE, sum(VENTA_NETA_COP) AS total
      FROM fact WHERE TIPO_VENTA = 'Compra' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY SOURCE_ID
        ORDER BY total DESC, COD_CLIENTE ASC) AS INTEGER) AS rank FROM t)
SELECT SOURCE_ID, rank, COD_CLIENTE, total FROM r WHERE rank <= 20
"""


def typology_mix_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each outlet type in every agent's street sales, per workbook."""
    return ops.typology_mix_by_agent(standardized(spark, folder))


TYPOLOGY_MIX_BY_AGENT_SQL = f"""
WITH {ALLOCATION_CTES},
s AS (SELECT SOURCE_ID, COD_CLIENTE, TIPOLOGIA, sum(VENTA_NETA_COP) AS cop
      FROM street GROUP BY ALL)
SELECT *, CASE WHEN sum(cop) OVER (PARTITION BY SOURCE_ID, COD_CLIENTE) <> 0
  THEN cop / sum(cop) OVER (PARTITION BY SOURCE_ID, COD_CLIENTE) END AS share
FROM s
"""


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Fact totals per reporting period of the source workbook and sale type."""
    return ops.sales_by_period(planned_fact(spark, folder), Inputs(spark, folder).workbook_files)


SALES_BY_PERIOD_SQL = f"""
WITH {FACT_CTES}
SELECT w.period, f.TIPO_VENTA, count(DISTINCT f.SOURCE_ID) AS workbooks,
  sum(f.VENTA_NETA_COP) AS VENTA_NETA_COP, sum(f.PPTO_NETO_COP) AS PPTO_NETO_COP
FROM fact f LEFT JOIN workbook_files w ON f.SOURCE_ID = w.source_id
GROUP BY ALL
"""


def sell_in_vs_sell_out_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Compare what each agent bought with what it sold on, per workbook."""
    return ops.sell_in_vs_sell_out_by_agent(standardized(spark, folder))


SELL_IN_VS_SELL_OUT_BY_AGENT_SQL = f"""
WITH {ALLOCATION_CTES},
s AS (SELECT SOURCE_ID, COD_CLIENTE,
        coalesce(sum(VENTA_NETA_COP) FILTER (WHERE SHEET = 'AC - Compras'), 0.0) AS sell_in,
        coalesce(sum(VENTA_NETA_COP) FILTER (WHERE SHEET = 'AC - Calle'), 0.0) AS sell_out
      FROM std WHERE SHEET IN ('AC - Compras', 'AC - Calle') GROUP BY ALL)
SELECT *, CASE WHEN sell_in <> 0 THEN sell_out / sell_in END AS ratio FROM s
"""


def price_per_kg_by_typology(spark: SparkSession, folder: str) -> DataFrame:
    """Average street price per kilo by outlet type."""
    return ops.price_per_kg_by_typology(standardized(spark, folder))


PRICE_PER_KG_BY_TYPOLOGY_SQL = f"""
WITH {ALLOCATION_CTES},
s AS (SELECT TIPOLOGIA, sum(VENTA_NETA_COP) AS cop, sum(VENTA_NETA_KG) AS kg
      FROM street GROUP BY ALL)
SELECT *, CASE WHEN kg <> 0 THEN cop / kg END AS price_per_kg FROM s
"""


def customer_count_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct direct customers per channel and sub-channel."""
    return ops.customer_count_by_channel(planned_fact(spark, folder))


CUSTOMER_COUNT_BY_CHANNEL_SQL = f"""
WITH {FACT_CTES}
SELECT CANAL, SUB_CANAL, count(DISTINCT COD_CLIENTE) AS customers
FROM fact WHERE TIPO_VENTA = 'Compañia' GROUP BY ALL
"""


def approx_distinct_customers_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct direct customers per channel, for monitoring at scale."""
    return ops.approx_distinct_customers_by_channel(planned_fact(spark, folder))


def approx_sales_quantiles_by_typology(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of street net sales per outlet type."""
    return ops.approx_sales_quantiles_by_typology(standardized(spark, folder))


def unmapped_typologies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned typologies of the fact table with no channel in the lookup."""
    return ops.unmapped_typologies(planned_fact(spark, folder))


UNMAPPED_TYPOLOGIES_SQL = f"""
WITH {FACT_CTES}
SELECT TIPOLOGIA, count(*) AS rows, sum(VENTA_NETA_COP) AS VENTA_NETA_COP
FROM fact WHERE CANAL IS NULL GROUP BY ALL
"""


def budget_vs_sales_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-in against budget per period, channel and month, from each period's latest workbook."""
    return ops.budget_vs_sales(planned_fact(spark, folder), Inputs(spark, folder).workbook_files)


def fact_extract_without_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table summed over everything but customer identities, written as a table of its own."""
    return store.stage(ops.without_customers(planned_fact(spark, folder)), store.fresh_folder(spark, "extract"))
