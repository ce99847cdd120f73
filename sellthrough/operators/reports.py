"""Business reports over the fact table and the standardised street rows.

All are hash aggregations with partial (map-side) aggregation; ratios are
guarded so a zero denominator gives null instead of an ANSI error.  Reports
joining another table aggregate the fact rows first and join the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellthrough.functions.joined import dealt_out, joined_text, split_text
from sellthrough.functions.arith import ratio_or_null, zero_filled
from sellthrough.operators.columns import numeric_columns, text_columns
from sellthrough.operators.rollup import street_rows
from sellthrough.schema import (
    REMAPPED_COLUMNS, SALE_COMPANY, SALE_PURCHASE, SHEET, SHEET_PURCHASES, SHEET_STREET, SOURCE_ID, TIPO_VENTA,
)

SELL_IN = (SALE_COMPANY, SALE_PURCHASE)


def sales_by_channel(fact: DataFrame) -> DataFrame:
    return fact.groupBy(TIPO_VENTA, "CANAL", "SUB_CANAL").agg(
        *[F.sum(m).alias(m) for m in ("VENTA_NETA_COP", "VENTA_NETA_KG", "PPTO_NETO_COP", "DCTOS_ACT")],
        F.count(F.lit(1)).alias("rows"),
    )


def budget_attainment_by_office_month(fact: DataFrame) -> DataFrame:
    """Company sell-in against budget per workbook, office and month (cuts never added)."""
    sums = fact.where(F.col(TIPO_VENTA).isin(*SELL_IN)).groupBy(
        SOURCE_ID, "OFICINA_VENTAS", "MES"
    ).agg(F.sum("VENTA_NETA_COP").alias("venta"), F.sum("PPTO_NETO_COP").alias("ppto"))
    return sums.withColumn("attainment", ratio_or_null(F.col("venta"), F.col("ppto")))


def growth_vs_prior_year_by_brand(fact: DataFrame) -> DataFrame:
    sums = fact.where(F.col(TIPO_VENTA).isin(*SELL_IN)).groupBy(SOURCE_ID, "MARCA").agg(
        F.sum("VENTA_NETA_COP").alias("cop"), F.sum("VENTA_NETA_ANT_COP").alias("cop_ant"),
        F.sum("VENTA_NETA_KG").alias("kg"), F.sum("VENTA_NETA_ANT_KG").alias("kg_ant"),
    )
    return sums.withColumn("growth_cop", ratio_or_null(F.col("cop"), F.col("cop_ant")) - 1)


def discounts_by_channel(fact: DataFrame) -> DataFrame:
    return fact.groupBy("CANAL_DCTOS", "SUB_CANAL_DCTOS", "TIPOLOGIA_DCTOS").agg(
        F.sum("DCTOS_ACT").alias("DCTOS_ACT"), F.sum("PPTO_DCTOS").alias("PPTO_DCTOS")
    )


def top_agents_by_purchase(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` agents by allocated purchases per workbook.

    Ranking runs over the per-agent totals (one row per workbook and agent),
    not over fact rows.
    """
    totals = fact.where(F.col(TIPO_VENTA) == SALE_PURCHASE).groupBy(SOURCE_ID, "COD_CLIENTE").agg(
        F.sum("VENTA_NETA_COP").alias("total")
    )
    w = Window.partitionBy(SOURCE_ID).orderBy(F.col("total").desc(), F.col("COD_CLIENTE").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(SOURCE_ID, F.col("rank").cast("int").alias("rank"), "COD_CLIENTE", "total")
    )


def typology_mix_by_agent(standard: DataFrame) -> DataFrame:
    """Share of each outlet type in an agent's street sales, per workbook."""
    sums = street_rows(standard).groupBy(SOURCE_ID, "COD_CLIENTE", "TIPOLOGIA").agg(
        F.sum("VENTA_NETA_COP").alias("cop")
    )
    agent = sums.groupBy(SOURCE_ID, "COD_CLIENTE").agg(F.sum("cop").alias("__agent"))
    return sums.join(agent, [SOURCE_ID, "COD_CLIENTE"]).select(
        SOURCE_ID, "COD_CLIENTE", "TIPOLOGIA", "cop",
        ratio_or_null(F.col("cop"), F.col("__agent")).alias("share"),
    )


def sales_by_period(fact: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Fact totals per reporting period and sale type.

    Fact rows are summed per workbook first, so the join with the file
    listing is between two tables of one row per workbook.
    """
    per_book = fact.groupBy(SOURCE_ID, TIPO_VENTA).agg(
        F.sum("VENTA_NETA_COP").alias("VENTA_NETA_COP"),
        F.sum("PPTO_NETO_COP").alias("PPTO_NETO_COP"),
    )
    files = workbook_files.select(F.col("source_id").alias(SOURCE_ID), "period")
    return per_book.join(files, SOURCE_ID, "left").groupBy("period", TIPO_VENTA).agg(
        F.countDistinct(SOURCE_ID).alias("workbooks"),
        F.sum("VENTA_NETA_COP").alias("VENTA_NETA_COP"),
        F.sum("PPTO_NETO_COP").alias("PPTO_NETO_COP"),
    )


def sell_in_vs_sell_out_by_agent(standard: DataFrame) -> DataFrame:
    """What each agent bought (remapped codes) against what it sold on, per workbook."""
    sheet = F.col(SHEET)
    agent_rows = standard.where(sheet.isin(SHEET_PURCHASES, SHEET_STREET))
    sums = agent_rows.groupBy(SOURCE_ID, "COD_CLIENTE").agg(
        F.sum(F.when(sheet == SHEET_PURCHASES, F.col("VENTA_NETA_COP")).otherwise(0.0)).alias("sell_in"),
        F.sum(F.when(sheet == SHEET_STREET, F.col("VENTA_NETA_COP")).otherwise(0.0)).alias("sell_out"),
    )
    return sums.withColumn("ratio", ratio_or_null(F.col("sell_out"), F.col("sell_in")))


def price_per_kg_by_typology(standard: DataFrame) -> DataFrame:
    sums = street_rows(standard).groupBy("TIPOLOGIA").agg(
        F.sum("VENTA_NETA_COP").alias("cop"), F.sum("VENTA_NETA_KG").alias("kg")
    )
    return sums.withColumn("price_per_kg", ratio_or_null(F.col("cop"), F.col("kg")))


def customer_count_by_channel(fact: DataFrame) -> DataFrame:
    """Distinct direct customers per channel; distinct pairs first, then a count."""
    pairs = fact.where(F.col(TIPO_VENTA) == SALE_COMPANY).select(
        "CANAL", "SUB_CANAL", "COD_CLIENTE"
    ).distinct()
    return pairs.groupBy("CANAL", "SUB_CANAL").agg(F.count(F.lit(1)).alias("customers"))


def approx_distinct_customers_by_channel(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct direct customers per channel (relative sd ``rsd``)."""
    return fact.where(F.col(TIPO_VENTA) == SALE_COMPANY).groupBy("CANAL", "SUB_CANAL").agg(
        F.approx_count_distinct("COD_CLIENTE", rsd).cast("double").alias("customers_est")
    )


def approx_sales_quantiles_by_typology(standard: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of street net sales per outlet type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    typology costs memory bounded by ``accuracy``, and its rank error is at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("VENTA_NETA_COP", [0.5, 0.9], accuracy)
    return street_rows(standard).groupBy("TIPOLOGIA").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("__q")
    ).select("TIPOLOGIA", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def unmapped_typologies(fact: DataFrame) -> DataFrame:
    """Typologies of fact rows that no lookup row matched (their channel is null)."""
    return fact.where(F.col("CANAL").isNull()).groupBy("TIPOLOGIA").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("VENTA_NETA_COP").alias("VENTA_NETA_COP")
    )


def budget_vs_sales(fact: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Sell-in against budget per period, channel and month, from the latest workbook of each period.

    ``latest_in_year`` marks the rows of a year's last period: workbooks are year-to-date cuts, so
    these alone give the year so far.  Workbooks without a period are left out.  Only the summary,
    a few hundred rows for each workbook, passes the windows.
    """
    sums = fact.where(F.col(TIPO_VENTA).isin(*SELL_IN)).groupBy(SOURCE_ID, "CANAL", "MES").agg(
        *[F.sum(m).alias(m) for m in ("PPTO_NETO_COP", "VENTA_NETA_COP", "PPTO_NETO_KG", "VENTA_NETA_KG")]
    )
    files = workbook_files.where("period is not null").select(F.col("source_id").alias(SOURCE_ID), "period", "received_at")
    newest_first = Window.partitionBy("period").orderBy(F.desc("received_at"), F.desc(SOURCE_ID))
    year = Window.partitionBy(F.substring("period", 1, 4))
    return (
        sums.join(files, SOURCE_ID)
        .withColumn("age", F.dense_rank().over(newest_first)).where("age = 1")
        .withColumn("latest_in_year", F.col("period") == F.max("period").over(year))
        .withColumn("attainment", ratio_or_null(F.col("VENTA_NETA_COP"), F.col("PPTO_NETO_COP")))
        .select("period", "CANAL", "MES", "PPTO_NETO_COP", "VENTA_NETA_COP", "PPTO_NETO_KG", "VENTA_NETA_KG",
                "attainment", "latest_in_year")
    )


def without_customers(fact: DataFrame) -> DataFrame:
    """The fact rows without customer identities: every number summed over all remaining text columns."""
    rest = fact.drop(*REMAPPED_COLUMNS)
    numbers = numeric_columns(rest)
    texts = text_columns(rest)
    lines = dealt_out(rest.select(joined_text(texts).alias("__texts"), *numbers), "__texts")
    sums = lines.groupBy("__texts").agg(*[F.sum(zero_filled(c)).alias(c) for c in numbers])
    return split_text(sums, "__texts", texts).select(*rest.columns)
