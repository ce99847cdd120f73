"""Budgets spread anew in proportion to sales, in whole pesos that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellthrough.functions.arith import exact_sum
from sellthrough.sinks import store

WHOLE = "decimal(38,0)"
LINE = ["period", "CANAL", "COD_CLIENTE", "MARCA", "MES"]
# Rows of one channel are ranked in parts: by the fraction that rounding down cuts off, in so many steps, and
# within a step spread over one more part for each PART_ROWS rows of the channel.
STEPS, PART_ROWS = 256, 1_000_000


def proportional_budget(sales: DataFrame) -> DataFrame:
    """Spread each channel's budget over its lines in proportion to their sales.

    ``sales`` has the columns of ``LINE``, ``PPTO_NETO_COP`` and ``VENTA_NETA_COP``; repeated lines add up.  Returns ``LINE``
    with ``stated_cop``, ``sales_cop`` and ``budget_cop``.  Each share is rounded down, and the pesos that
    are left over go one each to the lines with the largest fractions.  A line without sales gets 0, and so does every
    line of a channel whose sales add up to 0.  A channel may hold any number of lines: they are ranked in parts, and only
    the counts of the parts are added up for the whole channel.
    """
    spark = sales.sparkSession
    lines = store.stage(
        sales.groupBy(*LINE).agg(exact_sum("PPTO_NETO_COP").alias("stated_cop"), exact_sum("VENTA_NETA_COP").alias("sales_cop")),
        store.fresh_folder(spark, "lines"))

    def of_channel(df: DataFrame, side: DataFrame, *more: str) -> DataFrame:
        """Join by period and channel, null channels included, and by ``more``."""
        names = ["period", "CANAL", *more]
        side = side.withColumnsRenamed({c: f"_{c}" for c in names})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
        return df.join(side, same).drop(*[f"_{c}" for c in names])

    channels = lines.groupBy("period", "CANAL").agg(
        F.round(exact_sum("stated_cop")).alias("budget"), exact_sum("sales_cop").alias("total"), F.count("*").alias("lines"))
    share = F.when((F.col("total") != 0) & (F.col("sales_cop") != 0), F.col("budget") * F.col("sales_cop") / F.col("total"))
    spread = F.pmod(F.xxhash64(*LINE), F.floor(F.col("lines") / PART_ROWS) + 1)
    shares = store.stage(
        of_channel(lines, channels).withColumn("share", share).withColumn("rest", F.pmod("share", F.lit(1.0))).select(
            *LINE, "stated_cop", "sales_cop", F.rint(F.col("share") - F.col("rest")).cast(WHOLE).alias("whole"), "rest",
            F.floor(F.col("rest") * STEPS).alias("step"), spread.alias("spread"), F.col("budget").cast(WHOLE).alias("budget")),
        store.fresh_folder(spark, "shares"))

    channel = Window.partitionBy("period", "CANAL")
    before = channel.orderBy(F.desc("step"), "spread").rowsBetween(Window.unboundedPreceding, -1)
    parts = shares.where("whole is not null").groupBy("period", "CANAL", "step", "spread").agg(
        F.first("budget").alias("budget"), F.sum("whole").cast(WHOLE).alias("given"), F.count("*").alias("n"))
    parts = parts.select(
        "period", "CANAL", "step", "spread", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"), F.sum("n").over(channel).alias("all"),
        (F.col("budget") - F.sum("given").over(channel)).cast(WHOLE).alias("left"))

    # Beyond the precision of doubles more pesos than lines may be left; then every line takes its part.
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("period", "CANAL", "step", "spread").orderBy(F.desc("rest"), *LINE[2:]))
    each = F.floor(F.col("left") / F.col("all")).cast(WHOLE)
    extra = each + F.when(rank <= F.col("left") - each * F.col("all"), 1).otherwise(0)
    given = of_channel(shares.where("whole is not null").drop("budget"), parts, "step", "spread").withColumn(
        "budget_cop", (F.col("whole") + extra).cast(WHOLE))
    empty = shares.where("whole is null").withColumn("budget_cop", F.lit(0).cast(WHOLE))
    result = [*LINE, "stated_cop", "sales_cop", "budget_cop"]
    return given.select(*result).unionByName(empty.select(*result))
