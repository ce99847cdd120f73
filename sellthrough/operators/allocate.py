"""Allocation of agent purchases over the outlet types of their street sales.

Within one workbook and one value of ``KEYS``, let ``s_i`` be the street rows
(not pre-aggregated) and ``p_j`` the ``k`` purchase groups.  Every pair
``(s_i, p_j)`` gives an allocated row; for each sales measure ``m``::

    T = k * sum_i s_i.m          (the street total over all pairs of the key)
    out(i, j) = (s_i.m / T if T != 0 else 0) * p_j.m

With ``k > 1`` the allocated total is the mean of the groups, not their sum;
``allocate_summed`` is the variant that sums purchases per key first.

Plan shape: the street totals and group counts are hash aggregations on
``KEYS`` (partial aggregation first, so a hot key is combined map-side).  They
are joined to the purchase groups, which are few, and the street rows are then
joined once to the result.  Spark splits a hot key of a join only if both sides
come straight from that join's own shuffle; ``_for_split_join`` or other keys in the joins before see to that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.arith import exact_sum, safe_share
from sellthrough.functions.joined import joined_text, split_text
from sellthrough.operators.columns import drop_columns
from sellthrough.operators.rollup import street_rows
from sellthrough.schema import (
    DISCOUNTS, GROUP_DIMENSIONS, KEYS, SALES, SOURCE_ID, TIPO_VENTA,
)

ALLOCATED_COLUMNS = (SOURCE_ID, GROUP_DIMENSIONS[0], "TIPOLOGIA") + GROUP_DIMENSIONS[1:] + (
    TIPO_VENTA,) + SALES


def _total(m: str) -> str:
    return f"__S_{m}"


def _for_split_join(df: DataFrame, *more: str) -> DataFrame:
    """``df`` dealt by ``KEYS`` and ``more``, so that a join on ``KEYS`` has to shuffle it itself.

    Without this, an aggregation or join on ``KEYS`` lends its partitioning to the next join, and
    a hot key of the street rows stays in one task.
    """
    return df.repartition(*KEYS, *more)


def _joined_keys() -> Column:
    """``KEYS`` as one text, the workbook last; null, which joins with nothing, where one of them is null."""
    return F.when(F.concat(*KEYS).isNotNull(), joined_text(KEYS[1:] + KEYS[:1])).alias("__key")


def street_totals(standard: DataFrame) -> DataFrame:
    """Street sum of each sales measure per ``KEYS``; street codes are not remapped."""
    return street_rows(standard).groupBy(*KEYS).agg(*[exact_sum(m).alias(m) for m in SALES])


def street_shares(standard: DataFrame) -> DataFrame:
    """Each street row's share of its key's street total, for net sales pesos and kilos."""
    street = street_rows(standard).select(*KEYS, "TIPOLOGIA", "VENTA_NETA_COP", "VENTA_NETA_KG")
    totals = street.groupBy(*KEYS).agg(
        exact_sum("VENTA_NETA_COP").alias("__t_cop"), exact_sum("VENTA_NETA_KG").alias("__t_kg")
    )
    joined = street.join(_for_split_join(totals, "__t_cop"), list(KEYS))
    return joined.select(
        *KEYS, "TIPOLOGIA",
        safe_share(F.col("VENTA_NETA_COP"), F.col("__t_cop"), F.lit(1.0)).alias("share_cop"),
        safe_share(F.col("VENTA_NETA_KG"), F.col("__t_kg"), F.lit(1.0)).alias("share_kg"),
    )


def street_purchase_pairs(standard: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner many-to-many join of street rows and purchase groups on ``KEYS``."""
    street = street_rows(standard).select(
        *KEYS, "TIPOLOGIA",
        F.col("VENTA_NETA_COP").alias("VENTA_NETA_COP_CALLE"),
        F.col("VENTA_NETA_KG").alias("VENTA_NETA_KG_CALLE"),
    )
    purchase = groups.select(
        *KEYS,
        F.col("VENTA_NETA_COP").alias("VENTA_NETA_COP_COMPRA"),
        F.col("VENTA_NETA_KG").alias("VENTA_NETA_KG_COMPRA"),
    )
    return street.join(purchase, list(KEYS)).select(
        *KEYS, "TIPOLOGIA", "VENTA_NETA_COP_CALLE", "VENTA_NETA_COP_COMPRA",
        "VENTA_NETA_KG_CALLE", "VENTA_NETA_KG_COMPRA",
    )


def allocate_proportional(standard: DataFrame, groups: DataFrame,
                          several_groups: str = "mean") -> DataFrame:
    """One allocated row per (street row, purchase group) pair on equal ``KEYS``.

    ``TIPOLOGIA`` comes from the street row; the other dimensions and
    ``TIPO_VENTA`` from the purchase group.  Negative weights are kept.

    ``several_groups`` decides what ``k > 1`` purchase groups on one key
    allocate: ``"mean"`` (the default, dividing by ``k`` times the street
    total) keeps the historical numbers; ``"sum"`` divides by the street
    total alone, so the groups add up while every row keeps its own group's
    attributes.
    """
    if several_groups not in ("mean", "sum"):
        raise ValueError(f"several_groups must be 'mean' or 'sum', not {several_groups!r}")
    k = F.col("__k") if several_groups == "mean" else F.lit(1)
    attributes = [c for c in ALLOCATED_COLUMNS if c not in (*KEYS, *SALES, "TIPOLOGIA")]
    # Joins on the workbook and the joined keys leave a partitioning that the last join, on the joined keys, cannot use.
    per_key = [SOURCE_ID, "__key"]
    street = street_rows(standard).select(SOURCE_ID, _joined_keys(), "TIPOLOGIA", *[F.col(m).alias(f"__w_{m}") for m in SALES])
    totals = street.groupBy(*per_key).agg(*[exact_sum(f"__w_{m}").alias(_total(m)) for m in SALES])
    bought = drop_columns(groups, DISCOUNTS).select(SOURCE_ID, _joined_keys(), joined_text(attributes).alias("__attributes"), *SALES)
    counts = bought.groupBy(*per_key).agg(F.count(F.lit(1)).alias("__k"))
    weighted = bought.join(totals, per_key).join(counts, per_key)
    joined = split_text(split_text(street.drop(SOURCE_ID).join(weighted, "__key"), "__key", KEYS[1:]), "__attributes", attributes)
    return joined.select(
        *[F.col(c) for c in ALLOCATED_COLUMNS if c not in SALES],
        *[safe_share(F.col(f"__w_{m}"), k * F.col(_total(m)), F.col(m)).alias(m) for m in SALES],
    )


def allocate_summed(standard: DataFrame, groups: DataFrame) -> DataFrame:
    """Variant allocation: purchases summed per ``KEYS`` first (``k = 1``).

    Per key with a non-zero street total the allocated values add up to the
    purchase sum, so nothing is lost to several groups sharing a key.
    """
    street = street_rows(standard).select(*KEYS, "TIPOLOGIA", *SALES)
    totals = street.groupBy(*KEYS).agg(*[exact_sum(m).alias(_total(m)) for m in SALES])
    purchases = groups.groupBy(*KEYS).agg(*[F.sum(m).alias(f"__P_{m}") for m in SALES])
    weighted = _for_split_join(totals.join(purchases, list(KEYS)), _total(SALES[0]))
    joined = street.join(weighted, list(KEYS))
    return joined.select(
        *KEYS, "TIPOLOGIA",
        *[safe_share(F.col(m), F.col(_total(m)), F.col(f"__P_{m}")).alias(m) for m in SALES],
    )


def allocated_by_typology(allocated: DataFrame) -> DataFrame:
    """Allocated purchases summed by outlet type, over all workbooks."""
    return allocated.groupBy("TIPOLOGIA").agg(
        *[F.sum(m).alias(m) for m in SALES], F.count(F.lit(1)).alias("pairs")
    )
