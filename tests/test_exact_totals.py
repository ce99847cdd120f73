"""Street amounts that cancel out leave nothing to allocate; no amount is too large or too small to sum."""

import math

import pytest

from sellthrough.functions.arith import exact_sum, safe_share
from pyspark.sql import functions as F


def test_cancelling_kilos_allocate_nothing(spark):
    street = spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "kg double")
    total = street.agg(exact_sum("kg").alias("total"))
    shares = street.crossJoin(total).select(safe_share(F.col("kg"), F.col("total"), F.lit(10.0)).alias("share"))
    assert [r["share"] for r in shares.collect()] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("amounts,total", [
    ([0.1, 0.2, -0.3], 0.0), ([123456.45, 0.1, -123456.55], 0.0), ([0.125, 0.875, -1.0], 0.0), ([0.001, 0.1, -0.101], 0.0),
    ([1e22], 1e22), ([1e22, 1.0, -1e22], 1.0), ([4e-7, 4e-7], 8e-7), ([3e-300], 3e-300), ([1e308, -1e308, 2.5], 2.5),
    ([12345678901.23] * 1000, 12345678901230.0), ([None, 2.0], 2.0), ([math.inf, 1.0], math.inf),
])
def test_sums_have_no_range_limit(spark, amounts, total):
    table = spark.createDataFrame([(a,) for a in amounts], "kg double")
    assert table.agg(exact_sum("kg").alias("total")).first()["total"] == total
