"""The input folder listing: which files are workbooks, and when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def scan_folder(workbook_files: DataFrame) -> DataFrame:
    """Workbook files of the folder as one batch.

    Keeps ``.xlsx`` files (any case) and skips Office lock files (``~$...``)
    and anything else in the folder.
    """
    name = F.col("source_id")
    is_book = F.lower(name).endswith(".xlsx") & ~name.startswith("~$")
    return workbook_files.where(is_book).select("source_id", "path", "period", "received_at")


def late_arrivals(workbook_files: DataFrame, days: int = 31) -> DataFrame:
    """Files received more than ``days`` days after the end of their period.

    The period ends at the first instant (UTC) of the following month.  The
    arithmetic is on epoch days and microseconds, so the session time zone
    does not matter.
    """
    start = F.to_date(F.concat(F.col("period"), F.lit("-01")), "yyyy-MM-dd")
    end_day = F.unix_date(F.add_months(start, 1)).cast("long")
    received = F.unix_micros(F.col("received_at"))
    late = received - end_day * F.lit(MICROS_PER_DAY)
    return (
        workbook_files.where(F.col("period").isNotNull())
        .withColumn("__late", late)
        .where(F.col("__late") > F.lit(days * MICROS_PER_DAY))
        .select(
            "source_id", "period", "received_at",
            F.floor(F.col("__late") / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late"),
        )
    )
