"""Rows that are about to be shuffled: several text columns as one, and mostly unique rows before they are grouped.

Spark shuffles a row with an offset and padding for each column, so a row of some twenty short texts
takes about half the space when they travel as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR, ESCAPE = "\x01", "\x02"
# Written in place of null, the separator and the escape character itself.
NULL, ESCAPED_SEPARATOR, ESCAPED_ESCAPE = f"{ESCAPE}n", f"{ESCAPE}s", f"{ESCAPE}e"


def joined_text(columns) -> Column:
    """The text columns as one; equal only where all of them are equal, with null equal to null."""
    return F.concat_ws(SEPARATOR, *[
        F.coalesce(F.replace(F.replace(F.col(c), F.lit(ESCAPE), F.lit(ESCAPED_ESCAPE)), F.lit(SEPARATOR), F.lit(ESCAPED_SEPARATOR)), F.lit(NULL))
        for c in columns
    ])


def split_text(df: DataFrame, joined: str, columns) -> DataFrame:
    """``df`` with the columns that ``joined_text`` put together, in this order, in place of ``joined``."""
    parts = df.withColumn(joined, F.split(F.col(joined), SEPARATOR))  # a step of its own, so that each row is split once
    return parts.withColumns({c: _restored(F.col(joined)[i]) for i, c in enumerate(columns)}).drop(joined)


def _restored(part: Column) -> Column:
    text = F.replace(F.replace(part, F.lit(ESCAPED_SEPARATOR), F.lit(SEPARATOR)), F.lit(ESCAPED_ESCAPE), F.lit(ESCAPE))
    return F.when(F.contains(part, F.lit(ESCAPE)), F.when(part != NULL, text)).otherwise(part)


def dealt_out(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt by ``column``, for a grouping of mostly unique rows by it and maybe more.

    Summing such rows in each task before the shuffle would hold a task's whole input in memory, or spill it,
    and save nothing.  The session's number of shuffle partitions is kept: merged ones would spill after it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)
