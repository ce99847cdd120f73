"""Parquet tables whose loads count as a whole or not at all.

Below its folder a table has ``rows``, partitioned by load and, if it names one, by ``partition``, and ``commits``.  A load
first writes its rows.  Only then one small file in ``commits`` names, for each key (a workbook, say), that
this load holds it and whether it replaces earlier loads of that key.  Readers take the rows of live
loads, so a stopped load leaves nothing behind that counts, and a replaced key never shows old and new
rows together.  Rows are never changed or deleted.

One writer at a time is assumed; any number may read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellthrough.functions.joined import joined_text, split_text

LOAD = "LOAD_ID"
LOADED = "loaded"
COMMIT_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),        # commits in order
    T.StructField(LOAD, T.StringType()),
    T.StructField("replaces", T.BooleanType()),   # whether earlier loads of the key end with this one
    T.StructField("key", T.StringType()),
    T.StructField("status", T.StringType()),      # 'loaded', or why the load has no rows of the key
    T.StructField("period", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("successor", T.StringType()),   # the key that took this one's place
])


@dataclass(frozen=True)
class CommittedTable:
    """A table at ``path`` with rows of ``schema``; loads are committed for each value of ``key``.

    A ``partition`` column pays where single values of it are read often.  Its cost is a shuffle of each load
    and a folder and file for each value.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    partition: str | None = None

    def commits(self) -> DataFrame:
        """Every commit record; empty before the first load."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def keys(self) -> DataFrame:
        """The last commit record of each key."""
        last = Window.partitionBy("key").orderBy(F.desc("number"), F.desc(LOAD))
        return self.commits().withColumn("rank", F.row_number().over(last)).where("rank = 1").drop("rank")

    def live(self) -> DataFrame:
        """``(LOAD_ID, key)`` of all loads that count."""
        since = F.max(F.when(F.col("replaces"), F.col("number"))).over(Window.partitionBy("key"))
        return self.commits().withColumn("since", F.coalesce(since, F.lit(0))).where(
            (F.col("number") >= F.col("since")) & (F.col("status") == LOADED)).select(LOAD, "key")

    def write_rows(self, rows: DataFrame, by_key: bool = False) -> str:
        """Write a load's rows without committing it; returns its id.

        With a partition column, or else ``by_key``, the rows are rebalanced by it or by the key first: the rows of
        one value land in one file, or in few where AQE splits a value too large for a task.  On the way their text
        columns are one.  Otherwise each task writes the rows it has.
        """
        load = f"load-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/{LOAD}={load}"
        together = self.partition or (self.key if by_key else None)
        if together is None:
            rows.select(*self.schema.names).write.option("compression", "zstd").parquet(folder)
            return load
        texts = [f.name for f in self.schema.fields if f.dataType == T.StringType() and f.name != together]
        others = [n for n in self.schema.names if n not in texts]
        dealt = rows.select(*others, joined_text(texts).alias("__texts")).hint("rebalance", together)
        writer = split_text(dealt, "__texts", texts).select(*self.schema.names).write.option("compression", "zstd")
        (writer if self.partition is None else writer.partitionBy(self.partition)).parquet(folder)
        return load

    def load_rows(self, load: str) -> DataFrame:
        """The rows of one load, committed or not."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows/{LOAD}={load}").select(*self.schema.names)

    def commit(self, load: str, keys: DataFrame, replace: bool) -> None:
        """Make a load count for ``keys``: a ``key`` and, where they apply, the other commit columns.

        The record is one file, which appears at once or not at all.
        """
        number = self.commits().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        given = {"number": F.lit(number), LOAD: F.lit(load), "replaces": F.lit(replace), "status": F.lit(LOADED)}
        record = keys.select(*[
            (F.col(f.name) if f.name in keys.columns else given.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
            for f in COMMIT_SCHEMA.fields
        ])
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def write(self, rows: DataFrame, replace: bool, keys: DataFrame | None = None, by_key: bool = False) -> None:
        """Write and commit a load; its keys are those of its rows, unless ``keys`` names more."""
        load = self.write_rows(rows, by_key)
        if keys is None:
            keys = self.load_rows(load).select(F.col(self.key).alias("key")).distinct()
        self.commit(load, keys, replace)

    def read(self) -> DataFrame:
        """The rows of all live loads.

        The schema is given, so a partition value such as ``2024`` stays a string.
        """
        live = self.live().toDF("live_load", "live_key")
        if live.isEmpty():
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(LOAD, T.StringType())])).parquet(f"{self.path}/rows")
        return stored.join(live, (F.col(LOAD) == F.col("live_load")) & (F.col(self.key) == F.col("live_key")), "left_semi").select(*self.schema.names)
