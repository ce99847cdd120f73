"""Session settings for large loads.

``large_load_conf`` lists the settings the jobs are designed around: AQE for
runtime re-planning (broadcasting small join sides it measures, coalescing
small partitions, splitting skewed join and rebalance partitions), Arrow for
the cleaning UDF, UTC for timestamps.  A cluster passes them at submit time;
``build_session`` applies them to a new session for scripts and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def large_load_conf(shuffle_partitions: int = 2000, advisory_bytes: str = "256m") -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.compression.codec": "zstd",
    }


def build_session(app: str = "sellthrough", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in (conf or large_load_conf()).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
