"""Incremental load of new workbooks, resumable after a stop.

A run loads all listed workbooks that the fact table has no rows of yet, in one job and one commit.
The fact table's commit record is also the record of what is loaded, so a run stopped anywhere is
simply run again: rows written before the stop never count.  Listed files without sheet rows are
recorded as ``empty``, those without an agent sheet as ``left_out``; later runs look at them again.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellthrough.plans import load as load_plan
from sellthrough.schema import SOURCE_ID
from sellthrough.sinks import store
from sellthrough.sinks.commits import LOADED
from sellthrough.sources.folder import scan_folder
from sellthrough.sources.tables import Inputs

log = logging.getLogger(__name__)


def pending_files(spark: SparkSession, workbook_files: DataFrame, target: str) -> DataFrame:
    """Listed workbooks that the fact table at ``target`` has no rows of."""
    loaded = store.fact_table(spark, target).keys().where(F.col("status") == LOADED)
    return scan_folder(workbook_files).select("source_id", "period", "received_at").join(
        loaded.select(F.col("key").alias("source_id")), "source_id", "left_anti")


def load_new_files(rows: DataFrame, workbook_files: DataFrame, typology_channels: DataFrame,
                   value_remaps: DataFrame, target: str, work: str, most_files: int | None = None) -> int:
    """Load the pending workbooks; returns how many files had rows.

    ``most_files`` takes only the files that arrived first, for runs of limited
    length; a later call takes the next.
    """
    spark = rows.sparkSession
    work = f"{work}/{uuid.uuid4().hex[:12]}"
    pending = pending_files(spark, workbook_files, target)
    if most_files is not None:
        pending = pending.orderBy("received_at", "source_id").limit(most_files)
    # Written once, so the choice does not shift while the target grows.
    pending = store.stage(pending, f"{work}/pending")
    batch = rows.join(pending.select(F.col("source_id").alias(SOURCE_ID)), SOURCE_ID, "left_semi")
    loaded = load_plan.plan_load(batch, typology_channels, value_remaps, staging=work)
    found = loaded.workbooks.count()
    taken = pending.withColumnRenamed("source_id", "key").join(loaded.workbooks.select("key", "status"), "key", "left")
    if pending.isEmpty():
        return 0
    store.replace_fact_workbooks(loaded.fact, target, taken.withColumn("status", F.coalesce("status", F.lit("empty"))))
    empty = pending.count() - found
    if empty:
        log.warning("%d listed file(s) have no sheet rows and were skipped; the commit record names them", empty)
    return found


def incremental_load_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's new workbooks into a fact table by a short run and one that takes the rest."""
    inp = Inputs(spark, folder)
    target = store.fresh_folder(spark, "fact")
    work = store.fresh_folder(spark, "work")
    args = (inp.sheet_rows, inp.workbook_files, inp.typology_channels, inp.value_remaps, target, work)
    load_new_files(*args, most_files=5)
    load_new_files(*args)
    return store.read_fact(spark, target)


def scan_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """The workbook files of the input folder as one batch."""
    return scan_folder(Inputs(spark, folder).workbook_files)


SCAN_FOLDER_SQL = """
SELECT source_id, path, period, received_at FROM workbook_files
WHERE lower(source_id) LIKE '%.xlsx' AND NOT starts_with(source_id, '~$')
"""
