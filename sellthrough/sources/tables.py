"""Read the input tables of one data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Tables are
read lazily, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the tables of one input folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @property
    def workbook_files(self) -> DataFrame:
        return self.table("workbook_files")

    @property
    def typology_channels(self) -> DataFrame:
        return self.table("typology_channels")

    @property
    def value_remaps(self) -> DataFrame:
        return self.table("value_remaps")

    @property
    def header_aliases(self) -> DataFrame:
        return self.table("header_aliases")

    @property
    def month_codes(self) -> DataFrame:
        return self.table("month_codes")
