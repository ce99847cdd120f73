"""Every job with an expected-result SQL statement returns the rows DuckDB computes from it."""

import pytest

import oracle
from sellthrough.plans import  fact, incremental


def test_scan_folder(spark, data_root):
    folder = f"{data_root}/sf0.01"
    oracle.assert_same(incremental.scan_folder_job(spark, folder), folder, incremental.SCAN_FOLDER_SQL)
