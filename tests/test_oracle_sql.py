"""Jobs equal their plain-SQL statements on the small and the odd tables."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import pytest

from emporia import jobs
from emporia.plans.sql import statements

from compare import duckdb_rows, rows_key, spark_rows

SQL = statements()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    exp = duckdb_rows(folder, SQL[name], df.columns)
    assert len(got) == len(exp)
    assert rows_key(got) == rows_key(exp)
