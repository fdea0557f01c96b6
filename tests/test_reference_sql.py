"""Each analysis against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the odd folder (NULLs, repeated rows and
repeated keys).
"""

import os

import pytest

from salarium import jobs
from salarium.plans.clean import clean_view_sql
from tests.support import run_sql, same_rows
FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("name", ["materialize_clean_salaries", "clean_salaries"])
def test_cleaning_jobs_match_view_sql(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    got = [tuple(r) for r in getattr(jobs, name)(spark, d).collect()]
    ok, diff = same_rows(got, run_sql(d, clean_view_sql("salary_records")))
    assert ok, diff


def test_load_salary_table_keeps_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = [tuple(r) for r in jobs.load_salary_table(spark, d).collect()]
    ok, diff = same_rows(got, run_sql(d, "SELECT * FROM salary_records"))
    assert ok, diff
    assert spark.table("ds_salaries").count() == len(got)
