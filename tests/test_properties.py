"""Laws the analyses must keep on any input, checked on the odd folder."""

import csv
import io
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from salarium import jobs
from salarium.plans import salary, workforce
from salarium.plans.clean import clean_salaries
from tests.support import same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_counts_and_percents_add_up(spark, odd):
    n = jobs.raw_records(spark, odd).count()
    for name in ["company_size_distribution", "employee_region_counts"]:
        rows = getattr(jobs, name)(spark, odd).collect()
        assert sum(r.Count for r in rows) == n
        assert math.isclose(sum(r.Percent for r in rows), 100.0, rel_tol=1e-9)


def test_shares_sum_to_one_within_groups(spark, odd):
    rows = jobs.remote_share_by_region(spark, odd).collect()
    for region in {r.EmployeeRegion for r in rows}:
        assert math.isclose(sum(r.Share for r in rows if r.EmployeeRegion == region), 1.0, rel_tol=1e-9)


def test_hierarchy_leaves_sum_to_parents(spark, odd):
    rows = jobs.title_hierarchy(spark, odd).collect()
    n = jobs.raw_records(spark, odd).count()
    parents = {r.ExperienceLevelName: r.JobCount for r in rows if r.Depth == 1}
    assert sum(parents.values()) == n
    for level, total in parents.items():
        assert sum(r.JobCount for r in rows if r.Depth == 2 and r.ExperienceLevelName == level) == total


def test_histogram_area_is_one(spark, odd):
    assert math.isclose(sum(r.Density for r in jobs.salary_histogram(spark, odd).collect()) * 10000, 1.0,
                        rel_tol=1e-9)
    rows = jobs.salary_histogram_by_year(spark, odd).collect()
    for year in {r.WorkYear for r in rows}:
        area = sum(r.Density for r in rows if r.WorkYear == year) * 10000
        assert math.isclose(area, 1.0, rel_tol=1e-9)


@pytest.mark.parametrize("name", ["salary_correlations", "experience_salary_correlations"])
def test_correlations_are_symmetric(spark, odd, name):
    cells = {(r.Var1, r.Var2): r.value for r in getattr(jobs, name)(spark, odd).collect()}
    for (a, b), v in cells.items():
        assert cells[(b, a)] == v
        if a == b:
            assert v in (1.0, None)


@pytest.mark.parametrize("analysis", [salary.salary_box_by_experience, salary.avg_salary_by_title,
                                      workforce.top_job_titles, salary.salary_density_by_experience])
def test_results_do_not_depend_on_partitioning(spark, odd, analysis):
    raw = jobs.raw_records(spark, odd)
    one = [tuple(r) for r in analysis(clean_salaries(raw.coalesce(1))).collect()]
    many = [tuple(r) for r in analysis(clean_salaries(raw.repartition(17))).collect()]
    # Floating sums may differ in the last bits with the summation order.
    ok, diff = same_rows(one, many, rel=1e-12, abs_tol=1e-18)
    assert ok, diff


def test_every_feed_line_lands_once(spark, odd):
    lines = jobs.feed_lines(spark, odd)
    data = (lines.select("file_name", "line_no",
                         F.regexp_replace("line", "\r$", "").alias("text"), "line")
            .where((F.col("line_no") != 1) & ~F.col("line").isin("", "\r"))
            .select("file_name", "line_no").distinct().count())
    loaded = jobs.ingest_salary_csv(spark, odd).count()
    rejected = jobs.quarantine_salary_csv(spark, odd).count()
    assert loaded + rejected == data
