"""Analyses without a reference SQL: checked against brute force and their laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salarium import jobs
from salarium.operators import kmeans
from salarium.plans import experience, salary
from salarium.plans.geography import approx_distinct_titles_by_company_country
from salarium.plans.clean import clean_salaries
from salarium.plans.refresh import refresh_dashboards
from salarium.vocab import CLEAN_COLUMNS


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(7)
    rows = []
    for center in [(0.0, 0.0), (10.0, 10.0), (-10.0, 20.0)]:
        for _ in range(60):
            rows.append(tuple(float(v) for v in np.asarray(center) + rng.normal(0, 0.5, 2)))
    df = spark.createDataFrame(rows, "x double, y double")
    out, centers = kmeans(df, ["x", "y"], k=3, order_by="x")
    labels = [r.Cluster for r in out.orderBy("x").collect()]
    pdf = out.toPandas()
    groups = [set(pdf.index[(pdf.x > 5)]), set(pdf.index[(pdf.x.abs() < 5)]), set(pdf.index[(pdf.x < -5)])]
    by_cluster = [set(pdf.index[pdf.Cluster == c]) for c in range(3)]
    assert sorted(map(frozenset, groups), key=min) == sorted(map(frozenset, by_cluster), key=min)
    assert labels[0] == 0 and labels[-1] == 2


def _check_nearest_law(pdf, zcols):
    x = pdf[zcols].to_numpy()
    lab = pdf["Cluster"].to_numpy()
    means = np.array([x[lab == c].mean(axis=0) for c in range(3)])
    nearest = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    return (nearest == lab).all(), means


def test_approx_quantiles_rank_error(spark, data_root):
    clean = jobs.cleaned(spark, os.path.join(data_root, "odd"))
    got = salary.approx_salary_quantiles_by_experience(clean).collect()
    vals = clean.where("SalaryInUSD IS NOT NULL").select("ExperienceLevelName", "SalaryInUSD").toPandas()
    for r in got:
        x = np.sort(vals[vals.ExperienceLevelName == r.ExperienceLevelName].SalaryInUSD.to_numpy())
        assert r.N == len(x)
        for p, q in [(0.25, r.P25), (0.5, r.P50), (0.75, r.P75), (0.9, r.P90)]:
            assert q in set(x)
            assert (x < q).sum() <= p * len(x) + 0.01 * len(x)
            assert (x <= q).sum() >= p * len(x) - 0.01 * len(x)


def test_approx_distinct_titles(spark, data_root):
    clean = jobs.cleaned(spark, os.path.join(data_root, "odd"))
    rows = approx_distinct_titles_by_company_country(clean).collect()
    exact = (clean.where("CompanyLocation IS NOT NULL").groupBy("CompanyLocation")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("JobTitle").alias("d")).collect())
    exact = {r.CompanyLocation: r for r in exact}
    assert set(exact) == {r.CompanyLocation for r in rows}
    for r in rows:
        e = exact[r.CompanyLocation]
        assert r.Records == e.n
        assert math.floor(e.d * 0.95) <= r.DistinctTitles <= math.ceil(e.d * 1.05)
        assert (r.DistinctTitles == 0) == (e.d == 0)


def _ranks(s: pd.Series) -> pd.Series:
    codes = {v: i + 1 for i, v in enumerate(sorted(s.dropna().unique()))}
    return s.map(codes)


def test_employment_experience_matrix_matches_pivot(spark, data_root):
    clean = jobs.cleaned(spark, os.path.join(data_root, "odd"))
    got = experience.employment_experience_matrix(clean).toPandas().set_index("EmploymentTypeName").sort_index()
    pdf = clean.select("EmploymentTypeName", "ExperienceLevelName").toPandas()
    expected = pd.crosstab(pdf.EmploymentTypeName, pdf.ExperienceLevelName).sort_index()
    assert sorted(got.columns) == sorted(expected.columns)
    assert (got[expected.columns].to_numpy() == expected.to_numpy()).all()


def test_list_view_columns(spark, data_root):
    got = [r.col_name for r in jobs.list_view_columns(spark, os.path.join(data_root, "odd")).collect()]
    assert got == CLEAN_COLUMNS


def test_refresh_reports_each_analysis(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    report = {r.analysis: r.row_count for r in jobs.refresh_dashboards(spark, d).collect()}
    assert len(report) == 36
    assert report["top_job_titles"] == 10
    assert report["records_by_year"] == jobs.records_by_year(spark, d).count()
    assert report["transition_graph"] == jobs.transition_graph(spark, d).count()
    assert spark.table("salary_forecast").count() == report["salary_forecast"]


def test_refresh_reports_empty_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    report = refresh_dashboards(spark, jobs.raw_records(spark, d).limit(50), jobs.country_codes(spark, d), jobs.role_transitions(spark, d).limit(0),
                                snapshot_table="few_snapshot", prefix="few_")
    counts = {r.analysis: r.row_count for r in report.collect()}
    assert counts["transition_graph"] == 0 and counts == {name: spark.table("few_" + name).count() for name in counts}
