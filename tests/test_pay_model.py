"""Salary effects against a dense least-squares solution, and predictions against simple rules."""

import random

import numpy as np

from salarium import jobs
from salarium.plans.pay_model import PROFILE, predict_salary, salary_drivers
from tests.support import data_dir

SCHEMA = ("WorkYear int, ExperienceLevelName string, EmploymentTypeName string, JobTitle string, EmployeeResidence string, "
          "RemoteRatio int, CompanyLocation string, CompanySize string, SalaryInUSD int")


def dense_drivers(rows):
    """Differences from the least-squares solution over all dummy columns; None where another solution differs."""
    rows = [r for r in rows if r[8] is not None and r[8] > 0]
    text = [[None if v is None else str(v) for v in r[:8]] for r in rows]
    keys = sorted({(i, v) for r in text for i, v in enumerate(r)}, key=lambda k: (k[0], k[1] is None, k[1] or ""))
    x = np.array([[1.0] + [float(r[i] == v) for i, v in keys] for r in text])
    y = np.log([r[8] for r in rows])
    solution, null = np.linalg.lstsq(x, y, rcond=None)[0], np.linalg.svd(x)[2][np.linalg.matrix_rank(x):]
    out = {}
    for i, name in enumerate(PROFILE):
        own = [(k, v) for k, (j, v) in enumerate(keys, 1) if j == i]
        base = min(own, key=lambda kv: (-x[:, kv[0]].sum(), kv[1] is None, kv[1] or ""))[0]
        for k, value in own:
            known = np.abs(null[:, k] - null[:, base]).max(initial=0) < 1e-8
            out[name, value] = int(x[:, k].sum()), 100 * (np.exp(solution[k] - solution[base]) - 1) if known else None
    return out


def check(spark, rows):
    found = {(r["Attribute"], r["Value"]): (r["Records"], r["PayDifferencePercent"]) for r in salary_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = dense_drivers(rows)
    assert found.keys() == expected.keys()
    for key, (n, percent) in expected.items():
        assert found[key][0] == n and (found[key][1] is None) == (percent is None), (key, found[key], percent)
        assert percent is None or abs(found[key][1] - percent) < 1e-5 * max(1, abs(percent)), (key, found[key], percent)


def made_up(rng, n, titles):
    """Survey rows made up for the test, with NULLs, repeats and values that occur once."""
    pick = lambda *values: rng.choice(values)
    rows = [(pick(2021, 2022, None), pick("Senior", "Entry", "Unknown"), pick("Full-time", "Part-time"), f"t{rng.randrange(titles)}" if rng.random() > 0.1 else None,
             pick("US", "DE", "IN", None), pick(0, 50, 100), pick("US", "DE"), pick("S", "M", None), pick(rng.randrange(1, 300_000), 100_000, None, 0)) for _ in range(n)]
    return rows + rows[:n // 4]


def test_effects_match_a_dense_solution(spark):
    rng = random.Random(8)
    check(spark, made_up(rng, 150, 6))
    check(spark, [*made_up(rng, 14, 5), (1999, "Entry", "Freelance", "only here", "XX", 7, "YY", "L", 50_000)])  # much is undetermined


def test_size_that_doubles_pay(spark):
    rows = [(2023, "Senior", "Full-time", title, "US", 0, "US", size, pay * (2 if size == "L" else 1))
            for title, pay in (("a", 100_000), ("b", 130_000)) for size in "MML"]
    found = {r["Value"]: r["PayDifferencePercent"] for r in salary_drivers(spark.createDataFrame(rows, SCHEMA)).where("Attribute = 'CompanySize'").collect()}
    assert found["M"] == 0 and abs(found["L"] - 100) < 1e-6


def test_predictions_beat_level_means(spark):
    rows = jobs.predict_salary(spark, data_dir("sf0.001")).toPandas()
    assert len(rows) == jobs.cleaned(spark, data_dir("sf0.001")).where("SalaryInUSD IS NOT NULL").count()
    assert np.isfinite(rows["PredictedSalary"]).all()
    means = rows.groupby("ExperienceLevelName")["SalaryInUSD"].transform("mean")
    assert (rows["SalaryInUSD"] - rows["PredictedSalary"]).abs().mean() <= 0.9 * (rows["SalaryInUSD"] - means).abs().mean()


def test_a_prediction_does_not_know_its_own_salary(spark):
    """Records with values of their own are predicted alike, whatever they earn."""
    others = [(2023, "Senior", "Full-time", "a", "US", 0, "US", "M", 100_000 + i) for i in range(50)]
    odd = [(1990 + i, f"level {i}", None, f"title {i}", None, None, f"c{i}", "X", 10 ** (i + 1)) for i in range(8)]
    found = {r["JobTitle"]: r["PredictedSalary"] for r in predict_salary(spark.createDataFrame(others + odd * 2, SCHEMA)).collect()}
    assert len(found) == 9 and all(np.isfinite(v) and v > 0 for v in found.values())
    assert predict_salary(spark.createDataFrame(odd[:1] * 3, SCHEMA)).select("PredictedSalary").distinct().count() == 1
    assert predict_salary(spark.createDataFrame([], SCHEMA)).count() == 0
