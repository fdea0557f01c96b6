"""Hand-checked edge cases of the cleaning view, operators and analyses."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salarium.functions import region_of, round_half_even, round_half_up
from salarium.operators import (
    box_summary,
    correlation_matrix,
    drop_blank,
    filter_equals,
    histogram,
    kde,
    grouped_kde,
    linear_forecast,
    ols_fit,
    sort_by_levels,
    standardize,
)
from salarium.plans import experience, geography, quality, remote, workforce
from salarium.plans.clean import clean_salaries
from tests.helpers import raw_rows


def test_level_decoding_trims_spaces_only_and_is_case_sensitive(spark):
    raw = raw_rows(spark, {"experience_level": " SE "}, {"experience_level": "se"},
                   {"experience_level": None}, {"experience_level": "\tSE"})
    got = [r.ExperienceLevelName for r in clean_salaries(raw).collect()]
    assert got == ["Senior-level/Expert", "Unknown", "Unknown", "Unknown"]


def test_regions(spark):
    df = spark.createDataFrame([("US",), ("PT",), ("CH",), (None,)], "c string")
    assert [r[0] for r in df.select(region_of("c")).collect()] == ["North America", "Europe", "Other", "Other"]


def test_lower_case_size_is_handled_per_analysis(spark):
    clean = clean_salaries(raw_rows(spark, {"company_size": "m"}))
    assert [tuple(r) for r in remote.remote_type_by_size(clean).collect()] == [("Medium", "No Remote", 1)]
    shares = experience.experience_share_by_size(clean).collect()
    assert len(shares) == 12 and all(r.JobCount == 0 for r in shares)
    assert [tuple(r) for r in workforce.company_size_distribution(clean).collect()] == [(None, 1, 100.0)]


def test_experience_share_by_size_grid(spark):
    raw = raw_rows(spark, {"experience_level": "EN", "company_size": "S"},
                   {"experience_level": "EN", "company_size": "S"},
                   {"experience_level": "SE", "company_size": "S"},
                   {"experience_level": "XX", "company_size": "S"})
    rows = {(r.CompanySize, r.ExperienceLevelName): r for r in experience.experience_share_by_size(clean_salaries(raw)).collect()}
    assert len(rows) == 12
    en = rows[("S", "Entry-level/Junior")]
    assert (en.JobCount, en.TotalPerSize, en.Label) == (2, 3, "66.67% (2)")
    assert rows[("S", "Senior-level/Expert")].Label == "33.33% (1)"
    assert rows[("M", "Entry-level/Junior")].Percent == 0.0
    assert rows[("M", "Entry-level/Junior")].Label == "0.00% (0)"


def test_remote_share_by_year(spark):
    raw = raw_rows(spark, {"remote_ratio": 0}, {"remote_ratio": 100}, {"remote_ratio": 100}, {"remote_ratio": 100})
    got = sorted(tuple(r) for r in remote.remote_share_by_year(raw).collect())
    assert got == [(2023, 0, "No Remote Work", 0.25), (2023, 100, "Fully Remote", 0.75)]


def test_remote_type_distribution_always_three_rows(spark):
    raw = raw_rows(spark, {"remote_ratio": 100}, {"remote_ratio": 100}, {"remote_ratio": 25}, {"remote_ratio": None})
    got = {r.RemoteType: r for r in remote.remote_type_distribution(raw).collect()}
    assert set(got) == {"Fully Remote", "Partially Remote", "No Remote Work"}
    assert got["Fully Remote"].Count == 2 and got["Fully Remote"].Percent == 100.0
    assert got["Partially Remote"].Count == 0 and got["Partially Remote"].Intensity == 0.3


def test_top_experience_tie_goes_to_smaller_name(spark):
    codes = spark.createDataFrame([("US", "USA")], "alpha_2 string, alpha_3 string")
    raw = raw_rows(spark, {"experience_level": "EN"}, {"experience_level": "EN"},
                   {"experience_level": "SE"}, {"experience_level": "SE", "company_location": "us"})
    got = [tuple(r) for r in geography.top_experience_by_country(clean_salaries(raw), codes).collect()]
    assert got == [("USA", "Entry-level/Junior", 2)]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5, 0.575, 0.125)], "a double, b double, c double")
    r = df.select(round_half_up("a", 0).alias("up"), round_half_even("a", 0).alias("even"),
                  round_half_even("b", 2).alias("b"), round_half_even("c", 2).alias("c")).first()
    assert (r.up, r.even, r.b, r.c) == (3.0, 2.0, 0.57, 0.12)


@pytest.fixture
def m1(spark):
    return spark.createDataFrame([(v,) for v in [10, 20, 30, 40, 50, 200]], "v int")


def test_box_summary(m1):
    r = box_summary(m1.withColumn("g", F.lit("a")), ["g"], "v").first()
    assert (r.Q1, r.Median, r.Q3) == (20.0, 35.0, 50.0)
    assert (r.LowerWhisker, r.UpperWhisker, r.Outliers, r.N) == (10.0, 50.0, 1, 6)
    assert math.isclose(r.Mean, 58.333333, rel_tol=1e-6)


def test_histogram(spark):
    df = spark.createDataFrame([(5,), (14,), (15,), (25,)], "v int")
    got = sorted(tuple(r) for r in histogram(df, "v", 10).collect())
    assert got == [(5, 15, 2, 0.05), (15, 25, 1, 0.025), (25, 35, 1, 0.025)]


def test_kde_bandwidth_and_density(m1):
    rows = kde(m1, "v", 500).orderBy("Point").collect()
    assert len(rows) == 500 and rows[0].v == 10.0
    assert math.isclose(rows[0].Density, 0.005985401, rel_tol=1e-6)


def test_grouped_kde_bandwidth(m1):
    rows = grouped_kde(m1.withColumn("g", F.lit("a")), ["g"], "v", 100).orderBy("Point").collect()
    h = (rows[0].v - 10.0) / -2.0
    assert len(rows) == 100 and math.isclose(h, 16.457923, rel_tol=1e-6)
    assert math.isclose(rows[-1].v, 200 + 2 * h, rel_tol=1e-9)


def test_kde_needs_two_distinct_values(spark):
    df = spark.createDataFrame([(5,), (5,)], "v int")
    assert kde(df, "v").count() == 0


def test_ols(spark):
    df = spark.createDataFrame([(0, 100), (50, 130), (100, 130)], "x int, y int")
    r = ols_fit(df, "x", "y").first()
    assert math.isclose(r.Slope, 0.3) and math.isclose(r.Intercept, 105) and math.isclose(r.R2, 0.75)


def test_standardize(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "x int, c int")
    got = [(round(r.z, 6), r.zc) for r in standardize(df, {"x": "z", "c": "zc"}).orderBy("x").collect()]
    assert got == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5, 2), (2, 5, 4), (3, 5, 7)], "a int, b int, c int")
    got = {(r.Var1, r.Var2): r.value for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "a")] == 1.0 and got[("a", "c")] == got[("c", "a")] == 0.99


def test_linear_forecast_through_yearly_means(spark):
    series = spark.createDataFrame([(2020, 92303.0), (2021, 94087.0), (2022, 133339.0), (2023, 149046.0)],
                                   "y int, v double")
    rows = {r.y: r for r in linear_forecast(series, "y", "v", 2).collect()}
    assert rows[2024].v is None and math.isclose(rows[2024].Forecasted, 169564.0, rel_tol=1e-9)
    assert math.isclose(rows[2025].Forecasted, 190512.1, rel_tol=1e-9)


def test_single_year_forecast_is_flat(spark):
    series = spark.createDataFrame([(2021, 10.0)], "y int, v double")
    got = sorted((r.y, r.Forecasted) for r in linear_forecast(series, "y", "v", 2).collect())
    assert got == [(2021, 10.0), (2022, 10.0), (2023, 10.0)]


def test_title_hierarchy_keeps_null_leaf(spark):
    raw = raw_rows(spark, {"job_title": None}, {"job_title": "A"}, {"job_title": "A"})
    got = sorted((r.JobTitle or "", r.Depth, r.JobCount) for r in workforce.title_hierarchy(clean_salaries(raw)).collect())
    assert got == [("", 1, 3), ("", 2, 1), ("A", 2, 2)]


def _hazen(xs, p):
    xs = sorted(xs)
    n = len(xs)
    r = min(max(n * p + 0.5, 1.0), float(n))
    lo, hi = math.floor(r), math.ceil(r)
    return xs[lo - 1] + (r - lo) * (xs[hi - 1] - xs[lo - 1])


@pytest.mark.parametrize("width", [1.0, 7.0, 1024.0])
def test_quantiles_match_brute_force_across_buckets(spark, width):
    import random
    rnd = random.Random(int(width))
    rows = [(g, rnd.choice([rnd.randint(-50, 400), 1000, 20000]) if g != "c" else 5)
            for g in "abc" for _ in range(rnd.randint(1, 60))]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r for r in box_summary(df, ["g"], "v", bucket_width=width).collect()}
    for g in "abc":
        xs = [v for k, v in rows if k == g and v is not None]
        for name, p in [("Q1", 0.25), ("Median", 0.5), ("Q3", 0.75)]:
            assert math.isclose(getattr(got[g], name), _hazen(xs, p), rel_tol=1e-12, abs_tol=1e-12)
        assert got[g].N == len(xs)


def test_csv_round_trip_and_catalog(spark, tmp_path):
    from salarium.sources import create_view, list_columns, read_csv, save_table, scan_table
    from salarium.plans.clean import clean_view_sql
    from tests.helpers import RAW_SCHEMA
    # Made-up rows with padding, an empty string and NULLs.
    raw = raw_rows(spark, {"experience_level": " SE", "job_title": "Lead, Data"},
                   {"company_size": "", "salary_in_usd": None}, {"job_title": None})
    path = str(tmp_path / "records")
    (raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path))
    back = read_csv(spark, path, RAW_SCHEMA)
    inferred = read_csv(spark, path)
    assert back.count() == 3 and len(inferred.columns) == 11
    def norm(rows):
        # A CSV round trip may read the empty string back as NULL.
        return sorted(repr(tuple(None if v == "" else v for v in r)) for r in rows)

    assert norm(back.collect()) == norm(raw.collect())
    save_table(raw, "csv_round_trip")
    view = create_view(spark, "csv_round_trip_view", clean_view_sql("csv_round_trip"))
    assert [r.col_name for r in list_columns(spark, "csv_round_trip_view").collect()] == view.columns
    assert scan_table(spark, "csv_round_trip_view").count() == 3


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    from salarium.sources import read_csv
    (tmp_path / "a.csv").write_text('title,year,pay\n"x, ""y""",2023,5\n')
    schema = "year int, pay bigint, title string"
    assert [tuple(r) for r in read_csv(spark, str(tmp_path), schema).collect()] == [(2023, 5, 'x, "y"')]
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), "year int, pay bigint, name string")
    (tmp_path / "b.csv").write_text("year,title,pay\n2022,z,6\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_save_table_beside_a_leftover_folder(spark):
    from salarium.sources import save_table
    warehouse = spark.conf.get("spark.sql.warehouse.dir").split(":", 1)[-1]
    leftover = os.path.join(warehouse, "orphan_table")
    # A folder left by an earlier session whose catalog is gone.
    spark.range(3).write.mode("overwrite").parquet(leftover)
    out = save_table(spark.range(5), "orphan_table")
    assert out.count() == 5 and spark.catalog.getTable("orphan_table").tableType == "MANAGED"
    assert spark.read.parquet(leftover).count() == 3
    again = save_table(spark.range(7), "orphan_table")
    assert again.count() == 7


def test_histogram_of_values_further_apart_than_an_int(spark):
    rows = spark.createDataFrame([(-2_000_000_000,), (2_000_000_000,)], "v int")
    found = histogram(rows, "v", 1_000_000_000).orderBy("BinStart").collect()
    assert [(r["BinStart"], r["Count"]) for r in found] == [(-2_000_000_000, 1), (2_000_000_000, 1)]


def test_matrix_has_a_column_for_each_observed_level_only(spark):
    rows = raw_rows(spark, {}, {"employment_type": "PT"})
    assert experience.employment_experience_matrix(clean_salaries(rows)).columns == ["EmploymentTypeName", "Senior-level/Expert"]


def test_filters_and_declared_order(spark):
    df = spark.createDataFrame([("L", 1), ("S", 2), ("", 3), (None, 4), ("M", 5), ("X", 6)], "size string, n int")
    filled = drop_blank(df, ["size"])
    assert [r.n for r in sort_by_levels(filled, {"size": ["S", "M", "L"]}).collect()] == [2, 5, 1, 6]
    assert [r.n for r in filter_equals(df, "size", "M").collect()] == [5]


def test_standard_job_titles(spark):
    titles = ["Data Engineer", "data  engineer\u00a0", "data engineer", "Data Engineer", " \t", None, "B", "b", "Data Enginéer"]
    found = {r["RawTitle"]: (r["StandardTitle"], r["RecordCount"])
             for r in quality.standardize_job_titles(raw_rows(spark, *[{"job_title": t} for t in titles])).collect()}
    # Both spellings of the engineer have two records, so the first by code point stands.
    assert found == {"Data Engineer": ("Data Engineer", 2), "data  engineer\u00a0": ("Data Engineer", 1),
                     "data engineer": ("Data Engineer", 1), " \t": ("", 1), "B": ("B", 1), "b": ("B", 1),
                     "Data Enginéer": ("Data Enginéer", 1)}


def test_salary_peers_by_hand(spark):
    from salarium.plans.benchmark import salary_benchmark
    from salarium.plans.clean import clean_salaries

    rows = raw_rows(spark, *[dict(salary_in_usd=s, company_location=None) for s in (10, 20, 20, 40, None)],
                    dict(salary_in_usd=7, company_location="us"))
    got = sorted(tuple(r)[4:] for r in salary_benchmark(clean_salaries(rows)).collect())
    assert got == [(7, 1, 7.0, 100.0), (10, 4, 20.0, 25.0), (20, 4, 20.0, 75.0), (20, 4, 20.0, 75.0), (40, 4, 20.0, 100.0)]


def test_frequent_salaries_keep_all_their_rows(spark):
    from salarium.plans.benchmark import COPIES, salary_benchmark
    from salarium.plans.clean import clean_salaries

    often = {None: 2, 50: COPIES, 60: 2 * COPIES + 1, 70: 1}
    rows = raw_rows(spark, *[dict(salary_in_usd=s, job_title=None) for s in often for _ in range(often[s])])
    peers = 3 * COPIES + 2
    got = salary_benchmark(clean_salaries(rows)).groupBy("SalaryInUSD", "PeerCount", "PeerMedian", "Percentile").count().collect()
    assert sorted(tuple(r) for r in got) == [
        (50, peers, 60.0, COPIES * 100 / peers, COPIES), (60, peers, 60.0, (peers - 1) * 100 / peers, 2 * COPIES + 1), (70, peers, 60.0, 100.0, 1)]


def test_growth_breakdown_by_hand(spark):
    from salarium.plans.benchmark import salary_growth_breakdown
    from salarium.plans.clean import clean_salaries

    years = {2020: [("US", 100), (None, 200)], 2022: [("US", 110), (None, 200), (None, 200), (None, 200)]}
    rows = raw_rows(spark, *[dict(work_year=y, company_location=c, salary_in_usd=s) for y in years for c, s in years[y]])
    assert [tuple(r) for r in salary_growth_breakdown(clean_salaries(rows)).collect()] == [(2022, 2020, 27.5, 3.75, 23.75)]
