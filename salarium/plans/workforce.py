"""Workforce dashboard: who is in the survey, where and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.cleaning import relabel
from salarium.functions.formatting import cast_label
from salarium.operators.aggregates import count_by, count_distinct, hierarchy_totals
from salarium.operators.basic import drop_nulls
from salarium.operators.joins import dense_codes
from salarium.operators.ordering import preview, top_k
from salarium.operators.windows import share_of_total
from salarium.vocab import CLEAN_COLUMNS, SIZE_NAMES


def top_job_titles(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent titles (NULL is a group); ties by title, NULL last."""
    counts = count_by(clean, ["JobTitle"], "JobCount")
    return top_k(counts, [F.col("JobCount").desc(), F.col("JobTitle").asc_nulls_last()], k)


def company_size_distribution(clean: DataFrame) -> DataFrame:
    """Count and percent of all rows per size, labelled after grouping.

    Unmapped sizes (lower case, empty, NULL) keep their own rows with a NULL
    label, so Count always sums to the input rows.
    """
    counts = count_by(clean, ["CompanySize"], "Count")
    labelled = counts.select(relabel(F.col("CompanySize"), SIZE_NAMES).alias("CompanySize"), "Count")
    return share_of_total(labelled, "Count", "Percent", 100.0)


def top_titles_by_experience(clean: DataFrame, k: int = 5) -> DataFrame:
    """Counts by level for the ``k`` most frequent non-NULL titles overall."""
    counts = drop_nulls(count_by(clean, ["ExperienceLevelName", "JobTitle"], "Count"), ["JobTitle"])
    totals = counts.groupBy("JobTitle").agg(F.sum("Count").alias("_n"))
    top = top_k(totals, [F.col("_n").desc(), F.col("JobTitle").asc()], k)
    return (counts.join(F.broadcast(top), "JobTitle", "left_semi")
            .select("ExperienceLevelName", "JobTitle", "Count"))


def top_residences(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries of residence with the most rows (NULL is a group)."""
    counts = count_by(clean, ["EmployeeResidence"], "Count")
    return top_k(counts, [F.col("Count").desc(), F.col("EmployeeResidence").asc_nulls_last()], k)


def records_by_year(raw: DataFrame) -> DataFrame:
    """Rows per non-NULL work year, the year as text for a categorical axis."""
    counts = count_by(drop_nulls(raw, ["work_year"]), ["work_year"], "Count")
    return counts.select(cast_label("work_year").alias("WorkYear"), "Count")


def records_by_year_and_company_region(clean: DataFrame) -> DataFrame:
    """Rows per (non-NULL year, company region)."""
    return count_by(drop_nulls(clean, ["WorkYear"]), ["WorkYear", "CompanyRegion"], "Count")


def employee_region_counts(clean: DataFrame) -> DataFrame:
    """Rows and percent of all rows per employee region."""
    return share_of_total(count_by(clean, ["EmployeeRegion"], "Count"), "Count", "Percent", 100.0)


def title_codes(clean: DataFrame) -> DataFrame:
    """Dense 1-based code per distinct non-NULL title, in code-point order."""
    codes = dense_codes(clean, "JobTitle", "TitleCode", start=1)
    return codes.select("JobTitle", F.col("TitleCode").cast("int").alias("TitleCode"))


def distinct_company_countries(clean: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL company locations (case-sensitive)."""
    return count_distinct(clean, "CompanyLocation", "CountryCount")


def preview_records(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows sorted by all view columns, NULLs last: a repeatable look."""
    return preview(clean, n, [F.col(c).asc_nulls_last() for c in CLEAN_COLUMNS])


def title_hierarchy(clean: DataFrame) -> DataFrame:
    """Level subtotals (Depth 1) over title leaves (Depth 2), no grand total."""
    path = ["ExperienceLevelName", "JobTitle"]
    return hierarchy_totals(count_by(clean, path, "_n"), path, "_n", name="JobCount")


# Reference SQL (DuckDB dialect) stating what each analysis returns, over the
# raw table ``salary_records`` and the cleaning view ``ds_salaries_view``.

TOP_JOB_TITLES_SQL = """
SELECT JobTitle, count(*) AS JobCount FROM ds_salaries_view
GROUP BY JobTitle ORDER BY JobCount DESC, JobTitle ASC NULLS LAST LIMIT 10
"""

COMPANY_SIZE_DISTRIBUTION_SQL = """
SELECT CASE CompanySize WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large' END AS CompanySize,
       Count, CAST(Count AS DOUBLE) * 100 / CAST((SELECT count(*) FROM ds_salaries_view) AS DOUBLE) AS Percent
FROM (SELECT CompanySize, count(*) AS Count FROM ds_salaries_view GROUP BY CompanySize)
"""

TOP_TITLES_BY_EXPERIENCE_SQL = """
WITH top AS (
  SELECT JobTitle FROM ds_salaries_view WHERE JobTitle IS NOT NULL
  GROUP BY JobTitle ORDER BY count(*) DESC, JobTitle LIMIT 5)
SELECT ExperienceLevelName, JobTitle, count(*) AS Count FROM ds_salaries_view
WHERE JobTitle IN (SELECT JobTitle FROM top) GROUP BY ExperienceLevelName, JobTitle
"""

TOP_RESIDENCES_SQL = """
SELECT EmployeeResidence, count(*) AS Count FROM ds_salaries_view
GROUP BY EmployeeResidence ORDER BY Count DESC, EmployeeResidence ASC NULLS LAST LIMIT 10
"""

RECORDS_BY_YEAR_SQL = """
SELECT CAST(work_year AS VARCHAR) AS WorkYear, count(*) AS Count FROM salary_records
WHERE work_year IS NOT NULL GROUP BY work_year
"""

RECORDS_BY_YEAR_AND_COMPANY_REGION_SQL = """
SELECT WorkYear, CompanyRegion, count(*) AS Count FROM ds_salaries_view
WHERE WorkYear IS NOT NULL GROUP BY WorkYear, CompanyRegion
"""

EMPLOYEE_REGION_COUNTS_SQL = """
SELECT EmployeeRegion, count(*) AS Count,
       CAST(count(*) AS DOUBLE) * 100 / CAST((SELECT count(*) FROM ds_salaries_view) AS DOUBLE) AS Percent
FROM ds_salaries_view GROUP BY EmployeeRegion
"""

TITLE_CODES_SQL = """
SELECT JobTitle, CAST(dense_rank() OVER (ORDER BY JobTitle) AS INTEGER) AS TitleCode
FROM (SELECT DISTINCT JobTitle FROM ds_salaries_view WHERE JobTitle IS NOT NULL)
"""

DISTINCT_COMPANY_COUNTRIES_SQL = """
SELECT count(DISTINCT CompanyLocation) AS CountryCount FROM ds_salaries_view
"""

PREVIEW_RECORDS_SQL = """
SELECT * FROM ds_salaries_view
ORDER BY WorkYear NULLS LAST, ExperienceLevel NULLS LAST, ExperienceLevelName NULLS LAST,
         EmploymentType NULLS LAST, EmploymentTypeName NULLS LAST, JobTitle NULLS LAST, Salary NULLS LAST,
         SalaryCurrency NULLS LAST, SalaryInUSD NULLS LAST, EmployeeResidence NULLS LAST,
         RemoteRatio NULLS LAST, CompanyLocation NULLS LAST, CompanySize NULLS LAST,
         EmployeeRegion NULLS LAST, CompanyRegion NULLS LAST
LIMIT 10
"""

TITLE_HIERARCHY_SQL = """
SELECT ExperienceLevelName, JobTitle, 2 AS Depth, count(*) AS JobCount FROM ds_salaries_view
GROUP BY ExperienceLevelName, JobTitle
UNION ALL
SELECT ExperienceLevelName, NULL, 1, count(*) FROM ds_salaries_view GROUP BY ExperienceLevelName
"""
