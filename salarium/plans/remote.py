"""Remote-work dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.cleaning import normalize_code, relabel
from salarium.functions.formatting import rescale, round_half_even
from salarium.operators.aggregates import count_by, mean_by
from salarium.operators.basic import drop_nulls
from salarium.operators.joins import complete_grid
from salarium.operators.stats import ols_trend
from salarium.operators.windows import minmax_scale, share_of_total, share_within
from salarium.vocab import REMOTE_RATIOS, REMOTE_TYPES, REMOTE_TYPES_SHORT, SIZE_CODES, SIZE_NAMES


def salary_remote_trend(raw: DataFrame) -> DataFrame:
    """Row-level least-squares line of salary on remote ratio, one row per ratio."""
    rows = raw.select(F.col("remote_ratio").alias("RemoteRatio"), F.col("salary_in_usd").alias("SalaryInUSD"))
    return ols_trend(rows, "RemoteRatio", "SalaryInUSD", "FittedSalary")


def remote_type_by_size(clean: DataFrame) -> DataFrame:
    """Rows per (size, remote type), tolerant of padded and lower-case sizes."""
    rows = clean.select(relabel(normalize_code("CompanySize"), SIZE_NAMES).alias("CompanySize"),
                        relabel(F.col("RemoteRatio"), REMOTE_TYPES_SHORT).alias("RemoteType"))
    rows = drop_nulls(rows, ["CompanySize", "RemoteType"])
    return count_by(rows, ["CompanySize", "RemoteType"], "JobCount")


def remote_share_by_year(raw: DataFrame) -> DataFrame:
    """Each ratio's share of its year's rows, rounded half to even to 2 places."""
    rows = drop_nulls(raw, ["work_year", "remote_ratio"])
    counts = count_by(rows.select(F.col("work_year").alias("WorkYear"), F.col("remote_ratio").alias("RemoteRatio")),
                      ["WorkYear", "RemoteRatio"], "_n")
    shared = share_within(counts, ["WorkYear"], "_n", "_ratio")
    return shared.select("WorkYear", "RemoteRatio",
                         relabel(F.col("RemoteRatio"), REMOTE_TYPES).alias("RemoteType"),
                         round_half_even("_ratio", 2).alias("Ratio"))


def remote_type_distribution(raw: DataFrame) -> DataFrame:
    """Exactly three rows (fully, partially, not remote) with share and intensity."""
    rows = raw.where(F.col("remote_ratio").isin(REMOTE_RATIOS))
    counts = count_by(rows.select(F.col("remote_ratio").alias("RemoteRatio")), ["RemoteRatio"], "Count")
    full = complete_grid(counts, {"RemoteRatio": [100, 50, 0]}, "Count", 0)
    pct = share_of_total(full, "Count", "Percent", 100.0)
    scaled = minmax_scale(pct, "Count", "_mm")
    return scaled.select(relabel(F.col("RemoteRatio"), REMOTE_TYPES).alias("RemoteType"),
                         F.col("Count").cast("long").alias("Count"), "Percent",
                         rescale("_mm", lo=0.3).alias("Intensity"))


def remote_by_experience(clean: DataFrame) -> DataFrame:
    """Rows per (remote ratio, level); a NULL ratio is its own group."""
    return count_by(clean, ["RemoteRatio", "ExperienceLevelName"], "Count")


def remote_share_by_region(clean: DataFrame) -> DataFrame:
    """Rows and share per (employee region, ratio) over the three standard ratios."""
    rows = clean.where(F.col("RemoteRatio").isin(REMOTE_RATIOS))
    counts = count_by(rows, ["EmployeeRegion", "RemoteRatio"], "Count")
    return share_within(counts, ["EmployeeRegion"], "Count", "Share")


def remote_share_by_experience(clean: DataFrame) -> DataFrame:
    """Rows and share per (level, ratio) over the three standard ratios, within each level."""
    rows = clean.where(F.col("RemoteRatio").isin(REMOTE_RATIOS))
    counts = count_by(rows, ["ExperienceLevelName", "RemoteRatio"], "Count")
    return share_within(counts, ["ExperienceLevelName"], "Count", "Share")


def avg_salary_by_size_and_remote(clean: DataFrame) -> DataFrame:
    """Rows and mean salary per exact size code and standard remote ratio."""
    rows = clean.where(F.col("CompanySize").isin(SIZE_CODES) & F.col("RemoteRatio").isin(REMOTE_RATIOS))
    return mean_by(rows, ["CompanySize", "RemoteRatio"], "SalaryInUSD", "AvgSalaryInUSD", "JobCount")


# Reference SQL (DuckDB dialect) stating what each analysis returns, over the
# raw table ``salary_records`` and the cleaning view ``ds_salaries_view``.

SALARY_REMOTE_TREND_SQL = """
WITH v AS (SELECT remote_ratio AS x, salary_in_usd AS y FROM salary_records
           WHERE remote_ratio IS NOT NULL AND salary_in_usd IS NOT NULL),
f AS (SELECT CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS Slope,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END AS Intercept,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_r2(y, x) END AS R2,
             CAST(count(*) AS BIGINT) AS N FROM v)
SELECT x AS RemoteRatio, Intercept + Slope * x AS FittedSalary, Slope, Intercept, R2, N
FROM (SELECT DISTINCT x FROM v), f
"""

REMOTE_TYPE_BY_SIZE_SQL = """
WITH v AS (SELECT CASE upper(regexp_replace(CompanySize, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g'))
                    WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large' END AS CompanySize,
                  CASE RemoteRatio WHEN 0 THEN 'No Remote' WHEN 50 THEN 'Partially Remote'
                    WHEN 100 THEN 'Fully Remote' END AS RemoteType
           FROM ds_salaries_view)
SELECT CompanySize, RemoteType, count(*) AS JobCount FROM v
WHERE CompanySize IS NOT NULL AND RemoteType IS NOT NULL GROUP BY CompanySize, RemoteType
"""

REMOTE_SHARE_BY_YEAR_SQL = """
WITH c AS (SELECT work_year AS WorkYear, remote_ratio AS RemoteRatio, count(*) AS n FROM salary_records
           WHERE work_year IS NOT NULL AND remote_ratio IS NOT NULL GROUP BY 1, 2)
SELECT WorkYear, RemoteRatio,
       CASE RemoteRatio WHEN 0 THEN 'No Remote Work' WHEN 50 THEN 'Partially Remote'
         WHEN 100 THEN 'Fully Remote' END AS RemoteType,
       round_even(CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY WorkYear) * 100, 0) / 100 AS Ratio
FROM c
"""

REMOTE_TYPE_DISTRIBUTION_SQL = """
WITH d(r, RemoteType) AS (VALUES (100, 'Fully Remote'), (50, 'Partially Remote'), (0, 'No Remote Work')),
c AS (SELECT d.RemoteType, count(s.remote_ratio) AS Count FROM d LEFT JOIN salary_records s
      ON s.remote_ratio = d.r GROUP BY d.RemoteType)
SELECT RemoteType, Count,
       CASE WHEN sum(Count) OVER () = 0 THEN NULL ELSE CAST(Count AS DOUBLE) * 100 / sum(Count) OVER () END AS Percent,
       greatest(0.3, (CAST(Count AS DOUBLE) - min(Count) OVER ()) / (max(Count) OVER () - min(Count) OVER () + 0.000001))
         AS Intensity
FROM c
"""

REMOTE_BY_EXPERIENCE_SQL = """
SELECT RemoteRatio, ExperienceLevelName, count(*) AS Count FROM ds_salaries_view
GROUP BY RemoteRatio, ExperienceLevelName
"""

REMOTE_SHARE_BY_REGION_SQL = """
WITH c AS (SELECT EmployeeRegion, RemoteRatio, count(*) AS Count FROM ds_salaries_view
           WHERE RemoteRatio IN (0, 50, 100) GROUP BY 1, 2)
SELECT EmployeeRegion, RemoteRatio, Count,
       CAST(Count AS DOUBLE) / sum(Count) OVER (PARTITION BY EmployeeRegion) AS Share
FROM c
"""

AVG_SALARY_BY_SIZE_AND_REMOTE_SQL = """
SELECT CompanySize, RemoteRatio, count(*) AS JobCount, avg(SalaryInUSD) AS AvgSalaryInUSD
FROM ds_salaries_view WHERE CompanySize IN ('S', 'M', 'L') AND RemoteRatio IN (0, 50, 100)
GROUP BY CompanySize, RemoteRatio
"""

REMOTE_SHARE_BY_EXPERIENCE_SQL = """
WITH c AS (SELECT ExperienceLevelName, RemoteRatio, count(*) AS Count FROM ds_salaries_view
           WHERE RemoteRatio IN (0, 50, 100) GROUP BY 1, 2)
SELECT ExperienceLevelName, RemoteRatio, Count,
       CAST(Count AS DOUBLE) / sum(Count) OVER (PARTITION BY ExperienceLevelName) AS Share
FROM c
"""
