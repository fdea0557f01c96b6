"""Salary dashboard: means, distributions and the top of the pay scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.formatting import cast_label, concat_label, round_half_even
from salarium.operators.aggregates import extrema_by, mean_by, weighted_grid
from salarium.operators.basic import drop_nulls
from salarium.operators.joins import keep_top_values
from salarium.operators.ordering import top_k
from salarium.operators.stats import box_summary, grouped_kde, histogram, kde
from salarium.operators.windows import occurrence_number
from salarium.vocab import KNOWN_LEVELS, SIZE_CODES

BOX_COLUMNS = ["N", "Min", "Q1", "Median", "Q3", "Max", "LowerWhisker", "UpperWhisker",
               "Outliers", "Mean"]


def _known_levels(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("ExperienceLevelName").isin(KNOWN_LEVELS))


def avg_salary_by_experience(clean: DataFrame) -> DataFrame:
    """Rows and mean salary per level (NULL salaries counted, not averaged)."""
    return mean_by(clean, ["ExperienceLevelName"], "SalaryInUSD", "AvgSalaryInUSD", "JobCount")


def avg_salary_by_title(clean: DataFrame) -> DataFrame:
    """Rows and mean salary for every title (NULL is a group)."""
    return mean_by(clean, ["JobTitle"], "SalaryInUSD", "AvgSalaryInUSD", "JobCount")


def avg_salary_by_experience_and_year(clean: DataFrame) -> DataFrame:
    """Rows and mean salary per (non-NULL year, level)."""
    return mean_by(drop_nulls(clean, ["WorkYear"]), ["WorkYear", "ExperienceLevelName"],
                   "SalaryInUSD", "AvgSalaryInUSD", "JobCount")


def _with_mean_label(box: DataFrame) -> DataFrame:
    return box.withColumn("Label", cast_label(round_half_even("Mean", 0)))


def salary_box_by_experience(clean: DataFrame) -> DataFrame:
    """Box statistics per known level, with the mean as a whole-dollar label."""
    box = box_summary(_known_levels(clean), ["ExperienceLevelName"], "SalaryInUSD")
    return _with_mean_label(box)


def salary_box_by_year(raw: DataFrame) -> DataFrame:
    """Box statistics per non-NULL work year (as text), with a mean label."""
    rows = drop_nulls(raw, ["work_year"]).select("work_year", "salary_in_usd")
    box = box_summary(rows, ["work_year"], "salary_in_usd")
    return _with_mean_label(box.select(cast_label("work_year").alias("WorkYear"), *BOX_COLUMNS))


def salary_box_by_title(clean: DataFrame, k: int = 10) -> DataFrame:
    """Box statistics for each of the ``k`` most frequent non-NULL titles."""
    top = keep_top_values(clean.select("JobTitle", "SalaryInUSD"), "JobTitle", k)
    return box_summary(top, ["JobTitle"], "SalaryInUSD")


def salary_box_by_company_size(clean: DataFrame) -> DataFrame:
    """Box statistics of salary per company size (exact codes S, M, L), with a mean label."""
    rows = clean.where(F.col("CompanySize").isin(SIZE_CODES)).select("CompanySize", "SalaryInUSD")
    return _with_mean_label(box_summary(rows, ["CompanySize"], "SalaryInUSD"))


def salary_density_by_experience(clean: DataFrame, points: int = 100) -> DataFrame:
    """Kernel density of salary per known level, each with its own bandwidth and range."""
    return grouped_kde(_known_levels(clean), ["ExperienceLevelName"], "SalaryInUSD", points)


def salary_histogram(raw: DataFrame, bin_size: int = 10000) -> DataFrame:
    """Histogram of all non-NULL salaries in bins starting at the minimum."""
    return histogram(raw, "salary_in_usd", bin_size)


def salary_histogram_by_year(raw: DataFrame, bin_size: int = 10000) -> DataFrame:
    """Histogram per work year, each year binned from its own minimum."""
    rows = drop_nulls(raw, ["work_year"]).select(F.col("work_year").alias("WorkYear"),
                                                            "salary_in_usd")
    return histogram(rows, "salary_in_usd", bin_size, keys=["WorkYear"])


def salary_density(raw: DataFrame, points: int = 500) -> DataFrame:
    """Kernel density of all non-NULL salaries on a ``points``-point grid."""
    return kde(raw, "salary_in_usd", points, out_name="SalaryInUSD")


def top_max_salary_by_title(clean: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` titles with the highest maximum salary; ties by title."""
    rows = drop_nulls(clean, ["JobTitle", "SalaryInUSD"])
    maxes = extrema_by(rows, ["JobTitle"], "SalaryInUSD", "MaxSalary").select("JobTitle", "MaxSalary")
    return top_k(maxes, [F.col("MaxSalary").desc(), F.col("JobTitle").asc()], k)


def top_individual_salaries(clean: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` highest salaries, each labelled ``title #n`` within the cut."""
    rows = drop_nulls(clean, ["JobTitle", "SalaryInUSD"])
    top = top_k(rows.select("JobTitle", "SalaryInUSD"),
                [F.col("SalaryInUSD").desc(), F.col("JobTitle").asc()], k)
    numbered = occurrence_number(top, ["JobTitle"], [F.col("SalaryInUSD").desc()], "_n")
    return numbered.select("JobTitle", "SalaryInUSD",
                           concat_label(F.col("JobTitle"), " #", F.col("_n").cast("string")).alias("JobLabel"))


def salary_band_counts_by_experience(clean: DataFrame, width: int = 10000) -> DataFrame:
    """Rows per level and salary band ``floor(salary / width) * width``."""
    rows = drop_nulls(clean, ["SalaryInUSD"])
    bands = weighted_grid(rows, "ExperienceLevelName", "SalaryInUSD", y_bin=width)
    return bands.select("ExperienceLevelName", F.col("SalaryInUSD").cast("long").alias("Band"), "Count")


def approx_salary_quantiles_by_experience(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate P25/P50/P75/P90 per known level.

    ``percentile_approx`` keeps a bounded sketch per group and task, so the
    cost does not grow with a level's size; rank error is at most
    ``1/accuracy`` of the level's rows.
    """
    rows = _known_levels(clean).where(F.col("SalaryInUSD").isNotNull())
    q = F.percentile_approx("SalaryInUSD", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("ExperienceLevelName").agg(F.count(F.lit(1)).alias("N"), q.alias("_q"))
    return agg.select("ExperienceLevelName", "N",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["P25", "P50", "P75", "P90"])])


# Reference SQL (DuckDB dialect) stating what each analysis returns, over the
# raw table ``salary_records`` and the cleaning view ``ds_salaries_view``.

KNOWN_LEVELS_SQL = ", ".join(f"'{lv}'" for lv in KNOWN_LEVELS)


def box_statistics_sql(values_sql: str, group: str) -> str:
    """Brute-force box statistics over ``values_sql`` (columns ``g``, ``x``).

    Numbers every value by its rank and reads Hazen quartiles at their
    interpolated ranks; whiskers and outliers follow from the fences.
    """
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT g, CAST(x AS DOUBLE) AS x, row_number() OVER (PARTITION BY g ORDER BY x) AS i,
             count(*) OVER (PARTITION BY g) AS n FROM v),
q AS (SELECT g, n, p, greatest(1.0, least(n, n * p + 0.5)) AS rk
      FROM (SELECT DISTINCT g, n FROM r) CROSS JOIN (VALUES (0.25), (0.5), (0.75)) ps(p)),
qv AS (SELECT q.g, q.p,
              max(CASE WHEN r.i = floor(q.rk) THEN r.x END)
              + (q.rk - floor(q.rk)) * (max(CASE WHEN r.i = ceil(q.rk) THEN r.x END)
                                       - max(CASE WHEN r.i = floor(q.rk) THEN r.x END)) AS val
       FROM q JOIN r ON q.g = r.g GROUP BY q.g, q.p, q.rk),
s AS (SELECT g, max(CASE WHEN p = 0.25 THEN val END) AS Q1, max(CASE WHEN p = 0.5 THEN val END) AS Median,
             max(CASE WHEN p = 0.75 THEN val END) AS Q3 FROM qv GROUP BY g),
b AS (SELECT r.g, count(*) AS N, min(r.x) AS Min, max(r.x) AS Max, avg(r.x) AS Mean,
             min(CASE WHEN r.x >= s.Q1 - 1.5 * (s.Q3 - s.Q1) THEN r.x END) AS LowerWhisker,
             max(CASE WHEN r.x <= s.Q3 + 1.5 * (s.Q3 - s.Q1) THEN r.x END) AS UpperWhisker,
             sum(CASE WHEN r.x < s.Q1 - 1.5 * (s.Q3 - s.Q1) OR r.x > s.Q3 + 1.5 * (s.Q3 - s.Q1)
                      THEN 1 ELSE 0 END) AS Outliers
      FROM r JOIN s ON r.g = s.g GROUP BY r.g)
SELECT b.g AS {group}, N, Min, Q1, Median, Q3, Max, LowerWhisker, UpperWhisker, CAST(Outliers AS BIGINT) AS Outliers,
       Mean, CAST(CAST(round_even(Mean, 0) AS BIGINT) AS VARCHAR) AS Label
FROM b JOIN s ON b.g = s.g
"""


AVG_SALARY_BY_EXPERIENCE_SQL = """
SELECT ExperienceLevelName, count(*) AS JobCount, avg(SalaryInUSD) AS AvgSalaryInUSD
FROM ds_salaries_view GROUP BY ExperienceLevelName
"""

AVG_SALARY_BY_TITLE_SQL = """
SELECT JobTitle, count(*) AS JobCount, avg(SalaryInUSD) AS AvgSalaryInUSD
FROM ds_salaries_view GROUP BY JobTitle
"""

AVG_SALARY_BY_EXPERIENCE_AND_YEAR_SQL = """
SELECT WorkYear, ExperienceLevelName, count(*) AS JobCount, avg(SalaryInUSD) AS AvgSalaryInUSD
FROM ds_salaries_view WHERE WorkYear IS NOT NULL GROUP BY WorkYear, ExperienceLevelName
"""

SALARY_BOX_BY_EXPERIENCE_SQL = box_statistics_sql(
    f"SELECT ExperienceLevelName AS g, SalaryInUSD AS x FROM ds_salaries_view "
    f"WHERE SalaryInUSD IS NOT NULL AND ExperienceLevelName IN ({KNOWN_LEVELS_SQL})",
    "ExperienceLevelName")

SALARY_BOX_BY_YEAR_SQL = box_statistics_sql(
    "SELECT CAST(work_year AS VARCHAR) AS g, salary_in_usd AS x FROM salary_records "
    "WHERE work_year IS NOT NULL AND salary_in_usd IS NOT NULL",
    "WorkYear")

SALARY_BOX_BY_TITLE_SQL = (
    "SELECT JobTitle, N, Min, Q1, Median, Q3, Max, LowerWhisker, UpperWhisker, Outliers, Mean FROM ("
    + box_statistics_sql(
        "SELECT JobTitle AS g, SalaryInUSD AS x FROM ds_salaries_view WHERE SalaryInUSD IS NOT NULL "
        "AND JobTitle IN (SELECT JobTitle FROM ds_salaries_view WHERE JobTitle IS NOT NULL "
        "GROUP BY JobTitle ORDER BY count(*) DESC, JobTitle LIMIT 10)",
        "JobTitle")
    + ")")

SALARY_HISTOGRAM_SQL = """
WITH v AS (SELECT salary_in_usd AS x FROM salary_records WHERE salary_in_usd IS NOT NULL),
s AS (SELECT min(x) AS m, count(*) AS n FROM v)
SELECT CAST(m + 10000 * floor((x - m) / 10000) AS BIGINT) AS BinStart,
       CAST(m + 10000 * floor((x - m) / 10000) + 10000 AS BIGINT) AS BinEnd,
       count(*) AS Count, count(*) / (max(n) * 10000.0) AS Density
FROM v, s GROUP BY BinStart, BinEnd
"""

SALARY_HISTOGRAM_BY_YEAR_SQL = """
WITH v AS (SELECT work_year AS y, salary_in_usd AS x FROM salary_records
           WHERE work_year IS NOT NULL AND salary_in_usd IS NOT NULL),
s AS (SELECT y, min(x) AS m, count(*) AS n FROM v GROUP BY y)
SELECT v.y AS WorkYear, CAST(m + 10000 * floor((x - m) / 10000) AS BIGINT) AS BinStart,
       CAST(m + 10000 * floor((x - m) / 10000) + 10000 AS BIGINT) AS BinEnd,
       count(*) AS Count, count(*) / (max(n) * 10000.0) AS Density
FROM v JOIN s ON v.y = s.y GROUP BY v.y, BinStart, BinEnd
"""

SALARY_DENSITY_SQL = """
WITH v AS (SELECT CAST(salary_in_usd AS DOUBLE) AS x FROM salary_records WHERE salary_in_usd IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS a, max(x) AS b FROM v),
g AS (SELECT i AS Point, a + i * (b - a) / 500 AS gx, n, h FROM s, range(500) t(i) WHERE a < b)
SELECT CAST(Point AS INTEGER) AS Point, gx AS SalaryInUSD,
       sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (max(n) * max(h) * sqrt(2 * pi())) AS Density
FROM g, v GROUP BY Point, gx
"""

SALARY_DENSITY_BY_EXPERIENCE_SQL = """
WITH v AS (SELECT ExperienceLevelName AS g, CAST(SalaryInUSD AS DOUBLE) AS x FROM ds_salaries_view
           WHERE SalaryInUSD IS NOT NULL AND ExperienceLevelName IN ({levels})),
r AS (SELECT g, x, row_number() OVER (PARTITION BY g ORDER BY x) AS i, count(*) OVER (PARTITION BY g) AS n FROM v),
q AS (SELECT g, n, p, greatest(1.0, least(n, n * p + 0.5)) AS rk
      FROM (SELECT DISTINCT g, n FROM r) CROSS JOIN (VALUES (0.25), (0.75)) ps(p)),
qv AS (SELECT q.g, q.p, max(CASE WHEN r.i = floor(q.rk) THEN r.x END)
              + (q.rk - floor(q.rk)) * (max(CASE WHEN r.i = ceil(q.rk) THEN r.x END)
                                       - max(CASE WHEN r.i = floor(q.rk) THEN r.x END)) AS val
       FROM q JOIN r ON q.g = r.g GROUP BY q.g, q.p, q.rk),
iqr AS (SELECT g, max(CASE WHEN p = 0.75 THEN val END) - max(CASE WHEN p = 0.25 THEN val END) AS iqr
        FROM qv GROUP BY g),
st AS (SELECT v.g, count(*) AS n, stddev_samp(x) AS s, min(x) AS a, max(x) AS b FROM v GROUP BY v.g),
bw AS (SELECT st.g, n, a, b, greatest(1.059 * least(s, iqr / 1.349) * pow(n, -0.2), (b - a) / 100) AS h
       FROM st JOIN iqr ON st.g = iqr.g WHERE a < b),
grid AS (SELECT g, i AS Point, (a - 2 * h) + i * ((b + 2 * h) - (a - 2 * h)) / 99 AS gx, n, h
         FROM bw, range(100) t(i))
SELECT grid.g AS ExperienceLevelName, CAST(Point AS INTEGER) AS Point, gx AS SalaryInUSD,
       sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (max(n) * max(h) * sqrt(2 * pi())) AS Density
FROM grid JOIN v ON grid.g = v.g GROUP BY grid.g, Point, gx
""".format(levels=KNOWN_LEVELS_SQL)

TOP_MAX_SALARY_BY_TITLE_SQL = """
SELECT JobTitle, max(SalaryInUSD) AS MaxSalary FROM ds_salaries_view
WHERE JobTitle IS NOT NULL AND SalaryInUSD IS NOT NULL
GROUP BY JobTitle ORDER BY MaxSalary DESC, JobTitle LIMIT 25
"""

TOP_INDIVIDUAL_SALARIES_SQL = """
WITH top AS (SELECT JobTitle, SalaryInUSD FROM ds_salaries_view
             WHERE JobTitle IS NOT NULL AND SalaryInUSD IS NOT NULL
             ORDER BY SalaryInUSD DESC, JobTitle LIMIT 25)
SELECT JobTitle, SalaryInUSD,
       JobTitle || ' #' || CAST(row_number() OVER (PARTITION BY JobTitle ORDER BY SalaryInUSD DESC) AS VARCHAR) AS JobLabel
FROM top
"""

SALARY_BAND_COUNTS_BY_EXPERIENCE_SQL = """
SELECT ExperienceLevelName, CAST(floor(SalaryInUSD / 10000) * 10000 AS BIGINT) AS Band, count(*) AS Count
FROM ds_salaries_view WHERE SalaryInUSD IS NOT NULL GROUP BY ExperienceLevelName, Band
"""

SALARY_BOX_BY_COMPANY_SIZE_SQL = box_statistics_sql(
    "SELECT CompanySize AS g, SalaryInUSD AS x FROM ds_salaries_view "
    "WHERE SalaryInUSD IS NOT NULL AND CompanySize IN ('S', 'M', 'L')",
    "CompanySize")
