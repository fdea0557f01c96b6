"""Experience, contract and company dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.cleaning import normalize_code
from salarium.functions.formatting import concat_label, format_value, rescale
from salarium.operators.aggregates import count_by, distinct_values, pivot_table
from salarium.operators.joins import complete_grid
from salarium.operators.windows import minmax_scale, share_within
from salarium.vocab import KNOWN_LEVELS, SIZE_CODES, UNKNOWN


def title_experience_counts(clean: DataFrame) -> DataFrame:
    """Rows per (level, title) with a within-level intensity and display labels.

    Intensity = 0.4 + 0.6 * min-max scaled count within the level.
    """
    counts = count_by(clean, ["ExperienceLevelName", "JobTitle"], "JobCount")
    scaled = minmax_scale(counts, "JobCount", "_mm", keys=["ExperienceLevelName"])
    return scaled.select(
        "ExperienceLevelName", "JobTitle", "JobCount",
        rescale("_mm", offset=0.4, gain=0.6).alias("Intensity"),
        concat_label(F.col("ExperienceLevelName"), " - ", F.col("JobTitle")).alias("Label"),
        format_value("JobCount", 0, suffix=" jobs").alias("Text"))


def employment_by_experience(clean: DataFrame) -> DataFrame:
    """Rows per observed (level, contract) pair."""
    return count_by(clean, ["ExperienceLevelName", "EmploymentTypeName"], "Count")


def employment_by_experience_dense(clean: DataFrame) -> DataFrame:
    """Four known levels by every observed contract type, zeros included.

    The contract domain is the distinct contract names (a vocabulary of at
    most five labels); 'Unknown'-level rows are not counted.
    """
    pair = ["ExperienceLevelName", "EmploymentTypeName"]
    counts = count_by(clean, pair, "JobCount").where(F.col("ExperienceLevelName").isin(KNOWN_LEVELS))
    observed = distinct_values(count_by(clean, pair), "EmploymentTypeName")
    return complete_grid(counts, {"ExperienceLevelName": KNOWN_LEVELS, "EmploymentTypeName": observed},
                         "JobCount", 0)


def employment_experience_matrix(clean: DataFrame) -> DataFrame:
    """Contract-by-level count matrix, one column per observed level, zero-filled."""
    counts = count_by(clean, ["ExperienceLevelName", "EmploymentTypeName"], "JobCount")
    found = {r["ExperienceLevelName"] for r in distinct_values(counts, "ExperienceLevelName").collect()}
    observed = [level for level in [*KNOWN_LEVELS, UNKNOWN] if level in found]
    wide = pivot_table(counts, ["EmploymentTypeName"], "ExperienceLevelName", "JobCount", observed)
    return wide.select("EmploymentTypeName", *[F.col(c).cast("long").alias(c) for c in observed])


def experience_share_by_size(clean: DataFrame) -> DataFrame:
    """Share of each known level within S, M and L companies: always 12 rows.

    Sizes are stripped of all outer white space (case kept); only the exact
    codes S, M and L and the four known levels count.
    """
    rows = clean.select(normalize_code("CompanySize", upper=False).alias("CompanySize"),
                        "ExperienceLevelName")
    rows = rows.where(F.col("CompanySize").isin(SIZE_CODES) & F.col("ExperienceLevelName").isin(KNOWN_LEVELS))
    counts = count_by(rows, ["CompanySize", "ExperienceLevelName"], "JobCount")
    grid = complete_grid(counts, {"CompanySize": SIZE_CODES, "ExperienceLevelName": KNOWN_LEVELS},
                         "JobCount", 0)
    shared = share_within(grid, ["CompanySize"], "JobCount", "_share", 100.0, total_name="TotalPerSize")
    pct = F.coalesce(F.col("_share"), F.lit(0.0))
    return shared.select(
        "CompanySize", "ExperienceLevelName", F.col("JobCount").cast("long").alias("JobCount"),
        F.col("TotalPerSize").cast("long").alias("TotalPerSize"),
        pct.alias("Percent"),
        F.concat(F.format_number(pct, 2), F.lit("% ("), F.col("JobCount").cast("string"), F.lit(")"))
        .alias("Label"))


# Reference SQL (DuckDB dialect) stating what each analysis returns, over the
# cleaning view ``ds_salaries_view``.

_LEVELS_SQL = ", ".join(f"'{lv}'" for lv in KNOWN_LEVELS)

TITLE_EXPERIENCE_COUNTS_SQL = """
WITH c AS (SELECT ExperienceLevelName, JobTitle, count(*) AS JobCount FROM ds_salaries_view
           GROUP BY ExperienceLevelName, JobTitle)
SELECT ExperienceLevelName, JobTitle, JobCount,
       0.4 + 0.6 * (CAST(JobCount AS DOUBLE) - min(JobCount) OVER w)
             / (max(JobCount) OVER w - min(JobCount) OVER w + 0.000001) AS Intensity,
       ExperienceLevelName || ' - ' || JobTitle AS Label,
       format('{:,}', JobCount) || ' jobs' AS Text
FROM c WINDOW w AS (PARTITION BY ExperienceLevelName)
"""

EMPLOYMENT_BY_EXPERIENCE_SQL = """
SELECT ExperienceLevelName, EmploymentTypeName, count(*) AS Count FROM ds_salaries_view
GROUP BY ExperienceLevelName, EmploymentTypeName
"""

EMPLOYMENT_BY_EXPERIENCE_DENSE_SQL = f"""
WITH lv(ExperienceLevelName) AS (VALUES {", ".join(f"('{lv}')" for lv in KNOWN_LEVELS)}),
et AS (SELECT DISTINCT EmploymentTypeName FROM ds_salaries_view),
c AS (SELECT ExperienceLevelName, EmploymentTypeName, count(*) AS n FROM ds_salaries_view
      GROUP BY ExperienceLevelName, EmploymentTypeName)
SELECT lv.ExperienceLevelName, et.EmploymentTypeName, coalesce(c.n, 0) AS JobCount
FROM lv CROSS JOIN et LEFT JOIN c
  ON c.ExperienceLevelName = lv.ExperienceLevelName AND c.EmploymentTypeName = et.EmploymentTypeName
"""

EXPERIENCE_SHARE_BY_SIZE_SQL = f"""
WITH sz(CompanySize) AS (VALUES ('S'), ('M'), ('L')),
lv(ExperienceLevelName) AS (VALUES {", ".join(f"('{lv}')" for lv in KNOWN_LEVELS)}),
c AS (SELECT regexp_replace(CompanySize, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g') AS CompanySize, ExperienceLevelName,
             count(*) AS n
      FROM ds_salaries_view GROUP BY 1, 2),
g AS (SELECT sz.CompanySize, lv.ExperienceLevelName, coalesce(c.n, 0) AS JobCount
      FROM sz CROSS JOIN lv LEFT JOIN c
        ON c.CompanySize = sz.CompanySize AND c.ExperienceLevelName = lv.ExperienceLevelName),
t AS (SELECT *, sum(JobCount) OVER (PARTITION BY CompanySize) AS TotalPerSize FROM g)
SELECT CompanySize, ExperienceLevelName, JobCount, CAST(TotalPerSize AS BIGINT) AS TotalPerSize,
       CASE WHEN TotalPerSize = 0 THEN 0.0 ELSE CAST(JobCount AS DOUBLE) * 100 / TotalPerSize END AS Percent,
       printf('%.2f', CASE WHEN TotalPerSize = 0 THEN 0.0 ELSE CAST(JobCount AS DOUBLE) * 100 / TotalPerSize END)
         || '% (' || CAST(JobCount AS VARCHAR) || ')' AS Label
FROM t
"""
