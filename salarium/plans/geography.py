"""Geography dashboard: countries, regions and the flows between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.operators.aggregates import count_by, mean_by
from salarium.operators.basic import drop_nulls, drop_self_flows, project, tag
from salarium.operators.joins import index_edges, with_iso3
from salarium.operators.ordering import top_k
from salarium.operators.sets import union_all
from salarium.operators.windows import top_per_group
from salarium.vocab import KNOWN_LEVELS


def region_flows(clean: DataFrame) -> DataFrame:
    """Rows per (employee region, company region) without self-flows, with node ids.

    Regions come from a fixed vocabulary of seven names, so node numbering is
    a small ordered window.
    """
    counts = count_by(clean, ["EmployeeRegion", "CompanyRegion"], "Count")
    flows = drop_self_flows(counts, "EmployeeRegion", "CompanyRegion")
    return index_edges(flows, "EmployeeRegion", "CompanyRegion", bounded=True).select(
        "EmployeeRegion", "CompanyRegion", "Count", "source_id", "target_id")


def country_flows(clean: DataFrame) -> DataFrame:
    """Rows per (residence, company country) without self-flows, with node ids."""
    rows = drop_nulls(clean, ["EmployeeResidence", "CompanyLocation"])
    counts = count_by(rows, ["EmployeeResidence", "CompanyLocation"], "Count")
    flows = drop_self_flows(counts, "EmployeeResidence", "CompanyLocation")
    return index_edges(flows, "EmployeeResidence", "CompanyLocation").select(
        "EmployeeResidence", "CompanyLocation", "Count", "source_id", "target_id")


def residence_vs_location(clean: DataFrame, top_residences: int = 15, top_locations: int | None = 10) -> DataFrame:
    """Residence counts and the largest company-country counts, stacked, for the top residences."""
    res = drop_nulls(count_by(clean, ["EmployeeResidence"], "Count"), ["EmployeeResidence"])
    res = project(res, {"EmployeeResidence": "Location", "Count": "Count"})
    loc = count_by(drop_nulls(clean, ["CompanyLocation"]), ["CompanyLocation"], "Count")
    loc = project(loc, {"CompanyLocation": "Location", "Count": "Count"})
    if top_locations is not None:
        loc = top_k(loc, [F.col("Count").desc(), F.col("Location").asc()], top_locations)
    top = top_k(res, [F.col("Count").desc(), F.col("Location").asc()], top_residences).select("Location")
    stacked = union_all(tag(res, "Type", "Employee Residence"), tag(loc, "Type", "Company Location"))
    return stacked.join(F.broadcast(top), "Location", "left_semi").select("Location", "Count", "Type")


def avg_salary_by_company_country(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Mean salary per company location that has an alpha-3 code, with the code."""
    rows = drop_nulls(clean, ["SalaryInUSD", "CompanyLocation"])
    means = mean_by(rows, ["CompanyLocation"], "SalaryInUSD", "AvgSalary")
    return with_iso3(means, "CompanyLocation", codes).select("CompanyLocation", "AvgSalary", "CountryCode")


def avg_salary_by_residence(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` residences with the highest mean salary; ties by code."""
    rows = drop_nulls(clean, ["SalaryInUSD", "EmployeeResidence"])
    means = mean_by(rows, ["EmployeeResidence"], "SalaryInUSD", "AvgSalary")
    return top_k(means, [F.col("AvgSalary").desc(), F.col("EmployeeResidence").asc()], k)


def _level_counts_by_country(clean: DataFrame, codes: DataFrame) -> DataFrame:
    # Count per raw location first (partial aggregation on the fact side),
    # then map the few distinct locations to alpha-3 and re-aggregate.
    per_loc = count_by(drop_nulls(clean, ["CompanyLocation"]),
                       ["CompanyLocation", "ExperienceLevelName"], "_n")
    coded = with_iso3(per_loc, "CompanyLocation", codes)
    return coded.groupBy("CountryCode", "ExperienceLevelName").agg(F.sum("_n").cast("long").alias("JobCount"))


def top_experience_by_country(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """The most frequent level per valid company country; ties by level name."""
    counts = _level_counts_by_country(clean, codes)
    best = top_per_group(counts, ["CountryCode"], [F.col("JobCount").desc(), F.col("ExperienceLevelName").asc()])
    return best.select("CountryCode", "ExperienceLevelName", "JobCount")


def experience_counts_by_country(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per (known level, valid company country)."""
    known = clean.where(F.col("ExperienceLevelName").isin(KNOWN_LEVELS))
    return _level_counts_by_country(known, codes).select("ExperienceLevelName", "CountryCode", "JobCount")


def cross_border_share_by_region(clean: DataFrame) -> DataFrame:
    """Per employee region: rows, rows employed from another country, and their share."""
    rows = drop_nulls(clean, ["EmployeeResidence", "CompanyLocation"])
    agg = rows.groupBy("EmployeeRegion").agg(
        F.count(F.lit(1)).alias("Records"),
        F.sum((F.col("EmployeeResidence") != F.col("CompanyLocation")).cast("long")).alias("CrossBorder"))
    return agg.withColumn("Share", F.col("CrossBorder") / F.col("Records"))


def approx_distinct_titles_by_company_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct titles per company location."""
    rows = drop_nulls(clean, ["CompanyLocation"])
    return rows.groupBy("CompanyLocation").agg(
        F.count(F.lit(1)).alias("Records"),
        F.approx_count_distinct("JobTitle", rsd).cast("long").alias("DistinctTitles"))


# Reference SQL (DuckDB dialect) stating what each analysis returns, over the
# cleaning view ``ds_salaries_view`` and the lookup ``country_codes``.

_KNOWN_LEVELS_SQL = ", ".join(f"'{lv}'" for lv in KNOWN_LEVELS)


def _flows_sql(src: str, dst: str, where: str) -> str:
    return f"""
WITH f AS (SELECT {src}, {dst}, count(*) AS Count FROM ds_salaries_view {where}
           GROUP BY {src}, {dst} HAVING {src} <> {dst}),
n AS (SELECT x, CAST(row_number() OVER (ORDER BY x) - 1 AS INTEGER) AS id
      FROM (SELECT {src} AS x FROM f UNION SELECT {dst} FROM f))
SELECT f.{src}, f.{dst}, Count, a.id AS source_id, b.id AS target_id
FROM f JOIN n a ON f.{src} = a.x JOIN n b ON f.{dst} = b.x
"""


REGION_FLOWS_SQL = _flows_sql("EmployeeRegion", "CompanyRegion", "")

COUNTRY_FLOWS_SQL = _flows_sql("EmployeeResidence", "CompanyLocation",
                               "WHERE EmployeeResidence IS NOT NULL AND CompanyLocation IS NOT NULL")

RESIDENCE_VS_LOCATION_SQL = """
WITH r AS (SELECT EmployeeResidence AS Location, count(*) AS Count FROM ds_salaries_view
           WHERE EmployeeResidence IS NOT NULL GROUP BY 1),
c AS (SELECT CompanyLocation AS Location, count(*) AS Count FROM ds_salaries_view
      WHERE CompanyLocation IS NOT NULL GROUP BY 1 ORDER BY Count DESC, Location LIMIT 10),
top AS (SELECT Location FROM r ORDER BY Count DESC, Location LIMIT 15)
SELECT Location, Count, 'Employee Residence' AS Type FROM r WHERE Location IN (SELECT Location FROM top)
UNION ALL
SELECT Location, Count, 'Company Location' FROM c WHERE Location IN (SELECT Location FROM top)
"""

AVG_SALARY_BY_COMPANY_COUNTRY_SQL = """
SELECT CompanyLocation, avg(SalaryInUSD) AS AvgSalary, max(k.alpha_3) AS CountryCode
FROM ds_salaries_view v JOIN country_codes k ON upper(v.CompanyLocation) = k.alpha_2
WHERE SalaryInUSD IS NOT NULL GROUP BY CompanyLocation
"""

AVG_SALARY_BY_RESIDENCE_SQL = """
SELECT EmployeeResidence, avg(SalaryInUSD) AS AvgSalary FROM ds_salaries_view
WHERE SalaryInUSD IS NOT NULL AND EmployeeResidence IS NOT NULL
GROUP BY EmployeeResidence ORDER BY AvgSalary DESC, EmployeeResidence LIMIT 15
"""

TOP_EXPERIENCE_BY_COUNTRY_SQL = """
WITH c AS (SELECT k.alpha_3 AS CountryCode, ExperienceLevelName, count(*) AS JobCount
           FROM ds_salaries_view v JOIN country_codes k ON upper(v.CompanyLocation) = k.alpha_2
           GROUP BY 1, 2)
SELECT CountryCode, ExperienceLevelName, JobCount FROM (
  SELECT *, row_number() OVER (PARTITION BY CountryCode ORDER BY JobCount DESC, ExperienceLevelName) AS rn FROM c)
WHERE rn = 1
"""

EXPERIENCE_COUNTS_BY_COUNTRY_SQL = f"""
SELECT ExperienceLevelName, k.alpha_3 AS CountryCode, count(*) AS JobCount
FROM ds_salaries_view v JOIN country_codes k ON upper(v.CompanyLocation) = k.alpha_2
WHERE ExperienceLevelName IN ({_KNOWN_LEVELS_SQL}) GROUP BY 1, 2
"""

CROSS_BORDER_SHARE_BY_REGION_SQL = """
SELECT EmployeeRegion, count(*) AS Records,
       CAST(sum(CASE WHEN EmployeeResidence <> CompanyLocation THEN 1 ELSE 0 END) AS BIGINT) AS CrossBorder,
       CAST(sum(CASE WHEN EmployeeResidence <> CompanyLocation THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS Share
FROM ds_salaries_view WHERE EmployeeResidence IS NOT NULL AND CompanyLocation IS NOT NULL
GROUP BY EmployeeRegion
"""
