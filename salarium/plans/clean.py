"""The cleaning view every analysis reads.

Trims codes, titles and countries (U+0020 only, case kept), decodes the
experience level and contract type, and buckets both countries into
regions.  It is a single projection, so Catalyst inlines it into each
analysis and prunes the raw columns an analysis does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions.cleaning import decode, region_of, trim_spaces
from salarium.sources.tables import create_view, list_columns, read_csv, save_table
from salarium.vocab import CLEAN_COLUMNS, EMPLOYMENT_NAMES, LEVEL_NAMES, RAW_COLUMNS, RAW_TYPES, UNKNOWN

RAW_TABLE = "ds_salaries"
VIEW_NAME = "ds_salaries_view"
CLEAN_TABLE = "ds_salaries_clean"


def clean_salaries(raw: DataFrame) -> DataFrame:
    """Raw survey rows to the 15 view columns, one row per input row."""
    level = trim_spaces("experience_level")
    contract = trim_spaces("employment_type")
    residence = trim_spaces("employee_residence")
    location = trim_spaces("company_location")
    return raw.select(
        F.col("work_year").alias("WorkYear"),
        level.alias("ExperienceLevel"),
        decode(level, LEVEL_NAMES, UNKNOWN).alias("ExperienceLevelName"),
        contract.alias("EmploymentType"),
        decode(contract, EMPLOYMENT_NAMES, UNKNOWN).alias("EmploymentTypeName"),
        trim_spaces("job_title").alias("JobTitle"),
        F.col("salary").alias("Salary"),
        F.col("salary_currency").alias("SalaryCurrency"),
        F.col("salary_in_usd").alias("SalaryInUSD"),
        residence.alias("EmployeeResidence"),
        F.col("remote_ratio").alias("RemoteRatio"),
        location.alias("CompanyLocation"),
        trim_spaces("company_size").alias("CompanySize"),
        region_of(residence).alias("EmployeeRegion"),
        region_of(location).alias("CompanyRegion"),
    )


def clean_view_sql(source: str) -> str:
    """The cleaning view as SQL over a raw table, for catalog views."""
    def case(col: str, mapping: dict) -> str:
        whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
        return f"CASE TRIM({col}) {whens} ELSE '{UNKNOWN}' END"

    def region(col: str) -> str:
        from salarium.vocab import OTHER_REGION, REGIONS
        whens = " ".join(
            "WHEN TRIM({c}) IN ({codes}) THEN '{name}'".format(
                c=col, codes=", ".join(f"'{x}'" for x in codes), name=name)
            for name, codes in REGIONS.items())
        return f"CASE {whens} ELSE '{OTHER_REGION}' END"

    return f"""SELECT
  work_year AS WorkYear,
  TRIM(experience_level) AS ExperienceLevel,
  {case('experience_level', LEVEL_NAMES)} AS ExperienceLevelName,
  TRIM(employment_type) AS EmploymentType,
  {case('employment_type', EMPLOYMENT_NAMES)} AS EmploymentTypeName,
  TRIM(job_title) AS JobTitle,
  salary AS Salary,
  salary_currency AS SalaryCurrency,
  salary_in_usd AS SalaryInUSD,
  TRIM(employee_residence) AS EmployeeResidence,
  remote_ratio AS RemoteRatio,
  TRIM(company_location) AS CompanyLocation,
  TRIM(company_size) AS CompanySize,
  {region('employee_residence')} AS EmployeeRegion,
  {region('company_location')} AS CompanyRegion
FROM {source}"""


def load_salary_table(records: DataFrame, name: str = RAW_TABLE) -> DataFrame:
    """Overwrite the managed raw table with the records, unchanged, and return it."""
    return save_table(records, name)


def load_headed_csv(spark: SparkSession, path: str, name: str = RAW_TABLE) -> DataFrame:
    """Overwrite the managed raw table with the records of the headed CSV files at ``path``."""
    schema = ", ".join(f"{c} {RAW_TYPES[c]}" for c in RAW_COLUMNS)
    return save_table(read_csv(spark, path, schema), name)


def create_clean_view(spark: SparkSession, source: str = RAW_TABLE, name: str = VIEW_NAME) -> DataFrame:
    """``CREATE OR REPLACE VIEW`` of the cleaning view over a catalog table."""
    view = create_view(spark, name, clean_view_sql(source), persistent=True)
    return view.select(*CLEAN_COLUMNS)


def materialize_clean(records: DataFrame, name: str = CLEAN_TABLE) -> DataFrame:
    """Write the cleaned records once as a table, replacing earlier content."""
    return save_table(clean_salaries(records), name)


def view_columns(clean: DataFrame) -> DataFrame:
    """One ``col_name`` row per column of the cleaning view, as the catalog lists them (no scan)."""
    clean.createOrReplaceTempView("ds_salaries_view_columns")
    return list_columns(clean.sparkSession, "ds_salaries_view_columns")


def with_clean_view(sql: str, source: str = "salary_records") -> str:
    """Make reference SQL self-contained: define ``ds_salaries_view`` over ``source`` first."""
    return f"WITH {VIEW_NAME} AS ({clean_view_sql(source)})\nSELECT * FROM ({sql}) AS q"
