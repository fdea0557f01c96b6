"""Load checks on the raw survey records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salarium.functions.cleaning import trim_spaces
from salarium.operators.stats import hazen_quantiles, melt, value_frequencies
from salarium.sources.tables import values_frame
from salarium.vocab import EMPLOYMENT_NAMES, LEVEL_NAMES, RAW_COLUMNS, REMOTE_RATIOS, SIZE_CODES


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values for every raw column.

    Each row is unpivoted into ``(column, value)`` cells so all columns share
    one aggregation: a distinct pass on ``(column, value)`` followed by a
    count per column, which no single task has to hold.
    """
    cols = [c for c in raw.columns]
    is_str = {c: isinstance(raw.schema[c].dataType, StringType) for c in cols}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                               F.lit(is_str[c]).alias("is_str")) for c in cols])
    long = raw.select(F.explode(cells).alias("_c")).select("_c.*")
    per_value = long.groupBy("column_name", "value", "is_str").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("is_str") & F.col("value").isNotNull() & (trim_spaces(F.col("value")) == F.lit(""))
    prof = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).cast("long").alias("blank_count"),
        F.count(F.col("value")).cast("long").alias("distinct_count"))
    # An empty table still reports every column.
    names = values_frame(raw.sparkSession, ["column_name"], [(c,) for c in cols])
    return (names.join(prof, "column_name", "left")
            .select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ["row_count", "null_count", "blank_count", "distinct_count"]]))


def exact_duplicate_records(raw: DataFrame) -> DataFrame:
    """Every record that occurs more than once (NULL equals NULL), with its copies.

    Most records differ, so counting them before they are dealt out by value
    would only hold every record of an input split in memory.  Up to 200
    partitions, Spark deals rows out without sorting them in memory.
    """
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    return (raw.repartition(min(200, 1 + raw.count() // 100_000), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unmapped_code_report(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per (column, raw value) whose code the view or the country lookup cannot decode.

    Each row is unpivoted into its six coded cells, pre-aggregated per
    distinct raw value, and only then checked, so the country lookup join
    sees distinct values rather than rows.
    """
    coded = ["experience_level", "employment_type", "company_size", "employee_residence",
             "company_location", "remote_ratio"]
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in coded])
    per_value = (melt(text, [], coded, "column_name", "raw_value")
                 .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count")))
    known = F.broadcast(codes.select(F.col("alpha_2").alias("_a2")).distinct())
    t = trim_spaces(F.col("raw_value"))
    checked = per_value.join(known, (F.col("column_name").isin("employee_residence", "company_location"))
                             & (t == F.col("_a2")), "left")
    mapped = (F.when(F.col("column_name") == "experience_level", t.isin(list(LEVEL_NAMES)))
              .when(F.col("column_name") == "employment_type", t.isin(list(EMPLOYMENT_NAMES)))
              .when(F.col("column_name") == "company_size", t.isin(SIZE_CODES))
              .when(F.col("column_name") == "remote_ratio", F.col("raw_value").isin([str(r) for r in REMOTE_RATIOS]))
              .otherwise(F.col("_a2").isNotNull()))
    return (checked.where(~F.coalesce(mapped, F.lit(False)))
            .select("column_name", "raw_value", F.col("row_count").cast("long")))


# Reference SQL (DuckDB dialect) stating what each check returns, over the
# raw table ``salary_records`` and the lookup ``country_codes``.


def standardize_job_titles(raw: DataFrame) -> DataFrame:
    """The standard spelling of every stored job title, and how many records have the title.

    Titles that differ only in case or white space belong together; their
    standard is the spelling, with single inner blanks and none outside, that
    most records have (ties: the first by code point).
    """
    tidy = F.btrim(F.regexp_replace("RawTitle", r"(?U)\s+", " "))
    titles = (raw.where("job_title IS NOT NULL").groupBy(F.col("job_title").alias("RawTitle"))
              .agg(F.count(F.lit(1)).alias("RecordCount"))
              .withColumn("_tidy", tidy).withColumn("_group", F.lower("_tidy")))
    standard = (titles.groupBy("_group", "_tidy").agg(F.sum("RecordCount").alias("_n"))
                .groupBy("_group").agg(F.min(F.struct(-F.col("_n"), "_tidy"))["_tidy"].alias("StandardTitle")))
    return titles.join(standard, "_group").select("RawTitle", "StandardTitle", "RecordCount")


def _profile_sql() -> str:
    parts = []
    for c in RAW_COLUMNS:
        blank = (f"count(*) FILTER (WHERE trim({c}) = '')" if c not in
                 ("work_year", "salary", "salary_in_usd", "remote_ratio") else "0")
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
                     f"CAST({blank} AS BIGINT) AS blank_count, count(DISTINCT {c}) AS distinct_count "
                     f"FROM salary_records")
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()

EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, count(*) AS copies FROM salary_records
GROUP BY ALL HAVING count(*) > 1
"""

UNMAPPED_CODE_REPORT_SQL = """
WITH cells AS (
  SELECT 'experience_level' AS column_name, experience_level AS raw_value,
         coalesce(trim(experience_level) IN ('EN', 'MI', 'SE', 'EX'), false) AS ok FROM salary_records
  UNION ALL SELECT 'employment_type', employment_type,
         coalesce(trim(employment_type) IN ('PT', 'FT', 'CT', 'FL'), false) FROM salary_records
  UNION ALL SELECT 'company_size', company_size, coalesce(trim(company_size) IN ('S', 'M', 'L'), false)
         FROM salary_records
  UNION ALL SELECT 'employee_residence', employee_residence,
         coalesce(trim(employee_residence) IN (SELECT alpha_2 FROM country_codes), false) FROM salary_records
  UNION ALL SELECT 'company_location', company_location,
         coalesce(trim(company_location) IN (SELECT alpha_2 FROM country_codes), false) FROM salary_records
  UNION ALL SELECT 'remote_ratio', CAST(remote_ratio AS VARCHAR), coalesce(remote_ratio IN (0, 50, 100), false)
         FROM salary_records)
SELECT column_name, raw_value, count(*) AS row_count FROM cells WHERE NOT ok GROUP BY column_name, raw_value
"""


def fill_missing_usd(records: DataFrame) -> DataFrame:
    """All records, with missing US-dollar salaries filled in from the local amount where possible; ``usd_filled`` marks them.

    The rate is the median of the year's records in the same currency, which
    a few wrong amounts don't move.  Currencies are compared without outer
    spaces and case.  Records without a rate keep their NULL.
    """
    records = records.withColumn("_currency", F.upper(trim_spaces("salary_currency")))
    paid = records.where("salary > 0 AND salary_in_usd > 0 AND _currency != ''").withColumn("_ratio", F.col("salary_in_usd") / F.col("salary"))
    keys = ["work_year", "_currency"]
    rates = (hazen_quantiles(value_frequencies(paid, keys, "_ratio"), keys, {"_rate": 0.5}, bucket_width=1e-5)
             .withColumnsRenamed({"work_year": "_year", "_currency": "_paid_in"}))
    missing = F.col("salary_in_usd").isNull() & (F.col("salary") > 0)
    priced = records.join(rates, missing & F.col("work_year").eqNullSafe(F.col("_year")) & (F.col("_currency") == F.col("_paid_in")), "left")
    usd = F.round(F.col("salary") * F.col("_rate"))
    filled = F.when(usd <= (1 << 31) - 1, usd).cast("int")
    return (priced.withColumn("usd_filled", F.coalesce(missing & filled.isNotNull(), F.lit(False)))
            .withColumn("salary_in_usd", F.coalesce("salary_in_usd", filled)).select(*RAW_COLUMNS, "usd_filled"))


FILL_MISSING_USD_SQL = """
WITH r AS (SELECT *, upper(trim(salary_currency)) AS c FROM salary_records),
rates AS (SELECT work_year AS y, c, median(salary_in_usd / salary) AS rate FROM r
          WHERE salary > 0 AND salary_in_usd > 0 AND c <> '' GROUP BY 1, 2),
f AS (SELECT r.*, CASE WHEN salary_in_usd IS NULL AND salary > 0 THEN try_cast(round(salary * rate) AS INTEGER) END AS usd
      FROM r LEFT JOIN rates ON r.work_year IS NOT DISTINCT FROM rates.y AND r.c = rates.c)
SELECT work_year, experience_level, employment_type, job_title, salary, salary_currency,
       coalesce(salary_in_usd, usd) AS salary_in_usd, employee_residence, remote_ratio, company_location, company_size,
       usd IS NOT NULL AS usd_filled
FROM f
"""
