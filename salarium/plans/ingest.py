"""Batch loads: the upload feed to typed records, and the records to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salarium.plans.clean import RAW_TABLE
from salarium.sources.feed import LINE_KEY, load_report, parse_lines, rejected_lines, typed_records, unique_lines
from salarium.sources.tables import save_table, shared_dir
from salarium.vocab import RAW_COLUMNS

QUARANTINE_TABLE = "ds_salaries_quarantine"


def _parsed_once(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse the feed once, cutting lineage with a reliable checkpoint.

    Both outputs (records and quarantine) then read the checkpointed lines
    instead of re-running the shuffle and the regular expressions.
    """
    shared_dir(lines.sparkSession)
    return parse_lines(unique_lines(lines)).checkpoint(eager=True)


def ingest_salary_csv(lines: DataFrame, table: str = RAW_TABLE,
                      quarantine_table: str = QUARANTINE_TABLE) -> DataFrame:
    """Replace ``table`` with the valid feed lines and ``quarantine_table`` with the rest.

    Both writes overwrite, so a rerun after a stop gives the same tables.
    """
    parsed = _parsed_once(lines)
    save_table(rejected_lines(parsed), quarantine_table)
    return save_table(typed_records(parsed), table)


def quarantine_salary_csv(lines: DataFrame, quarantine_table: str = QUARANTINE_TABLE) -> DataFrame:
    """Replace ``quarantine_table`` with the feed lines that fail validation."""
    return save_table(rejected_lines(parse_lines(unique_lines(lines))), quarantine_table)


def ingest_load_report(lines: DataFrame) -> DataFrame:
    """Per delivery: data, valid and invalid line counts and a redelivery flag."""
    return load_report(lines)


def figure_revisions(lines: DataFrame) -> DataFrame:
    """How each work year's record count and mean salary looked at the end of every month since its first record arrived.

    A line arrives with its first delivery; months are those of UTC.
    ``Completeness`` is the part of the year's present records that had
    arrived.  Everything after the first aggregation works on one row per
    year and month, which stands for the months until the next one too.

    Invalid lines fall into the group without a year, which goes once it is
    counted.  A filter on single lines would split each line anew for every
    field that it checks.
    """
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp("received_at", F.current_timezone())))
    arrival = F.struct("received_at", "upload_id")
    first = lines.groupBy(*LINE_KEY).agg(F.min_by("line", arrival).alias("line"), F.min("received_at").alias("received_at"))
    fields = {"WorkYear": "work_year", "_pay": "salary_in_usd"}
    new = (parse_lines(first)
           .select(month.alias("Month"), *[F.when(F.col("valid"), F.try_element_at("fields", F.lit(RAW_COLUMNS.index(c) + 1)).cast("int")).alias(n)
                                           for n, c in fields.items()])
           .where("Month IS NOT NULL").groupBy("WorkYear", "Month")
           .agg(F.count("WorkYear").alias("_new"), F.count("_pay").alias("_paid"), F.sum(F.col("_pay").cast("long")).alias("_pay"))
           .where("_new > 0"))
    year = Window.partitionBy("WorkYear")
    upto = year.orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    months = F.sequence("Month", F.coalesce(F.add_months("_next", -1), "_last"), F.expr("INTERVAL 1 MONTH"))
    return (new.select("WorkYear", "Month", F.lead("Month").over(year.orderBy("Month")).alias("_next"), F.sum("_new").over(upto).alias("Records"),
                       (F.sum("_pay").over(upto) / F.nullif(F.sum("_paid").over(upto), F.lit(0))).alias("MeanSalary"),
                       (F.sum("_new").over(upto) / F.sum("_new").over(year)).alias("Completeness"))
            .crossJoin(F.broadcast(lines.agg(F.max(month).alias("_last"))))  # one row
            .select("WorkYear", F.explode(months).alias("Month"), "Records", "MeanSalary", "Completeness"))


# Reference SQL (DuckDB dialect) stating what the feed jobs return, over the
# raw feed table ``salary_csv_lines``.

_FIELD_RE = r'"(?:[^"]|"")*"|[^,"]*'

PARSED_FEED_SQL = r"""
WITH u AS (
  SELECT file_name, line_no, first(line ORDER BY received_at, upload_id) AS line
  FROM salary_csv_lines GROUP BY file_name, line_no),
l AS (
  SELECT file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM u),
d AS (SELECT * FROM l WHERE line_no <> 1 AND line <> ''),
f AS (
  SELECT *, CASE WHEN regexp_full_match(line, '(FIELD)(,(FIELD))*') THEN
              list_transform(regexp_extract_all(',' || line, ',(FIELD)', 1),
                             lambda x: nullif(CASE WHEN starts_with(x, '"')
                                              THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                              ELSE x END, '')) END AS fields
  FROM d),
c AS (
  SELECT *, coalesce(len(fields) = 11, false) AS count_ok,
         coalesce(len(fields) = 11
                  AND (fields[1] IS NULL OR (regexp_full_match(fields[1], '-?[0-9]+') AND try_cast(fields[1] AS INTEGER) IS NOT NULL))
                  AND (fields[5] IS NULL OR (regexp_full_match(fields[5], '-?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL))
                  AND (fields[7] IS NULL OR (regexp_full_match(fields[7], '-?[0-9]+') AND try_cast(fields[7] AS INTEGER) IS NOT NULL))
                  AND (fields[9] IS NULL OR (regexp_full_match(fields[9], '-?[0-9]+') AND try_cast(fields[9] AS INTEGER) IS NOT NULL)),
                  false) AS ints_ok
  FROM f)
SELECT file_name, line_no, line, fields,
       CASE WHEN NOT count_ok THEN 'field_count' WHEN NOT ints_ok THEN 'bad_integer' END AS reason
FROM c
""".replace("FIELD", _FIELD_RE)

INGEST_SALARY_CSV_SQL = f"""
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CAST(fields[1] AS INTEGER) AS work_year, fields[2] AS experience_level, fields[3] AS employment_type,
       fields[4] AS job_title, CAST(fields[5] AS BIGINT) AS salary, fields[6] AS salary_currency,
       CAST(fields[7] AS INTEGER) AS salary_in_usd, fields[8] AS employee_residence,
       CAST(fields[9] AS INTEGER) AS remote_ratio, fields[10] AS company_location, fields[11] AS company_size
FROM ({PARSED_FEED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_SALARY_CSV_SQL = f"""
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line, reason
FROM ({PARSED_FEED_SQL}) WHERE reason IS NOT NULL
"""

HEADCOUNT_BY_YEAR_AND_LEVEL_SQL = f"""
SELECT work_year AS WorkYear,
       CASE trim(experience_level) WHEN 'EN' THEN 'Entry-level/Junior' WHEN 'MI' THEN 'Mid-level/Intermediate'
         WHEN 'SE' THEN 'Senior-level/Expert' WHEN 'EX' THEN 'Executive-level/Director' ELSE 'Unknown' END
         AS ExperienceLevelName,
       count(*) AS Count
FROM ({INGEST_SALARY_CSV_SQL}) GROUP BY 1, 2
"""

INGEST_LOAD_REPORT_SQL = PARSED_FEED_SQL.replace(
    "first(line ORDER BY received_at, upload_id) AS line\n  FROM salary_csv_lines GROUP BY file_name, line_no",
    "upload_id, first(line) AS line\n  FROM salary_csv_lines GROUP BY upload_id, file_name, line_no"
).replace("SELECT file_name, line_no,\n         CASE WHEN ends_with",
          "SELECT upload_id, file_name, line_no,\n         CASE WHEN ends_with"
).replace("SELECT file_name, line_no, line, fields,", "SELECT upload_id, file_name, line_no, line, fields,")
INGEST_LOAD_REPORT_SQL = f"""
WITH p AS ({INGEST_LOAD_REPORT_SQL}),
up AS (SELECT upload_id, min(file_name) AS file_name, min(timezone('UTC', received_at)) AS received_at
       FROM salary_csv_lines GROUP BY upload_id),
n AS (SELECT upload_id, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
             count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines FROM p GROUP BY upload_id)
SELECT up.upload_id, up.file_name, up.received_at, coalesce(n.data_lines, 0) AS data_lines,
       coalesce(n.valid_lines, 0) AS valid_lines, coalesce(n.invalid_lines, 0) AS invalid_lines,
       EXISTS (SELECT 1 FROM up o WHERE o.file_name = up.file_name AND o.upload_id <> up.upload_id
               AND (o.received_at < up.received_at OR (o.received_at = up.received_at AND o.upload_id < up.upload_id)))
         AS redelivery
FROM up LEFT JOIN n ON up.upload_id = n.upload_id
"""

FIGURE_REVISIONS_SQL = f"""
WITH a AS (SELECT file_name, line_no, CAST(date_trunc('month', timezone('UTC', min(received_at))) AS DATE) AS m
           FROM salary_csv_lines GROUP BY ALL),
r AS (SELECT i.work_year AS y, a.m, i.salary_in_usd AS pay FROM ({INGEST_SALARY_CSV_SQL}) i
      JOIN a ON a.file_name = i.file_name AND a.line_no = i.line_no WHERE i.work_year IS NOT NULL),
g AS (SELECT y, CAST(unnest(generate_series(min(m), (SELECT max(m) FROM (
        SELECT CAST(date_trunc('month', timezone('UTC', max(received_at))) AS DATE) AS m FROM salary_csv_lines)), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM r GROUP BY y)
SELECT g.y AS WorkYear, month AS Month, count(*) AS Records, avg(pay) AS MeanSalary,
       count(*) / (SELECT count(*) FROM r t WHERE t.y = g.y) AS Completeness
FROM g JOIN r ON r.y = g.y AND r.m <= g.month GROUP BY g.y, month
"""
