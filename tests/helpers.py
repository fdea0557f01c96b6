"""Small hand-built inputs for unit tests."""

from __future__ import annotations

from salarium.vocab import RAW_COLUMNS

RAW_SCHEMA = ("work_year int, experience_level string, employment_type string, job_title string, "
              "salary bigint, salary_currency string, salary_in_usd int, employee_residence string, "
              "remote_ratio int, company_location string, company_size string")

# Made-up default record for hand-built test rows.
DEFAULTS = dict(work_year=2023, experience_level="SE", employment_type="FT", job_title="Data Engineer",
                salary=100000, salary_currency="USD", salary_in_usd=100000, employee_residence="US",
                remote_ratio=0, company_location="US", company_size="M")


def raw_rows(spark, *rows: dict):
    """A raw survey table; each row overrides the defaults."""
    data = [tuple({**DEFAULTS, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)
