"""The upload-feed parser, the batch loads and the streaming loads."""

import datetime as dt
import os
import tempfile

import pytest

from salarium import jobs
from tests.support import data_dir

HEADER = ("work_year,experience_level,employment_type,job_title,salary,salary_currency,"
          "salary_in_usd,employee_residence,remote_ratio,company_location,company_size")
T0 = dt.datetime(2023, 5, 1, 8, 0, 0)

# Made-up upload lines exercising each parsing rule.
FILE_A = [
    HEADER + "\r",
    "2023,SE,FT,Data Engineer,100,USD,100,US,0,US,M\r",
    '2022, MI ,ft,"Lead Analyst, Growth",95,EUR,"105",de,50,DE,\r',
    '2023,EN,FT,"Say ""hi""",-7,USD,7,US,100,US,L',
    "",
    "2023,SE,FT,Data Engineer,120k,USD,100,US,0,US,M",
    '2023,SE,FT,Data Engineer,100,USD,"95,000",US,0,US,M',
    '2023,MI,FT,"Head of Da',
    "2023,SE,FT,Data Engineer,100,USD,100,US,0,US,M,extra",
    "2023,SE,FT",
    "2023,SE,FT,Data Engineer,١٠٠,USD,100,US,0,US,M",
    "2023,SE,FT,Data Engineer,100,USD,3000000000,US,0,US,M",
    ",,,,,,,,,,",
    "\r",
    "2023,SE,FT,Data Engineer,100,USD,100,US,0,US,M\r\r",
]


def feed_rows(file_name, upload_id, received_at, lines):
    return [(upload_id, file_name, received_at, i + 1, line) for i, line in enumerate(lines)]


def test_batch_and_stream_leave_each_other_alone(spark):
    folder = data_dir("sf0.001")
    batch = jobs.ingest_salary_csv(spark, folder).count()
    streamed = jobs.stream_ingest_salary_csv(spark, folder).count()
    assert spark.table("ds_salaries").count() == spark.table("ds_salaries_stream").count() == batch == streamed
    jobs.load_salary_table(spark, folder)
    assert jobs.stream_ingest_salary_csv(spark, folder).count() == streamed
    assert spark.table("ds_salaries").columns[0] == "work_year"
