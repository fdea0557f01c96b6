"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salarium.sources.tables import shared_dir

#: Setting by which Spark deletes a query's shuffle files as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation,
    and every later reader sees the same rows.  Parquet keeps the files small
    and lets each reader take only its columns.  The shuffle files behind
    the table go once it is written, so they don't add up over many steps.
    """
    spark = frame.sparkSession
    path = shared_dir(spark, f"{label}-{uuid.uuid4().hex}")
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
