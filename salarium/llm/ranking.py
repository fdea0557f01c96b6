"""Gapless numbering within groups that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0, without gaps, as column ``name``.

    Each group is dealt into as many chunks as the session has shuffle
    partitions, by a hash of the ``order`` columns.  Rows are numbered inside
    their chunk, and the sizes of the chunks before it are added, so a group
    with a third of all rows is still numbered by many tasks.  ``rows`` is
    read twice and must give the same rows each time (a written table does).
    Rows equal in all of ``order`` get different numbers; which of them gets
    which is free.
    """
    chunks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order)
    return (rows.withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, [group, "_chunk"])
            .withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_chunk", "_row", "_start"))
