"""Pay benchmarks: each salary among its peers, and what drives the yearly change of the mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salarium.operators.basic import drop_nulls

PEERS = ["WorkYear", "JobTitle", "ExperienceLevelName", "CompanyLocation"]
KIND = ["ExperienceLevelName", "CompanyLocation"]
ROWS_A_TASK = 500_000  # about 50 MB in memory
COPIES = 1000  # rows written at once for a salary that occurs often


def salary_benchmark(clean: DataFrame) -> DataFrame:
    """Every salary with the number, median and percentile of its peers.

    Peers share year, title, level and company country; NULL equals NULL.
    Ranks come from how often each salary occurs, so a crowded peer group
    costs its number of different salaries.  Each salary is then written as
    often as it occurs, in shares of at most ``COPIES`` rows that any task
    can take.

    Most salaries differ from their peers', so counting them before they are
    dealt out would only hold every record of an input split in memory.  The
    number of partitions follows the number of records, so what one task
    holds does not grow with the table.
    """
    tasks = 1 + clean.count() // ROWS_A_TASK
    rows = drop_nulls(clean, ["SalaryInUSD"]).select(*PEERS, "SalaryInUSD").repartition(tasks, *PEERS, "SalaryInUSD")
    values = rows.groupBy(*PEERS, "SalaryInUSD").agg(F.count(F.lit(1)).alias("_n")).repartition(tasks, *PEERS)
    group = Window.partitionBy(*PEERS)
    ordered = group.orderBy("SalaryInUSD")  # one order for both sums, so the peers are sorted once
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = values.withColumns({"PeerCount": F.sum("_n").over(everyone), "_upto": F.sum("_n").over(upto)})

    def salary_at(place: str):
        return F.min(F.when(F.col("_upto") >= F.expr(place), F.col("SalaryInUSD"))).over(group).cast("double")

    median = (salary_at("(PeerCount + 1) div 2") + salary_at("PeerCount div 2 + 1")) / 2
    shares = (ranked.withColumn("PeerMedian", median)
              .withColumn("_share", F.explode(F.expr(f"sequence(0, (_n - 1) div {COPIES})")))
              .repartition(*PEERS, "SalaryInUSD", "_share"))
    copies = F.expr(f"sequence(1, least({COPIES}, _n - _share * {COPIES}))")
    return (shares.withColumn("_copy", F.explode(copies))
            .select(*PEERS, "SalaryInUSD", "PeerCount", "PeerMedian", (F.col("_upto") * 100 / F.col("PeerCount")).alias("Percentile")))


def salary_growth_breakdown(clean: DataFrame) -> DataFrame:
    """The yearly change in mean salary, split into pay per kind of job and mix of kinds.

    A kind is a level in a company country.  One aggregation reads the
    records; the rest works on its sums per year and kind.
    """
    sums = (drop_nulls(clean, ["WorkYear", "SalaryInUSD"]).groupBy("WorkYear", *KIND)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("SalaryInUSD").alias("pay")))
    years = (sums.groupBy("WorkYear").agg(F.sum("n").alias("rows"), F.sum("pay").alias("paid"))
             .select("WorkYear", "rows", "paid", *[F.lag(c).over(Window.orderBy("WorkYear")).alias(name) for c, name in
                     (("WorkYear", "PreviousYear"), ("rows", "rows_before"), ("paid", "paid_before"))])
             .where("PreviousYear IS NOT NULL"))
    nothing = F.lit(0).cast("long")
    now = sums.select("WorkYear", *KIND, "n", "pay", nothing.alias("n_before"), nothing.alias("pay_before"))
    before = (sums.withColumnRenamed("WorkYear", "PreviousYear").join(years.select("WorkYear", "PreviousYear"), "PreviousYear")
              .select("WorkYear", *KIND, nothing, nothing, "n", "pay"))
    kinds = now.union(before).groupBy("WorkYear", *KIND).agg(*[F.sum(c).alias(c) for c in ("n", "pay", "n_before", "pay_before")])
    mean, mean_before = F.expr("try_divide(pay, n)"), F.expr("try_divide(pay_before, n_before)")
    shares = (kinds.join(years, "WorkYear")
              .withColumns({"mean": F.coalesce(mean, mean_before), "mean_before": F.coalesce(mean_before, mean),
                            "share": F.col("n") / F.col("rows"), "share_before": F.col("n_before") / F.col("rows_before")}))
    return (shares.groupBy("WorkYear", "PreviousYear")
            .agg(F.first(F.expr("paid / rows - paid_before / rows_before")).alias("SalaryChange"),
                 F.sum(F.expr("(mean - mean_before) * (share + share_before) / 2")).alias("PayEffect"),
                 F.sum(F.expr("(share - share_before) * (mean + mean_before) / 2")).alias("MixEffect")))


# Reference SQL (DuckDB dialect) over the cleaning view.

SALARY_BENCHMARK_SQL = """
SELECT WorkYear, JobTitle, ExperienceLevelName, CompanyLocation, SalaryInUSD,
       count(*) OVER peers AS PeerCount, median(SalaryInUSD) OVER peers AS PeerMedian,
       100.0 * count(*) OVER (PARTITION BY WorkYear, JobTitle, ExperienceLevelName, CompanyLocation
                              ORDER BY SalaryInUSD RANGE UNBOUNDED PRECEDING) / count(*) OVER peers AS Percentile
FROM ds_salaries_view WHERE SalaryInUSD IS NOT NULL
WINDOW peers AS (PARTITION BY WorkYear, JobTitle, ExperienceLevelName, CompanyLocation)
"""

SALARY_GROWTH_BREAKDOWN_SQL = """
WITH r AS (SELECT WorkYear AS y, concat_ws('|', ExperienceLevelName, coalesce('=' || CompanyLocation, 'none')) AS kind,
                  SalaryInUSD AS s FROM ds_salaries_view WHERE WorkYear IS NOT NULL AND SalaryInUSD IS NOT NULL),
years AS (SELECT y, n, m, lag(y) OVER o AS p, lag(n) OVER o AS pn, lag(m) OVER o AS pm
          FROM (SELECT y, count(*) AS n, avg(s) AS m FROM r GROUP BY y) WINDOW o AS (ORDER BY y)),
k AS (SELECT years.y, years.p, any_value(m - pm) AS change, kind,
             avg(s) FILTER (WHERE r.y = years.y) AS m1, avg(s) FILTER (WHERE r.y = years.p) AS m0,
             count(*) FILTER (WHERE r.y = years.y) / any_value(n) AS w1,
             count(*) FILTER (WHERE r.y = years.p) / any_value(pn) AS w0
      FROM years JOIN r ON r.y IN (years.y, years.p) WHERE years.p IS NOT NULL GROUP BY years.y, years.p, kind)
SELECT y AS WorkYear, p AS PreviousYear, any_value(change) AS SalaryChange,
       sum((coalesce(m1, m0) - coalesce(m0, m1)) * (w1 + w0) / 2) AS PayEffect,
       sum((w1 - w0) * (coalesce(m1, m0) + coalesce(m0, m1)) / 2) AS MixEffect
FROM k GROUP BY y, p
"""
