"""Where roles lead: the likeliest careers between them, and the pay to expect on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.cleaning import trim_spaces
from salarium.operators.basic import drop_blank, drop_nulls, drop_self_flows
from salarium.operators.paths import expected_values, likeliest_paths, transition_shares


def role_name(column: str) -> Column:
    """Titles that differ only in case and outer spaces are one role."""
    return F.lower(trim_spaces(column))


def role_moves(transitions: DataFrame) -> DataFrame:
    """``Source``, ``Target`` and ``share``: how often a move from a role leads to each other role."""
    moves = transitions.where("transition_count >= 1").select(
        role_name("source_role").alias("Source"), role_name("target_role").alias("Target"), "transition_count")
    moves = drop_self_flows(drop_blank(moves, ["Source", "Target"]), "Source", "Target")
    return transition_shares(moves, "Source", "Target", "transition_count")


def career_paths(transitions: DataFrame) -> DataFrame:
    """The likeliest chain of moves from each role to every other role that can be reached from it."""
    paths = likeliest_paths(role_moves(transitions), "Source", "Target", "share")
    return paths.select("Source", "Target", F.col("likelihood").alias("Likelihood"),
                        (F.size("path") - 1).alias("Moves"), F.col("path").alias("Path"))


def career_pay_outlook(transitions: DataFrame, records: DataFrame, moves: int = 5) -> DataFrame:
    """The mean salary to expect from each role after up to ``moves`` further moves, made as observed.

    NULL where a role that may be reached by then has no known pay.
    """
    shares = role_moves(transitions)
    roles = shares.select(F.col("Source").alias("Role")).union(shares.select("Target")).distinct()
    pay = (drop_nulls(records, ["job_title", "salary_in_usd"]).groupBy(role_name("job_title").alias("_title"))
           .agg(F.avg("salary_in_usd").alias("ExpectedSalary")))
    paid = roles.join(pay, F.col("Role") == F.col("_title"), "left").drop("_title")
    return (expected_values(paid, shares, "Role", "ExpectedSalary", "Source", "Target", "share", moves)
            .select("Role", F.col("moves").alias("Moves"), "ExpectedSalary"))


# Reference SQL (DuckDB dialect) over ``role_transitions`` and ``salary_records``.

_SHARES_SQL = """
m AS (SELECT lower(trim(source_role)) AS s, lower(trim(target_role)) AS t, sum(transition_count)::DOUBLE AS n
      FROM role_transitions WHERE transition_count >= 1 AND trim(source_role) <> '' AND trim(target_role) <> ''
        AND lower(trim(source_role)) <> lower(trim(target_role)) GROUP BY 1, 2),
shares AS (SELECT s, t, n / sum(n) OVER (PARTITION BY s) AS p FROM m)"""

CAREER_PAY_OUTLOOK_SQL = f"""
WITH RECURSIVE {_SHARES_SQL},
roles AS (SELECT s AS r FROM m UNION SELECT t FROM m),
pay AS (SELECT lower(trim(job_title)) AS r, avg(salary_in_usd) AS pay FROM salary_records WHERE salary_in_usd IS NOT NULL GROUP BY 1),
steps AS (SELECT s, t, p FROM shares UNION ALL SELECT r, r, 1.0 FROM roles WHERE r NOT IN (SELECT s FROM m)),
e AS (SELECT r, 0 AS k, pay FROM roles LEFT JOIN pay USING (r)
      UNION ALL
      SELECT s, k + 1, CASE WHEN count(pay) = count(*) THEN sum(p * pay) END FROM e JOIN steps ON t = r WHERE k < 5 GROUP BY s, k)
SELECT r AS Role, k AS Moves, pay AS ExpectedSalary FROM e
"""
