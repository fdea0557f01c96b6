"""Career paths against a search from each role, and the pay outlook against its reference SQL."""

import heapq
import math
import random
from collections import defaultdict

import pytest

from salarium import jobs
from salarium.operators.paths import likeliest_paths
from salarium.plans.careers import CAREER_PAY_OUTLOOK_SQL, career_paths
from tests.support import data_dir, run_sql, same_rows

SCHEMA = "source_role string, target_role string, transition_count long"


def best_likelihoods(rows):
    """Likelihood of the best path between all roles, found role by role."""
    moves = defaultdict(lambda: defaultdict(int))
    for source, target, count in rows:
        source, target = ((role or "").strip(" ").lower() for role in (source, target))
        if source and target and source != target and (count or 0) >= 1:
            moves[source][target] += count
    found = {}
    for start in list(moves):
        heap, seen = [(-1.0, start)], set()
        while heap:
            likelihood, role = heapq.heappop(heap)
            if role in seen:
                continue
            seen.add(role)
            if role != start:
                found[start, role] = -likelihood
            for target, count in moves.get(role, {}).items():
                heapq.heappush(heap, (likelihood * count / sum(moves[role].values()), target))
    return found, moves


def check(rows, result):
    found, moves = best_likelihoods(rows)
    assert len(result) == len(found)
    for row in result:
        assert math.isclose(row["Likelihood"], found[row["Source"], row["Target"]], rel_tol=1e-9)
        path = row["Path"]
        assert (path[0], path[-1], row["Moves"]) == (row["Source"], row["Target"], len(path) - 1)
        assert math.isclose(math.prod(moves[a][b] / sum(moves[a].values()) for a, b in zip(path, path[1:])), row["Likelihood"], rel_tol=1e-9)


def test_paths_on_small_graphs_with_circles_and_ties(spark):
    rng = random.Random(6)
    for size in (4, 9):
        roles = [*"ABCDEFGHI"[:size], " a", "b ", None, "", " "]
        rows = [(rng.choice(roles), rng.choice(roles), rng.choice([1, 1, 2, 3, 0, None, -4])) for _ in range(4 * size)]
        check(rows, career_paths(spark.createDataFrame(rows, SCHEMA)).collect())


def test_long_chain_and_no_moves(spark):
    rows = [(f"r{i:02}", f"r{i + 1:02}", 3) for i in range(21)] + [("r00", "r21", 1), ("r05", "r00", 1)]
    check(rows, career_paths(spark.createDataFrame(rows, SCHEMA)).collect())
    assert career_paths(spark.createDataFrame([("a", "a", 1), (None, "b", 1)], SCHEMA)).count() == 0


def test_a_longer_path_may_be_likelier(spark):
    edges = spark.createDataFrame([("a", "b", 0.9), ("b", "c", 0.9), ("a", "c", 0.1), ("c", "c", 1.0)], "x string, y string, share double")
    paths = {(r["x"], r["y"]): r["path"] for r in likeliest_paths(edges, "x", "y", "share").collect()}
    assert paths == {("a", "b"): ["a", "b"], ("b", "c"): ["b", "c"], ("a", "c"): ["a", "b", "c"]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_survey_tables(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/role_transitions.parquet").select("source_role", "target_role", "transition_count").collect()]
    check(rows, jobs.career_paths(spark, data_dir(folder)).collect())
    outlook = [tuple(r) for r in jobs.career_pay_outlook(spark, data_dir(folder)).collect()]
    same, difference = same_rows(outlook, run_sql(data_dir(folder), CAREER_PAY_OUTLOOK_SQL))
    assert same, difference
