"""Physical-plan checks: the analyses stay in the JVM, prune columns and push filters."""

import os

import pytest

from salarium import jobs
from salarium.plans.refresh import dashboard_analyses, shared_tables

PYTHON_NODES = ("ExistingRDD", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

ANALYSES = [
    "top_job_titles", "company_size_distribution", "avg_salary_by_experience", "salary_box_by_experience",
    "salary_density", "salary_density_by_experience", "salary_histogram_by_year", "experience_share_by_size",
    "remote_share_by_year", "region_flows", "avg_salary_by_company_country", "top_experience_by_country",
    "salary_correlations", "standardized_job_features", "salary_forecast", "raw_column_profile",
    "unmapped_code_report", "ingest_load_report", "title_hierarchy", "approx_salary_quantiles_by_experience",
    "title_codes", "transition_graph", "country_flows", "attribute_pairs",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_narrow_analysis_reads_only_its_columns(spark, data_root):
    plan = _plan(jobs.avg_salary_by_experience(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<experience_level:string,salary_in_usd:int>" in plan


def test_null_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.salary_histogram_by_year(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(work_year), IsNotNull(salary_in_usd)]" in plan


def test_top_k_does_not_sort_everything(spark, data_root):
    plan = _plan(jobs.top_max_salary_by_title(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_country_lookup_is_broadcast(spark, data_root):
    plan = _plan(jobs.avg_salary_by_company_country(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_duplicates_are_counted_after_records_are_dealt_out(spark, data_root):
    plan = _plan(jobs.exact_duplicate_records(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange"), plan


def test_salaries_meet_their_peers_in_one_sort_and_no_join(spark, data_root):
    plan = _plan(jobs.salary_benchmark(spark, os.path.join(data_root, "sf0.001")))
    assert "Join" not in plan and plan.count("Scan parquet") == plan.count("Sort [") == 1, plan


def test_figure_revisions_split_each_line_once(spark, data_root):
    plan = _plan(jobs.figure_revisions(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("regexp_extract_all") == 1, plan


def test_refreshed_analyses_share_their_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = jobs.cleaned(spark, folder)
    shared = shared_tables(clean)
    try:
        for name in ["title_experience_counts", "title_hierarchy", "top_titles_by_experience", "employment_by_experience",
                     "employment_by_experience_dense", "employment_experience_matrix", "top_residences", "region_flows", "attribute_pairs"]:
            leaves = dashboard_analyses()[name](None, clean, None, None)._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
            assert "InMemoryRelation" in leaves and "Relation [" not in leaves.replace("InMemoryRelation [", ""), (name, leaves)
    finally:
        for table in shared:
            table.unpersist()
