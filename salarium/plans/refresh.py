"""Rebuild every dashboard table from one snapshot of the records."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators.aggregates import count_by
from salarium.operators.sets import union_all
from salarium.operators.stats import moments, pair_counts
from salarium.plans import experience, geography, modelling, remote, salary, workforce
from salarium.plans.clean import CLEAN_TABLE, clean_salaries
from salarium.sources.tables import save_table, values_frame


def dashboard_analyses() -> dict[str, Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]]:
    """Analysis name to a function of (raw, clean, country codes, role transitions)."""
    return {
        "top_job_titles": lambda r, c, k, t: workforce.top_job_titles(c),
        "company_size_distribution": lambda r, c, k, t: workforce.company_size_distribution(c),
        "top_titles_by_experience": lambda r, c, k, t: workforce.top_titles_by_experience(c),
        "top_residences": lambda r, c, k, t: workforce.top_residences(c),
        "records_by_year": lambda r, c, k, t: workforce.records_by_year(r),
        "avg_salary_by_experience": lambda r, c, k, t: salary.avg_salary_by_experience(c),
        "avg_salary_by_title": lambda r, c, k, t: salary.avg_salary_by_title(c),
        "salary_box_by_experience": lambda r, c, k, t: salary.salary_box_by_experience(c),
        "salary_density_by_experience": lambda r, c, k, t: salary.salary_density_by_experience(c),
        "salary_box_by_year": lambda r, c, k, t: salary.salary_box_by_year(r),
        "salary_histogram": lambda r, c, k, t: salary.salary_histogram(r),
        "salary_density": lambda r, c, k, t: salary.salary_density(r),
        "top_max_salary_by_title": lambda r, c, k, t: salary.top_max_salary_by_title(c),
        "top_individual_salaries": lambda r, c, k, t: salary.top_individual_salaries(c),
        "title_experience_counts": lambda r, c, k, t: experience.title_experience_counts(c),
        "title_hierarchy": lambda r, c, k, t: workforce.title_hierarchy(c),
        "employment_by_experience": lambda r, c, k, t: experience.employment_by_experience(c),
        "employment_by_experience_dense": lambda r, c, k, t: experience.employment_by_experience_dense(c),
        "employment_experience_matrix": lambda r, c, k, t: experience.employment_experience_matrix(c),
        "experience_share_by_size": lambda r, c, k, t: experience.experience_share_by_size(c),
        "salary_remote_trend": lambda r, c, k, t: remote.salary_remote_trend(r),
        "remote_type_by_size": lambda r, c, k, t: remote.remote_type_by_size(c),
        "remote_share_by_year": lambda r, c, k, t: remote.remote_share_by_year(r),
        "remote_type_distribution": lambda r, c, k, t: remote.remote_type_distribution(r),
        "remote_by_experience": lambda r, c, k, t: remote.remote_by_experience(c),
        "region_flows": lambda r, c, k, t: geography.region_flows(c),
        "residence_vs_location": lambda r, c, k, t: geography.residence_vs_location(c),
        "avg_salary_by_company_country": lambda r, c, k, t: geography.avg_salary_by_company_country(c, k),
        "avg_salary_by_residence": lambda r, c, k, t: geography.avg_salary_by_residence(c),
        "top_experience_by_country": lambda r, c, k, t: geography.top_experience_by_country(c, k),
        "experience_counts_by_country": lambda r, c, k, t: geography.experience_counts_by_country(c, k),
        "salary_correlations": lambda r, c, k, t: modelling.salary_correlations(c),
        "attribute_pairs": lambda r, c, k, t: modelling.attribute_pairs(c),
        "job_profile_clusters": lambda r, c, k, t: modelling.job_profile_clusters(c),
        "transition_graph": lambda r, c, k, t: modelling.transition_graph(t),
        "salary_forecast": lambda r, c, k, t: modelling.salary_forecast(r),
    }


def shared_tables(clean: DataFrame) -> list[DataFrame]:
    """Persist the counts and means that several analyses, or several parts of one, start from.

    Spark reads a persisted table wherever an analysis computes the same, so
    the records are read once for it.  The tables' size follows the number of
    different values, not of records.
    """
    pairs = [["ExperienceLevelName", "JobTitle"], ["ExperienceLevelName", "EmploymentTypeName"], ["EmployeeRegion", "CompanyRegion"]]
    shared = [count_by(clean, keys).persist() for keys in [*pairs, ["EmployeeResidence"]]]
    shared.append(moments(modelling.job_features(clean), list(modelling.Z_NAMES)).persist())
    attributes = modelling.sample_salary_records(clean)
    shared.append(count_by(attributes, attributes.columns).persist())
    encoded = modelling.encode_attributes(attributes)  # reads the table before
    shared.append(pair_counts(encoded, modelling.PAIR_VARIABLES, weight="_rows").persist())
    return shared


def refresh_dashboards(spark: SparkSession, records: DataFrame, codes: DataFrame,
                       transitions: DataFrame, snapshot_table: str = "ds_salaries_snapshot",
                       prefix: str = "", parallel: int = 8) -> DataFrame:
    """Rebuild all dashboard tables from one snapshot and report their row counts.

    The raw records are written once as the snapshot table, so every
    analysis reads the same rows even if the source changes meanwhile; the
    cleaned view is derived from that snapshot.  What several analyses
    need (:func:`shared_tables`) is computed once.  Each analysis overwrites
    the table ``prefix + name``, so a rerun after a stop rewrites all.
    Up to ``parallel`` analyses run as concurrent Spark jobs, so small
    aggregations fill the cluster's task slots while large ones run.
    Returns one ``(analysis, row_count)`` row per analysis, counted from the
    written tables.
    """
    raw = save_table(records, snapshot_table)
    clean = clean_salaries(raw)
    codes = save_table(codes, snapshot_table + "_country_codes")
    transitions = save_table(transitions, snapshot_table + "_role_transitions")
    analyses = dashboard_analyses()
    shared = shared_tables(clean)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            tables = list(pool.map(lambda name: save_table(analyses[name](raw, clean, codes, transitions), prefix + name), analyses))
    finally:
        for table in shared:
            table.unpersist()
    written = union_all(*[table.select(F.lit(name).alias("analysis")) for name, table in zip(analyses, tables)])
    counts = {r["analysis"]: r["Count"] for r in count_by(written, ["analysis"]).collect()}
    report = values_frame(spark, ["analysis", "row_count"], [(name, counts.get(name, 0)) for name in analyses])
    return report.select("analysis", F.col("row_count").cast("long").alias("row_count"))


__all__ = ["CLEAN_TABLE", "dashboard_analyses", "refresh_dashboards"]
