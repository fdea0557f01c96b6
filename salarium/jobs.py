"""Runnable jobs: one function of ``(spark, data_dir)`` per analysis.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``salary_records``, ``salary_csv_lines``, ``role_transitions``,
``country_codes``).  Each job reads what it needs, runs the analysis and
returns a lazy DataFrame; jobs that maintain tables (loads, streams, the
dashboard refresh) write them first and return a reader of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salarium.plans import clean as _clean_mod
from salarium.plans import benchmark, careers, experience, geography, ingest, modelling, pay_model, quality, refresh, remote, salary, workforce
from salarium.sources.tables import read_table
from salarium.streaming import feed as _stream


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey records."""
    return read_table(spark, data_dir, "salary_records")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned records (the view, inlined into each analysis)."""
    return _clean_mod.clean_salaries(raw_records(spark, data_dir))


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alpha-2 to alpha-3 lookup."""
    return read_table(spark, data_dir, "country_codes")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw upload feed."""
    return read_table(spark, data_dir, "salary_csv_lines")


FEED_FILES = "salary_csv_lines.parquet"


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.top_job_titles`."""
    return workforce.top_job_titles(cleaned(spark, data_dir))

def company_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.company_size_distribution`."""
    return workforce.company_size_distribution(cleaned(spark, data_dir))

def top_titles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.top_titles_by_experience`."""
    return workforce.top_titles_by_experience(cleaned(spark, data_dir))

def top_residences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.top_residences`."""
    return workforce.top_residences(cleaned(spark, data_dir))

def records_by_year_and_company_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.records_by_year_and_company_region`."""
    return workforce.records_by_year_and_company_region(cleaned(spark, data_dir))

def employee_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.employee_region_counts`."""
    return workforce.employee_region_counts(cleaned(spark, data_dir))

def title_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.title_codes`."""
    return workforce.title_codes(cleaned(spark, data_dir))

def distinct_company_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.distinct_company_countries`."""
    return workforce.distinct_company_countries(cleaned(spark, data_dir))

def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.preview_records`."""
    return workforce.preview_records(cleaned(spark, data_dir))

def title_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.title_hierarchy`."""
    return workforce.title_hierarchy(cleaned(spark, data_dir))

def avg_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.avg_salary_by_experience`."""
    return salary.avg_salary_by_experience(cleaned(spark, data_dir))

def avg_salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.avg_salary_by_title`."""
    return salary.avg_salary_by_title(cleaned(spark, data_dir))

def avg_salary_by_experience_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.avg_salary_by_experience_and_year`."""
    return salary.avg_salary_by_experience_and_year(cleaned(spark, data_dir))

def salary_box_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_box_by_experience`."""
    return salary.salary_box_by_experience(cleaned(spark, data_dir))

def salary_box_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_box_by_title`."""
    return salary.salary_box_by_title(cleaned(spark, data_dir))

def salary_density_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_density_by_experience`."""
    return salary.salary_density_by_experience(cleaned(spark, data_dir))

def top_max_salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.top_max_salary_by_title`."""
    return salary.top_max_salary_by_title(cleaned(spark, data_dir))

def top_individual_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.top_individual_salaries`."""
    return salary.top_individual_salaries(cleaned(spark, data_dir))

def salary_band_counts_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_band_counts_by_experience`."""
    return salary.salary_band_counts_by_experience(cleaned(spark, data_dir))

def approx_salary_quantiles_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.approx_salary_quantiles_by_experience`."""
    return salary.approx_salary_quantiles_by_experience(cleaned(spark, data_dir))

def title_experience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.experience.title_experience_counts`."""
    return experience.title_experience_counts(cleaned(spark, data_dir))

def employment_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.experience.employment_by_experience`."""
    return experience.employment_by_experience(cleaned(spark, data_dir))

def employment_by_experience_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.experience.employment_by_experience_dense`."""
    return experience.employment_by_experience_dense(cleaned(spark, data_dir))

def employment_experience_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.experience.employment_experience_matrix`."""
    return experience.employment_experience_matrix(cleaned(spark, data_dir))

def experience_share_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.experience.experience_share_by_size`."""
    return experience.experience_share_by_size(cleaned(spark, data_dir))

def remote_type_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.remote_type_by_size`."""
    return remote.remote_type_by_size(cleaned(spark, data_dir))

def remote_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.remote_by_experience`."""
    return remote.remote_by_experience(cleaned(spark, data_dir))

def remote_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.remote_share_by_region`."""
    return remote.remote_share_by_region(cleaned(spark, data_dir))

def avg_salary_by_size_and_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.avg_salary_by_size_and_remote`."""
    return remote.avg_salary_by_size_and_remote(cleaned(spark, data_dir))

def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.region_flows`."""
    return geography.region_flows(cleaned(spark, data_dir))

def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.country_flows`."""
    return geography.country_flows(cleaned(spark, data_dir))

def residence_vs_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.residence_vs_location`."""
    return geography.residence_vs_location(cleaned(spark, data_dir))

def avg_salary_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.avg_salary_by_residence`."""
    return geography.avg_salary_by_residence(cleaned(spark, data_dir))

def cross_border_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.cross_border_share_by_region`."""
    return geography.cross_border_share_by_region(cleaned(spark, data_dir))

def approx_distinct_titles_by_company_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.approx_distinct_titles_by_company_country`."""
    return geography.approx_distinct_titles_by_company_country(cleaned(spark, data_dir))

def salary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.salary_correlations`."""
    return modelling.salary_correlations(cleaned(spark, data_dir))

def experience_salary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.experience_salary_correlations`."""
    return modelling.experience_salary_correlations(cleaned(spark, data_dir))

def attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.attribute_pairs`."""
    return modelling.attribute_pairs(cleaned(spark, data_dir))

def standardized_job_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.standardized_job_features`."""
    return modelling.standardized_job_features(cleaned(spark, data_dir))

def job_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.job_profile_clusters`."""
    return modelling.job_profile_clusters(cleaned(spark, data_dir))

def job_profile_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.job_profile_centroids`."""
    return modelling.job_profile_centroids(cleaned(spark, data_dir))

def salary_forecast_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.salary_forecast_by_experience`."""
    return modelling.salary_forecast_by_experience(cleaned(spark, data_dir))

def sample_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.sample_salary_records`."""
    return modelling.sample_salary_records(cleaned(spark, data_dir))

def records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.workforce.records_by_year`."""
    return workforce.records_by_year(raw_records(spark, data_dir))

def salary_box_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_box_by_year`."""
    return salary.salary_box_by_year(raw_records(spark, data_dir))

def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_histogram`."""
    return salary.salary_histogram(raw_records(spark, data_dir))

def salary_histogram_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_histogram_by_year`."""
    return salary.salary_histogram_by_year(raw_records(spark, data_dir))

def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_density`."""
    return salary.salary_density(raw_records(spark, data_dir))

def salary_remote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.salary_remote_trend`."""
    return remote.salary_remote_trend(raw_records(spark, data_dir))

def remote_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.remote_share_by_year`."""
    return remote.remote_share_by_year(raw_records(spark, data_dir))

def remote_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.remote_type_distribution`."""
    return remote.remote_type_distribution(raw_records(spark, data_dir))

def salary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.salary_forecast`."""
    return modelling.salary_forecast(raw_records(spark, data_dir))

def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.quality.raw_column_profile`."""
    return quality.raw_column_profile(raw_records(spark, data_dir))

def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.quality.exact_duplicate_records`."""
    return quality.exact_duplicate_records(raw_records(spark, data_dir))

def avg_salary_by_company_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.avg_salary_by_company_country`."""
    return geography.avg_salary_by_company_country(cleaned(spark, data_dir), country_codes(spark, data_dir))

def top_experience_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.top_experience_by_country`."""
    return geography.top_experience_by_country(cleaned(spark, data_dir), country_codes(spark, data_dir))

def experience_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.geography.experience_counts_by_country`."""
    return geography.experience_counts_by_country(cleaned(spark, data_dir), country_codes(spark, data_dir))

def salary_box_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.salary.salary_box_by_company_size`."""
    return salary.salary_box_by_company_size(cleaned(spark, data_dir))


def remote_share_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.remote.remote_share_by_experience`."""
    return remote.remote_share_by_experience(cleaned(spark, data_dir))


def unmapped_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.quality.unmapped_code_report`."""
    return quality.unmapped_code_report(raw_records(spark, data_dir), country_codes(spark, data_dir))


def transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.modelling.transition_graph`."""
    return modelling.transition_graph(read_table(spark, data_dir, "role_transitions"))


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the records as table ``ds_salaries`` and (re)create the persistent view over it."""
    _clean_mod.load_salary_table(raw_records(spark, data_dir))
    return _clean_mod.create_clean_view(spark)


def list_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the cleaning view."""
    return _clean_mod.view_columns(cleaned(spark, data_dir))


def salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every salary among its peers: their number, their median and its percentile."""
    return benchmark.salary_benchmark(cleaned(spark, data_dir))


def salary_growth_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly change in mean salary, split into pay and mix of jobs."""
    return benchmark.salary_growth_breakdown(cleaned(spark, data_dir))


def load_salary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite managed table ``ds_salaries`` with the raw records."""
    return _clean_mod.load_salary_table(raw_records(spark, data_dir))


def materialize_clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite table ``ds_salaries_clean`` with the cleaned records."""
    return _clean_mod.materialize_clean(raw_records(spark, data_dir))


def ingest_salary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the upload feed into table ``ds_salaries`` (invalid lines to the quarantine)."""
    return ingest.ingest_salary_csv(feed_lines(spark, data_dir))


def quarantine_salary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines with reasons, written to the quarantine table."""
    return ingest.quarantine_salary_csv(feed_lines(spark, data_dir))


def ingest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-delivery line counts and redelivery flags of the upload feed."""
    return ingest.ingest_load_report(feed_lines(spark, data_dir))


def stream_ingest_salary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload feed into table ``ds_salaries_stream`` and return the loaded records."""
    records, _ = _stream.stream_ingest(spark, data_dir, FEED_FILES)
    return records


def headcount_by_year_and_level_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload feed into per-(year, level) counts and return them."""
    return _stream.stream_headcount(spark, data_dir, FEED_FILES)


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every dashboard table from one snapshot; one row per analysis written."""
    return refresh.refresh_dashboards(spark, raw_records(spark, data_dir), country_codes(spark, data_dir),
                                      read_table(spark, data_dir, "role_transitions"))


def standardize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job for :func:`salarium.plans.quality.standardize_job_titles`."""
    return quality.standardize_job_titles(raw_records(spark, data_dir))


def role_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed moves between roles."""
    return read_table(spark, data_dir, "role_transitions")


def career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest chain of moves between any two roles."""
    return careers.career_paths(role_transitions(spark, data_dir))


def career_pay_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary to expect from each role after up to five further moves."""
    return careers.career_pay_outlook(role_transitions(spark, data_dir), raw_records(spark, data_dir))


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's salary, and the one that other records lead to expect for its profile."""
    return pay_model.predict_salary(cleaned(spark, data_dir))


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each attribute value changes pay, all else equal."""
    return pay_model.salary_drivers(cleaned(spark, data_dir))


def fill_missing_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records, with missing US-dollar salaries filled in from the local amount."""
    return quality.fill_missing_usd(raw_records(spark, data_dir))


def figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each work year's figures changed as uploads arrived."""
    return ingest.figure_revisions(feed_lines(spark, data_dir))
