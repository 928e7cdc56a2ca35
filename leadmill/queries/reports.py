"""Read-only queries: hiring, search and pipeline health reports, and approximate aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.queries.trial import TRIAL_RUN_TIME
from leadmill.reports import estimates, hiring, operations, searches, tuning
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    ENRICHMENT_RESPONSES,
    FINDER_RESPONSES,
    JOBS,
    POSTINGS,
    RUNS,
    VERIFICATIONS,
)
from leadmill.sources.inputs import Inputs


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company counts and median headcount by first-seen month, verdict and reason."""
    return tuning.rejection_breakdown(Inputs(spark, data_dir).read(COMPANIES))


def lead_funnel_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies per search that qualify, yield contacts and sync to the campaign."""
    return searches.lead_funnel(
        *map(Inputs(spark, data_dir).read, (COMPANIES, JOBS, CONTACTS))
    )


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure employer overlap between searches to identify redundant ones."""
    return searches.search_overlap(Inputs(spark, data_dir).read(POSTINGS))


def top_hiring_companies(
    spark: SparkSession, data_dir: str, as_of: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the top 100 qualified companies per role by advert count over the last 90 days."""
    inputs = Inputs(spark, data_dir)
    return hiring.top_hiring_companies(inputs.read(JOBS), inputs.read(COMPANIES), as_of)


def weekly_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly hiring demand per role."""
    return hiring.weekly_trend(Inputs(spark, data_dir).read(JOBS))


def hiring_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's continuous hiring periods, to identify those that resumed hiring."""
    return hiring.hiring_spells(Inputs(spark, data_dir).read(JOBS))


def company_lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lead profile per company, with its stage, hiring activity and contact counts."""
    return hiring.lead_profiles(
        *map(Inputs(spark, data_dir).read, (COMPANIES, JOBS, CONTACTS))
    )


def run_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's counters with the rows written during that run."""
    table_dfs = map(Inputs(spark, data_dir).read, (RUNS, COMPANIES, JOBS, CONTACTS))
    return operations.reconcile_run_counters(*table_dfs)


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the backlog size and age for the lookup, discovery and export queues."""
    inputs = Inputs(spark, data_dir)
    return operations.backlog_aging(
        inputs.read(COMPANIES), inputs.read(CONTACTS), as_of
    )


def service_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total, failed, repeated and useful response counts for the three paid services."""
    tables = ENRICHMENT_RESPONSES, FINDER_RESPONSES, VERIFICATIONS
    return operations.service_usage(*map(Inputs(spark, data_dir).read, tables))


def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employer count for each role, per day and overall."""
    return estimates.estimate_distinct_employers(Inputs(spark, data_dir).read(POSTINGS))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent employers in the search results, which are mostly agencies."""
    return estimates.estimate_frequent_employers(Inputs(spark, data_dir).read(POSTINGS))


def approx_headcount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advert-weighted headcount quantiles per role, for tuning the company size limit."""
    inputs = Inputs(spark, data_dir)
    return estimates.headcount_quantiles(inputs.read(JOBS), inputs.read(COMPANIES))
