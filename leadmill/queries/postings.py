"""Queries for the raw postings and the job history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import history, numbering, postings
from leadmill.plans import company_jobs, ingest, maintenance
from leadmill.queries.trial import TRIAL_RUN_TIME, create_temp_store, trial
from leadmill.reports import searches
from leadmill.schemas import JOBS, POSTINGS
from leadmill.sources.inputs import Inputs
from leadmill.sources.landed import read_search_partitions


def postings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search results landed as Parquet and return the complete rows."""
    raw_postings = read_search_partitions(
        spark, Inputs(spark, data_dir).path(POSTINGS), "parquet"
    )
    return raw_postings.filter("problem IS NULL").select(*POSTINGS.columns)


def postings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each scrape's search results into a single sequence, in search order."""
    positions = (
        Inputs(spark, data_dir).read(POSTINGS).select(*postings.POSITION_COLUMNS)
    )
    return postings.add_search_order(positions).select(
        "seq", *postings.SEARCH_KEY, "result_pos", "run_pos"
    )


def posting_search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for the target roles, job boards and country that were under a day old."""
    return postings.filter_searches(Inputs(spark, data_dir).read(POSTINGS))


def search_result_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 results of each search in each scrape."""
    capped = postings.cap_results(Inputs(spark, data_dir).read(POSTINGS))
    return capped.select(
        "seq", *postings.SEARCH_KEY, "result_rank", "company", "job_url"
    )


def normalize_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's cleaned employer name and match key."""
    normalized = postings.normalize_company_names(
        Inputs(spark, data_dir).read(POSTINGS)
    )
    return normalized.select("seq", "name", "name_key", "usable")


def company_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that have a usable employer name."""
    named_postings = postings.filter_named_postings(
        Inputs(spark, data_dir).read(POSTINGS)
    )
    return named_postings.select("seq", "name", "name_key", *history.HISTORY_COLUMNS)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's job history columns, with blank strings converted to null."""
    adverts = (
        Inputs(spark, data_dir).read(POSTINGS).select("seq", *history.HISTORY_COLUMNS)
    )
    return postings.blank_to_null(adverts, list(history.HISTORY_COLUMNS))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job history id that each posting would get if all were appended in arrival order."""
    inputs = Inputs(spark, data_dir)
    last_id = numbering.get_max_id(inputs.read(JOBS))
    return numbering.assign_ids(inputs.read(POSTINGS).select("seq"), ["seq"], last_id)


def posting_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per search and scrape, and quarantine postings with no usable employer."""
    raw_postings = Inputs(spark, data_dir).read(POSTINGS)
    ingest.quarantine_nameless(create_temp_store(spark), raw_postings)
    return searches.posting_quality(raw_postings)


def fresh_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newly scraped adverts that are not yet in the job history."""
    inputs = Inputs(spark, data_dir)
    return history.find_new_adverts(inputs.read(POSTINGS), inputs.read(JOBS))


def job_history_append(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Append one posting per employer to the job history and return the full history."""
    store, inputs = trial(spark, data_dir)
    company_jobs.append_job_history(store, inputs, run_time)
    return store.read(JOBS)


def job_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job history deduplicated across runs to one row per advert."""
    store, _ = trial(spark, data_dir)
    maintenance.compact_job_history(store)
    return store.read(maintenance.ADVERT_HISTORY)
