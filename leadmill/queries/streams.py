"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.enrichment import VERDICT_COLUMNS
from leadmill.queries.trial import create_temp_store, trial
from leadmill.reports.hiring import add_row_counts
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    ENRICHMENT_RESPONSES,
    EXPORT_ACKS,
    FINDER_RESPONSES,
    JOBS,
    POSTINGS,
    VERIFICATIONS,
)
from leadmill.sources.inputs import Inputs
from leadmill.streaming import postings, replies
from leadmill.streaming.sink import run_stream


def lead_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each scrape day in the stream and return the company registry."""
    store, inputs = trial(spark, data_dir)
    run_stream(postings.daily_lead_runs(store, inputs, inputs.stream(POSTINGS)))
    state = store.snapshot()
    return add_row_counts(
        state.read(COMPANIES), "id", state.read(JOBS), state.read(CONTACTS)
    )


def stream_posting_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed postings to one current row per advert URL."""
    store = create_temp_store(spark)
    run_stream(postings.track_adverts(store, Inputs(spark, data_dir).stream(POSTINGS)))
    return store.read(postings.ADVERTS)


def stream_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per role over a 24-hour sliding window."""
    store = create_temp_store(spark)
    run_stream(postings.count_postings(store, Inputs(spark, data_dir).stream(POSTINGS)))
    return store.read(postings.POSTING_COUNTS)


def stream_hiring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each posting from an already qualified company."""
    store, inputs = trial(spark, data_dir)
    run_stream(postings.raise_hiring_alerts(store, inputs.stream(POSTINGS)))
    return store.read(postings.HIRING_ALERTS)


def stream_verdict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed lookup verdicts into the registry and return the previously pending companies."""
    store, inputs = trial(spark, data_dir)
    pending_ids = store.read(COMPANIES).filter("passed_lookup IS NULL").select("id")
    run_stream(
        replies.merge_verdicts(
            store, inputs.stream(ENRICHMENT_RESPONSES), inputs.blocklist
        )
    )
    companies = store.read(COMPANIES).join(pending_ids, "id", "left_semi")
    return companies.select("id", *VERDICT_COLUMNS, "last_looked_up_at")


def stream_contact_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join finder candidates to the verifier confirmations received up to one day later."""
    store = create_temp_store(spark)
    inputs = Inputs(spark, data_dir)
    finder_responses = inputs.stream(FINDER_RESPONSES)
    verifications = inputs.stream(VERIFICATIONS)
    run_stream(replies.confirm_candidates(store, finder_responses, verifications))
    return store.read(replies.CONFIRMED_CANDIDATES)


def stream_ack_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts marked as synced by streamed acknowledgements."""
    store, inputs = trial(spark, data_dir)
    run_stream(replies.sync_acknowledged(store, inputs.stream(EXPORT_ACKS)))
    contacts = store.read(CONTACTS).withColumnRenamed("id", "contact_id")
    synced = contacts.join(store.read(replies.STREAMED_RECEIPTS), "contact_id")
    return synced.select("contact_id", "external_lead_id", "run_id", "synced_at")
