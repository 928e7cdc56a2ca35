"""Queries for discovering, verifying and storing contacts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.times import timestamp_literal
from leadmill.operators import discovery, registry
from leadmill.operators.discovery import PERSON_COLUMNS, QUEUE_ORDER, REQUEST_KEY
from leadmill.operators.numbering import number_rows
from leadmill.plans import contact_jobs, steps
from leadmill.queries.trial import TRIAL_RUN_TIME, trial
from leadmill.schemas import COMPANIES, CONTACTS, FINDER_RESPONSES, VERIFICATIONS
from leadmill.sources.inputs import Inputs


def _get_search_outcomes(inputs: Inputs) -> DataFrame:
    return steps.search_outcomes(inputs.read(COMPANIES), inputs)


def pending_contact_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualified companies awaiting a contact search, numbered oldest first."""
    queue = discovery.pending_contact_queue(Inputs(spark, data_dir).read(COMPANIES))
    return number_rows(queue, QUEUE_ORDER, "queue_pos")


def contact_request_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decision-maker request for each company in the contact queue."""
    queue = contact_jobs.request_contacts(*trial(spark, data_dir))
    return queue.select("company_id", "queue_pos", *REQUEST_KEY, "categories")


def split_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full name in each finder response into first and last name."""
    responses = Inputs(spark, data_dir).read(FINDER_RESPONSES)
    names = responses.select("response_id", "person_full_name").distinct()
    return discovery.split_person_names(names, "person_full_name")


def contact_candidate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finder responses that contain a valid email address."""
    candidates = discovery.candidates(Inputs(spark, data_dir).read(FINDER_RESPONSES))
    return candidates.drop("received_at").distinct()


def decision_maker_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one person per finder request, in priority order: CEO, operations, marketing."""
    candidates = discovery.candidates(Inputs(spark, data_dir).read(FINDER_RESPONSES))
    return discovery.select_decision_makers(candidates)


def contact_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each queued company's finder request with its response status and the person found."""
    inputs = Inputs(spark, data_dir)
    requests = steps.queued_requests(inputs.read(COMPANIES), inputs)
    finder_results = discovery.finder_answers(inputs.read(FINDER_RESPONSES))
    return discovery.join_answers(requests, finder_results).select(
        "company_id", *REQUEST_KEY, "answered", *PERSON_COLUMNS
    )


def normalize_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest normalized verifier status for each email address."""
    statuses = discovery.get_latest_verifications(
        Inputs(spark, data_dir).read(VERIFICATIONS),
        replies=F.count_distinct("response_id"),
    )
    return statuses.selectExpr(
        "* EXCEPT (replies)", "status = 'ok' AS is_ok", "replies"
    )


def verified_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision makers whose email address passed its latest verification."""
    verifications = Inputs(spark, data_dir).read(VERIFICATIONS)
    verified = discovery.verified(
        decision_maker_priority(spark, data_dir), verifications
    )
    return verified.select(*REQUEST_KEY, "category", *PERSON_COLUMNS)


def contact_discovery_outcomes(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return each queued company's contact search outcome, with a timestamp if it leaves the queue."""
    discovered_at = F.when(F.col("searched"), timestamp_literal(run_time)).alias(
        "contacts_discovered_at"
    )
    outcomes = _get_search_outcomes(Inputs(spark, data_dir))
    return outcomes.select(
        "company_id", "outcome", *PERSON_COLUMNS, "verifier_status", discovered_at
    )


def company_mark_discovered(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the registry with every completed contact search timestamped, even if it found no one."""
    inputs = Inputs(spark, data_dir)
    completed_searches = _get_search_outcomes(inputs).filter("searched")
    return registry.mark_discovered(
        inputs.read(COMPANIES), completed_searches, run_time
    )


def contact_discovery(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Save one verified decision maker per queued company and return the contacts table."""
    store, inputs = trial(spark, data_dir)
    contact_jobs.discover_contacts(store, inputs, run_time)
    return store.read(CONTACTS)


def contact_insert_new(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return every verified person at a queued company and whether they were inserted as a new contact."""
    insert_plan = contact_jobs.insert_all_verified(*trial(spark, data_dir), run_time)
    return insert_plan.select(
        "company_id", "response_id", "email", "insert_action", "contact_id"
    )


def contact_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each contact's status from newer verifier results so that invalid emails are not exported."""
    refreshed = contact_jobs.refresh_contact_statuses(*trial(spark, data_dir))
    return refreshed.select(
        "id", "old_status", "email_status", "verified_at", "refreshed"
    )
