"""Pipeline steps shared by the full run and the single-stage jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.functions.times import timestamp_literal
from leadmill.operators import acks, contacts, discovery, enrichment, export, registry
from leadmill.operators.history import new_job_rows
from leadmill.operators.matching import NEEDS_LOOKUP
from leadmill.operators.postings import filter_searches
from leadmill.operators.sieve import narrowed
from leadmill.parallel import run_concurrently
from leadmill.plans.audit import run_part_name
from leadmill.plans.ids import ID_WATERMARKS, last_issued
from leadmill.plans.replies import get_latest_finder_results, get_latest_verdicts
from leadmill.schemas import (
    COMPANIES,
    CONTACT_SEARCHES,
    CONTACTS,
    ENRICHMENT_REQUESTS,
    EXPORT_MANIFEST,
    EXPORT_PAYLOADS,
    FINDER_REQUESTS,
    JOBS,
    KNOWN_EMAILS,
    OPEN_LOOKUPS,
    VERIFIER_REQUESTS,
)
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Transaction


def filter_configured_searches(postings: DataFrame, settings: Settings) -> DataFrame:
    """Filter postings by the configured roles, sites, country and lookback window."""
    return filter_searches(
        postings,
        settings.roles,
        settings.sites,
        settings.country,
        settings.lookback_hours,
    )


def queued_lookups(
    resolved: DataFrame, inputs: Inputs, settings: Settings = Settings()
) -> DataFrame:
    """Return a run's enrichment queue joined with the available verdicts."""
    requests = resolved.filter(NEEDS_LOOKUP).selectExpr("name_key AS request_key")
    verdicts = get_latest_verdicts(inputs, settings, requests)
    return enrichment.join_verdicts(enrichment.enrichment_queue(resolved), verdicts)


def active_companies(
    companies: DataFrame,
    resolved: DataFrame,
    inputs: Inputs,
    run_time: datetime,
    settings: Settings = Settings(),
) -> DataFrame:
    """Materialize the companies that need a lookup or a contact search in this run.

    Companies that need a lookup have their ``queued_lookups`` row in the ``lookup`` struct, and its
    verdict applied. ``changed`` flags those that are new or have just received a verdict.
    """
    lookups = queued_lookups(resolved, inputs, settings).select(
        F.col("company_id").alias("id"),
        F.struct("*", timestamp_literal(run_time).alias("last_looked_up_at")).alias(
            "lookup"
        ),
        F.expr("status = 'new' OR lookup_status = 'judged' AS changed"),
    )
    pending_ids = resolved.filter("status = 'pending'").select("company_id")
    existing_candidates = narrowed(
        companies, pending_ids, "id", keeping=discovery.NEEDS_CONTACT_SEARCH
    )
    candidates = existing_candidates.unionByName(
        registry.new_companies(resolved, run_time)
    )
    active = candidates.join(lookups, "id", "left").filter(
        f"lookup IS NOT NULL OR {discovery.NEEDS_CONTACT_SEARCH}"
    )
    return materialize(registry.apply_verdict_column(active, "lookup"), "active")


def extract_lookups(active: DataFrame) -> DataFrame:
    return active.filter("lookup IS NOT NULL").select("lookup.*")


def queued_requests(
    companies: DataFrame, inputs: Inputs, settings: Settings = Settings()
) -> DataFrame:
    """Build the finder request for each company in the contact queue."""
    queue = discovery.pending_contact_queue(companies)
    return discovery.finder_requests(queue, inputs.blocklist, settings.categories)


def search_outcomes(
    companies: DataFrame,
    inputs: Inputs,
    settings: Settings = Settings(),
    finder_results: DataFrame | None = None,
) -> DataFrame:
    """Return the contact search outcome for each queued company.

    ``finder_results`` defaults to the output of ``get_latest_finder_results`` for the queued requests.
    """
    requests = queued_requests(companies, inputs, settings)
    if finder_results is None:
        finder_results = get_latest_finder_results(inputs, settings, requests)
    return discovery.discovery_outcomes(requests, finder_results)


def append_history(
    state: Transaction, part_name: str, resolved: DataFrame, run_time: datetime
) -> DataFrame:
    """Append a run's postings to the job history as a separate part, and return them with their ids.

    The last id is saved as a watermark so that later runs avoid a full scan of the history.
    """
    last_id = state.marks.get(ID_WATERMARKS[JOBS]) or last_issued(state, JOBS)
    new_jobs = new_job_rows(resolved, last_id, run_time)
    state.marks[ID_WATERMARKS[JOBS]] = (
        last_id + state.put(JOBS, part_name, new_jobs).count()
    )
    return new_jobs


def write_enrichment_requests(state: Transaction, lookups: DataFrame) -> None:
    """Publish the lookup requests. Failed lookups are not ``answered`` and should be retried.

    Unanswered requests are also upserted into ``OPEN_LOOKUPS``, which persists across runs, so that
    late responses can be matched to their companies.
    """
    requests = lookups.selectExpr("*", "lookup_status = 'judged' AS answered")
    run_concurrently(
        state.spark,
        lambda: state.replace(ENRICHMENT_REQUESTS, requests),
        lambda: state.upsert(OPEN_LOOKUPS, requests.filter("NOT answered")),
    )


def plan_discoveries(
    state: Transaction, outcomes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Materialize ``outcomes``, assigning an id to each verified person not in the ``stored`` contacts."""
    last_id = last_issued(state, CONTACTS)
    return contacts.plan_inserts(
        stored, outcomes, discovery.QUEUE_ORDER, "outcome = 'verified'", last_id
    )


def changed_companies(
    active: DataFrame, outcomes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the companies to write: those flagged ``changed`` and those with a completed contact search.

    Completed searches are timestamped in ``contacts_discovered_at``.
    """
    updated = registry.mark_discovered(active, outcomes.filter("searched"), run_time)
    return COMPANIES.conform(
        updated.filter("changed OR contacts_discovered_at IS NOT NULL")
    )


def log_searches(state: Transaction, outcomes: DataFrame, run_time: datetime) -> None:
    """Log the search outcomes and publish the finder and verifier requests.

    Only requests that are not ``answered`` need to be sent.
    """
    finder_requests = outcomes.filter("lookup_type IS NOT NULL").selectExpr(
        "*", "outcome <> 'awaiting_finder' AS answered"
    )
    verifier_requests = outcomes.filter("email IS NOT NULL").selectExpr(
        "email", "verifier_status IS NOT NULL AS answered"
    )
    run_concurrently(
        state.spark,
        lambda: state.append(
            CONTACT_SEARCHES,
            outcomes.withColumn("tried_at", timestamp_literal(run_time)),
        ),
        lambda: state.replace(FINDER_REQUESTS, finder_requests),
        lambda: state.replace(VERIFIER_REQUESTS, verifier_requests.distinct()),
    )


def mark_acknowledged_synced(
    state: Transaction, ack_entries: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert and return only the contacts that the reconciled ``ack_entries`` confirm as synced."""
    latest_acks = acks.get_latest_entries(ack_entries).withColumn(
        "synced_at", timestamp_literal(run_time)
    )
    candidate_contacts = narrowed(
        state.read(CONTACTS), ack_entries.select("contact_id"), "id"
    )
    return state.upsert(
        CONTACTS,
        contacts.mark_synced(candidate_contacts, latest_acks).filter("stamped"),
    )


def write_export(
    state: Transaction,
    leads: DataFrame,
    inputs: Inputs,
    run_id: int,
    settings: Settings,
) -> DataFrame:
    """Write one JSON line per batch of unsynced ``leads``, plus the manifest, and return the batched leads."""
    if settings.skip_known_emails:
        leads = export.exclude_known_emails(leads, inputs.read(KNOWN_EMAILS))
    batched = export.batch_leads(leads, settings.batch_size)
    part_name = run_part_name(run_id)
    run_concurrently(
        state.spark,
        lambda: state.put(
            EXPORT_PAYLOADS,
            part_name,
            export.lead_payloads(batched, settings.campaign_id),
        ),
        lambda: state.put(
            EXPORT_MANIFEST, part_name, batched.withColumn("run_id", F.lit(run_id))
        ),
    )
    return batched
