"""Standalone jobs on the company registry and job history that run outside the full pipeline."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.functions.times import timestamp_literal
from leadmill.operators import enrichment, matching, registry
from leadmill.operators.domains import clean_domains
from leadmill.operators.history import HISTORY_COLUMNS
from leadmill.operators.outstanding import outstanding_requests
from leadmill.operators.postings import filter_named_postings
from leadmill.operators.relational import skew_join, first_per_group
from leadmill.operators.sieve import narrowed
from leadmill.parallel import run_concurrently
from leadmill.plans import steps
from leadmill.plans.ids import last_issued
from leadmill.plans.replies import get_latest_verdicts
from leadmill.plans.signatures import current_signatures
from leadmill.schemas import (
    COMPANIES,
    ENRICHMENT_REQUESTS,
    OPEN_LOOKUPS,
    OUTSTANDING_REQUESTS,
    POSTINGS,
    REGISTRY_SIGNATURES,
)
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store, Transaction


def _resolve(
    state: Transaction, inputs: Inputs, settings: Settings, *columns: str
) -> DataFrame:
    """Resolve postings to companies, using stored signatures if any. Only a full run creates that table."""
    postings = inputs.read(POSTINGS).select("seq", "company", *columns)
    threshold = settings.match_threshold
    signatures = (
        partial(current_signatures, state, threshold)
        if state.has(REGISTRY_SIGNATURES)
        else None
    )
    companies = state.read(COMPANIES)
    employers = matching.find_employers(
        postings, companies, threshold, signatures=signatures
    )
    return matching.resolve(employers, companies, last_issued(state, COMPANIES))


def resolve_companies(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> DataFrame:
    """Add the postings' unmatched employers to the registry and return the resolved postings."""
    with store.transaction() as state:
        resolved = _resolve(state, inputs, settings)
        state.append(COMPANIES, registry.new_companies(resolved, run_time))
    return resolved


def request_lookups(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> DataFrame:
    """Resolve the postings, then publish and return the company enrichment queue."""
    with store.transaction() as state:
        resolved = _resolve(state, inputs, settings)
        run_concurrently(
            store.spark,
            lambda: state.append(COMPANIES, registry.new_companies(resolved, run_time)),
            lambda: steps.write_enrichment_requests(
                state, steps.queued_lookups(resolved, inputs, settings)
            ),
        )
    return enrichment.enrichment_queue(resolved)


def _enrich(
    state: Transaction, inputs: Inputs, run_time: datetime, settings: Settings
) -> DataFrame:
    resolved = _resolve(state, inputs, settings)
    active = steps.active_companies(
        state.read(COMPANIES), resolved, inputs, run_time, settings
    )
    run_concurrently(
        state.spark,
        lambda: state.upsert(COMPANIES, active.filter("changed")),
        lambda: steps.write_enrichment_requests(state, steps.extract_lookups(active)),
    )
    return active


def enrich_companies(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> None:
    """Resolve the postings and merge the enrichment verdicts for their new and pending companies."""
    with store.transaction() as state:
        _enrich(state, inputs, run_time, settings)


def publish_outstanding_requests(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> DataFrame:
    """Enrich the postings' companies and publish the outstanding requests for each paid service.

    ``OUTSTANDING_REQUESTS`` has one partition per service name, which is overwritten on each call.
    """
    with store.transaction() as state:
        active = _enrich(state, inputs, run_time, settings)
        outcomes = materialize(
            steps.search_outcomes(active, inputs, settings), "outcomes"
        )
        partitions = outstanding_requests(
            steps.extract_lookups(active), outcomes
        ).items()
        run_concurrently(
            store.spark,
            *(partial(state.put, OUTSTANDING_REQUESTS, *item) for item in partitions),
        )
        return state.read(OUTSTANDING_REQUESTS)


def advance_registry(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> None:
    """Update the registry exactly as a full run would, without writing any other table.

    Intended for a copy of the registry that has no contacts: companies are marked as searched
    even though no contacts are saved for them.
    """
    with store.transaction() as state:
        companies = state.read(COMPANIES)
        resolved = _resolve(state, inputs, settings)
        if resolved.isEmpty():
            return
        active = steps.active_companies(companies, resolved, inputs, run_time, settings)
        outcomes = steps.search_outcomes(active, inputs, settings)
        state.upsert(COMPANIES, steps.changed_companies(active, outcomes, run_time))


def refresh_verdicts(
    store: Store, inputs: Inputs, settings: Settings = Settings()
) -> None:
    """Apply responses newer than each company's last lookup, overwriting any existing verdict.

    Regular runs never update an existing verdict. Use this job to fix what ``verdict_drift`` reports.
    """
    with store.transaction() as state:
        companies = state.read(COMPANIES)
        keys = companies.selectExpr(
            "id AS company_id", "normalized_key AS request_key", "last_looked_up_at"
        )
        newer_verdicts = (
            skew_join(
                keys, get_latest_verdicts(inputs, settings), ["request_key"], "inner"
            )
            .filter("last_looked_up_at IS NULL OR received_at > last_looked_up_at")
            .withColumnRenamed("received_at", "looked_up_at")
        )
        _merge_verdicts(state, materialize(newer_verdicts, "verdicts"))


def _merge_verdicts(state: Transaction, verdicts: DataFrame) -> None:
    ids_with_verdict = verdicts.filter("passed_lookup IS NOT NULL").selectExpr(
        "company_id AS id"
    )
    companies = narrowed(state.read(COMPANIES), ids_with_verdict, "id").join(
        ids_with_verdict, "id"
    )
    state.upsert(COMPANIES, registry.apply_verdicts(companies, verdicts))


def _apply_lookup_results(
    state: Transaction, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the verdicts in ``lookups``, requeue the rest, and return all lookups, materialized."""
    lookups = materialize(lookups, "lookups")
    unanswered = lookups.filter("lookup_status <> 'judged'").withColumn(
        "answered", F.lit(False)
    )
    run_concurrently(
        state.spark,
        lambda: _merge_verdicts(
            state, lookups.withColumn("looked_up_at", timestamp_literal(run_time))
        ),
        lambda: state.replace(ENRICHMENT_REQUESTS, unanswered),
    )
    return lookups


def retry_pending_lookups(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> DataFrame:
    """Apply late-arriving responses to all pending companies by stored key, and requeue the rest.

    A regular run only retries a pending company when it has a new posting; this job retries them all.
    Returns the ``lookup_status`` of each ``company_id`` that was pending.
    """
    with store.transaction() as state:
        pending = (
            state.read(COMPANIES)
            .filter("passed_lookup IS NULL")
            .selectExpr("id AS company_id", "name", "normalized_key AS request_key")
        )
        lookups = enrichment.join_verdicts(
            pending, get_latest_verdicts(inputs, settings, pending)
        )
        return _apply_lookup_results(state, lookups, run_time).select(
            "company_id", "lookup_status"
        )


def settle_late_replies(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> DataFrame:
    """Apply late-arriving responses to the companies they were requested for, under any name variant.

    A run sends requests under the posting's key, which may differ from the company's stored key. The
    requested key's verdict takes precedence over the stored key's. Only companies with neither are
    requeued. Returns the ``request_key`` and ``lookup_status`` of each ``company_id`` that had no verdict.
    """
    with store.transaction() as state:
        open_lookups = state.read(OPEN_LOOKUPS).toDF("id", "asked_name", "asked_key")
        pending = (
            state.read(COMPANIES)
            .filter("coalesce(lower(passed_lookup), '') NOT IN ('yes', 'no')")
            .join(open_lookups, "id", "left")
            .filter("passed_lookup IS NULL OR asked_key IS NOT NULL")
        )
        key_variants = pending.selectExpr(
            "id AS company_id",
            "coalesce(asked_name, name) AS name",
            "posexplode(array_compact(array(asked_key, normalized_key))) AS (choice, request_key)",
        )
        candidates = enrichment.join_verdicts(
            key_variants, get_latest_verdicts(inputs, settings, key_variants)
        )
        lookups = first_per_group(
            candidates, ["company_id"], [F.expr("lookup_status <> 'judged'"), "choice"]
        )
        return _apply_lookup_results(state, lookups, run_time).select(
            "company_id", "request_key", "lookup_status"
        )


def append_job_history(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> None:
    """Append one posting per employer to the job history and add new companies to the registry.

    ``run_time`` is the idempotency key: a second call with the same value is a no-op.
    """
    part_name = f"at-{run_time.astimezone(UTC):%Y%m%dT%H%M%S%f}"
    with store.transaction() as state:
        appended_parts = state.marks.setdefault("appended_history", [])
        if part_name in appended_parts:
            return
        resolved = _resolve(state, inputs, settings, *HISTORY_COLUMNS)
        run_concurrently(
            store.spark,
            lambda: steps.append_history(state, part_name, resolved, run_time),
            lambda: state.append(COMPANIES, registry.new_companies(resolved, run_time)),
        )
        appended_parts.append(part_name)


def upsert_posted_companies(
    store: Store, inputs: Inputs, run_time: datetime
) -> DataFrame:
    """Upsert each posting's company name and site by exact key; return the rows with ``upsert_action``."""
    incoming = clean_domains(
        filter_named_postings(inputs.read(POSTINGS)), "company_site", inputs.blocklist
    )
    with store.transaction() as state:
        last_id = last_issued(state, COMPANIES)
        merged = registry.upsert_companies(
            state.read(COMPANIES), incoming, run_time, last_id
        )
        state.upsert(COMPANIES, merged.filter("upsert_action <> 'untouched'"))
    return merged
