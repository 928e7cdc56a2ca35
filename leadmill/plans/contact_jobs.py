"""Standalone jobs on the contacts table that run outside the full pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.operators import acks, contacts, discovery
from leadmill.operators.numbering import number_rows
from leadmill.operators.relational import skew_join
from leadmill.parallel import run_concurrently
from leadmill.plans import steps
from leadmill.plans.ids import last_issued
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    EXPORT_ACKS,
    EXPORT_MANIFEST,
    FINDER_REQUESTS,
    FINDER_RESPONSES,
    VERIFICATIONS,
)
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store


def request_contacts(
    store: Store, inputs: Inputs, settings: Settings = Settings()
) -> DataFrame:
    """Publish the finder requests that have a lookup type. Return the full queue with ``queue_pos``."""
    with store.transaction() as state:
        requests = steps.queued_requests(state.read(COMPANIES), inputs, settings)
        queue = number_rows(requests, discovery.QUEUE_ORDER, "queue_pos")
        eligible = queue.filter("lookup_type IS NOT NULL")
        answered = discovery.answered_requests(inputs.read(FINDER_RESPONSES))
        state.replace(FINDER_REQUESTS, discovery.join_answers(eligible, answered))
    return queue


def discover_contacts(
    store: Store, inputs: Inputs, run_time: datetime, settings: Settings = Settings()
) -> None:
    """Save each queued company's verified decision maker and timestamp the completed searches."""
    with store.transaction() as state:
        queued = (
            state.read(COMPANIES)
            .filter(discovery.NEEDS_CONTACT_SEARCH)
            .withColumn("changed", F.lit(False))
        )
        outcomes = steps.search_outcomes(queued, inputs, settings)
        outcomes = steps.plan_discoveries(state, outcomes, state.read(CONTACTS))
        run_concurrently(
            store.spark,
            lambda: state.append(
                CONTACTS, contacts.new_contact_rows(outcomes, run_time)
            ),
            lambda: state.upsert(
                COMPANIES, steps.changed_companies(queued, outcomes, run_time)
            ),
            lambda: steps.log_searches(state, outcomes, run_time),
        )


def insert_all_verified(store: Store, inputs: Inputs, run_time: datetime) -> DataFrame:
    """Insert every verified candidate for each queued company, not only its decision maker.

    Returns each candidate with the ``insert_action`` taken.
    """
    order_by = (*discovery.QUEUE_ORDER, "response_id")
    candidates = discovery.candidates(inputs.read(FINDER_RESPONSES)).distinct()
    verified = discovery.verified(candidates, inputs.read(VERIFICATIONS))
    with store.transaction() as state:
        requests = steps.queued_requests(state.read(COMPANIES), inputs)
        matched = materialize(
            skew_join(requests, verified, discovery.REQUEST_KEY, "inner"), "found"
        )
        flagged = contacts.flag_duplicates(matched, order_by)
        last_id = last_issued(state, CONTACTS)
        planned = contacts.plan_inserts(
            state.read(CONTACTS), flagged, order_by, "NOT repeated", last_id
        )
        state.append(CONTACTS, contacts.new_contact_rows(planned, run_time))
    return planned.selectExpr(
        "*",
        "CASE WHEN stored THEN 'exists' WHEN repeated THEN 'duplicate' ELSE 'inserted' END"
        " AS insert_action",
    )


def refresh_contact_statuses(store: Store, inputs: Inputs) -> DataFrame:
    """Upsert newer verification results. Return the contacts with ``old_status`` and ``refreshed``."""
    with store.transaction() as state:
        refreshed = contacts.refresh_statuses(
            state.read(CONTACTS), inputs.read(VERIFICATIONS)
        )
        state.upsert(CONTACTS, refreshed.filter("refreshed"))
    return refreshed


def apply_acks(
    store: Store, inputs: Inputs, run_time: datetime, sent_by: int | None = None
) -> DataFrame:
    """Mark contacts created by the campaign service as synced. Return all contacts with a ``stamped`` flag.

    If ``sent_by`` is set, only the exports and contacts present at that state version are considered.
    """
    with store.transaction() as state:
        manifest = state.read(EXPORT_MANIFEST)
        if sent_by is not None:
            snapshot = store.snapshot(sent_by)
            contact_ids = snapshot.read(CONTACTS).selectExpr("id AS contact_id")
            manifest = snapshot.read(EXPORT_MANIFEST).join(
                contact_ids, "contact_id", "left_semi"
            )
        entries = acks.reconcile_acks(manifest, inputs.read(EXPORT_ACKS))
        synced = steps.mark_acknowledged_synced(
            state, acks.filter_unsynced_entries(entries, state.read(CONTACTS)), run_time
        )
        flags = synced.selectExpr("id", "true AS stamped")
        return state.read(CONTACTS).join(flags, "id", "left").fillna({"stamped": False})
