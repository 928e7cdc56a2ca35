"""Cascading deletes of companies and their dependent rows in the state tables.

All deletes run in one transaction, and only the partitions that contain affected rows are rewritten.
The audit trail of processed postings and exports is retained. The ids it references are never reused,
so a late-arriving response for a deleted row has no effect.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame

from leadmill import schemas
from leadmill.parallel import run_concurrently
from leadmill.plans.ids import update_id_watermarks
from leadmill.schemas import COMPANIES, CONTACT_SEARCHES, CONTACTS, Table
from leadmill.scratch import materialize, scratch_scope
from leadmill.sources.store import Store, Transaction

# (table, key expression, key values to delete)
Cascade = tuple[Table, str, DataFrame]

# Tables that reference company_id: a company's pending or staged work, and its history.
_PENDING_WORK_TABLES = (
    schemas.OPEN_LOOKUPS,
    schemas.ENRICHMENT_REQUESTS,
    schemas.FINDER_REQUESTS,
    schemas.STREAMED_VERDICTS,
    schemas.REGISTRY_SIGNATURES,
)
_HISTORY_TABLES = (
    schemas.JOBS,
    CONTACT_SEARCHES,
    schemas.HIRING_ALERTS,
    schemas.ADVERT_HISTORY,
)

_ONLY_WAITING_COMPANY = "CASE WHEN waiting_companies = 1 THEN first_company_id END"


def delete_companies(store: Store, selector: Column | str | DataFrame) -> list[str]:
    """Delete the companies selected by a condition or a DataFrame of ``id`` values, and their dependent rows.

    Rows that were already orphaned are kept. Returns the names of the tables that changed.
    """
    with scratch_scope(store.spark), store.transaction() as state:
        update_id_watermarks(state)
        registry = state.read(COMPANIES)
        is_dataframe = isinstance(selector, DataFrame)
        to_delete = (
            registry.join(selector, "id", "left_semi")
            if is_dataframe
            else registry.filter(selector)
        )
        company_ids = materialize(to_delete.selectExpr("id AS company_id"), "deleted")
        contact_ids = (
            state.read(CONTACTS)
            .join(company_ids, "company_id", "left_semi")
            .select("id")
        )
        contact_ids = materialize(contact_ids, "deleted")
        searches = state.read(CONTACT_SEARCHES).select("company_id", "email")
        deleted, retained = (
            searches.join(company_ids, "company_id", how)
            for how in ("left_semi", "left_anti")
        )
        return apply_deletions(
            state,
            [
                (COMPANIES, "id", company_ids),
                (CONTACTS, "id", contact_ids),
                *((table, "company_id", company_ids) for table in _HISTORY_TABLES),
                *plan_pending_work_deletions(company_ids, contact_ids),
                (
                    schemas.VERIFIER_REQUESTS,
                    "email",
                    deleted.select("email").subtract(retained.select("email")),
                ),
            ],
        )


def plan_pending_work_deletions(
    company_ids: DataFrame, contact_ids: DataFrame
) -> list[Cascade]:
    """Return the cascading deletes for the open lookups, requests and stream receipts of the given ids."""
    return [
        *((table, "company_id", company_ids) for table in _PENDING_WORK_TABLES),
        (schemas.OUTSTANDING_REQUESTS, _ONLY_WAITING_COMPANY, company_ids),
        (schemas.STREAMED_RECEIPTS, "contact_id", contact_ids),
    ]


def apply_deletions(state: Transaction, deletions: Iterable[Cascade]) -> list[str]:
    """Apply deletions to distinct tables concurrently and return the names of the tables that changed."""
    applicable = [deletion for deletion in deletions if state.has(deletion[0])]
    results = run_concurrently(
        state.spark, *(partial(state.delete, *deletion) for deletion in applicable)
    )
    return [table.name for (table, *_), changed in zip(applicable, results) if changed]
