"""Maintenance jobs for the state tables."""

from pyspark.sql import DataFrame

from leadmill.config import Settings
from leadmill.operators import identity
from leadmill.operators.history import compact_history
from leadmill.operators.registry import registry_changes
from leadmill.operators.sieve import BloomFilter, repeated
from leadmill.parallel import exceeds_broadcast_threshold
from leadmill.plans.deletion import apply_deletions, plan_pending_work_deletions
from leadmill.plans.ids import update_id_watermarks
from leadmill.schemas import (
    ADVERT_HISTORY,
    COMPANIES,
    CONTACTS,
    JOBS,
    OPEN_LOOKUPS,
    Table,
)
from leadmill.sources.store import Store

COMPANY_MERGES = Table("company_merges", {"company_id": "bigint", "kept_id": "bigint"})

REGISTRY_CHANGES = Table(
    "registry_changes",
    {
        "company_id": "bigint",
        "change_type": "string",
        "changed_columns": "array<string>",
        "before": f"struct<{COMPANIES.ddl}>",
        "after": f"struct<{COMPANIES.ddl}>",
    },
    outbound=True,
)


def merge_duplicate_companies(
    store: Store, settings: Settings = Settings()
) -> DataFrame:
    """Merge companies with matching keys into the earliest record, reassigning their jobs and contacts.

    A surviving company with no open lookup inherits one from a duplicate, so a paid response is not lost.
    Returns this merge's mapping from old to surviving ids, which is also appended to ``COMPANY_MERGES``.
    """
    with store.transaction() as state:
        update_id_watermarks(state)
        companies, contacts, lookups = map(
            state.read, (COMPANIES, CONTACTS, OPEN_LOOKUPS)
        )
        merge_map = state.append(
            COMPANY_MERGES,
            identity.build_merge_map(companies, settings.match_threshold),
        )
        duplicate_ids = merge_map.filter("company_id <> kept_id").selectExpr(
            "company_id AS id"
        )
        updated_tables = {
            COMPANIES: companies.join(duplicate_ids, "id", "left_anti"),
            JOBS: identity.reassign_jobs(state.read(JOBS), merge_map),
            CONTACTS: identity.reassign_contacts(contacts, merge_map),
            OPEN_LOOKUPS: identity.reassign_lookups(lookups, merge_map),
        }
        state.replace_all(
            {table: df for table, df in updated_tables.items() if state.has(table)}
        )
        dropped_contact_ids = contacts.select("id").join(
            state.read(CONTACTS), "id", "left_anti"
        )
        apply_deletions(
            state, plan_pending_work_deletions(duplicate_ids, dropped_contact_ids)
        )
    return merge_map


def compact_job_history(store: Store) -> None:
    """Rebuild ``ADVERT_HISTORY``. The job history is left unchanged as the audit trail of each run."""
    with store.transaction() as state:
        state.replace(ADVERT_HISTORY, compact_history(state.read(JOBS)))


def publish_registry_changes(store: Store, since_version: int) -> DataFrame:
    """Publish and return the registry's change feed since an earlier state version."""
    baseline = store.snapshot(since_version)
    part_name = f"since-{since_version}"
    with store.transaction() as state:
        before, after = baseline.read(COMPANIES), state.read(COMPANIES)
        if exceeds_broadcast_threshold(before):
            # Rows with null or duplicate ids don't join one-to-one, so include them even if never rewritten.
            ids = before.select("id")
            invalid_ids = repeated(ids).union(ids.filter("id IS NULL"))
            bloom_filter = BloomFilter(
                state.keys_written(COMPANIES, baseline).union(invalid_ids)
            )
            before, after = bloom_filter.passing(before, "id"), bloom_filter.passing(
                after, "id"
            )
        return state.put(REGISTRY_CHANGES, part_name, registry_changes(before, after))
