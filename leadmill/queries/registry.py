"""Queries that read, update or validate the company registry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.times import timestamp_literal
from leadmill.operators import integrity
from leadmill.operators.enrichment import VERDICT_COLUMNS
from leadmill.operators.relational import union_all
from leadmill.plans import company_jobs, contact_jobs, maintenance
from leadmill.plans.deletion import delete_companies
from leadmill.plans.ids import ID_WATERMARKS
from leadmill.plans.lead_run import run_leads
from leadmill.queries.trial import TRIAL_RUN_TIME, trial
from leadmill.reports.hiring import add_row_counts
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    EXPORT_ACKS,
    JOBS,
    POSTINGS,
    STATE_TABLES,
)
from leadmill.sources.inputs import Inputs

# Default start of the trial purge window. It covers the last few weeks, whose leads are still unacknowledged.
PURGE_START = datetime(2025, 5, 12, tzinfo=UTC)

# Per table, the columns holding the company id, the insert timestamp and the row's identifying value.
_COMPANY_ID_COLUMNS = {COMPANIES: "id", JOBS: "company_id", CONTACTS: "company_id"}
_TIMESTAMP_COLUMNS = {
    COMPANIES: "first_seen_at",
    JOBS: "run_timestamp",
    CONTACTS: "created_at",
}
_VALUE_COLUMNS = {COMPANIES: "normalized_key", JOBS: "url", CONTACTS: "email"}


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the verdict cache from the store: each company's name, key and lookup result."""
    store, _ = trial(spark, data_dir)
    return store.read(COMPANIES).select(
        "id", "name", "normalized_key", *VERDICT_COLUMNS
    )


def company_resolution(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Resolve each employer's first posting to a company, inserting new companies into the registry."""
    resolved = company_jobs.resolve_companies(*trial(spark, data_dir), run_time)
    return resolved.select("seq", "name", "name_key", "company_id", "status", "score")


def company_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Upsert every posted name and domain by exact key and return the registry."""
    return company_jobs.upsert_posted_companies(*trial(spark, data_dir), run_time)


def company_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    condition: str = "rejection_reason IN ('staffing', 'job_platform')",
) -> DataFrame:
    """Cascade-delete the companies matching ``condition`` and return the remaining rows.

    By default, staffing agencies and job platforms are deleted.
    """
    store, _ = trial(spark, data_dir)
    delete_companies(store, condition)
    return union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "id AS row_id",
            f"{company_id_col} AS company_id",
        )
        for table, company_id_col in _COMPANY_ID_COLUMNS.items()
    )


def company_purge_and_resume(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PURGE_START,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Purge recently active companies, run the pipeline, apply late acknowledgements and return all rows."""
    store, inputs = trial(spark, data_dir)
    active_ids = union_all(
        store.read(table)
        .filter(F.col(_TIMESTAMP_COLUMNS[table]) >= timestamp_literal(since))
        .selectExpr(f"{company_id_col} AS id")
        for table, company_id_col in _COMPANY_ID_COLUMNS.items()
    )
    delete_companies(store, active_ids.distinct())
    post_purge_snapshot = store.snapshot()
    run_leads(
        store,
        inputs.replacing(EXPORT_ACKS, EXPORT_ACKS.empty(spark)),
        inputs.read(POSTINGS),
        run_time,
    )
    contact_jobs.apply_acks(
        store, inputs, run_time, sent_by=post_purge_snapshot.version
    )
    return union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "id AS row_id",
            f"{company_id_col} AS company_id",
            f"{_VALUE_COLUMNS[table]} AS row_value",
            f"id > {post_purge_snapshot.marks[ID_WATERMARKS[table]]} AS is_new",
            *(["external_lead_id"] if table is CONTACTS else []),
        )
        for table, company_id_col in _COMPANY_ID_COLUMNS.items()
    )


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge near-duplicate companies and return each company's merge target and resulting row counts."""
    store, _ = trial(spark, data_dir)
    merges = maintenance.merge_duplicate_companies(store)
    return add_row_counts(merges, "company_id", store.read(JOBS), store.read(CONTACTS))


def registry_change_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return a run's registry change feed for downstream systems that replicate the registry."""
    store, inputs = trial(spark, data_dir)
    start_version = store.snapshot().version
    company_jobs.advance_registry(store, inputs, run_time)
    return maintenance.publish_registry_changes(store, start_version).selectExpr(
        "company_id",
        "change_type",
        "changed_columns",
        "before.passed_lookup AS old_verdict",
        "after.passed_lookup AS new_verdict",
        "before.domain AS old_domain",
        "after.domain AS new_domain",
    )


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state table rows that violate a primary key, not-null, check, unique or foreign key constraint."""
    inputs = Inputs(spark, data_dir)
    return integrity.integrity_violations(
        {table: inputs.read(table) for table in STATE_TABLES}
    )
