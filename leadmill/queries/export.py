"""Queries for exporting leads to the campaign service and reconciling its acknowledgements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.config import CAMPAIGN_ID, Settings
from leadmill.operators import acks, export
from leadmill.plans import audit, contact_jobs, exports
from leadmill.queries.trial import TRIAL_RUN_TIME, trial
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    EXPORT_ACKS,
    EXPORT_MANIFEST,
    KNOWN_EMAILS,
)
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store

_LEAD_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "title",
    "company_name",
    "company_domain",
)


def unsynced_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export backlog: verified contacts that the service has not acknowledged."""
    inputs = Inputs(spark, data_dir)
    leads = export.unsynced_leads(inputs.read(CONTACTS), inputs.read(COMPANIES))
    return leads.select("contact_id", *_LEAD_COLUMNS)


def export_batching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export backlog into batches of 1,000."""
    batched = export.batch_leads(unsynced_contacts(spark, data_dir))
    return batched.select("contact_id", "batch_no", "idx", *_LEAD_COLUMNS)


def existing_lead_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the export backlog, excluding email addresses that already exist in the service."""
    known_emails = Inputs(spark, data_dir).read(KNOWN_EMAILS)
    leads = export.exclude_known_emails(
        unsynced_contacts(spark, data_dir), known_emails
    )
    return export.batch_leads(leads.select("contact_id", "email", "company_name"))


def lead_payloads(
    spark: SparkSession, data_dir: str, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Preview the JSON payloads of the next export without publishing them."""
    payloads = export.lead_payloads(export_batching(spark, data_dir), campaign_id)
    return payloads.select("batch_no", "lead_count", "payload")


def lead_export(
    spark: SparkSession, data_dir: str, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Publish an export as JSON payloads and a manifest, and return the payload of each batch."""
    store, inputs = trial(spark, data_dir)
    run_id = audit.next_run_id(store.snapshot())
    batched = exports.export_leads(
        store, inputs, run_id, Settings(campaign_id=campaign_id)
    )
    return export.lead_payloads(batched, campaign_id)


def export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-lead diff after another job overwrites an export with one that excludes known emails."""
    store, inputs = trial(spark, data_dir)
    run_id = audit.next_run_id(store.snapshot())
    exports.export_leads(store, inputs, run_id)
    previous_manifest = materialize(
        store.read(EXPORT_MANIFEST, audit.run_part_name(run_id)), "manifest"
    )
    exports.export_leads(
        Store(spark, store.root), inputs, run_id, Settings(skip_known_emails=True)
    )
    changes = export.diff_manifests(
        previous_manifest, store.read(EXPORT_MANIFEST, audit.run_part_name(run_id))
    )
    return changes.withColumn(
        "revision", F.lit(exports.get_export_record(store.snapshot(), run_id).revision)
    )


def ack_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lead that the campaign service created to its contact."""
    inputs = Inputs(spark, data_dir)
    return acks.reconcile_acks(
        inputs.read(EXPORT_MANIFEST), inputs.read(EXPORT_ACKS)
    ).drop("received_at")


def contact_mark_synced(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Mark acknowledged leads as synced so they are not resent, and return each contact's sync state."""
    sync_states = contact_jobs.apply_acks(*trial(spark, data_dir), run_time)
    return sync_states.select("id", "synced_at", "external_lead_id", "stamped")


def export_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcome of each exported batch."""
    inputs = Inputs(spark, data_dir)
    return acks.batch_summary(inputs.read(EXPORT_MANIFEST), inputs.read(EXPORT_ACKS))


def resent_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts exported by multiple runs, flagging those that the service never creates."""
    inputs = Inputs(spark, data_dir)
    return acks.resent_leads(
        *map(inputs.read, (EXPORT_MANIFEST, EXPORT_ACKS, CONTACTS))
    )
