"""Reconciliation of campaign service acknowledgements, which identify leads only by their index in a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.relational import skew_join, last_per

BATCH_KEY = ("run_id", "batch_no")
ENTRY_ORDER = (*BATCH_KEY, "entry_pos")


def reconcile_acks(manifest: DataFrame, acks: DataFrame) -> DataFrame:
    """Match each created lead to its contact, using the manifest of what was actually sent.

    Failed responses, entries without an id and indexes that are not in the batch are dropped.
    """
    entries = (
        acks.filter("error IS NULL")
        .selectExpr(
            *BATCH_KEY, "received_at", "posexplode(created_leads) AS (entry_pos, entry)"
        )
        .selectExpr("* EXCEPT (entry)", "entry.index AS idx", "entry.id AS lead_id")
        .filter("idx >= 0 AND lead_id IS NOT NULL")
    )
    return (
        entries.join(manifest, [*BATCH_KEY, "idx"])
        .select(*ENTRY_ORDER, "idx", "contact_id", "lead_id", "received_at")
        .distinct()
    )


def filter_unsynced_entries(entries: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the reconciled entries whose contact exists and is not yet synced."""
    unsynced = contacts.filter("synced_at IS NULL").selectExpr("id AS contact_id")
    return entries.join(unsynced, "contact_id", "left_semi")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the last entry sent for each contact, regardless of when its response arrived."""
    return last_per(entries, ["contact_id"], ENTRY_ORDER)


def batch_summary(manifest: DataFrame, acks: DataFrame) -> DataFrame:
    """Return the response status and lead counts for each batch sent."""
    sent = manifest.groupBy(*BATCH_KEY).agg(F.count("*").alias("sent"))
    responses = acks.groupBy(*BATCH_KEY).agg(
        F.expr("if(bool_and(error IS NULL), 'answered', 'failed') AS status"),
        F.expr("max(array_size(created_leads)) AS created"),
        F.expr("max(skipped_count) AS skipped"),
        F.expr("max(duplicated_leads) AS duplicated"),
    )
    reconciled = (
        reconcile_acks(manifest, acks)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("reconciled"))
    )
    count_exprs = (
        f"CASE WHEN status = 'answered' THEN coalesce({column}, 0L) END AS {column}"
        for column in ("created", "reconciled", "skipped", "duplicated")
    )
    return (
        sent.join(responses, list(BATCH_KEY), "left")
        .join(reconciled, list(BATCH_KEY), "left")
        .selectExpr(
            *BATCH_KEY, "coalesce(status, 'no_reply') AS status", "sent", *count_exprs
        )
    )


def resent_leads(
    manifest: DataFrame, acks: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the contacts sent by more than one run.

    A contact is ``stuck`` if it is unsynced and has no created lead after at least two answered sends.
    """
    answered = (
        acks.filter("error IS NULL")
        .selectExpr(*BATCH_KEY, "true AS answered")
        .distinct()
    )
    resent = (
        skew_join(manifest, answered, BATCH_KEY)
        .groupBy("contact_id")
        .agg(
            F.count("*").alias("sends"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("answered").alias("answered_sends"),
        )
        .filter("first_run_id < last_run_id")
    )
    created = (
        reconcile_acks(manifest, acks)
        .selectExpr("contact_id", "true AS created")
        .distinct()
    )
    unsynced = contacts.filter("synced_at IS NULL").selectExpr(
        "id AS contact_id", "true AS waiting"
    )
    return (
        resent.join(created, "contact_id", "left")
        .join(unsynced, "contact_id", "left")
        .fillna(False, ["created", "waiting"])
        .selectExpr(
            "* EXCEPT (waiting)",
            "waiting AND NOT created AND answered_sends >= 2 AS stuck",
        )
    )
