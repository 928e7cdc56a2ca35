"""Transformations that compute inserts and updates for the contacts table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import FINDER_SOURCE_TAG
from leadmill.functions.times import timestamp_literal
from leadmill.operators.discovery import PERSON_COLUMNS, get_latest_verifications
from leadmill.operators.numbering import assign_ids, get_max_id
from leadmill.operators.relational import skew_join
from leadmill.schemas import CONTACTS


def flag_duplicates(people: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``repeated`` flag that is true if an earlier row has the same company and email address."""
    sort_key = f"struct({', '.join(order)})"
    first_occurrences = people.groupBy(*CONTACTS.unique).agg(
        F.expr(f"min({sort_key}) AS first_place")
    )
    return skew_join(people, first_occurrences, CONTACTS.unique).selectExpr(
        "* EXCEPT (first_place)",
        f"coalesce({sort_key} > first_place, false) AS repeated",
    )


def plan_inserts(
    contacts: DataFrame,
    people: DataFrame,
    order: Sequence[str],
    wanted: str,
    last_id: int | None = None,
) -> DataFrame:
    """Materialize ``people`` with a new ``contact_id`` for each row that satisfies ``wanted`` and is not ``stored``.

    A row is ``stored`` if its company already has a contact with exactly that email address; null
    addresses never conflict. The ``wanted`` predicate must match at most one row per company and
    address. New ids start after ``last_id``, which is required if contacts have ever been deleted.
    """
    last_id = get_max_id(contacts) if last_id is None else last_id
    existing_keys = contacts.selectExpr(*CONTACTS.unique, "true AS stored").distinct()
    flagged = skew_join(people, existing_keys, CONTACTS.unique).fillna(
        {"stored": False}
    )
    return assign_ids(
        flagged, order, last_id, "contact_id", f"({wanted}) AND NOT stored"
    )


def new_contact_rows(planned: DataFrame, run_time: datetime) -> DataFrame:
    """Build the contact rows to insert for the verified people assigned an id by ``plan_inserts``."""
    people = planned.filter("contact_id IS NOT NULL").selectExpr(
        "contact_id AS id", "company_id", *PERSON_COLUMNS
    )
    now = timestamp_literal(run_time)
    return CONTACTS.conform(
        people.withColumns(
            {
                "email_status": F.lit("ok"),
                "email_source": F.lit(FINDER_SOURCE_TAG),
                "verified_at": now,
                "created_at": now,
            }
        )
    )


def mark_synced(contacts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Update contacts from ``receipts``, which has at most one ``lead_id`` and ``synced_at`` per ``contact_id``.

    Adds a ``stamped`` flag that is true if the contact had a receipt.
    """
    updates = receipts.selectExpr("contact_id AS id", "lead_id", "synced_at AS stamp")
    return (
        contacts.join(updates, "id", "left")
        .withColumns(
            {
                "synced_at": F.coalesce("stamp", "synced_at"),
                "external_lead_id": F.coalesce("lead_id", "external_lead_id"),
                "stamped": F.expr("lead_id IS NOT NULL"),
            }
        )
        .drop("lead_id", "stamp")
    )


def refresh_statuses(contacts: DataFrame, verifications: DataFrame) -> DataFrame:
    """Update each contact's email status if its latest verification is newer and is not an error.

    Adds the ``old_status`` and ``refreshed`` columns.
    """
    results = (
        get_latest_verifications(verifications)
        .filter("status <> 'error'")
        .drop("response_id")
    )
    return (
        skew_join(contacts, results, ["email"])
        .selectExpr(
            "*",
            "email_status AS old_status",
            "status IS NOT NULL AND (verified_at IS NULL OR received_at > verified_at) AS refreshed",
        )
        .withColumns(
            {
                "email_status": F.expr("if(refreshed, status, email_status)"),
                "verified_at": F.expr("if(refreshed, received_at, verified_at)"),
            }
        )
        .select(*contacts.columns, "old_status", "refreshed")
    )
