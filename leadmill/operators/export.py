"""Export verified contacts to the campaign service as leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import CAMPAIGN_ID, EXPORT_BATCH_SIZE
from leadmill.functions.text import strip_and_lower, null_to_empty
from leadmill.operators.numbering import number_rows
from leadmill.operators.relational import skew_join
from leadmill.operators.sieve import narrowed

# Maps each lead field in the campaign service's schema to its source column.
LEAD_FIELDS = {
    "email": "email",
    "first_name": "first_name",
    "last_name": "last_name",
    "company_name": "company_name",
    "job_title": "title",
}


def unsynced_leads(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return verified contacts the campaign service has not confirmed, joined to their company."""
    unsynced = contacts.filter(
        "email_status = 'ok' AND email IS NOT NULL AND synced_at IS NULL"
    )
    people = unsynced.selectExpr(
        "id AS contact_id",
        "company_id",
        "email",
        "first_name",
        "last_name",
        "title",
        "created_at",
    )
    employers = narrowed(companies, people.select("company_id"), "id").selectExpr(
        "id AS company_id", "name AS company_name", "domain AS company_domain"
    )
    return people.join(employers, "company_id")


def exclude_known_emails(leads: DataFrame, known_emails: DataFrame) -> DataFrame:
    """Drop leads whose email the service already has, ignoring case and surrounding whitespace."""
    known_addresses = known_emails.select(
        strip_and_lower("email").alias("address")
    ).distinct()
    normalized_leads = leads.withColumn("address", strip_and_lower("email"))
    return skew_join(normalized_leads, known_addresses, ["address"], "left_anti").drop(
        "address"
    )


def batch_leads(leads: DataFrame, size: int = EXPORT_BATCH_SIZE) -> DataFrame:
    """Split leads into batches in ``contact_id`` order, adding zero-based ``batch_no`` and ``idx``."""
    return number_rows(leads, ["contact_id"], "place", start=0).selectExpr(
        "* EXCEPT (place)",
        f"place div {size} AS batch_no",
        f"int(place % {size}) AS idx",
    )


def fill_lead_fields(leads: DataFrame) -> DataFrame:
    """Populate the ``LEAD_FIELDS``, replacing nulls, which the service rejects, with empty strings."""
    return leads.withColumns(
        {field: null_to_empty(column) for field, column in LEAD_FIELDS.items()}
    )


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two revisions of a run's manifest, returning each contact's positions and ``change``."""
    before = old.selectExpr(
        "contact_id", "batch_no AS old_batch_no", "int(idx) AS old_idx"
    )
    after = new.selectExpr("contact_id", "batch_no", "int(idx) AS idx")
    return before.join(after, "contact_id", "full").selectExpr(
        "*",
        """CASE
            WHEN idx IS NULL THEN 'withdrawn'
            WHEN old_idx IS NULL THEN 'added'
            WHEN batch_no = old_batch_no AND idx = old_idx THEN 'unchanged'
            ELSE 'moved'
        END AS change""",
    )


def lead_payloads(
    batched_leads: DataFrame, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Build one row per batch with its JSON ``payload``. The batch size bounds each collected list."""
    entry = f"struct(idx, contact_id, struct({', '.join(LEAD_FIELDS)}) AS lead)"
    payload = F.struct(
        F.lit(campaign_id).alias("campaign_id"),
        F.lit(True).alias("skip_if_in_workspace"),
        "leads",
    )
    return (
        fill_lead_fields(batched_leads)
        .groupBy("batch_no")
        .agg(F.expr(f"sort_array(collect_list({entry})) AS entries"))
        .selectExpr(
            "batch_no",
            "size(entries) AS lead_count",
            "entries.contact_id AS contact_ids",
            "entries.lead AS leads",
        )
        .withColumn("payload", F.to_json(payload))
    )
