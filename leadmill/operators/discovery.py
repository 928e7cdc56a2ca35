"""Find and verify one decision maker for each company that passed the lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.config import DECISION_MAKER_CATEGORIES
from leadmill.functions.names import first_name, last_name
from leadmill.functions.text import strip_and_lower, empty_to_null
from leadmill.operators.domains import Blocklist, check_domains
from leadmill.operators.relational import skew_join, first_per_group, last_per

REQUEST_KEY = ("lookup_type", "lookup_value")
PERSON_COLUMNS = ("email", "first_name", "last_name", "title")
QUEUE_ORDER = ("first_seen_at", "company_id")

NEEDS_CONTACT_SEARCH = "passed_lookup = 'yes' AND contacts_discovered_at IS NULL"
HAS_VALID_EMAIL = "error IS NULL AND email_status = 'valid' AND valid_email <> ''"


def pending_contact_queue(companies: DataFrame) -> DataFrame:
    """Return qualified companies not yet searched. Sort by ``QUEUE_ORDER`` for oldest first."""
    return companies.filter(NEEDS_CONTACT_SEARCH).selectExpr(
        "id AS company_id", "name", "domain", "first_seen_at"
    )


def finder_requests(
    queue: DataFrame,
    blocklist: Blocklist,
    categories: Sequence[str] = DECISION_MAKER_CATEGORIES,
) -> DataFrame:
    """Build a finder request for each queued company: by valid domain, else by name, else null."""
    return (
        check_domains(queue, "domain", blocklist)
        .selectExpr(
            *QUEUE_ORDER,
            "CASE WHEN domain_status = 'ok' THEN 'domain' WHEN name <> '' THEN 'company_name' END"
            " AS lookup_type",
            "if(domain_status = 'ok', domain, nullif(name, '')) AS lookup_value",
        )
        .withColumn(
            "categories",
            F.when(F.expr("lookup_type IS NOT NULL"), F.lit(list(categories))),
        )
    )


def split_person_names(df: DataFrame, column: str) -> DataFrame:
    """Split ``column`` into ``first_name`` (the first word) and ``last_name`` (the rest)."""
    return df.withColumns(
        {"first_name": first_name(column), "last_name": last_name(column)}
    )


def candidates(finder_responses: DataFrame) -> DataFrame:
    """Extract ``PERSON_COLUMNS`` from finder responses with a valid email, keeping duplicates."""
    valid_responses = finder_responses.filter(HAS_VALID_EMAIL).selectExpr(
        "*", "valid_email AS email", "coalesce(person_job_title, '') AS title"
    )
    return split_person_names(valid_responses, "person_full_name").select(
        "response_id", *REQUEST_KEY, "category", *PERSON_COLUMNS, "received_at"
    )


def select_decision_makers(
    people: DataFrame, categories: Sequence[str] = DECISION_MAKER_CATEGORIES
) -> DataFrame:
    """Select the top candidate per request, ranked by ``categories`` order, email and response ID."""
    eligible = people.filter(F.col("category").isin(*categories)).drop("received_at")
    priority = F.array_position(F.lit(list(categories)), F.col("category"))
    return first_per_group(eligible, REQUEST_KEY, [priority, "email", "response_id"])


def verifier_status() -> Column:
    """Return the stripped, lowercased verifier result, or ``error`` if it failed or is blank."""
    result = F.when(F.expr("error IS NULL"), empty_to_null(strip_and_lower("result")))
    return F.coalesce(result, F.lit("error"))


def get_latest_verifications(
    verifications: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the latest ``status`` per email, plus any ``aggregates`` over all its responses."""
    responses = verifications.select(
        "email", "response_id", "received_at", verifier_status().alias("status")
    )
    return last_per(responses, ["email"], ["received_at", "response_id"], **aggregates)


def answered_requests(finder_responses: DataFrame) -> DataFrame:
    """Return the distinct ``answered`` requests. Failed calls count, as they are never retried."""
    return finder_responses.selectExpr(*REQUEST_KEY, "true AS answered").distinct()


def finder_answers(
    finder_responses: DataFrame, categories: Sequence[str] = DECISION_MAKER_CATEGORIES
) -> DataFrame:
    """Return one row per ``answered`` request, with its decision maker if one was found."""
    selected = select_decision_makers(candidates(finder_responses), categories).select(
        *REQUEST_KEY, *PERSON_COLUMNS
    )
    return answered_requests(finder_responses).join(selected, list(REQUEST_KEY), "left")


def with_verifier_status(people: DataFrame, verifications: DataFrame) -> DataFrame:
    """Add the latest ``verifier_status`` by exact ``email`` match, or null if there is no response."""
    statuses = get_latest_verifications(verifications).selectExpr(
        "email", "status AS verifier_status"
    )
    return skew_join(people, statuses, ["email"])


def verified(people: DataFrame, verifications: DataFrame) -> DataFrame:
    """Filter ``people`` to those whose latest email verification status is ``ok``."""
    with_status = with_verifier_status(people, verifications)
    return with_status.filter("verifier_status = 'ok'").drop("verifier_status")


def join_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Join ``finder_answers`` to the requests, which may be skewed by a shared domain."""
    return skew_join(requests, answers, REQUEST_KEY).fillna({"answered": False})


def discovery_outcomes(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each company's search ``outcome`` from ``finder_answers`` with verifier statuses.

    A company is marked ``searched``, and leaves the queue, unless a response is pending. A failed
    response also ends the search, and a rejected email does not fall back to the next candidate.
    """
    return (
        join_answers(requests, answers)
        .selectExpr(
            "* EXCEPT (answered)",
            """CASE
                WHEN lookup_type IS NULL THEN 'no_request'
                WHEN NOT answered THEN 'awaiting_finder'
                WHEN email IS NULL THEN 'no_candidate'
                WHEN verifier_status IS NULL THEN 'awaiting_verifier'
                WHEN verifier_status = 'ok' THEN 'verified'
                ELSE 'rejected'
            END AS outcome""",
        )
        .selectExpr(
            "*", "outcome NOT IN ('awaiting_finder', 'awaiting_verifier') AS searched"
        )
    )
