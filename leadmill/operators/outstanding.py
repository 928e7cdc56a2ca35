"""List the pending requests for each paid external service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outstanding_requests(
    lookups: DataFrame, outcomes: DataFrame
) -> dict[str, DataFrame]:
    """Return the distinct pending requests per service, with the number of companies waiting on each.

    ``lookups`` is an enrichment queue with a ``lookup_status`` column, and ``outcomes`` holds the
    status of each contact search. Failed company lookups are retried; other failed calls never are.
    """
    pending_by_service = {
        "enrichment": lookups.filter("lookup_status <> 'judged'").selectExpr(
            "company_id",
            "'company_key'",
            "request_key",
            "name",
            "lookup_status = 'failed'",
        ),
        "finder": outcomes.filter("outcome = 'awaiting_finder'").selectExpr(
            "company_id", "lookup_type", "lookup_value", "string(NULL)", "false"
        ),
        "verifier": outcomes.filter("outcome = 'awaiting_verifier'").selectExpr(
            "company_id", "'email'", "email", "string(NULL)", "false"
        ),
    }
    request_cols = ("request_type", "request_value", "name", "is_retry")
    return {
        service: df.toDF("company_id", *request_cols)
        .groupBy(F.lit(service).alias("service"), *request_cols)
        .agg(
            F.count("*").alias("waiting_companies"),
            F.min("company_id").alias("first_company_id"),
        )
        for service, df in pending_by_service.items()
    }
